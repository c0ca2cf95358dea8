"""Text operators on small made-up texts against plain Python."""

import datetime as dt
import hashlib
import random
import re

import numpy as np
import pytest

from rawzone.llm import repeated_bytes
from rawzone.llm.leaks import drop_leaked_documents, find_leaks
from rawzone.llm.licenses import license_labels
from rawzone.llm.packing import pack_documents
from rawzone.llm.page_text import main_text
from rawzone.llm.quality import assess, keep_good_documents
from rawzone.llm.near_copies import keep_one_of_each
from rawzone.llm.repeated_bytes import remove_repeated_bytes
from rawzone.llm.toxicity import held_out, score_documents
from rawzone.llm.url_lists import judge_captures

# Columns that the operators also use as names must not get in their way.
SCHEMA = "doc_id long, text string, source string, n_chars long, kept string, doc int, row_key int"


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, s, len(t or ""), "x", 1, 2) for i, t, s in rows], SCHEMA).repartition(3)


def _in_stretches(make, stretch):
    """The task function that ``make`` gives, with texts cut every ``stretch`` bytes."""
    def made(length):
        def run(batches):
            from rawzone.llm import repeated_bytes as module
            module.STRETCH = stretch
            yield from make(length)(batches)
        return run
    return made


def prose(rng, n, prefix="w"):
    return " ".join(f"{prefix}{rng.randrange(10**6)}" for _ in range(n))


def odd_rows():
    return [(None, None, None), (901, "", "a"), (901, "", "a"), (902, " \n\t", None), (903, "ß é 😀 " * 9, "a")]


@pytest.mark.parametrize("stretch", [700, 1 << 20])
def test_repeated_bytes_equal_a_count_of_all_windows(spark, monkeypatch, stretch):
    monkeypatch.setattr(repeated_bytes, "_segments", _in_stretches(repeated_bytes._segments, stretch))
    monkeypatch.setattr(repeated_bytes, "_windows", _in_stretches(repeated_bytes._windows, stretch))
    rng = random.Random(1)
    shared = prose(rng, 70)
    texts = [(1, prose(rng, 90) + shared + prose(rng, 90), "a"), (2, shared, "a"), (3, "é" + shared + "ü", "b"),
             (4, "abcdefghij" * 90, "a"), (5, prose(rng, 200), "b"), (6, shared[:399], "a"), (7, "x" * 401, "a")]
    texts += [(8, texts[4][1], "c"), *odd_rows()]
    data = [(t or "").encode() for _, t, _ in texts]
    times = {}
    for d in data:
        for k in range(len(d) - 399):
            times[d[k:k + 400]] = times.get(d[k:k + 400], 0) + 1
    expected = []
    for (i, _, _), d in zip(texts, data):
        gone = np.zeros(len(d), bool)
        for k in range(len(d) - 399):
            if times[d[k:k + 400]] > 1:
                gone[k:k + 400] = True
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected.append((i, len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    got = [tuple(r) for r in remove_repeated_bytes(docs_of(spark, texts)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_leaked_items_are_found_and_clean_documents_stay(spark):
    rng = random.Random(3)
    items = [(i, prose(rng, 15 + 7 * i)) for i in range(6)] + [(90, "too short"), (91, None), (None, "")]
    near = items[5][1].split()
    near[20] = "other"
    rows = [(1, f"{prose(rng, 50)} {items[0][1].upper()} {prose(rng, 9)}", "a"), (2, " ".join(near), "a"),
            (3, prose(rng, 90) + " too short", "a"), (4, " ".join(items[4][1].split()[:12]), "a"), *odd_rows()]
    docs, benchmark = docs_of(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 5)} and found[1, 0].similarity == 1 and found[1, 0].first_word == 50
    kept = drop_leaked_documents(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 2
    assert find_leaks(docs, benchmark.limit(0)).count() == 0


def test_packing_places_every_word_once_and_keeps_copies_apart(spark):
    rng = random.Random(4)
    copy = prose(rng, 30)
    rows = [(i, copy if i % 4 == 0 else prose(rng, rng.randrange(1, 250)), rng.choice("aab")) for i in range(120)]
    packed = [r.asDict() for r in pack_documents(docs_of(spark, rows + odd_rows()), 100).collect()]
    bins, words = {}, {}
    for r in packed:
        bins.setdefault(r["bin_id"], []).append(r)
        words.setdefault(r["doc_id"], []).extend(range(r["first_word"], r["first_word"] + r["n_words"]))
    assert all(sorted(words[i]) == list(range(len(t.split()))) for i, t, _ in rows)
    for held in bins.values():
        held.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in held] == [sum(x["n_words"] for x in held[:k]) for k in range(len(held))]
        assert sum(r["n_words"] for r in held) <= 100 and sum(r["doc_id"] % 4 == 0 for r in held) <= 1 or len(held) == 1


def test_quality_counts_and_boilerplate(spark):
    rng = random.Random(5)
    line = "Subscribe to our newsletter and get the best offers every single week for free of charge"
    rows = [(i, f"{prose(rng, 30)}\n{line}", "a") for i in range(60)] + [(100, f"{line}\nOnly these words are new here", "a")]
    copies = prose(rng, 40) + "\n" + prose(rng, 30)
    rows += [(200 + i, copies, "b") for i in range(70)]
    rows += [(300, "a b c d e f g h i " * 5, "c"), (301, "few words", "c"), *odd_rows()]
    docs = docs_of(spark, rows)
    got = {r.doc.doc_id: r for r in assess(docs).collect()}
    for i, text, _ in rows[:-5] + rows[-1:]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = {}
        for k in range(len(words) - 7):
            seen.setdefault(tuple(words[k:k + 8]), []).append(k)
        repeated = {k + j for at in seen.values() if len(at) > 1 for k in at for j in range(8)}
        assert (got[i].m.n_words, got[i].m.n_repeat_words) == (len(words), len(repeated))
    kept = {r.doc_id: r for r in keep_good_documents(docs).collect()}
    assert all(i in kept for i in [*range(60), *range(200, 270)]) and not {100, 300, 301, 901, None} & set(kept)
    assert line not in kept[0].text and kept[0].n_chars == len(kept[0].text) and kept[200].text == copies


def test_several_boilerplate_lines_in_the_same_texts(spark):
    rng = random.Random(15)
    lines = [prose(rng, 15) for _ in range(5)]
    rows = [(i, "\n".join([*lines, prose(rng, 25)]), "a") for i in range(70)]
    story = prose(rng, 200).split()
    for i in range(100, 180):
        words = list(story)
        words[rng.randrange(200)] = f"edit{i}"
        rows.append((i, "\n".join(" ".join(words[k:k + 20]) for k in range(0, 200, 20)), "b"))
    got = {r.doc.doc_id: r for r in assess(docs_of(spark, rows)).collect()}
    assert all(len(got[i].removed) == 5 and not got[i].kept for i in range(70))
    assert all(got[i].removed is None and got[i].kept for i in range(100, 180))


def test_texts_of_mostly_boilerplate_are_rejected(spark):
    rng = random.Random(25)
    lines = [prose(rng, 20) for _ in range(5)]
    rows = [(i, "\n".join([*lines, prose(rng, 10)]), "a") for i in range(100)]
    rows += [(i, "\n".join([lines[0], prose(rng, 100)]), "a") for i in range(100, 110)]
    got = {r.doc.doc_id: r for r in assess(docs_of(spark, rows)).collect()}
    assert not any(got[i].kept for i in range(100))
    assert all(got[i].kept and len(got[i].removed) == 1 for i in range(100, 110))


def test_one_document_of_each_family_stays(spark):
    text = prose(random.Random(6), 80)
    rows = [(5, text, "a"), (3, text + " more", "a"), (3, text + " more", "a"), (9, "other words here", "b"), *odd_rows()]
    kept = keep_one_of_each(docs_of(spark, rows))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 9, 901, 901, 902, 903]


def test_license_phrases_and_notices(spark):
    rows = [(1, "x\nReleased under the MIT-License. Apache license", "a"), (2, "MIT licenses", "a"), *odd_rows()]
    got = {r.doc_id: r for r in license_labels(docs_of(spark, rows)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 4, 6, "apache,mit")
    assert "mit-release" in got[1].labels.split(",") and (got[2].n_base, got[2].first_word, got[2].labels) == (0, None, "")
    assert got[None].n_words == 0 and 0 <= got[1].score <= 1


def test_short_line_with_enough_of_a_notice(spark):
    row, other = license_labels(docs_of(spark, [(1, "x\nunder CC BY-NC 4.0", "a"), (2, "under nc 4 0", "a")])).orderBy("doc_id").collect()
    assert row.labels == "cc-by,cc-by-nc" and other.labels == ""


def test_notice_wrapped_over_lines(spark):
    notice = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided "
              "that the following conditions\nare met:")
    rows = [(1, f"x\n{notice}\ny", "a"), (2, notice.replace(" ", "\n\n"), "a"), (3, notice[:70], "a")]
    got = {r.doc_id: r.labels for r in license_labels(docs_of(spark, rows)).collect()}
    assert got == {1: "bsd", 2: "bsd", 3: ""}


def test_main_text_leaves_out_what_stands_beside_the_article():
    page = ('<html><head><title>T</title><script>var t="</p>";</script></head><body><div class="cookie-notice">Accept</div>'
            '<nav><a href=x>Home</a></nav><article><h1>Title &amp; more</h1><p><b>First <i>par</i>agraph<br><p>Second'
            '\n one.</p><aside>Aside</aside></article><div id="comments"><p>Nice article indeed</p></div><footer>F</footer>')
    assert main_text(page) == "Title & more First paragraph Second one."
    body = "<p>" + "Long enough sentences of an article. " * 5 + "</p>"
    assert main_text(f"<div><ul class=menu><li>a<li>b</ul><div>{body * 3}</div></div>").count("sentences") == 15
    story = f'<h1>Title</h1>{body * 3}<div class="sidebar"><p>Other news</p></div>'
    for start, end in (("<form>", "</form>"), ('<div class="content with-sidebar">', "</div>"), ("<form><div id=menu-page>", "</div></form>")):
        text = main_text(f"<nav><a href=x>Home</a></nav>{start}{story}{end}<footer>F</footer>")
        assert text.count("sentences") == 15 and "Other" not in text and "Home" not in text
    talk = '<div id="comments">' + "<p>I agree with all of this, thank you very much.</p>" * 40 + "</div>"
    for page in (f"<div>{body * 2}</div>{talk}", f"<form><div>{body * 2}</div>{talk}</form>"):
        assert main_text(page).count("sentences") == 10 and "agree" not in main_text(page)
    assert main_text(None) == main_text("") == main_text("<p>") == ""


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(7)
    # Made-up stand-ins for insults.
    rows = [(i, prose(rng, 40, "") + (f" {rng.choice(['grubble', 'snorfle'])} {prose(rng, 5)}" if i % 5 == 0 else ""), "a")
            for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    docs = docs_of(spark, rows + odd_rows())
    got = [r for r in score_documents(docs, labels).collect() if r.held_out]
    assert len(got) > 80 and all(r.predicted == int(r.doc_id % 5 == 0) for r in got if r.doc_id < 400)
    assert score_documents(docs, labels.limit(0)).count() == len(rows) + 5


def test_captures_meet_the_entries_of_their_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = spark.createDataFrame([("bad.org", "block", day(5)), ("bad.org", None, day(9)), ("ok.bad.org", "allow", day(6)),
                                     (None, "block", day(1))], "domain string, verdict string, changed_at timestamp")
    captures = [(1, "http://x.bad.org/a", day(4)), (2, "https://X.bad.org:80/a", day(5)), (3, "http://bad.org", day(9)),
                (4, "http://ok.bad.org/", day(7)), (5, "http://ok.bad.org/", day(5)), (6, None, day(6)), (7, "//bad.org", None)]
    rows = judge_captures(spark.createDataFrame(captures, "page_id int, url string, fetched_at timestamp"), entries).collect()
    assert {r.page_id: r.blocked for r in rows} == {1: False, 2: True, 3: False, 4: False, 5: True, 6: False, 7: False}


def test_texts_without_an_id_or_with_the_same_one_are_told_apart(spark):
    rng = random.Random(16)
    item = prose(rng, 40)
    texts = [(i, prose(rng, 60), "a") for i in (None, None, None, 7, 7)]
    assert keep_one_of_each(docs_of(spark, texts)).count() == 5
    rows = texts + [(None, f"{item} one", "a"), (7, f"{item} two", "a")]
    kept = drop_leaked_documents(docs_of(spark, rows), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.text for r in kept.collect()} == {text for _, text, _ in texts}
