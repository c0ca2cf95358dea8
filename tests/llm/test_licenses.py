from rawzone.llm.licenses import NAMING_WORDS, NOTICES, license_labels, notice_matches

# All texts are made up for the tests.
FILLER = "the film was shown in a small town and many people came to see it with their friends . "


def _labels(spark, texts):
    rows = license_labels(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [r["labels"] for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_a_license_is_labelled_only_where_its_notice_stands(spark):
    assert _labels(spark, [
        "This code is released under the Apache License.",
        "The film was released under a deal, and the actor lost the license to drive.",
        "She studied at MIT. " + FILLER + "It was released under a license.",
        "Released under the\nMIT\nLicense", FILLER * 50 + "released under the MIT license. " + FILLER * 50,
        "Licensed under the Apache License, Version 2.0", "", None, "license " * 3000,
        "This is free and unencumbered software released into the public domain.",
    ]) == ["apache", "", "", "mit,mit-release", "mit,mit-release", "apache,apache-2.0", "", "", "", "unlicense"]


def _by_brute_force(text):
    words, found = "".join(c if c.isalnum() else " " for c in text.lower()).split(), set()
    for label, notice in NOTICES.items():
        span, notice = len(notice.split()) * 3 // 2, set(notice.split())
        for i in range(len(words)):
            shared = notice & set(words[i:i + span])
            if 5 * len(shared) >= 4 * len(notice) and shared >= set(NAMING_WORDS[label].split()):
                found.add(label)
    return found


def test_notices_found_equal_those_of_every_stretch(spark):
    texts = {}
    for i, notice in enumerate(NOTICES.values()):
        words = notice.split()
        for dropped in range(len(words)):
            kept = words[:dropped] + words[dropped + 1 + i % 2:]
            texts[len(texts)] = " ".join(["so"] * (dropped * 7) + kept[:3] + ["and"] * (dropped % 4) + kept[3:] + ["end"] * i)
    rows = spark.createDataFrame(list(texts.items()), "text_key long, text string")
    got = {r["text_key"]: set(r["found"]) for r in notice_matches(rows).collect()}
    assert got == {key: found for key, text in texts.items() if (found := _by_brute_force(text))}
    assert 20 < len(got) < len(texts)


def test_a_text_with_exactly_the_share_of_a_notice_is_found(spark):
    words = [f"w{chr(97 + i)}" for i in range(25)]
    texts = spark.createDataFrame([(1, " ".join(words[:14])), (2, " ".join(words[:13]))], "text_key long, text string")
    got = notice_matches(texts, {"made-up": " ".join(words)}, {}, share=0.56).collect()
    assert [(r["text_key"], r["found"], r["score"]) for r in got] == [(1, ["made-up"], 0.56)]
