"""Near-copy components against a comparison of all pairs."""

import random
import re
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from rawzone.llm import near_copies
from rawzone.llm.near_copies import near_copy_components

SCHEMA = "doc_id long, text string, extra int"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def all_pairs(rows):
    sets = [shingles(text) for _, text in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                label[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted((doc, len(s), least[root(i)]) for i, ((doc, _), s) in enumerate(zip(rows, sets)))


def check(spark, rows):
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA).repartition(5)
    got = near_copy_components(df).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == all_pairs(rows)


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return words


def test_families_of_copies_shared_passages_and_odd_rows(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(4000)]
    shared = rng.choices(vocabulary, k=40)
    rows = [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "Two words"), (1004, "two  WORDS"), (1005, "Éa b c"),
            (1006, "éa b c"), (1007, "x " * 3000), (1008, "x x x x x")]
    for family in range(12):
        base = rng.choices(vocabulary, k=rng.choice([6, 12, 60, 150, 300])) + shared * (family % 2)
        for _ in range(9):
            rows.append((len(rows), " ".join(edited(rng, base, rng.randrange(1 + len(base) // 30)))))
    rows.append((3, rows[20][1]))
    check(spark, rows)


def test_chain_of_gradual_changes_is_one_component(spark):
    rng = random.Random(6)
    words = [f"a{i}" for i in range(120)]
    rows = []
    for i in range(40):
        rows.append((i, " ".join(words)))
        words = words[3:] + [f"b{i}x{k}" for k in range(3)]
    rng.shuffle(rows)
    check(spark, rows)


def test_small_vocabulary_repeats_shingles(spark):
    rng = random.Random(7)
    check(spark, [(i, " ".join(rng.choices("ab", k=rng.randrange(4, 30)))) for i in range(120)])


def test_empty_table(spark):
    assert near_copy_components(spark.createDataFrame([], SCHEMA)).count() == 0


def test_texts_that_share_half_their_words_are_no_candidates(spark):
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(10**9)}"
    shared = [word() for _ in range(80)]
    rows = [(i, " ".join(shared + [word() for _ in range(80)])) for i in range(60)]
    rows.append((60, rows[0][1] + " more"))
    sets = near_copies.shingle_profiles(spark.createDataFrame(rows, "doc_id long, text string")).persist()
    run = sets.select(F.lit(1).alias("shingle"), F.struct(
        F.col("set_key").alias("grp"), F.col("n_shingles").cast("int").alias("n"), F.lit(0).alias("place")).alias("x"),
        F.col("set_key").alias("component"))
    pairs = near_copies._pairs_left(run, sets.select("set_key", "parities"), 75).collect()
    of = {r.set_key: r.doc_id for r in sets.collect()}
    assert [{of[p.x.grp], of[p.y.grp]} for p in pairs] == [{0, 60}]


def test_hashing_a_slice_takes_bounded_memory():
    rng = random.Random(9)
    text = " ".join(f"w{rng.randrange(10**6)}" for _ in range(1000))
    rows = pa.record_batch({"doc_id": range(500), "row_key": range(500), "text": [f"{i} {text}" for i in range(500)]})
    run = near_copies._profiles(5)
    list(run([rows]))  # tables of powers are kept from here on
    tracemalloc.start()
    found = list(run([rows]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(x.num_rows for x in found) == 500
    assert peak < 40 << 20
