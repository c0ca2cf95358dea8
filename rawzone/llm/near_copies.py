"""Documents whose sets of five-word shingles are alike (exact Jaccard similarity join).

1. Every document becomes its set of shingle hashes.  Documents with equal sets
   form one group; from here on a group counts once, however many copies it has.
2. All sets are ordered the same way: shingles that many documents share last,
   the others by hash.  Two sets with similarity t or more then share a shingle
   among their first ``n - ceil(t * n) + 1``, so only these are compared.
3. In each shingle's run of groups, every group is paired with the smallest one
   and with its neighbour by size.  Pairs are verified on their whole sets, and
   the links give components.  Then each group is paired with a neighbour of
   another component, a different one in each run.  Large families of copies fall
   together here with a number of pairs that grows in line with their size.
4. Of the same runs, all pairs of groups still in different components that can
   be similar by size and by a bitmap of their sets are verified too.  So no link
   between components is missed.  Runs that hold the same groups count once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rawzone.llm import words as W
from rawzone.llm.tables import connected_components, join_few, map_batches, read_table, save

#: Common shingles that get a place at the end of the order. It bounds what is
#: broadcast; whichever shingles are among them, the result is the same.
COMMON_SHINGLES = 1 << 17
#: 64-bit words of the smallest bitmap of a set. With fewer, sets that are half alike often look similar.
BITMAP_WORDS = 16


def _set_key(values: np.ndarray) -> np.uint64:
    """Order-free hash of a set."""
    return W.mix(np.array([np.sum(W.mix(values ^ np.uint64(0x5851F42D4C957F2D))) + np.uint64(len(values))]))[0]


def _parities(values: np.ndarray) -> np.ndarray:
    """Bitmap whose size is a power of two, with a bit or more for each value: whether an odd number of them falls on it.

    Each value that only one of two sets holds changes one bit, so the number of
    differing bits never exceeds the number of such values.
    """
    bits = max(64 * BITMAP_WORDS, 1 << (len(values) - 1).bit_length() if len(values) else 0)
    counts = np.bincount((values & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1).view(np.int64)


def _profiles(size: int):
    """Per document its id, set size and set hash; per slice of a batch the shingles of several sets."""

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            for texts in W.text_slices(batch.column(2)):
                counts, keys, bitmaps, sets, known = [], [], [], [], set()
                for row in W.text_shingles(texts, size):
                    values = np.unique(row)
                    key = _set_key(values)
                    counts.append(len(values))
                    keys.append(key)
                    bitmaps.append(_parities(values))
                    if key not in known:
                        known.add(key)
                        sets.append(values)
                values, times = np.unique(np.concatenate(sets), return_counts=True)
                shared = times > 1
                repeated = [None] * len(texts)
                times_of = [None] * len(texts)
                repeated[0], times_of[0] = W.as_long(values[shared]), times[shared].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i).slice(texts.first_row, len(texts)) for i in (0, 1)] + [pa.array(counts, pa.int64()),
                     pa.array(W.as_long(np.array(keys, np.uint64))),
                     pa.array(bitmaps, pa.list_(pa.int64())), pa.array(repeated, pa.list_(pa.int64())),
                     pa.array(times_of, pa.list_(pa.int32()))],
                    ["doc_id", "row_key", "n_shingles", "set_key", "parities", "repeated", "times"])

    return run


def shingle_profiles(docs: DataFrame, size: int = 5) -> DataFrame:
    """``doc_id, row_key, n_shingles, set_key`` per document, with each task's repeated shingles beside them."""
    return map_batches(docs.select("doc_id", row_key(), "text"), _profiles(size),
                       "doc_id long, row_key long, n_shingles long, set_key long, parities array<long>, "
                       "repeated array<long>, times array<int>")


def row_key():
    """Hash of a document's id and text: equal for repeated rows only."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("row_key")


def _prefixes(size: int, percent: int, common):
    def run(batches):
        import pyarrow as pa

        hot, rank = common.value
        done = set()
        for batch in batches:
            for texts in W.text_slices(batch.column(0)):
                out, keys, sizes = [], [], []
                for row in W.text_shingles(texts, size):
                    values = np.unique(row)
                    n = len(values)
                    key = _set_key(values)
                    if not n or key in done:
                        continue
                    done.add(key)
                    if len(hot):
                        at = np.minimum(np.searchsorted(hot, values), len(hot) - 1)
                        values = values[np.argsort(np.where(hot[at] == values, rank[at], 0), kind="stable")]
                    out.append(values[:n - -(-percent * n // 100) + 1])
                    keys.append(key)
                    sizes.append(n)
                if out:
                    lengths = [len(x) for x in out]
                    places = np.concatenate([np.arange(x) for x in lengths])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(W.as_long(np.concatenate(out))),
                         pa.array(np.repeat(W.as_long(np.array(keys, np.uint64)), lengths)),
                         pa.array((np.repeat(np.array(sizes, np.int64), lengths) << 32) + places)],
                        ["shingle", "grp", "n_and_place"])

    return run


def _sets(size: int):
    def run(batches):
        import pyarrow as pa

        for batch in batches:
            for texts in W.text_slices(batch.column(0)):
                sets = [np.unique(row) for row in W.text_shingles(texts, size)]
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(W.as_long(np.array([_set_key(x) for x in sets], np.uint64))),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(W.as_long(np.concatenate(sets))))],
                    ["grp", "shingles"])

    return run


def _common_shingles(spark: SparkSession, profiles: DataFrame):
    """Broadcast of at most ``COMMON_SHINGLES`` hashes, sorted, with the logarithm of their counts."""
    rows = (profiles.where("repeated is not null").select(F.arrays_zip("repeated", "times").alias("z"))
            .select(F.explode("z").alias("z")).groupBy(F.col("z.repeated").alias("shingle"))
            .agg(F.sum("z.times").alias("n")).where("n >= 8").orderBy(F.desc("n"), "shingle")
            .limit(COMMON_SHINGLES).toPandas())
    hot = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hot)
    return spark.sparkContext.broadcast((hot[order], np.log2(rows["n"].to_numpy(np.float64)).astype(np.int64)[order]))


def _can_be_similar(percent: int) -> str:
    """Whether ``x`` and ``y`` can be similar if the shingle at their ``place`` is the first they share.

    The sets then share at most what follows it in the shorter remainder.
    """
    return (f"x.grp <> y.grp and {100 + percent} * least(x.n - x.place, y.n - y.place) >= {percent} * (x.n + y.n)")


def _similar(pairs: DataFrame, docs: DataFrame, bitmaps: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole sets are similar enough.

    Bitmaps of parities rule out most others first; only texts of the rest are read.
    """
    of = lambda side: bitmaps.select(F.col("set_key").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                     F.col("parities").alias(f"of_{side}"), F.col("doc_id").alias(f"doc_{side}"))
    half = lambda x, n: F.zip_with(F.slice(x, 1, n), F.slice(x, n + 1, n), lambda p, q: p.bitwiseXOR(q))
    fold = lambda x, y: F.when(F.size(x) > F.size(y), half(x, F.size(y))).otherwise(x)
    differ = F.aggregate(F.zip_with(fold(F.col("of_a"), F.col("of_b")), fold(F.col("of_b"), F.col("of_a")),
                                    lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda s, x: s + x)
    close = save(pairs.join(of("a"), "a").join(of("b"), "b")
                 .where((100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b")))
                 .select("a", "b", "doc_a", "doc_b"), "close")
    chosen = save(close.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id")).distinct(), "chosen")
    texts = join_few(docs.select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "text"), chosen, "doc_id", "left_semi")
    sets = save(map_batches(texts.select("text"), _sets(size), "grp long, shingles array<long>"), "sets")
    left = sets.select(F.col("grp").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("grp").alias("b"), F.col("shingles").alias("of_b"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    return save(close.select("a", "b").join(right, "b").join(left, "a")
                .where(100 * both >= percent * (F.size("of_a") + F.size("of_b") - both)).select("a", "b").distinct(),
                "links")


def _mixed_runs(runs: DataFrame, found: DataFrame) -> DataFrame:
    """The groups in those runs that still hold several components."""
    members = (runs.select("shingle", F.explode(F.array("x", "first")).alias("x")).distinct()
               .join(found, F.col("x.grp") == found.node, "left")
               .select("shingle", "x", F.coalesce("component", "x.grp").alias("component")))
    mixed = (members.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low <> high").select("shingle"))
    return save(members.join(mixed, "shingle", "left_semi"), "members")


def _different_runs(members: DataFrame) -> DataFrame:
    """One of the runs that hold the same groups, the one whose shingle comes first in the common order.

    A passage gives all texts that share it the same run for each of its shingles.  If two sets
    can be similar by what follows a later shared shingle, they can by what follows an earlier one.
    """
    of = [F.bit_xor(F.xxhash64("x.grp", F.lit(k))) for k in (0, 1)]
    runs = members.groupBy("shingle").agg(F.struct(*of, F.count("*")).alias("groups"), F.sum("x.place").alias("place"))
    return members.join(runs.groupBy("groups").agg(F.min_by("shingle", F.struct("place", "shingle")).alias("shingle")),
                        "shingle", "left_semi")


def _pairs_left(members: DataFrame, bitmaps: DataFrame, percent: int) -> DataFrame:
    """Pairs ``x``, ``y`` of groups in one run but different components that can be similar.

    Many texts can share a passage and yet be too different.  Each entry has a bitmap of
    its whole set, folded to ``BITMAP_WORDS``, so the join itself leaves out most such pairs.
    """
    folded = F.transform(F.sequence(F.lit(0), F.lit(BITMAP_WORDS - 1)), lambda i: F.aggregate(
        F.filter("parities", lambda p, k: k % BITMAP_WORDS == i), F.lit(0).cast("long"), lambda s, p: s.bitwiseXOR(p)))
    words = [f"w{i}" for i in range(BITMAP_WORDS)]  # columns of their own: arrays take the join ten times as long
    of = bitmaps.select("set_key", folded.alias("bits"))
    members = save(members.join(of, F.col("x.grp") == F.col("set_key")).select(
        "shingle", "x", "component", *[F.col("bits")[i].alias(w) for i, w in enumerate(words)]), "members")
    others = members.select("shingle", F.col("x").alias("y"), F.col("component").alias("other"),
                            *[F.col(w).alias(f"of_y_{w}") for w in words])
    differ = " + ".join(f"bit_count({w} ^ of_y_{w})" for w in words)
    return (members.join(others, "shingle").where("component <> other and x.grp < y.grp").where(_can_be_similar(percent))
            .where(f"{100 + percent} * ({differ}) <= {100 - percent} * (x.n + y.n)").select("x", "y"))


def near_copy_components(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``doc_id, n_shingles, component_id, row_key`` for every row of ``docs`` (columns ``doc_id``, ``text``).

    Two documents are linked if 100 * intersection >= ``percent`` * union of their
    shingle sets; ``component_id`` is the smallest ``doc_id`` reachable by links.
    Null and empty texts and texts without words have an empty set and are linked
    with nothing: their component is their own id.  Repeated rows and repeated ids
    give a row each.  A null id takes the smallest id among its copies, else null.
    """
    return _components(docs, size, percent).drop("component")


def _components(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``near_copy_components`` with ``component``, which tells components apart whatever their ids; null without words."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    profiles = save(shingle_profiles(docs, size), "profiles")
    common = _common_shingles(spark, profiles)
    keys = profiles.select("doc_id", "row_key", "n_shingles", "set_key")
    entries = map_batches(docs.select("text"), _prefixes(size, percent, common), "shingle long, grp long, n_and_place long")
    run = Window.partitionBy("shingle").orderBy("n_and_place", "grp")
    beside = {"x": (F.col("grp"), F.col("n_and_place"))} | {
        name: (of("grp").over(run), of("n_and_place").over(run)) for name, of in (("first", F.first), ("before", F.lag))}
    entry = lambda name: F.struct(F.col(f"{name}_grp").alias("grp"), F.expr(f"int({name}_at >> 32)").alias("n"),
                                  F.expr(f"int({name}_at & 2147483647)").alias("place")).alias(name)
    runs = save(entries.select("shingle", *[c.alias(f"{name}_{part}") for name, of in beside.items()
                                            for part, c in zip(("grp", "at"), of)])
                .where("x_grp <> before_grp").select("shingle", *map(entry, beside)), "runs")
    pairs = save(runs.select("x", F.explode(F.array("first", "before")).alias("y")).where(_can_be_similar(percent))
                 .select(F.least("x.grp", "y.grp").alias("a"), F.greatest("x.grp", "y.grp").alias("b")).distinct(),
                 "pairs")

    bitmaps = save(profiles.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), "n_shingles", "parities")).alias("x"))
        .select("set_key", "x.*"), "bitmaps")
    links = _similar(pairs, docs, bitmaps, size, percent)
    found = save(connected_components(links), "components")

    for every_pair in (False, True):
        members = _mixed_runs(runs, found)
        if every_pair:
            rest = _pairs_left(_different_runs(members), bitmaps, percent)
        else:
            by_chance = Window.partitionBy("shingle").orderBy(F.xxhash64("shingle", "x.grp"))
            rest = members.select("x", "component", F.lag("x").over(by_chance).alias("y"),
                                  F.lag("component").over(by_chance).alias("other"))
            rest = rest.where("component <> other").where(_can_be_similar(percent))
        rest = save(rest.select(F.least("x.grp", "y.grp").alias("a"), F.greatest("x.grp", "y.grp").alias("b")).distinct()
                    .join(pairs, ["a", "b"], "left_anti"), "pairs")
        more = _similar(rest, docs, bitmaps, size, percent)
        if not more.isEmpty():
            pairs, links = pairs.union(rest), links.union(more)
            found = save(connected_components(links), "components")

    labelled = keys.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("least"))
    labelled = labelled.join(found, labelled.set_key == found.node, "left").select(
        "set_key", "least", F.coalesce("component", "set_key").alias("component"))
    least = labelled.groupBy("component").agg(F.min("least").alias("component_id"))
    labelled = labelled.join(least, "component").select("set_key", "component_id", "component")
    return keys.join(labelled, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        .alias("component_id"), "row_key", "component")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id, and of repeated rows one.

    Documents without words are not copies of anything and all stay.
    """
    found = save(_components(docs).where("n_shingles > 0"), "components")
    per_row = found.groupBy("component", "doc_id", "row_key").agg(F.count("*").alias("times"))
    best = per_row.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("kept"))
    judged = save(per_row.join(best, "component")
                  .select("row_key", "times", (F.col("kept.row_key") == F.col("row_key")).alias("kept"))
                  .where("not kept or times > 1"), "judged")
    rows = join_few(docs.select(F.struct("*").alias("doc"), row_key()), judged, "row_key", "left")
    repeated = rows.where("kept").dropDuplicates(["row_key"])
    return rows.where("kept is null").union(repeated).select("doc.*")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy component of every document in the folder's ``documents`` table."""
    return near_copy_components(read_table(spark, folder, "documents"))
