"""Scoring landed files against their feed's history to catch broken drops early.

Each file gets a few shape features -- bytes, rows, payload width (keys per
row), share of empty payloads -- and each feature is compared with the same
feature over all of the feed's files (landing and archive) by a robust
z-score: ``(x - median) / (1.4826 * MAD)``.  Medians come from Spark's
percentile sketch (a partial aggregate), so the baseline costs two small
aggregations per feed however many files there are.  A file is flagged when
any feature is far off or its layout is not the feed's usual one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawzone.functions.paths import feed_folder

FEATURES = ["bytes", "rows", "width", "empty_share"]
MAD_SCALE = 1.4826
Z_FLAG = 3.5


def file_features(rows: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Per file: rows, mean payload width, empty-payload share, bytes (when listed)."""
    m = F.from_json("raw_row_variant", "map<string,string>")
    width = F.size(F.map_filter(m, lambda k, v: v.isNotNull()))
    per_file = rows.groupBy("feed", "path").agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.avg(width).alias("width"),
        F.avg(F.when(width == 0, 1.0).otherwise(0.0)).alias("empty_share"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("keys")))), "\u0001").alias("layout"))
    if files is not None:
        per_file = per_file.join(files.select("path", F.col("length").cast("double").alias("bytes")), "path", "left")
    else:
        per_file = per_file.withColumn("bytes", F.lit(None).cast("double"))
    return per_file


def with_layout_signature(rows: DataFrame) -> DataFrame:
    """Adds the payload's keys; a file's layout is the union of its rows' keys."""
    return rows.withColumn("keys", F.map_keys(F.from_json("raw_row_variant", "map<string,string>")))


def score_files(features: DataFrame) -> DataFrame:
    """Robust z-score per feature against the feed's files; ``score`` is the largest."""
    med = features.groupBy("feed").agg(*[F.percentile_approx(f, 0.5, 10000).alias(f"{f}_med") for f in FEATURES])
    dev = features.join(F.broadcast(med), "feed")
    mad = dev.groupBy("feed").agg(*[F.percentile_approx(F.abs(F.col(f) - F.col(f"{f}_med")), 0.5, 10000).alias(f"{f}_mad")
                                    for f in FEATURES])
    usual = (features.groupBy("feed", "layout").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("feed").agg(F.max_by("layout", "n").alias("usual_layout")))
    scored = dev.join(F.broadcast(mad), "feed").join(F.broadcast(usual), "feed")
    zs = []
    for f in FEATURES:
        spread = F.greatest(F.col(f"{f}_mad") * F.lit(MAD_SCALE), F.abs(F.col(f"{f}_med")) * F.lit(0.05), F.lit(1e-9))
        zs.append(((F.col(f) - F.col(f"{f}_med")) / spread).alias(f"{f}_z"))
    scored = scored.select("feed", "path", *FEATURES, (F.col("layout") != F.col("usual_layout")).alias("layout_changed"), *zs)
    score = F.greatest(*[F.coalesce(F.abs(F.col(f"{f}_z")), F.lit(0.0)) for f in FEATURES])
    return (scored.withColumn("score", score)
            .withColumn("flagged", (F.col("score") > Z_FLAG) | F.col("layout_changed")))


def file_anomaly_scores(landing_rows: DataFrame, archive: DataFrame, files: DataFrame) -> DataFrame:
    """Score landing files; archived files join the baseline but are not reported."""
    arch = archive.select(feed_folder(F.col("file_path")).alias("feed"), F.col("file_path").alias("path"),
                          "raw_row_variant")
    land = landing_rows.select("feed", "path", "raw_row_variant")
    feats = file_features(with_layout_signature(land.unionByName(arch)), files)
    landing_paths = land.select("path").distinct()
    return score_files(feats).join(landing_paths, "path")
