"""Mapping free-form submission headers to a common set of fields.

Senders name the same thing differently (``Est Prem``, ``Quoted Premium``).
For every header name seen in the folder we learn two things from the data:
its words (split, lower-cased, common abbreviations expanded) and the kind of
values under it (number, date, e-mail, short code or free text, by majority).
A header is matched to the common field sharing most of its words, with a
bonus when the value kind agrees.  Words are joined to field keywords with an
equi-join on the word, so the work grows with the headers, not with
headers x fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Common fields of a new-business submission: (field, keywords, expected value kind).
COMMON_FIELDS = [
    ("insured_name", ["insured", "account", "name", "client", "company", "applicant"], "text"),
    ("premium", ["premium", "quoted", "estimated", "amount", "price"], "number"),
    ("line_of_business", ["segment", "line", "business", "lob", "coverage"], "text"),
    ("effective_date", ["effective", "inception", "start", "date"], "date"),
    ("agency_code", ["agency", "agent", "producer"], "code"),
    ("territory", ["territory", "state", "region", "nation", "country"], "code"),
    ("reference_no", ["reference", "number", "id", "submission"], "code"),
    ("contact_email", ["email", "mail", "contact", "broker"], "email"),
    ("source_system", ["source", "system", "channel"], "text"),
]

# Abbreviations found in headers, with the word they stand for.
ABBREVIATIONS = {"prem": "premium", "est": "estimated", "eff": "effective", "ref": "reference", "no": "number",
                 "num": "number", "nbr": "number", "amt": "amount", "acct": "account", "terr": "territory",
                 "sys": "system", "src": "source", "agt": "agent", "dt": "date"}

MIN_SCORE = 0.5


def value_kind(v):
    t = F.trim(v)
    return (F.when(t.rlike(r"^[+-]?\$?[0-9][0-9,]*(\.[0-9]+)?%?$") & ~t.rlike(r"^0[0-9]+$"), "number")
            .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$|^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), "date")
            .when(t.rlike(r"^[^@\s]+@[^@\s]+\.[^@\s]+$"), "email")
            .when(t.rlike(r"^[A-Za-z0-9-]{1,12}$"), "code")
            .otherwise("text"))


def header_profiles(cells: DataFrame) -> DataFrame:
    """Per header name: files, non-null values and the majority value kind.

    ``cells`` has ``path``, ``name`` and ``value`` (one row per data cell).
    """
    kinds = (cells.where(F.col("value").isNotNull() & (F.trim("value") != ""))
             .groupBy("name", value_kind(F.col("value")).alias("kind")).agg(F.count(F.lit(1)).alias("n")))
    majority = kinds.groupBy("name").agg(F.max_by("kind", "n").alias("value_kind"), F.sum("n").alias("values"))
    files = cells.groupBy("name").agg(F.count_distinct("path").alias("files"))
    return files.join(majority, "name", "left")


def header_words(name):
    words = F.split(F.lower(F.regexp_replace(name, r"([a-z])([A-Z])", "$1 $2")), r"[^a-z0-9]+")
    words = F.filter(words, lambda w: w != "")
    mapping = F.create_map(*[x for k, v in ABBREVIATIONS.items() for x in (F.lit(k), F.lit(v))])
    return F.transform(words, lambda w: F.coalesce(F.element_at(mapping, w), w))


def match_folder_headers(spark: SparkSession, files: DataFrame, landing_root: str) -> DataFrame:
    """Match the headers of a folder of CSV and workbook submissions."""
    from rawzone.operators.mixed import mixed_rows

    rows = mixed_rows(spark, files, landing_root)
    cells = rows.select("path", F.explode(F.from_json("raw_row_variant", "map<string,string>")).alias("name", "value"))
    return match_headers(spark, cells)


def match_headers(spark: SparkSession, cells: DataFrame) -> DataFrame:
    """Best common field for every header name, with its score and evidence."""
    profiles = header_profiles(cells).withColumn("words", F.array_distinct(header_words(F.col("name"))))
    keywords = spark.createDataFrame([(f, k, kind) for f, ks, kind in COMMON_FIELDS for k in ks],
                                     "field string, word string, field_kind string")
    hits = (profiles.select("name", "value_kind", F.size("words").alias("n_words"), F.explode("words").alias("word"))
            .join(F.broadcast(keywords), "word")
            .groupBy("name", "field", "field_kind", "value_kind", "n_words").agg(F.count(F.lit(1)).alias("shared")))
    scored = hits.withColumn(
        "score", (F.col("shared") / F.col("n_words"))
        + F.when(F.col("value_kind") == F.col("field_kind"), F.lit(0.5)).otherwise(F.lit(0.0)))
    w = Window.partitionBy("name").orderBy(F.col("score").desc(), "field")
    best = scored.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("name", "field", "score")
    return (profiles.join(best, "name", "left")
            .select("name", F.when(F.col("score") >= MIN_SCORE, F.col("field")).alias("field"),
                    F.round(F.coalesce("score", F.lit(0.0)), 3).alias("score"), "value_kind", "files", "values"))


def typed_submissions(spark: SparkSession, rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Submission rows as common, typed fields, whatever each sender called them.

    ``rows`` are submission payloads (``raw_row_variant``, ``file_path``,
    ``ingestion_id``); ``matches`` is the header map from :func:`match_headers`.
    The header map is small (one row per distinct header name) and is applied
    as a literal map; where several headers of a row map to one field, the
    best-scoring header with a value wins.
    """
    from rawzone.functions.typed import to_date, to_decimal

    pairs = [(r["name"], r["field"], float(r["score"])) for r in
             matches.where(F.col("field").isNotNull()).select("name", "field", "score").collect()]
    if not pairs:
        return rows.select(*[F.lit(None).cast("string").alias(f) for f, _, _ in COMMON_FIELDS], "ingestion_id", "file_path")
    field_of = F.create_map(*[x for n, f, _ in pairs for x in (F.lit(n), F.lit(f))])
    score_of = F.create_map(*[x for n, _, sc in pairs for x in (F.lit(n), F.lit(sc))])
    entries = F.map_entries(F.from_json("raw_row_variant", "map<string,string>"))
    tagged = F.transform(entries, lambda e: F.struct(
        (-F.element_at(score_of, e["key"])).alias("rank"), F.element_at(field_of, e["key"]).alias("field"),
        e["value"].alias("value")))
    usable = F.array_sort(F.filter(tagged, lambda t: t["field"].isNotNull() & t["value"].isNotNull()))
    parsed = rows.select("ingestion_id", "file_path", usable.alias("_t"))

    def pick(field):
        return F.get(F.filter("_t", lambda t: t["field"] == F.lit(field)), 0)["value"]

    kinds = {f: k for f, _, k in COMMON_FIELDS}
    cols = []
    for f, _, _ in COMMON_FIELDS:
        v = pick(f)
        if kinds[f] == "number":
            v = to_decimal(F.regexp_replace(v, r"[$,]", ""), 14, 2)
        elif kinds[f] == "date":
            v = to_date(v, allow_midnight_time=True)
        cols.append(v.alias(f))
    return parsed.select(*cols, "ingestion_id", "file_path")
