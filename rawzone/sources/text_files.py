"""CSV and JSON Lines files read with Spark's native readers, layout by layout.

Spark binds CSV fields by position, so one schema for a folder whose senders
reorder, add or rename columns would silently swap values.  Instead each file's
own header decides its keys:

1. ``header_lines`` finds the first non-blank line of every file -- from the
   file's first bytes in executor tasks, or with Spark's text reader where
   Arrow cannot open the storage -- one short line per file.
2. Files with the same header line form a layout group; the driver sees only the
   distinct header lines and the paths of the files being loaded.
3. Each group is read with the native CSV reader under an all-text schema named
   by the header (``header=true`` skips the header record), and every row is
   packed into a compact payload in the same projection.

JSON Lines binds by key, so one read with the union of the files' keys is
enough.  Values stay text: ``007`` and ``1.50`` survive, and numbers, booleans
and nested objects keep their source text.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawzone.functions.envelope import pack_row_json, quote_name
from rawzone.functions.paths import escape_glob, plain_path, strip_scheme
from rawzone.session import ship_package

# Reader options every CSV feed shares: a header line, every value text,
# RFC 4180 quoting (doubled quotes inside quoted fields), and quoted fields that
# may span lines.  Empty fields are null; short rows are padded with nulls and
# surplus fields are dropped (Spark's PERMISSIVE mode).
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}

BOM = "\ufeff"

COLUMNS_DDL = "source_path string, columns array<string>"

LOADED_DDL = ("file_path string, raw_row_variant string, modification_time timestamp, "
              "split_start bigint, row_seq bigint, source_path string")


def parse_header_line(line: str) -> list[str]:
    """Split one CSV header line into raw field texts (byte-order mark removed)."""
    if line.startswith(BOM):
        line = line[len(BOM):]
    rows = list(csv.reader(io.StringIO(line), delimiter=",", quotechar='"', doublequote=True))
    return rows[0] if rows else []


def header_names(fields: list[str], case_sensitive: bool = False) -> list[str]:
    """Column names Spark's CSV reader gives a header row.

    An empty name becomes ``_c<position>``; a repeated name (compared ignoring
    case unless ``case_sensitive``) gets its 0-based position appended.  Case is
    otherwise kept.  Where that gives a name twice (``a,a,a1``), which Spark
    refuses, the later column gets its position appended once more.
    """
    norm = (lambda s: s) if case_sensitive else (lambda s: s.lower())
    counts: dict[str, int] = {}
    for f in fields:
        if f:
            counts[norm(f)] = counts.get(norm(f), 0) + 1
    out, taken = [], set()
    for i, f in enumerate(fields):
        name = f"_c{i}" if not f else f"{f}{i}" if counts[norm(f)] > 1 else f
        while norm(name) in taken:
            name += str(i)
        taken.add(norm(name))
        out.append(name)
    return out


def _case_sensitive(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.caseSensitive", "false").lower() == "true"


def _read_paths(paths: list[str]) -> list[str]:
    return [escape_glob(strip_scheme(p)) for p in paths]


def discover_csv_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """First non-blank line of every file: ``file_path`` (URI), ``header_line``.

    Only the file's first split can hold its first line; within that split the
    text reader returns lines in order, so the smallest row id is the first.
    """
    lines = (spark.read.text(_read_paths(paths))
             .select("value", F.col("_metadata.file_path").alias("file_path"),
                     F.col("_metadata.file_block_start").alias("block_start"))
             .where((F.col("block_start") == 0) & (F.col("value") != ""))
             .withColumn("line_no", F.monotonically_increasing_id()))
    return lines.groupBy("file_path").agg(F.min_by("value", "line_no").alias("header_line"))


HEAD_BYTES = 64 * 1024


def _open_fs(path: str):
    """Arrow file system and inner path for a plain path (``file:`` scheme allowed)."""
    from pyarrow import fs as pafs

    if path.startswith("file:") or path.startswith("/"):
        local = path[len("file:"):] if path.startswith("file:") else path
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    return pafs.FileSystem.from_uri(path)


def _first_lines(batches):
    """First non-blank line of each file, read from its first bytes only."""
    import pyarrow as pa

    for batch in batches:
        out_paths, out_lines = [], []
        for path in batch.column("path").to_pylist():
            filesystem, inner = _open_fs(path)
            data = b""
            with filesystem.open_input_stream(inner) as stream:
                while True:
                    chunk = stream.read(HEAD_BYTES)
                    data += chunk
                    text = data.decode("utf-8", errors="ignore")
                    lines = [ln for ln in text.replace("\r\n", "\n").replace("\r", "\n").split("\n")]
                    complete = lines[:-1] if chunk else lines
                    found = next((ln for ln in complete if ln != "" and ln != BOM), None)
                    if found is not None or not chunk:
                        break
            out_paths.append(inner if isinstance(filesystem, type(_local_fs())) else path)
            out_lines.append(found[len(BOM):] if found is not None and found.startswith(BOM) else found)
        yield pa.RecordBatch.from_pydict({"plain_path": out_paths, "header_line": out_lines})


def _local_fs():
    from pyarrow import fs as pafs
    return pafs.LocalFileSystem()


def _ranged_reads_work(path: str) -> bool:
    try:
        filesystem, inner = _open_fs(path)
        filesystem.get_file_info(inner)
        return True
    except Exception:  # storage this Arrow build cannot open
        return False


def discover_csv_headers_ranged(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Header lines read from each file's first bytes in executor tasks (no full scan)."""
    n = max(1, min(len(paths), spark.sparkContext.defaultParallelism))
    ship_package(spark)
    listing = spark.createDataFrame([(p,) for p in paths], "path string").repartition(n)
    return listing.mapInArrow(_first_lines, "plain_path string, header_line string").where("header_line IS NOT NULL")


def header_lines(spark: SparkSession, paths: list[str], method: str = "auto") -> DataFrame:
    """``source_path`` (plain) and ``header_line`` of every file that has one.

    ``method='ranged'`` reads only each file's first bytes through Arrow's
    file systems; ``'scan'`` uses Spark's text reader over whole files (works
    on any storage Spark can read); ``'auto'`` picks ranged reads when Arrow can
    open the files.
    """
    if method == "auto":
        method = "ranged" if paths and _ranged_reads_work(paths[0]) else "scan"
    if method == "ranged":
        return discover_csv_headers_ranged(spark, paths).withColumnRenamed("plain_path", "source_path")
    return discover_csv_headers(spark, paths).select(plain_path(F.col("file_path")).alias("source_path"), "header_line")


def csv_columns(spark: SparkSession, paths: list[str], method: str = "auto") -> DataFrame:
    """``source_path`` (plain) and the ``columns`` that each file's header names, in file order.

    Each distinct header line is named once; files without one are left out.
    """
    if not paths:
        return spark.createDataFrame([], COLUMNS_DDL)
    lines = header_lines(spark, paths, method).persist()
    case_sensitive = _case_sensitive(spark)
    named = [(r["header_line"], header_names(parse_header_line(r["header_line"]), case_sensitive))
             for r in lines.select("header_line").distinct().collect()]
    names = spark.createDataFrame(named, "header_line string, columns array<string>")
    return lines.join(F.broadcast(names), "header_line").select("source_path", "columns")


def json_columns(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``source_path`` (plain) and the distinct keys of the file's complete-object lines, in code-point order."""
    if not paths:
        return spark.createDataFrame([], COLUMNS_DDL)
    keys = (spark.read.text(_read_paths(paths))
            .select(plain_path(F.col("_metadata.file_path")).alias("source_path"),
                    F.explode(F.json_object_keys("value")).alias("k")))
    return keys.groupBy("source_path").agg(F.array_sort(F.collect_set("k")).alias("columns"))


def csv_layout_groups(columns: DataFrame) -> "dict[tuple, list[str]]":
    """Column names -> plain paths of the files that have them, from a table like ``csv_columns``."""
    groups: dict[tuple, list[str]] = {}
    for r in columns.orderBy("source_path").collect():
        if r["columns"]:
            groups.setdefault(tuple(r["columns"]), []).append(r["source_path"])
    return groups


def all_text_schema(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def read_csv_layout(spark: SparkSession, paths: list[str], names, options: dict | None = None) -> DataFrame:
    """Files sharing one header, read natively under an all-text schema."""
    opts = dict(CSV_READ_OPTIONS)
    opts.update(options or {})
    return spark.read.schema(all_text_schema(names)).options(**opts).csv([escape_glob(p) for p in paths])


def _with_file_columns(df: DataFrame, payload) -> DataFrame:
    return df.select(
        F.col("_metadata.file_path").alias("file_path"),
        payload.alias("raw_row_variant"),
        F.col("_metadata.file_modification_time").alias("modification_time"),
        # Row order inside a file: splits by offset, rows of one split in order.
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("row_seq"),
        plain_path(F.col("_metadata.file_path")).alias("source_path"),
    )


#: Files from this size on are split over tasks if each of their lines is a whole record.
SPLIT_BYTES = 256 << 20

# A line that reads the same alone as within its file: fields without quotes, or quoted
# from end to end, no carriage return but before the line feed, and not only white space.
_FIELD = r'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r]*+)'
WHOLE_RECORD = rf"^(?=\r?$|.*[^\s]){_FIELD}(?:,{_FIELD})*+\r?$"


def splittable(spark: SparkSession, paths: list[str]) -> set[str]:
    """Those of the files in which no record spans lines, so that tasks can share them."""
    if not paths:
        return set()
    odd = (spark.read.option("lineSep", "\n").text([escape_glob(p) for p in paths])
           .where(~F.col("value").rlike(WHOLE_RECORD)).select(plain_path(F.col("_metadata.file_path")).alias("p"))
           .distinct())
    return set(paths) - {r["p"] for r in odd.collect()}


def load_csv_files(spark: SparkSession, paths: list[str], options: dict | None = None,
                   sizes: dict[str, int] | None = None, split_bytes: int = SPLIT_BYTES,
                   columns: DataFrame | None = None) -> DataFrame:
    """Compact payloads of every data record of the given CSV files.

    Columns: ``file_path`` (percent-encoded URI), ``raw_row_variant``,
    ``modification_time`` and the row-order columns.  Files without a header
    line give no rows.  A file is read by one task, because a quoted field may
    span lines; with ``sizes`` (plain path -> bytes, e.g. from the file listing),
    files of ``split_bytes`` or more are looked through first, and those in
    which none does are split.  The rows are the same.  ``columns`` holds the files'
    layouts if they are known (see ``csv_columns``).
    """
    sizes = {strip_scheme(k): v for k, v in (sizes or {}).items()}
    parts = []
    groups = csv_layout_groups(csv_columns(spark, paths) if columns is None else columns)
    split = splittable(spark, [p for group in groups.values() for p in group if sizes.get(p, 0) >= split_bytes])
    for names, group_paths in groups.items():
        for multi_line, some in (("true", [p for p in group_paths if p not in split]),
                                 ("false", [p for p in group_paths if p in split])):
            if some:
                rows = read_csv_layout(spark, some, names, {"multiLine": multi_line, **(options or {})})
                parts.append(_with_file_columns(rows, pack_row_json(names)))
    return _union_all(spark, parts)


def _union_all(spark: SparkSession, parts: list[DataFrame], ddl: str = LOADED_DDL) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], ddl)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_jsonl_files(spark: SparkSession, paths: list[str], columns: DataFrame | None = None) -> DataFrame:
    """Compact payloads of every non-blank line of the given JSON Lines files.

    A line that is not a complete JSON object reads as all nulls and packs to
    ``{}``.  Same columns and ``columns`` as :func:`load_csv_files`.
    """
    if not paths:
        return _union_all(spark, [])
    columns = json_columns(spark, paths) if columns is None else columns
    keys = sorted(r["k"] for r in columns.select(F.explode("columns").alias("k")).distinct().collect())
    df = spark.read.schema(all_text_schema(keys)).option("mode", "PERMISSIVE").json(_read_paths(paths))
    payload = pack_row_json(keys) if keys else F.lit("{}")
    return _with_file_columns(df, payload)


# Quoted fields, whose commas separate nothing.
_QUOTED_FIELD = r'(?<=^|,)"[^"]*+(?:""[^"]*+)*+"'


def csv_records(spark: SparkSession, columns: DataFrame) -> DataFrame:
    """Every data record of the files in ``columns`` (see ``csv_columns``), with what the reader found broken.

    ``source_path``; ``row_seq``, which grows within a file; ``lines``, how many non-empty
    lines it takes; ``header_fields``; for a record with fewer or more fields than the
    header also ``fields`` and ``record``, its text.
    """
    parts = []
    for names, paths in csv_layout_groups(columns).items():
        broken = "_record"
        while broken in names:
            broken += "_"
        schema = all_text_schema([*names, broken])
        rows = (spark.read.schema(schema).options(**CSV_READ_OPTIONS, columnNameOfCorruptRecord=broken)
                .csv([escape_glob(p) for p in paths]))
        text = F.coalesce(F.col(broken), F.concat(F.lit('"'), F.concat_ws('","', *[
            F.coalesce(quote_name(n), F.lit("")) for n in names]), F.lit('"')))
        commas = F.regexp_count(F.regexp_replace(broken, _QUOTED_FIELD, ""), F.lit(","))
        parts.append(rows.select(
            plain_path(F.col("_metadata.file_path")).alias("source_path"), F.monotonically_increasing_id().alias("row_seq"),
            F.regexp_count(text, F.lit(r"[^\r\n]+")).alias("lines"), F.lit(len(names)).alias("header_fields"),
            (commas + 1).alias("fields"), F.col(broken).alias("record")))
    return _union_all(spark, parts, "source_path string, row_seq bigint, lines int, header_fields int, fields int, record string")


def file_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Every line of text files: ``source_path``, ``line_number`` from 1 and ``line``, without its end."""
    if not paths:
        return spark.createDataFrame([], "source_path string, line_number int, line string")
    lines = spark.read.option("lineSep", "\n").text([escape_glob(p) for p in paths]).select(
        plain_path(F.col("_metadata.file_path")).alias("source_path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.regexp_replace("value", "\r$", "").alias("line"))
    order = Window.partitionBy("source_path").orderBy("split", "at")
    return lines.select("source_path", F.row_number().over(order).alias("line_number"), "line")


def scan_csv_declared(spark: SparkSession, paths: list[str], declared: list[str],
                      options: dict | None = None) -> DataFrame:
    """CSV files read under a declared all-text schema, fields bound by header name.

    Each declared column takes the field under the header of the same name,
    ignoring case (the first such header); a column the file lacks is null and
    extra file columns are dropped.  Values are never converted.  Adds
    ``file_path`` (URI).
    """
    parts = []
    for names, group_paths in csv_layout_groups(csv_columns(spark, paths)).items():
        by_lower: dict[str, str] = {}
        for n in names:
            by_lower.setdefault(n.lower(), n)
        df = read_csv_layout(spark, group_paths, names, options)
        cols = [(F.col(quote_name(by_lower[d.lower()])) if d.lower() in by_lower else F.lit(None).cast("string")).alias(d)
                for d in declared]
        parts.append(df.select(*cols, F.col("_metadata.file_path").alias("file_path")))
    if not parts:
        return spark.createDataFrame([], all_text_schema(declared).add("file_path", T.StringType()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scan_jsonl_declared(spark: SparkSession, paths: list[str], declared: list[str]) -> DataFrame:
    """JSON Lines under a declared all-text schema; keys match exactly, no inference.

    Strings are decoded; numbers, booleans and nested objects keep their source
    text; a line that is not a complete object reads as all nulls.  Adds
    ``file_path`` (URI).
    """
    df = spark.read.schema(all_text_schema(declared)).option("mode", "PERMISSIVE").json(_read_paths(paths))
    return df.select(*[F.col(quote_name(d)) for d in declared], F.col("_metadata.file_path").alias("file_path"))
