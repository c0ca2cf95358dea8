"""Running a per-file Python helper inside Spark tasks with Arrow batches.

Used where a file's bytes need a parser Spark does not have (workbooks).  Files stay
spread over tasks; each task streams its output in bounded batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rawzone.session import ship_package

OUTPUT_BATCH_ROWS = 4096


def _batches(rows, schema_fields):
    buf = {f: [] for f in schema_fields}
    n = 0
    for row in rows:
        for f in schema_fields:
            buf[f].append(row.get(f))
        n += 1
        if n >= OUTPUT_BATCH_ROWS:
            yield buf
            buf = {f: [] for f in schema_fields}
            n = 0
    if n:
        yield buf


def file_mapper(row_fn, schema_ddl):
    """Wrap ``row_fn(path, content) -> iterable of dict`` as a ``mapInArrow`` function.

    Input batches carry ``path`` and ``content``; output rows are buffered into
    Arrow batches of at most ``OUTPUT_BATCH_ROWS`` rows.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    struct = StructType.fromDDL(schema_ddl)
    fields = struct.fieldNames()
    arrow_schema = to_arrow_schema(struct)

    def mapper(batches):
        import pyarrow as pa

        def rows():
            for batch in batches:
                paths = batch.column("path").to_pylist()
                contents = batch.column("content")
                for i, path in enumerate(paths):
                    content = contents[i].as_py()
                    yield from row_fn(path, content)

        for buf in _batches(rows(), fields):
            yield pa.RecordBatch.from_pydict(buf, schema=arrow_schema)

    return mapper


def map_files(files: DataFrame, row_fn, schema_ddl: str) -> DataFrame:
    """Rows that ``row_fn`` gives for each of ``files`` (``path``, ``content``), a batch or a stream."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(file_mapper(row_fn, schema_ddl), schema_ddl)
