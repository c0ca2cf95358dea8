"""Feed rows without names, contacts and free text, for testers and outside analysts.

Senders shift columns, so no list of safe keys is trusted: every value that isn't a
plain number, month or date is replaced, whatever its key.  Equal values stay equal in
all feeds, so joins still work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawzone.functions.envelope import ENVELOPE_COLUMNS, ingestion_id, source_row_hash

#: Values that may be shown: numbers, months, and dates with or without midnight, between spaces.
PLAIN = r"^ *(?:[+-]?[0-9]+(?:\.[0-9]+)?|[0-9]{4}-[0-9]{2}(?:-[0-9]{2}(?: 00:00:00)?)?) *\z"

_TEXT = r'"(?:[^"\\]++|\\.)*+"'
_PAIR = rf'({_TEXT})(: ?)({_TEXT}|[^",{{}}\[\] ]++)'


def mask_payload(payload: Column, secret: str) -> Column:
    """``payload`` with each value but plain ones as SHA-256 of ``secret`` and the value's text, in hex.

    Keys, nulls, their order and the separators stay.  Values are those of a feed's payload: text or null.
    """
    values = F.from_json(F.concat(F.lit("["), F.array_join(F.regexp_extract_all(payload, F.lit(_PAIR), F.lit(3)), ","), F.lit("]")),
                         "array<string>")
    pairs = F.arrays_zip(F.regexp_extract_all(payload, F.lit(_PAIR), F.lit(1)).alias("key"),
                         F.regexp_extract_all(payload, F.lit(_PAIR), F.lit(2)).alias("colon"),
                         F.regexp_extract_all(payload, F.lit(_PAIR), F.lit(3)).alias("stored"), values.alias("value"))

    def masked(pair: Column) -> Column:
        hidden = F.concat(F.lit('"'), F.sha2(F.concat(F.lit(secret), pair["value"]), 256), F.lit('"'))
        shown = pair["value"].isNull() | pair["value"].rlike(PLAIN)
        return F.concat(pair["key"], pair["colon"], F.when(shown, pair["stored"]).otherwise(hidden))

    # Taken from the payload, not from ``pairs``: a function of array elements would extract them all again for each.
    comma = F.when(F.regexp_extract(payload, _PAIR, 2) == ": ", ", ").otherwise(",")
    members = F.call_function("array_join", F.transform(pairs, masked), comma)
    return F.concat(F.lit("{"), F.coalesce(members, F.lit("")), F.lit("}"))


def mask_rows(rows: DataFrame, secret: str) -> DataFrame:
    """``feed`` and the envelope columns of ``rows``, with masked payloads and ids and hashes made from them."""
    masked = rows.withColumn("raw_row_variant", mask_payload(F.col("raw_row_variant"), secret))
    return (masked.withColumn("source_row_hash", source_row_hash()).withColumn("ingestion_id", ingestion_id())
            .select("feed", *ENVELOPE_COLUMNS))


def write_masked_tables(rows: DataFrame, secret: str, dest: str) -> DataFrame:
    """Write ``mask_rows`` as one table per feed, the folders ``feed=<name>`` of ``dest``; returns all of them."""
    masked = mask_rows(rows, secret)
    masked.write.mode("errorifexists").partitionBy("feed").parquet(dest)
    return masked.sparkSession.read.schema(masked.schema).parquet(dest).select(*masked.columns)
