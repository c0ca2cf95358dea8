"""rawzone: raw-layer ("bronze") file ingestion on Apache Spark.

Landing folders receive CSV, JSON Lines and Excel workbook files from carriers
and partners.  Every feed packs each data row of its files into one key-sorted
JSON string and appends it, with its source file, load time, a deterministic
64-bit id and a SHA-256 content hash, to a five-column table.  Around that core
the package offers layout discovery, typed views over payloads, reconciliation
and audit jobs, and monitoring reports -- all as Spark DataFrame jobs.
"""

from rawzone.functions.envelope import (
    ENVELOPE_COLUMNS,
    envelope,
    extracted_at,
    ingestion_id,
    pack_row_json,
    source_row_hash,
)

__all__ = [
    "ENVELOPE_COLUMNS",
]
