import hashlib

import xxhash
from pyspark.sql import functions as F

from rawzone.functions.envelope import envelope, pack_row_json

# Known (payload, path) -> (id, hash) pairs for the envelope formulas.
GOLDEN = [
    ('{"amt":"1.50","id":"007"}', "file:/landing/a.csv", -7843496313288547737,
     "3bd7aea15804bf174e2877e06e9515cace84f16bc153848059ca267e26a59f05"),
    ('{"amt":"1.50","id":"007"}', "file:/landing/b.csv", 6743147556853998249,
     "3bd7aea15804bf174e2877e06e9515cace84f16bc153848059ca267e26a59f05"),
    ('{"amt": "1.50", "id": "007"}', "file:/landing/a.xlsx", -9026601389655624240,
     "3506beb275e19e0714c1757b1267b0c7970234585f9f9f93d265ee070b269bab"),
    ("{}", "file:/landing/a.csv", -879651986693679340,
     "44136fa355b3678a1146ad16f7e8649e94fb4fc21fe77e8310c060f61caaff8a"),
    ('{"name":"é"}', "file:/landing/a.csv", -6626634364394962106,
     "2f16b8477146a1b2ba7d6bb7cf7c9979c191cc2838a107dbf5f0d920b4cb3ba1"),
    ('{"name": "\\u00e9", "note": null}', "file:/landing/a.xlsx", -2075348988868799614,
     "0df38e0a1c879cc2e361ebe5746119b4276197cc913c501bbfddafbdee350860"),
]


def _signed(u: int) -> int:
    return u - (1 << 64) if u >= 1 << 63 else u


def test_pack_sorts_by_code_point_and_omits_nulls(spark):
    names = ["é", "b", "col_2", "A", "_x", "col_10", "Z", "Pol.No"]
    row = {n: f"v{i}" for i, n in enumerate(names)}
    row["b"] = None
    df = spark.createDataFrame([tuple(row[n] for n in names)], ", ".join(f"`{n}` string" for n in names))
    payload = df.select(pack_row_json(names)).first()[0]
    keys = [k for k in sorted(names) if k != "b"]
    assert payload == "{" + ",".join(f'"{k}":"{row[k]}"' for k in keys) + "}"
    assert df.select(pack_row_json(["b"])).first()[0] == "{}"


def test_source_column_named_file_path_stays_in_payload(spark):
    df = spark.createDataFrame([("x", "/real/path")], "file_path string, src string")
    rows = df.select(pack_row_json(["file_path"]).alias("p"), F.col("src"))
    out = envelope(rows, "p", "src").first()
    assert out["raw_row_variant"] == '{"file_path":"x"}'
    assert out["file_path"] == "/real/path"


def test_canonical_order_and_file_path(spark, tmp_path):
    from rawzone.functions.envelope import canonical_order, with_file_path
    df = spark.createDataFrame([(1, 2, 3, 4)], "`b` int, `A` int, `_x` int, `é` int")
    assert canonical_order(df).columns == ["A", "_x", "b", "é"]
    p = tmp_path / "a b.csv"
    p.write_text("id\n1\n")
    read = with_file_path(spark.read.option("header", True).csv(str(p)))
    assert read.first()["file_path"].endswith("/a%20b.csv")
