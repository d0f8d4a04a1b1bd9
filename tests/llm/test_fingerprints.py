"""Order MinHash: next texts, equal texts, edits and moves."""

from __future__ import annotations

from pyspark.sql import functions as F

from encore.llm.fingerprints import compare_edited, likeness, order_minhash, with_next_text
from tests.llm.conftest import ODD


def test_next_text_by_descending_id(documents):
    rows = [(i * i, f"text {i}") for i in range(60)]
    for block_bytes in (1 << 20, 50):
        pairs = with_next_text(documents(rows), block_bytes).where("not guest").collect()
        assert {r["text"]: r["next_text"] for r in pairs} == {f"text {i}": f"text {(i - 1) % 60}" for i in range(60)}


def test_edited_copies(documents):
    words = [f"w{i}" for i in range(900)]
    rows = ODD + [(100 + i, " ".join(words[90 * i:90 * i + 90])) for i in range(9)] + [(200, None)]
    out = compare_edited(documents(rows), block_bytes=900).collect()
    assert len(out) == len(rows)
    by = {r["doc_id"]: r for r in out}
    text = rows[-3][1]
    assert by[107]["edited"] == text[:len(text) - len(text) // 2] + rows[-4][1][:len(text) // 2]
    assert all(0 <= r[c] <= 1 for r in out for c in ("near_edited", "near_next"))
    assert all(by[i]["near_edited"] > by[i]["near_next"] for i in range(101, 109))
    assert by[200]["n_chars"] == 0 and by[200]["edited"] == "" and by[1]["signature"] == by[2]["signature"]
    only = compare_edited(documents([(5, "alone here")])).first()
    assert only["edited"] == "alonealone" and only["near_next"] == 1
    assert compare_edited(documents([])).count() == 0


def test_order_and_repeats_count(spark):
    a, b = [f"a{i}" for i in range(200)], [f"b{i}" for i in range(200)]
    texts = {"same": a + b, "moved": b + a, "twice": a + b + a, "other": [f"c{i}" for i in range(400)]}
    df = spark.createDataFrame([(k, " ".join(v)) for k, v in texts.items()], "name string, text string")
    signed = order_minhash(df, ["name"]).withColumnRenamed("signature", "s")
    base = signed.where("name = 'same'").select(F.col("s").alias("base"))
    near = {r["name"]: r["near"] for r in signed.join(F.broadcast(base)).select("name", likeness(F.col("s"), F.col("base")).alias("near")).collect()}
    assert near["same"] == 1 and near["other"] == 0
    assert 0.2 < near["moved"] < 0.9 and 0.1 < near["twice"] < 1
