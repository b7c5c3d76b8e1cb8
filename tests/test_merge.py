"""Upserts: a small batch writes little, readers keep what they saw, and compaction changes nothing."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from quarry.operators import merge
from quarry.sources.workspace import Workspace


def _latest(rows):
    return rows.where("id is not null").groupBy("id").agg(F.max(F.struct("version", "value")).alias("w")).select("id", "w.*")


def _bytes(folder: str) -> int:
    return sum(p.stat().st_size for p in Path(folder.removeprefix("file:")).rglob("*.parquet"))


def test_small_batch_over_all_keys_writes_its_own_size(spark):
    ws = Workspace.create(spark, "merges")
    rows = spark.range(200_000).select("id", F.lit(1).alias("version"), F.sha2(F.col("id").cast("string"), 256).alias("value"))
    table = merge.merge_into(ws, "t", rows, "id", _latest)
    before, size = table, _bytes(ws.path("t"))
    batch = rows.where("id % 1000 = 0").withColumn("version", F.lit(2)).withColumn("value", F.lit("new"))
    odd = spark.createDataFrame([(None, 3, "no key"), (5, 0, "late"), (-1, 1, "added"), (-1, 1, "added")], "id long, version int, value string")
    table = merge.merge_into(ws, "t", batch.unionByName(odd), "id", _latest)
    assert _bytes(ws.path("t")) - size < size / 50
    assert table.count() == 200_001 and table.where("value = 'new'").count() == 200 and table.where("id = 5").first().version == 1
    assert before.where("value = 'new'").count() == 0  # still reads what it was made from


def test_many_merges_and_compaction(spark, monkeypatch):
    monkeypatch.setattr(merge, "MOST_CHANGES", 3)
    ws, all_rows = Workspace.create(spark, "compaction"), None
    for n in range(5):
        batch = spark.range(n * 10, n * 10 + 30).select("id", F.lit(n).alias("version"), F.lit(f"v{n}").alias("value"))
        all_rows = batch if all_rows is None else all_rows.unionByName(batch)
        table = merge.merge_into(ws, "t", batch, "id", _latest, compact_share=100)
        assert sorted(table.collect()) == sorted(_latest(all_rows).collect())
    assert len(list(Path(ws.path("t").removeprefix("file:")).iterdir())) == 2
