"""Readers, writers and catalog helpers round-trip their data."""

from __future__ import annotations

import os
import uuid

from quarry.sources.catalog import managed_table_sink, preview, table_or_empty, values_seed
from quarry.sources.files import csv_scan, csv_write, json_scan_inferred, json_scan_typed, parquet_write


def test_json_scans(spark, scratch):
    path = os.path.join(scratch, "business.json")
    # made-up JSON lines for the test: an extra nested field, a missing id, a wrong type, a broken line
    with open(path, "w") as f:
        f.write('{"business_id": "a", "name": "A", "stars": 4.5, "extra": {"x": 1}}\n')
        f.write('{"name": "no id", "stars": "high"}\n')
        f.write('not json\n')
    typed = {r.name: r for r in json_scan_typed(spark, path, "business_id string, name string, stars double").collect()}
    assert typed["A"].stars == 4.5 and typed["no id"].business_id is None and typed["no id"].stars is None
    inferred = json_scan_inferred(spark, path)
    assert {"business_id", "extra", "_corrupt_record"} <= set(inferred.columns)
    assert inferred.count() == 3


def test_csv_and_parquet_writers(spark, scratch):
    df = spark.createDataFrame([(1, "a,b", 2.5), (2, None, None)], "id long, s string, x double")
    csv_write(df, os.path.join(scratch, "c"))
    back = csv_scan(spark, os.path.join(scratch, "c"))
    assert back.count() == 2 and dict(back.dtypes)["id"] in ("int", "bigint")
    parquet_write(df, os.path.join(scratch, "p"), partition_by=["id"])
    assert spark.read.parquet(os.path.join(scratch, "p")).count() == 2


def test_catalog_helpers(spark):
    name = f"default.t_{uuid.uuid4().hex[:8]}"
    assert table_or_empty(spark, name, "k int").count() == 0
    managed_table_sink(spark.createDataFrame([(1,), (2,)], "k int"), name)
    assert values_seed(spark, [(3,)], "k int", table=name).count() == 3
    assert table_or_empty(spark, name, "k int").count() == 3
    schema_text, head = preview(spark.table(name), 2, order_by=["k"])
    assert "k: integer" in schema_text and [r.k for r in head.collect()] == [1, 2]


def test_publish_replaces_a_table_from_a_plan_that_reads_it(spark):
    import glob

    from pyspark.sql import functions as F

    from quarry.sources.workspace import Workspace
    ws = Workspace.create(spark, "publish_test")
    first = ws.publish(spark.range(5).withColumnRenamed("id", "k"), "t")
    old_location = ws.location("t")
    second = ws.publish(first.withColumn("k", F.col("k") * 10), "t")
    assert sorted(r.k for r in second.collect()) == [0, 10, 20, 30, 40]
    assert ws.location("t") != old_location
    # the earlier version's files are still in place
    assert glob.glob(old_location.replace("file:", "") + "/*.parquet")
