"""Operators on small hand-made tables, including odd rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.dates import date_spine, strict_iso_date
from quarry.operators.keys import dense_keys, serial_append
from quarry.operators.quality import ColumnRule, column_violations, foreign_key_violations, primary_key_violations
from quarry.operators.relational import row_counts
from quarry.operators.sampling import sample_per_group


def test_sample_per_group_distinct_members(spark):
    groups = spark.range(1, 301).withColumnRenamed("id", "order_id")
    pool = spark.range(10, 23).withColumnRenamed("id", "product_id")
    picks = sample_per_group(groups, "order_id", pool, "product_id", 5, seed=3)
    per = picks.groupBy("order_id").agg(F.count("*").alias("n"), F.countDistinct("product_id").alias("d")).collect()
    assert len(per) == 300 and all(r.n == 5 and r.d == 5 for r in per)
    assert {r.product_id for r in picks.collect()} <= set(range(10, 23))
    small = sample_per_group(groups.limit(3), "order_id", pool.limit(2), "product_id", 5, seed=3)
    assert small.count() == 6


def test_dense_keys_with_ties_broken_and_serial_append(spark):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(["b", None, "a", "c", "a"])], "v string, i int")
    keyed = dense_keys(df, [F.col("v").asc_nulls_last(), "i"], "k").collect()
    assert sorted(r.k for r in keyed) == [1, 2, 3, 4, 5]
    assert [r.v for r in sorted(keyed, key=lambda r: r.k)] == ["a", "a", "b", "c", None]
    existing = spark.createDataFrame([(7,), (3,)], "k long")
    new = serial_append(existing, spark.createDataFrame([("x",), ("y",)], "v string"), "k", ["v"]).collect()
    assert sorted((r.v, r.k) for r in new) == [("x", 8), ("y", 9)]


def test_quality_reports(spark):
    # made-up rows for the test: a null key, a repeated key, an overlong name, an orphan reference
    parent = spark.createDataFrame([(1, "Ann"), (1, "Ann"), (None, "Bo"), (2, "Zoë" * 40)], "id long, name string")
    child = spark.createDataFrame([(10, 1), (11, 3), (12, None), (13, 3)], "cid long, pid long")
    pk = {(r.kind, r.key_value, r.rows) for r in primary_key_violations(parent, "p", "id").collect()}
    assert pk == {("null_key", None, 1), ("repeated_key", 1, 2)}
    fk = {(r.kind, r.key_value, r.rows) for r in foreign_key_violations(child, "c", "pid", parent, "id").collect()}
    assert fk == {("orphan_fk", 3, 2)}
    cv = column_violations(parent, "p", "id", [ColumnRule("name", "max_length", 100), ColumnRule("name", "not_null")])
    assert [(r.row_id, r.rule) for r in cv.collect()] == [(2, "max_length")]


def test_small_functions(spark):
    df = spark.createDataFrame([("42",), ("x7",), (None,), ("-3",)], "id string")
    spine = date_spine(spark, "2024-02-27", 4).collect()
    assert [r.day for r in spine] == ["2024-02-27", "2024-02-28", "2024-02-29", "2024-03-01"]
    dates = spark.createDataFrame([("2023-02-29",), ("2024-02-29",), (" 2024-01-01",)], "d string")
    assert [r.x for r in dates.select(strict_iso_date("d").alias("x")).collect()] == [None, dt.date(2024, 2, 29), None]
    counts = {r.dataset: r.rows for r in row_counts({"a": df, "b": dates}).collect()}
    assert counts == {"a": 4, "b": 3}


def test_running_last_matches_window_with_a_hot_key(spark):
    import random

    from pyspark.sql import Window

    from quarry.operators.scan import running_last
    rnd = random.Random(4)
    # made-up events: key 1 holds most rows, values are often missing
    rows = [(1 if rnd.random() < 0.7 else rnd.randint(2, 9), t, rnd.choice([None, None, "a", "b", "c"]),
             rnd.choice([None, 5, 6])) for t in range(3000)]
    df = spark.createDataFrame(rows, "k int, t int, x string, y int").repartition(5)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        got = {(r.k, r.t): (r.x_now, r.y_now) for r in running_last(df, "k", ["t"], ["x", "y"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    w = Window.partitionBy("k").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    want = {(r.k, r.t): (r.x_now, r.y_now) for r in df.select(
        "k", "t", F.last("x", True).over(w).alias("x_now"), F.last("y", True).over(w).alias("y_now")).collect()}
    assert got == want
    again = {(r.k, r.t): (r.x_now, r.y_now) for r in running_last(df, "k", ["t"], ["x", "y"]).collect()}
    assert again == want
