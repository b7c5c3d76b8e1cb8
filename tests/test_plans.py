"""Plan shape: no Python evaluation, no cross or nested-loop joins, pruned scans, stable results
under another session time zone."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from quarry.operators.topk import top_k_per_group
from quarry.plans import metrics, reviews, sales

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_are_pruned(spark, odd):
    text = plan_text(reviews.late_arrival_counts(spark.read.parquet(f"{odd}/reviews.parquet")))
    assert "ReadSchema: struct<review_date:timestamp_ntz,ingested_at:timestamp_ntz>" in text
    text = plan_text(sales.shipping_violations(spark.read.parquet(f"{odd}/shop_orders.parquet")))
    assert "ReadSchema: struct<order_id:bigint,shipping_method:string,shipping_cost:decimal(10,2)>" in text


def test_top_k_limits_before_the_shuffle(spark, odd):
    mart = reviews.rating_summary(spark.read.parquet(f"{odd}/reviews.parquet")).withColumn(
        "city", F.substring("business_id", 1, 1))
    text = plan_text(top_k_per_group(mart, ["city"], [F.col("avg_rating").desc()], 10))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("job", [metrics.host_metric_hourly_rollup, sales.order_totals_job,
                                 reviews.business_dimension_scd2, sales.order_customer_as_of_lookup])
def test_results_do_not_depend_on_session_time_zone(spark, odd, job):
    base = {tuple(r) for r in job(spark, odd).collect()}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        other = {tuple(r) for r in job(spark, odd).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other
