"""Daily warehouse runs, repeated publishing, table profiles and disk forecasts."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from quarry.plans import metrics, profile, reviews, sales, source_profile
from quarry.sources.metric_log import parse_records
from quarry.sources.tables import read_table
from quarry.sources.workspace import Workspace
from tests.oracle import assert_matches, duck

T0 = dt.datetime(2025, 4, 1)


def test_daily_runs_one_by_one_stopped_and_repeated(spark, sf001, scratch, monkeypatch):
    feed, given = read_table(spark, sf001, "business_feed"), read_table(spark, sf001, "reviews").select(*reviews.REVIEW_COLUMNS)
    ws = Workspace(spark, scratch, "daily_runs")
    days = sorted(r[0] for r in feed.select("snapshot_date").distinct().collect())
    reviews.run_review_warehouse(ws, feed, given, days[:2])
    mart = reviews.rating_mart

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(reviews, "rating_mart", stop)  # the dimension has the third day by then, the mart doesn't
    with pytest.raises(KeyboardInterrupt):
        reviews.run_review_warehouse(ws, feed, given)
    monkeypatch.setattr(reviews, "rating_mart", mart)
    assert_matches(reviews.run_review_warehouse(ws, feed, given), duck(sf001), reviews.DAILY_RUNS_SQL)
    assert_matches(reviews.run_review_warehouse(ws, feed, given, [days[-1], days[1]]), duck(sf001), reviews.DAILY_RUNS_SQL)


@pytest.mark.parametrize("job, database", [
    (profile.customer_profile_build, "quarry_customer_profile"),
    (sales.sales_fact_clustered_write, "quarry_sales_fact_clustered")])
def test_a_second_run_replaces_the_tables_of_the_first(spark, odd, job, database):
    first = job(spark, odd).count()
    tables = spark.catalog.listTables(database)
    assert job(spark, odd).count() == first
    assert [t.name for t in spark.catalog.listTables(database)] == [t.name for t in tables]
    assert sum(d.name.startswith(database) for d in spark.catalog.listDatabases()) == 1


def test_profile_counts(spark, sf001, capsys):
    found = {(r["table_name"], r["column_name"]): r for r in source_profile.source_table_profile(spark, sf001).collect()}
    assert "snapshot_date: date" in capsys.readouterr().out
    for name in source_profile.SOURCE_TABLES:
        table = read_table(spark, sf001, name)
        exact = table.agg(F.count("*"), *[F.count(c) for c in table.columns], *[F.count_distinct(F.col(c)) for c in table.columns]).first()
        n = len(table.columns)
        for i, (column, kind) in enumerate(table.dtypes):
            row = found.pop((name, column))
            assert (row["position"], row["data_type"], row["rows"], row["nulls"]) == (i + 1, kind, exact[0], exact[0] - exact[1 + i])
            assert abs(row["distinct_est"] - exact[1 + n + i]) <= 0.1 * exact[1 + n + i]
    assert not found


def test_profile_of_odd_values(spark):
    df = spark.createDataFrame([("", None), ("a", None), ("A", None), (None, None)], "`a.b` string, n int")
    assert [tuple(r)[1:] for r in source_profile.profile_columns(df, "t").collect()] == [("a.b", 1, "string", 4, 1, 3), ("n", 2, "int", 4, 4, 0)]
    assert [r["distinct_est"] for r in source_profile.profile_columns(df.limit(0), "t").collect()] == [0, 0]


def readings(spark, use: dict[str, list[tuple[float, int]]]):
    rows = [(h, f"{h}/f", i, T0 + dt.timedelta(days=d), 1.0, 1.0, p, "1T", 1, 2, True) for h, points in use.items() for i, (d, p) in enumerate(points)]
    return spark.createDataFrame(rows, "host string, file_name string, header_line int, ts timestamp_ntz, cpu_pct double, mem_pct double, disk_pct int, "
                                       "disk_size string, mem_used_mb long, mem_total_mb long, complete boolean")


def test_disk_forecast_against_exact_arithmetic(spark, sf001):
    use = {"flat": [(0, 40), (1, 40), (9, 40)], "rising": [(0, 10), (0.5, 14), (1, 15), (4, 33)], "falling": [(0, 90), (3, 70)], "full": [(0, 100), (1, 100)],
           "over": [(0, 90), (1, 99), (2, 100)], "single": [(0, 50)], "short": [(0, 10), (1 / 86400, 11)]}
    found = {r["host"]: r for r in metrics.disk_full_forecast(readings(spark, use)).collect()}
    assert set(found) == set(use) - {"single"}
    for host, row in found.items():
        x, y = [Fraction(d).limit_denominator(86400) for d, _ in use[host]], [p for _, p in use[host]]
        mx, my = sum(x) / len(x), Fraction(sum(y), len(y))
        slope = sum((a - mx) * (b - my) for a, b in zip(x, y)) / sum((a - mx) ** 2 for a in x)
        line = my + slope * (max(x) - mx)
        wanted = 0 if line >= 100 else (100 - line) / slope if slope > 0 else None
        assert row["pct_per_day"] == pytest.approx(float(slope), rel=1e-6) and row["latest_disk_pct"] == y[-1]
        assert row["days_to_full"] == (None if wanted is None else pytest.approx(float(wanted), rel=1e-6))
    assert_matches(metrics.host_disk_full_forecast(spark, sf001), duck(sf001), metrics.DISK_FORECAST_SQL)


def test_very_large_numbers_make_a_record_incomplete(spark):
    """A made-up record whose memory has 20 digits."""
    lines = ["======== Tue Apr  1 00:18:02 UTC 2025 ========", "CPU Usage:", "9.6%", "Memory Usage:", f"{10 ** 20}/4000 MB (32.35%)", "Disk Usage:", "10% of 3.6T"]
    rows = spark.createDataFrame([("h", "h/f", i + 1, x) for i, x in enumerate(lines)], "host string, file_name string, line_no int, line string")
    row = parse_records(rows).first()
    assert row["mem_used_mb"] is None and row["mem_total_mb"] == 4000 and not row["complete"]


def test_a_schedule_with_very_many_runs(spark):
    plan = spark.createDataFrame([("a", T0, T0 + dt.timedelta(days=30), 1)], "host string, first_run_at timestamp_ntz, last_run_at timestamp_ntz, every_seconds int")
    seen = spark.createDataFrame([("a", "a/data_log_20250401.txt", T0)], "host string, file_name string, ts timestamp_ntz")
    assert metrics.missed_runs(plan, seen).count() == 30 * 86_400
