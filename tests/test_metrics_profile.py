"""Host metric parsing and summaries; the subscriber profile."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quarry.plans import metrics, profile
from quarry.sources.metric_log import parse_records, scan_log_files
from tests.oracle import assert_matches, duck

# made-up log lines for the test, one file: a good record, a German header, a bad CPU value,
# a record written twice in one second, and a record cut off at the end of the file
LOG = """======== Tue Apr  1 00:18:02 UTC 2025 ========
CPU Usage:
9.6%
Memory Usage:
1294/4000 MB (32.35%)
Disk Usage:
10% of 3.6T

======== Do  3. Apr 10:00:01 UTC 2025 ========
CPU Usage:
12%
Memory Usage:
10/20 MB (50%)
Disk Usage:
1% of 500G

========  Wed Apr 2 01:00:00 UTC 2025  ========
CPU Usage:
%
Memory Usage:
1/0 MB (0%)
Disk Usage:
5% of 1T

======== Wed Apr  2 02:00:00 UTC 2025 ========
CPU Usage:
 50.5% 
Memory Usage:
100/400 MB (25.00%)
Disk Usage:
20% of 2T

======== Wed Apr  2 02:00:00 UTC 2025 ========
CPU Usage:
60%
Memory Usage:
100/400 MB (25.00%)
Disk Usage:
20% of 2T

======== Wed Apr  2 03:00:00 UTC 2025 ========
CPU Usage:
70%
Memory Usage:"""


@pytest.fixture()
def log_lines(spark):
    rows = [("h1", "h1/data_log_20250401.txt", i + 1, line) for i, line in enumerate(LOG.split("\n"))]
    return spark.createDataFrame(rows, "host string, file_name string, line_no int, line string")


def test_parse_records(spark, log_lines):
    r = {x.header_line: x for x in parse_records(log_lines).collect()}
    assert sorted(r) == [1, 9, 17, 25, 33, 41]
    a = r[1]
    assert (a.ts, a.cpu_pct, a.mem_used_mb, a.mem_total_mb, a.disk_pct, a.disk_size, a.complete) == (
        dt.datetime(2025, 4, 1, 0, 18, 2), 9.6, 1294, 4000, 10, "3.6T", True)
    assert math.isclose(a.mem_pct, 32.35)
    assert r[9].ts is None and r[9].cpu_pct == 12.0 and not r[9].complete
    assert r[17].ts == dt.datetime(2025, 4, 2, 1) and r[17].cpu_pct is None and r[17].mem_pct is None
    assert r[25].cpu_pct == 50.5 and r[25].complete
    assert r[41].lines_after == 3 and not r[41].complete
    bad = {x.header_line: x.reason for x in metrics.bad_records(parse_records(log_lines)).collect()}
    assert bad == {9: "bad_header", 17: "bad_value", 41: "truncated"}


def test_duplicate_second_counts_once(spark, log_lines):
    roll = metrics.hourly_rollup(parse_records(log_lines)).collect()
    two = [x for x in roll if x.hour_start == dt.datetime(2025, 4, 2, 2)][0]
    assert two.readings == 1 and two.avg_cpu_pct == 50.5
    latest = metrics.latest_reading(parse_records(log_lines)).first()
    assert latest.ts == dt.datetime(2025, 4, 2, 2) and latest.cpu_pct == 50.5


def test_ingest_rerun_replaces_day(spark, sf001):
    from quarry.sources.workspace import Workspace
    ws = Workspace.create(spark, "metric_rerun")
    readings = parse_records(spark.read.parquet(f"{sf001}/host_log_lines.parquet"))
    first = metrics.write_day_partitions(ws, "readings", readings).count()
    day = readings.where(F.date_format("ts", "yyyyMMdd") == "20250402")
    assert metrics.write_day_partitions(ws, "readings", day).count() == first
    n_headers = spark.read.parquet(f"{sf001}/host_log_lines.parquet").where(F.col("line").rlike("^\\s*=+ .* =+\\s*$")).count()
    assert first == n_headers


def test_percentiles_are_observed_values_near_exact_rank(spark, sf001):
    readings = parse_records(spark.read.parquet(f"{sf001}/host_log_lines.parquet"))
    got = {r.host: r for r in metrics.cpu_percentiles(readings).collect()}
    per_host = {}
    for r in metrics.complete_readings(readings).select("host", "cpu_pct").collect():
        per_host.setdefault(r.host, []).append(r.cpu_pct)
    for host, values in per_host.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50_cpu_pct"), (0.95, "p95_cpu_pct"), (0.99, "p99_cpu_pct")):
            exact_rank = math.ceil(q * n)
            v = getattr(got[host], col)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            tol = 0 if n < 100 else 0.01 * n
            assert ranks and min(abs(rk - exact_rank) for rk in ranks) <= tol


@pytest.mark.parametrize("name,sql", [
    ("profile_missing_keys_report", profile.MISSING_KEYS_SQL),
    ("profile_attribute_counts", profile.ATTRIBUTE_COUNTS_SQL),
])
def test_profile_against_sql(spark, odd, name, sql):
    assert_matches(getattr(profile, name)(spark, odd), duck(odd), sql)


def test_profile_build(spark, sf001):
    prof = profile.customer_profile_build(spark, sf001, seed=7)
    assert len(prof.columns) == 30
    n = duck(sf001).sql("SELECT count(*) FROM demographics JOIN usage_profiles USING (customer_id) "
                        "JOIN lifestyles USING (customer_id)").fetchall()[0][0]
    assert prof.count() == n
    frames = [spark.read.parquet(f"{sf001}/{t}.parquet").repartition(5) for t in profile.PROFILE_TABLES]
    again = {(r.customer_id, r.income_category, r.socio_economic_segment)
             for r in profile.build_profile(frames, 7).collect()}
    assert {(r.customer_id, r.income_category, r.socio_economic_segment) for r in prof.collect()} == again
    shares = prof.groupBy("income_category").count().collect()
    assert len(shares) == 3 and all(abs(r["count"] / n - 1 / 3) < 0.08 for r in shares)


@pytest.mark.parametrize("name,sql", [
    ("host_metric_log_ingest", metrics.INGEST_SQL),
    ("host_metric_bad_records", metrics.BAD_RECORDS_SQL),
    ("host_metric_hourly_rollup", metrics.HOURLY_ROLLUP_SQL),
    ("host_metric_latest_reading", metrics.LATEST_READING_SQL),
])
def test_metrics_against_sql(spark, odd, name, sql):
    assert_matches(getattr(metrics, name)(spark, odd), duck(odd), sql)


def test_scan_raw_log_files(spark, scratch):
    import os
    folder = os.path.join(scratch, "logs", "h1")
    os.makedirs(folder)
    with open(os.path.join(folder, "data_log_20250401.txt"), "w") as f:
        f.write(LOG)
    lines = scan_log_files(spark, os.path.join(scratch, "logs", "*", "*.txt"))
    rows = lines.orderBy("line_no").collect()
    assert rows[0].host == "h1" and rows[0].file_name == "h1/data_log_20250401.txt" and rows[0].line_no == 1
    assert len(rows) == len(LOG.split("\n"))
    assert parse_records(lines).where("complete").count() == 3


def test_missed_runs(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 4, 1, 23, 0)
    at = lambda m: t0 + dt.timedelta(minutes=m)
    plans = spark.createDataFrame([("a", t0, at(120), 1800), ("b", t0, t0, 60), ("c", t0, at(9), 0)],
                                  "host string, first_run_at timestamp_ntz, last_run_at timestamp_ntz, every_seconds int")
    seen = spark.createDataFrame([("a", "a/data_log_20250401.txt", at(0)), ("a", "a/data_log_20250402.txt", at(89)), ("a", "a/data_log_20250402.txt", None),
                                  ("a", "a/data_log_20250402.txt", at(500)), ("z", "z/data_log_20250401.txt", at(1))], "host string, file_name string, ts timestamp_ntz")
    got = {tuple(r) for r in metrics.missed_runs(plans, seen).collect()}
    day = dt.date(2025, 4, 1)
    assert got == {("a", day, at(30), 0), ("a", day + dt.timedelta(1), at(90), 1), ("a", day + dt.timedelta(1), at(120), 1), ("b", day, at(0), 0)}
