"""Review warehouse: feed parsing, the type-2 business dimension, rating marts and review reports."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.scd import scd2_merge
from quarry.plans import reviews as rv
from quarry.sources.workspace import Workspace
from tests.oracle import assert_matches, duck

SNAPSHOTS = [
    ("2025-01-01", [("a", "Alpha", "Oslo"), ("b", "Beta", "Rome"), ("c", "Gamma", None), ("d", "Delta", "Lima"),
                    ("e", "Eps", "Kyiv")]),
    ("2025-01-02", [("a", "Alpha", "Bern"), ("b", "Beta2", "Rome"), ("c", "Gamma", "Doha"), ("d", "Delta", None),
                    ("f", "Phi", "Baku")]),
    ("2025-01-03", [("a", "Alpha", "Oslo")]),
]
D1, D2, D3 = (dt.datetime(2025, 1, d) for d in (1, 2, 3))
EXPECTED = {
    (1, "a", "Alpha", "Oslo", D1, D2, False), (2, "b", "Beta", "Rome", D1, None, True),
    (3, "c", "Gamma", None, D1, D2, False), (4, "d", "Delta", "Lima", D1, None, True),
    (5, "e", "Eps", "Kyiv", D1, None, True), (6, "a", "Alpha", "Bern", D2, D3, False),
    (7, "c", "Gamma", "Doha", D2, None, True), (8, "f", "Phi", "Baku", D2, None, True),
    (9, "a", "Alpha", "Oslo", D3, None, True),
}


def _snap_frame(spark, day, rows):
    return spark.createDataFrame([(dt.date.fromisoformat(day), *r) for r in rows],
                                 "snapshot_date date, business_id string, name string, city string")


def _empty_dim(spark):
    return spark.createDataFrame([], rv.DIM_SCHEMA)


def test_scd2_three_snapshots_one_pass(spark):
    snaps = None
    for day, rows in SNAPSHOTS:
        f = _snap_frame(spark, day, rows)
        snaps = f if snaps is None else snaps.unionByName(f)
    dim = rv.update_business_dimension(_empty_dim(spark), snaps)
    assert {tuple(r) for r in dim.select(*rv.DIM_COLUMNS).collect()} == EXPECTED


def test_scd2_three_snapshots_daily_merges_and_replay(spark):
    dim = _empty_dim(spark)
    for day, rows in SNAPSHOTS:
        snap = _snap_frame(spark, day, rows)
        dim = scd2_merge(dim, snap, F.lit(day).cast("timestamp_ntz"), "business_id", "city", ["name", "city"],
                         "business_key").checkpoint(eager=True)
    assert {tuple(r) for r in dim.select(*rv.DIM_COLUMNS).collect()} == EXPECTED
    replay = scd2_merge(dim, _snap_frame(spark, *SNAPSHOTS[-1]), F.lit("2025-01-03").cast("timestamp_ntz"),
                        "business_id", "city", ["name", "city"], "business_key")
    assert {tuple(r) for r in replay.select(*rv.DIM_COLUMNS).collect()} == EXPECTED


def test_scd2_incremental_days_equal_one_pass(spark):
    dim = _empty_dim(spark)
    for day, rows in SNAPSHOTS:
        dim = rv.update_business_dimension(dim, _snap_frame(spark, day, rows)).checkpoint(eager=True)
    assert {tuple(r) for r in dim.select(*rv.DIM_COLUMNS).collect()} == EXPECTED


def test_rating_mart_small_case(spark):
    snaps = None
    for day, rows in SNAPSHOTS:
        f = _snap_frame(spark, day, rows)
        snaps = f if snaps is None else snaps.unionByName(f)
    dim = rv.update_business_dimension(_empty_dim(spark), snaps)
    reviews = spark.createDataFrame(
        [("r1", "a", 5.0), ("r2", "a", 4.0), ("r3", "a", None), (None, "b", 2.0), ("r5", "b", 4.0),
         ("r6", "c", None), ("r7", "z", 1.0)], "review_id string, business_id string, stars double")
    got = {tuple(r) for r in rv.rating_mart(dim, reviews).collect()}
    assert got == {("a", 9, 4.5, 3), ("b", 2, 3.0, 1), ("c", 7, None, 1)}


def test_json_field_typing(spark):
    # made-up feed lines for the test: wrong types, broken JSON, blank ids, trailing text
    lines = ['{"business_id": "a", "stars": "4.5", "review_count": 40.0, "name": null, "city": " X "}',
             '{"business_id": 12, "stars": 4, "review_count": 7}',
             '{"business_id": "b", "stars": 2.5', '#export resumed', '[1, 2]',
             '{"business_id": "  "}', '{"business_id": "x"} {"y": 1}', '{"business_id": "Zoë", "stars": 1e2}',
             '{"name": "no id"}']
    feed = spark.createDataFrame([(dt.date(2025, 1, 1), "f", i + 1, l) for i, l in enumerate(lines)],
                                 "snapshot_date date, file_name string, line_no long, line string")
    p = {r.line_no: r for r in rv.parse_business_lines(feed).collect()}
    assert (p[1].business_id, p[1].stars, p[1].review_count, p[1].name, p[1].city) == ("a", None, None, None, " X ")
    assert (p[2].business_id, p[2].stars, p[2].review_count) == (None, 4.0, 7)
    assert all(getattr(p[i], f) is None for i in (3, 4, 5, 7) for f in rv.BUSINESS_FIELDS)
    assert (p[8].business_id, p[8].stars) == ("Zoë", 100.0)
    q = {r.line_no: r.reason for r in rv.quarantine_reasons(feed).collect()}
    assert q == {1: None, 2: "missing_business_id", 3: "not_json", 4: "not_json", 5: "not_json",
                 6: "missing_business_id", 7: "not_json", 8: None, 9: "missing_business_id"}


SQL_CASES = [
    ("business_feed_typed_parse", rv.TYPED_PARSE_SQL),
    ("business_feed_quarantine", rv.QUARANTINE_SQL),
    ("business_snapshot_conflicts", rv.SNAPSHOT_CONFLICTS_SQL),
    ("business_dimension_scd2", rv.DIMENSION_SQL),
    ("business_dimension_as_of", rv.AS_OF_SQL),
    ("business_rating_summary", rv.RATING_SUMMARY_SQL),
    ("review_rating_mart", rv.RATING_MART_SQL),
    ("business_city_review_summary", rv.CITY_SUMMARY_SQL),
    ("city_top_rated_businesses", rv.CITY_TOP_RATED_SQL),
    ("business_review_top_k", rv.TOP_K_SQL),
    ("review_exact_dedup", rv.EXACT_DEDUP_SQL),
    ("review_upsert_latest", rv.UPSERT_LATEST_SQL),
    ("reviewer_activity_summary", rv.REVIEWER_ACTIVITY_SQL),
    ("review_orphan_report", rv.ORPHAN_SQL),
    ("review_late_arrival_counts", rv.LATE_ARRIVAL_SQL),
    ("review_monthly_rating_trend", rv.MONTHLY_TREND_SQL),
    ("review_feed_raw_ingest", rv.RAW_INGEST_SQL),
    ("published_tables_adhoc_sql", rv.ADHOC_CITY_EXPECTED_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES)
def test_against_sql(spark, odd, name, sql):
    assert_matches(getattr(rv, name)(spark, odd), duck(odd), sql)


def _brute_force_dimension(snapshots):
    """Apply the snapshots one day at a time with plain Python, as the daily job would."""
    dim, key = [], 0
    for day in sorted(snapshots):
        as_of = dt.datetime.combine(day, dt.time())
        active = {r["business_id"]: r for r in dim if r["is_active"]}
        opened = []
        for bid, (name, city) in sorted(snapshots[day].items()):
            cur = active.get(bid)
            if cur is None:
                opened.append((bid, name, city))
            elif city is not None and cur["city"] != city:
                cur["valid_to"], cur["is_active"] = as_of, False
                opened.append((bid, name, city))
        for bid, name, city in opened:
            key += 1
            dim.append(dict(business_key=key, business_id=bid, name=name, city=city, valid_from=as_of,
                            valid_to=None, is_active=True))
    return {tuple(r[c] for c in rv.DIM_COLUMNS) for r in dim}


def test_dimension_matches_daily_brute_force(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/business_feed.parquet")
    snaps = {}
    for r in rv.daily_snapshots(rv.parse_business_lines(feed)).collect():
        snaps.setdefault(r.snapshot_date, {})[r.business_id] = (r.name, r.city)
    got = {tuple(r) for r in rv.business_dimension_scd2(spark, sf001).select(*rv.DIM_COLUMNS).collect()}
    assert got == _brute_force_dimension(snaps)


def test_dimension_second_run_and_replay_change_nothing(spark, odd):
    ws = Workspace.create(spark, "dim_rerun")
    feed = spark.read.parquet(f"{odd}/business_feed.parquet")
    first = {tuple(r) for r in rv.business_dimension(ws, feed).collect()}
    location = ws.location("dim_business")
    second = {tuple(r) for r in rv.business_dimension(ws, feed).collect()}
    assert first == second and ws.location("dim_business") != location


def test_distinct_users_estimate_within_bounds(spark, sf001):
    est = {r.business_id: r.distinct_users_est for r in rv.review_distinct_users_approx(spark, sf001).collect()}
    exact = dict(duck(sf001).sql("SELECT business_id, count(DISTINCT user_id) FROM reviews WHERE business_id IS NOT NULL "
                                 "AND user_id IS NOT NULL GROUP BY 1").fetchall())
    assert est.keys() == exact.keys()
    errors = [abs(est[b] - n) / n for b, n in exact.items()]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.99 * len(errors)


def test_distinct_users_of_many_small_businesses(spark):
    """State grows with the reviewers of a business; a fixed-size sketch for each would fill a task's memory."""
    rows = [(f"b{i}", u) for i in range(300) for u in ["", "u1", "u1", None, f"v{i}"]]
    est = rv.distinct_users_approx(spark.createDataFrame(rows, "business_id string, user_id string"))
    plan = est._jdf.queryExecution().toString()
    assert "ObjectHashAggregate" in plan and "approx_count_distinct" not in plan
    assert {round(r.distinct_users_est) for r in est.collect()} == {3} and est.count() == 300


def test_inferred_read_keeps_every_row_and_nested_fields(spark, odd):
    df = rv.business_feed_inferred_read(spark, odd)
    assert df.count() == spark.read.parquet(f"{odd}/business_feed.parquet").count()
    assert "attributes" in df.columns and "parking" in df.schema["attributes"].dataType.names


def test_upsert_is_order_and_split_independent(spark, odd):
    reviews = spark.read.parquet(f"{odd}/reviews.parquet")
    rows = reviews.collect()
    random.Random(5).shuffle(rows)
    ws = Workspace.create(spark, "upsert_batches")
    third = len(rows) // 3
    for part in (rows[:third], rows[third:2 * third], rows[2 * third:], rows[:third]):
        table = rv.upsert_reviews(ws, spark.createDataFrame(part, reviews.schema))
    got = {tuple(r) for r in table.select(*rv.REVIEW_COLUMNS).collect()}
    want = {tuple(r) for r in rv.latest_per_review(reviews).collect()}
    assert got == want
    assert ws.read("review_merge_log").agg(F.sum("rejected_rows")).first()[0] == sum(r.review_id is None for r in rows + rows[:third])


def test_late_snapshot_lines_are_applied(spark, odd):
    """One day's lines in two deliveries, with later days in between, give the same dimension as all at once."""
    feed = spark.read.parquet(f"{odd}/business_feed.parquet")
    ws = Workspace.create(spark, "late_lines")
    late = (F.col("snapshot_date") == "2025-01-02") & (F.col("line_no") % 2 == 0)
    rv.business_dimension(ws, feed.where(~late))
    got = rv.business_dimension(ws, feed.where(late))
    want = rv.business_dimension(Workspace.create(spark, "all_lines"), feed)
    columns = [c for c in rv.DIM_COLUMNS if c != "business_key"]
    assert sorted(map(str, got.select(*columns).collect())) == sorted(map(str, want.select(*columns).collect()))


def test_version_history_counts_moves(spark):
    rows = [("a", i, c) for i, c in enumerate("ABAB")] + [("b", 0, None), ("b", 1, "X"), ("b", 2, "Y")] + [("c", 0, "Z")]
    dim = spark.createDataFrame([(b, i, c, i) for b, i, c in rows], "business_id string, valid_from int, city string, business_key int")
    assert {tuple(r) for r in rv.version_history(dim).collect()} == {("a", 4, 3, 2), ("b", 3, 1, 0), ("c", 1, 0, 0)}
