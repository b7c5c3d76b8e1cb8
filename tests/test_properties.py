"""Randomized checks against plain-Python brute force."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.operators.keys import dense_keys
from quarry.plans import sales

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=3)), st.integers(-5, 5)), max_size=40),
       st.integers(1, 6))
def test_dense_keys_match_sorted_positions(spark, rows, parts):
    df = spark.createDataFrame([(v, n, i) for i, (v, n) in enumerate(rows)], "v string, n int, i int")
    got = {r.i: r.k for r in dense_keys(df.repartition(parts), ["v", "n", "i"], "k").collect()}
    # Spark sorts strings by UTF-8 bytes with nulls first
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is not None,
                                                    (rows[i][0] or "").encode("utf-8"), rows[i][1], i))
    assert got == {i: pos + 1 for pos, i in enumerate(order)}


money = st.decimals(min_value=Decimal("0.01"), max_value=Decimal("9999.99"), places=2)
discount = st.one_of(st.none(), st.sampled_from([Decimal(x) for x in ("0", "0.05", "0.10", "0.15", "0.20", "0.33")]))


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 6), st.one_of(st.none(), money), st.integers(1, 5), discount), max_size=25),
       st.one_of(st.none(), money))
def test_order_totals_match_decimal_arithmetic(spark, lines, ship):
    orders = spark.createDataFrame([(o, ship) for o in range(1, 6)], "order_id long, shipping_cost decimal(10,2)")
    items = spark.createDataFrame([(i + 1, o, q, p, d) for i, (o, p, q, d) in enumerate(lines)],
                                  "order_item_id long, order_id long, quantity int, unit_price decimal(10,2), "
                                  "discount decimal(5,2)")
    got = {r.order_id: (r.line_count, r.total_amount) for r in sales.order_totals(orders, items).collect()}
    for o in range(1, 6):
        mine = [(p, q, d) for (oo, p, q, d) in lines if oo == o]
        value = sum((p * q * (1 - (d or 0)) for p, q, d in mine if p is not None), Decimal(0))
        total = (value + (ship or 0)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got[o] == (len(mine), total)


json_value = st.one_of(st.none(), st.booleans(), st.integers(-10 ** 12, 10 ** 12),
                       st.floats(allow_nan=False, allow_infinity=False, width=32), st.text(max_size=6),
                       st.lists(st.integers(0, 3), max_size=2), st.dictionaries(st.sampled_from("xy"), st.integers(0, 3),
                                                                              max_size=2))
json_object = st.dictionaries(st.sampled_from(["business_id", "name", "city", "state", "stars", "review_count",
                                               "extra"]), json_value, max_size=7)


@SETTINGS
@given(st.lists(st.tuples(json_object, st.integers(0, 4)), min_size=1, max_size=30))
def test_feed_parsing_agrees_with_duckdb(spark, objects):
    import datetime as dt
    import json

    import duckdb
    import pandas as pd

    from quarry.plans import reviews as rv
    # made-up feed lines for the test; some are cut short on purpose
    lines = []
    for i, (obj, cut) in enumerate(objects):
        text = json.dumps(obj, ensure_ascii=bool(i % 2))
        lines.append(text[: len(text) - cut] if cut == 4 else text)
    rows = [(dt.date(2025, 1, 1), "f", i + 1, line) for i, line in enumerate(lines)]
    feed = spark.createDataFrame(rows, "snapshot_date date, file_name string, line_no long, line string")
    got = sorted(tuple(r) for r in rv.parse_business_lines(feed).collect())
    con = duckdb.connect()
    con.register("business_feed", pd.DataFrame(rows, columns=["snapshot_date", "file_name", "line_no", "line"]))
    want = sorted(tuple(r) for r in con.sql(rv.TYPED_PARSE_SQL).fetchall())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:8] == w[:8] or all(a == b or (isinstance(a, float) and abs(a - b) <= 1e-6 * max(1, abs(b)))
                                     for a, b in zip(g, w)), (g, w)


header_text = st.sampled_from(["======== Tue Apr  1 00:18:02 UTC 2025 ========", "========  Wed Apr 2 01:00:00 UTC 2025 ========",
                               "======== Do  3. Apr 10:00:01 UTC 2025 ========", "======== Mon Feb 30 10:00:00 UTC 2025 ========",
                               "  ======== Sun Apr 13 23:59:59 UTC 2025 ========  "])
body_line = st.sampled_from(["CPU Usage:", "9.6%", " 12% ", "%", "Memory Usage:", "1294/4000 MB (32.35%)", "1/0 MB (0%)",
                             "10/20 MB (50%)", "Disk Usage:", "10% of 3.6T", "5% of 500G", "", "garbage"])


@SETTINGS
@given(st.lists(st.tuples(header_text, st.lists(body_line, max_size=8)), min_size=1, max_size=12),
       st.lists(body_line, max_size=3))
def test_metric_parsing_agrees_with_duckdb(spark, records, preamble):
    import duckdb
    import pandas as pd

    from quarry.plans import metrics
    from quarry.sources.metric_log import parse_records
    # made-up log file for the test: random records, some broken, after a few stray lines
    lines = list(preamble)
    for head, body in records:
        lines += [head, *body]
    rows = [("h1", "h1/data_log_20250401.txt", i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "host string, file_name string, line_no int, line string")
    cols = ["header_line", "ts", "cpu_pct", "mem_used_mb", "mem_total_mb", "mem_pct", "disk_pct", "disk_size", "complete"]
    got = sorted((*(r[c] for c in cols), r.lines_after < 6) for r in parse_records(df).collect())
    con = duckdb.connect()
    con.register("host_log_lines", pd.DataFrame(rows, columns=["host", "file_name", "line_no", "line"]))
    rel = con.sql(metrics.READINGS_SQL)
    idx = [rel.columns.index(c) for c in cols]
    pos = rel.columns.index("lines_after")
    want = sorted((*(r[i] for i in idx), r[pos] < 6) for r in rel.fetchall())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(a == b or (isinstance(a, float) and abs(a - b) < 1e-9) for a, b in zip(g, w)), (g, w)


snapshot_days = st.lists(
    st.dictionaries(st.sampled_from(["a", "b", "c", "d"]),
                    st.tuples(st.sampled_from(["N1", "N2", None]), st.sampled_from(["Oslo", "Rome", None])), max_size=4),
    min_size=1, max_size=4)


@SETTINGS
@given(snapshot_days, st.integers(0, 3))
def test_scd2_paths_agree_with_daily_brute_force(spark, days, rewind_to):
    import datetime as dt

    from pyspark.sql import functions as F

    from quarry.operators.scd import rewind
    from quarry.plans import reviews as rv
    from tests.test_reviews import _brute_force_dimension
    snapshots = {dt.date(2025, 1, 1 + i): day for i, day in enumerate(days)}
    rows = [(d, bid, name, city) for d, day in snapshots.items() for bid, (name, city) in day.items()]
    schema = "snapshot_date date, business_id string, name string, city string"
    snaps = spark.createDataFrame(rows, schema)
    want = _brute_force_dimension(snapshots)
    empty = spark.createDataFrame([], rv.DIM_SCHEMA)
    one_pass = rv.update_business_dimension(empty, snaps).checkpoint(eager=True)
    assert {tuple(r) for r in one_pass.select(*rv.DIM_COLUMNS).collect()} == want
    daily = empty
    for d in sorted(snapshots):
        daily = rv.update_business_dimension(daily, snaps.where(F.col("snapshot_date") == d)).checkpoint(eager=True)
    assert {tuple(r) for r in daily.select(*rv.DIM_COLUMNS).collect()} == want
    cut = dt.date(2025, 1, 1 + min(rewind_to, len(days) - 1))
    base = rewind(one_pass, F.lit(cut).cast("timestamp_ntz")).select(*rv.DIM_COLUMNS).checkpoint(eager=True)
    again = rv.update_business_dimension(base, snaps.where(F.col("snapshot_date") >= cut))
    assert {tuple(r) for r in again.select(*rv.DIM_COLUMNS).collect()} == want
