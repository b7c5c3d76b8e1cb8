"""Sales tables: totals, lookups, patches, repricing, versioned dimensions and the line fact."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.plans import sales, sales_quality
from tests.oracle import assert_matches, duck

SQL_CASES = [
    ("order_totals_job", sales.ORDER_TOTALS_SQL),
    ("order_item_price_lookup", sales.PRICE_LOOKUP_SQL),
    ("shipping_cost_violations", sales.SHIPPING_VIOLATIONS_SQL),
    ("order_status_monthly_counts", sales.STATUS_MONTHLY_SQL),
    ("customer_order_summary", sales.CUSTOMER_SUMMARY_SQL),
    ("next_order_load_window", sales.NEXT_LOAD_WINDOW_SQL),
    ("customer_patch_apply", sales.CUSTOMER_PATCH_SQL),
    ("product_reprice", sales.PRODUCT_REPRICE_SQL),
    ("calendar_dimension_job", sales.CALENDAR_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES)
def test_against_sql(spark, odd, name, sql):
    assert_matches(getattr(sales, name)(spark, odd), duck(odd), sql)


@pytest.mark.parametrize("module,name,sql", [
    (sales_quality, "sales_column_violations", sales_quality.SALES_COLUMN_VIOLATIONS_SQL),
    (sales_quality, "sales_key_violations", sales_quality.SALES_KEY_VIOLATIONS_SQL),
])
def test_quality_and_io_against_sql(spark, odd, module, name, sql):
    assert_matches(getattr(module, name)(spark, odd), duck(odd), sql)


def test_rounding_once_per_order(spark):
    orders = spark.createDataFrame([(1, None), (2, Decimal("0.00")), (3, Decimal("15.00"))],
                                   "order_id long, shipping_cost decimal(10,2)")
    items = spark.createDataFrame(
        [(1, 1, 1, Decimal("10.10"), Decimal("0.15")), (2, 2, 1, Decimal("10.10"), Decimal("0.15")),
         (3, 2, 1, Decimal("10.10"), Decimal("0.15")), (3, 2, 1, Decimal("10.10"), Decimal("0.15")),
         (4, 9, 1, Decimal("5.00"), None)],
        "order_item_id long, order_id long, quantity int, unit_price decimal(10,2), discount decimal(5,2)")
    got = {r.order_id: (r.line_count, r.total_amount) for r in sales.order_totals(orders, items).collect()}
    assert got == {1: (1, Decimal("8.59")), 2: (2, Decimal("17.17")), 3: (0, Decimal("15.00"))}


def test_factors_of_any_size(spark):
    """Tiny and huge factors neither vanish nor stop the job; a price that wouldn't fit stays as it is."""
    products = spark.createDataFrame([(i, Decimal("10.00"), Decimal("4.00"), dt.datetime(2024, 1, 1)) for i in (1, 2, 3)],
                                     "product_id long, price decimal(10,2), cost decimal(10,2), created_at timestamp_ntz")
    values = [(1, "0.0000000000001"), (2, "1234567890123"), (2, "2"), (3, "9" * 60), (3, "0.000"), (3, "1.5")]
    requests = spark.createDataFrame([(i, "product", None, p, "price_factor", v, dt.datetime(2025, 1, 1, 0, i)) for i, (p, v) in enumerate(values)],
                                     "request_id long, entity string, customer_id long, product_id long, field string, value string, requested_at timestamp_ntz")
    got = {r.product_id: (str(r.price), str(r.cost), r.factors_applied) for r in sales.reprice_products(products, requests).collect()}
    assert got == {1: ("0.00", "0.00", 1), 2: ("20.00", "8.00", 2), 3: ("15.00", "6.00", 2)}
    history = {r.product_id: (str(r.price), str(r.cost)) for r in sales.reprice_history(products, requests).collect()}
    assert history == {k: v[:2] for k, v in got.items()}


def test_late_orders_enter_the_fact(spark, odd):
    """Orders that arrive after a load, with earlier times, are added by the next one; a stopped load is repeated."""
    ws = sales.Workspace.create(spark, "late_orders")
    t, cust, prod = _fact_inputs(spark, odd)
    dims = spark.createDataFrame(cust), spark.createDataFrame(prod)
    half = t["shop_orders"].where("order_id % 2 = 0")
    first = sales.load_fact_increment(ws, half, t["order_items"], *dims)
    t["order_items"].limit(1).write.parquet(ws.path("fact_sales", "load_id=2"))  # what a load that stopped left behind
    second = sales.load_fact_increment(ws, t["shop_orders"], t["order_items"], *dims)
    assert sales.load_fact_increment(ws, t["shop_orders"], t["order_items"], *dims) == 0
    full = sales.line_fact(t["shop_orders"], t["order_items"], *dims)
    assert first > 0 and second > 0 and first + second == full.count()
    assert ws.read("fact_sales").select("order_item_id").exceptAll(full.select("order_item_id")).count() == 0


def test_late_lines_of_loaded_orders_enter_the_fact(spark, odd):
    """A line that arrives after its order was loaded is added by the next load; each load records the latest order time."""
    ws = sales.Workspace.create(spark, "late_lines")
    t, cust, prod = _fact_inputs(spark, odd)
    dims = spark.createDataFrame(cust), spark.createDataFrame(prod)
    loads = [sales.load_fact_increment(ws, t["shop_orders"], lines, *dims) for lines in (t["order_items"].where("order_item_id % 2 = 0"), t["order_items"], t["order_items"])]
    full = sales.line_fact(t["shop_orders"], t["order_items"], *dims)
    assert loads[0] > 0 and loads[1] > 0 and loads[2] == 0 and sum(loads) == full.count()
    assert [r.watermark is not None for r in ws.read("fact_load_state").collect()] == [True] * 3


def test_buyers_without_an_order_date_are_scored(spark):
    rows = [(1, None, 1, Decimal("5.00")), (2, dt.datetime(2024, 1, 1), 2, Decimal("6.00")), (3, dt.datetime(2024, 1, 2), 3, Decimal("7.00"))]
    summary = spark.createDataFrame(rows, "customer_id long, last_order_at timestamp_ntz, order_count long, total_spent decimal(18,2)")
    assert {r.customer_id: r.recency_score for r in sales.rfm_scores(summary).collect()} == {1: 1, 2: 1, 3: 2}


def test_reprice_rounds_after_each_factor(spark):
    products = spark.createDataFrame([(1, Decimal("10.05"), Decimal("3.33")), (2, None, Decimal("1.00")), (3, Decimal("5.00"), Decimal("2.00"))],
                                     "product_id long, price decimal(10,2), cost decimal(10,2)")
    t = dt.datetime(2025, 1, 1)
    req = spark.createDataFrame(
        [(1, "product", None, 1, "price_factor", "1.5", t), (2, "product", None, 1, "price_factor", " 1.1 ", t + dt.timedelta(hours=1)),
         (3, "product", None, 1, "price_factor", "abc", t), (4, "product", None, 1, "price_factor", "0", t),
         (5, "product", None, 2, "price_factor", "2", t), (6, "product", None, 9, "price_factor", "2", t),
         (7, "product", None, 3, "price_factor", "", t), (8, "product", None, 3, "price_factor", None, t)],
        "request_id long, entity string, customer_id long, product_id long, field string, value string, requested_at timestamp_ntz")
    got = {r.product_id: (r.price, r.cost, r.factors_applied) for r in sales.reprice_products(products, req).collect()}
    # 10.05 * 1.5 = 15.075 -> 15.08; * 1.1 = 16.588 -> 16.59.  3.33 * 1.5 = 4.995 -> 5.00; * 1.1 = 5.50
    assert got[1] == (Decimal("16.59"), Decimal("5.50"), 2)
    assert got[2] == (None, Decimal("2.00"), 1)
    assert got[3] == (Decimal("5.00"), Decimal("2.00"), 0)


def _laws(dim, key, surrogate):
    rows = dim.collect()
    assert len({r[surrogate] for r in rows}) == len(rows)
    by_key = {}
    for r in rows:
        by_key.setdefault(r[key], []).append(r)
    for versions in by_key.values():
        versions.sort(key=lambda r: r.effective_date)
        assert sum(1 for v in versions if v.is_current) == 1
        for a, b in zip(versions, versions[1:]):
            assert a.expiry_date == b.effective_date and not a.is_current
        assert versions[-1].expiry_date is None


def test_customer_versions_laws_and_final_state(spark, odd):
    dim = sales.sales_customer_scd2(spark, odd)
    _laws(dim, "customer_id", "customer_key")
    patched = {r.customer_id: r for r in sales.customer_patch_apply(spark, odd).collect()}
    for r in dim.where("is_current").collect():
        p = patched[r.customer_id]
        assert (r.email, r.city, r.customer_name) == (p.email, p.city, p.customer_name)


def test_product_versions_laws_and_current_prices(spark, odd):
    dim = sales.sales_product_scd2(spark, odd)
    _laws(dim, "product_id", "product_key")
    repriced = {r.product_id: (r.price, r.cost) for r in sales.product_reprice(spark, odd).collect()}
    for r in dim.where("is_current").collect():
        assert (r.price, r.cost) == repriced[r.product_id]


def test_customer_versions_small_case(spark):
    cust = spark.createDataFrame(
        [(1, "Ann", "a@x", "111", "1 St", "Oslo", "S", "N", "0001", dt.datetime(2024, 1, 1))],
        "customer_id long, customer_name string, email string, phone string, address string, city string, "
        "state string, country string, postal_code string, created_at timestamp_ntz")
    t1, t2, t3 = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3), dt.datetime(2025, 1, 4)
    req = spark.createDataFrame(
        [(1, "customer", 1, None, "phone", "222", t1), (2, "customer", 1, None, "city", "Rome", t2),
         (3, "customer", 1, None, "city", "Bern", t2), (4, "customer", 1, None, "email", "a@x", t3),
         (5, "customer", 1, None, "email", "  ", t3)],
        "request_id long, entity string, customer_id long, product_id long, field string, value string, requested_at timestamp_ntz")
    rows = sorted(sales.customer_versions(cust, req).collect(), key=lambda r: r.effective_date)
    assert [(r.city, r.effective_date, r.expiry_date, r.is_current) for r in rows] == [
        ("Oslo", dt.datetime(2024, 1, 1), t2, False), ("Bern", t2, None, True)]


def test_as_of_lookup_matches_interval_join(spark, odd):
    got = {r.order_id: r.customer_key for r in sales.order_customer_as_of_lookup(spark, odd).collect()}
    dim = sales.customer_versions(spark.read.parquet(f"{odd}/shop_customers.parquet"),
                                  spark.read.parquet(f"{odd}/change_requests.parquet")).collect()
    orders = spark.read.parquet(f"{odd}/shop_orders.parquet").collect()
    for o in orders:
        match = [d.customer_key for d in dim if d.customer_id == o.customer_id and d.effective_date <= o.order_date
                 and (d.expiry_date is None or o.order_date < d.expiry_date)]
        assert len(match) <= 1
        assert got[o.order_id] == (match[0] if match else None)
    assert len(got) == len(orders)


def test_line_fact_values(spark, odd):
    fact = sales.sales_warehouse_line_fact(spark, odd)
    con = duck(odd)
    lines = con.sql("SELECT count(*) FROM (SELECT DISTINCT * FROM order_items) WHERE order_id IN (SELECT order_id FROM shop_orders)").fetchall()[0][0]
    assert fact.count() == lines == fact.select("order_item_id").distinct().count()
    bad = fact.where(F.col("unit_price").isNotNull() & (
        F.col("sales_amount") != F.round(F.col("unit_price") * F.col("quantity") * (1 - F.coalesce("discount", F.lit(0))), 2)))
    assert bad.count() == 0
    assert fact.where(F.col("profit_amount").isNotNull() & (F.col("profit_amount") != F.col("sales_amount") - F.col("cost_amount"))).count() == 0


def test_incremental_load_equals_full_build(spark, odd):
    full = sales.sales_warehouse_line_fact(spark, odd).drop("sales_key").collect()
    inc = sales.sales_fact_incremental_load(spark, odd)
    assert inc.select("sales_key").distinct().count() == inc.count()
    assert sorted(map(tuple, inc.drop("sales_key").collect()), key=str) == sorted(map(tuple, full), key=str)


def test_clustered_write_prunes_by_date(spark, odd):
    fact = sales.sales_fact_clustered_write(spark, odd)
    full = sales.sales_warehouse_line_fact(spark, odd)
    key = "order_item_id"
    assert sorted(r[0] for r in fact.select(key).collect()) == sorted(r[0] for r in full.select(key).collect())
    one_day = fact.where("date_key = 20240315")
    assert "PartitionFilters: [isnotnull(date_key" in one_day._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def test_ranking_and_profit(spark, odd):
    rank = sales.product_sales_ranking(spark, odd)
    assert rank.groupBy("category").count().where("count > 5").count() == 0
    profit = sales.sales_profit_by_category_month(spark, odd)
    fact = sales.sales_warehouse_line_fact(spark, odd)
    assert profit.agg(F.sum("line_count")).first()[0] == fact.count()


def test_sample_is_exact_and_partition_independent(spark, odd):
    a = {r.customer_id for r in sales.customer_random_sample(spark, odd, n=25, seed=3).collect()}
    cust = spark.read.parquet(f"{odd}/shop_customers.parquet").repartition(7)
    from quarry.operators.sampling import sample_n
    b = {r.customer_id for r in sample_n(cust, "customer_id", 25, 3).collect()}
    assert a == b and len(a) == 25
    assert len({r.customer_id for r in sample_n(cust, "customer_id", 10 ** 6, 3).collect()}) == cust.select("customer_id").distinct().count()


def test_defaults_fill_only_omitted(spark):
    orders = spark.createDataFrame([(1, 5, None)], "order_id long, customer_id long, status string")
    items = spark.createDataFrame([(1, 1, 2, 3, Decimal("1.00"))], "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2)")
    o, i = sales_quality.fill_order_defaults(orders, items, F.lit("2025-01-10 00:00:00").cast("timestamp_ntz"),
                                             ["order_id", "customer_id", "order_date", "status"],
                                             ["order_item_id", "order_id", "product_id", "quantity", "unit_price", "discount"])
    assert o.first().status is None and o.first().order_date == dt.datetime(2025, 1, 10)
    assert i.first().discount == Decimal("0.00")


@pytest.mark.parametrize("merge_small", ["true", "false"])
def test_as_of_lookup_of_a_hot_key_in_one_and_in_many_ranges(spark, merge_small):
    from quarry.operators.scd import as_of_lookup
    # made-up events: one key holds most rows; a null key; an event before the first version
    events = spark.createDataFrame(
        [(i, 1 if i % 10 else None, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)) for i in range(1, 400)]
        + [(1000, 2, dt.datetime(2023, 1, 1))],
        "event_id long, k long, t timestamp_ntz")
    versions = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5), 10), (1, dt.datetime(2024, 1, 5), None, 11),
         (2, dt.datetime(2024, 1, 1), None, 20)],
        "k long, valid_from timestamp_ntz, valid_to timestamp_ntz, version long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge_small)
    try:
        got = {r.event_id: r.version for r in as_of_lookup(events, versions, "k", "t", "valid_from", "valid_to", ["version"]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(got) == 400
    for i in range(1, 400):
        t = dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)
        want = None if i % 10 == 0 else (10 if t < dt.datetime(2024, 1, 5) else 11)
        assert got[i] == want
    assert got[1000] is None


def _fact_inputs(spark, d):
    t = {n: spark.read.parquet(f"{d}/{n}.parquet") for n in ("shop_orders", "order_items", "shop_customers",
                                                              "products", "change_requests")}
    cust = sales.customer_versions(t["shop_customers"], t["change_requests"]).collect()
    prod = sales.product_versions(t["products"], t["change_requests"]).collect()
    return t, cust, prod


def _version_at(versions, key, k, when):
    hits = [v for v in versions if v[key] == k and v.effective_date <= when and
            (v.expiry_date is None or when < v.expiry_date)]
    assert len(hits) <= 1
    return hits[0] if hits else None


def test_line_fact_brute_force(spark, odd):
    t, cust, prod = _fact_inputs(spark, odd)
    orders = {o.order_id: o for o in t["shop_orders"].collect()}
    lines = {r.order_item_id: r for r in t["order_items"].collect() if r.order_id in orders}
    detail = {r.order_item_id: r for r in sales.line_fact_detail(
        t["shop_orders"], t["order_items"], spark.createDataFrame(cust), spark.createDataFrame(prod)).collect()}
    assert detail.keys() == lines.keys()
    for item_id, line in lines.items():
        o = orders[line.order_id]
        c = _version_at(cust, "customer_id", o.customer_id, o.order_date) if o.customer_id is not None else None
        p = _version_at(prod, "product_id", line.product_id, o.order_date) if line.product_id is not None else None
        got = detail[item_id]
        assert got.customer_key == (c.customer_key if c else None)
        assert got.product_key == (p.product_key if p else None)
        cost = p.cost * line.quantity if p and p.cost is not None else None
        assert got.cost_amount == cost
        assert got.date_key == int(o.order_date.strftime("%Y%m%d"))


def test_ranking_and_profit_brute_force(spark, odd):
    t, cust, prod = _fact_inputs(spark, odd)
    detail = sales.line_fact_detail(t["shop_orders"], t["order_items"], spark.createDataFrame(cust),
                                    spark.createDataFrame(prod)).collect()
    category = {p.product_id: p.category for p in t["products"].collect()}
    per_product = {}
    for r in detail:
        if r.product_id in category:
            s, u = per_product.get(r.product_id, (None, 0))
            if r.sales_amount is not None:
                s = r.sales_amount if s is None else s + r.sales_amount
            per_product[r.product_id] = (s, u + r.quantity)
    want = []
    for cat in {category[p] for p in per_product}:
        members = [(p, su) for p, su in per_product.items() if category[p] == cat]
        members.sort(key=lambda x: (x[1][0] is None, -(x[1][0] or 0), x[0]))
        want += [(cat, i + 1, p, su[0], su[1]) for i, (p, su) in enumerate(members[:5])]
    got = [tuple(r) for r in sales.product_ranking(t["shop_orders"], t["order_items"], t["products"]).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    groups = {}
    for r in detail:
        k = (r.version_category, r.order_date.strftime("%Y-%m"))
        n, s = groups.get(k, (0, None))
        groups[k] = (n + 1, s if r.sales_amount is None else (r.sales_amount if s is None else s + r.sales_amount))
    profit = {(r.category, r.order_month): (r.line_count, r.sales_amount)
              for r in sales.profit_by_category_month(spark.createDataFrame(detail)).collect()}
    assert profit == groups


def test_product_versions_per_moment(spark):
    products = spark.createDataFrame(
        [(1, "P", "C", "S", Decimal("10.00"), Decimal("4.00"), dt.datetime(2024, 1, 1)),
         (2, "Q", "C", "S", Decimal("0.01"), None, dt.datetime(2024, 1, 1))],
        "product_id long, product_name string, category string, subcategory string, price decimal(10,2), "
        "cost decimal(10,2), created_at timestamp_ntz")
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    req = spark.createDataFrame(
        [(1, "product", None, 1, "price_factor", "2", t1), (2, "product", None, 1, "price_factor", "0.5", t1),
         (3, "product", None, 1, "price_factor", "1.1", t2), (4, "product", None, 2, "price_factor", "1.2", t1)],
        "request_id long, entity string, customer_id long, product_id long, field string, value string, requested_at timestamp_ntz")
    rows = sorted(sales.product_versions(products, req).collect(), key=lambda r: (r.product_id, r.effective_date))
    got = [(r.product_id, r.price, r.cost, r.effective_date, r.expiry_date, r.is_current) for r in rows]
    assert got == [(1, Decimal("10.00"), Decimal("4.00"), dt.datetime(2024, 1, 1), t2, False),
                   (1, Decimal("11.00"), Decimal("4.40"), t2, None, True),
                   (2, Decimal("0.01"), None, dt.datetime(2024, 1, 1), None, True)]


def test_lookups_by_product_skip_row_groups(spark, sf001):
    fact = sales.sales_fact_clustered_write(spark, sf001)
    product = fact.where("product_key is not null").groupBy("product_key").count().orderBy(F.desc("count"), "product_key").first()["product_key"]
    lookup = fact.where(F.col("product_key") == product)
    found = len(lookup.collect())
    leaves = lookup._jdf.queryExecution().executedPlan().collectLeaves()
    read = leaves.apply(0).metrics().apply("numOutputRows").value()
    assert found and read < 0.6 * fact.count()


def test_copurchase_of_hand_worked_baskets(spark):
    baskets = {1: [1, 2, 3], 2: [1, 2, 2], 3: [3], 4: [2, 9]}  # product 9 is unknown
    items = spark.createDataFrame([(o, p) for o, products in baskets.items() for p in products], "order_id long, product_id long")
    products = spark.createDataFrame([(p,) for p in (1, 2, 3)], "product_id long")
    found = {(r["product_a"], r["product_b"]): (r["orders_together"], round(r["lift"], 6)) for r in sales.copurchase_pairs(items, products).collect()}
    assert found == {(1, 2): (2, round(2 * 4 / (2 * 3), 6)), (1, 3): (1, 1.0), (2, 3): (1, round(4 / (3 * 2), 6))}
