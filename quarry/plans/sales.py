"""Operational sales tables and the declared sales warehouse built from them.

Inputs: ``shop_customers``, ``products``, ``shop_orders``, ``order_items`` (exact
duplicate rows share an ``order_item_id``) and ``change_requests`` (field updates to
customers and price factors for products).  Money is exact decimal throughout and
rounded half up to cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import date_id, month_text, ts_literal
from quarry.functions.money import line_amount, to_cents
from quarry.operators.dimensional import calendar_dimension
from quarry.operators.keys import dense_keys
from quarry.operators.relational import drop_repeated_copies
from quarry.operators.sampling import sample_n
from quarry.operators.scan import running_last
from quarry.operators.scd import as_of_lookup
from quarry.operators.topk import top_k_per_group
from quarry.sources.tables import read_table
from quarry.sources.workspace import Workspace

PATCHABLE_FIELDS = ("email", "phone", "address", "city")
TRACKED_CUSTOMER = ("customer_name", "email", "city", "state", "country", "postal_code")
PRODUCT_VERSION_COLUMNS = ("product_name", "category", "subcategory", "price", "cost")
_BLANK = r"^\s*$"
_PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?$"


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


# ---- orders and lines ----------------------------------------------------------------------

def order_lines(items: DataFrame) -> DataFrame:
    """Order lines with repeated copies of one ``order_item_id`` counted once."""
    return drop_repeated_copies(items, ["order_item_id"])


def order_totals(orders: DataFrame, items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per order: distinct line count and ``round(sum(line values) + shipping, 2)``, rounded once.

    Lines are summed per order before the join, so the join moves one row per order.
    Lines without a unit price are counted but add nothing; a null shipping cost is 0.
    ``keep`` names order columns to carry along, saving a second join to the orders.
    """
    # copies of a line share their order, so one shuffle by order serves all three steps
    lines = drop_repeated_copies(items.repartition("order_id"), ["order_id", "order_item_id"])
    value = F.when(F.col("unit_price").isNotNull(), line_amount("unit_price", "quantity", "discount"))
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"), F.sum(value).alias("__sum"))
    joined = orders.select("order_id", "shipping_cost", *keep).join(per_order, "order_id", "left")
    total = F.coalesce(F.col("__sum"), F.lit(0)) + F.coalesce(F.col("shipping_cost"), F.lit(0))
    return joined.select("order_id", *keep,
                         F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
                         to_cents(total).alias("total_amount"))


def price_lookup(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each line with its product's current list price and whether the two differ (null-safe)."""
    lines = order_lines(items).where(F.col("product_id").isNotNull())
    joined = lines.join(products.select("product_id", F.col("price").alias("list_price")), "product_id")
    return joined.select("order_item_id", "product_id", "unit_price", "list_price",
                         (~F.col("unit_price").eqNullSafe(F.col("list_price"))).alias("price_differs"))


def shipping_violations(orders: DataFrame) -> DataFrame:
    """Orders breaking: Standard costs 0; Express and Next Day cost 10, 15 or 20 (exact method text)."""
    method, cost = F.col("shipping_method"), F.col("shipping_cost")
    valid = (((method == "Standard") & (cost == 0))
             | (method.isin("Express", "Next Day") & cost.isin(10, 15, 20)))
    return orders.where(~F.coalesce(valid, F.lit(False))).select("order_id", "shipping_method", "shipping_cost")


def normalized_status(c: Column) -> Column:
    return F.lower(_trim_ws(c))


def orders_with_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    return order_totals(orders, items, keep=tuple(c for c in orders.columns if c not in ("order_id", "shipping_cost")))


def status_monthly_counts(orders: DataFrame, items: DataFrame) -> DataFrame:
    enriched = orders_with_totals(orders, items)
    return enriched.groupBy(month_text("order_date").alias("order_month"),
                            normalized_status(F.col("status")).alias("status")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(18,2)").alias("order_value"))


def customer_summary(customers: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer: orders, first and last order time and total spent (customers without orders kept)."""
    enriched = orders_with_totals(orders.where(F.col("customer_id").isNotNull()), items)
    per_customer = enriched.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"), F.sum("total_amount").alias("__spent"))
    out = customers.select("customer_id").join(per_customer, "customer_id", "left")
    return out.select(
        "customer_id", F.coalesce(F.col("order_count"), F.lit(0)).cast("long").alias("order_count"),
        "first_order_at", "last_order_at",
        F.coalesce(F.col("__spent"), F.lit(0)).cast("decimal(18,2)").alias("total_spent"))


def next_load_window(orders: DataFrame, as_of: Column) -> DataFrame:
    """From the day after the latest order to ``as_of``; an empty table starts 29 days back."""
    latest = orders.agg(F.max("order_date").alias("__m"))
    start = F.when(F.col("__m").isNull(), as_of - F.expr("INTERVAL 29 DAYS")).otherwise(
        F.col("__m") + F.expr("INTERVAL 1 DAY"))
    return latest.select(start.cast("timestamp_ntz").alias("window_start"), as_of.alias("window_end"),
                         (start > as_of).alias("is_empty"))


# ---- change requests -----------------------------------------------------------------------

def valid_customer_requests(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer requests for a patchable field of a known customer with a non-blank value."""
    value = F.col("value")
    r = requests.where((F.col("entity") == "customer") & F.col("field").isin(*PATCHABLE_FIELDS)
                       & F.col("customer_id").isNotNull() & value.isNotNull() & ~value.rlike(_BLANK))
    return r.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")


def patch_customers(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply the latest valid request per (customer, field): greatest requested_at, then request_id."""
    valid = valid_customer_requests(requests, customers)
    latest = valid.groupBy("customer_id").agg(*[
        F.max(F.when(F.col("field") == f, F.struct("requested_at", "request_id", "value"))).alias(f"__{f}")
        for f in PATCHABLE_FIELDS])
    joined = customers.join(latest, "customer_id", "left")
    return joined.select(*[
        F.coalesce(F.col(f"__{c}.value"), F.col(c)).alias(c) if c in PATCHABLE_FIELDS else F.col(c)
        for c in customers.columns])


def valid_price_factors(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Price-factor requests of known products whose trimmed value is a plain decimal above 0.

    ``factor`` is null where the value is too large for any price.
    """
    text = _trim_ws(F.col("value"))
    r = requests.where((F.col("entity") == "product") & (F.col("field") == "price_factor")
                       & F.col("product_id").isNotNull() & text.rlike(_PLAIN_DECIMAL) & text.rlike("[1-9]"))
    r = r.withColumn("factor", text.try_cast(_FACTOR))
    return r.join(products.select("product_id").distinct(), "product_id", "left_semi")


_FACTOR = "decimal(28,15)"
_STEP_TYPE = ("struct<requested_at:timestamp_ntz,request_id:bigint,price:decimal(10,2),cost:decimal(10,2),"
              "start_price:decimal(10,2),start_cost:decimal(10,2)>")


def _repriced(state: Column, factor: Column) -> tuple[Column, Column]:
    """Price and cost after a factor; both stay as they are if either wouldn't fit its column."""
    price, cost = (F.round(state[c] * factor, 2).try_cast("decimal(10,2)") for c in ("price", "cost"))
    fits = (price.isNotNull() | state["price"].isNull()) & (cost.isNotNull() | state["cost"].isNull()) & factor.isNotNull()
    return F.when(fits, price).otherwise(state["price"]), F.when(fits, cost).otherwise(state["cost"])


def reprice_history(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Per product: base price and cost, and the states after each valid factor in request order.

    Each step multiplies price and cost by the factor and rounds to cents half up, so the
    steps are folded in order (``aggregate`` over the product's sorted factors).  Every
    step also records the price and cost at the start of its moment (its ``requested_at``).
    Columns: product_id, price, cost (final), factors_applied, steps (array of states).
    """
    factors = valid_price_factors(requests, products)
    per_product = factors.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("requested_at", "request_id", "factor"))).alias("__f"))
    base = products.select("product_id", "price", "cost").join(per_product, "product_id", "left")
    init = F.struct(F.col("price").alias("price"), F.col("cost").alias("cost"),
                    F.lit(None).cast("timestamp_ntz").alias("ts"), F.col("price").alias("sp"), F.col("cost").alias("sc"),
                    F.array().cast(f"array<{_STEP_TYPE}>").alias("steps"))

    def step(acc, r):
        p, c = _repriced(acc, r["factor"])
        new_moment = acc["ts"].isNull() | (acc["ts"] != r["requested_at"])
        sp = F.when(new_moment, acc["price"]).otherwise(acc["sp"])
        sc = F.when(new_moment, acc["cost"]).otherwise(acc["sc"])
        rec = F.struct(r["requested_at"].alias("requested_at"), r["request_id"].alias("request_id"),
                       p.alias("price"), c.alias("cost"), sp.alias("start_price"), sc.alias("start_cost"))
        return F.struct(p.alias("price"), c.alias("cost"), r["requested_at"].alias("ts"), sp.alias("sp"),
                        sc.alias("sc"), F.concat(acc["steps"], F.array(rec)).alias("steps"))

    folded = base.select("product_id", F.aggregate(F.coalesce(F.col("__f"), F.array().cast(
        f"array<struct<requested_at:timestamp_ntz,request_id:bigint,factor:{_FACTOR}>>")), init, step).alias("s"))
    return folded.select("product_id", F.col("s.price").alias("price"), F.col("s.cost").alias("cost"),
                         F.size("s.steps").cast("int").alias("factors_applied"), F.col("s.steps").alias("steps"))


def reprice_products(products: DataFrame, requests: DataFrame) -> DataFrame:
    """``products`` at their final price and cost, and how many valid factors each one had.

    Only the running price and cost are kept, so the work per factor doesn't grow with their number.
    """
    factors = valid_price_factors(requests, products).groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("requested_at", "request_id", "factor"))).alias("__f"))

    def step(state, r):
        price, cost = _repriced(state, r["factor"])
        return F.struct(price.alias("price"), cost.alias("cost"))

    final = products.select("product_id", "price", "cost").join(factors, "product_id").select(
        "product_id", F.aggregate("__f", F.struct("price", "cost"), step).alias("__s"), F.size("__f").alias("factors_applied"))
    final = products.select("product_id", "price", "cost").join(final, "product_id", "left").select(
        "product_id", F.when(F.col("__s").isNull(), F.col("price")).otherwise(F.col("__s.price")).alias("__p"),
        F.when(F.col("__s").isNull(), F.col("cost")).otherwise(F.col("__s.cost")).alias("__c"), F.coalesce("factors_applied", F.lit(0)).alias("factors_applied"))
    joined = products.join(final, "product_id", "left")
    return joined.select(*[F.col("__p").alias("price") if c == "price" else
                           F.col("__c").alias("cost") if c == "cost" else F.col(c) for c in products.columns],
                         "factors_applied")


# ---- versioned dimensions ------------------------------------------------------------------

def _close_versions(versions: DataFrame, key: str, surrogate: str) -> DataFrame:
    """Number versions 1..N by (key, effective_date) and end each where the key's next one starts.

    Consecutive keys of one natural key are consecutive numbers, so the next version is
    found by an equi-join on ``surrogate + 1`` -- no window per natural key.
    """
    numbered = dense_keys(versions, [key, "effective_date"], surrogate)
    following = numbered.select((F.col(surrogate) - 1).alias(surrogate), key,
                                F.col("effective_date").alias("expiry_date"))
    return numbered.join(following, [surrogate, key], "left").withColumn(
        "is_current", F.col("expiry_date").isNull())


def customer_versions(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Type-2 customer dimension opened at ``created_at``; a new version whenever a moment's
    valid requests change a tracked attribute (only email and city can change by request).

    The state before and after each moment is a running "latest request per field",
    computed by a range-partitioned scan (``running_last``): each moment contributes a
    probe row ordered before its own requests, so the probe sees the state before the
    moment.  No step gathers one customer's rows in a single task.
    """
    fields = ("email", "city")
    valid = valid_customer_requests(requests, customers).where(F.col("field").isin(*fields))
    moments = valid.groupBy("customer_id", "requested_at").agg(*[
        F.max(F.when(F.col("field") == f, F.struct("request_id", "value")))["value"].alias(f"__{f}")
        for f in fields])
    probes = moments.select("customer_id", "requested_at", F.lit(0).alias("__kind"),
                            *[F.lit(None).cast("string").alias(f"__{f}") for f in fields])
    updates = moments.select("customer_id", "requested_at", F.lit(1).alias("__kind"), *[f"__{f}" for f in fields])
    scanned = running_last(probes.unionByName(updates), "customer_id", ["requested_at", "__kind"],
                           [f"__{f}" for f in fields])
    before = scanned.where(F.col("__kind") == 0).select(
        "customer_id", "requested_at", *[F.col(f"__{f}_now").alias(f"__{f}_before") for f in fields])
    after = scanned.where(F.col("__kind") == 1).select(
        "customer_id", "requested_at", *[F.col(f"__{f}_now").alias(f"__{f}_after") for f in fields])
    base = customers.select("customer_id", *TRACKED_CUSTOMER, "created_at")
    steps = after.join(before, ["customer_id", "requested_at"]).join(base, "customer_id")
    changed = F.lit(False)
    for f in fields:
        now = F.coalesce(F.col(f"__{f}_after"), F.col(f))
        prev = F.coalesce(F.col(f"__{f}_before"), F.col(f))
        steps = steps.withColumn(f"__{f}_now", now)
        changed = changed | ~now.eqNullSafe(prev)
    new_versions = steps.where(changed).select(
        "customer_id", *[F.col(f"__{c}_now").alias(c) if c in fields else F.col(c) for c in TRACKED_CUSTOMER],
        F.col("requested_at").alias("effective_date"))
    first = base.select("customer_id", *TRACKED_CUSTOMER, F.col("created_at").alias("effective_date"))
    versions = _close_versions(first.unionByName(new_versions), "customer_id", "customer_key")
    return versions.select("customer_key", "customer_id", *TRACKED_CUSTOMER, "effective_date", "expiry_date",
                           "is_current")


def product_versions(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Type-2 product dimension: a new version when a moment's price factors change price or cost.

    The changed moments are read from each product's folded steps: the last step of a
    moment opens a version when its price or cost differs (null-safely) from the values at
    the start of that moment.  No window per product is needed.
    """
    history = reprice_history(products, requests)
    last_of_moment = F.filter(
        "steps", lambda x, i: (i == F.size("steps") - 1) | (F.element_at("steps", i + 2)["requested_at"] != x["requested_at"]))
    changed = F.filter(last_of_moment, lambda x: ~(x["price"].eqNullSafe(x["start_price"])
                                                   & x["cost"].eqNullSafe(x["start_cost"])))
    moments = history.select("product_id", F.explode(changed).alias("m"))
    base = products.select("product_id", *PRODUCT_VERSION_COLUMNS, "created_at")
    new_versions = moments.join(base.drop("price", "cost"), "product_id").select(
        "product_id", "product_name", "category", "subcategory", F.col("m.price").alias("price"),
        F.col("m.cost").alias("cost"), F.col("m.requested_at").alias("effective_date"))
    first = base.select("product_id", *PRODUCT_VERSION_COLUMNS, F.col("created_at").alias("effective_date"))
    versions = _close_versions(first.unionByName(new_versions), "product_id", "product_key")
    return versions.select("product_key", "product_id", *PRODUCT_VERSION_COLUMNS, "effective_date", "expiry_date",
                           "is_current")


def order_calendar(orders: DataFrame) -> DataFrame:
    """Calendar covering every day from the first to the last order date."""
    bounds = orders.agg(F.to_date(F.min("order_date")).alias("start"), F.to_date(F.max("order_date")).alias("end"))
    return calendar_dimension(bounds.where(F.col("start").isNotNull()))


def orders_customer_as_of(orders: DataFrame, cust_dim: DataFrame) -> DataFrame:
    versions = cust_dim.select("customer_id", "effective_date", "expiry_date", "customer_key")
    looked = as_of_lookup(orders.select("order_id", "customer_id", "order_date"), versions, "customer_id",
                          "order_date", "effective_date", "expiry_date", ["customer_key"])
    return looked.select("order_id", "customer_id", "customer_key",
                         F.col("customer_key").isNotNull().alias("version_found"))


FACT_COLUMNS = ("sales_key", "order_id", "order_item_id", "customer_key", "product_key", "date_key", "quantity",
                "unit_price", "discount", "sales_amount", "cost_amount", "profit_amount")


def line_fact_detail(orders: DataFrame, items: DataFrame, cust_dim: DataFrame | None, prod_dim: DataFrame) -> DataFrame:
    """Fact lines plus the product id, version category and order time they were derived from.

    The customer's version depends on the order alone, so it is looked up once per order; without
    ``cust_dim`` the customer key is null.

    ``sales_key`` is the line's ``order_item_id`` (unique once copies are removed).
    """
    placed = orders.select("order_id", "customer_id", "order_date").withColumn("customer_key", F.lit(None).cast("long"))
    if cust_dim is not None:
        cust = cust_dim.select("customer_id", "effective_date", "expiry_date", "customer_key")
        placed = as_of_lookup(placed.drop("customer_key"), cust, "customer_id", "order_date", "effective_date", "expiry_date", ["customer_key"])
    lines = order_lines(items.join(placed, "order_id"))
    prod = prod_dim.select("product_id", "effective_date", "expiry_date", "product_key",
                           F.col("cost").alias("version_cost"), F.col("category").alias("version_category"))
    keyed = as_of_lookup(lines, prod, "product_id", "order_date", "effective_date", "expiry_date",
                         ["product_key", "version_cost", "version_category"])
    sales = F.when(F.col("unit_price").isNotNull(), to_cents(line_amount("unit_price", "quantity", "discount"), 10))
    cost = (F.col("version_cost") * F.col("quantity")).cast("decimal(10,2)")
    return keyed.select(
        F.col("order_item_id").alias("sales_key"), "order_id", "order_item_id", "customer_key", "product_key",
        date_id("order_date").alias("date_key"), "quantity", "unit_price", "discount",
        sales.alias("sales_amount"), cost.alias("cost_amount"),
        (sales - cost).cast("decimal(10,2)").alias("profit_amount"),
        "product_id", "version_category", "order_date")


def line_fact(orders: DataFrame, items: DataFrame, cust_dim: DataFrame, prod_dim: DataFrame) -> DataFrame:
    return line_fact_detail(orders, items, cust_dim, prod_dim).select(*FACT_COLUMNS)


def profit_by_category_month(detail: DataFrame) -> DataFrame:
    return detail.groupBy(F.col("version_category").alias("category"), month_text("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("line_count"),
        *[F.sum(c).cast("decimal(18,2)").alias(c) for c in ("sales_amount", "cost_amount", "profit_amount")])


def product_ranking(orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The best selling products of each category, from the lines of known orders."""
    sales = F.when(F.col("unit_price").isNotNull(), to_cents(line_amount("unit_price", "quantity", "discount"), 10))
    lines = order_lines(items).join(orders.select("order_id"), "order_id", "left_semi").withColumn("sales_amount", sales)
    per_product = lines.groupBy("product_id").agg(F.sum("sales_amount").cast("decimal(18,2)").alias("sales_amount"),
                                                   F.sum("quantity").cast("long").alias("units"))
    ranked = per_product.join(products.select("product_id", "category"), "product_id")
    top = top_k_per_group(ranked, ["category"], [F.col("sales_amount").desc_nulls_last(), F.col("product_id").asc()], k)
    return top.select("category", "rank", "product_id", "sales_amount", "units")


def daily_totals(fact: DataFrame) -> DataFrame:
    """Lines and exact sums of the fact per day."""
    sums = [F.sum(c).cast("decimal(18,2)").alias(c) for c in ("sales_amount", "cost_amount", "profit_amount")]
    per_day = fact.groupBy("date_key").agg(F.count("*").alias("lines"), *sums)
    return per_day.select("date_key", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd").alias("date"), "lines", *[s for s in ("sales_amount", "cost_amount", "profit_amount")])


def copurchase_pairs(items: DataFrame, products: DataFrame) -> DataFrame:
    """Products that share an order, and how much more often than chance (lift above 1)."""
    lines = items.where("order_id is not null").join(products.select("product_id").distinct(), "product_id", "left_semi")
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("basket"))  # of one order
    sold = lines.select("order_id", "product_id").distinct().groupBy("product_id").agg(F.count("*").alias("n"))
    firsts = baskets.select("basket", F.posexplode("basket").alias("place", "product_a"))  # no row holds all pairs of a basket
    pairs = firsts.select("product_a", F.explode(F.slice("basket", F.col("place") + 2, F.size("basket"))).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    total = baskets.agg(F.count("*").alias("baskets"))
    with_counts = (pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
                   .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b").crossJoin(F.broadcast(total)))  # one row
    lift = F.col("orders_together").cast("double") * F.col("baskets") / (F.col("n_a").cast("double") * F.col("n_b"))
    return with_counts.select("product_a", "product_b", "orders_together", lift.alias("lift"))


def rfm_scores(summary: DataFrame) -> DataFrame:
    """Scores from 1 to 5 by the share of buyers who bought less recently, less often or for less.

    Positions come from a distributed sort; equal values share the first of their positions.
    """
    buyers = summary.where("order_count > 0").select("customer_id", "last_order_at", "order_count", "total_spent").checkpoint(eager=True)
    n, scored = buyers.count(), buyers
    for column, name in (("last_order_at", "recency_score"), ("order_count", "frequency_score"), ("total_spent", "monetary_score")):
        placed = dense_keys(buyers.select(column, "customer_id"), [column, "customer_id"], "__at").groupBy(column).agg(F.min("__at").alias("__at"))
        unknown = buyers.where(F.col(column).isNull()).count()  # they come first, but are worse than nobody
        score = (1 + F.floor(5 * F.greatest(F.col("__at") - 1 - unknown, F.lit(0)) / F.lit(n))).cast("int")
        scored = scored.join(placed.select(F.col(column).alias("__value"), score.alias(name)), F.col(column).eqNullSafe(F.col("__value"))).drop("__value")
    return scored.select("customer_id", "last_order_at", "order_count", "total_spent", "recency_score", "frequency_score", "monetary_score")


# ---- jobs over the input tables ------------------------------------------------------------

def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def order_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_totals(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "order_items"))


def order_item_price_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_lookup(_t(spark, tables_dir, "order_items"), _t(spark, tables_dir, "products"))


def shipping_cost_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shipping_violations(_t(spark, tables_dir, "shop_orders"))


def order_status_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_monthly_counts(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "order_items"))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_summary(_t(spark, tables_dir, "shop_customers"), _t(spark, tables_dir, "shop_orders"),
                            _t(spark, tables_dir, "order_items"))


def next_order_load_window(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-10 00:00:00") -> DataFrame:
    return next_load_window(_t(spark, tables_dir, "shop_orders"), ts_literal(as_of))


def customer_random_sample(spark: SparkSession, tables_dir: str, n: int = 100, seed: int = 20250110) -> DataFrame:
    return sample_n(_t(spark, tables_dir, "shop_customers"), "customer_id", n, seed)


def customer_patch_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patch the customer table with the latest valid requests and publish it as the new version."""
    ws = Workspace.create(spark, "customer_patch")
    customers = ws.publish(_t(spark, tables_dir, "shop_customers"), "customers")
    patched = patch_customers(customers, _t(spark, tables_dir, "change_requests"))
    return ws.publish(patched, "customers")


def product_reprice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reprice the product table by the valid factors and publish it as the new version."""
    ws = Workspace.create(spark, "product_reprice")
    products = ws.publish(_t(spark, tables_dir, "products"), "products")
    repriced = ws.publish(reprice_products(products, _t(spark, tables_dir, "change_requests")), "products")
    return repriced.select("product_id", "price", "cost", "factors_applied")


def calendar_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_calendar(_t(spark, tables_dir, "shop_orders"))


def sales_customer_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "sales_customer_scd2")
    dim = customer_versions(_t(spark, tables_dir, "shop_customers"), _t(spark, tables_dir, "change_requests"))
    return ws.publish(dim, "dim_customer")


def sales_product_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace.create(spark, "sales_product_scd2")
    dim = product_versions(_t(spark, tables_dir, "products"), _t(spark, tables_dir, "change_requests"))
    return ws.publish(dim, "dim_product")


def order_customer_as_of_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    dim = customer_versions(_t(spark, tables_dir, "shop_customers"), _t(spark, tables_dir, "change_requests"))
    return orders_customer_as_of(_t(spark, tables_dir, "shop_orders"), dim)


def publish_warehouse_dimensions(ws: Workspace, spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    requests = _t(spark, tables_dir, "change_requests")
    return {
        "dim_date": ws.publish(order_calendar(_t(spark, tables_dir, "shop_orders")), "dim_date"),
        "dim_customer": ws.publish(customer_versions(_t(spark, tables_dir, "shop_customers"), requests), "dim_customer"),
        "dim_product": ws.publish(product_versions(_t(spark, tables_dir, "products"), requests), "dim_product"),
    }


def sales_warehouse_line_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the calendar, customer and product dimensions, then the line-level fact built on them."""
    ws = Workspace.create(spark, "sales_warehouse")
    dims = publish_warehouse_dimensions(ws, spark, tables_dir)
    fact = line_fact(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "order_items"),
                     dims["dim_customer"], dims["dim_product"])
    return ws.publish(fact, "fact_sales")


def sales_profit_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    versions = product_versions(_t(spark, tables_dir, "products"), _t(spark, tables_dir, "change_requests"))
    return profit_by_category_month(line_fact_detail(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "order_items"), None, versions))


def product_sales_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_ranking(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "order_items"), _t(spark, tables_dir, "products"))


def clustered_fact_write(ws: Workspace, fact: DataFrame, name: str = "fact_sales_clustered") -> DataFrame:
    """Write the fact partitioned by ``date_key`` and sorted by customer then product within files.

    The order serves lookups by date and customer. For those by product, which the files don't
    follow, every file has a Bloom filter of its products.

    Range partitioning on (date_key, customer_key, product_key) spreads a busy day over
    several tasks instead of one, and each task's files come out already ordered.
    """
    order = ["date_key", "customer_key", "product_key"]
    # a fixed writer count keeps the write parallel; adaptive coalescing would merge the
    # ranges of a small fact into one task writing every date partition alone
    conf = fact.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    writers = int(conf) if conf.isdigit() else 200
    laid_out = fact.repartitionByRange(writers, *order)
    return ws.publish(laid_out, name, partition_by=["date_key"], sort_within=order,
                      options={"parquet.bloom.filter.enabled#product_key": "true"}, read_options={}).select(*FACT_COLUMNS)


def sales_fact_clustered_write(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Build the line fact and write it laid out for lookups, replacing the table of an earlier run."""
    ws = ws or Workspace.lasting(spark, "sales_fact_clustered")
    dims = publish_warehouse_dimensions(ws, spark, tables_dir)
    fact = line_fact(_t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "order_items"),
                     dims["dim_customer"], dims["dim_product"])
    return clustered_fact_write(ws, fact)


def load_fact_increment(ws: Workspace, orders: DataFrame, items: DataFrame, cust_dim: DataFrame,
                        prod_dim: DataFrame, upto: Column | None = None) -> int:
    """Append fact lines that no earlier load has (of orders before ``upto``), however late they or their orders arrive.

    The highest sales key and the latest order time so far, as a watermark that filters nothing,
    are kept in a small ``fact_load_state`` table, whose row for each load also commits it: a load that stopped before is written again.  Each load has its own
    ``load_id`` partition; of earlier ones only the ids are read.  New sales keys continue above the previous maximum.  Returns
    the number of lines appended (0 when there are no new ones).
    """
    spark = ws.spark
    if ws.exists("fact_load_state"):
        state = ws.read("fact_load_state").orderBy(F.desc("load_id")).first()
        load_id, watermark, top_key = state["load_id"] + 1, state["watermark"], state["max_sales_key"]
        loaded = spark.read.parquet(ws.path("fact_sales")).where(F.col("load_id") < load_id)
        loaded = loaded.select("order_id", F.col("order_item_id").alias("__loaded"))
        items = items.alias("i").join(loaded.alias("l"), (F.col("i.order_id") == F.col("l.order_id")) & F.col("i.order_item_id").eqNullSafe(F.col("l.__loaded")), "left_anti")
    else:
        load_id, watermark, top_key = 1, None, 0
    new_orders = orders.join(items.select("order_id").distinct(), "order_id", "left_semi")
    if upto is not None:
        new_orders = new_orders.where(F.col("order_date") < upto)
    detail = line_fact_detail(new_orders, items, cust_dim, prod_dim)
    fresh = dense_keys(detail.drop("sales_key"), ["order_item_id"], "sales_key", start=top_key + 1)
    fresh = fresh.select(*FACT_COLUMNS)
    path = ws.path("fact_sales", f"load_id={load_id}")
    fresh.write.mode("overwrite").parquet(path)
    summary = spark.read.schema(fresh.schema).parquet(path).agg(F.count(F.lit(1)).alias("n"), F.max("sales_key").alias("k")).first()
    ws.register("fact_sales", ws.path("fact_sales"), partitioned=True)
    times = [t for t in (watermark, new_orders.agg(F.max("order_date")).first()[0]) if t is not None]
    state_row = spark.createDataFrame([(load_id, max(times, default=None), int(summary["k"] or top_key), int(summary["n"]))],
                                      "load_id int, watermark timestamp_ntz, max_sales_key long, rows long")
    state_row.write.mode("overwrite").parquet(ws.path("fact_load_state", f"run={load_id}"))
    ws.register("fact_load_state", ws.path("fact_load_state"), partitioned=True)
    return int(summary["n"])


def sales_fact_incremental_load(spark: SparkSession, tables_dir: str, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Load the fact up to ``cutoff``, then the newer orders, then once more (adding nothing)."""
    ws = Workspace.create(spark, "sales_fact_incremental")
    dims = publish_warehouse_dimensions(ws, spark, tables_dir)
    orders, items = _t(spark, tables_dir, "shop_orders"), _t(spark, tables_dir, "order_items")
    load_fact_increment(ws, orders, items, dims["dim_customer"], dims["dim_product"], upto=ts_literal(cutoff))
    load_fact_increment(ws, orders, items, dims["dim_customer"], dims["dim_product"])
    load_fact_increment(ws, orders, items, dims["dim_customer"], dims["dim_product"])
    return ws.read("fact_sales").select(*FACT_COLUMNS)


def sales_fact_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily totals of the full fact; days on which the incrementally loaded one differs go to ``fact_differences``."""
    ws = Workspace.create(spark, "sales_daily_totals")
    full = ws.publish(daily_totals(sales_warehouse_line_fact(spark, tables_dir)), "daily_totals")
    loaded = ws.publish(daily_totals(sales_fact_incremental_load(spark, tables_dir)), "daily_totals_loaded")
    differing = full.exceptAll(loaded).withColumn("fact", F.lit("full")).unionByName(loaded.exceptAll(full).withColumn("fact", F.lit("incremental")))
    ws.publish(differing, "fact_differences")
    return full


def product_copurchase_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copurchase_pairs(_t(spark, tables_dir, "order_items"), _t(spark, tables_dir, "products"))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_scores(customer_order_summary(spark, tables_dir))


# ---- expected results as DuckDB SQL over the input tables, used by the tests ---------------

ORDER_TOTALS_SQL = """
WITH lines AS (SELECT DISTINCT * FROM order_items),
per AS (
  SELECT order_id, count(*) AS line_count,
         sum(CASE WHEN unit_price IS NOT NULL THEN unit_price * quantity * (1 - coalesce(discount, 0)) END) AS s
  FROM lines GROUP BY order_id)
SELECT o.order_id, coalesce(p.line_count, 0) AS line_count,
       CAST(round(coalesce(p.s, 0) + coalesce(o.shipping_cost, 0), 2) AS DECIMAL(18,2)) AS total_amount
FROM shop_orders o LEFT JOIN per p USING (order_id)
"""

PRICE_LOOKUP_SQL = """
SELECT l.order_item_id, l.product_id, l.unit_price, p.price AS list_price,
       l.unit_price IS DISTINCT FROM p.price AS price_differs
FROM (SELECT DISTINCT * FROM order_items) l JOIN products p ON l.product_id = p.product_id
"""

SHIPPING_VIOLATIONS_SQL = """
SELECT order_id, shipping_method, shipping_cost FROM shop_orders
WHERE NOT coalesce((shipping_method = 'Standard' AND shipping_cost = 0)
               OR (shipping_method IN ('Express', 'Next Day') AND shipping_cost IN (10, 15, 20)), false)
"""

STATUS_MONTHLY_SQL = f"""
WITH t AS ({ORDER_TOTALS_SQL})
SELECT strftime(o.order_date, '%Y-%m') AS order_month,
       lower(regexp_replace(o.status, '^\\s+|\\s+$', '', 'g')) AS status,
       count(*) AS orders, CAST(sum(t.total_amount) AS DECIMAL(18,2)) AS order_value
FROM shop_orders o JOIN t USING (order_id) GROUP BY ALL
"""

CUSTOMER_SUMMARY_SQL = f"""
WITH t AS ({ORDER_TOTALS_SQL}),
g AS (
  SELECT o.customer_id, count(*) AS n, min(o.order_date) AS f, max(o.order_date) AS l, sum(t.total_amount) AS s
  FROM shop_orders o JOIN t USING (order_id) WHERE o.customer_id IS NOT NULL GROUP BY 1)
SELECT c.customer_id, coalesce(g.n, 0) AS order_count, g.f AS first_order_at, g.l AS last_order_at,
       CAST(coalesce(g.s, 0) AS DECIMAL(18,2)) AS total_spent
FROM shop_customers c LEFT JOIN g USING (customer_id)
"""

NEXT_LOAD_WINDOW_SQL = """
WITH m AS (SELECT max(order_date) AS m FROM shop_orders),
s AS (SELECT CASE WHEN m IS NULL THEN TIMESTAMP '2025-01-10 00:00:00' - INTERVAL 29 DAY
                  ELSE m + INTERVAL 1 DAY END AS window_start FROM m)
SELECT window_start, TIMESTAMP '2025-01-10 00:00:00' AS window_end,
       window_start > TIMESTAMP '2025-01-10 00:00:00' AS is_empty FROM s
"""

CUSTOMER_PATCH_SQL = """
WITH v AS (
  SELECT * FROM change_requests
  WHERE entity = 'customer' AND field IN ('email', 'phone', 'address', 'city')
    AND value IS NOT NULL AND NOT regexp_matches(value, '^\\s*$')
    AND customer_id IN (SELECT customer_id FROM shop_customers)),
w AS (SELECT *, row_number() OVER (PARTITION BY customer_id, field ORDER BY requested_at DESC, request_id DESC) AS rn FROM v),
p AS (
  SELECT customer_id,
         max(CASE WHEN field = 'email' THEN value END) AS email, max(CASE WHEN field = 'phone' THEN value END) AS phone,
         max(CASE WHEN field = 'address' THEN value END) AS address, max(CASE WHEN field = 'city' THEN value END) AS city
  FROM w WHERE rn = 1 GROUP BY customer_id)
SELECT c.customer_id, c.customer_name, coalesce(p.email, c.email) AS email, coalesce(p.phone, c.phone) AS phone,
       coalesce(p.address, c.address) AS address, coalesce(p.city, c.city) AS city, c.state, c.country,
       c.postal_code, c.created_at
FROM shop_customers c LEFT JOIN p USING (customer_id)
"""

PRODUCT_REPRICE_SQL = """
WITH RECURSIVE v AS (
  SELECT product_id, requested_at, request_id,
         CAST(regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS DECIMAL(24,12)) AS factor
  FROM change_requests
  WHERE entity = 'product' AND field = 'price_factor' AND product_id IN (SELECT product_id FROM products)
    AND regexp_full_match(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), '[0-9]+(\\.[0-9]+)?')),
f AS (SELECT product_id, factor, row_number() OVER (PARTITION BY product_id ORDER BY requested_at, request_id) AS k
      FROM v WHERE factor > 0),
s AS (
  SELECT product_id, price, cost, 0 AS k FROM products
  UNION ALL
  SELECT s.product_id, CAST(round(s.price * f.factor, 2) AS DECIMAL(10,2)),
         CAST(round(s.cost * f.factor, 2) AS DECIMAL(10,2)), s.k + 1
  FROM s JOIN f ON f.product_id = s.product_id AND f.k = s.k + 1)
SELECT product_id, price, cost, CAST(k AS INT) AS factors_applied
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY k DESC) AS rn FROM s) WHERE rn = 1
"""

CALENDAR_SQL = """
WITH b AS (SELECT CAST(min(order_date) AS DATE) AS lo, CAST(max(order_date) AS DATE) AS hi FROM shop_orders),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT CAST(strftime(date, '%Y%m%d') AS INT) AS date_id, date, CAST(day(date) AS INT) AS day,
       CAST(month(date) AS INT) AS month, CAST(year(date) AS INT) AS year, CAST(quarter(date) AS INT) AS quarter,
       CAST(isodow(date) AS INT) AS day_of_week, dayname(date) AS day_name, monthname(date) AS month_name,
       isodow(date) >= 6 AS is_weekend
FROM d
"""

COPURCHASE_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
c AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM p JOIN c ca ON ca.product_id = product_a JOIN c cb ON cb.product_id = product_b
"""

RFM_SQL = f"""
WITH s AS (SELECT * FROM ({CUSTOMER_SUMMARY_SQL}) WHERE order_count > 0)
SELECT customer_id, last_order_at, order_count, total_spent,
       CAST(CASE WHEN last_order_at IS NULL THEN 1 ELSE 1 + (rank() OVER (ORDER BY last_order_at) - 1) * 5 // count(*) OVER () END AS INT) AS recency_score,
       CAST(1 + (rank() OVER (ORDER BY order_count) - 1) * 5 // count(*) OVER () AS INT) AS frequency_score,
       CAST(1 + (rank() OVER (ORDER BY total_spent) - 1) * 5 // count(*) OVER () AS INT) AS monetary_score
FROM s
"""

SHOP_ORDERS_SQL = "SELECT * FROM shop_orders"
ORDER_ITEMS_SQL = "SELECT * FROM order_items"
