"""Order entry: orders received as JSON texts become stored orders and order lines.

An entry is loaded or rejected as a whole. Orders get their ids and lines their prices here; members that an
entry leaves out take their declared defaults, while explicit nulls stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.json_fields import array_field, integer_field, number_field, or_default, parse_object, string_field
from quarry.operators.keys import dense_keys, max_key
from quarry.operators.relational import drop_repeated_copies
from quarry.plans.sales import order_totals
from quarry.sources.catalog import values_seed
from quarry.sources.loads import Loads
from quarry.sources.tables import read_table
from quarry.sources.workspace import Workspace

STATUS_LENGTH = 20
# Shipping methods and what each may cost.
SHIPPING_RATES = [("Standard", 0), ("Express", 10), ("Express", 15), ("Express", 20), ("Next Day", 10), ("Next Day", 15), ("Next Day", 20)]
TABLES = {
    "orders": "order_id long, customer_id long, order_date timestamp_ntz, status string, shipping_method string, shipping_cost decimal(10,2)",
    "order_lines": "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2), discount decimal(5,2)",
    "rejected_entries": "entry_id long, payload string, reason string",
    "entry_results": "entry_id long, order_id long, line_count long, total_amount decimal(18,2), reason string",
}


def parse_entries(entries: DataFrame) -> DataFrame:
    """Each entry's order fields, defaults filled, and ``items``: its lines' product_id, quantity and discount.

    ``is_json`` says whether the payload is one complete JSON object. Values of a wrong JSON type are null. Left
    out, ``order_date`` is the time the entry was received, ``status`` is pending and ``discount`` is 0.
    """
    o = F.col("__o")
    item = lambda v: F.struct(integer_field(v, "product_id", "bigint").alias("product_id"), integer_field(v, "quantity").alias("quantity"),
                              or_default(v, "discount", number_field(v, "discount", "decimal(5,2)"), F.lit(0).cast("decimal(5,2)")).alias("discount"))
    parsed = entries.select("entry_id", "received_at", "payload", parse_object("payload").alias("__o"))
    return parsed.select(
        "entry_id", "payload", o.isNotNull().alias("is_json"), integer_field(o, "customer_id", "bigint").alias("customer_id"),
        or_default(o, "order_date", string_field(o, "order_date").try_cast("timestamp_ntz"), F.col("received_at")).alias("order_date"),
        or_default(o, "status", string_field(o, "status"), F.lit("pending")).alias("status"),
        string_field(o, "shipping_method").alias("shipping_method"), number_field(o, "shipping_cost", "decimal(10,2)").alias("shipping_cost"),
        F.coalesce(F.transform(array_field(o, "items"), item), F.array()).alias("items"))


def priced_lines(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """One row per item with its place in the entry, its product's price and whether the product is known."""
    items = parsed.select("entry_id", F.posexplode("items").alias("place", "i")).select("entry_id", "place", "i.*")
    known = products.select("product_id", F.col("price").alias("unit_price"), F.lit(True).alias("known"))
    return items.join(known, "product_id", "left")


def _reason(rates: DataFrame, parsed: DataFrame, lines: DataFrame, customers: DataFrame) -> DataFrame:
    """``parsed`` with ``reason``: the first rule that an entry breaks, or null."""
    faults = lines.groupBy("entry_id").agg(
        F.max(F.col("product_id").isNotNull() & F.col("known").isNull()).alias("__unknown"),
        F.max(F.col("product_id").isNull() | F.col("quantity").isNull() | F.col("unit_price").isNull()).alias("__missing"))
    buyers = customers.select("customer_id").distinct().withColumn("__buyer", F.lit(True))
    allowed = rates.withColumn("__allowed", F.lit(True))
    reason = (F.when(~F.col("is_json"), "not_json")
              .when(F.col("customer_id").isNotNull() & F.col("__buyer").isNull(), "unknown_customer")
              .when(F.col("__allowed").isNull(), "bad_shipping")
              .when(F.char_length("status") > STATUS_LENGTH, "long_status")
              .when(F.col("__unknown"), "unknown_product")
              .when(F.col("__missing"), "missing_value"))
    judged = parsed.join(buyers, "customer_id", "left").join(allowed, ["shipping_method", "shipping_cost"], "left").join(faults, "entry_id", "left")
    return judged.select(*parsed.columns, reason.alias("reason"))


def open_orders(ws: Workspace, orders: DataFrame, items: DataFrame) -> Loads:
    """The stored tables of ``ws``; on first use they start with the given orders and order lines."""
    loads = Loads(ws, TABLES, "order_loads")
    if "existing" not in loads.slots():
        load = loads.begin()
        loads.add(load, "orders", orders)
        loads.add(load, "order_lines", items)
        loads.commit(load, "existing")
    return loads


def load_entries(loads: Loads, entries: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Load all entries that no earlier load has seen, and return the results of every entry so far.

    Loaded entries get order ids above the greatest stored one, in ascending ``entry_id`` and without gaps. Orders,
    lines, rejected entries and results are committed together, so a load that stops anywhere is as if it had
    never begun. Copies of an entry count once.
    """
    ws = loads.ws
    seen = loads.read("entry_results").select("entry_id")
    new = drop_repeated_copies(entries.join(seen, "entry_id", "left_anti"), ["entry_id"]).checkpoint(eager=True)
    if new.isEmpty():
        return loads.read("entry_results")
    rates = ws.publish(values_seed(ws.spark, [(m, c) for m, c in SHIPPING_RATES], "shipping_method string, cost int")
                       .select("shipping_method", F.col("cost").cast("decimal(10,2)").alias("shipping_cost")), "shipping_rates")
    parsed = parse_entries(new)
    lines = priced_lines(parsed, products).checkpoint(eager=True)
    judged = _reason(rates, parsed, lines, customers).checkpoint(eager=True)

    load = loads.begin()
    accepted = dense_keys(judged.where("reason is null").drop("items"), ["entry_id"], "order_id", start=max_key(loads.read("orders"), "order_id") + 1)
    ids = accepted.select("entry_id", "order_id")
    orders = loads.add(load, "orders", accepted)
    numbered = dense_keys(lines.join(ids, "entry_id"), ["entry_id", "place"], "order_item_id", start=max_key(loads.read("order_lines"), "order_item_id") + 1)
    stored = loads.add(load, "order_lines", numbered)
    loads.add(load, "rejected_entries", judged.where("reason is not null"))
    totals = order_totals(orders, stored)
    loads.add(load, "entry_results", judged.select("entry_id", "reason").join(ids.join(totals, "order_id"), "entry_id", "left"))
    loads.commit(load)
    return loads.read("entry_results")


def order_entry_load(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Load the received entries into the stored orders of ``ws`` (by default new ones that start with the shop's own)."""
    table = lambda name: read_table(spark, tables_dir, name)
    loads = open_orders(ws or Workspace.create(spark, "order_entry"), table("shop_orders"), table("order_items"))
    return load_entries(loads, table("order_entries"), table("shop_customers"), table("products"))


def order_line_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every received order with its lines, left-out members filled with their defaults; orders without lines are kept."""
    parsed = parse_entries(read_table(spark, tables_dir, "order_entries")).where("is_json")
    return parsed.select("entry_id", "customer_id", "order_date", "status", "shipping_method", "shipping_cost",
                         F.posexplode_outer("items").alias("place", "i")).select("*", "i.*").drop("i")
