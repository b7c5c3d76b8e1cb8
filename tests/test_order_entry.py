"""Order entry against a plain reading of each payload, and loads that stop half-way."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from quarry.plans import order_entry
from quarry.sources.loads import Loads
from quarry.sources.tables import read_table
from quarry.sources.workspace import Workspace


def is_whole(value) -> bool:
    return isinstance(value, int) and not isinstance(value, bool)


def by_hand(spark, folder: str) -> list[tuple]:
    rows = {n: read_table(spark, folder, n).collect() for n in ("order_entries", "shop_customers", "products", "shop_orders")}
    customers, prices = {r["customer_id"] for r in rows["shop_customers"]}, {r["product_id"]: r["price"] for r in rows["products"]}
    next_id, out = max([r["order_id"] for r in rows["shop_orders"]], default=0) + 1, []
    for entry in sorted(rows["order_entries"]):
        try:
            order = json.loads(entry["payload"])
        except ValueError:
            order = None
        if not isinstance(order, dict):
            out.append((entry["entry_id"], None, None, None, "not_json"))
            continue
        items = order.get("items") or []
        method, cost = order.get("shipping_method"), order.get("shipping_cost")
        reason = None
        if order.get("customer_id") is not None and order["customer_id"] not in customers:
            reason = "unknown_customer"
        elif not (method == "Standard" and cost == 0 or method in ("Express", "Next Day") and cost in (10, 15, 20)):
            reason = "bad_shipping"
        elif len(order.get("status") or "") > 20:
            reason = "long_status"
        elif any(i.get("product_id") is not None and i["product_id"] not in prices for i in items):
            reason = "unknown_product"
        elif any(i.get("product_id") is None or not is_whole(i.get("quantity")) or prices[i["product_id"]] is None for i in items):
            reason = "missing_value"
        if reason:
            out.append((entry["entry_id"], None, None, None, reason))
            continue
        total = sum((prices[i["product_id"]] * i["quantity"] * (1 - Decimal(str(i.get("discount") or 0))) for i in items), Decimal(cost))
        out.append((entry["entry_id"], next_id, len(items), total.quantize(Decimal("0.01"), ROUND_HALF_UP), None))
        next_id += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_entries_by_hand(spark, data_root, folder):
    found = order_entry.order_entry_load(spark, f"{data_root}/{folder}")
    assert found.columns == ["entry_id", "order_id", "line_count", "total_amount", "reason"]
    assert sorted(map(tuple, found.collect())) == by_hand(spark, f"{data_root}/{folder}")


class Stopped(Exception):
    pass


def test_a_stopped_load_leaves_nothing_and_a_rerun_loads_once(spark, sf001, scratch, monkeypatch):
    ws = Workspace(spark, scratch, "entry_stops")
    entries = read_table(spark, sf001, "order_entries")
    customers, products, orders, items = (read_table(spark, sf001, n) for n in ("shop_customers", "products", "shop_orders", "order_items"))
    order_entry.load_entries(order_entry.open_orders(ws, orders, items), entries.where("entry_id <= 150"), customers, products)
    tables = ("orders", "order_lines", "rejected_entries", "entry_results")
    before = [Loads(ws, order_entry.TABLES, "order_loads").read(t).count() for t in tables]
    add = Loads.add
    for stop in tables[1:]:  # stops after some tables have been written
        def stopping(self, load, table, rows, stop=stop):
            if table == stop:
                raise Stopped
            return add(self, load, table, rows)

        monkeypatch.setattr(Loads, "add", stopping)
        with pytest.raises(Stopped):
            order_entry.load_entries(order_entry.open_orders(ws, orders, items), entries, customers, products)
        assert [Loads(ws, order_entry.TABLES, "order_loads").read(t).count() for t in tables] == before
    monkeypatch.undo()
    for _ in range(2):
        found = order_entry.order_entry_load(spark, sf001, ws)
        assert sorted(map(tuple, found.collect())) == by_hand(spark, sf001)
    stored = Loads(ws, order_entry.TABLES, "order_loads")
    assert stored.read("orders").join(orders.select("order_id"), "order_id", "left_semi").exceptAll(orders.select(*stored.read("orders").columns)).isEmpty()
    assert stored.read("orders").count() == orders.count() + found.where("reason is null").count()
    assert stored.read("order_lines").count() == items.count() + found.agg(F.sum("line_count")).first()[0]


def test_defaults_fill_only_what_is_left_out(spark, scratch):
    """Payloads made up for the test."""
    payloads = ['{"customer_id": 1, "items": [{"product_id": 2, "quantity": 3}, {"product_id": 2, "quantity": "two", "discount": null}]}',
                '{"customer_id": "x", "order_date": null, "status": null, "items": 5}', '{"order_date": "2025-02-03 04:05:06", "status": "new"}', "[1]"]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "entry_id long, payload string").withColumn("received_at", F.lit("2025-01-01").cast("timestamp_ntz"))
    rows.write.parquet(f"{scratch}/order_entries.parquet")
    found = order_entry.order_line_defaults(spark, scratch).orderBy("entry_id", "place").collect()
    assert [(r["entry_id"], str(r["order_date"])[:10], r["status"], r["quantity"], None if r["discount"] is None else float(r["discount"])) for r in found] == [
        (0, "2025-01-01", "pending", 3, 0.0), (0, "2025-01-01", "pending", None, None), (1, "None", None, None, None), (2, "2025-02-03", "new", None, None)]
