"""Constraint checks and defaults for the operational sales tables.

The declared database constraints (NOT NULL, VARCHAR lengths, primary and foreign keys,
column defaults) cannot be enforced by Parquet tables, so they become reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.quality import (ColumnRule, apply_defaults, column_violations, foreign_key_violations,
                                      primary_key_violations)
from quarry.operators.relational import union_all
from quarry.sources.tables import read_table

NN, ML = "not_null", "max_length"

# Declared column rules of the sales schema: (table, first column, rules).
COLUMN_RULES = {
    "shop_customers": ("customer_id", [
        ColumnRule("customer_name", NN), ColumnRule("customer_name", ML, 100), ColumnRule("email", ML, 100),
        ColumnRule("phone", ML, 20), ColumnRule("city", ML, 50), ColumnRule("state", ML, 50),
        ColumnRule("country", ML, 50), ColumnRule("postal_code", ML, 20)]),
    "products": ("product_id", [
        ColumnRule("product_name", NN), ColumnRule("product_name", ML, 100), ColumnRule("category", ML, 50),
        ColumnRule("subcategory", ML, 50), ColumnRule("price", NN)]),
    "shop_orders": ("order_id", [ColumnRule("status", ML, 20), ColumnRule("shipping_method", ML, 50)]),
    "order_items": ("order_item_id", [ColumnRule("quantity", NN), ColumnRule("unit_price", NN)]),
}

PRIMARY_KEYS = {"shop_customers": "customer_id", "products": "product_id", "shop_orders": "order_id",
                "order_items": "order_item_id"}
FOREIGN_KEYS = [("shop_orders", "customer_id", "shop_customers", "customer_id"),
                ("order_items", "order_id", "shop_orders", "order_id"),
                ("order_items", "product_id", "products", "product_id")]


def sales_column_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values breaking declared NOT NULL or maximum-length rules, one row per distinct breach."""
    frames = [column_violations(read_table(spark, tables_dir, t), t, row_id, rules)
              for t, (row_id, rules) in COLUMN_RULES.items()]
    return union_all(frames).distinct()


def sales_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated primary keys and foreign keys without a parent row."""
    t = {name: read_table(spark, tables_dir, name) for name in PRIMARY_KEYS}
    frames = [primary_key_violations(t[name], name, key) for name, key in PRIMARY_KEYS.items()]
    frames += [foreign_key_violations(t[child], child, fk, t[parent], pk) for child, fk, parent, pk in FOREIGN_KEYS]
    return union_all(frames)


def order_defaults(as_of: Column) -> dict[str, dict[str, Column]]:
    """Declared defaults: order time and line-less creation time ``as_of``, status pending, discount 0."""
    return {
        "shop_orders": {"order_date": as_of.cast("timestamp_ntz"), "status": F.lit("pending")},
        "order_items": {"discount": F.lit(0).cast("decimal(5,2)")},
    }


def fill_order_defaults(orders: DataFrame, items: DataFrame, as_of: Column,
                        order_layout: list[str], item_layout: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows ready to insert: omitted columns take their defaults; explicit nulls stay null."""
    d = order_defaults(as_of)
    return (apply_defaults(orders, d["shop_orders"], order_layout),
            apply_defaults(items, d["order_items"], item_layout))


# ---- expected results as DuckDB SQL over the input tables ---------------------------------

def _violations_sql() -> str:
    parts = []
    for t, (row_id, rules) in COLUMN_RULES.items():
        for r in rules:
            if r.rule == NN:
                parts.append(f"SELECT '{t}' AS table_name, CAST({row_id} AS BIGINT) AS row_id, '{r.column}' AS column_name, "
                             f"'not_null' AS rule, CAST(NULL AS VARCHAR) AS value FROM {t} WHERE {r.column} IS NULL")
            else:
                parts.append(f"SELECT '{t}', CAST({row_id} AS BIGINT), '{r.column}', 'max_length', CAST({r.column} AS VARCHAR) "
                             f"FROM {t} WHERE length(CAST({r.column} AS VARCHAR)) > {r.limit}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


SALES_COLUMN_VIOLATIONS_SQL = _violations_sql()

SALES_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{k}' AS column_name, 'null_key' AS kind, CAST(NULL AS BIGINT) AS key_value, "
     f"count(*) AS rows FROM {t} WHERE {k} IS NULL HAVING count(*) > 0" for t, k in PRIMARY_KEYS.items()]
    + [f"SELECT '{t}', '{k}', 'repeated_key', {k}, count(*) FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
       for t, k in PRIMARY_KEYS.items()]
    + [f"SELECT '{c}', '{fk}', 'orphan_fk', {fk}, count(*) FROM {c} WHERE {fk} IS NOT NULL AND {fk} NOT IN "
       f"(SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) GROUP BY {fk}" for c, fk, p, pk in FOREIGN_KEYS])
