"""A first look at source tables before loading them: schema, first rows, and per column the nulls and distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import union_all
from quarry.sources.catalog import preview
from quarry.sources.tables import read_table

SOURCE_TABLES = ("business_feed", "reviews", "host_log_lines", "host_schedules", "shop_customers", "products", "shop_orders", "order_items",
                 "order_entries", "change_requests", "flat_orders", "demographics", "usage_profiles", "lifestyles")
# Sketches have 2**14 registers: a standard error below 1%, and exact counts of few values.
SKETCH_BITS = 14


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, position, data_type, rows, nulls and distinct_est.

    One pass over the table. Each task keeps a sketch of a few kilobytes for each column, whatever its number of
    values, and only the sketches are merged. Null isn't a value, an empty text is.
    """
    def values(name: str):
        # the sketch ignores empty texts, hence the sign before each value
        return F.hll_sketch_agg(F.concat(F.lit("="), F.col(f"`{name}`").cast("string")), SKETCH_BITS)

    found = df.agg(F.count("*").alias("rows"), *[F.struct(F.count(F.col(f"`{c}`")).alias("filled"), values(c).alias("sketch")).alias(f"c{i}")
                                                 for i, c in enumerate(df.columns)])
    columns = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        (F.col("rows") - F.col(f"c{i}.filled")).alias("nulls"),
                        F.when(F.col(f"c{i}.filled") > 0, F.hll_sketch_estimate(f"c{i}.sketch")).otherwise(0).alias("distinct_est"))
               for i, f in enumerate(df.schema)]
    return found.select("rows", F.explode(F.array(*columns)).alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.column_name", "c.position", "c.data_type", "rows", "c.nulls", "c.distinct_est")


def show_table(df: DataFrame, table_name: str, n: int = 5) -> None:
    """Print the table's schema and first rows."""
    schema, head = preview(df, n)
    print(f"{table_name}\n{schema}")
    head.show(n, truncate=40)


def source_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show every source table and profile all their columns."""
    tables = {name: read_table(spark, tables_dir, name) for name in SOURCE_TABLES}
    for name, df in tables.items():
        show_table(df, name)
    return union_all([profile_columns(df, name) for name, df in tables.items()])
