"""Catalog operations: idempotent namespaces and typed tables, first-run table reads, ad-hoc SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.relational import union_all


def ensure_tables(spark: SparkSession, namespace: str, specs: Mapping[str, StructType], location_root: str) -> DataFrame:
    """Create ``namespace`` and empty Parquet tables of the given schemas when absent.

    Existing tables are left exactly as they are, rows included.  Returns one row per
    table: ``table_name, column_count, row_count`` read from the catalog afterwards.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location_root.rstrip('/')}/{namespace}.db'")
    for name, schema in specs.items():
        if not spark.catalog.tableExists(name, namespace):
            spark.catalog.createTable(f"{namespace}.{name}", path=f"{location_root.rstrip('/')}/{namespace}/{name}",
                                      source="parquet", schema=schema)
    reports = []
    for name in specs:
        table = spark.table(f"`{namespace}`.`{name}`")
        reports.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(len(table.columns)).cast("int").alias("column_count"), "row_count"))
    return union_all(reports)


def table_or_empty(spark: SparkSession, name: str, schema: StructType | str) -> DataFrame:
    """The catalog table ``name`` if it exists, else an empty frame of ``schema`` (a first run).

    Only absence counts as a first run; any other read error propagates.
    """
    if spark.catalog.tableExists(name):
        return spark.table(name)
    return spark.createDataFrame([], schema)


def catalog_sql(spark: SparkSession, query: str, args: Mapping[str, object] | None = None) -> DataFrame:
    """Run parameterised SQL (``:name`` markers) over catalog tables."""
    return spark.sql(query, args=dict(args or {}))


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> tuple[str, DataFrame]:
    """The schema as text and the first ``n`` rows (in ``order_by`` order when given)."""
    head = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    return df.schema.treeString(), head


def managed_table_sink(df: DataFrame, name: str) -> DataFrame:
    """Replace a managed catalog table with ``df`` (the table's files live in the warehouse folder).

    Use a workspace's versioned ``publish`` instead when the plan reads the table it replaces.
    """
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def values_seed(spark: SparkSession, rows: list[tuple], schema: StructType | str, table: str | None = None) -> DataFrame:
    """Literal rows as a typed frame, appended to catalog table ``table`` when one is given."""
    df = spark.createDataFrame(rows, schema)
    if table:
        df.write.insertInto(table)
        return spark.table(table)
    return df
