"""Data-quality checks for constraints that Parquet tables cannot enforce, and column defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnRule:
    column: str
    rule: str          # 'not_null' or 'max_length'
    limit: int | None = None


def column_violations(df: DataFrame, table_name: str, row_id: str, rules: Sequence[ColumnRule]) -> DataFrame:
    """One row per (row, column, rule) broken: ``table_name, row_id, column_name, rule, value``.

    Lengths count characters (code points); a null passes a length rule.  ``value`` is the
    offending text, null for ``not_null``.
    """
    checks = []
    for r in rules:
        c = F.col(r.column)
        if r.rule == "not_null":
            broken, value = c.isNull(), F.lit(None).cast("string")
        elif r.rule == "max_length":
            broken, value = c.isNotNull() & (F.char_length(c.cast("string")) > r.limit), c.cast("string")
        else:
            raise ValueError(f"unknown rule {r.rule!r}")
        checks.append(F.when(broken, F.struct(F.lit(r.column).alias("column_name"), F.lit(r.rule).alias("rule"),
                                              value.alias("value"))))
    found = df.select(F.col(row_id).cast("long").alias("row_id"),
                      F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return found.select(F.lit(table_name).alias("table_name"), "row_id", "v.column_name", "v.rule", "v.value")


def primary_key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """``null_key`` (rows with a null key) and ``repeated_key`` (a key on more than one row)."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    nulls = counted.where(F.col(key).isNull()).select(F.lit("null_key").alias("kind"),
                                                     F.lit(None).cast("long").alias("key_value"), "rows")
    repeats = counted.where(F.col(key).isNotNull() & (F.col("rows") > 1)).select(
        F.lit("repeated_key").alias("kind"), F.col(key).cast("long").alias("key_value"), "rows")
    out = nulls.unionByName(repeats)
    return out.select(F.lit(table_name).alias("table_name"), F.lit(key).alias("column_name"), "kind", "key_value", "rows")


def foreign_key_violations(child: DataFrame, table_name: str, fk: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """``orphan_fk``: non-null foreign key values absent from the parent, with their row counts.

    The child is counted per key value before the anti-join, so a hot value travels as
    one row per map task.
    """
    counted = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(parent_key).alias(fk)).where(F.col(fk).isNotNull()).distinct()
    orphans = counted.join(parents, fk, "left_anti")
    return orphans.select(F.lit(table_name).alias("table_name"), F.lit(fk).alias("column_name"),
                          F.lit("orphan_fk").alias("kind"), F.col(fk).cast("long").alias("key_value"), "rows")


def apply_defaults(df: DataFrame, defaults: Mapping[str, Column], layout: Sequence[str] | None = None) -> DataFrame:
    """Supply omitted columns with their declared defaults; columns present keep their values (nulls too)."""
    missing = {name: value for name, value in defaults.items() if name not in df.columns}
    out = df.withColumns(missing) if missing else df
    return out.select(*layout) if layout else out
