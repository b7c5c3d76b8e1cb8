"""Subscriber profile: three attribute tables joined into one row per subscriber, with segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.draws import uniform_choice
from quarry.operators.relational import profile_join
from quarry.sources.files import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from quarry.sources.tables import read_table
from quarry.sources.workspace import Workspace

PROFILE_TABLES = ("demographics", "usage_profiles", "lifestyles")
# Segment labels; each is drawn uniformly at random, independent of the attributes.
INCOME_CATEGORIES = ("High Income Earners", "Middle Income Earners", "Low Income Earners")
SOCIO_ECONOMIC_SEGMENTS = ("Premium", "Mass Market", "Value Seekers")


def assign_segments(df: DataFrame, key: str, seed: int) -> DataFrame:
    """Add ``income_category`` and ``socio_economic_segment``, drawn from hashes of (seed, label, key)."""
    return df.withColumns({
        "income_category": uniform_choice(INCOME_CATEGORIES, seed, "income_category", key),
        "socio_economic_segment": uniform_choice(SOCIO_ECONOMIC_SEGMENTS, seed, "socio_economic_segment", key),
    })


def build_profile(frames: list[DataFrame], seed: int) -> DataFrame:
    return assign_segments(profile_join(frames, "customer_id"), "customer_id", seed)


def missing_keys(frames: dict[str, DataFrame]) -> DataFrame:
    """Subscribers present in some but not all attribute tables, with a flag per table.

    One union and one aggregation, instead of outer-joining the tables.
    """
    flags = ("in_demographics", "in_usage", "in_lifestyle")
    parts = [df.select("customer_id", *[F.lit(i == j).alias(f) for j, f in enumerate(flags)])
             for i, df in enumerate(frames.values())]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    agg = u.groupBy("customer_id").agg(*[F.max(f).alias(f) for f in flags])
    return agg.where(~(F.col(flags[0]) & F.col(flags[1]) & F.col(flags[2])))


def attribute_counts(joined: DataFrame, attributes: list[str]) -> DataFrame:
    long = joined.unpivot("customer_id", attributes, "attribute", "value")
    return long.groupBy(F.lower("attribute").alias("attribute"), "value").agg(F.count(F.lit(1)).alias("profiles"))


def _frames(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, t) for t in PROFILE_TABLES]


def _attributes(frames: list[DataFrame]) -> list[str]:
    return [c for f in frames for c in f.columns if c != "customer_id"]


def customer_profile_build(spark: SparkSession, tables_dir: str, seed: int = 42, ws: Workspace | None = None) -> DataFrame:
    """Join, label and publish the profile as a headed CSV folder (a rerun repoints to a new folder)."""
    ws = ws or Workspace.lasting(spark, "customer_profile")
    profile = build_profile(_frames(spark, tables_dir), seed)
    return ws.publish(profile, "customer_profile", fmt="csv", options=CSV_WRITE_OPTIONS,
                      read_options=CSV_READ_OPTIONS)


def profile_missing_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_keys(dict(zip(PROFILE_TABLES, _frames(spark, tables_dir))))


def profile_attribute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = _frames(spark, tables_dir)
    return attribute_counts(profile_join(frames, "customer_id"), _attributes(frames))


# ---- expected results as DuckDB SQL over the input tables ---------------------------------

MISSING_KEYS_SQL = """
WITH ids AS (SELECT customer_id FROM demographics UNION SELECT customer_id FROM usage_profiles
             UNION SELECT customer_id FROM lifestyles)
SELECT customer_id, customer_id IN (SELECT customer_id FROM demographics) AS in_demographics,
       customer_id IN (SELECT customer_id FROM usage_profiles) AS in_usage,
       customer_id IN (SELECT customer_id FROM lifestyles) AS in_lifestyle
FROM ids
WHERE NOT (customer_id IN (SELECT customer_id FROM demographics) AND customer_id IN (SELECT customer_id FROM usage_profiles)
           AND customer_id IN (SELECT customer_id FROM lifestyles))
"""

ATTRIBUTE_COUNTS_SQL = """
WITH j AS (SELECT * FROM demographics JOIN usage_profiles USING (customer_id) JOIN lifestyles USING (customer_id))
SELECT lower(attribute) AS attribute, value, count(*) AS profiles
FROM (UNPIVOT j ON COLUMNS(* EXCLUDE (customer_id)) INTO NAME attribute VALUE value)
GROUP BY ALL
"""
