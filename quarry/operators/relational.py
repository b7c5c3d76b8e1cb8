"""Projection, de-duplication, unions and multi-way joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_repeated_copies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per ``key`` where rows sharing the key are known to be exact copies."""
    return df.dropDuplicates(list(key))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_join(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """N-way inner equi-join on ``key``; a key missing from any input is dropped.

    All inputs are hash-partitioned on the same key, so after the first exchange the
    later joins reuse that partitioning.
    """
    return reduce(lambda a, b: a.join(b, key, "inner"), frames)


def row_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named frame: ``dataset, rows`` (each count runs as a Spark aggregate)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
             for name, df in frames.items()]
    return union_all(parts)
