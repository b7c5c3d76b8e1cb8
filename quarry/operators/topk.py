"""Top-k reports, per group and overall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int,
                    rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k (no ties) within each group by ``order_by``.

    Spark plans ``row_number() <= k`` as a partial window-group limit before the shuffle,
    so each map task forwards at most k rows per group and a hot group stays small.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first k rows by ``order_by``, numbered 1..k.

    ``orderBy().limit(k)`` is a distributed take-ordered (each task keeps its own k);
    only the k survivors are numbered, in one small partition bounded by k.
    """
    head = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return head.withColumn(rank_name, F.row_number().over(w).cast("int"))
