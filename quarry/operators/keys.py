"""Surrogate keys: dense numbering 1..N over a total order, and serial ids after a maximum.

A global ``row_number()`` without a partition runs in one task, and
``monotonically_increasing_id()`` leaves gaps.  ``dense_keys`` instead range-partitions
the rows on the order, materializes them (so the sampled range bounds are fixed), counts
each partition, and adds to each row its rank inside the partition plus the counts of
all earlier partitions.  Only the per-partition counts -- one row per partition -- are
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "__quarry_pid"
_MID = "__quarry_mid"
_OFF = "__quarry_off"


def dense_keys(df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1,
               num_partitions: int | None = None) -> DataFrame:
    """Add column ``name`` numbering the rows ``start, start+1, ...`` without gaps in ``order_by`` order.

    ``order_by`` must be a total order over the rows for the numbering to be repeatable.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # without a fixed count, adaptive execution merges adjacent ranges of small inputs;
    # merged ranges stay in order, so partition ids still follow the global order
    spread = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = (
        spread
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    prior = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("__n").over(prior), F.lit(0)).alias(_OFF))
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    within = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(name, (F.lit(int(start)) + F.col(_OFF) + within).cast("long"))
        .drop(_PID, _MID, _OFF)
    )


def max_key(df: DataFrame, column: str) -> int:
    """Highest value of an integer key column, 0 for an empty table (one scalar to the driver)."""
    row = df.agg(F.coalesce(F.max(column), F.lit(0)).alias("m")).first()
    return int(row["m"])


def serial_append(existing: DataFrame, new: DataFrame, key: str, order_by: Sequence[Column | str]) -> DataFrame:
    """Number ``new`` rows above the current maximum ``key`` of ``existing``; returns the new rows."""
    return dense_keys(new, order_by, key, start=max_key(existing, key) + 1)
