"""Running "latest non-null value" per key, split across tasks however large one key is.

``last(v, ignorenulls)`` over a window per key puts every row of a key in one task.
The running latest value is associative, so it can instead be computed as a scan over
range partitions: rows are range-partitioned on (key, order) and materialized; each
partition computes its local running values per key; each partition's last key reports
its latest values; those reports (one row per partition) are scanned in partition
order to give each partition the values carried in from earlier partitions of the
same key; rows whose local value is still unset take the carried one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "__scan_pid"


def running_last(df: DataFrame, key: str, order_by: Sequence[str], values: Sequence[str],
                 suffix: str = "_now") -> DataFrame:
    """Add ``<value><suffix>``: the latest non-null ``value`` of the key up to and including the row.

    ``order_by`` must order the rows of a key totally.
    """
    order: list[Column] = [F.col(c) for c in order_by]
    ranged = (df.repartitionByRange(F.col(key), *order).withColumn(_PID, F.spark_partition_id())
              .checkpoint(eager=True))
    local_w = (Window.partitionBy(_PID, key).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumns({f"__l_{v}": F.last(v, ignorenulls=True).over(local_w) for v in values})
    # each partition's greatest key (one row per partition) ...
    position = F.struct(*order)
    last_key = ranged.groupBy(_PID).agg(F.max(F.struct(F.col(key), position))[key].alias("__k"))
    tail = ranged.join(F.broadcast(last_key), [_PID]).where(F.col(key) == F.col("__k"))
    # ... and, for it, the latest non-null value of each column within the partition
    reports = tail.groupBy(_PID, "__k").agg(*[
        F.max(F.when(F.col(v).isNotNull(), F.struct(position.alias("p"), F.col(v).alias("v"))))["v"].alias(f"__r_{v}")
        for v in values])
    # value carried out of partition q for key k: latest report of k from partitions up to q
    upto = Window.partitionBy("__k").orderBy(_PID).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = reports.select((F.col(_PID) + 1).alias("__next"), "__k",
                           *[F.last(f"__r_{v}", ignorenulls=True).over(upto).alias(f"__c_{v}") for v in values])
    # only a partition's first key can continue from earlier partitions
    joined = local.join(F.broadcast(carry), (local[_PID] == carry["__next"]) & (local[key] == carry["__k"]), "left")
    return joined.select(*[local[c] for c in df.columns],
                         *[F.coalesce(F.col(f"__l_{v}"), F.col(f"__c_{v}")).alias(f"{v}{suffix}") for v in values])
