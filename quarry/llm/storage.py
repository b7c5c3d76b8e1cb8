"""Intermediate tables in the shared folder, and joins that broadcast only what is known to be small."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

BROADCAST_ROWS = 1_000_000


class Scratch:
    """Tables of one run, written below the session's shared checkpoint folder.

    A written table cuts the lineage, survives the loss of any executor, and tells Catalyst its true
    size. ``drop`` removes a table that this object wrote and nothing reads any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
        self._count = 0
        self._paths: dict[int, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` and return the written table."""
        self._count += 1
        path = self.path(f"table{self._count}")
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(out)] = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        for table in tables:
            path = self._paths.pop(id(table), None)
            if path:
                where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                where.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(where, True)


def small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Ask for a broadcast of a written table if it has at most ``rows`` narrow rows; else leave the join to Catalyst."""
    return F.broadcast(table) if table.count() <= rows else table
