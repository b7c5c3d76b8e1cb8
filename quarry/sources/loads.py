"""Tables that grow by loads, where the rows of one load appear in all tables at once."""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.workspace import Workspace

LEDGER_SCHEMA = "load string, slot string"


class Loads:
    """A group of tables in a workspace, with a ledger of the loads that count.

    Each load writes a folder of its own below every table. Readers see it once ``commit`` has published a
    ledger that names it, which is a single step for all tables. What an interrupted load has written is never
    read. Loads of the same ``slot`` replace each other; without a slot they add up.
    """

    def __init__(self, ws: Workspace, schemas: Mapping[str, str], ledger: str = "loads"):
        self.ws, self.ledger = ws, ledger
        spark = ws.spark
        self._columns = {t: spark.createDataFrame([], s).columns for t, s in schemas.items()}
        if ws.exists(ledger):
            return
        for table, schema in schemas.items():  # an empty load gives every table its columns
            spark.createDataFrame([], schema).write.mode("append").parquet(ws.path(table, "load=none"))
        ws.publish(spark.createDataFrame([], LEDGER_SCHEMA), ledger)

    def _view(self, table: str) -> None:
        names = ", ".join(f"`{c}`" for c in self._columns[table])
        self.ws.spark.sql(f"CREATE OR REPLACE VIEW {self.ws.table(table)} AS SELECT {names} FROM parquet.`{self.ws.path(table)}` "
                          f"WHERE load IN (SELECT load FROM {self.ws.table(self.ledger)})")

    def begin(self) -> str:
        """Name of a new load."""
        return f"n{time.time_ns()}_{uuid.uuid4().hex[:6]}"

    def add(self, load: str, table: str, rows: DataFrame) -> DataFrame:
        """Write the rows of a load; returns them as written, before they are committed."""
        path = self.ws.path(table, f"load={load}")
        rows.select(*self._columns[table]).write.parquet(path)
        return self.ws.spark.read.schema(rows.select(*self._columns[table]).schema).parquet(path)

    def commit(self, load: str, slot: str | None = None) -> None:
        """Make the load's rows part of all tables, in place of an earlier load of ``slot``."""
        others = self.ws.read(self.ledger).where(~F.col("slot").eqNullSafe(slot)) if slot else self.ws.read(self.ledger)
        self.ws.publish(others.unionByName(self.ws.spark.createDataFrame([(load, slot)], LEDGER_SCHEMA)).coalesce(1), self.ledger)

    def slots(self) -> set[str]:
        """Slots that have a load."""
        return {r["slot"] for r in self.ws.read(self.ledger).where("slot is not null").select("slot").distinct().collect()}

    def read(self, table: str) -> DataFrame:
        """All committed rows of a table."""
        self._view(table)
        return self.ws.read(table)
