"""A workspace: one folder in shared storage plus one catalog namespace for a job run.

Tables are published as *versions*: each write goes to a fresh directory and the
catalog entry, a view over that directory, is then replaced in one step.  Whatever
moment a job stops at, readers find the old version or the new one.  A job may therefore read a table and
publish its successor in the same plan without overwriting the files it reads.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.session import checkpoint_root

_VIEWED = re.compile(r"parquet\.`([^`]*)`")
_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


class Workspace:
    """Shared folder ``root`` and catalog namespace ``database`` used by one job run."""

    def __init__(self, spark: SparkSession, root: str, database: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = _ident(database)
        self._has_database = False

    def _ensure_database(self) -> None:
        if not self._has_database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'")
            self._has_database = True

    @classmethod
    def create(cls, spark: SparkSession, name: str, root: str | None = None) -> "Workspace":
        """A fresh workspace below ``root`` (default: the session's checkpoint folder)."""
        base = (root or checkpoint_root(spark)).rstrip("/")
        run = f"{_ident(name)}_{uuid.uuid4().hex[:10]}"
        return cls(spark, f"{base}/quarry/{run}", run)

    @classmethod
    def lasting(cls, spark: SparkSession, name: str) -> "Workspace":
        """The session's one workspace of this name, so that a job that runs again replaces its tables."""
        return cls(spark, f"{checkpoint_root(spark).rstrip('/')}/quarry/{_ident(name)}", f"quarry_{name}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{_ident(name)}`"

    def exists(self, name: str) -> bool:
        if not self.spark.catalog.databaseExists(self.database):
            return False
        return self.spark.catalog.tableExists(_ident(name), self.database)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))

    def location(self, name: str) -> str | None:
        """Directory the catalog table currently points at, or None if absent."""
        if not self.exists(name):
            return None
        rows = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table(name)}").collect()}
        viewed = _VIEWED.search(rows.get("View Text", ""))
        return viewed[1] if viewed else rows.get("Location")

    def new_version_path(self, name: str, tag: str = "") -> str:
        return self.path(_ident(name), f"v{time.time_ns()}_{uuid.uuid4().hex[:6]}{tag}")

    def register(self, name: str, path: str, fmt: str = "parquet", partitioned: bool = False,
                 schema=None, options: dict | None = None) -> DataFrame:
        """Point catalog table ``name`` at the files in ``path`` (replacing any earlier entry).

        Parquet tables are views, which the catalog replaces in one step.  Other formats need
        reader options, so their entry is dropped and created again.
        """
        self._ensure_database()
        full = self.table(name)
        if fmt == "parquet" and schema is None and not options:
            self.spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT * FROM parquet.`{path}`")
            return self.read(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {full}")
        kwargs = dict(options or {})
        if schema is not None:
            kwargs["schema"] = schema
        self.spark.catalog.createTable(f"{self.database}.{name}", path=path, source=fmt, **kwargs)
        if partitioned:
            self.spark.catalog.recoverPartitions(f"{self.database}.{name}")
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return self.read(name)

    def register_view(self, name: str, query: str, properties: dict[str, str]) -> DataFrame:
        """Make ``query`` the table ``name``, together with its properties, in one step."""
        self._ensure_database()
        listed = ", ".join(f"'{k}' = '{v}'" for k, v in properties.items())
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table(name)} TBLPROPERTIES ({listed}) AS {query}")
        return self.read(name)

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None, fmt: str = "parquet",
                options: dict | None = None, read_options: dict | None = None, tag: str = "") -> DataFrame:
        """Write ``df`` as a new version of table ``name`` and repoint the catalog to it.

        Earlier versions stay on storage untouched, so a plan that reads the current
        version can publish its successor; readers switch when the catalog entry moves.
        ``tag`` ends the version's folder name, so it changes together with the data.
        """
        path = self.new_version_path(name, tag)
        writer_df = df.sortWithinPartitions(*sort_within) if sort_within else df
        writer = writer_df.write.mode("errorifexists").format(fmt).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        schema = df.schema if fmt != "parquet" else None
        return self.register(name, path, fmt=fmt, partitioned=bool(partition_by), schema=schema,
                             options=read_options if read_options is not None else options)
