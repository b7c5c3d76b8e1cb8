"""Upserts into a Parquet table that write about as much as the incoming batch, not what it touches.

Parquet tables have no ``MERGE``. A table is a base folder and change folders beside it. A merge writes the resolved
rows of the batch's keys as one more change folder; the table's view takes each key from the latest one that has it, and
all other keys from the base. Replacing the view is what commits a merge, so readers see all of it or nothing. Once the
changes have grown to a share of the base, they are folded into a new base.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from quarry.sources.workspace import Workspace

COMPACT_SHARE, MOST_CHANGES = 0.25, 50


def _state(ws: Workspace, name: str) -> tuple[str, list[str]]:
    """The table's folder and its committed changes, oldest first."""
    found = {r["key"]: r["value"] for r in ws.spark.sql(f"SHOW TBLPROPERTIES {ws.table(name)}").collect()}
    return found["folder"], [c for c in found["changes"].split(",") if c]


def _commit(ws: Workspace, name: str, key: str, columns: Sequence[str], folder: str, changes: Sequence[str]) -> DataFrame:
    names = ", ".join(f"`{c}`" for c in columns)
    query = f"SELECT {names} FROM parquet.`{folder}/base`"
    if changes:
        changed = f"parquet.`{folder}/changes` WHERE change IN ({', '.join(repr(c) for c in changes)})"
        query += (f" AS base LEFT ANTI JOIN (SELECT `{key}` FROM {changed}) AS newer ON base.`{key}` = newer.`{key}`"
                  f" UNION ALL SELECT latest.* FROM (SELECT max_by(struct({names}), change) AS latest FROM {changed} GROUP BY `{key}`)")
    return ws.register_view(name, query, {"folder": folder, "changes": ",".join(changes)})


def merge_into(ws: Workspace, name: str, batch: DataFrame, key: str, resolve: Callable[[DataFrame], DataFrame],
               compact_share: float = COMPACT_SHARE) -> DataFrame:
    """Upsert ``batch`` into table ``name`` of ``ws``; ``resolve`` picks one row per key, and none for a null key.

    ``resolve`` must be idempotent and order-independent (merging the same rows again,
    in any order or split, gives the same table). Changes are folded into the base when they hold
    more than ``compact_share`` of its rows, or after MOST_CHANGES merges. Returns the table.
    """
    spark, incoming = ws.spark, resolve(batch)
    if not ws.exists(name):
        folder = ws.new_version_path(name)
        incoming.write.parquet(f"{folder}/base")
        return _commit(ws, name, key, incoming.columns, folder, [])
    folder, changes = _state(ws, name)
    stored = ws.read(name).join(incoming.select(key), key, "left_semi").select(*incoming.columns)
    change = f"c{len(changes):06d}_{uuid.uuid4().hex[:8]}"
    resolve(stored.unionByName(incoming)).write.parquet(f"{folder}/changes/change={change}")
    table = _commit(ws, name, key, incoming.columns, folder, changes := [*changes, change])
    changed = spark.read.parquet(f"{folder}/changes").where(f"change IN ({', '.join(repr(c) for c in changes)})").count()
    if len(changes) < MOST_CHANGES and changed <= compact_share * spark.read.parquet(f"{folder}/base").count():
        return table
    folder = ws.new_version_path(name)
    table.write.parquet(f"{folder}/base")
    return _commit(ws, name, key, incoming.columns, folder, [])
