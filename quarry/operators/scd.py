"""Type-2 slowly changing dimensions.

Two ways to maintain a dimension that tracks one column:

* ``scd2_merge`` applies one snapshot at ``as_of`` with joins (match, new keys, changed
  rows, union) -- the daily job;
* ``apply_snapshots`` applies any number of dated snapshots in one pass with window
  functions partitioned by the natural key; it gives the same rows as applying the
  snapshots one by one with ``scd2_merge`` in date order.

Rules (both): an unknown key opens a version; an active version whose tracked value
differs from a non-null incoming value (stored null versus a value is a change) is
closed at ``as_of`` keeping its values, and a new version opens; an incoming null, a
change in other columns only, or an absent key changes nothing; closed versions are
never touched.  New surrogate keys are the previous maximum plus 1..N in natural-key
order within each day.  Intervals are half-open ``[valid_from, valid_to)``.

``as_of_lookup`` finds, for each event row, the version valid at the event's time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import day_start
from quarry.operators.keys import dense_keys, max_key
from quarry.operators.scan import running_last


def stamp_validity(df: DataFrame, as_of: Column, valid_from: str = "valid_from", valid_to: str = "valid_to",
                   flag: str = "is_active") -> DataFrame:
    """Open versions at ``as_of`` truncated to midnight, with a typed null end and a true flag."""
    return df.withColumns({
        valid_from: day_start(as_of),
        valid_to: F.lit(None).cast("timestamp_ntz"),
        flag: F.lit(True),
    })


def current_rows(dim: DataFrame, flag: str = "is_active") -> DataFrame:
    """Active versions; a null flag counts as inactive."""
    return dim.where(F.col(flag))


def change_flag(old: Column, new: Column) -> Column:
    """True when a tracked value changed: the incoming value is non-null and differs null-safely."""
    return new.isNotNull() & ~old.eqNullSafe(new)


def new_keys(snapshot: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Incoming rows whose key the dimension does not know."""
    return snapshot.join(dim.select(key).distinct(), key, "left_anti")


def changed_rows(snapshot: DataFrame, dim: DataFrame, key: str, tracked: str, flag: str = "is_active") -> DataFrame:
    """Incoming rows whose tracked value differs from the key's active version (incoming side kept)."""
    active = current_rows(dim, flag).select(F.col(key).alias("__k"), F.col(tracked).alias("__old"))
    joined = snapshot.join(active, (snapshot[key] == active["__k"]) & change_flag(active["__old"], snapshot[tracked]))
    return joined.drop("__k", "__old")


def scd2_merge(dim: DataFrame, snapshot: DataFrame, as_of: Column, key: str, tracked: str,
               columns: Sequence[str], surrogate: str, valid_from: str = "valid_from",
               valid_to: str = "valid_to", flag: str = "is_active") -> DataFrame:
    """Apply one snapshot (one row per key) at ``as_of``; returns the whole new dimension.

    ``columns`` are the descriptive columns copied from the snapshot into new versions
    (the tracked column among them).
    """
    layout = [surrogate, key, *columns, valid_from, valid_to, flag]
    snap = snapshot.select(key, *columns)
    to_close = changed_rows(snap, dim, key, tracked, flag).select(F.col(key).alias("__close"))
    unknown = new_keys(snap, dim, key)
    opened = unknown.unionByName(changed_rows(snap, dim, key, tracked, flag))
    start = max_key(dim, surrogate) + 1
    opened = dense_keys(opened, [F.col(key).asc_nulls_last()], surrogate, start=start)
    opened = stamp_validity(opened, as_of, valid_from, valid_to, flag).select(*layout)
    marked = dim.join(to_close, (dim[key] == to_close["__close"]) & F.col(flag), "left")
    closing = F.col("__close").isNotNull()
    kept = marked.select(
        surrogate, key, *columns, valid_from,
        F.when(closing, day_start(as_of)).otherwise(F.col(valid_to)).alias(valid_to),
        F.when(closing, F.lit(False)).otherwise(F.col(flag)).alias(flag),
    )
    return kept.unionByName(opened)


def apply_snapshots(dim: DataFrame, snapshots: DataFrame, day: str, key: str, tracked: str,
                    columns: Sequence[str], surrogate: str, valid_from: str = "valid_from",
                    valid_to: str = "valid_to", flag: str = "is_active") -> DataFrame:
    """Apply dated snapshots (one row per ``(day, key)``) in ascending day order, in one pass.

    Every snapshot day must be later than the dimension's latest ``valid_from``.  Per key,
    the active version and the incoming rows form a sequence ordered by day; a row opens
    a version when it is the key's first appearance, or when its tracked value is
    non-null and differs from the previous row kept in the sequence (rows with a null
    tracked value are not kept: they never open a version).  Each group holds one row
    per snapshot day for one key, so the windows stay small however skewed the data.
    """
    layout = [surrogate, key, *columns, valid_from, valid_to, flag]
    active = current_rows(dim, flag)
    closed = dim.where(~F.coalesce(F.col(flag), F.lit(False)))

    incoming = snapshots.select(
        key, *columns, F.col(day).cast("timestamp_ntz").alias(valid_from),
        F.lit(False).alias("__stored"), F.lit(None).cast("long").alias(surrogate))
    stored = active.select(key, *columns, valid_from, F.lit(True).alias("__stored"), surrogate)
    events = stored.unionByName(incoming)

    by_key = Window.partitionBy(key).orderBy(valid_from)
    first_seen = F.min(valid_from).over(Window.partitionBy(key))
    events = events.withColumn("__first", F.col(valid_from) == first_seen)
    kept = events.where(F.col("__first") | F.col(tracked).isNotNull())
    kept = kept.withColumn("__prev", F.lag(tracked).over(by_key)).withColumn("__rank", F.row_number().over(by_key))
    opens = F.col("__stored") | (F.col("__rank") == 1) | ~F.col("__prev").eqNullSafe(F.col(tracked))
    # still partitioned by key here: each version ends where the key's next version begins
    versions = (kept.where(opens).drop("__prev", "__rank", "__first")
                .withColumn(valid_to, F.lead(valid_from).over(by_key))
                .withColumn(flag, F.col(valid_to).isNull()))

    new_versions = versions.where(~F.col("__stored")).drop(surrogate)
    start = max_key(dim, surrogate) + 1
    numbered = dense_keys(new_versions, [F.col(valid_from).asc(), F.col(key).asc_nulls_last()], surrogate, start=start)
    kept_open = versions.where(F.col("__stored")).select(*layout)
    return closed.select(*layout).unionByName(kept_open).unionByName(numbered.select(*layout))


def rewind(dim: DataFrame, before: Column, valid_from: str = "valid_from", valid_to: str = "valid_to",
           flag: str = "is_active") -> DataFrame:
    """The dimension as it stood before snapshots dated ``before`` or later were applied."""
    earlier = dim.where(F.col(valid_from) < before)
    reopened = F.when(F.col(valid_to) >= before, F.lit(None).cast("timestamp_ntz")).otherwise(F.col(valid_to))
    return earlier.withColumn(valid_to, reopened).withColumn(flag, F.col(valid_to).isNull())


def as_of_lookup(events: DataFrame, versions: DataFrame, key: str, event_time: str,
                 valid_from: str, valid_to: str, carry: Sequence[str]) -> DataFrame:
    """Add to each event the ``carry`` columns of the version of its key valid at ``event_time``.

    A version qualifies when ``valid_from <= t`` and (``valid_to`` is null or ``t < valid_to``);
    events with no qualifying version (or a null key) get nulls.  Events and versions are
    merged into one stream ordered by key and time, and each event takes the latest version
    before it, so no event is paired with every version.  The stream is cut into ranges of
    equal size, and the version valid at the end of a range is handed on to the next one, so a
    key of any size uses as many tasks as its rows need.
    """
    columns = events.columns
    stream = events.select(F.col(key).alias("__key"), F.col(event_time).alias("__at"), F.lit(1).alias("__what"),
                           F.xxhash64(*[F.col(c) for c in columns]).alias("__hash"), F.struct(*[F.col(c) for c in columns]).alias("__event"))
    starts = versions.where(F.col(key).isNotNull()).select(
        F.col(key).alias("__key"), F.col(valid_from).alias("__at"), F.lit(0).alias("__what"), F.lit(0).cast("long").alias("__hash"),
        F.struct(*[F.col(c) for c in [valid_to, *carry]]).alias("__version"))
    merged = running_last(stream.unionByName(starts, allowMissingColumns=True), "__key", ["__at", "__what", "__hash"], ["__version"])
    end = F.col(f"__version_now.{valid_to}")
    valid = F.col("__version_now").isNotNull() & (end.isNull() | (F.col("__at") < end))
    return merged.where("__what = 1").select(*[F.col(f"__event.{c}").alias(c) for c in columns],
                                             *[F.when(valid, F.col(f"__version_now.{c}")).alias(c) for c in carry])
