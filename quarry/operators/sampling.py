"""Repeatable random samples that do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.keys import dense_keys


def sample_n(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, distinct keys)`` distinct ``key`` values, each equally likely.

    Every key gets a 64-bit hash draw from (seed, key); the n smallest draws win, ties
    broken by the key.  ``orderBy().limit(n)`` keeps n candidates per task before the
    final merge, so only n rows per task move.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    draw = F.xxhash64(F.lit(int(seed)), F.lit("sample_n"), F.col(key))
    return keys.withColumn("__draw", draw).orderBy("__draw", key).limit(int(n)).select(key)


def sample_per_group(groups: DataFrame, group_key: str, pool: DataFrame, member: str, k: int, seed: int) -> DataFrame:
    """``min(k, pool size)`` distinct pool members for each group, drawn repeatably.

    The pool is numbered 0..N-1 in hash-draw order; each group draws a start and a stride
    in ``[1, max(1, N div k)]`` and takes positions ``(start + i * stride) mod N`` for
    ``i < min(k, N)``, which are distinct because ``i * stride < N``.  No group is crossed with the
    whole pool: each pick is an equi-join on the member number.
    """
    members = pool.select(member).distinct().withColumn("__draw", F.xxhash64(F.lit(int(seed)), F.col(member)))
    numbered = dense_keys(members, ["__draw", member], "__pos", start=0).drop("__draw")
    size = numbered.count()
    if size == 0:
        return groups.select(group_key).limit(0).withColumn(member, F.lit(None).cast(pool.schema[member].dataType))
    take = min(int(k), size)
    step_max = max(1, size // max(1, int(k)))
    h1 = F.xxhash64(F.lit(int(seed)), F.lit("start"), F.col(group_key))
    h2 = F.xxhash64(F.lit(int(seed)), F.lit("stride"), F.col(group_key))
    picks = groups.select(group_key).distinct().select(
        group_key,
        F.pmod(h1, F.lit(size)).alias("__start"),
        (F.pmod(h2, F.lit(step_max)) + 1).alias("__stride"),
        F.explode(F.sequence(F.lit(0), F.lit(take - 1))).alias("__i"))
    picks = picks.select(group_key, F.pmod(F.col("__start") + F.col("__i") * F.col("__stride"), F.lit(size)).alias("__pos"))
    return picks.join(numbered, "__pos").select(group_key, member)
