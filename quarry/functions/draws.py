"""Repeatable random draws from hashes of (seed, purpose, row key).

``rand(seed)`` depends on how rows are partitioned; a hash of the row's own key does not,
so a draw is the same on one partition or a thousand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.dates import col_


def hash_draw(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A uniform double in [0, 1) determined by seed, purpose and the key columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[col_(k) for k in keys])
    # keep 53 bits so the quotient is an exact double in [0, 1)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))


def uniform_choice(values: Sequence[str], seed: int, purpose: str, *keys: Column | str) -> Column:
    """One of ``values``, each equally likely, drawn independently per (purpose, key)."""
    n = len(values)
    idx = F.least(F.floor(hash_draw(seed, purpose, *keys) * n), F.lit(n - 1)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)


def weighted_choice(values: Sequence[str], weights: Sequence[float], seed: int, purpose: str,
                    *keys: Column | str) -> Column:
    """One of ``values`` drawn with the given relative weights."""
    total = float(sum(weights))
    u = hash_draw(seed, purpose, *keys) * total
    expr = None
    acc = 0.0
    for value, weight in zip(values[:-1], weights[:-1]):
        acc += weight
        expr = F.when(u < acc, F.lit(value)) if expr is None else expr.when(u < acc, F.lit(value))
    return F.lit(values[-1]) if expr is None else expr.otherwise(F.lit(values[-1]))
