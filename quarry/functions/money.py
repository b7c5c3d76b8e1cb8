"""Exact decimal money arithmetic; rounding is half up, as a SQL database rounds on store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.dates import col_


def to_cents(c: Column | str, precision: int = 18) -> Column:
    """Round to two decimals, half up, and cast to ``decimal(precision, 2)``."""
    return F.round(col_(c), 2).cast(f"decimal({precision},2)")


def line_amount(price: Column | str, quantity: Column | str, discount: Column | str) -> Column:
    """Discounted line value ``price * quantity * (1 - discount)``, unrounded; a null discount is 0."""
    disc = F.coalesce(col_(discount), F.lit(0).cast("decimal(5,2)"))
    return col_(price) * col_(quantity).cast("decimal(10,0)") * (F.lit(1).cast("decimal(1,0)") - disc)


def shipping_cost(method: Column | str, fee: Column | str) -> Column:
    """Zero for ``Standard`` shipping, otherwise the fee."""
    return F.when(col_(method) == "Standard", F.lit(0).cast("decimal(10,2)")).otherwise(col_(fee))
