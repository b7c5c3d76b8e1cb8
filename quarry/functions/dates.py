"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: str) -> Column:
    """A ``timestamp_ntz`` literal from text such as ``'2025-01-03 12:00:00'``."""
    return F.lit(value).cast("timestamp_ntz")


def strict_iso_date(c: Column | str) -> Column:
    """The date of a string written exactly ``yyyy-MM-dd`` and valid on the calendar, else null."""
    c = col_(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def date_parts(c: Column | str) -> dict[str, Column]:
    """Year, month and day of a strict ISO date string, each null when the string is not one."""
    d = strict_iso_date(c)
    return {"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)}


def month_text(c: Column | str) -> Column:
    """``yyyy-MM`` of a date or timestamp."""
    return F.date_format(col_(c), "yyyy-MM")


def date_id(c: Column | str) -> Column:
    """Smart integer key ``yyyyMMdd`` of a date; unique per calendar day and sortable."""
    d = F.to_date(col_(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(c: Column | str) -> Column:
    """Monday = 1 .. Sunday = 7."""
    return (F.weekday(col_(c)) + 1).cast("int")


def day_start(c: Column | str) -> Column:
    """Midnight of a ``timestamp_ntz``, without going through the session time zone."""
    return F.to_date(col_(c)).cast("timestamp_ntz")


def hour_start(c: Column | str) -> Column:
    """The start of the hour of a ``timestamp_ntz``, without going through the session time zone."""
    c = col_(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def date_spine(spark, start: str, days: int):
    """``days`` consecutive dates from ``start`` as ``date`` and ISO text ``day`` (distributed range)."""
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return spark.range(int(days)).select(d.alias("date"), F.date_format(d, "yyyy-MM-dd").alias("day"))
