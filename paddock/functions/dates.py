"""Calendar expressions: integer date keys, decades and named date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str, missing: int | None = None) -> Column:
    """yyyymmdd as int; a null date gives ``missing`` (null when not given)."""
    d = _col(c)
    key = (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
    return key if missing is None else F.coalesce(key, F.lit(missing))


def decade_of_year(c: Column | str) -> Column:
    """First year of the decade followed by 's': 1987 gives '1980s'."""
    return F.concat((F.floor(_col(c) / 10) * 10).cast("int").cast("string"), F.lit("s"))


def iso_day_of_week(c: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(_col(c)) + 1).cast("int")


def days_between(start: Column | str, end: Column | str) -> Column:
    return F.datediff(_col(end), _col(start)).cast("int")


def age_in_years(birth: Column | str, on: Column | str) -> Column:
    """Days from birth to ``on`` / 365.25, rounded half up to one decimal."""
    days = F.datediff(_col(on), _col(birth)).cast("decimal(12,0)")
    return F.round(days / F.lit(365.25).cast("decimal(6,2)"), 1).try_cast("decimal(4,1)")
