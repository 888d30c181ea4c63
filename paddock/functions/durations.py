"""Lap and stop duration text to integer milliseconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'm:ss.fff' (minutes, then seconds) or 'ss.fff' (seconds only); anything else is not a lap time.
_MINUTES_SECONDS = r"^(\d+):(\d{2}\.\d{3})$"
_SECONDS = r"^(\d{2}\.\d{3})$"


def duration_to_ms(c: Column | str) -> Column:
    """Parse trimmed 'm:ss.fff' or 'ss.fff' text into milliseconds as int.

    Blank text, the null token and any other form (such as 'h:mm:ss.fff' or '1:27.4') give null.
    Seconds are read as exact decimals, so '1:27.452' is 87452 and '58.123' is 58123.
    """
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    minutes = F.regexp_extract(text, _MINUTES_SECONDS, 1).try_cast("decimal(12,0)")
    seconds_mm = F.regexp_extract(text, _MINUTES_SECONDS, 2).try_cast("decimal(16,3)")
    seconds_only = F.regexp_extract(text, _SECONDS, 1).try_cast("decimal(16,3)")
    ms = (
        F.when(text.rlike(_MINUTES_SECONDS), minutes * 60000 + seconds_mm * 1000)
        .when(text.rlike(_SECONDS), seconds_only * 1000)
    )
    return F.round(ms, 0).try_cast("int")
