"""Duration text such as ``0 days 01:02:03.456000`` as integer milliseconds.

The timing exporter writes every duration in this one format.  Lap times
ignore the day count (a lap never lasts a day), while session-clock columns
(``time``, ``pit_in_time``, ``pit_out_time``) count it.  Text without the
``days`` part (``1:29.504``), empty text and anything malformed give NULL.
All parsing stays in native expressions, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# N days HH:MM:SS[.fraction]
DURATION_PATTERN = r"^(\d+) days (\d{1,2}):(\d{2}):(\d{2}(?:\.\d+)?)$"


def _part(text: Column, idx: int) -> Column:
    return F.regexp_extract(text, DURATION_PATTERN, idx)


def duration_ms(text: Column | str, count_days: bool = True) -> Column:
    """Milliseconds of a duration text, NULL when it does not parse."""
    t = F.col(text) if isinstance(text, str) else text
    days = _part(t, 1).try_cast("bigint")
    hours = _part(t, 2).try_cast("bigint")
    minutes = _part(t, 3).try_cast("bigint")
    secs = _part(t, 4).try_cast("decimal(12,6)")
    ms = hours * 3600000 + minutes * 60000 + F.round(secs * 1000).cast("bigint")
    if count_days:
        ms = days * 86400000 + ms
    return F.when(t.rlike(DURATION_PATTERN), ms)


def lap_ms(text: Column | str) -> Column:
    """Lap time in milliseconds; the day count is ignored."""
    return duration_ms(text, count_days=False)


def clock_ms(text: Column | str) -> Column:
    """Session-clock time in milliseconds; the day count is included."""
    return duration_ms(text, count_days=True)


# DuckDB expression text for the same parse, for SQL checks of the readers.
def duckdb_duration_ms(col: str, count_days: bool = True) -> str:
    pat = DURATION_PATTERN
    body = (
        f"TRY_CAST(regexp_extract({col}, '{pat}', 2) AS BIGINT) * 3600000"
        f" + TRY_CAST(regexp_extract({col}, '{pat}', 3) AS BIGINT) * 60000"
        f" + CAST(ROUND(TRY_CAST(regexp_extract({col}, '{pat}', 4) AS DECIMAL(12,6)) * 1000) AS BIGINT)"
    )
    if count_days:
        body = f"TRY_CAST(regexp_extract({col}, '{pat}', 1) AS BIGINT) * 86400000 + " + body
    return f"(CASE WHEN regexp_matches({col}, '{pat}') THEN {body} END)"
