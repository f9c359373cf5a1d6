"""Calendar arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def cyclic_date(row_id: str | Column, start: str = "2025-01-01", period: int = 365) -> Column:
    """``start + ((row_id - 1) mod period)`` days.

    ``pmod`` keeps the offset in ``[0, period)`` for any 64-bit id, so the day count always
    fits the ``int`` that ``date_add`` requires.
    """
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    offset = F.pmod(rid - F.lit(1), F.lit(period)).cast("int")
    return F.date_add(F.lit(dt.date.fromisoformat(start)), offset)


def weekday_sunday0(d: str | Column) -> Column:
    """Weekday with Sunday = 0 .. Saturday = 6."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.dayofweek(c) - F.lit(1)).cast("long")


DAY_MICROS, HOUR_MICROS = 86_400_000_000, 3_600_000_000


def _micros_into(t: str | Column, unit: int) -> Column:
    """Microseconds since the start of the UTC day or hour that ``t`` lies in."""
    return F.pmod(F.unix_micros(t), F.lit(unit))


def utc_date(t: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    days = (F.unix_micros(t) - _micros_into(t, DAY_MICROS)) / F.lit(DAY_MICROS)
    return F.date_add(F.lit(dt.date(1970, 1, 1)), days.cast("int"))


def utc_hour(t: str | Column) -> Column:
    """The start of the UTC hour of a timestamp."""
    return F.timestamp_micros(F.unix_micros(t) - _micros_into(t, HOUR_MICROS))


def utc_text(t: str | Column) -> Column:
    """A timestamp as ISO-8601 text in UTC, with microseconds."""
    micros = _micros_into(t, DAY_MICROS)
    part = lambda unit, size: F.pmod(F.floor(micros / F.lit(unit)), F.lit(size))
    clock = F.format_string("T%02d:%02d:%02d.%06d+00:00", part(HOUR_MICROS, 24), part(60_000_000, 60), part(1_000_000, 60), F.pmod(micros, F.lit(1_000_000)))
    return F.concat(utc_date(t).cast("string"), clock)
