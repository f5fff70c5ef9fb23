"""Time helpers as Column expressions: grids, ISO-8601 parsing and rendering, zone shifts.

All helpers work on epoch microseconds, so grids are aligned to UTC whatever the session
time zone is, and rendering always shows UTC unless a zone is named.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticklens.settings import MICROS_PER_SECOND

# Accepted ISO-8601 form: seconds, optional milliseconds, required zone (Z or +hh:mm).
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"
ISO_SECONDS_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: Column | str) -> Column:
    """Epoch microseconds of a timestamp."""
    return F.unix_micros(_col(ts))


def floor_micros(us: Column, step_us: int) -> Column:
    """Greatest multiple of ``step_us`` that is <= ``us`` (a true floor, also below zero)."""
    return us - F.pmod(us, F.lit(step_us))


def floor_time(ts: Column | str, step_ms: int) -> Column:
    """Floor a timestamp to a whole multiple of ``step_ms`` milliseconds since the epoch."""
    return F.timestamp_micros(floor_micros(micros(ts), step_ms * 1000))


def grid_index(ts: Column | str, step_seconds: int) -> Column:
    """Index of the ``step_seconds`` slot holding ``ts``: floor(epoch seconds / step)."""
    us = micros(ts)
    step = step_seconds * MICROS_PER_SECOND
    return ((us - F.pmod(us, F.lit(step))) / F.lit(step)).cast("long")


def grid_time(index: Column, step_seconds: int) -> Column:
    """Timestamp of grid slot ``index`` (its start)."""
    return F.timestamp_micros(index * F.lit(step_seconds * MICROS_PER_SECOND))


def is_on_grid(ts: Column | str, step_seconds: int) -> Column:
    return F.pmod(micros(ts), F.lit(step_seconds * MICROS_PER_SECOND)) == 0


def next_boundary(ts: Column | str, step_seconds: int) -> Column:
    """Smallest multiple of ``step_seconds`` strictly after ``ts``."""
    return grid_time(grid_index(ts, step_seconds) + 1, step_seconds)


def parse_iso(text: Column | str) -> Column:
    """Read ISO-8601 text with a required zone as an instant; NULL when unreadable."""
    return F.try_to_timestamp(_col(text), F.lit(ISO_PATTERN))


def parse_iso_seconds(text: Column | str) -> Column:
    """Read whole-second ISO-8601 text with a required zone (moving-record window ends)."""
    return F.try_to_timestamp(_col(text), F.lit(ISO_SECONDS_PATTERN))


def _utc_text(ts: Column, millis: bool) -> Column:
    # Counted from a zoneless epoch: date_format would go through the session zone and its gaps.
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    wall = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
    text = F.rpad(wall.cast("string"), 26, " ")
    parts = [F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8)]
    if millis:
        parts += [F.lit("."), F.lpad(F.pmod(F.floor(F.unix_micros(ts) / F.lit(1000)), F.lit(1000)).cast("string"), 3, "0")]
    return F.concat(*parts)


def iso_millis(ts: Column | str) -> Column:
    """Render as yyyy-MM-ddTHH:mm:ss.SSSZ in UTC (ticks and scores)."""
    return F.concat(_utc_text(_col(ts), millis=True), F.lit("Z"))


def iso_seconds(ts: Column | str) -> Column:
    """Render as yyyy-MM-ddTHH:mm:ssZ in UTC (moving-record window ends)."""
    return F.concat(_utc_text(_col(ts), millis=False), F.lit("Z"))


def local_text(ts: Column | str, zone: str) -> Column:
    """Wall-clock text of the instant in ``zone`` followed by its offset, e.g. ...T15:00:00.000+07:00."""
    wall = F.from_utc_timestamp(_col(ts), F.lit(zone))
    offset_s = ((F.unix_micros(wall) - F.unix_micros(_col(ts))) / F.lit(MICROS_PER_SECOND)).cast("long")
    sign = F.when(offset_s < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(offset_s)
    hh = F.lpad((mag / 3600).cast("long").cast("string"), 2, "0")
    mm = F.lpad(((mag % 3600) / 60).cast("long").cast("string"), 2, "0")
    return F.concat(_utc_text(wall, millis=True), sign, hh, F.lit(":"), mm)


def shift_to_utc(ts: Column | str, zone: str) -> Column:
    """Read a wall-clock value as time in ``zone`` and return the UTC instant (explicit zone shift)."""
    return F.to_utc_timestamp(_col(ts), F.lit(zone))
