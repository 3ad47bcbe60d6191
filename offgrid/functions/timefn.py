"""Time expressions that do not depend on the session time zone.

Stored times are UTC instants (``TIMESTAMP``). Wall-clock values are
``TIMESTAMP_NTZ`` derived by epoch arithmetic and ``convert_timezone``, so a
session in any zone gets the same local dates and hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _ntz_epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _utc() -> Column:
    return F.lit("UTC")


def from_epoch(seconds: Column) -> Column:
    """UTC instant from epoch seconds; NULL outside the years 1 to 9999."""
    return F.when(seconds.between(-62_135_596_800, 253_402_300_799), F.timestamp_seconds(seconds))


def utc_wall(ts: Column) -> Column:
    """The instant's UTC wall clock as TIMESTAMP_NTZ (microsecond exact)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), _ntz_epoch())


def wall_epoch(wall: Column) -> Column:
    """Seconds from 1970-01-01 00:00 to a wall-clock time (TIMESTAMP_NTZ)."""
    return F.timestamp_diff("SECOND", _ntz_epoch(), wall)


def local_wall(ts: Column, tz: Column) -> Column:
    """Wall clock of a UTC instant in an IANA zone, daylight saving included."""
    return F.convert_timezone(_utc(), tz, utc_wall(ts))


def tz_offset_seconds(tz: Column, epoch: Column) -> Column:
    """UTC offset of ``tz`` in seconds at the instant ``epoch``."""
    wall = F.timestamp_add("SECOND", epoch, _ntz_epoch())
    return F.timestamp_diff("SECOND", wall, F.convert_timezone(_utc(), tz, wall))


def utc_hour(ts: Column) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.hour(utc_wall(ts))


def floor_to(ts: Column, seconds: int, shift_seconds: int = 0) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` containing ts - shift."""
    micros = F.unix_micros(ts) - F.lit(shift_seconds * 1_000_000)
    width = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def with_local_text_time(df: DataFrame, text: Column, tz: Column, near: Column, out: str) -> DataFrame:
    """Add ``out``: a logger's page time such as ``Thu 3/5/2026 7:02:09 MST(-7)`` as a UTC instant.

    The weekday is dropped and the zone tail ignored; the remaining
    ``M/d/yyyy H:mm:ss`` is wall-clock time in ``tz``. When the wall clock is
    ambiguous (clocks went back) the instant nearer ``near`` is chosen; a wall
    clock skipped by a forward change reads with the offset before it. Text
    such as ``0`` or an impossible date (30 February) gives NULL.

    The steps are separate projections so each intermediate is computed once
    per row and the generated code stays small.
    """
    pattern = r"^\s*(?:[A-Za-z]{3}\s+)?(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})(?:\s|$)"
    t, b, o1, o2, c1, c2 = (f"_{out}_{k}" for k in ("text", "base", "o1", "o2", "c1", "c2"))
    df = df.withColumn(t, text)
    parts = [F.regexp_extract(F.col(t), pattern, i).try_cast("int") for i in range(1, 7)]
    month, day, year, hour, minute, second = parts
    wall = F.when(F.col(t).rlike(pattern) & tz.isNotNull(),
                  F.try_make_timestamp_ntz(year, month, day, hour, minute, second))
    df = df.withColumn(b, wall_epoch(wall))
    df = (df.withColumn(o1, tz_offset_seconds(tz, F.col(b) - 86400))
          .withColumn(o2, tz_offset_seconds(tz, F.col(b) + 86400)))
    df = df.withColumn(c1, F.col(b) - F.col(o1)).withColumn(c2, F.col(b) - F.col(o2))
    ok1 = tz_offset_seconds(tz, F.col(c1)) == F.col(o1)
    ok2 = tz_offset_seconds(tz, F.col(c2)) == F.col(o2)
    near_s = F.unix_seconds(near)
    nearer2 = F.abs(F.col(c2) - near_s) < F.abs(F.col(c1) - near_s)
    chosen = (F.when(ok1 & ok2, F.when(nearer2, F.col(c2)).otherwise(F.col(c1)))
              .when(ok2 & ~ok1, F.col(c2)).otherwise(F.col(c1)))
    return df.withColumn(out, from_epoch(chosen)).drop(t, b, o1, o2, c1, c2)
