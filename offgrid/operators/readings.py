"""Clean views of the stored ten-minute readings.

Readings arrive many times: each poll of the 24-hour ring repeats 143 of 144
lines. Deduplication is a hash aggregate on (device_id, ts) whose partial
(map-side) step collapses the repeats before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offgrid.functions import local_wall
from offgrid.operators.dims import device_zones

MEASURES = ("battery_ma", "system_mv", "solar_ma", "solar_mv")
# Rows of a stored table that one task sorts or groups in memory: a few hundred bytes each.
ROWS_PER_TASK = 500_000


def tasks_for(table: DataFrame) -> int:
    """Tasks over which to deal the rows of a stored table, so that a larger table needs more of them, not larger ones."""
    return max(table.sparkSession.sparkContext.defaultParallelism, 1 + table.count() // ROWS_PER_TASK)


def winner_key(extra: tuple[str, ...] = ("boot_id",)):
    """Arrival order, then smallest measures with NULLs last, then ``extra``."""
    fields = [F.col("batch_id"), F.col("line_no")]
    for m in MEASURES:
        fields += [F.col(m).isNull().alias(f"{m}_null"), F.col(m)]
    fields += [F.col(c) for c in extra]
    return F.struct(*fields)


def dedup_readings(readings: DataFrame, tasks: int | None = None, *more: Column) -> DataFrame:
    """One row per (device_id, ts): the first arrival by (batch_id, line_no).

    Remaining ties take the smallest measures in column order, NULLs last,
    then the smallest boot_id, so the result never depends on row order.
    With ``tasks`` the rows are dealt over that many before repeats are looked
    for, which suits stored tables with few repeats (see :func:`tasks_for`).
    ``more`` are aggregates over all arrivals of a time, added as columns.
    """
    if tasks:
        readings = readings.repartition(tasks, "device_id", "ts")
    key = winner_key(("boot_id",) if "boot_id" in readings.columns else ())
    best = readings.groupBy("device_id", "ts").agg(F.min(key).alias("w"), *more)
    cols = ["device_id"] + (["w.boot_id"] if "boot_id" in readings.columns else []) + ["ts"]
    cols += [f"w.{m}" for m in MEASURES] + ["w.batch_id", "w.line_no"]
    return best.select(*cols, *best.columns[3:])


def localize(df: DataFrame, devices: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Add local_ts, local_date, local_hour, weekday and utc_offset_min in each device's zone.

    Rows of devices without a zone are dropped (inner join to a size-checked
    broadcast of the device zones).
    """
    local = local_wall(F.col(ts_col), F.col("tz"))
    return (df.join(device_zones(devices), "device_id")
            .withColumn("local_ts", local)
            .withColumn("local_date", F.to_date("local_ts"))
            .withColumn("local_hour", F.hour("local_ts"))
            .withColumn("weekday", F.date_format("local_ts", "EEE"))
            .withColumn("utc_offset_min", (F.timestamp_diff(
                "MINUTE", F.timestamp_add("MICROSECOND", F.unix_micros(F.col(ts_col)),
                                          F.lit("1970-01-01").cast("timestamp_ntz")),
                F.col("local_ts"))).cast("int")))


def localize_readings(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Deduplicated readings with their local calendar fields."""
    out = localize(dedup_readings(readings), devices)
    return out.select("device_id", "ts", "local_ts", "local_date", "local_hour", "weekday",
                      "utc_offset_min")
