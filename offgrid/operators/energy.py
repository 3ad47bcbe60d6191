"""Charge figures from ten-minute readings: hourly mAh, hour-of-day bins, running and trailing charge.

A reading is the mean current over the ten minutes ending at its ``ts``, so it
belongs to the UTC hour containing ``ts - 10 minutes``. All windows partition
by (device_id, boot_id) or a finer key, so one shuffle serves every window of a
plan. A task holds a few boots' histories, however many boots the table has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offgrid.functions import floor_to, idiv, utc_hour
from offgrid.operators.readings import dedup_readings, tasks_for

INTERVAL_S = 600


def with_hour(df: DataFrame) -> DataFrame:
    """Add hour_start: the UTC hour containing ts minus one interval."""
    return df.withColumn("hour_start", floor_to(F.col("ts"), 3600, INTERVAL_S))


def current_readings(readings: DataFrame, tasks: int | None = None) -> DataFrame:
    """Deduplicated readings that carry a battery current."""
    return dedup_readings(readings, tasks).where(F.col("battery_ma").isNotNull())


def boots_with_current(readings: DataFrame) -> DataFrame:
    """:func:`current_readings` of a stored table, each boot in one task."""
    tasks = tasks_for(readings)
    return current_readings(readings, tasks).repartition(tasks, "device_id", "boot_id")


def hourly_charge(readings: DataFrame) -> DataFrame:
    """Net battery mAh per device, boot and clock hour: sum(mA) div count (mean over one hour)."""
    hourly = (with_hour(current_readings(readings))
              .groupBy("device_id", "boot_id", "hour_start")
              .agg(F.count(F.lit(1)).alias("readings"), F.sum("battery_ma").alias("s")))
    return hourly.select("device_id", "boot_id", "hour_start", "readings",
                         idiv(F.col("s"), F.col("readings")).alias("battery_mah"))


def hour_bins(hourly: DataFrame, keys: list[str]) -> DataFrame:
    """Statistics of hourly mAh by UTC hour of day: count, sum, truncated mean, extremes."""
    return (hourly.withColumn("hour_utc", utc_hour(F.col("hour_start")))
            .groupBy(*keys, "hour_utc")
            .agg(F.count(F.lit(1)).alias("sample_count"),
                 F.sum("battery_mah").alias("mah_total"),
                 F.min("battery_mah").alias("mah_min"),
                 F.max("battery_mah").alias("mah_max"))
            .select(*keys, "hour_utc", "sample_count", "mah_total",
                    idiv(F.col("mah_total"), F.col("sample_count")).alias("mah_avg"),
                    "mah_min", "mah_max"))


def hour_of_day_bins(readings: DataFrame) -> DataFrame:
    """Per boot, hourly net charge statistics by UTC hour of day."""
    return hour_bins(hourly_charge(readings), ["device_id", "boot_id"])


def with_net_charge(cur: DataFrame) -> DataFrame:
    """Add net_mah to :func:`boots_with_current` rows (see :func:`net_charge_since_boot`)."""
    r = with_hour(cur)
    boot = Window.partitionBy("device_id", "boot_id")
    by_ts = boot.orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hour = Window.partitionBy("device_id", "boot_id", "hour_start")
    in_hour = hour.orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = (r.withColumn("_s", F.sum("battery_ma").over(in_hour))
         .withColumn("_n", F.count(F.lit(1)).over(in_hour))
         .withColumn("_hour_mah", idiv(F.sum("battery_ma").over(hour), F.count(F.lit(1)).over(hour)))
         .withColumn("_hour_first", F.row_number().over(hour.orderBy("ts")) == 1)
         .withColumn("_boot_start", F.min("ts").over(boot) - F.expr(f"INTERVAL {INTERVAL_S} SECONDS")))
    # Hours are contiguous in ts order, so a running sum of each hour's total,
    # counted at its first reading, minus the current hour gives the closed hours.
    r = r.withColumn("_through", F.sum(F.when(F.col("_hour_first"), F.col("_hour_mah"))
                                       .otherwise(F.lit(0).cast("long"))).over(by_ts))
    closed = F.col("_through") - F.col("_hour_mah")
    start = F.greatest(F.col("hour_start"), F.col("_boot_start"))
    e = F.unix_seconds(F.col("ts")) - F.unix_seconds(start)
    r = r.withColumn("net_mah", closed + idiv(F.col("_s") * e, F.col("_n") * 3600))
    return r.drop("_s", "_n", "_hour_mah", "_hour_first", "_boot_start", "_through", "hour_start")


def net_charge_since_boot(readings: DataFrame) -> DataFrame:
    """Running net charge since boot: closed hours' totals plus the open hour's part so far.

    Within the open hour H the part is ``s * e div (n * 3600)`` where s and n are
    the running sum and count of currents, and e the seconds from the later of
    H's start and the boot's first interval start to this reading.
    """
    return with_net_charge(boots_with_current(readings)).select("device_id", "boot_id", "ts", "net_mah")


def with_trailing_charge(cur: DataFrame, n: int = 144) -> DataFrame:
    """Add readings, span_s and trailing_mah to deduplicated readings that carry a current.

    Within a boot, ts is unique and ordered, so the frame of the last ``n``
    readings starts at the row ``n - 1`` back (or the boot's first row) and its
    sum is the running sum minus the running sum ``n`` rows back: running
    frames and ``lag`` only, one pass over the sorted boot.
    """
    boot = Window.partitionBy("device_id", "boot_id").orderBy("ts")
    upto = boot.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = (cur.withColumn("_rn", F.row_number().over(boot))
         .withColumn("_rs", F.sum("battery_ma").over(upto))
         .withColumn("_first", F.first("ts").over(upto))
         .withColumn("_back_ts", F.lag("ts", n - 1).over(boot)))
    r = r.withColumn("_back_rs", F.lag("_rs", n).over(boot))
    r = (r.withColumn("readings", F.least(F.col("_rn"), F.lit(n)).cast("int"))
         .withColumn("span_s", F.unix_seconds("ts") - F.unix_seconds(F.coalesce("_back_ts", "_first")))
         .withColumn("_s", F.col("_rs") - F.coalesce(F.col("_back_rs"), F.lit(0).cast("long"))))
    r = r.withColumn("trailing_mah", idiv(F.col("span_s") * F.col("_s"), F.col("readings") * 3600))
    return r.drop("_rn", "_rs", "_first", "_back_ts", "_back_rs", "_s")


def trailing_charge(readings: DataFrame, n: int = 144) -> DataFrame:
    """Net charge over each reading and up to ``n - 1`` earlier ones of its boot.

    ``span_s * sum(mA) div (count * 3600)`` where span_s is the time the readings
    cover; 0 for a lone reading.
    """
    return with_trailing_charge(boots_with_current(readings), n).select(
        "device_id", "boot_id", "ts", "readings", "span_s", "trailing_mah")


def typical_hour_overlay(readings: DataFrame) -> DataFrame:
    """Each reading beside the mean hourly charge of its UTC hour in the same boot.

    One deduplicated set and windows only: per (boot, hour) the hour's mAh is
    marked on its first reading with a current, then per (boot, UTC hour of
    day) those marks are summed and counted. All windows share one shuffle on
    (device_id, boot_id), so no second pass over the readings is needed.
    """
    tasks = tasks_for(readings)
    r = (with_hour(dedup_readings(readings, tasks)).withColumn("hour_utc", utc_hour(F.col("hour_start")))
         .repartition(tasks, "device_id", "boot_id"))
    hour = Window.partitionBy("device_id", "boot_id", "hour_start")
    has_ma = F.col("battery_ma").isNotNull()
    r = (r.withColumn("_hour_mah", idiv(F.sum("battery_ma").over(hour), F.count("battery_ma").over(hour)))
         .withColumn("_mark", has_ma & (F.row_number().over(hour.orderBy((~has_ma).cast("int"), "ts")) == 1)))
    bin_w = Window.partitionBy("device_id", "boot_id", "hour_utc")
    total = F.sum(F.when(F.col("_mark"), F.col("_hour_mah"))).over(bin_w)
    hours = F.count(F.when(F.col("_mark"), 1)).over(bin_w)
    return r.select("device_id", "boot_id", "ts", "hour_utc", "battery_ma",
                    idiv(total, hours).alias("typical_mah"))


def reading_power(readings: DataFrame) -> DataFrame:
    """Battery and solar power in mW: mA * mV div 1000, 64-bit, truncated."""
    r = dedup_readings(readings)
    return r.select("device_id", "ts",
                    idiv(F.col("battery_ma").cast("long") * F.col("system_mv"), F.lit(1000)).alias("battery_mw"),
                    idiv(F.col("solar_ma").cast("long") * F.col("solar_mv"), F.lit(1000)).alias("solar_mw"))
