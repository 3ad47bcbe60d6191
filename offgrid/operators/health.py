"""Device health and status: memory, poll availability, metric reshaping and the status row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offgrid.operators import battery, energy
from offgrid.operators.readings import dedup_readings, tasks_for
from offgrid.operators.reports import DEFAULT_AS_OF, as_of_literal
from offgrid.sources import pages as pg


def memory_health(memory: DataFrame, floor: int = 2000) -> DataFrame:
    """Lowest free memory per device and how often it fell under ``floor`` bytes."""
    low = F.col("free_memory") < floor
    return memory.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("polls"), F.min("free_memory").alias("min_free"),
        F.count(F.when(low, 1)).alias("low_polls"), F.min(F.when(low, F.col("ts"))).alias("first_low_ts"))


def poll_availability(poll_responses: DataFrame) -> DataFrame:
    """Share of failed polls per device, page kind and UTC day, and cut-off bodies."""
    day = F.to_date(F.timestamp_add("MICROSECOND", F.unix_micros("polled_at"),
                                    F.lit("1970-01-01").cast("timestamp_ntz")))
    cut = F.col("ok") & ~F.coalesce(F.col("body").contains("</html>"), F.lit(False))
    # copies of a poll are told apart by its key, so no page bodies are shuffled
    polls = poll_responses.select("device_id", "endpoint", "batch_id", "ok", day.alias("day"), cut.alias("cut")).distinct()
    return (polls.groupBy("device_id", "endpoint", "day")
            .agg(F.count(F.lit(1)).alias("polls"), F.count(F.when(~F.col("ok"), 1)).alias("failed"),
                 F.count(F.when(F.col("cut"), 1)).alias("cut_off"))
            .withColumn("failed_share", F.col("failed") / F.col("polls")))


def instant_metrics_long(instant: DataFrame) -> DataFrame:
    """Wide instant readings as (device_id, ts, category, value, unit) rows, NULL values left out."""
    rows = instant.where(~F.col("is_outage"))
    stack = F.explode(F.array(*[
        F.struct(F.lit(label).alias("category"), F.col(col).cast("bigint").alias("value"), F.lit(unit).alias("unit"))
        for label, col, _, unit in pg.INSTANT_CATEGORIES]))
    return (rows.select("device_id", "ts", stack.alias("m"))
            .select("device_id", "ts", "m.category", "m.value", "m.unit")
            .where(F.col("value").isNotNull()))


def device_status(readings: DataFrame, devices: DataFrame, soc_curves: DataFrame,
                  as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """One status row per device as of ``as_of``: latest reading, charge since boot, trailing charge, SoC.

    Readings up to ``as_of`` are deduplicated once; running charge, trailing
    charge and SoC are added to the same rows by windows sharing one shuffle
    on (device_id, boot_id), and one aggregate per boot picks each figure at
    the latest reading that has it.
    """
    known = readings.where(F.col("ts") <= as_of_literal(as_of))
    tasks = tasks_for(known)
    d = dedup_readings(known, tasks).repartition(tasks, "device_id", "boot_id")
    cur = d.where(F.col("battery_ma").isNotNull())
    figures = energy.with_trailing_charge(energy.with_net_charge(cur))
    figures = battery.soc_of(figures, devices, soc_curves).withColumn(
        "soc_pct", F.when(F.col("system_mv").isNotNull(), F.col("soc_pct")))
    per_boot = figures.groupBy("device_id", "boot_id").agg(*[
        F.max(F.when(F.col(c).isNotNull(), F.struct("ts", c))).alias(f"_{c}")
        for c in ("net_mah", "trailing_mah", "soc_pct")])
    # one aggregate per boot gives its first time and latest reading; the device's
    # latest boot is then picked from those few rows
    boots = (d.groupBy("device_id", "boot_id")
             .agg(F.min("ts").alias("boot_first_ts"),
                  F.max(F.struct("ts", "system_mv", "battery_ma", "solar_mv", "solar_ma")).alias("l")))
    last = (boots.groupBy("device_id")
            .agg(F.max(F.struct(F.col("l.ts").alias("ts"), "boot_id", "boot_first_ts", "l")).alias("b"))
            .select("device_id", F.col("b.ts").alias("last_ts"), F.col("b.boot_id").alias("boot_id"),
                    "b.boot_first_ts", "b.l.system_mv", "b.l.battery_ma", "b.l.solar_mv", "b.l.solar_ma"))
    out = last.join(per_boot, ["device_id", "boot_id"], "left")
    return out.select("device_id", "last_ts", "boot_id", "system_mv", "battery_ma", "solar_mv", "solar_ma",
                      (F.unix_seconds("last_ts") - F.unix_seconds("boot_first_ts")).alias("uptime_s"),
                      F.col("_net_mah.net_mah").alias("net_mah"),
                      F.col("_trailing_mah.trailing_mah").alias("trailing_mah"),
                      F.col("_soc_pct.soc_pct").alias("soc_pct"))
