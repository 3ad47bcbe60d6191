"""Comparisons across the fleet: firmware versions, and solar panels against those of other sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offgrid.operators import health, ingest, reports


def firmware_reliability(devices: DataFrame, readings: DataFrame, poll_responses: DataFrame) -> DataFrame:
    """Reboots, unanswered polls and low memory of the loggers of each firmware version.

    Versions are compared without case, surrounding white space and a leading ``v``. Days are those of the polls that
    delivered a reading, so loggers with a wrong clock count rightly. Ratios without data are NULL.
    """
    bare = F.regexp_replace(F.lower("firmware"), r"^\s+|\s+$", "")
    versions = devices.select("device_id", F.regexp_replace(bare, "^v", "").alias("version"))
    # few distinct rows a day are left of each logger's readings before they are shuffled
    day = F.floor(F.col("batch_id") / 86_400).alias("day")
    running = (readings.select("device_id", "boot_id", day).distinct().groupBy("device_id")
               .agg(F.size(F.collect_set("day")).alias("device_days"), (F.size(F.collect_set("boot_id")) - 1).alias("reboots")))
    polls = (poll_responses.select("device_id", "endpoint", "batch_id", "ok").distinct().groupBy("device_id")
             .agg(F.count(F.lit(1)).alias("polls"), F.count_if(~F.col("ok")).alias("failed")))
    memory = health.memory_health(ingest.ingest_memory(poll_responses, devices).rows).select("device_id", "min_free", "low_polls")
    loggers = versions
    for part in (running, polls, memory):
        loggers = loggers.join(part, "device_id", "left")

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name)
    counts = loggers.groupBy("version").agg(
        F.count(F.lit(1)).alias("loggers"), *[total(c) for c in ("device_days", "reboots", "polls", "failed", "low_polls")],
        F.min("min_free").alias("min_free"))
    return counts.select("version", "loggers", "device_days", "reboots",
                         F.try_divide("reboots", "device_days").alias("reboots_per_day"), "polls", "failed",
                         F.try_divide("failed", "polls").alias("failed_share"), "min_free", "low_polls")


def weak_panels(readings: DataFrame, devices: DataFrame, min_days: int = 20, limit: float = 0.8) -> DataFrame:
    """Each panel's monthly growth in yield beside the median growth of the other sites in its time zone.

    Growth from month to month cancels the size of a panel, the median of the others stands for season and weather. A panel
    is weak in a month if its growth is below ``limit`` times that median. Only months with ``min_days`` days count.
    """
    daily = reports.solar_daily_yield(readings, devices).where("solar_mah is not null")
    months = (daily.groupBy("device_id", F.trunc("local_date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("days"), (F.sum("solar_mah") / F.count("solar_mah")).alias("yield_mah"))
              .where(F.col("days") >= min_days))
    before = F.lag(F.struct("month", "yield_mah")).over(Window.partitionBy("device_id").orderBy("month"))
    grown = (months.withColumn("before", before)
             .where((F.col("before.month") == F.add_months("month", -1)) & (F.col("before.yield_mah") > 0))
             .withColumn("growth", F.col("yield_mah") / F.col("before.yield_mah"))
             .join(devices.select("device_id", "tz"), "device_id"))

    # the middle of the others, from ranks among all: one row a site and month, so a zone's month is a small group
    zone = Window.partitionBy("tz", "month")
    ranked = grown.withColumns({"rank": F.row_number().over(zone.orderBy("growth", "device_id")), "sites": F.count(F.lit(1)).over(zone)})
    half = F.floor(F.col("sites") / 2)
    middle = {f"at{k}": F.max(F.when(F.col("rank") == half + k, F.col("growth"))).over(zone) for k in range(3)}
    ranked = ranked.withColumns(middle)
    low = F.when(F.col("rank") > half, F.col("at0")).otherwise(F.col("at1"))
    high = F.when(F.col("rank") > half + 1, F.col("at1")).otherwise(F.col("at2"))
    expected = F.when(F.col("sites") % 2 == 0, low).otherwise((low + high) / 2)
    relative = F.when(F.col("expected") > 0, F.col("growth") / F.col("expected"))
    return (ranked.withColumn("expected", F.when(F.col("sites") > 1, expected)).withColumn("relative", relative)
            .select("device_id", "month", "yield_mah", "growth", (F.col("sites") - 1).alias("peers"), "expected", "relative",
                    F.coalesce(F.col("relative") < limit, F.lit(False)).alias("weak")))
