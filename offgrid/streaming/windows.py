"""Windowed results over ten-minute parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offgrid.functions import idiv
from offgrid.operators import energy
from offgrid.operators.energy import INTERVAL_S

PANES = 24 * 3600 // INTERVAL_S


def hourly_of_intervals(intervals: DataFrame) -> DataFrame:
    """Hourly net charge of ten-minute rows; a row covers the ten minutes before its ts."""
    start = F.date_trunc("hour", F.col("ts") - F.expr(f"INTERVAL {INTERVAL_S} SECONDS"))
    hours = (intervals.where(F.col("battery_ma").isNotNull()).groupBy("device_id", start.alias("hour_start"))
             .agg(F.count(F.lit(1)).alias("readings"), F.sum("battery_ma").alias("s")))
    return hours.select("device_id", "hour_start", "readings", idiv(F.col("s"), F.col("readings")).alias("battery_mah"))


def charge_panes(readings: DataFrame) -> DataFrame:
    """First arrivals with a current, summed up by ten-minute ``pane`` since 1970."""
    pane = F.floor(F.unix_seconds("ts") / INTERVAL_S).alias("pane")
    return (energy.current_readings(readings).groupBy("device_id", pane)
            .agg(F.count(F.lit(1)).alias("n"), F.sum("battery_ma").alias("s"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def trailing_windows(panes: DataFrame) -> DataFrame:
    """Net charge over 24-hour windows that end every ten minutes, from :func:`charge_panes`.

    A window is the difference of two running sums. Each result row is made once, from the newest pane in its window: a pane
    serves the windows that end before the next one begins to count.
    """
    device = Window.partitionBy("device_id").orderBy("pane")
    upto = device.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = panes.select("device_id", "pane", "last_ts", F.sum("n").over(upto).alias("n"), F.sum("s").over(upto).alias("s"),
                        F.lead("first_ts").over(device).alias("next_ts"), F.first("first_ts").over(upto).alias("start_ts"),
                        F.lead("pane").over(device).alias("next_pane"))
    until = F.least(F.col("next_pane"), F.col("pane") + PANES)
    ends = sums.withColumn("end", F.explode(F.sequence(F.col("pane") + 1, until)))
    # what had passed when the window began, and the first reading after that
    out = F.last(F.struct("n", "s", "next_ts")).over(
        Window.partitionBy("device_id").orderBy("end").rangeBetween(Window.unboundedPreceding, -PANES))
    ends = ends.withColumn("out", out)
    n, s = (F.col(c) - F.coalesce(F.col(f"out.{c}"), F.lit(0)) for c in ("n", "s"))
    span = F.unix_seconds("last_ts") - F.unix_seconds(F.coalesce("out.next_ts", "start_ts"))
    return ends.select("device_id", F.timestamp_seconds(F.col("end") * INTERVAL_S).alias("window_end"), n.alias("readings"),
                       span.alias("span_s"), idiv(span * s, n * 3600).alias("trailing_mah"))
