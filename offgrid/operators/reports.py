"""Daily, boundary, calibration and latest-N reports over the ten-minute history.

Each report aggregates per device and local date in one hash aggregate (partial
before the shuffle, final after), so the shuffle carries one small row per
device-day and partition instead of the readings themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offgrid.functions import local_wall, round_ratio, tz_offset_seconds, utc_hour
from offgrid.operators.readings import dedup_readings, localize

DEFAULT_AS_OF = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def as_of_literal(as_of: dt.datetime | str):
    """A report time as a UTC instant literal (naive datetimes are UTC)."""
    if isinstance(as_of, str):
        return F.lit(as_of).cast("timestamp")
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(as_of.timestamp() * 1_000_000)))


def latest(df: DataFrame, order_cols: list, n: int, partition: str = "device_id",
           rank_col: str = "rank") -> DataFrame:
    """Keep each partition's first ``n`` rows by ``order_cols`` and number them from 1.

    Spark plans this as a window group limit, so each task keeps only its local
    top n before the shuffle.
    """
    w = Window.partitionBy(partition).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def latest_readings(readings: DataFrame, n: int = 144) -> DataFrame:
    """Each device's newest ``n`` readings; rank 1 is the newest."""
    out = latest(dedup_readings(readings), [F.col("ts").desc()], n)
    return out.select("device_id", "ts", "rank", "battery_ma", "system_mv", "solar_ma", "solar_mv")


def daily_charge(readings: DataFrame, devices: DataFrame,
                 as_of: dt.datetime | str = DEFAULT_AS_OF, days: int = 365) -> DataFrame:
    """Battery and solar charge per device and local day, scaled to 24 hours.

    ``round(24 * mean current)`` per local date, half away from zero on the
    exact mean. The local date of ``as_of`` is excluded (it is incomplete);
    later dates stay. Each device keeps its ``days`` newest dates, and only
    then are days with a NULL figure dropped.
    """
    local = localize(dedup_readings(readings), devices)
    as_of_date = F.to_date(local_wall(as_of_literal(as_of), F.col("tz")))
    daily = (local.where(F.col("local_date") != as_of_date)
             .groupBy("device_id", "local_date")
             .agg(F.sum("battery_ma").alias("sb"), F.count("battery_ma").alias("nb"),
                  F.sum("solar_ma").alias("ss"), F.count("solar_ma").alias("ns"))
             .select("device_id", "local_date",
                     round_ratio(24 * F.col("sb"), F.col("nb")).alias("battery_mah"),
                     round_ratio(24 * F.col("ss"), F.col("ns")).alias("solar_mah")))
    newest = latest(daily, [F.col("local_date").desc()], days, rank_col="_r").drop("_r")
    return newest.where(F.col("battery_mah").isNotNull() & F.col("solar_mah").isNotNull())


def _day_aggregates(readings: DataFrame, devices: DataFrame) -> DataFrame:
    local = localize(dedup_readings(readings), devices)
    night = F.col("local_hour").isin(23, 0, 1, 2, 3, 4)
    return (local.groupBy("device_id", "local_date")
            .agg(F.count(F.lit(1)).alias("datacount"),
                 F.avg("solar_ma").alias("avg_solar_ma"),
                 F.avg("battery_ma").alias("avg_battery_ma"),
                 F.sum(F.when(night, F.coalesce(F.col("battery_ma"), F.lit(0))).otherwise(0))
                  .cast("long").alias("night_battery_ma"),
                 F.min(F.struct("ts", "local_ts", "system_mv")).alias("first"),
                 F.max(F.struct("ts", "local_ts", "system_mv")).alias("last")))


def day_boundaries(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """System voltage at each local day's first and last reading, and its change."""
    days = _day_aggregates(readings, devices)
    return days.select("device_id", "local_date",
                       F.col("first.ts").alias("first_ts"), F.col("last.ts").alias("last_ts"),
                       F.col("first.system_mv").alias("start_mv"),
                       F.col("last.system_mv").alias("end_mv"),
                       (F.col("last.system_mv") - F.col("first.system_mv")).alias("diff_mv"))


def calibration_days(readings: DataFrame, devices: DataFrame, min_rows: int = 140,
                     max_rows: int = 144, max_mv: int = 13000, min_year: int = 2020) -> DataFrame:
    """Nearly complete local days whose start and end voltages suit ammeter calibration.

    A quiet battery below ``max_mv`` at both ends of a day with ``min_rows``
    to ``max_rows`` readings; the night sum covers local hours 23 and 0-4.
    """
    days = _day_aggregates(readings, devices)
    out = days.select("device_id", "local_date", "datacount", "avg_solar_ma", "avg_battery_ma",
                      "night_battery_ma",
                      F.col("first.local_ts").alias("min_time"),
                      F.col("last.local_ts").alias("max_time"),
                      F.col("first.system_mv").alias("start_mv"),
                      F.col("last.system_mv").alias("end_mv"),
                      (F.col("last.system_mv") - F.col("first.system_mv")).alias("diff_mv"))
    return out.where(F.col("datacount").between(min_rows, max_rows)
                     & (F.col("start_mv") < max_mv) & (F.col("end_mv") < max_mv)
                     & (F.year("local_date") >= min_year))


def solar_daily_yield(readings: DataFrame, devices: DataFrame, threshold_mv: int = 13000) -> DataFrame:
    """Solar charge, peak panel voltage and charging hours of each local day.

    A reading above ``threshold_mv`` stands for ten minutes of charging. A day without any solar
    current has no charge, one without any panel voltage neither peak nor hours. All dates stay,
    those of wrong clocks too.
    """
    days = (localize(dedup_readings(readings), devices).groupBy("device_id", "local_date")
            .agg(F.sum("solar_ma").alias("total"), F.count("solar_ma").alias("n"),
                 F.max("solar_mv").alias("peak_solar_mv"),
                 F.sum((F.col("solar_mv") > threshold_mv).cast("int")).alias("charging")))
    return days.select("device_id", "local_date",
                       round_ratio(24 * F.col("total"), F.col("n")).alias("solar_mah"),
                       "peak_solar_mv", (F.col("charging") / 6).alias("charging_hours"))


def hourly_profile(bins: DataFrame) -> DataFrame:
    """Typical net charge per UTC and local hour, pooled over months and generations."""
    b = bins.where(F.col("mah_total").isNotNull() & F.col("sample_count").isNotNull())
    g = (b.groupBy("device_id", "hour_utc", "hour_local")
         .agg(F.sum("mah_total").alias("mah_total"), F.sum("sample_count").alias("sample_count"))
         .where(F.col("sample_count") != 0))
    return g.select("device_id", "hour_utc", "hour_local",
                    round_ratio(F.col("mah_total"), F.col("sample_count")).alias("mah_avg"),
                    "mah_total", "sample_count")


def standard_offset_hours(tz, year: int = 2026):
    """Whole hours (truncated) of a zone's standard UTC offset: the smaller of its January and July offsets."""
    jan = int(dt.datetime(year, 1, 15, tzinfo=dt.timezone.utc).timestamp())
    jul = int(dt.datetime(year, 7, 15, tzinfo=dt.timezone.utc).timestamp())
    std = F.least(tz_offset_seconds(tz, F.lit(jan)), tz_offset_seconds(tz, F.lit(jul)))
    return F.call_function("div", std, F.lit(3600))


def month_hour_profile(bins: DataFrame, readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Seasonal grid of 12 months by 24 UTC hours per device, zero-filled.

    Battery charge pools the hourly bins over years; solar current is the mean
    of deduplicated readings by local month and UTC hour. The grid is generated
    per device with ``explode(sequence(...))``, not a cross join.
    """
    grid = (devices.select("device_id", "tz")
            .withColumn("for_month", F.explode(F.sequence(F.lit(1), F.lit(12))))
            .withColumn("hour_utc", F.explode(F.sequence(F.lit(0), F.lit(23))))
            .withColumn("hour_local", F.pmod(F.col("hour_utc") + standard_offset_hours(F.col("tz")), F.lit(24))
                        .cast("int")))
    battery = (bins.where(F.col("hour_local").isNotNull())
               .groupBy("device_id", "for_month", "hour_utc")
               .agg(F.sum("mah_total").alias("mah_total"), F.sum("sample_count").alias("sample_count")))
    local = localize(dedup_readings(readings), devices)
    solar = (local.withColumn("for_month", F.month("local_ts"))
             .withColumn("hour_utc", utc_hour(F.col("ts")))
             .groupBy("device_id", "for_month", "hour_utc")
             .agg(F.sum("solar_ma").alias("ss"), F.count("solar_ma").alias("ns")))
    keys = ["device_id", "for_month", "hour_utc"]
    out = grid.join(battery, keys, "left").join(solar, keys, "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "device_id", "for_month", "hour_utc", "hour_local",
        F.coalesce(round_ratio(F.col("ss"), F.col("ns")), zero).alias("solar_mah_avg"),
        F.coalesce(round_ratio(F.col("mah_total"), F.col("sample_count")), zero).alias("mah_avg"),
        F.coalesce(F.col("mah_total"), zero).alias("mah_total"),
        F.coalesce(F.col("sample_count"), zero).alias("sample_count"))


def drift_feed(slots: DataFrame, clock_status: DataFrame, n: int = 500,
               as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Each device's newest ``n`` stored drift slots by arrival, stamped with their clock page time."""
    stamped = (slots.join(clock_status.select("device_id", "batch_id", F.col("ts").alias("_page_ts")),
                          ["device_id", "batch_id"], "left")
               .withColumn("ts", F.coalesce(F.col("_page_ts"), as_of_literal(as_of))))
    ranked = latest(stamped, [F.col("batch_id").desc(), F.col("sample").desc()], n)
    return ranked.select("device_id", "batch_id", "sample", "rank", "ts", "expected_elapsed_rtc_sec",
                         "actual_elapsed_ntp_sec")
