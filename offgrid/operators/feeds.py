"""The chart feeds: memory, instant, interval, daily, profile, drift and calibration, per device."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offgrid.functions import local_wall
from offgrid.operators import ingest, reports
from offgrid.operators.dims import device_zones
from offgrid.sources.sinks import export_profile, feed_rows

FEED_SIZES = {"memory": 60, "instant": 1440, "interval": 144, "daily": 365, "drift": 500}


def memory_feed(memory: DataFrame, devices: DataFrame, n: int = FEED_SIZES["memory"]) -> DataFrame:
    """Newest ``n`` memory rows per device: local created_date text, created_epoch, free_memory."""
    m = reports.latest(memory, [F.col("ts").desc()], n).join(device_zones(devices), "device_id", "left")
    m = m.select("device_id", "ts",
                 F.date_format(local_wall(F.col("ts"), F.coalesce(F.col("tz"), F.lit("UTC"))),
                               "yyyy-MM-dd HH:mm:ss").alias("created_date"),
                 F.unix_seconds("ts").alias("created_epoch"), "free_memory")
    return feed_rows(m, [F.col("ts")], ["created_date", "created_epoch", "free_memory"], descending=True)


def instant_feed(instant: DataFrame, n: int = FEED_SIZES["instant"]) -> DataFrame:
    """Newest ``n`` instant rows per device, nulls kept (outages show as gaps)."""
    rows = reports.latest(instant, [F.col("ts").desc()], n)
    cols = ["ts", "battery_ma", "system_mv", "solar_ma", "solar_mv", "est_capacity_mah", "est_available_mah"]
    rows = rows.withColumn("timestamp", F.unix_seconds("ts"))
    return feed_rows(rows, [F.col("ts")], ["timestamp"] + cols[1:], descending=True)


def interval_feed(readings: DataFrame, n: int = FEED_SIZES["interval"]) -> DataFrame:
    """Each device's newest ``n`` ten-minute readings, newest first."""
    return latest_feed(reports.latest_readings(readings, n))


def latest_feed(latest: DataFrame) -> DataFrame:
    """Rows of the latest-readings report per device, newest first."""
    rows = latest.withColumn("timestamp", F.unix_seconds("ts"))
    return feed_rows(rows, [F.col("ts")], ["timestamp", "battery_ma", "system_mv", "solar_ma", "solar_mv"],
                     descending=True)


def daily_feed(daily: DataFrame) -> DataFrame:
    """Daily charge per device, newest date first."""
    rows = daily.select("device_id", F.col("local_date").cast("string").alias("date"), "battery_mah", "solar_mah",
                        "local_date")
    return feed_rows(rows, [F.col("local_date")], ["date", "battery_mah", "solar_mah"], descending=True)


def drift_feed_json(drift: DataFrame) -> DataFrame:
    """Drift slots per device by arrival, newest first."""
    rows = drift.withColumn("timestamp", F.unix_seconds("ts"))
    return feed_rows(rows, [F.col("batch_id"), F.col("sample")],
                     ["timestamp", "expected_elapsed_rtc_sec", "actual_elapsed_ntp_sec"], descending=True)


def calibration_feed(days: DataFrame) -> DataFrame:
    """Calibration days per device in date order."""
    rows = days.withColumn("datestamp", F.col("local_date").cast("string"))
    cols = ["datestamp", "datacount", "avg_solar_ma", "avg_battery_ma", "night_battery_ma", "min_time",
            "max_time", "start_mv", "end_mv", "diff_mv"]
    return feed_rows(rows, [F.col("local_date")], cols)


def profile_feed(profile: DataFrame) -> DataFrame:
    """The overall hour-of-day profile per device, by UTC hour."""
    return feed_rows(profile, [F.col("hour_utc")])


def build_feeds(tables: dict[str, DataFrame], touched: DataFrame | None = None) -> DataFrame:
    """(device_id, feed_name, feed) for all seven feeds; only devices in ``touched`` when given."""
    r, d, pr = tables["readings"], tables["devices"], tables["poll_responses"]
    if touched is not None:
        keep = touched.select("device_id").distinct()
        r, d, pr = (x.join(keep, "device_id", "left_semi") for x in (r, d, pr))
    bins = ingest.ingest_hourly(pr, d).rows
    clock_status = ingest.ingest_clock(pr, d).rows
    feeds = {
        "memory": memory_feed(ingest.ingest_memory(pr, d).rows, d),
        "instant": instant_feed(ingest.ingest_instant(pr, d).rows),
        "interval": interval_feed(r),
        "daily": daily_feed(reports.daily_charge(r, d)),
        "profile": export_profile(reports.hourly_profile(bins), reports.month_hour_profile(bins, r, d)),
        "drift": drift_feed_json(reports.drift_feed(ingest.drift_slot_versions(pr), clock_status)),
        "calibration": calibration_feed(reports.calibration_days(r, d)),
    }
    out = None
    for name, f in feeds.items():
        f = f.select("device_id", F.lit(name).alias("feed_name"), "feed")
        out = f if out is None else out.unionByName(f)
    return out
