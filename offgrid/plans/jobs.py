"""Jobs over the stored tables: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds one Parquet file or folder per table (``readings.parquet``,
``devices.parquet``, ...). Parameters keep the defaults of the daily and hourly
reports; call the operators directly for other values. Jobs with a ``store`` keep what
they load or report there, with its feeds; by default in a fresh folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offgrid.functions import utc_wall
from offgrid.operators import readings as rd
from offgrid.operators import (
    battery, clock, curves, energy, feeds, fleet, health, history, ingest, loads, maintenance, planning, quality,
    reports, signal, staging,
)
from offgrid.session import scratch_path
from offgrid.sources.sinks import export_profile
from offgrid.sources.tables import load


def _new_store(spark: SparkSession) -> str:
    """A fresh folder for what one run stores, under ``spark.checkpoint.dir``."""
    return scratch_path(spark, f"store/{loads.new_label()}")


def daily_charge(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Battery and solar mAh per device and local day for the newest 365 days."""
    report = reports.daily_charge(load(spark, tables_dir, "readings"), load(spark, tables_dir, "devices"))
    return loads.store_report(report, store or _new_store(spark), "daily_charge", feeds.daily_feed)


def localize_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's local time, date, hour, weekday and UTC offset."""
    return rd.localize_readings(load(spark, tables_dir, "readings"), load(spark, tables_dir, "devices"))


def latest_readings(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Each device's newest 144 ten-minute readings."""
    report = reports.latest_readings(load(spark, tables_dir, "readings"))
    return loads.store_report(report, store or _new_store(spark), "latest_readings", feeds.latest_feed)


def calibration_days(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Near-complete local days suited to ammeter calibration."""
    report = reports.calibration_days(load(spark, tables_dir, "readings"), load(spark, tables_dir, "devices"))
    return loads.store_report(report, store or _new_store(spark), "calibration_days", feeds.calibration_feed)


def day_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last system voltage of each local day."""
    return reports.day_boundaries(load(spark, tables_dir, "readings"), load(spark, tables_dir, "devices"))


def hourly_charge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net battery mAh per device, boot and clock hour."""
    return energy.hourly_charge(load(spark, tables_dir, "readings"))


def hour_of_day_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per boot, hourly net charge statistics by UTC hour of day."""
    return energy.hour_of_day_bins(load(spark, tables_dir, "readings"))


def net_charge_since_boot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running net battery charge since boot at each reading."""
    return energy.net_charge_since_boot(load(spark, tables_dir, "readings"))


def trailing_charge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net charge over the last 144 valid readings at each reading."""
    return energy.trailing_charge(load(spark, tables_dir, "readings"))


def typical_hour_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading beside the typical net charge of its UTC hour in the same boot."""
    return energy.typical_hour_overlay(load(spark, tables_dir, "readings"))


def reading_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Battery and solar power in mW per reading."""
    return energy.reading_power(load(spark, tables_dir, "readings"))


def bad_clock_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings dated ahead of their poll or older than the ring holds."""
    return quality.bad_clock_readings(load(spark, tables_dir, "readings"))


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in each device's ten-minute history."""
    return quality.reading_gaps(load(spark, tables_dir, "readings"))


def arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late readings reach the store, per device and lag band."""
    return quality.arrival_lag(load(spark, tables_dir, "readings"))


def conflicting_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device timestamps delivered with different values."""
    return quality.conflicting_readings(load(spark, tables_dir, "readings"))


def _soc_inputs(spark: SparkSession, tables_dir: str):
    return (load(spark, tables_dir, "readings"), load(spark, tables_dir, "devices"),
            load(spark, tables_dir, "soc_curves"))


def estimate_soc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State of charge in percent per reading."""
    return battery.estimate_soc(*_soc_inputs(spark, tables_dir))


def capacity_from_soc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discharged, full and available mAh and fill ratio per reading."""
    return battery.capacity_from_soc(*_soc_inputs(spark, tables_dir))


def track_charge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coulomb-counted charge per reading through each boot."""
    return battery.track_charge(*_soc_inputs(spark, tables_dir)).drop("soc_pct")


def soc_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Voltage-based SoC beside the coulomb-counted fill."""
    return battery.soc_timeline(*_soc_inputs(spark, tables_dir))


def sync_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device-clock versus true seconds between consecutive syncs of a boot."""
    return clock.sync_deltas(load(spark, tables_dir, "clock_syncs"))


def fit_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares clock-drift model per boot."""
    return clock.fit_drift(load(spark, tables_dir, "clock_syncs"))


def rolling_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift model refitted after every sync over the last 48 pairs."""
    return clock.rolling_drift(load(spark, tables_dir, "clock_syncs"))


def correct_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings' device times corrected by the latest drift model."""
    return clock.correct_clock(load(spark, tables_dir, "readings"), load(spark, tables_dir, "clock_syncs"))


def flag_stale_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings taken before any valid sync or more than 60 s after the last."""
    return clock.flag_stale_clock(load(spark, tables_dir, "readings"), load(spark, tables_dir, "clock_syncs"))


def _adc_inputs(spark: SparkSession, tables_dir: str):
    return load(spark, tables_dir, "adc_samples"), load(spark, tables_dir, "sensor_calibration")


def burst_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, sum, extremes and truncated mean of each raw burst per channel."""
    return signal.burst_stats(load(spark, tables_dir, "adc_samples")).select(
        "device_id", "boot_id", "burst_id", "channel", "ts", "sample_count", "adc_sum", "adc_min", "adc_max",
        "adc_mean")


def pin_millivolts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibrated pin millivolts per burst and channel."""
    return signal.pin_millivolts(*_adc_inputs(spark, tables_dir))


def channel_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical value in mA or mV per burst and channel."""
    return signal.channel_units(*_adc_inputs(spark, tables_dir))


def rectify_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bursts reflected about the sensor zero point, then calibrated."""
    return signal.rectify_current(*_adc_inputs(spark, tables_dir))


def merge_burst_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute channel summaries merged from burst summaries."""
    return signal.merge_burst_stats(*_adc_inputs(spark, tables_dir))


def interval_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute wide readings from raw bursts."""
    return signal.interval_averages(*_adc_inputs(spark, tables_dir))


def zero_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idle bias of each current sensor per boot."""
    return signal.zero_offset(*_adc_inputs(spark, tables_dir))


def adc_to_hourly_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw samples to hour-of-day net charge bins per device."""
    return signal.adc_to_hourly_bins(*_adc_inputs(spark, tables_dir))


def ingest_history_polls(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """New ten-minute readings from landed history-ring pages (first arrival, unseen timestamps)."""
    return loads.load_history(load(spark, tables_dir, "poll_responses"), load(spark, tables_dir, "readings"),
                              store or _new_store(spark))


def ingest_instant_polls(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """One wide instant reading per live-value poll, with outage rows."""
    return loads.load_instant(load(spark, tables_dir, "poll_responses"), load(spark, tables_dir, "devices"),
                               store or _new_store(spark))


def ingest_memory_polls(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Free device memory per poll."""
    return loads.load_memory(load(spark, tables_dir, "poll_responses"), load(spark, tables_dir, "devices"),
                              store or _new_store(spark))


def ingest_hourly_polls(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Hour-of-day bins folded from cumulative snapshots."""
    return loads.load_hourly(load(spark, tables_dir, "poll_responses"), load(spark, tables_dir, "devices"),
                              store or _new_store(spark))


def ingest_clock_polls(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """One clock-status row per clock page."""
    return loads.load_clock(load(spark, tables_dir, "poll_responses"), load(spark, tables_dir, "devices"),
                             store or _new_store(spark))


def drift_slot_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift-ring slots kept when new or changed."""
    return ingest.drift_slot_versions(load(spark, tables_dir, "poll_responses"))


def parse_adc_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analog-input pages as one row per input and poll."""
    return ingest.parse_adc_page(load(spark, tables_dir, "poll_responses"))


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per page kind and reason across all ingest pipelines."""
    return ingest.quarantine_report(load(spark, tables_dir, "poll_responses"), load(spark, tables_dir, "readings"),
                                    load(spark, tables_dir, "devices"))


def rebuild_readings(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Clean ten-minute history from stored readings plus every landed ring."""
    rebuilt = ingest.rebuild_readings(load(spark, tables_dir, "readings"), load(spark, tables_dir, "poll_responses"))
    dated = rebuilt.withColumn("date", F.to_date(utc_wall(F.col("ts")))).hint("rebalance", "date")
    return loads.store_version(dated, store or _new_store(spark), "readings", partition_cols=["date"]).drop("date")


def memory_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest free memory per device and polls under 2,000 bytes."""
    polls, devices = load(spark, tables_dir, "poll_responses"), load(spark, tables_dir, "devices")
    return health.memory_health(ingest.ingest_memory(polls, devices).rows)


def poll_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed-poll share per device, page kind and UTC day."""
    return health.poll_availability(load(spark, tables_dir, "poll_responses"))


def instant_metrics_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instant readings as long (time, category, value, unit) rows."""
    polls, devices = load(spark, tables_dir, "poll_responses"), load(spark, tables_dir, "devices")
    return health.instant_metrics_long(ingest.ingest_instant(polls, devices).rows)


def device_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One status row per device as of the report time."""
    return health.device_status(*_soc_inputs(spark, tables_dir))


def hourly_profile(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Typical net charge per hour of day per device."""
    polls, devices = load(spark, tables_dir, "poll_responses"), load(spark, tables_dir, "devices")
    report = reports.hourly_profile(ingest.ingest_hourly(polls, devices).rows)
    return loads.store_report(report, store or _new_store(spark), "hourly_profile", feeds.profile_feed)


def month_hour_profile(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Seasonal 12 x 24 grid of battery and solar figures per device."""
    store, devices = store or _new_store(spark), load(spark, tables_dir, "devices")
    bins = loads.load_hourly(load(spark, tables_dir, "poll_responses"), devices, store)
    report = reports.month_hour_profile(bins, load(spark, tables_dir, "readings"), devices)
    return loads.store_report(report, store, "month_hour_profile",
                              lambda grid: export_profile(reports.hourly_profile(bins), grid))


def drift_feed(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Newest 500 drift slots per device, stamped with their page time."""
    polls, devices = load(spark, tables_dir, "poll_responses"), load(spark, tables_dir, "devices")
    report = reports.drift_feed(ingest.drift_slot_versions(polls), ingest.ingest_clock(polls, devices).rows)
    return loads.store_report(report, store or _new_store(spark), "drift_feed", feeds.drift_feed_json)


def snapshot_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned zstd copies of the stored tables under the shared checkpoint folder; rows per copy."""
    label = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return maintenance.snapshot_tables(spark, tables_dir, scratch_path(spark, "snapshots"), label)


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.staged_rows(load(spark, tables_dir, "poll_responses"), load(spark, tables_dir, "readings"),
                               load(spark, tables_dir, "devices"))


def prune_staging(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Rows and rejected lines of each staged table before and after keeping its newest 144,000 rows."""
    store = store or _new_store(spark)
    staged = loads.store_version(_staged(spark, tables_dir), store, "staged")
    return staging.totals(staged, loads.store_version(staging.prune(staged), store, "staged"))


def staging_counts(spark: SparkSession, tables_dir: str, store: str | None = None, keep: int = staging.KEEP) -> DataFrame:
    """Rows of all staged tables before and after each weekly prune; stores the tables as the last prune leaves them."""
    store = store or _new_store(spark)
    staged = loads.store_version(_staged(spark, tables_dir).withColumn("week", staging.week_of(F.col("polled_at"))),
                                 store, "staged")
    marked = staging.with_removal(staged, keep)
    marks = loads.store_version(marked.groupBy("week", "removed_in").count(), store, "removals")
    loads.store_version(marked.where("removed_in is null").select(*staged.columns), store, "staged")
    return loads.store_version(staging.weekly_totals(marks), store, "staging_counts")


def refresh_feeds(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """All seven JSON feeds of the devices that landed pages since the store's last load, one row per feed."""
    return loads.refresh_feeds(load(spark, tables_dir, "poll_responses"), load(spark, tables_dir, "readings"),
                               load(spark, tables_dir, "devices"), store or _new_store(spark))


def capacity_fade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned capacity loss and daily depth of discharge per device, boot and local day."""
    return battery.capacity_fade(*_soc_inputs(spark, tables_dir))


def solar_daily_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solar charge, peak panel voltage and charging hours per device and local day."""
    return reports.solar_daily_yield(load(spark, tables_dir, "readings"), load(spark, tables_dir, "devices"))


def recalibrate_ammeters(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Each battery ammeter's zero error and corrected constant; stores the corrected calibration table."""
    calibration = load(spark, tables_dir, "sensor_calibration")
    days = reports.calibration_days(load(spark, tables_dir, "readings"), load(spark, tables_dir, "devices"))
    store = store or _new_store(spark)
    out = loads.store_version(signal.recalibrate_ammeters(days, calibration), store, "ammeters")
    loads.store_version(signal.with_new_constants(calibration, out), store, "sensor_calibration")
    return out


def compact_responses(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Landed responses gathered in one table by page kind and day, each once; counts per page kind and day."""
    return maintenance.compact_responses(load(spark, tables_dir, "poll_responses"),
                                         os.path.join(store or _new_store(spark), "responses"))


def size_battery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often batteries of other sizes would have run empty or wasted charge at each site."""
    return planning.size_battery(load(spark, tables_dir, "readings"))


def forecast_charge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each battery's charge hour by hour for the coming week."""
    return planning.forecast_charge(*_soc_inputs(spark, tables_dir))


def repair_clock_resets(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """The ten-minute history with readings of wrong clocks put back in time, stored as a new version."""
    repaired = quality.repair_clock_resets(load(spark, tables_dir, "readings"))
    return loads.store_version(repaired, store or _new_store(spark), "readings")


def assign_boots(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Each reading's boot, inferred from clock syncs for those of landed rings; stores the history with its boots."""
    polls = load(spark, tables_dir, "poll_responses")
    rebuilt = ingest.rebuild_readings(load(spark, tables_dir, "readings"), polls)
    booted = history.assign_boots(rebuilt, ingest.history_candidates(polls), load(spark, tables_dir, "clock_syncs"))
    return (loads.store_version(booted, store or _new_store(spark), "readings")
            .select("device_id", "ts", "boot_id", "inferred"))


def backfill_readings(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Readings made from live values for holes in the history; stores the history with them."""
    store = store or _new_store(spark)
    rebuilt = rebuild_readings(spark, tables_dir, store)
    live = ingest.ingest_instant(load(spark, tables_dir, "poll_responses"), load(spark, tables_dir, "devices")).rows
    live = loads.store_version(live, store, "live_values")
    added = loads.store_version(history.backfill_readings(rebuilt, live), store, "backfilled")
    rows = added.drop("polls").withColumn("line_no", F.lit(0))
    loads.store_version(rebuilt.unionByName(rows, allowMissingColumns=True), store, "readings")
    return added.drop("batch_id")


def learn_soc_curves(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Each battery's own voltage curves, ten voltages each; stores them as a table."""
    learned = curves.learn_soc_curves(*_soc_inputs(spark, tables_dir))
    return curves.curve_points(loads.store_version(learned, store or _new_store(spark), "battery_curves"))


def backtest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far past charge forecasts were off, by hours ahead."""
    return planning.backtest_forecast(*_soc_inputs(spark, tables_dir))


def firmware_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reboots, unanswered polls and low memory per firmware version."""
    return fleet.firmware_reliability(*(load(spark, tables_dir, n) for n in ("devices", "readings", "poll_responses")))


def weak_panels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Solar panels whose monthly yield drops against other sites in their time zone."""
    return fleet.weak_panels(load(spark, tables_dir, "readings"), load(spark, tables_dir, "devices"))
