"""Streaming jobs over the stored tables: each takes (spark, tables_dir), runs its stream over all
available input into a fresh folder under the shared checkpoint folder, and returns the final result.

Running a stream job again with the same ``store`` continues from its checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offgrid.operators import day_charge, ingest, signal
from offgrid.operators.energy import INTERVAL_S
from offgrid.session import scratch_path
from offgrid.sources.tables import load
from offgrid.streaming import ingest_stream, replays, windows
from offgrid.streaming.day_store import day_of, keep_days
from offgrid.streaming.sources import table_stream


def new_store(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a stream job under ``spark.checkpoint.dir``."""
    return scratch_path(spark, f"{name}/{uuid.uuid4().hex}")


def continuous_ingest(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Stored history after streaming every landed response through all ingest pipelines."""
    store = store or new_store(spark, "continuous_ingest")
    return ingest_stream.continuous_ingest_tables(spark, tables_dir, store)["history"]


def dedup_stream(spark: SparkSession, tables_dir: str, store: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """First arrival of each ring row; replays are dropped by what the last 25 hours of polls brought."""
    store = store or new_store(spark, "dedup_stream")
    polls = table_stream(spark, tables_dir, "poll_responses", max_files)
    return replays.first_arrivals(polls, store, lambda batch: ingest.history_candidates(batch).drop("boot_id"))


def quarantine_stream(spark: SparkSession, tables_dir: str, store: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Every line and page that the loads refuse, with its reason; later arrivals may withdraw or add one."""
    store = store or new_store(spark, "quarantine_stream")
    readings, devices = load(spark, tables_dir, "readings"), load(spark, tables_dir, "devices")
    readings = readings.withColumn("day", day_of(F.col("ts")))

    def rejects(claims: DataFrame) -> DataFrame:
        known = readings.join(claims.select("device_id", "day").distinct(), ["device_id", "day"], "left_semi")
        return ingest.judge_claims(claims.distinct(), known, "day")
    # what has no time goes by the day of its poll
    day = F.coalesce(day_of(F.col("ts")), day_of(F.timestamp_seconds("batch_id")))
    polls = table_stream(spark, tables_dir, "poll_responses", max_files)
    found = keep_days(polls, store, "claims", day, rejects, lambda batch: ingest.claims(ingest.parse_all(batch, devices)))
    return found.select("device_id", "endpoint", "batch_id", "line_no", "reason", "raw")


def interval_stream(spark: SparkSession, tables_dir: str, store: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """Ten-minute calibrated readings from streamed raw samples."""
    store = store or new_store(spark, "interval_stream")
    calibration = load(spark, tables_dir, "sensor_calibration")

    def intervals(samples: DataFrame) -> DataFrame:
        return signal.interval_averages(samples, calibration).withColumn("day", day_of(F.col("ts"), INTERVAL_S))
    samples = table_stream(spark, tables_dir, "adc_samples", max_files)
    return keep_days(samples, store, "samples", day_of(F.col("ts")), intervals).drop("day")


def hourly_stream(spark: SparkSession, tables_dir: str, store: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Hourly net charge of the ten-minute readings from streamed raw samples."""
    store = store or new_store(spark, "hourly_stream")
    return windows.hourly_of_intervals(interval_stream(spark, tables_dir, store, max_files))


def trailing_stream(spark: SparkSession, tables_dir: str, store: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """Net charge over sliding 24-hour windows every ten minutes from streamed readings."""
    store = store or new_store(spark, "trailing_stream")

    def panes(readings: DataFrame) -> DataFrame:
        return windows.charge_panes(readings).withColumn("day", day_of(F.col("first_ts")))
    readings = table_stream(spark, tables_dir, "readings", max_files)
    return windows.trailing_windows(keep_days(readings, store, "readings", day_of(F.col("ts")), panes))


def charge_stream(spark: SparkSession, tables_dir: str, store: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Latest per-boot charge state after streaming all readings."""
    store = store or new_store(spark, "charge_stream")
    readings = table_stream(spark, tables_dir, "readings", max_files)
    days = keep_days(readings, store, "readings", day_of(F.col("ts"), INTERVAL_S), day_charge.charge_days)
    return day_charge.boot_charge(days, load(spark, tables_dir, "devices"), load(spark, tables_dir, "soc_curves"))
