"""Continuous ingest: every page kind parsed per micro-batch and stored under the batch's epoch.

Each micro-batch overwrites only its own ``epoch=<n>`` folders, so a retried
batch replaces its partial output instead of duplicating it, and the stream's
checkpoint makes a restart continue after the last committed batch. The
curated tables are views over what was stored, using the batch pipelines'
own first-arrival and folding rules, so the result does not depend on how
arrivals were split into micro-batches or in which order they came.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from offgrid.operators import ingest
from offgrid.sources import pages as pg
from offgrid.sources.sinks import read_store
from offgrid.sources.tables import SCHEMAS
from offgrid.streaming.sources import run_available, table_stream


def _kind_path(store: str, kind: str) -> str:
    return os.path.join(store, kind)


def _write_epoch(df: DataFrame, store: str, kind: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(os.path.join(_kind_path(store, kind), f"epoch={epoch}"))


def process_batch(polls: DataFrame, epoch: int, store: str, readings: DataFrame, devices: DataFrame,
                  feeds_path: str | None = None) -> None:
    """Parse one micro-batch of landed responses and store every kind under ``epoch``.

    The landed responses themselves are kept, compacted into one folder per micro-batch, and every parsed line and
    page with its raw text and fault. Which of them are accepted is settled when the tables are read, as a later batch may
    bring an earlier poll. With ``feeds_path`` the feeds of the devices this batch touched are regenerated.
    """
    polls = polls.distinct()
    polls.persist()
    try:
        for kind, rows in _kinds(polls, devices).items():
            _write_epoch(rows, store, kind, epoch)
        if feeds_path:
            refresh_feeds(polls.sparkSession, store, readings, devices, polls.select("device_id"), feeds_path)
    finally:
        polls.unpersist()


def _kinds(polls: DataFrame, devices: DataFrame) -> dict[str, DataFrame]:
    return {"landed": polls, "slots": ingest.drift_slots(polls), **ingest.parse_all(polls, devices)}


def refresh_feeds(spark: SparkSession, store: str, readings: DataFrame, devices: DataFrame,
                  touched: DataFrame, feeds_path: str) -> None:
    """Rewrite the seven feeds of the ``touched`` devices from the store (other devices' feeds stay)."""
    from offgrid.operators.feeds import build_feeds
    kept = stored(spark, store)
    history = ingest.new_readings(kept[pg.ENDPOINT_HISTORY].where("fault is null"), readings)
    tables = {"readings": readings.unionByName(history, allowMissingColumns=True), "devices": devices, "poll_responses": kept["landed"]}
    out = build_feeds(tables, touched)
    (out.repartition("feed_name", "device_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("feed_name", "device_id").text(feeds_path))


def stored(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """Everything stored for each kind, each row once; empty before any batch."""
    empty = _kinds(spark.createDataFrame([], SCHEMAS["poll_responses"]), spark.createDataFrame([], SCHEMAS["devices"]))
    return {kind: read_store(spark, _kind_path(store, kind), rows.schema).distinct() for kind, rows in empty.items()}


def ingest_views(spark: SparkSession, store: str, readings: DataFrame) -> dict[str, DataFrame]:
    """The curated tables over what the stream stored, by the batch pipelines' own rules.

    ``history``: first arrival per (device_id, ts) that ``readings`` lack. ``instant`` and ``memory``: earliest batch per
    (device_id, ts). ``hourly``: generations folded over all snapshots in batch order. ``clock``: one row per page.
    ``slots``: changed drift slots. ``quarantine``: every rejected line and page with its reason.
    """
    parsed = stored(spark, store)
    slots = parsed.pop("slots")
    del parsed["landed"]
    sound = {kind: rows.where("fault is null") for kind, rows in parsed.items()}
    return {
        "history": ingest.new_readings(sound[pg.ENDPOINT_HISTORY], readings),
        "instant": ingest.judge(sound[pg.ENDPOINT_INSTANT]).where("reason is null").select(*ingest.INSTANT_COLUMNS),
        "memory": ingest.judge(sound[pg.ENDPOINT_MEMORY]).where("reason is null").select(*ingest.MEMORY_COLUMNS),
        "hourly": ingest.fold_hourly(sound[pg.ENDPOINT_HOURLY]),
        "clock": sound[pg.ENDPOINT_CLOCK].select(*ingest.CLOCK_COLUMNS),
        "slots": ingest.slot_versions(slots),
        "quarantine": ingest.judge_claims(ingest.claims(parsed), readings),
    }


def continuous_ingest(spark: SparkSession, polls_stream: DataFrame, store: str, readings: DataFrame,
                      devices: DataFrame, checkpoint: str | None = None, feeds_path: str | None = None):
    """Run the ingest over everything available in ``polls_stream`` and return the curated views.

    ``checkpoint`` defaults to ``<store>/_checkpoint``; re-running with the same
    store and checkpoint continues where the last run stopped. With
    ``feeds_path`` each micro-batch also refreshes the feeds of the devices it touched.
    """
    writer = polls_stream.writeStream.foreachBatch(
        lambda df, epoch: process_batch(df, epoch, store, readings, devices, feeds_path))
    run_available(writer, checkpoint or os.path.join(store, "_checkpoint"))
    return ingest_views(spark, store, readings)


def continuous_ingest_tables(spark: SparkSession, tables_dir: str, store: str, max_files: int | None = None,
                             feeds_path: str | None = None):
    """Continuous ingest of the landed ``poll_responses`` of ``tables_dir`` into ``store``."""
    from offgrid.sources.tables import load
    polls = table_stream(spark, tables_dir, "poll_responses", max_files)
    return continuous_ingest(spark, polls, store, load(spark, tables_dir, "readings"),
                             load(spark, tables_dir, "devices"), feeds_path=feeds_path)
