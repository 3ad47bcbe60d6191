"""Loads that store: accepted rows are appended, refused ones quarantined, and the charts' feeds written.

A store is a folder with one table per page kind, a quarantine and the feeds. Each load adds folders of
its own (``load=<label>``) and changes none that exist. A load parses only the pages that no earlier load has read and
rewrites only the feeds of the devices they come from. The list of pages read is written last, so a load that was stopped
half-way is simply run again; rows that it had stored already are not stored twice.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offgrid.operators import feeds, ingest, reports
from offgrid.operators.readings import MEASURES, dedup_readings
from offgrid.sources import pages as pg
from offgrid.sources.sinks import discard, export_profile, read_store, write_feeds, write_version


def new_label() -> str:
    """A label for one load or table version; labels sort by time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f-") + uuid.uuid4().hex[:8]


def add_to_store(df: DataFrame, store: str, name: str, label: str) -> DataFrame:
    """Write ``df`` as the table's part ``label`` and return what was written."""
    path = os.path.join(store, name, f"load={label}")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_feed(feed: DataFrame, store: str, name: str, label: str) -> None:
    write_feeds(feed, os.path.join(store, "feeds", name, f"load={label}"))


def _new_pages(polls: DataFrame, endpoint: str, store: str) -> DataFrame:
    """The landed pages of one kind that no finished load has read."""
    page = ["device_id", "batch_id"]
    read = read_store(polls.sparkSession, os.path.join(store, "pages_read", endpoint), polls.select(*page).schema)
    return polls.where(F.col("endpoint") == endpoint).join(read, page, "left_anti").select(*polls.columns)


def _finish(pages: DataFrame, endpoint: str, store: str, label: str) -> None:
    add_to_store(pages.select("device_id", "batch_id").distinct(), store, os.path.join("pages_read", endpoint), label)


def add_load(pages: DataFrame, parse, columns: list[str], store: str, name: str, endpoint: str, label: str,
             known: DataFrame | None = None, compete: bool = True) -> DataFrame:
    """Parse new pages once, append the accepted rows, quarantine the rejects, and return the rows appended.

    A row is refused as a repeat if its time is in the table, in ``known`` or in an earlier row of this load; with
    ``compete`` off only faulty rows are refused.
    """
    spark = pages.sparkSession
    place = ["device_id", "batch_id", "line_no"]
    parsed = add_to_store(parse(pages), store, os.path.join("parsed", name), label)
    kept_schema = parsed.select(*columns).schema
    kept = read_store(spark, os.path.join(store, name), kept_schema)
    span = parsed.agg(F.min("batch_id"), F.max("batch_id"), F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    polled = F.col("batch_id").between(*map(F.lit, span[:2]))
    # left by a load that stopped before it had finished
    own = [c for c in place if c in columns]
    parsed = parsed.join(kept.where(polled).select(*own), own, "left_anti").select(*parsed.columns)
    if compete:
        times = kept.select("device_id", "ts")
        times = times if known is None else times.unionByName(known.select("device_id", "ts"))
        first, last = (F.timestamp_micros(F.lit(t)) for t in span[2:])
        judged = ingest.judge(parsed, times.where(F.col("ts").between(first, last)))
    else:
        judged = parsed.withColumn("reason", F.col("fault"))
    judged = judged.persist()
    rejects = ingest.rejects_of(judged, endpoint)
    refused = read_store(spark, os.path.join(store, "quarantine"), rejects.schema).where(polled & (F.col("endpoint") == endpoint))
    rejects = rejects.join(refused.select(*place), place, "left_anti").select(*rejects.columns)
    add_to_store(rejects, store, "quarantine", f"{label}-{endpoint}")
    added = add_to_store(judged.where("reason is null").select(*columns), store, name, label)
    judged.unpersist()
    _finish(pages, endpoint, store, label)
    discard(spark, os.path.join(store, "parsed", name, f"load={label}"))
    return added


def newest_rows(added: DataFrame, store: str, name: str, order: list[str], n: int, label: str,
                base: DataFrame | None = None) -> DataFrame:
    """The newest ``n`` rows of each device in ``added``, merged from those kept before and the new ones.

    They are kept for the next load. ``base`` gives the older rows of devices for which none are kept yet.
    """
    spark, columns = added.sparkSession, added.columns
    kept = read_store(spark, os.path.join(store, "newest", name), T.StructType([*added.schema, T.StructField("load", T.StringType())]))
    touched = added.select("device_id").distinct()
    before = kept.join(kept.groupBy("device_id").agg(F.max("load").alias("load")), ["device_id", "load"])
    before = before.join(touched, "device_id", "left_semi").select(*columns)
    if base is not None:
        unseen = touched.join(kept.select("device_id"), "device_id", "left_anti")
        before = before.unionByName(base.join(unseen, "device_id", "left_semi").select(*columns))
    merged = reports.latest(before.unionByName(added), [F.col(c).desc() for c in order], n).select(*columns)
    return add_to_store(merged, store, os.path.join("newest", name), label)


def load_history(polls: DataFrame, readings: DataFrame, store: str, label: str | None = None) -> DataFrame:
    """Store the ring lines whose time is new, and the newest 144 readings of the devices they came from as a feed."""
    label = label or new_label()
    columns = ["device_id", "ts", *MEASURES, "batch_id", "line_no"]
    added = add_load(_new_pages(polls, pg.ENDPOINT_HISTORY, store), ingest.parse_history, columns, store, "history",
                     pg.ENDPOINT_HISTORY, label, known=readings)
    newest = newest_rows(added, store, "history", ["ts"], feeds.FEED_SIZES["interval"], label,
                         base=dedup_readings(readings))
    add_feed(feeds.interval_feed(newest), store, "interval", label)
    return added


def load_instant(polls: DataFrame, devices: DataFrame, store: str, label: str | None = None) -> DataFrame:
    """Store instant readings, and the newest 1,440 of the devices polled as a feed."""
    label = label or new_label()
    added = add_load(_new_pages(polls, pg.ENDPOINT_INSTANT, store), lambda pages: ingest.parse_instant(pages, devices),
                     ingest.INSTANT_COLUMNS, store, "instant", pg.ENDPOINT_INSTANT, label)
    add_feed(feeds.instant_feed(newest_rows(added, store, "instant", ["ts"], feeds.FEED_SIZES["instant"], label)),
             store, "instant", label)
    return added


def load_memory(polls: DataFrame, devices: DataFrame, store: str, label: str | None = None) -> DataFrame:
    """Store free-memory rows, and the newest 60 of the devices polled as a feed."""
    label = label or new_label()
    added = add_load(_new_pages(polls, pg.ENDPOINT_MEMORY, store), lambda pages: ingest.parse_memory(pages, devices),
                     ingest.MEMORY_COLUMNS, store, "memory", pg.ENDPOINT_MEMORY, label)
    add_feed(feeds.memory_feed(newest_rows(added, store, "memory", ["ts"], feeds.FEED_SIZES["memory"], label), devices),
             store, "memory", label)
    return added


def load_clock(polls: DataFrame, devices: DataFrame, store: str, label: str | None = None) -> DataFrame:
    """Store clock-status rows and changed drift slots, and the newest 500 slots of the devices polled as a feed."""
    spark, label = polls.sparkSession, label or new_label()
    slots = ingest.drift_slots(_new_pages(polls, pg.ENDPOINT_CLOCK, store))
    path, key = os.path.join(store, "drift_slots"), ["device_id", "sample", "batch_id"]
    kept = read_store(spark, path, slots.schema)
    changed = ingest.slot_versions(slots.unionByName(kept).distinct()).join(kept.select(*key), key, "left_anti")
    changed = add_to_store(changed.select(*slots.columns), store, "drift_slots", label)
    added = add_load(_new_pages(polls, pg.ENDPOINT_CLOCK, store), lambda pages: ingest.parse_clock(pages, devices),
                     ingest.CLOCK_COLUMNS, store, "clock", pg.ENDPOINT_CLOCK, label, compete=False)
    newest = newest_rows(changed, store, "drift_slots", ["batch_id", "sample"], feeds.FEED_SIZES["drift"], label)
    status = read_store(spark, os.path.join(store, "clock"), added.schema)
    add_feed(feeds.drift_feed_json(reports.drift_feed(newest, status)), store, "drift", label)
    return added


def load_hourly(polls: DataFrame, devices: DataFrame, store: str, label: str | None = None) -> DataFrame:
    """Store the hour-of-day bins as a new table version, as later polls change earlier bins."""
    label, load = label or new_label(), ingest.ingest_hourly(polls, devices)
    pages = _new_pages(polls, pg.ENDPOINT_HOURLY, store)
    refused = read_store(polls.sparkSession, os.path.join(store, "quarantine"), load.rejects.schema)
    add_to_store(load.rejects.join(refused, ["device_id", "endpoint", "batch_id", "line_no"], "left_anti")
                 .select(*load.rejects.columns), store, "quarantine", f"{label}-{pg.ENDPOINT_HOURLY}")
    bins = store_version(load.rows, store, "hourly", label)
    _finish(pages, pg.ENDPOINT_HOURLY, store, label)
    return bins


def refresh_feeds(polls: DataFrame, readings: DataFrame, devices: DataFrame, store: str) -> DataFrame:
    """Load what has landed since the store's last load and write all feeds of the devices it came from.

    Returns the feeds written: device_id, feed_name and feed (one JSON array). Other devices' feeds stay as they are.
    """
    spark, label = polls.sparkSession, new_label()
    load_history(polls, readings, store, label)
    load_instant(polls, devices, store, label)
    load_memory(polls, devices, store, label)
    load_clock(polls, devices, store, label)
    bins = load_hourly(polls, devices, store, label)
    touched = None
    for endpoint in (pg.ENDPOINT_HISTORY, pg.ENDPOINT_INSTANT, pg.ENDPOINT_MEMORY, pg.ENDPOINT_CLOCK, pg.ENDPOINT_HOURLY):
        read = read_store(spark, os.path.join(store, "pages_read", endpoint, f"load={label}"), polls.select("device_id").schema)
        touched = read if touched is None else touched.unionByName(read)
    touched = touched.distinct()
    columns = ["device_id", "ts", *MEASURES, "batch_id", "line_no"]
    history = readings.unionByName(read_store(spark, os.path.join(store, "history"), readings.select(*columns).schema),
                                   allowMissingColumns=True).join(touched, "device_id", "left_semi")
    bins = bins.join(touched, "device_id", "left_semi")
    places = devices.join(touched, "device_id", "left_semi")
    grid = reports.month_hour_profile(bins, history, places)
    add_feed(feeds.daily_feed(reports.daily_charge(history, places)), store, "daily", label)
    add_feed(feeds.calibration_feed(reports.calibration_days(history, places)), store, "calibration", label)
    add_feed(export_profile(reports.hourly_profile(bins), grid), store, "profile", label)
    out = spark.createDataFrame([], "device_id long, feed_name string, feed string")
    for name in ("memory", "instant", "interval", "daily", "profile", "drift", "calibration"):
        written = spark.read.option("wholetext", "true").text(os.path.join(store, "feeds", name, f"load={label}"))
        # the folders of the devices, if there are any, make this column
        if "device_id" in written.columns:
            out = out.unionByName(written.select("device_id", F.lit(name).alias("feed_name"), F.rtrim("value").alias("feed")))
    return out


def store_version(df: DataFrame, store: str, name: str, label: str | None = None,
                  partition_cols: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new version of a table and return it as stored."""
    path = write_version(df, os.path.join(store, name), label or new_label(), partition_cols)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def store_report(report: DataFrame, store: str, name: str, feed_of) -> DataFrame:
    """Write a report as a new version and, from what was written, its feed ``feed_of(report)``."""
    label = new_label()
    out = store_version(report, store, name, label)
    add_feed(feed_of(out), store, name, label)
    return out
