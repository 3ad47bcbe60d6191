"""Sinks and maintenance jobs: feed round trips, nested profile shape, versions, snapshots, prune."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from offgrid.operators import feeds, ingest, maintenance, reports
from offgrid.sources import sinks
from offgrid.sources.tables import load
from tests.conftest import data_root


def small(spark, name):
    return load(spark, os.path.join(data_root(), "sf0.001"), name)


def test_daily_feed_round_trip(spark):
    daily = reports.daily_charge(small(spark, "readings"), small(spark, "devices"))
    path = os.path.join(tempfile.mkdtemp(prefix="offgrid-feed-"), "daily")
    sinks.write_feeds(feeds.daily_feed(daily), path)
    back = sinks.read_feed(spark, path, "date string, battery_mah bigint, solar_mah bigint")
    got = sorted((r.device_id, r.date, r.battery_mah, r.solar_mah) for r in back.collect())
    want = sorted((r.device_id, str(r.local_date), r.battery_mah, r.solar_mah) for r in daily.collect())
    assert got == want
    for row in spark.read.text(path).collect():
        dates = [e["date"] for e in json.loads(row.value)]
        assert dates == sorted(dates, reverse=True)


def test_feed_keeps_nulls_and_sentinel(spark):
    df = spark.createDataFrame([(1, 2, None), (1, 1, 5)], "device_id long, k int, v int")
    row = sinks.feed_rows(df, [F.col("k")], ["k", "v"], sentinel=True).collect()[0]
    assert json.loads(row.feed) == [{"k": 1, "v": 5}, {"k": 2, "v": None}, None]


def test_profile_feed_has_overall_then_twelve_months(spark):
    pr, r, d = small(spark, "poll_responses"), small(spark, "readings"), small(spark, "devices")
    bins = ingest.ingest_hourly(pr, d).rows
    out = sinks.export_profile(reports.hourly_profile(bins), reports.month_hour_profile(bins, r, d)).collect()
    assert len(out) == d.count()
    for row in out:
        arr = json.loads(row.feed)
        months = [m for m in arr[1:]]
        assert len(months) == 12 and all(len(m) == 24 for m in months)
        assert [m[0]["for_month"] for m in months] == list(range(1, 13))
        assert all(isinstance(c["hour_utc"], str) for c in arr[0])


def test_versions_are_never_overwritten_and_snapshots_copy_rows(spark):
    base = tempfile.mkdtemp(prefix="offgrid-snap-")
    tables_dir = os.path.join(data_root(), "sf0.001")
    counts = {r.table_name: r.rows for r in maintenance.snapshot_tables(spark, tables_dir, base, "a").collect()}
    for name in maintenance.SNAPSHOT_TABLES:
        src = load(spark, tables_dir, name)
        copy = spark.read.parquet(os.path.join(base, name, "version=a"))
        assert counts[name] == src.count()
        assert src.exceptAll(copy).count() == 0 and copy.exceptAll(src).count() == 0
    with pytest.raises(Exception):
        sinks.write_version(small(spark, "devices"), os.path.join(base, "devices"), "a")
    maintenance.snapshot_tables(spark, tables_dir, base, "b", names=("devices",))
    assert spark.read.parquet(os.path.join(base, "devices", "version=a")).count() == counts["devices"]


def test_append_adds_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="offgrid-append-"), "t")
    df = spark.createDataFrame([(1, "2026-01-01"), (2, "2026-01-02")], "v int, date string")
    sinks.append_table(df, path, ["date"])
    sinks.append_table(df, path, ["date"])
    assert spark.read.parquet(path).count() == 4
