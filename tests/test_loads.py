"""Loads store accepted rows, rejects and feeds once, however often and in whatever pieces they run."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from offgrid.operators import ingest, loads, maintenance
from offgrid.plans import jobs
from offgrid.sources.tables import SCHEMAS, load


def new_folder():
    return tempfile.mkdtemp(prefix="offgrid-store-")


def rows_in(spark, store, name):
    return sorted(map(str, spark.read.parquet(os.path.join(store, name)).drop("load").collect()))


LOADS = {"history": (loads.load_history, "readings", ingest.ingest_history),
         "instant": (loads.load_instant, "devices", ingest.ingest_instant),
         "memory": (loads.load_memory, "devices", ingest.ingest_memory),
         "clock": (loads.load_clock, "devices", ingest.ingest_clock)}


@pytest.mark.parametrize("name", LOADS)
def test_a_second_load_adds_nothing(spark, sf_small, name):
    run, other, parse = LOADS[name]
    polls, other = load(spark, sf_small, "poll_responses"), load(spark, sf_small, other)
    store, want = new_folder(), parse(polls, other)
    added = run(polls, other, store)
    assert sorted(map(str, added.collect())) == sorted(map(str, want.rows.collect()))
    assert rows_in(spark, store, "quarantine") == sorted(map(str, want.rejects.collect()))
    before = rows_in(spark, store, name), rows_in(spark, store, "quarantine")
    assert run(polls, other, store).count() == 0
    assert (rows_in(spark, store, name), rows_in(spark, store, "quarantine")) == before


def test_later_polls_add_new_rows_and_refuse_known_times(spark):
    # made-up memory pages: two polls show the same page time, a third a later one
    devices = spark.createDataFrame([(1, "x", "UTC", None, None, None)], SCHEMAS["devices"])
    page = "<!DOCTYPE HTML><html>{}<br />\r\nfree memory=\r\n{}\r\n</html>"
    polls = [(1, "memory", b, t, free) for b, t, free in
             ((1767225600, "1/1/2026 0:00:00", 3000), (1767225660, "1/1/2026 0:00:00", 2900),
              (1767225720, "1/1/2026 0:02:00", 2800))]
    table = spark.createDataFrame([(d, e, b, True, page.format(t, free)) for d, e, b, t, free in polls],
                                  "device_id long, endpoint string, batch_id long, ok boolean, body string")
    table = table.withColumn("polled_at", F.timestamp_seconds("batch_id")).select(*SCHEMAS["poll_responses"].names)
    store = new_folder()
    first = loads.load_memory(table.where("batch_id = 1767225600"), devices, store).collect()
    second = loads.load_memory(table, devices, store).collect()
    assert [r.free_memory for r in first] == [3000] and [r.free_memory for r in second] == [2800]
    refused = spark.read.parquet(os.path.join(store, "quarantine")).collect()
    assert [(r.batch_id, r.reason) for r in refused] == [(1767225660, "record already exists")]


def test_reports_write_their_feeds(spark, sf_small):
    store = new_folder()
    report = jobs.daily_charge(spark, sf_small, store).collect()
    feeds = spark.read.text(os.path.join(store, "feeds", "daily_charge")).collect()
    assert sum(len(json.loads(f.value)) for f in feeds) == len(report) > 0
    assert len(feeds) == len({r.device_id for r in report})


def test_only_touched_devices_get_new_feeds(spark, sf_small):
    polls, readings, devices = (load(spark, sf_small, n) for n in ("poll_responses", "readings", "devices"))
    last = polls.where("endpoint = 'memory' and ok").orderBy(F.col("batch_id").desc()).first()
    newest = (F.col("endpoint") == "memory") & (F.col("batch_id") == last.batch_id) & (F.col("device_id") == last.device_id)
    store = new_folder()
    first = {(r.device_id, r.feed_name): json.loads(r.feed)
             for r in loads.refresh_feeds(polls.where(~newest), readings, devices, store).collect()}
    assert {d for d, _ in first} == {r.device_id for r in polls.select("device_id").distinct().collect()}
    second = {(r.device_id, r.feed_name): json.loads(r.feed) for r in loads.refresh_feeds(polls, readings, devices, store).collect()}
    assert {d for d, _ in second} == {last.device_id}
    merged, before = second[last.device_id, "memory"], first[last.device_id, "memory"]
    assert len(merged) == 60 and merged[1:] == before[:59] and merged[0]["created_epoch"] > before[0]["created_epoch"]
    assert loads.refresh_feeds(polls, readings, devices, store).count() == 0


def test_rebuilt_history_is_a_version_by_date(spark, sf_small):
    store = new_folder()
    rebuilt = jobs.rebuild_readings(spark, sf_small, store)
    version, = os.listdir(os.path.join(store, "readings"))
    assert any(f.startswith("date=2026-") for f in os.listdir(os.path.join(store, "readings", version)))
    assert rebuilt.count() == rebuilt.select("device_id", "ts").distinct().count()


def test_compacted_responses_stay_free_of_repeats(spark):
    # made-up pages; bodies that differ in case or white space only are different
    rows = [(1, "memory", 10, True, "a\r\n"), (1, "memory", 10, True, "a\r\n"), (1, "memory", 11, True, "A\r\n"),
            (1, "ntp", 12, False, None), (1, "ntp", 12, False, None), (2, "ntp", 90000, True, "é ")]
    polls = spark.createDataFrame(rows, "device_id long, endpoint string, batch_id long, ok boolean, body string")
    polls = polls.withColumn("polled_at", F.timestamp_seconds("batch_id")).select(*SCHEMAS["poll_responses"].names)
    path = os.path.join(new_folder(), "responses")
    maintenance.compact_responses(polls.where("device_id = 1 and batch_id < 12"), path).collect()
    for _ in range(2):
        out = maintenance.compact_responses(polls, path).collect()
        assert sorted((r.endpoint, str(r.day), r.landed, r.stored, r.body_chars) for r in out) == [
            ("memory", "1970-01-01", 3, 2, 6), ("ntp", "1970-01-01", 2, 1, 0), ("ntp", "1970-01-02", 1, 1, 2)]
    assert spark.read.parquet(path).count() == 4
