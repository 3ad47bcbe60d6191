"""Larger tables are dealt over more tasks, so that what one task holds in memory does not grow."""

import datetime as dt
import glob
import os
import tempfile

import pytest

from offgrid.operators import curves, ingest, readings
from offgrid.plans import jobs
from offgrid.sources.sinks import write_feeds
from offgrid.sources.tables import SCHEMAS, load
from tests.test_plans import plan_text

ROWS = 600
NOON = dt.datetime(2026, 1, 1, 12)
OTHERS = {
    "devices": [(1, "hut", "UTC", 300_000, NOON, "1.0")],
    "sensor_calibration": [(1, "battery_current", 0, 1, 1, 0, "mA")],
    "soc_curves": [("charge", 10, [13000] * 10)],
}


def tables(spark, name: str, rows: list[tuple]) -> str:
    folder = tempfile.mkdtemp(prefix="offgrid-tasks-")
    for table, content in {**OTHERS, name: rows}.items():
        spark.createDataFrame(content, SCHEMAS[table]).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def assert_dealt(spark, monkeypatch, job: str, folder: str) -> None:
    monkeypatch.setattr(readings, "ROWS_PER_TASK", 10, raising=False)
    assert f", {1 + ROWS // 10}), REPARTITION_BY_NUM" in plan_text(spark, getattr(jobs, job)(spark, folder))


@pytest.mark.parametrize("job", [
    "zero_offset",
    "rectify_current",
    "pin_millivolts",
    "burst_stats",
    "channel_units",
    "merge_burst_stats",
    "adc_to_hourly_bins",
    "interval_averages",
])
def test_samples_are_dealt_by_their_number(spark, monkeypatch, job):
    rows = [(1, 1, k // 300, "battery_current", k % 300, NOON + dt.timedelta(seconds=k), 2000) for k in range(ROWS)]
    assert_dealt(spark, monkeypatch, job, tables(spark, "adc_samples", rows))


@pytest.mark.parametrize("job", [
    "capacity_fade",
    "typical_hour_overlay",
    "net_charge_since_boot",
    "device_status",
    "soc_timeline",
    "track_charge",
])
def test_readings_are_dealt_by_their_number(spark, monkeypatch, job):
    rows = [(1, 1, NOON + dt.timedelta(minutes=10 * k), 500, 12500, 0, 0, k, 1) for k in range(ROWS)]
    assert_dealt(spark, monkeypatch, job, tables(spark, "readings", rows))


def test_learning_curves_deals_readings_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(readings, "ROWS_PER_TASK", 10, raising=False)
    rows = [(1, 1, NOON + dt.timedelta(minutes=10 * k), 500, 12500, 0, 0, k, 1) for k in range(ROWS)]
    folder = tables(spark, "readings", rows)
    learned = curves.learn_soc_curves(*(load(spark, folder, n) for n in ("readings", "devices", "soc_curves")))
    assert f", {1 + ROWS // 10}), REPARTITION_BY_NUM" in plan_text(spark, learned)


def test_feeds_are_written_by_several_tasks(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="offgrid-feeds-"), "feed")
    write_feeds(spark.createDataFrame([(k, f"[{k}]") for k in range(40)], "device_id long, feed string"), path)
    files = glob.glob(os.path.join(path, "device_id=*", "part-*"))
    assert len(files) == 40
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 1


def test_each_ring_line_is_matched_once(spark, sf_small):
    text = plan_text(spark, ingest.parse_history(load(spark, sf_small, "poll_responses")))
    assert text.count("RLIKE") == 1 and "regexp_extract" not in text
