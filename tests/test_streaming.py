"""Streams equal their batch counterparts across micro-batches and after a restart from the checkpoint."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from offgrid.operators import battery, energy, ingest
from offgrid.operators.readings import dedup_readings
from offgrid.plans import stream_jobs
from offgrid.sources.tables import SCHEMAS, load
from offgrid.streaming import ingest_stream, replays, windows
from offgrid.sources.sinks import read_store
from tests.compare import spark_rows
from tests.conftest import data_root

SMALL = "sf0.001"


def test_continuous_ingest_over_batches_and_restart(spark):
    src = os.path.join(data_root(), SMALL)
    work = tempfile.mkdtemp(prefix="offgrid-stream-")
    landing = os.path.join(work, "landing")
    for name in ("readings", "devices"):
        load(spark, src, name).write.parquet(os.path.join(landing, f"{name}.parquet"))
    polls = load(spark, src, "poll_responses")
    target = os.path.join(landing, "poll_responses.parquet")
    cut = polls.approxQuantile("batch_id", [0.5], 0.0)[0]
    polls.where(F.col("batch_id") > cut).coalesce(1).write.parquet(target)      # later polls land first
    store = os.path.join(work, "store")
    ingest_stream.continuous_ingest_tables(spark, landing, store, max_files=1)
    polls.where(F.col("batch_id") <= cut).repartition(2).write.mode("append").parquet(target)
    views = ingest_stream.continuous_ingest_tables(spark, landing, store, max_files=1)  # resumes
    pr, r, d = load(spark, src, "poll_responses"), load(spark, src, "readings"), load(spark, src, "devices")
    batch = {"history": ingest.ingest_history(pr, r).rows, "instant": ingest.ingest_instant(pr, d).rows,
             "memory": ingest.ingest_memory(pr, d).rows, "hourly": ingest.ingest_hourly(pr, d).rows,
             "clock": ingest.ingest_clock(pr, d).rows, "slots": ingest.drift_slot_versions(pr),
             "quarantine": ingest.all_rejects(pr, r, d)}
    for kind, expected in batch.items():
        got = views[kind].select(*expected.columns)
        assert spark_rows(got, expected.columns) == spark_rows(expected, expected.columns), kind


def test_feeds_refresh_after_each_load(spark):
    src = os.path.join(data_root(), SMALL)
    work = tempfile.mkdtemp(prefix="offgrid-feeds-")
    feeds_path = os.path.join(work, "feeds")
    ingest_stream.continuous_ingest_tables(spark, src, os.path.join(work, "store"), feeds_path=feeds_path)
    written = spark.read.text(feeds_path)
    names = {r.feed_name for r in written.select("feed_name").distinct().collect()}
    # calibration days need near-complete local days, which the smallest table set may lack
    assert {"memory", "instant", "interval", "daily", "profile", "drift"} <= names <= {
        "memory", "instant", "interval", "daily", "profile", "drift", "calibration"}
    touched = {r.device_id for r in load(spark, src, "poll_responses").select("device_id").distinct().collect()}
    assert {r.device_id for r in written.select("device_id").distinct().collect()} <= touched
    interval = written.where(F.col("feed_name") == "interval")
    assert interval.count() == len({r.device_id for r in interval.select("device_id").collect()})


def test_continuous_ingest_of_an_empty_landing(spark):
    src = os.path.join(data_root(), SMALL)
    work = tempfile.mkdtemp(prefix="offgrid-empty-")
    landing = os.path.join(work, "landing")
    for name in ("readings", "devices"):
        load(spark, src, name).write.parquet(os.path.join(landing, f"{name}.parquet"))
    load(spark, src, "poll_responses").limit(0).write.parquet(os.path.join(landing, "poll_responses.parquet"))
    views = ingest_stream.continuous_ingest_tables(spark, landing, os.path.join(work, "store"))
    assert all(v.count() == 0 for v in views.values())


def _land_in_parts(rows, target: str, cuts: list) -> list:
    """Functions that land the latest rows first, then the earlier ones, each as files of their own."""
    return [lambda part=part: rows.where(part).coalesce(1).write.mode("append").parquet(target) for part in cuts]


def plain_trailing(readings):
    """24-hour windows with a copy of every reading in each window that holds it."""
    w = (energy.current_readings(readings).groupBy("device_id", F.window("ts", "24 hours", "10 minutes").alias("w"))
         .agg(F.count("*").alias("readings"), F.expr("unix_seconds(max(ts)) - unix_seconds(min(ts))").alias("span_s"),
              F.sum("battery_ma").alias("s")))
    return w.selectExpr("device_id", "w.end window_end", "readings", "span_s", "span_s * s div (readings * 3600) trailing_mah")


def plain_charge(readings, devices, soc_curves):
    """The newest rows of the two batch reports."""
    def newest(rows, *columns):
        return (rows.groupBy("device_id", "boot_id").agg(F.max_by(F.struct(*columns), "ts").alias("s"))
                .select("device_id", "boot_id", "s.*"))
    net = newest(energy.net_charge_since_boot(readings).withColumn("last_ts", F.col("ts")), "last_ts", "net_mah")
    track = newest(battery.track_charge(readings, devices, soc_curves), "discharged_mah", "lost_mah", "available_mah")
    return net.join(track, ["device_id", "boot_id"], "left")


def test_a_late_reading_touches_its_day_only(spark):
    src = os.path.join(data_root(), SMALL)
    work = tempfile.mkdtemp(prefix="offgrid-touched-")
    store, target = os.path.join(work, "store"), os.path.join(work, "readings.parquet")
    rows = load(spark, src, "readings")
    late = rows.orderBy("ts", "device_id").limit(1)
    rows.join(late, rows.columns, "left_anti").write.parquet(target)
    stream_jobs.trailing_stream(spark, work, store).count()
    late.write.mode("append").parquet(target)
    got = stream_jobs.trailing_stream(spark, work, store)
    results = spark.read.parquet(os.path.join(store, "readings_results"))
    last = results.where(F.col("epoch") == results.agg(F.max("epoch")).first()[0])
    assert last.select("device_id", "day").distinct().count() == 1
    expected = plain_trailing(rows)
    assert spark_rows(got, expected.columns) == spark_rows(expected, expected.columns)


def test_replay_state_stays_small(spark):
    # made-up ring lines: two loggers, polled every ten minutes for five days; one has its clock set to 2036 for a while
    work = tempfile.mkdtemp(prefix="offgrid-replays-")
    store, target = os.path.join(work, "store"), os.path.join(work, "lines.parquet")
    schema = "device_id long, ts timestamp, battery_ma int, system_mv int, solar_ma int, solar_mv int, batch_id long, line_no int"

    def ring(poll):
        return [(d, dt.datetime.fromtimestamp(t, dt.timezone.utc), 1, 1, 1, 1, poll, 6 - back) for d in (1, 2) for back in range(6)
                for t in [2_085_000_000 + poll if d == 1 and 200_000 < poll - back * 600 < 210_000 else poll - back * 600]]
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
    for day in range(5):
        polls = range(day * 86_400, (day + 1) * 86_400, 600)
        spark.createDataFrame([r for p in polls for r in ring(p)], schema).coalesce(1).write.mode("append").parquet(target)
        got = replays.first_arrivals(reader.parquet(target), store)
    whole = spark.read.parquet(target)
    assert spark_rows(got, got.columns) == spark_rows(dedup_readings(whole), got.columns)
    epochs = sorted(os.listdir(os.path.join(store, "state")))
    state = spark.read.parquet(os.path.join(store, "state", "epoch=4"))
    # 25 hours of polls and the rest of the ring, for each logger
    assert state.groupBy("device_id").count().agg(F.max("count")).first()[0] <= 150 + 6
    assert "epoch=4" in epochs and spark.read.parquet(os.path.join(store, "rows")).count() == got.count()


def test_unreadable_store_is_an_error(spark):
    path = tempfile.mkdtemp(prefix="offgrid-broken-")
    with open(os.path.join(path, "part-0.parquet"), "w") as f:
        f.write("not a Parquet file")
    schema = spark.range(1).schema
    with pytest.raises(Exception):
        read_store(spark, path, schema).count()
    assert read_store(spark, os.path.join(path, "absent"), schema).count() == 0


def test_quarantine_follows_the_order_of_polls(spark):
    # made-up ring pages: the earlier poll lands last, so the line accepted before becomes the repeat
    work = tempfile.mkdtemp(prefix="offgrid-quarantine-")
    for name in ("readings", "devices"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(os.path.join(work, f"{name}.parquet"))

    def land(batch, *lines):
        body = "<!DOCTYPE HTML><html>0<br />\r\nheader\r\n" + "".join(f"{line}\r\n" for line in lines) + "</html>"
        polls = spark.createDataFrame([(1, "powerhistory", batch, dt.datetime(2026, 1, 1), True, body)], SCHEMAS["poll_responses"])
        polls.write.mode("append").parquet(os.path.join(work, "poll_responses.parquet"))
        found = stream_jobs.quarantine_stream(spark, work, os.path.join(work, "store"))
        return sorted((r.batch_id, r.line_no, r.reason, r.raw) for r in found.collect())
    line, repeat = "1767866400,5,1,1,1,<br />", "record already exists"
    assert land(200, line, "cut, off ") == [(200, 2, "bad line", "cut, off ")]
    assert land(300, line)[1:] == [(300, 1, repeat, line)]
    assert land(100, "0,0,0,0,0,<br />", line) == [(200, 1, repeat, line), (200, 2, "bad line", "cut, off "), (300, 1, repeat, line)]


def test_quarantine_stream_equals_batch(spark):
    src = os.path.join(data_root(), SMALL)
    got = stream_jobs.quarantine_stream(spark, src)
    want = ingest.all_rejects(*(load(spark, src, n) for n in ("poll_responses", "readings", "devices"))).select(*got.columns)
    assert spark_rows(got, got.columns) == spark_rows(want, got.columns)


def test_a_micro_batch_of_rings_is_parsed_once(spark):
    # the accumulator counts how often Spark works the lines out
    worked_out = spark.sparkContext.accumulator(0)
    schema = "device_id long, ts timestamp, battery_ma int, system_mv int, solar_ma int, solar_mv int, batch_id long, line_no int"
    target, store = (tempfile.mkdtemp(prefix="offgrid-once-") for _ in range(2))
    rows = spark.range(40).selectExpr("id % 4 device_id", "timestamp_seconds(id div 8 * 600) ts", "1 battery_ma", "2 system_mv",
                                      "3 solar_ma", "4 solar_mv", "id batch_id", "1 line_no")
    spark.createDataFrame(rows.collect(), schema).write.mode("append").parquet(target)

    def parse(batch):
        def counted(parts):
            for part in parts:
                worked_out.add(part.num_rows)
                yield part
        return batch.mapInArrow(counted, schema)
    got = replays.first_arrivals(spark.readStream.schema(schema).parquet(target), store, parse)
    assert spark_rows(got, got.columns) == spark_rows(dedup_readings(rows), got.columns)
    assert worked_out.value == 40
