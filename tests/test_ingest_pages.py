"""Page parsers on small pages, including cut-off, failed and replayed polls.

Every page body in this file is made up for the tests; the garbage, cut-off and
impossible-date lines are deliberately corrupted on purpose.
"""

import datetime as dt

from pyspark.sql import functions as F

from offgrid.operators import ingest
from offgrid.sources.tables import SCHEMAS

UTC = dt.timezone.utc
DEV = 7
HEAD = "<!DOCTYPE HTML><html>{}<br />\r\n"


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def at(*a):
    """A UTC time as Spark returns it to Python in a UTC session (naive)."""
    return dt.datetime(*a)


def polls(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["poll_responses"])


def devices(spark, tz="America/Los_Angeles"):
    return spark.createDataFrame([(DEV, "site", tz, None, ts(2025, 1, 1), "1")], SCHEMAS["devices"])


def empty_readings(spark):
    return spark.createDataFrame([], SCHEMAS["readings"])


def history_page(lines, time_text="Thu 1/8/2026 10:00:00 PST(-8)", end="</html>\r\n"):
    body = HEAD.format(time_text) + "Timestamp,BatteryAmp,SystemVoltage,SolarStatus,SolarSupply,<br />\r\n"
    return body + "".join(line + "\r\n" for line in lines) + end


def test_history_first_arrival_rejects_and_replay(spark):
    e = 1767866400  # 2026-01-08 10:00 UTC
    page1 = history_page(["0,0,0,0,0,<br />", f"{e},-500,12100,0,0,<br />", f"{e + 600},-400,12000,0,0,<br />"])
    # made up for the test: a replayed ring with a changed value, a garbage line and a line cut off mid-number
    page2 = history_page([f"{e},-999,11111,0,0,<br />", f"{e + 600},-400,12000,0,0,<br />",
                          "garbage,<br />", f"{e + 1200},-300,11900,10"], end="")  # cut off mid-line
    rows = [(DEV, "powerhistory", 100, ts(2026, 1, 8, 10), True, page1),
            (DEV, "powerhistory", 100, ts(2026, 1, 8, 10), True, page1),  # landed twice
            (DEV, "powerhistory", 200, ts(2026, 1, 8, 10, 10), True, page2),
            (DEV, "powerhistory", 300, ts(2026, 1, 8, 10, 20), False, None)]
    pr = polls(spark, rows)
    result = ingest.ingest_history(pr, empty_readings(spark))
    got = sorted((r.ts, r.battery_ma, r.batch_id, r.line_no) for r in result.rows.collect())
    assert got == [(at(2026, 1, 8, 10), -500, 100, 2), (at(2026, 1, 8, 10, 10), -400, 100, 3)]
    reasons = sorted((r.batch_id, r.line_no, r.reason) for r in result.rejects.collect())
    assert reasons == [(200, 1, "record already exists"), (200, 2, "record already exists"),
                       (200, 3, "bad line"), (200, 4, "bad line")]
    stored = result.rows.withColumn("boot_id", F.lit(1).cast("long")).select(*SCHEMAS["readings"].fieldNames())
    assert ingest.ingest_history(pr, stored).rows.count() == 0


def test_impossible_epochs_are_rejected_without_stopping_the_load(spark):
    # made up for the test: an epoch of 17 digits beside a good line
    page = history_page(["99999999999999999,-1,1,1,1,<br />", "1767866400,-500,12100,0,0,<br />"])
    result = ingest.ingest_history(polls(spark, [(DEV, "powerhistory", 100, ts(2026, 1, 8, 10), True, page)]),
                                   empty_readings(spark))
    assert [r.battery_ma for r in result.rows.collect()] == [-500]
    assert [(r.line_no, r.reason) for r in result.rejects.collect()] == [(1, "bad line")]


def instant_page(values, time_text="Thu 1/8/2026 2:00:00 PST(-8)"):
    lines = "".join(f"{time_text},{k},{v},u,<br />\r\n" for k, v in values)
    return HEAD.format(time_text) + "Timestamp,Category,Value,Units,tag,<br/>\r\n" + lines + "</html>\r\n"


FULL = [("SystemVoltage", 11895), ("BatteryRate", -800), ("BatteryNetCharge", -9549), ("SolarStatus", 11788),
        ("SolarSupply", 100), ("EstFullCapacity", 300000), ("EstAvailCapacity", 124515)]


def test_instant_outage_bad_time_bad_line_and_duplicates(spark):
    rows = [(DEV, "powermeter", 10, ts(2026, 1, 8, 10, 0, 3), True, instant_page(FULL)),
            (DEV, "powermeter", 11, ts(2026, 1, 8, 10, 0, 4), True, instant_page(FULL)),  # same page time
            (DEV, "powermeter", 12, ts(2026, 1, 8, 10, 1), True, instant_page(FULL, "0")),
            (DEV, "powermeter", 13, ts(2026, 1, 8, 10, 2), True, instant_page(FULL[:6], "Thu 1/8/2026 2:02:00 PST(-8)")),
            (DEV, "powermeter", 14, ts(2026, 1, 8, 10, 3), False, None)]
    result = ingest.ingest_instant(polls(spark, rows), devices(spark))
    got = sorted((r.ts, r.batch_id, r.is_outage, r.net_mah, r.est_available_mah) for r in result.rows.collect())
    assert got == [(at(2026, 1, 8, 10), 10, False, -9549, 124515), (at(2026, 1, 8, 10, 3), 14, True, None, None)]
    reasons = sorted((r.batch_id, r.reason) for r in result.rejects.collect())
    assert reasons == [(11, "record already exists"), (12, "bad time"), (13, "bad line")]


def test_memory_fallback_time_and_bad_line(spark):
    good = HEAD.format("Thu 1/8/2026 2:00:00 PST(-8)") + "<br>free memory=\r\n9870\r\n<br>raw=\r\n3224\r\n</html>\r\n"
    no_time = HEAD.format("0") + "<br>free memory=\r\n1500\r\n</html>\r\n"
    cut = HEAD.format("Thu 1/8/2026 2:05:00 PST(-8)") + "<br>free memory=\r\n98"  # made up: cut off
    rows = [(DEV, "memory", 1, ts(2026, 1, 8, 10, 0, 2), True, good),
            (DEV, "memory", 2, ts(2026, 1, 8, 10, 1, 2), True, no_time),
            (DEV, "memory", 3, ts(2026, 1, 8, 10, 5, 2), True, cut)]
    result = ingest.ingest_memory(polls(spark, rows), devices(spark))
    got = sorted((r.ts, r.free_memory) for r in result.rows.collect())
    assert got == [(at(2026, 1, 8, 10), 9870), (at(2026, 1, 8, 10, 1, 2), 1500)]
    assert [(r.batch_id, r.reason) for r in result.rejects.collect()] == [(3, "bad line")]


def clock_page(model="-3+(rtc elapsed)*(32000/31519)", first="1577187139", slots=("0,121,120,", "1,0,5,")):
    lines = [f"First NTP sync epoch = {first},<br />",
             "Local time of last outgoing NTP sync request=Tue 12/24/2019 5:48:55 PST(-8)<br />",
             "Unix Epoch calculated from incoming response from NTP=1577195335,<br />",
             "Last outgoing NTP sync response sent to IP=0.0.0.0<br />",
             "Last outgoing NTP sync response sent epoch value=0<br />",
             "Number of NTP requests served=0,<br />",
             f"Adjustments to RTC (actual elapsed)={model},<br />",
             "Current drift adjustment to outgoing NTP response=2,<br />",
             "#,rtc returned seconds elapsed, actual seconds elapsed from NTP,<br />"]
    lines += [s + "<br />" for s in slots]
    return HEAD.format("Tue 12/24/2019 5:50:00 PST(-8)") + "".join(x + "\r\n" for x in lines) + "</html>\r\n"


def test_clock_status_and_drift_slots(spark):
    rows = [(DEV, "ntp", 1, ts(2019, 12, 24, 13, 50), True, clock_page()),
            (DEV, "ntp", 2, ts(2019, 12, 24, 13, 51), True, clock_page()),
            (DEV, "ntp", 3, ts(2019, 12, 24, 13, 52), True, clock_page(slots=("0,121,121,",))),
            (DEV, "ntp", 4, ts(2019, 12, 24, 13, 53), True, clock_page(model="cut"))]
    result = ingest.ingest_clock(polls(spark, rows), devices(spark))
    status = {r.batch_id: r for r in result.rows.collect()}
    assert sorted(status) == [1, 2, 3]
    s = status[1]
    assert (s.drift_b, s.drift_m_numerator, s.drift_m_denominator, s.current_est_drift) == (-3, 32000, 31519, 2)
    assert s.first_sync_epoch == 1577187139 and s.last_served_ts is None and s.served_count == 0
    assert s.last_client_ip == "0.0.0.0"
    assert s.last_sync_ts == at(2019, 12, 24, 13, 48, 55) and s.ts == at(2019, 12, 24, 13, 50)
    assert [(r.batch_id, r.reason) for r in result.rejects.collect()] == [(4, "bad line")]
    kept = sorted((r.batch_id, r.sample, r.actual_elapsed_ntp_sec)
                  for r in ingest.drift_slot_versions(polls(spark, rows)).collect())
    assert kept == [(1, 0, 120), (3, 0, 121), (4, 0, 120)]


def test_adc_page_first_occurrence(spark):
    body = HEAD.format("0") + ("analog input 1 is 2080<br />\r\nanalog input 2 is 11<br />\r\n"
                               "analog input 1 is 5<br />\r\nanalog input 3 is 99")
    rows = [(DEV, "adc", 1, ts(2026, 1, 1), True, body)]
    got = sorted((r.input_no, r.adc) for r in ingest.parse_adc_page(polls(spark, rows)).collect())
    assert got == [(1, 2080), (2, 11)]


def test_landed_page_files_round_trip(spark):
    import os
    import tempfile

    from offgrid.sources import pages
    rows = [(DEV, "memory", 1, ts(2026, 1, 8, 10), True, "<!DOCTYPE HTML><html>0<br />\r\n<br>free memory=\r\n9\r\n"),
            (DEV, "memory", 2, ts(2026, 1, 8, 10, 1), False, None),
            (DEV + 1, "powermeter", 3, ts(2026, 1, 8, 10, 2), True, "<!DOCTYPE HTML><html>x<br />\r\n</html>\r\n")]
    src = polls(spark, rows).withColumn("polled_at", F.timestamp_seconds("batch_id"))
    path = os.path.join(tempfile.mkdtemp(prefix="offgrid-landing-"), "pages")
    for device_id, endpoint, batch_id, _, ok, body in rows:
        folder = os.path.join(path, f"device_id={device_id}", f"endpoint={endpoint}", f"batch_id={batch_id}")
        os.makedirs(folder)
        with open(os.path.join(folder, "page.html" if ok else "page.failed"), "w", newline="") as f:
            f.write(body if ok else "connection timed out")
    back = pages.read_landed_pages(spark, path)
    cols = ["device_id", "endpoint", "batch_id", "polled_at", "ok", "body"]
    assert sorted(tuple(r) for r in back.select(*cols).collect()) == sorted(
        tuple(r) for r in src.select(*cols).collect())


def test_landed_files_ingest_like_the_table(spark):
    import os
    import tempfile

    from offgrid.sources import pages
    from offgrid.sources.tables import load
    from tests.conftest import data_root

    tables_dir = os.path.join(data_root(), "sf0.001")
    table = load(spark, tables_dir, "poll_responses").where(F.col("endpoint") == "powerhistory")
    path = os.path.join(tempfile.mkdtemp(prefix="offgrid-landed-"), "pages")
    for r in table.distinct().collect():
        folder = os.path.join(path, f"device_id={r.device_id}", f"endpoint={r.endpoint}", f"batch_id={r.batch_id}")
        os.makedirs(folder, exist_ok=True)
        if r.ok and r.body:
            with open(os.path.join(folder, "page.html"), "w", newline="") as f:
                f.write(r.body)
        elif not r.ok:
            with open(os.path.join(folder, "page.failed"), "w") as f:
                f.write("no answer")
    readings = load(spark, tables_dir, "readings")
    from_files = ingest.ingest_history(pages.read_landed_pages(spark, path), readings).rows
    from_table = ingest.ingest_history(table, readings).rows
    assert from_table.count() > 0
    assert sorted(from_files.collect()) == sorted(from_table.collect())
