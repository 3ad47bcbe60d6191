"""Properties over the small table set: order independence, idempotence, shapes, loop equivalence."""

import datetime as dt
import os
import zoneinfo

from pyspark.sql import functions as F

from offgrid.operators import battery, ingest, readings as rd, reports
from offgrid.plans import jobs
from offgrid.sources.tables import load
from tests.conftest import data_root


def tables(spark, name, table_set="sf0.001"):
    return load(spark, os.path.join(data_root(), table_set), name)


def test_dedup_does_not_depend_on_partitioning(spark):
    r = tables(spark, "readings", "odd")
    a = set(rd.dedup_readings(r).collect())
    b = set(rd.dedup_readings(r.repartition(7, F.rand(3))).collect())
    assert a == b and len(a) == r.select("device_id", "ts").distinct().count()


def test_rebuild_is_idempotent(spark):
    r, pr = tables(spark, "readings", "odd"), tables(spark, "poll_responses", "odd")
    once = ingest.rebuild_readings(r, pr)
    twice = ingest.rebuild_readings(once.select(*r.columns), pr)
    assert set(once.collect()) == set(twice.collect())


def test_history_replay_adds_nothing(spark):
    r, pr = tables(spark, "readings", "odd"), tables(spark, "poll_responses", "odd")
    new = ingest.ingest_history(pr, r).rows
    stored = r.unionByName(new.withColumn("boot_id", F.lit(None).cast("long")).select(*r.columns))
    assert new.count() > 0
    assert ingest.ingest_history(pr, stored).rows.count() == 0


def test_month_hour_grid_has_288_cells_per_device(spark):
    df = jobs.month_hour_profile(spark, os.path.join(data_root(), "sf0.001"))
    devices = tables(spark, "devices").count()
    counts = {r["count"] for r in df.groupBy("device_id").count().collect()}
    assert df.count() == 288 * devices and counts == {288}


def test_track_charge_equals_plain_loop(spark):
    r, d, c = tables(spark, "readings"), tables(spark, "devices"), tables(spark, "soc_curves")
    out = battery.track_charge(r, d, c).collect()
    soc = {(x.device_id, x.ts): x.soc_pct for x in battery.estimate_soc(r, d, c).collect()}
    caps = {x.device_id: x.capacity_mah or 300000 for x in d.collect()}
    rows = sorted(rd.dedup_readings(r).where("system_mv IS NOT NULL AND battery_ma IS NOT NULL").collect(),
                  key=lambda x: (x.device_id, x.boot_id, x.ts))
    expect, prev = {}, None
    for x in rows:
        cap = caps.get(x.device_id, 300000)
        if prev is None or (prev.device_id, prev.boot_id) != (x.device_id, x.boot_id):
            s = soc[(x.device_id, x.ts)]
            dis, lost = int(s * cap / 100) - cap, 0
        else:
            ms = int((x.ts - prev.ts).total_seconds() * 1000)
            if x.system_mv > 13000 and x.battery_ma < 1000:
                lost, dis = max(lost, -dis), 0
            else:
                step = abs(x.battery_ma * ms) // 3600000 * (1 if x.battery_ma * ms >= 0 else -1)
                dis = min(0, dis + step)
        expect[(x.device_id, x.ts)] = (dis, lost)
        prev = x
    got = {(x.device_id, x.ts): (x.discharged_mah, x.lost_mah) for x in out}
    assert got == expect


def test_latest_keeps_at_most_n(spark):
    out = reports.latest_readings(tables(spark, "readings"), n=5)
    per = [x["count"] for x in out.groupBy("device_id").count().collect()]
    assert per and max(per) <= 5


def test_capacity_fade_matches_counter_rows(spark):
    r, d, c = tables(spark, "readings"), tables(spark, "devices"), tables(spark, "soc_curves")
    zones = {x.device_id: zoneinfo.ZoneInfo(x.tz) for x in d.collect()}
    per_day = {}
    for x in battery.track_charge(r, d, c).collect():
        utc = x.ts.replace(tzinfo=dt.timezone.utc) if x.ts.tzinfo is None else x.ts
        day = utc.astimezone(zones[x.device_id]).date()
        per_day.setdefault((x.device_id, x.boot_id, day), []).append(x)
    got = {(x.device_id, x.boot_id, x.local_date): x for x in battery.capacity_fade(r, d, c).collect()}
    assert set(got) == set(per_day)
    for key, rows in per_day.items():
        last = max(rows, key=lambda y: y.ts)
        g = got[key]
        assert (g.readings, g.lost_mah, g.full_mah) == (len(rows), last.lost_mah, last.full_mah)
        assert g.min_available_mah == min(y.available_mah for y in rows)
        assert g.full_readings == sum(1 for y in rows if y.discharged_mah == 0)
