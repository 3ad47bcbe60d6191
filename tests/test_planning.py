"""Battery sizes, forecasts and clock repairs against plain loops over the same readings."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from offgrid.operators import battery, energy, planning, quality
from offgrid.operators.readings import dedup_readings
from offgrid.plans import jobs
from offgrid.sources.tables import SCHEMAS, load
from tests.conftest import data_root

SETS = [s for s in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root(), s))]
EPOCH = dt.datetime(1970, 1, 1)


def div(a: int, b: int) -> int:
    """Division that drops the fraction."""
    return abs(a) // b * (1 if a >= 0 else -1)


@pytest.mark.parametrize("table_set", SETS)
def test_battery_sizes_against_a_loop(spark, table_set):
    tables = os.path.join(data_root(), table_set)
    currents = defaultdict(list)
    for r in dedup_readings(load(spark, tables, "readings")).collect():
        if r.battery_ma is not None:
            currents[r.device_id].append((r.ts, div(r.battery_ma * 600, 3600)))
    want = {}
    for device, rows in currents.items():
        for size in (3_000, *planning.SIZES):
            charge, empty, unmet, wasted = size, 0, 0, 0
            for _, mah in sorted(rows):
                charge += mah
                wasted, unmet = wasted + max(0, charge - size), unmet + max(0, -charge)
                charge = min(size, max(0, charge))
                empty += charge == 0
            want[device, size] = (len(rows), empty, unmet, wasted, charge)
            assert charge == size + sum(m for _, m in rows) + unmet - wasted
    found = planning.size_battery(load(spark, tables, "readings"), (3_000, *planning.SIZES)).collect()
    assert {(r.device_id, r.size_mah): tuple(r)[2:] for r in found} == want


@pytest.mark.parametrize("table_set", SETS)
def test_forecast_against_a_loop(spark, table_set):
    tables = os.path.join(data_root(), table_set)
    as_of = dt.datetime(2026, 10, 1)
    readings, devices, curves = (load(spark, tables, n) for n in ("readings", "devices", "soc_curves"))
    known = readings.where("ts <= timestamp'2026-10-01 00:00:00'")
    now = {}
    for r in battery.capacity_from_soc(known, devices, curves).collect():
        if r.device_id not in now or r.ts > now[r.device_id].ts:
            now[r.device_id] = r
    typical = defaultdict(list)
    for r in energy.hourly_charge(known).collect():
        typical[r.device_id, r.hour_start.hour].append(r.battery_mah)
    want = set()
    for device, last in now.items():
        hour, charge = last.ts.replace(minute=0, second=0, microsecond=0), last.available_mah
        hour += dt.timedelta(hours=hour < last.ts)
        for _ in range(168):
            mah = typical[device, hour.hour]
            mah = div(sum(mah), len(mah)) if mah else 0
            charge = max(0, min(last.full_mah, charge + mah))
            want.add((device, hour, mah, charge, charge == 0))
            hour += dt.timedelta(hours=1)
    assert want and max(r.ts for r in now.values()) <= as_of
    assert {tuple(r) for r in jobs.forecast_charge(spark, tables).collect()} == want


def test_clock_repairs(spark):
    # made-up readings: a clock in 2036, one in 2000, a repair that meets a sound reading, two repairs that meet
    poll = 1_767_866_400
    def at(seconds):
        return EPOCH + dt.timedelta(seconds=seconds)
    rows = [(1, poll - 600, 143), (1, poll, 144), (1, 2_085_000_000, 144), (1, 946_684_800, 142), (2, poll + 1, 10),
            (2, 946_684_801, 10), (2, poll - 25 * 3600, 1), (2, poll - 25 * 3600 - 1, 2)]
    table = spark.createDataFrame([(d, 5, at(t).replace(tzinfo=dt.timezone.utc), None, 12000, 1, 1, poll, line) for d, t, line in rows],
                                  SCHEMAS["readings"])
    out = quality.repair_clock_resets(table)
    got = sorted((r.device_id, r.ts, r.stored_ts, r.repaired) for r in out.collect())
    assert got == sorted([
        (1, at(poll - 600), at(poll - 600), False), (1, at(poll), at(poll), False), (1, at(poll - 1200), at(946_684_800), True),
        (2, at(poll - 134 * 600), at(946_684_801), True), (2, at(poll - 25 * 3600), at(poll - 25 * 3600), False),
        (2, at(poll - 142 * 600), at(poll - 25 * 3600 - 1), True)])
    again = quality.repair_clock_resets(out.select(*SCHEMAS["readings"].names))
    assert again.where("repaired").count() == 0 and again.count() == out.count()
