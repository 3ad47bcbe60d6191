"""Boots and fills of the history, learned curves, past forecasts and fleet comparisons against plain loops."""

import datetime as dt
import os
import statistics
from collections import defaultdict

import pytest

from offgrid.operators import battery, energy, fleet, ingest
from offgrid.operators.readings import dedup_readings
from offgrid.plans import jobs
from offgrid.sources.tables import SCHEMAS, load
from tests.conftest import data_root
from tests.test_planning import div

SETS = [s for s in ("sf0.001", "odd") if os.path.isdir(os.path.join(data_root(), s))]
EPOCH = dt.datetime(1970, 1, 1)
SLOT, DAY, HOUR = dt.timedelta(minutes=10), dt.timedelta(days=1), dt.timedelta(hours=1)


def seconds(ts: dt.datetime) -> float:
    return (ts - EPOCH).total_seconds()


@pytest.fixture(params=SETS)
def tables(request):
    return os.path.join(data_root(), request.param)


def test_firmware_against_a_loop(spark, tables):
    devices = {r.device_id: r.firmware.strip().lower().removeprefix("v") for r in load(spark, tables, "devices").collect()}
    days, boots, polls, failed, running = (defaultdict(set) for _ in range(5))
    for r in load(spark, tables, "readings").collect():
        version = devices.get(r.device_id)
        days[version].add((r.device_id, r.batch_id // 86_400))
        boots[version].add((r.device_id, r.boot_id))
        running[version].add(r.device_id)
    for r in load(spark, tables, "poll_responses").collect():
        version, poll = devices.get(r.device_id), (r.device_id, r.endpoint, r.batch_id)
        polls[version].add(poll)
        if not r.ok:
            failed[version].add(poll)
    memory = defaultdict(list)
    for r in jobs.memory_health(spark, tables).collect():
        memory[devices.get(r.device_id)].append(r)
    got = {r.version: r for r in jobs.firmware_reliability(spark, tables).collect()}
    assert set(got) == set(devices.values()) and sum(r.loggers for r in got.values()) == len(devices)
    for version, r in got.items():
        reboots = len(boots[version]) - len(running[version])
        assert (r.device_days, r.reboots, r.polls, r.failed) == (len(days[version]), reboots, len(polls[version]), len(failed[version]))
        assert r.reboots_per_day == (reboots / r.device_days if r.device_days else None)
        assert r.failed_share == (r.failed / r.polls if r.polls else None)
        assert r.min_free == min((m.min_free for m in memory[version]), default=None)
        assert r.low_polls == sum(m.low_polls for m in memory[version])


@pytest.mark.parametrize("sites", [1, 2, 5, 6])
def test_weak_panels_against_the_median_of_the_others(spark, sites):
    # made-up panels with one reading on each of twenty days a month; the last one fails in March
    zone, currents, rows = "Etc/UTC", {}, []
    for site in range(sites):
        for month in (1, 2, 3):
            currents[site, month] = 100 * (site + 1) * month + 7 * site * site
        currents[site, 3] //= 4 if site == sites - 1 else 1
        for month in (1, 2, 3):
            rows += [(site, 1, dt.datetime(2026, month, day, 12, tzinfo=dt.timezone.utc), 0, 12000, currents[site, month], 1, 1, 1)
                     for day in range(1, 21)]
    devices = spark.createDataFrame([(s, "made up", zone, None, None, "1") for s in range(sites)], SCHEMAS["devices"])
    got = fleet.weak_panels(spark.createDataFrame(rows, SCHEMAS["readings"]), devices).collect()
    assert len(got) == 2 * sites
    for r in got:
        growth = {s: currents[s, r.month.month] / currents[s, r.month.month - 1] for s in range(sites)}
        others = [g for s, g in growth.items() if s != r.device_id]
        assert r.growth == pytest.approx(growth[r.device_id]) and r.peers == sites - 1
        if others:
            assert r.expected == pytest.approx(statistics.median(others))
            assert r.relative == pytest.approx(r.growth / r.expected) and r.weak == (r.relative < 0.8)
        else:
            assert r.expected is None and r.relative is None and not r.weak
    assert sites < 5 or [(r.device_id, r.month.month) for r in got if r.weak] == [(sites - 1, 3)]


def test_boots_against_a_loop(spark, tables):
    polls = load(spark, tables, "poll_responses")
    rings, syncs, found = defaultdict(list), defaultdict(list), {}
    for r in ingest.history_candidates(polls).collect():
        rings[r.device_id, r.batch_id].append(r.ts)
    for r in load(spark, tables, "clock_syncs").collect():
        if r.ntp_epoch:
            syncs[r.device_id].append((r.ntp_epoch, r.boot_id))
    for (device, poll), times in rings.items():
        inside = [s for s in syncs[device] if seconds(min(times)) - 600 <= s[0] <= poll]
        for ts in times if inside else ():
            found[device, ts] = max(found.get((device, ts), (0, 0)), max(inside))
    want = {}
    for r in ingest.rebuild_readings(load(spark, tables, "readings"), polls).collect():
        boot = found.get((r.device_id, r.ts), (None, None))[1]
        want[r.device_id, r.ts] = (r.boot_id, False) if r.boot_id is not None else (boot, boot is not None)
    got = jobs.assign_boots(spark, tables).collect()
    assert {(r.device_id, r.ts): (r.boot_id, r.inferred) for r in got} == want and len(got) == len(want)


def falling(means: list[float], weights: list[float]) -> list[float]:
    """Neighbours that rise are pooled until nothing rises."""
    pools = []
    for mean, weight in zip(means, weights):
        pools.append([mean, weight, 1])
        while len(pools) > 1 and pools[-2][0] < pools[-1][0]:
            (m2, w2, n2), (m1, w1, n1) = pools.pop(), pools.pop()
            pools.append([(m1 * w1 + m2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return [mean for mean, _, n in pools for _ in range(n)]


def test_learned_curves_against_a_loop(spark, tables):
    inputs = [load(spark, tables, n) for n in ("readings", "devices", "soc_curves")]
    general = {(c.mode, c.rate): c.mv for c in inputs[2].collect()}
    estimates = {(r.device_id, r.ts): r for r in battery.estimate_soc(*inputs).collect()}
    volts = {(r.device_id, r.ts): r.system_mv for r in dedup_readings(inputs[0]).collect()}
    caps = {d.device_id: d.capacity_mah or 300_000 for d in inputs[1].collect()}
    seen, full = defaultdict(list), set()
    for r in sorted(battery.track_charge(*inputs).collect(), key=lambda r: (r.device_id, r.ts)):
        if r.discharged_mah == 0:
            full.add((r.device_id, r.boot_id))
        e, cap = estimates[r.device_id, r.ts], caps.get(r.device_id, 300_000)
        pct = (20 * (cap + r.discharged_mah) + cap) // (2 * cap) * 10
        if (r.device_id, r.boot_id) in full and e.mode != "rest" and pct >= 10:
            rate = min((abs(rate - abs(e.rate)), rate) for mode, rate in general if mode == e.mode)[1]
            seen[r.device_id, e.mode, rate, pct].append(volts[r.device_id, r.ts])
    got = {tuple(r)[:4]: (r.readings, r.mv) for r in jobs.learn_soc_curves(spark, tables).collect()}
    assert len(got) == 10 * len(general) * len(caps) and any(n for n, _ in got.values())
    for device in caps:
        for (mode, rate), mv in general.items():
            found = [seen[device, mode, rate, pct] for pct in range(100, 0, -10)]
            weights = [len(v) + 144 for v in found]
            want = falling([(sum(v) + 144 * m) / w for v, m, w in zip(found, mv, weights)], weights)
            curve = [got[device, mode, rate, pct] for pct in range(100, 0, -10)]
            assert [n for n, _ in curve] == [len(v) for v in found]
            assert [m for _, m in curve] == pytest.approx(want)


def test_past_forecasts_against_a_loop(spark, tables):
    inputs = [load(spark, tables, n) for n in ("readings", "devices", "soc_curves")]
    charge, currents = defaultdict(list), defaultdict(list)
    for r in battery.capacity_from_soc(*inputs).collect():
        charge[r.device_id].append((r.ts, r.full_mah, r.available_mah))
    for r in energy.current_readings(inputs[0]).collect():
        currents[r.device_id].append((r.ts, r.boot_id, r.battery_ma))
    errors = defaultdict(list)
    for device, rows in charge.items():
        rows.sort()
        actual = {}
        for ts, _, mah in rows:
            before = ts - dt.timedelta(microseconds=1)
            actual[before.replace(minute=0, second=0, microsecond=0)] = mah
        for date in {ts.date() for ts, _, _ in rows}:
            midnight = dt.datetime.combine(date, dt.time()) + DAY
            hours, typical = defaultdict(list), defaultdict(list)
            for ts, boot, ma in currents[device]:
                if ts <= midnight:
                    hours[boot, (ts - SLOT).replace(minute=0, second=0, microsecond=0)].append(ma)
            for (_, hour), ma in hours.items():
                typical[hour.hour].append(div(sum(ma), len(ma)))
            ts, full, mah = max(r for r in rows if r[0] <= midnight)
            hour = ts.replace(minute=0, second=0, microsecond=0)
            hour += HOUR * (hour < ts)
            for ahead in range(1, 49):
                usual = typical[hour.hour]
                mah = max(0, min(full, mah + (div(sum(usual), len(usual)) if usual else 0)))
                if hour in actual:
                    errors[device, ahead].append(mah - actual[hour])
                hour += HOUR
    got = {(r.device_id, r.ahead): tuple(r)[2:] for r in jobs.backtest_forecast(spark, tables).where("ahead <= 48").collect()}
    assert set(got) == set(errors)
    for key, found in errors.items():
        assert got[key] == pytest.approx((len(found), sum(found) / len(found), sum(map(abs, found)) / len(found)))
