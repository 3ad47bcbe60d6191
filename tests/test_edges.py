"""Edge cases on small rows built here: boundaries, constant inputs, empty tables, shared timestamps."""

import datetime as dt

import pytest

from offgrid.operators import battery, energy, readings as rd, reports
from offgrid.sources.tables import SCHEMAS

UTC = dt.timezone.utc


def readings_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["readings"])


def devices_df(spark, rows):
    return spark.createDataFrame([(d, "s", tz, cap, dt.datetime(2025, 1, 1, tzinfo=UTC), "1") for d, tz, cap in rows],
                                 SCHEMAS["devices"])


def day_rows(device, day, n, start_mv=12000, end_mv=12000, step_min=10):
    base = dt.datetime.combine(day, dt.time(0, 5), tzinfo=UTC)
    rows = []
    for i in range(n):
        mv = start_mv if i == 0 else end_mv if i == n - 1 else 12500
        rows.append((device, 1, base + dt.timedelta(minutes=step_min * i), 100, mv, 0, 0, 1, i))
    return rows


def test_calibration_day_row_and_voltage_bounds(spark):
    days = {139: dt.date(2026, 1, 1), 140: dt.date(2026, 1, 2), 144: dt.date(2026, 1, 3), 145: dt.date(2026, 1, 4)}
    rows = []
    for n, day in days.items():
        rows += day_rows(1, day, n, step_min=9)
    rows += day_rows(1, dt.date(2026, 1, 5), 142, start_mv=12999, end_mv=12999, step_min=10)
    rows += day_rows(1, dt.date(2026, 1, 6), 142, start_mv=13000, end_mv=12000, step_min=10)
    out = reports.calibration_days(readings_df(spark, rows), devices_df(spark, [(1, "UTC", None)]))
    kept = sorted(r.local_date for r in out.collect())
    assert kept == [dt.date(2026, 1, 2), dt.date(2026, 1, 3), dt.date(2026, 1, 5)]


def test_night_sum_covers_local_hours_23_and_0_to_4(spark):
    day = dt.date(2026, 1, 10)
    rows = [(1, 1, dt.datetime.combine(day, dt.time(h, 30), tzinfo=UTC), 10 ** h % 997, 12000, 0, 0, 1, h)
            for h in (0, 4, 5, 22, 23)]
    out = reports.calibration_days(readings_df(spark, rows), devices_df(spark, [(1, "UTC", None)]), min_rows=1)
    row = out.collect()[0]
    assert row.night_battery_ma == sum(10 ** h % 997 for h in (0, 4, 23))


def test_two_devices_with_the_same_timestamps_stay_apart(spark):
    t = dt.datetime(2026, 1, 1, 0, 10, tzinfo=UTC)
    rows = [(1, 1, t, 100, 12000, 0, 0, 5, 1), (2, 9, t, -100, 12100, 0, 0, 5, 1),
            (1, 1, t, 999, 12000, 0, 0, 6, 1)]
    got = sorted((r.device_id, r.battery_ma) for r in rd.dedup_readings(readings_df(spark, rows)).collect())
    assert got == [(1, 100), (2, -100)]
    hours = sorted((r.device_id, r.battery_mah) for r in energy.hourly_charge(readings_df(spark, rows)).collect())
    assert hours == [(1, 100), (2, -100)]


@pytest.mark.parametrize("ma, expect_mode", [(-66, "discharge"), (-60, "rest"), (59, "rest"), (60, "charge")])
def test_rest_band_edges(spark, ma, expect_mode):
    r = readings_df(spark, [(1, 1, dt.datetime(2026, 1, 1, tzinfo=UTC), ma, 12000, 0, 0, 1, 1)])
    d = devices_df(spark, [(1, "UTC", 6000)])
    curves = spark.createDataFrame([
        ("discharge", 10, [12700, 12580, 12460, 12330, 12200, 12060, 11920, 11760, 11600, 11420]),
        ("charge", 25, [14350, 13900, 13500, 13250, 13080, 12950, 12850, 12760, 12680, 12600])],
        SCHEMAS["soc_curves"])
    row = battery.estimate_soc(r, d, curves).collect()[0]
    assert row.mode == expect_mode
    at_floor = readings_df(spark, [(1, 1, dt.datetime(2026, 1, 1, tzinfo=UTC), 0, 11200, 0, 0, 1, 1)])
    assert battery.estimate_soc(at_floor, d, curves).collect()[0].mode == "discharge"
