"""Hand-worked and captured values for the formulas, on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from offgrid.functions import idiv, round_ratio, with_local_text_time
from offgrid.operators import battery, energy, ingest, reports
from offgrid.sources.tables import SCHEMAS

UTC = dt.timezone.utc
DEV = 1


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def readings_df(spark, rows):
    """rows: (device_id, boot_id, ts, battery_ma, system_mv, solar_ma, solar_mv, batch_id, line_no)."""
    return spark.createDataFrame(rows, SCHEMAS["readings"])


def devices_df(spark, rows):
    full = [(d, "site", tz, cap, ts(2025, 1, 1), "1.0") for d, tz, cap in rows]
    return spark.createDataFrame(full, SCHEMAS["devices"])


def curves_df(spark):
    # falling curves for 100% .. 10%; one flat step and one rising step like real packs
    rows = [
        ("discharge", 10, [12700, 12580, 12460, 12330, 12200, 12060, 11920, 11760, 11600, 11420]),
        ("discharge", 50, [12560, 12440, 12320, 12200, 12200, 11940, 11800, 11640, 11480, 11300]),
        ("discharge", 100, [12420, 12300, 12180, 12060, 11930, 11800, 11650, 11490, 11320, 11130]),
        ("charge", 25, [14350, 13900, 13500, 13250, 13080, 12950, 12850, 12760, 12680, 12600]),
        ("charge", 50, [14550, 14120, 13700, 13420, 13230, 13090, 12980, 13010, 12820, 12730]),
    ]
    return spark.createDataFrame(rows, SCHEMAS["soc_curves"])


def test_integer_division_and_rounding(spark):
    df = spark.createDataFrame([(-7, 2), (7, 2), (-5, 2), (5, 2), (1, 0)], "a long, b long")
    got = df.select(idiv(F.col("a"), F.col("b")).alias("q"), round_ratio(F.col("a"), F.col("b")).alias("r")).collect()
    assert [(r.q, r.r) for r in got] == [(-3, -4), (3, 4), (-2, -3), (2, 3), (None, None)]


def test_daily_charge_rounds_half_away_from_zero(spark):
    # captured daily means -850.7042 and 361.2676 mA give -20417 and 8670 mAh; a mean of
    # -0.5/24 mA (exactly -.5 after scaling) rounds to -1
    base = ts(2026, 1, 10, 12)
    rows = [(DEV, 1, base + dt.timedelta(minutes=10 * i), -1, 12000, 1, 12000, 100 + i, 1) for i in range(24)]
    rows[0] = (DEV, 1, base, 11, 12000, 1, 12000, 100, 1)
    # sum = 11 - 23 = -12 over 24 readings: 24 * mean = -12 exactly; use 48 rows for -0.5
    r = readings_df(spark, rows)
    d = devices_df(spark, [(DEV, "UTC", None)])
    out = reports.daily_charge(r, d, as_of=ts(2026, 2, 1)).collect()
    assert [(o.battery_mah, o.solar_mah) for o in out] == [(-12, 24)]
    vals = spark.createDataFrame([(-8507042, 10000), (3612676, 10000), (-1, 48)], "s long, n long")
    got = vals.select(round_ratio(24 * F.col("s"), F.col("n")).alias("x")).collect()
    assert [g.x for g in got] == [-20417, 8670, -1]


def test_as_of_day_is_excluded_in_local_time(spark):
    r = readings_df(spark, [
        (DEV, 1, ts(2026, 10, 1, 3), 100, 12000, 0, 0, 1, 1),   # 2026-09-30 local in Los Angeles
        (DEV, 1, ts(2026, 9, 29, 20), 100, 12000, 0, 0, 1, 2),  # 2026-09-29 local
    ])
    d = devices_df(spark, [(DEV, "America/Los_Angeles", None)])
    out = reports.daily_charge(r, d).collect()
    assert [o.local_date for o in out] == [dt.date(2026, 9, 29)]


def test_localize_known_epoch(spark):
    r = readings_df(spark, [(DEV, 1, dt.datetime.fromtimestamp(1576366908, UTC), 0, 0, 0, 0, 1, 1)])
    d = devices_df(spark, [(DEV, "America/Los_Angeles", None)])
    row = reports.localize(r, d).collect()[0]
    assert row.local_ts == dt.datetime(2019, 12, 14, 15, 41, 48)
    assert (row.weekday, row.utc_offset_min, row.local_hour) == ("Sat", -480, 15)


def test_page_time_ambiguous_and_invalid(spark):
    rows = [
        ("Sun 11/1/2026 1:30:00 PST(-8)", ts(2026, 11, 1, 9, 31)),   # second 1:30 (PST) is nearer
        ("Sun 11/1/2026 1:30:00 PDT(-7)", ts(2026, 11, 1, 8, 29)),   # first 1:30 (PDT) is nearer
        ("Thu 3/5/2026 7:02:09 MST(-7)", ts(2026, 3, 5, 15)),
        ("0", ts(2026, 3, 5)),
        ("Mon 2/30/2026 1:00:00 PST(-8)", ts(2026, 3, 5)),
    ]
    df = spark.createDataFrame(rows, "text string, near timestamp").withColumn("tz", F.lit("America/Los_Angeles"))
    out = with_local_text_time(df, F.col("text"), F.col("tz"), F.col("near"), "t").collect()
    assert [o.t for o in out] == [dt.datetime(2026, 11, 1, 9, 30), dt.datetime(2026, 11, 1, 8, 30),
                                  dt.datetime(2026, 3, 5, 15, 2, 9), None, None]


def test_soc_known_values_and_bounds(spark):
    r = readings_df(spark, [
        (DEV, 1, ts(2026, 1, 1, 0, 10 * i), 0, v, 0, 0, 1, i) for i, v in enumerate([11500, 12000, 12500, 12700])])
    d = devices_df(spark, [(DEV, "UTC", None)])
    out = sorted(battery.estimate_soc(r, d, curves_df(spark)).collect(), key=lambda x: x.ts)
    assert [o.soc_pct for o in out] == [20, 49, 88, 100]
    assert {o.mode for o in out} == {"rest"}


def _brute_soc(v, ma, cap, curves):
    rate = int(1000 * ma / cap)
    if -10 <= rate < 10 and v > 11200:
        return max(0, int(min(100.0, 1.9 * v * v / 100000 - 0.3874 * v + 1962.7)))
    mode = "charge" if rate >= 10 else "discharge"
    r = abs(rate)
    cs = sorted((c for c in curves if c[0] == mode), key=lambda c: c[1])
    if r <= cs[0][1]:
        c = [float(x) for x in cs[0][2]]
    elif r >= cs[-1][1]:
        c = [float(x) for x in cs[-1][2]]
    else:
        lo = [x for x in cs if x[1] <= r][-1]
        hi = [x for x in cs if x[1] > r][0]
        t = (r - lo[1]) / (hi[1] - lo[1])
        c = [a + t * (b - a) for a, b in zip(lo[2], hi[2])]
    if v >= c[0]:
        return 100
    if v < c[9]:
        return 0
    for i in range(9):
        if c[i] > c[i + 1] and c[i] >= v >= c[i + 1]:
            import math
            return max(0, min(100, 10 * (9 - i) + math.floor(10 * (v - c[i + 1]) / (c[i] - c[i + 1]))))
    return None


def test_soc_matches_brute_force_over_rates(spark):
    rows, expect = [], []
    curves = [tuple(r) for r in curves_df(spark).collect()]
    i = 0
    for ma in (-2000, -600, -66, -61, -60, -59, 0, 59, 60, 150, 290, 300, 310, 600, 1200):
        for v in (10500, 11150, 11200, 11201, 11700, 12200, 12650, 12990, 13005, 13600, 14700):
            rows.append((DEV, 1, ts(2026, 1, 1) + dt.timedelta(minutes=i), ma, v, 0, 0, 1, i))
            expect.append(_brute_soc(v, ma, 6000, curves))
            i += 1
    r = readings_df(spark, rows)
    d = devices_df(spark, [(DEV, "UTC", 6000)])
    got = [o.soc_pct for o in sorted(battery.estimate_soc(r, d, curves_df(spark)).collect(), key=lambda x: x.ts)]
    assert got == expect
    assert all(0 <= g <= 100 for g in got)


def test_capacity_from_soc_example(spark):
    df = spark.createDataFrame([(49, 300000)], "soc_pct int, cap long")
    row = battery.with_capacity(df).collect()[0]
    assert (row.discharged_mah, row.available_mah) == (-153000, 147000)


def test_track_charge_example(spark):
    # seed -100 (soc 0 of a 100 mAh pack would be -100); then +150, -40, full, -10 mAh per hour
    d = devices_df(spark, [(DEV, "UTC", 100)])
    t0 = ts(2026, 1, 1)
    hour = dt.timedelta(hours=1)
    rows = [(DEV, 1, t0, -2000, 10000, 0, 0, 1, 1),            # discharging hard at 10 V: soc 0
            (DEV, 1, t0 + hour, 150, 12000, 0, 0, 1, 2),
            (DEV, 1, t0 + 2 * hour, -40, 12000, 0, 0, 1, 3),
            (DEV, 1, t0 + 3 * hour, 500, 13500, 0, 0, 1, 4),    # full: over 13,000 mV, under 1,000 mA
            (DEV, 1, t0 + 4 * hour, -10, 12000, 0, 0, 1, 5)]
    out = sorted(battery.track_charge(readings_df(spark, rows), d, curves_df(spark)).collect(), key=lambda x: x.ts)
    assert [o.discharged_mah for o in out] == [-100, 0, -40, 0, -10]
    assert [o.lost_mah for o in out] == [0, 0, 0, 40, 40]
    assert out[-1].full_mah == 60 and out[-1].available_mah == 50


def test_correct_clock_known_drifts(spark):
    deltas = spark.createDataFrame([(380, -3, 32000, 31519), (215, -3, 32000, 31476), (4386, 2261, 233, 32000)],
                                   "e long, b long, n long, d long")
    drift = deltas.select((F.col("b") + idiv(F.col("e") * F.col("n"), F.col("d")) - F.col("e")).alias("x"))
    assert [r.x for r in drift.collect()] == [2, 0, -2094]


def test_hourly_generations_and_offsets(spark):
    # (count, total) snapshots (1, -900), (1, -900), (2, -1700), (1, -500): generations (2, -1700) and (1, -500)
    # made-up hourly pages for the test
    body = "<!DOCTYPE HTML><html>0<br />\r\nhour(UTC),hour(local),batterynet,<br />\r\n{}</html>\r\n"
    snaps = [(1, -900), (1, -900), (2, -1700), (1, -500)]
    polls = [(DEV, "hourly", 1000 + i, ts(2026, 1, 5, i), True,
              body.format(f"3,19,0,{tot},{cnt},0,0,<br />\r\n")) for i, (cnt, tot) in enumerate(snaps)]
    pr = spark.createDataFrame(polls, SCHEMAS["poll_responses"])
    d = devices_df(spark, [(DEV, "America/Los_Angeles", None)])
    out = sorted(ingest.ingest_hourly(pr, d).rows.collect(), key=lambda r: r.generation)
    assert [(o.generation, o.sample_count, o.mah_total, o.timezone) for o in out] == [(0, 2, -1700, -8), (1, 1, -500, -8)]
    pairs = spark.createDataFrame([(19, 3), (0, 12), (12, 0)], "l int, u int")
    got = pairs.select(ingest.derive_utc_offset(F.col("l"), F.col("u")).alias("o")).collect()
    assert [g.o for g in got] == [-8, -12, 12]


def test_hourly_charge_bins_by_interval_start(spark):
    t = ts(2026, 1, 1, 1, 0)  # covers 00:50-01:00, so it belongs to hour 00
    r = readings_df(spark, [(DEV, 1, t, 600, 12000, 0, 0, 1, 1),
                            (DEV, 1, t + dt.timedelta(minutes=10), -601, 12000, 0, 0, 1, 2)])
    out = sorted(energy.hourly_charge(r).collect(), key=lambda x: x.hour_start)
    assert [(o.hour_start.hour, o.battery_mah) for o in out] == [(0, 600), (1, -601)]
