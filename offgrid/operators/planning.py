"""Looking ahead and elsewhere: how long a battery lasts, and how another battery size would have done.

Both run a charge that is cut at full and at empty, which depends on every reading before. A device's currents are sorted
day by day and its days then put in order, at eight bytes a reading (half a megabyte a year), and gone through once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offgrid.functions import floor_to, idiv, utc_hour
from offgrid.operators import battery, energy
from offgrid.operators.energy import INTERVAL_S
from offgrid.operators.reports import DEFAULT_AS_OF, as_of_literal

SIZES = (100_000, 200_000, 300_000, 400_000, 600_000)
HOURS = 168


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _cut(charge: Column, size: Column) -> Column:
    return F.greatest(_long(0), F.least(size, charge))


def size_battery(readings: DataFrame, sizes: tuple[int, ...] = SIZES) -> DataFrame:
    """Each device's recorded currents replayed against other battery sizes.

    A battery starts full; every reading adds ten minutes of its current. What goes beyond full is wasted, what a battery
    lacks below empty is unmet. One row per device and size.
    """
    moved = F.call_function("div", F.col("battery_ma").cast("long") * INTERVAL_S, F.lit(3600))
    day = F.floor(F.unix_seconds("ts") / 86_400).alias("day")
    days = (energy.current_readings(readings).groupBy("device_id", day)
            .agg(F.transform(F.sort_array(F.collect_list(F.struct("ts", moved.alias("mah")))), lambda r: r["mah"]).alias("moves")))
    devices = days.groupBy("device_id").agg(F.sort_array(F.collect_list(F.struct("day", "moves"))).alias("days"))

    def replay(size: Column) -> Column:
        def after_reading(state: Column, mah: Column) -> Column:
            charge = state["charge"] + mah
            return F.struct(_cut(charge, size).alias("charge"), (state["empty"] + (charge <= 0).cast("long")).alias("empty"),
                            (state["unmet"] + F.greatest(_long(0), -charge)).alias("unmet"),
                            (state["wasted"] + F.greatest(_long(0), charge - size)).alias("wasted"))
        start = F.struct(size.alias("charge"), *[_long(0).alias(c) for c in ("empty", "unmet", "wasted")])
        run = F.aggregate("days", start, lambda state, d: F.aggregate(d["moves"], state, after_reading))
        return F.struct(size.alias("size_mah"), run.alias("end"))
    count = F.aggregate("days", _long(0), lambda n, d: n + F.size(d["moves"]))
    return (devices.select("device_id", count.alias("readings"), F.explode(F.array(*[replay(_long(s)) for s in sizes])).alias("r"))
            .select("device_id", "r.size_mah", "readings", F.col("r.end.empty").alias("empty_readings"),
                    F.col("r.end.unmet").alias("unmet_mah"), F.col("r.end.wasted").alias("wasted_mah"),
                    F.col("r.end.charge").alias("end_mah")))


def forecast_charge(readings: DataFrame, devices: DataFrame, soc_curves: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF,
                    hours: int = HOURS) -> DataFrame:
    """Each battery's charge at the end of the coming ``hours``, from its newest charge and its typical day.

    The newest reading with voltage and current gives the charge to start from; every hour then adds the mean charge of
    its hour of day. The charge stays between empty and full.
    """
    known = readings.where(F.col("ts") <= as_of_literal(as_of))
    last = (energy.current_readings(known).where(F.col("system_mv").isNotNull()).groupBy("device_id")
            .agg(F.max(F.struct("ts", "system_mv", "battery_ma")).alias("r")).select("device_id", "r.*"))
    now = battery.with_capacity(battery.soc_of(last, devices, soc_curves))
    bins = (energy.hourly_charge(known).groupBy("device_id", utc_hour(F.col("hour_start")).alias("hour"))
            .agg(idiv(F.sum("battery_mah"), F.count("battery_mah")).alias("mah"))
            .groupBy("device_id").agg(F.map_from_entries(F.collect_list(F.struct("hour", "mah"))).alias("typical")))
    path = _charge_ahead(now.join(bins, "device_id", "left"), hours)
    return path.select("device_id", "hour_start", "typical_mah", "available_mah", (F.col("available_mah") == 0).alias("empty"))


def _hour_before(ts: Column) -> Column:
    """Start of the hour that ends at or after ``ts``."""
    return floor_to(F.timestamp_micros(F.unix_micros(ts) - 1), 3600)


def _charge_ahead(now: DataFrame, hours: int, *keep: str) -> DataFrame:
    """The next ``hours`` of each row of ``now``: its charge at ``ts`` and the ``typical`` mAh of each hour of day.

    ``ahead`` counts a forecast's hours from 1; columns ``keep`` come along.
    """
    first = F.unix_seconds(_hour_before(F.col("ts"))) + 3600
    coming = F.transform(F.sequence(_long(0), _long(hours - 1)), lambda k: first + k * 3600)
    plan = now.withColumn("coming", F.transform(coming, lambda s: F.struct(
        F.timestamp_seconds(s).alias("hour_start"),
        F.coalesce(F.try_element_at("typical", F.call_function("div", s % 86_400, F.lit(3600)).cast("int")), _long(0)).alias("mah"))))

    def after_hour(path: Column, hour: Column) -> Column:
        before = F.coalesce(F.try_element_at(path, F.lit(-1))["available_mah"], F.col("available_mah"))
        return F.concat(path, F.array(F.struct(hour["hour_start"].alias("hour_start"), hour["mah"].alias("typical_mah"),
                                               _cut(before + hour["mah"], F.col("full_mah")).alias("available_mah"))))
    nothing = F.array().cast("array<struct<hour_start: timestamp, typical_mah: bigint, available_mah: bigint>>")
    path = F.posexplode(F.aggregate("coming", nothing, after_hour)).alias("pos", "h")
    return plan.select("device_id", *keep, path).select("device_id", *keep, (F.col("pos") + 1).alias("ahead"), "h.*")


def backtest_forecast(readings: DataFrame, devices: DataFrame, soc_curves: DataFrame, hours: int = HOURS) -> DataFrame:
    """How far :func:`forecast_charge` was off, by hours ahead, had it been made at the end of every day.

    A forecast knows only the readings up to its midnight. Running sums by hour of day give what was typical then, so the
    history is read once, not once a day. The hour before midnight counts for its own day's forecast without the readings
    that came after midnight. What happened is the last charge within each forecast hour; hours without one are left out.
    """
    day_s = 86_400
    charge = (battery.with_capacity(battery.soc_readings(readings, devices, soc_curves))
              .select("device_id", "ts", "full_mah", "available_mah"))
    # a reading at midnight is the newest one of the day that ends, but doesn't make that day one with readings
    day, at_midnight = F.floor(F.unix_seconds("ts") / day_s), F.unix_micros("ts") % (day_s * 1_000_000) == 0
    ends = F.when(at_midnight, F.array(F.struct(day.alias("day"), F.lit(True).alias("own")),
                                       F.struct((day - 1).alias("day"), F.lit(False).alias("own"))))
    starts = (charge.select("*", F.explode(F.coalesce(ends, F.array(F.struct(day.alias("day"), F.lit(True).alias("own"))))).alias("e"))
              .groupBy("device_id", "e.day").agg(F.max(F.struct("ts", "full_mah", "available_mah")).alias("r"), F.max("e.own").alias("own"))
              .where("own").select("device_id", "day", "r.*"))

    hour_day = F.floor(F.unix_seconds("hour_start") / day_s)
    in_time = F.unix_micros("ts") <= (hour_day + 1) * day_s * 1_000_000
    known = F.when(in_time, F.col("battery_ma"))
    boots = (energy.with_hour(energy.current_readings(readings)).groupBy("device_id", "boot_id", "hour_start")
             .agg(idiv(F.sum("battery_ma"), F.count("battery_ma")).alias("mah"), idiv(F.sum(known), F.count(known)).alias("known")))
    sums = [F.sum("mah").alias("mah"), F.count("mah").alias("n"), F.sum("known").alias("known"), F.count("known").alias("known_n")]
    hour = utc_hour(F.col("hour_start")).alias("hour")
    by_hour = boots.groupBy("device_id", hour_day.alias("day"), hour).agg(*sums).withColumn("asked", F.lit(False))
    asked = starts.select("device_id", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"), F.lit(True).alias("asked"))
    totals = (by_hour.unionByName(asked, allowMissingColumns=True).groupBy("device_id", "day", "hour")
              .agg(*[F.coalesce(F.sum(c), _long(0)).alias(c) for c in ("mah", "n", "known", "known_n")], F.max("asked").alias("asked")))
    earlier = Window.partitionBy("device_id", "hour").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    mah, n = (F.coalesce(F.sum(c).over(earlier), _long(0)) + F.col(k) for c, k in (("mah", "known"), ("n", "known_n")))
    typical = (totals.withColumn("typical", idiv(mah, n)).where("asked and typical is not null").groupBy("device_id", "day")
               .agg(F.map_from_entries(F.collect_list(F.struct("hour", "typical"))).alias("typical")))

    forecasts = _charge_ahead(starts.join(typical, ["device_id", "day"], "left"), hours)
    actual = (charge.groupBy("device_id", _hour_before(F.col("ts")).alias("hour_start"))
              .agg(F.max(F.struct("ts", "available_mah"))["available_mah"].alias("actual")))
    error = F.col("available_mah") - F.col("actual")
    return (forecasts.join(actual, ["device_id", "hour_start"]).groupBy("device_id", "ahead")
            .agg(F.count(error).alias("forecasts"), (F.sum(error) / F.count(error)).alias("bias_mah"),
                 (F.sum(F.abs(error)) / F.count(error)).alias("mae_mah")))
