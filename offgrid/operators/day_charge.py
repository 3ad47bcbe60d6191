"""Battery charge summed up by day, in summaries that join to the charge of a whole boot.

Coulomb counting goes from reading to reading, but what a stretch of readings does to the counter is a small function: until
the battery is full the charge ``d`` becomes ``min(d + moved, most)``, and from the first full reading on it no longer depends
on what came before. Such functions follow one another like the readings do. A late reading thus changes one day's
summary, and the state of a boot is the sequence of its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offgrid.functions import idiv
from offgrid.operators import battery
from offgrid.operators.energy import INTERVAL_S, current_readings, with_hour

# above any charge: nothing has limited it yet
NO_LIMIT = 1 << 60


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _moved(ma: Column, since: Column, ts: Column) -> Column:
    """mAh between two readings, truncated, from whole milliseconds."""
    ms = F.call_function("div", F.unix_micros(ts) - F.unix_micros(since), F.lit(1000))
    return F.call_function("div", ma.cast("long") * ms, F.lit(3_600_000))


def _is_full(row: Column) -> Column:
    return (row["system_mv"] > battery.FULL_MV) & (row["battery_ma"] < battery.FULL_MAX_MA)


def _after_reading(state: Column, row: Column) -> Column:
    moved, full = _moved(row["battery_ma"], state["ts"], row["ts"]), _is_full(row)
    been_full, d = state["been_full"], state["d"]
    open_end = ~been_full & ~full
    return F.struct(
        row["ts"].alias("ts"),
        F.when(open_end, state["moved"] + moved).otherwise(state["moved"]).alias("moved"),
        F.when(open_end, F.least(state["most"] + moved, _long(0))).otherwise(state["most"]).alias("most"),
        (been_full | full).alias("been_full"),
        F.when(full | ~been_full, _long(0)).otherwise(F.least(_long(0), d + moved)).alias("d"),
        F.when(full & been_full, F.greatest(state["learned"], -d)).otherwise(state["learned"]).alias("learned"))


def charge_days(readings: DataFrame) -> DataFrame:
    """One summary for each device, boot and ``day`` (of the readings' ten minutes) with a battery current.

    ``total`` is the sum of its hours' charge, ``last_hour`` its last hour with sum and count of currents. ``first`` is the
    first reading that also has a voltage, and ``rest`` what the later ones do to the coulomb counter.
    """
    r = with_hour(current_readings(readings))
    row = F.when(F.col("system_mv").isNotNull(), F.struct("ts", "battery_ma", "system_mv"))
    day = F.floor(F.unix_seconds("hour_start") / 86_400).cast("int").alias("day")
    hours = (r.groupBy("device_id", "boot_id", day, "hour_start")
             .agg(F.sum("battery_ma").alias("s"), F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"),
                  F.max("ts").alias("last_ts"), F.collect_list(row).alias("rows")))
    days = (hours.groupBy("device_id", "boot_id", "day")
            .agg(F.sum(idiv(F.col("s"), F.col("n"))).alias("total"), F.min("first_ts").alias("first_ts"),
                 F.max(F.struct("hour_start", "s", "n", "last_ts")).alias("last_hour"),
                 F.sort_array(F.flatten(F.collect_list("rows"))).alias("rows")))
    first = F.try_element_at("rows", F.lit(1))
    nothing = F.struct(first["ts"].alias("ts"), _long(0).alias("moved"), _long(NO_LIMIT).alias("most"),
                       F.lit(False).alias("been_full"), _long(0).alias("d"), _long(0).alias("learned"))
    rest = F.aggregate(F.slice("rows", 2, F.greatest(F.size("rows") - 1, F.lit(0))), nothing, _after_reading)
    return days.select("device_id", "boot_id", "day", "total", "first_ts", "last_hour", first.alias("first"), rest.alias("rest"))


def _after_day(state: Column, day: Column) -> Column:
    first, rest = day["first"], day["rest"]
    start, full = state["ts"].isNull(), _is_full(first)
    # the day's first reading follows the last one of the day before; the boot's very first one only seeds the counter
    d = (F.when(start, state["d"]).when(full, _long(0))
         .otherwise(F.least(_long(0), state["d"] + _moved(first["battery_ma"], state["ts"], first["ts"]))))
    lost = F.when(~start & full, F.greatest(state["lost"], -state["d"])).otherwise(state["lost"])
    end = F.least(d + rest["moved"], rest["most"])
    return F.struct(rest["ts"].alias("ts"), F.when(rest["been_full"], rest["d"]).otherwise(end).alias("d"),
                    F.when(rest["been_full"], F.greatest(lost, -end, rest["learned"])).otherwise(lost).alias("lost"))


def boot_charge(days: DataFrame, devices: DataFrame, soc_curves: DataFrame) -> DataFrame:
    """Each boot's newest charge from its :func:`charge_days`: last_ts, net_mah and the coulomb counter's figures.

    The counter's figures are NULL for a boot without a single voltage.
    """
    boots = days.groupBy("device_id", "boot_id").agg(
        F.sum("total").alias("total"), F.min("first_ts").alias("first_ts"), F.max("last_hour").alias("last"),
        F.sort_array(F.collect_list(F.when(F.col("first").isNotNull(), F.struct("day", "first", "rest")))).alias("days"))
    last, seed = F.col("last"), F.try_element_at("days", F.lit(1))["first"]
    start = F.greatest(last["hour_start"], F.col("first_ts") - F.expr(f"INTERVAL {INTERVAL_S} SECONDS"))
    elapsed = F.unix_seconds(last["last_ts"]) - F.unix_seconds(start)
    net = F.col("total") - idiv(last["s"], last["n"]) + idiv(last["s"] * elapsed, last["n"] * 3600)
    boots = boots.select("device_id", "boot_id", last["last_ts"].alias("last_ts"), net.alias("net_mah"), "days",
                         seed["system_mv"].alias("system_mv"), seed["battery_ma"].alias("battery_ma"))
    boots = battery.soc_of(boots, devices, soc_curves)
    charge = F.struct(F.lit(None).cast("timestamp").alias("ts"),
                      (idiv(F.col("soc_pct") * F.col("cap"), F.lit(100)) - F.col("cap")).alias("d"), _long(0).alias("lost"))
    boots = boots.withColumn("c", F.when(F.size("days") > 0, F.aggregate("days", charge, _after_day)))
    return boots.select("device_id", "boot_id", "last_ts", "net_mah", F.col("c.d").alias("discharged_mah"),
                        F.col("c.lost").alias("lost_mah"), (F.col("cap") - F.col("c.lost") + F.col("c.d")).alias("available_mah"))
