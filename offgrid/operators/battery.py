"""Battery state of charge from voltage curves, capacity figures and coulomb counting.

The nine voltage curves are a fixed-size dimension: they are folded into one
sorted array per mode and broadcast, and each reading picks or blends its
curves with array functions (``filter``, ``zip_with``) inside whole-stage code.
Coulomb counting is a clamped running sum, written with running windows per
(device_id, boot_id) instead of a row-by-row loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offgrid.functions import idiv, trunc_long
from offgrid.operators.dims import device_capacity
from offgrid.operators.readings import dedup_readings, localize, tasks_for

# Rest band: rate in [-10, 10) per 1,000 mAh of capacity and voltage above 11,200 mV.
REST_RATE_LOW, REST_RATE_HIGH, REST_MIN_MV = -10, 10, 11200
# Full battery: system voltage above 13,000 mV while charging under 1,000 mA.
FULL_MV, FULL_MAX_MA = 13000, 1000


def curve_sets(soc_curves: DataFrame) -> DataFrame:
    """One row per mode with its curves sorted by rate: (mode, curves array<struct<rate, mv>>)."""
    return (soc_curves.dropDuplicates(["mode", "rate"])
            .groupBy("mode").agg(F.array_sort(F.collect_list(F.struct("rate", "mv"))).alias("curves")))


def _rest_soc(v):
    x = F.lit(1.9) * v * v / 100000 - F.lit(0.3874) * v + F.lit(1962.7)
    return F.greatest(F.lit(0), trunc_long(F.least(F.lit(100.0), x)))


def _as_double(arr):
    return F.transform(arr, lambda x: x.cast("double"))


def _with_curve_soc(df: DataFrame, v: Column, r: Column, curves: Column, out: str) -> DataFrame:
    """Add ``out``: SoC from the mode's curves for voltage v and absolute rate r.

    Built in stages (curve, segment, SoC) so each array is computed once per row.
    """
    first = F.try_element_at(curves, F.lit(1))
    last = F.try_element_at(curves, F.lit(-1))
    lo = F.try_element_at(F.filter(curves, lambda c: c["rate"] <= r), F.lit(-1))
    hi = F.try_element_at(F.filter(curves, lambda c: c["rate"] > r), F.lit(1))
    t = (r - lo["rate"]) / (hi["rate"] - lo["rate"])
    blended = F.zip_with(lo["mv"], hi["mv"], lambda a, b: a + t * (b - a))
    df = df.withColumn("_c", F.when(r <= first["rate"], _as_double(first["mv"]))
                       .when(r >= last["rate"], _as_double(last["mv"]))
                       .otherwise(blended))
    c = F.col("_c")
    # zero-based segment i spans c[i] (1-based i+1) down to c[i+1]
    df = df.withColumn("_seg", F.try_element_at(F.filter(F.sequence(F.lit(0), F.lit(8)), lambda i: (
        (F.try_element_at(c, i + 1) > F.try_element_at(c, i + 2))
        & (F.try_element_at(c, i + 1) >= v) & (v >= F.try_element_at(c, i + 2)))), F.lit(1)))
    seg = F.col("_seg")
    ci, cn = F.try_element_at(c, seg + 1), F.try_element_at(c, seg + 2)
    inside = 10 * (9 - seg) + F.floor(10 * (v - cn) / (ci - cn))
    soc = (F.when(v >= F.try_element_at(c, F.lit(1)), F.lit(100)).when(v < F.try_element_at(c, F.lit(10)), F.lit(0))
           .otherwise(inside))
    return df.withColumn(out, F.least(F.lit(100), F.greatest(F.lit(0), soc))).drop("_c", "_seg")


def soc_of(df: DataFrame, devices: DataFrame, soc_curves: DataFrame) -> DataFrame:
    """Add cap, rate, mode and soc_pct to rows carrying system_mv and battery_ma."""
    v = F.col("system_mv")
    rate = idiv(1000 * F.col("battery_ma").cast("long"), F.col("cap"))
    df = (df.join(device_capacity(devices), "device_id", "left")
          .withColumn("cap", F.coalesce(F.col("cap"), F.lit(300000).cast("long")))
          .withColumn("rate", rate.cast("int")))
    rest = ((F.col("rate") >= REST_RATE_LOW) & (F.col("rate") < REST_RATE_HIGH) & (v > REST_MIN_MV))
    df = df.withColumn("mode", F.when(rest, F.lit("rest"))
                       .when(F.col("rate") >= REST_RATE_HIGH, F.lit("charge")).otherwise(F.lit("discharge")))
    df = df.join(curve_sets(soc_curves), "mode", "left")
    df = _with_curve_soc(df, v.cast("double"), F.abs(F.col("rate")), F.col("curves"), "_curve_soc")
    soc = F.when(F.col("mode") == "rest", _rest_soc(v)).otherwise(F.col("_curve_soc"))
    return df.withColumn("soc_pct", soc.cast("int")).drop("curves", "_curve_soc")


def soc_readings(readings: DataFrame, devices: DataFrame, soc_curves: DataFrame) -> DataFrame:
    """Deduplicated readings with voltage and current, each with its state of charge."""
    return soc_of(_with_both(readings, tasks_for(readings)), devices, soc_curves)


def _with_both(readings: DataFrame, tasks: int) -> DataFrame:
    return dedup_readings(readings, tasks).where(F.col("system_mv").isNotNull() & F.col("battery_ma").isNotNull())


def estimate_soc(readings: DataFrame, devices: DataFrame, soc_curves: DataFrame) -> DataFrame:
    """State of charge in percent per reading, from the rest formula or blended curves."""
    return soc_readings(readings, devices, soc_curves).select("device_id", "ts", "rate", "mode", "soc_pct")


def with_capacity(df: DataFrame) -> DataFrame:
    """Discharged, full and available mAh and the fill ratio from soc_pct and cap."""
    discharged = F.least(F.lit(0).cast("long"), idiv(F.col("soc_pct") * F.col("cap"), F.lit(100)) - F.col("cap"))
    return (df.withColumn("discharged_mah", discharged)
            .withColumn("full_mah", F.col("cap"))
            .withColumn("available_mah", F.col("full_mah") + F.col("discharged_mah"))
            .withColumn("fill_ratio", F.try_divide(F.col("available_mah").cast("double"),
                                                   F.col("full_mah").cast("double"))))


def capacity_from_soc(readings: DataFrame, devices: DataFrame, soc_curves: DataFrame) -> DataFrame:
    """Capacity figures implied by each reading's estimated state of charge."""
    return with_capacity(soc_readings(readings, devices, soc_curves)).select(
        "device_id", "ts", "soc_pct", "discharged_mah", "full_mah", "available_mah", "fill_ratio")


def counted_readings(readings: DataFrame, devices: DataFrame, soc_curves: DataFrame) -> DataFrame:
    """:func:`soc_readings` with the coulomb counter's charge ``d`` below full and the capacity ``lost``, boot by boot.

    Recurrence per row after the first: full (``mV > 13000`` and ``mA < 1000``)
    sets ``lost = max(lost, -d)`` and ``d = 0``; otherwise ``d = min(0, d + mAh)``.
    Solved without a loop: rows are split into segments at full rows; with ``P``
    the segment's running sum of mAh (plus the seed in the first segment),
    ``d = P - greatest(0, running max of P)``.
    """
    tasks = tasks_for(readings)
    r = soc_of(_with_both(readings, tasks).repartition(tasks, "device_id", "boot_id"), devices, soc_curves)
    boot = Window.partitionBy("device_id", "boot_id").orderBy("ts")
    upto = boot.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.row_number().over(boot) == 1
    prev_ts = F.lag("ts").over(boot)
    ms = F.call_function("div", F.unix_micros("ts") - F.unix_micros(prev_ts), F.lit(1000))
    full = (F.col("system_mv") > FULL_MV) & (F.col("battery_ma") < FULL_MAX_MA)
    r = (r.withColumn("is_first", first)
         .withColumn("is_full", ~F.col("is_first") & full)
         .withColumn("mah", F.when(F.col("is_first") | F.col("is_full"), F.lit(0).cast("long"))
                     .otherwise(F.call_function("div", F.col("battery_ma").cast("long") * ms, F.lit(3600000))))
         .withColumn("seed", F.when(F.col("is_first"),
                                    idiv(F.col("soc_pct") * F.col("cap"), F.lit(100)) - F.col("cap"))
                     .otherwise(F.lit(0).cast("long")))
         .withColumn("segment", F.sum(F.col("is_full").cast("long")).over(upto)))
    seg = Window.partitionBy("device_id", "boot_id", "segment").orderBy("ts").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    r = r.withColumn("p", F.sum(F.col("mah") + F.col("seed")).over(seg))
    r = r.withColumn("d", F.col("p") - F.greatest(F.lit(0).cast("long"), F.max("p").over(seg)))
    learned = F.when(F.col("is_full"), -F.lag("d").over(boot))
    r = r.withColumn("learned", learned)
    r = r.withColumn("lost", F.coalesce(F.max("learned").over(upto), F.lit(0).cast("long")))
    return r.withColumn("lost", F.greatest(F.col("lost"), F.lit(0).cast("long")))


def track_charge(readings: DataFrame, devices: DataFrame, soc_curves: DataFrame) -> DataFrame:
    """Coulomb-count each boot: seed from the first reading's SoC, clamp at full, learn lost capacity."""
    r = counted_readings(readings, devices, soc_curves)
    return r.select("device_id", "boot_id", "ts",
                    F.col("d").alias("discharged_mah"), F.col("lost").alias("lost_mah"),
                    (F.col("cap") - F.col("lost")).alias("full_mah"),
                    (F.col("cap") - F.col("lost") + F.col("d")).alias("available_mah"),
                    "soc_pct")


def soc_timeline(readings: DataFrame, devices: DataFrame, soc_curves: DataFrame) -> DataFrame:
    """Voltage-based SoC beside the coulomb-counted fill, and their gap."""
    t = track_charge(readings, devices, soc_curves)
    tracked = F.when(F.col("full_mah") > 0, idiv(100 * F.col("available_mah"), F.col("full_mah")))
    return t.select("device_id", "ts", "soc_pct", tracked.alias("tracked_pct"),
                    (tracked - F.col("soc_pct")).alias("gap_pct"))


def capacity_fade(readings: DataFrame, devices: DataFrame, soc_curves: DataFrame) -> DataFrame:
    """Per device, boot and local day: capacity the coulomb counter has learned is lost, and the day's depth.

    lost_mah and full_mah are the counter's values at the day's last reading;
    min_available_mah is the day's lowest available charge and full_readings
    the number of readings at which the battery was counted full. A lost_mah
    that keeps rising across days marks a battery losing capacity.
    """
    t = track_charge(readings, devices, soc_curves)
    full = F.col("discharged_mah") == 0
    local = localize(t, devices)
    return (local.groupBy("device_id", "boot_id", "local_date")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.max(F.struct("ts", "lost_mah", "full_mah")).alias("_last"),
                 F.min("available_mah").alias("min_available_mah"),
                 F.count(F.when(full, 1)).alias("full_readings"))
            .select("device_id", "boot_id", "local_date", "readings",
                    F.col("_last.lost_mah").alias("lost_mah"), F.col("_last.full_mah").alias("full_mah"),
                    "min_available_mah", "full_readings"))
