"""Voltage curves of single batteries, learned from their recorded history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offgrid.functions import idiv
from offgrid.operators import battery

# a curve gives the voltage at 100, 90, ... 10 percent
STEPS = 10


def _falling(slots: Column) -> Column:
    """The sequence that never rises and is closest to the slots' means (``total / weight``), by weighted squares.

    Its i-th value is the least, over starts up to i, of the greatest mean from there to an end at or after i.
    """
    def mean(first: Column, last: Column) -> Column:
        part = F.slice(slots, first, last - first + 1)
        return (F.aggregate(part, F.lit(0.0), lambda s, x: s + x["total"])
                / F.aggregate(part, F.lit(0.0), lambda s, x: s + x["weight"]))
    return F.transform(F.sequence(F.lit(1), F.lit(STEPS)), lambda i: F.array_min(F.transform(
        F.sequence(F.lit(1), i), lambda a: F.array_max(F.transform(F.sequence(i, F.lit(STEPS)), lambda b: mean(a, b))))))


def learn_soc_curves(readings: DataFrame, devices: DataFrame, soc_curves: DataFrame, prior: float = 144) -> DataFrame:
    """Each battery's own curves: per device, mode and rate ten voltages ``mv`` and the ``readings`` behind each.

    Only readings after a boot's first full charge count, since from there the coulomb counter no longer rests on the
    general curves. Each voltage is the mean of its readings and the general curve's value, which counts as ``prior``
    readings; then the curve is made to fall.
    """
    upto = (Window.partitionBy("device_id", "boot_id").orderBy("ts")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    general = battery.curve_sets(soc_curves)
    cap = F.col("cap")
    step = idiv(2 * STEPS * (cap + F.col("d")) + cap, 2 * cap)
    nearest = F.array_min(F.transform("curves", lambda c: F.struct(F.abs(c["rate"] - F.abs(F.col("rate"))), c["rate"].alias("rate"))))
    sums = (battery.counted_readings(readings, devices, soc_curves).withColumn("been_full", F.max(F.col("d") == 0).over(upto))
            .withColumn("step", step).where("been_full and mode <> 'rest' and step >= 1").join(general, "mode")
            .groupBy("device_id", "mode", nearest["rate"].alias("rate"), "step")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("system_mv").alias("mv"))
            .groupBy("device_id", "mode", "rate")
            .agg(F.map_from_entries(F.collect_list(F.struct("step", F.struct("n", "mv")))).alias("seen")))
    modes = F.explode(F.array(F.lit("charge"), F.lit("discharge"))).alias("mode")
    curves = (devices.select("device_id", modes).join(general, "mode").select("device_id", "mode", F.explode("curves").alias("c"))
              .select("device_id", "mode", "c.rate", F.col("c.mv").alias("general"))
              .join(sums, ["device_id", "mode", "rate"], "left"))

    def slot(mv: Column, i: Column) -> Column:
        seen = F.try_element_at("seen", (STEPS - i).cast("long"))
        n = F.coalesce(seen["n"], F.lit(0).cast("long"))
        return F.struct(n.alias("n"), (n + F.lit(float(prior))).alias("weight"),
                        (F.coalesce(seen["mv"], F.lit(0).cast("long")) + mv * F.lit(float(prior))).alias("total"))
    curves = curves.withColumn("slots", F.transform("general", slot))
    return curves.select("device_id", "mode", "rate", _falling(F.col("slots")).alias("mv"),
                         F.transform("slots", lambda s: s["n"]).alias("readings"))


def curve_points(curves: DataFrame) -> DataFrame:
    """One row for each voltage of :func:`learn_soc_curves`, from 100 percent down to 10."""
    points = F.posexplode(F.arrays_zip("readings", "mv")).alias("pos", "p")
    return (curves.select("device_id", "mode", "rate", points)
            .select("device_id", "mode", "rate", ((STEPS - F.col("pos")) * 10).alias("pct"), "p.readings", "p.mv"))
