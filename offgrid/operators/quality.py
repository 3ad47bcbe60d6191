"""Data-quality reports over the stored readings and landed polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offgrid.operators.readings import MEASURES, winner_key, dedup_readings

RING_HOURS = 25
RING_LINES = 144
INTERVAL_S = 600


def bad_clock_readings(readings: DataFrame, ring_hours: int = RING_HOURS) -> DataFrame:
    """Stored rows whose time cannot be right for the poll that delivered them.

    Ahead of the poll (``ts > batch_id``), or older than the ring can hold
    (``ts < batch_id - ring_hours``). Exact repeats are counted once.
    """
    lead = F.unix_seconds("ts") - F.col("batch_id")
    reason = (F.when(lead > 0, F.lit("ahead of poll"))
              .when(lead < -ring_hours * 3600, F.lit("older than ring")))
    flagged = readings.select("device_id", "ts", "batch_id", "line_no", lead.alias("lead_s"),
                              reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull()).distinct()


def repair_clock_resets(readings: DataFrame, ring_hours: int = RING_HOURS) -> DataFrame:
    """Deduplicated readings with wrong times put right, ``stored_ts`` (the time they had) and ``repaired``.

    A ring holds a line every ten minutes up to its poll, the newest being line 144, so the line number gives the time
    of a reading whose own cannot be right (see :func:`bad_clock_readings`). If several readings now share a time, one that
    was not repaired stays, then the first arrival. Repairing the result again changes nothing.
    """
    lead = F.unix_seconds("ts") - F.col("batch_id")
    put = F.timestamp_seconds(F.col("batch_id") - (RING_LINES - F.col("line_no")) * INTERVAL_S)
    bad = (F.unix_micros("ts") > F.col("batch_id") * 1_000_000) | (lead < -ring_hours * 3600)
    rows = dedup_readings(readings).withColumns({"stored_ts": F.col("ts"), "repaired": bad, "ts": F.when(bad, put).otherwise(F.col("ts"))})
    order = ["repaired", "batch_id", "line_no", "stored_ts"]
    rest = [c for c in rows.columns if c not in (*order, "device_id", "ts")]
    best = rows.groupBy("device_id", "ts").agg(F.min(F.struct(*order, F.struct(*rest).alias("rest"))).alias("w"))
    return best.select("device_id", "ts", "w.rest.*", "w.batch_id", "w.line_no", "w.stored_ts", "w.repaired")


def previous_reading(df: DataFrame, ts: str = "ts", carry: tuple[str, ...] = ("boot_id",),
                     day_last: DataFrame | None = None) -> DataFrame:
    """Add ``prev_ts`` (and ``prev_<c>`` for ``carry``): the device's previous row by ``ts``, across boots.

    Windows run per (device_id, UTC day), so no task holds a device's whole
    history; the first row of a day takes the last row of the device's
    previous non-empty day from a per-day summary (one row per device-day).
    ``day_last`` (device_id, _day, _last struct of ts and ``carry``) may supply
    that summary from a cheaper source; by default it is aggregated from ``df``.
    """
    d = df.withColumn("_day", F.floor(F.unix_seconds(ts) / 86400))
    in_day = Window.partitionBy("device_id", "_day").orderBy(ts)
    d = d.withColumn("prev_ts", F.lag(ts).over(in_day))
    for c in carry:
        d = d.withColumn(f"prev_{c}", F.lag(c).over(in_day))
    days = day_last if day_last is not None else d.groupBy("device_id", "_day").agg(
        F.max(F.struct(ts, *carry)).alias("_last"))
    by_day = Window.partitionBy("device_id").orderBy("_day")
    days = days.select("device_id", "_day", F.lag("_last").over(by_day).alias("_before"))
    d = d.join(days, ["device_id", "_day"], "left").withColumn("_first", F.col("prev_ts").isNull())
    first = F.col("_first")
    d = d.withColumn("prev_ts", F.when(first, F.col(f"_before.{ts}")).otherwise(F.col("prev_ts")))
    for c in carry:
        d = d.withColumn(f"prev_{c}", F.when(first, F.col(f"_before.{c}")).otherwise(F.col(f"prev_{c}")))
    return d.drop("_day", "_before", "_first")


def last_reading_per_day(readings: DataFrame) -> DataFrame:
    """Per (device_id, UTC day) the last reading's ts and boot_id, from the stored rows directly.

    Among repeats of the latest ts the row deduplication keeps wins: every
    ordering field is turned so that ``max`` prefers the smallest arrival key,
    then the smallest measures (NULLs last) and boot_id. A partial aggregate,
    so it needs no shuffle of the readings themselves.
    """
    zero = F.lit(0).cast("long")
    fields = [F.col("ts"), (zero - F.col("batch_id")).alias("b"), (zero - F.col("line_no")).alias("l")]
    for m in MEASURES:
        fields += [F.col(m).isNotNull().alias(f"{m}_set"), (zero - F.col(m)).alias(m)]
    fields += [(zero - F.col("boot_id")).alias("nb"), F.col("boot_id")]
    best = (readings.withColumn("_day", F.floor(F.unix_seconds("ts") / 86400))
            .groupBy("device_id", "_day").agg(F.max(F.struct(*fields)).alias("_w")))
    return best.select("device_id", "_day", F.struct(F.col("_w.ts").alias("ts"),
                                                     F.col("_w.boot_id").alias("boot_id")).alias("_last"))


def reading_gaps(readings: DataFrame, max_step_s: int = 900, interval_s: int = 600) -> DataFrame:
    """Gaps longer than ``max_step_s`` between consecutive readings of a device, across boots."""
    r = previous_reading(dedup_readings(readings).select("device_id", "boot_id", "ts"),
                         day_last=last_reading_per_day(readings))
    gap = F.unix_seconds("ts") - F.unix_seconds("prev_ts")
    return (r.where(F.col("prev_ts").isNotNull() & (gap > max_step_s))
            .select("device_id", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
                    gap.alias("gap_s"),
                    (F.call_function("div", gap, F.lit(interval_s)) - 1).alias("missing"),
                    (F.col("boot_id") != F.col("prev_boot_id")).alias("reboot")))


LAG_BANDS = [
    # band label, largest lag in seconds that still falls in it
    ("10m", 600), ("1h", 3600), ("6h", 21600), ("25h", 90000),
]


def arrival_lag(readings: DataFrame) -> DataFrame:
    """How late readings reach the store, per device and lag band."""
    lag = F.col("batch_id") - F.unix_seconds("ts")
    band = F.when(lag < 0, F.lit("ahead"))
    for label, upper in LAG_BANDS:
        band = band.when(lag <= upper, F.lit(label))
    band = band.otherwise(F.lit("older"))
    return (dedup_readings(readings).select("device_id", band.alias("band"), lag.alias("lag_s"))
            .groupBy("device_id", "band")
            .agg(F.count(F.lit(1)).alias("readings"), F.max("lag_s").alias("max_lag_s")))


def conflicting_readings(readings: DataFrame) -> DataFrame:
    """Device timestamps delivered with different values in different deliveries.

    Two aggregation steps: exact versions first (collapsing repeats map-side),
    then per timestamp. The kept values are those of the row deduplication keeps.
    """
    versions = (readings.groupBy("device_id", "ts", *MEASURES)
                .agg(F.count(F.lit(1)).alias("deliveries"),
                     F.min("batch_id").alias("first_batch_id"),
                     F.max("batch_id").alias("last_batch_id"),
                     F.min(winner_key()).alias("kept")))
    per_ts = (versions.groupBy("device_id", "ts")
              .agg(F.count(F.lit(1)).alias("versions"),
                   F.sum("deliveries").alias("deliveries"),
                   F.min("first_batch_id").alias("first_batch_id"),
                   F.max("last_batch_id").alias("last_batch_id"),
                   F.min("kept").alias("kept")))
    return (per_ts.where(F.col("versions") >= 2)
            .select("device_id", "ts", "versions", "deliveries", "first_batch_id", "last_batch_id",
                    F.col("kept.system_mv").alias("kept_system_mv"),
                    F.col("kept.battery_ma").alias("kept_battery_ma")))
