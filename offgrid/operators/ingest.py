"""Ingest pipelines for landed poll responses: parse, validate, deduplicate, quarantine.

Each pipeline returns an :class:`Ingest` of two lazy DataFrames: the rows to
store and the rejected lines or polls with a reason. Nothing stops a load: a
bad line is a quarantined row. Deduplication keeps the first arrival of each
key, so re-running a load on its own output adds nothing.

Ring pages repeat 143 of 144 lines per poll; the first-arrival aggregate on
(device_id, ts) runs its partial step before the shuffle, so replays collapse
map-side and only one row per reading crosses the network.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offgrid.functions import from_epoch, local_wall, round_ratio, with_local_text_time
from offgrid.operators.readings import MEASURES
from offgrid.sources import pages as pg


class Ingest(NamedTuple):
    """Rows to store and rejects (device_id, endpoint, batch_id, line_no, raw, reason)."""

    rows: DataFrame
    rejects: DataFrame


REJECT_COLUMNS = ["device_id", "endpoint", "batch_id", "line_no", "raw", "reason"]
# what every parsed line or page carries besides its values; line_no is 0 for whole pages, fault NULL for sound ones
PARSED_COLUMNS = ["device_id", "ts", "batch_id", "line_no", "raw", "fault"]


def judge(parsed: DataFrame, known: DataFrame | None = None, keys: tuple[str, ...] = ("device_id", "ts")) -> DataFrame:
    """``parsed`` with ``reason``: its fault, or that another row of the same time came first; NULL if accepted.

    Of the sound rows of one time, the one with the smallest (batch_id, line_no) is accepted, unless ``known`` has that
    time. Known times take part as rows that precede all others, so one shuffle serves both checks. Faulty rows may
    have no time; they are spread by their poll.
    """
    rows = parsed.withColumn("_poll", F.when(F.col("fault").isNotNull(), F.col("batch_id")))
    if known is not None:
        rows = rows.unionByName(known.select(*keys, F.lit(True).alias("_known")), allowMissingColumns=True)
    else:
        rows = rows.withColumn("_known", F.lit(None).cast("boolean"))
    order = Window.partitionBy(*keys, "_poll").orderBy(F.col("_known").desc_nulls_last(), "batch_id", "line_no")
    repeat = F.when(F.row_number().over(order) > 1, F.lit(pg.ALREADY_EXISTS))
    return (rows.withColumn("reason", F.coalesce("fault", repeat)).where("_known is null").drop("_known", "_poll"))


def rejects_of(judged: DataFrame, endpoint: str | None = None, *more: str) -> DataFrame:
    """The rows that have a reason, as quarantine rows with columns ``more``. Failed polls are never rejects."""
    if endpoint:
        judged = judged.withColumn("endpoint", F.lit(endpoint))
    if "is_outage" in judged.columns:
        judged = judged.where(~F.col("is_outage"))
    return judged.where("reason is not null").select(*REJECT_COLUMNS, *more)


def ingest_history(poll_responses: DataFrame, readings: DataFrame) -> Ingest:
    """History ring pages to new ten-minute readings.

    A ring line must be five integers followed by ``<br />`` (else ``bad line``);
    epoch 0 marks an empty slot and is dropped. Of each (device_id, ts) only the
    earliest arrival by (batch_id, line_no) is stored, and only if the stored
    readings do not have it yet; the other lines are ``record already exists``.
    """
    rows = new_readings(parse_history(poll_responses).where("fault is null"), readings)
    return Ingest(rows, rejects_of(judged_history(poll_responses, readings), pg.ENDPOINT_HISTORY))


def new_readings(lines: DataFrame, readings: DataFrame) -> DataFrame:
    """First arrival of each (device_id, ts) in sound ring lines, without the times that ``readings`` have."""
    first = (lines.groupBy("device_id", "ts").agg(F.min(F.struct("batch_id", "line_no", *MEASURES)).alias("w"))
             .select("device_id", "ts", *[f"w.{m}" for m in MEASURES], "w.batch_id", "w.line_no"))
    return first.join(readings.select("device_id", "ts"), ["device_id", "ts"], "left_anti")


def parse_history(poll_responses: DataFrame) -> DataFrame:
    """Every ring line but empty slots, with its fault."""
    lines = pg.history_lines(poll_responses).where(~F.col("valid") | (F.col("epoch") != 0))
    return lines.select(*PARSED_COLUMNS[:-1], F.when(~F.col("valid"), F.lit(pg.BAD_LINE)).alias("fault"), *MEASURES, "polled_at")


def judged_history(poll_responses: DataFrame, readings: DataFrame) -> DataFrame:
    """Every ring line but empty slots, with the ``reason`` for which it is rejected; NULL for the accepted ones."""
    return judge(parse_history(poll_responses), readings)


def history_candidates(poll_responses: DataFrame) -> DataFrame:
    """Every accepted-format, non-empty ring line as a reading row with a NULL boot_id."""
    lines = pg.history_lines(poll_responses).where(F.col("valid") & (F.col("epoch") != 0))
    return lines.select("device_id", F.lit(None).cast("long").alias("boot_id"), "ts", *MEASURES,
                        "batch_id", "line_no")


def rebuild_readings(readings: DataFrame, poll_responses: DataFrame) -> DataFrame:
    """Clean history from stored readings plus every landed ring, independent of load order.

    One row per (device_id, ts): the smallest (batch_id, line_no); ties take the
    smallest measures (NULLs last), then the smallest known boot_id.
    """
    stored = readings.select("device_id", "boot_id", "ts", *MEASURES, "batch_id", "line_no")
    return _first_arrival(stored.unionByName(history_candidates(poll_responses)))


def _first_arrival(both: DataFrame) -> DataFrame:
    fields = [F.col("batch_id"), F.col("line_no")]
    for m in MEASURES:
        fields += [F.col(m).isNull().alias(f"{m}_null"), F.col(m)]
    fields += [F.col("boot_id").isNull().alias("boot_null"), F.col("boot_id")]
    best = both.groupBy("device_id", "ts").agg(F.min(F.struct(*fields)).alias("w"))
    return best.select("device_id", "w.boot_id", "ts", *[f"w.{m}" for m in MEASURES], "w.batch_id", "w.line_no")


INSTANT_COLUMNS = ["device_id", "ts", *(column for _, column, _, _ in pg.INSTANT_CATEGORIES), "is_outage", "batch_id"]
MEMORY_COLUMNS = ["device_id", "ts", "free_memory", "batch_id"]


def _split(judged: DataFrame, endpoint: str, columns: list[str]) -> Ingest:
    return Ingest(judged.where("reason is null").select(*columns), rejects_of(judged, endpoint))


def ingest_instant(poll_responses: DataFrame, devices: DataFrame) -> Ingest:
    """Live-value pages to one wide instant reading per poll; failed polls become outage rows.

    A page with an unreadable time is ``bad time``; one missing a complete
    value line is ``bad line``. Of each (device_id, ts) the earliest batch wins.
    """
    return _split(judge(parse_instant(poll_responses, devices)), pg.ENDPOINT_INSTANT, INSTANT_COLUMNS)


def parse_instant(poll_responses: DataFrame, devices: DataFrame) -> DataFrame:
    """One parsed row per live-value poll with its fault; failed polls are sound rows without values."""
    polls = pg.with_page_time(pg.landed(poll_responses, pg.ENDPOINT_INSTANT), devices)
    polls = polls.withColumn("_entries", F.when(F.col("ok"), pg.category_entries(F.col("body"))))
    values = {col: pg.category_value(F.col("_entries"), label, cast)
              for label, col, cast, _ in pg.INSTANT_CATEGORIES}
    polls = polls.withColumns(values).drop("_entries")
    complete = F.lit(True)
    for col in values:
        complete = complete & F.col(col).isNotNull()
    fault = F.when(F.col("ok") & F.col("page_ts").isNull(), F.lit(pg.BAD_TIME)).when(F.col("ok") & ~complete, F.lit(pg.BAD_LINE))
    return polls.select("device_id", F.when(F.col("ok"), F.col("page_ts")).otherwise(F.col("polled_at")).alias("ts"),
                        *values, (~F.col("ok")).alias("is_outage"), "batch_id", F.lit(0).alias("line_no"),
                        F.col("body").alias("raw"), fault.alias("fault"))


def ingest_memory(poll_responses: DataFrame, devices: DataFrame) -> Ingest:
    """Free device memory per poll; an unreadable page time falls back to the poll time."""
    return _split(judge(parse_memory(poll_responses, devices)), pg.ENDPOINT_MEMORY, MEMORY_COLUMNS)


def parse_memory(poll_responses: DataFrame, devices: DataFrame) -> DataFrame:
    """One parsed row per answered memory poll with its fault."""
    polls = pg.with_page_time(pg.landed(poll_responses, pg.ENDPOINT_MEMORY)
                              .where(F.col("ok")), devices)
    polls = polls.withColumn("free_memory", pg.memory_value(F.col("body")))
    fault = F.when(F.col("free_memory").isNull(), F.lit(pg.BAD_LINE))
    return polls.select("device_id", F.coalesce(F.col("page_ts"), F.col("polled_at")).alias("ts"), "free_memory",
                        "batch_id", F.lit(0).alias("line_no"), F.col("body").alias("raw"), fault.alias("fault"))


def derive_utc_offset(hour_local, hour_utc):
    """Whole-hour UTC offset from a (local, UTC) hour pair; both 12 and -12 stay."""
    d = hour_local - hour_utc
    return F.when(d > 12, d - 24).when(d < -12, d + 24).otherwise(d)


HOURLY_FIELDS = ["hour_utc", "hour_local", "mah_avg", "mah_total", "sample_count", "mah_max", "mah_min"]


def hourly_snapshots(poll_responses: DataFrame, devices: DataFrame) -> DataFrame:
    """Parsed hour-of-day lines of ok hourly pages, with validity, tz and polled_at."""
    polls = (pg.landed(poll_responses, pg.ENDPOINT_HOURLY).where(F.col("ok") & F.col("body").isNotNull())
             .join(pg.device_zones(devices), "device_id", "left"))
    return pg.explode_ring(polls.select("device_id", "batch_id", "polled_at", "tz", "body"), 7, HOURLY_FIELDS,
                           ["int", "int", "int", "bigint", "bigint", "int", "int"]).drop("body")


def ingest_hourly(poll_responses: DataFrame, devices: DataFrame) -> Ingest:
    """Fold cumulative hour-of-day snapshots into per-generation increments.

    The logger reports totals since boot. Per device and UTC hour, in poll
    order, a falling count is a reset and starts a new generation; each
    snapshot contributes its difference from the previous one (or its whole
    value after a reset). Increments are summed by generation and by the
    poll's local month.
    """
    lines = hourly_snapshots(poll_responses, devices)
    faulty = lines.where(~F.col("valid")).withColumn("reason", F.lit(pg.BAD_LINE))
    return Ingest(fold_hourly(lines.where(F.col("valid"))), rejects_of(faulty, pg.ENDPOINT_HOURLY))


def fold_hourly(snaps: DataFrame) -> DataFrame:
    """Per-generation bins from valid snapshot lines (device_id, batch_id, line_no, polled_at, tz, fields)."""
    w = Window.partitionBy("device_id", "hour_utc").orderBy("batch_id", "line_no")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_count = F.lag("sample_count").over(w)
    prev_total = F.lag("mah_total").over(w)
    snaps = (snaps.withColumn("_prev_count", prev_count).withColumn("_prev_total", prev_total)
             .withColumn("_reset", F.col("_prev_count").isNotNull() & (F.col("sample_count") < F.col("_prev_count"))))
    fresh = F.col("_prev_count").isNull() | F.col("_reset")
    snaps = (snaps.withColumn("generation", F.sum(F.col("_reset").cast("long")).over(upto))
             .withColumn("inc_total", F.when(fresh, F.col("mah_total")).otherwise(F.col("mah_total") - F.col("_prev_total")))
             .withColumn("inc_count", F.when(fresh, F.col("sample_count"))
                         .otherwise(F.col("sample_count") - F.col("_prev_count")))
             .withColumn("for_month", F.month(local_wall(F.col("polled_at"), F.coalesce(F.col("tz"), F.lit("UTC"))))))
    bins = (snaps.groupBy("device_id", "hour_utc", "generation", "for_month")
            .agg(F.sum("inc_total").alias("mah_total"), F.sum("inc_count").alias("sample_count"),
                 F.max(F.struct("batch_id", "line_no", "hour_local")).alias("_latest"))
            .where(F.col("sample_count") > 0))
    return bins.select("device_id", "hour_utc", "generation", "for_month",
                       F.col("_latest.hour_local").alias("hour_local"),
                       derive_utc_offset(F.col("_latest.hour_local"), F.col("hour_utc")).alias("timezone"),
                       "mah_total", "sample_count",
                       round_ratio(F.col("mah_total"), F.col("sample_count")).cast("int").alias("mah_avg"))


CLOCK_COLUMNS = ["device_id", "batch_id", "ts", "first_sync_epoch", "last_sync_ts", "last_sync_epoch",
                 "last_client_ip", "last_served_ts", "served_count", "drift_b", "drift_m_numerator",
                 "drift_m_denominator", "current_est_drift"]
_DRIFT_MODEL = r"^(-?\d+)\s*\+\s*\(rtc elapsed\)\s*\*\s*\((-?\d+)\s*/\s*(-?\d+)\)$"


def _nonzero(c):
    return F.when(c != 0, c)


def ingest_clock(poll_responses: DataFrame, devices: DataFrame) -> Ingest:
    """Clock-status pages to one row of sync times, served-client details and the drift model.

    A page with an unreadable time is ``unable to parse``; one without the drift model is ``bad line``.
    """
    return _split(parse_clock(poll_responses, devices).withColumn("reason", F.col("fault")), pg.ENDPOINT_CLOCK, CLOCK_COLUMNS)


def parse_clock(poll_responses: DataFrame, devices: DataFrame) -> DataFrame:
    """One parsed row per answered clock poll with its fault."""
    polls = pg.with_page_time(pg.landed(poll_responses, pg.ENDPOINT_CLOCK).where(F.col("ok")), devices)
    polls = polls.withColumn("_labels", pg.label_entries(F.col("body")))
    text = {k: pg.label_value(F.col("_labels"), label) for k, label in pg.CLOCK_LABELS.items()}
    model = text["drift_model"]

    def as_long(k):
        return text[k].try_cast("bigint")

    parsed = polls.select(
        "device_id", "batch_id", F.lit(0).alias("line_no"), F.col("body").alias("raw"), F.col("page_ts").alias("ts"),
        _nonzero(as_long("first_sync_epoch")).alias("first_sync_epoch"),
        text["last_sync_ts"].alias("_last_sync_text"), "tz", "polled_at",
        _nonzero(as_long("last_sync_epoch")).alias("last_sync_epoch"),
        text["last_client_ip"].alias("last_client_ip"),
        from_epoch(_nonzero(as_long("last_served_ts"))).alias("last_served_ts"),
        as_long("served_count").alias("served_count"),
        F.when(model.rlike(_DRIFT_MODEL), F.regexp_extract(model, _DRIFT_MODEL, 1).try_cast("bigint")).alias("drift_b"),
        F.when(model.rlike(_DRIFT_MODEL), F.regexp_extract(model, _DRIFT_MODEL, 2).try_cast("bigint"))
        .alias("drift_m_numerator"),
        F.when(model.rlike(_DRIFT_MODEL), F.regexp_extract(model, _DRIFT_MODEL, 3).try_cast("bigint"))
        .alias("drift_m_denominator"),
        as_long("current_est_drift").alias("current_est_drift"))
    has_model = (F.col("drift_b").isNotNull() & F.col("drift_m_numerator").isNotNull()
                 & F.col("drift_m_denominator").isNotNull())
    fault = F.when(F.col("ts").isNull(), F.lit(pg.UNREADABLE)).when(~has_model, F.lit(pg.BAD_LINE))
    parsed = with_local_text_time(parsed.withColumn("fault", fault), F.col("_last_sync_text"), F.col("tz"),
                                  F.col("polled_at"), "last_sync_ts")
    return parsed.select(*CLOCK_COLUMNS, "line_no", "raw", "fault")


def drift_slots(poll_responses: DataFrame) -> DataFrame:
    """Drift-ring slots of ok clock pages: (device_id, batch_id, sample, first_sync_epoch, expected, actual)."""
    return drift_lines(poll_responses).drop("polled_at")


def drift_lines(poll_responses: DataFrame) -> DataFrame:
    """The slots of :func:`drift_slots` with the time of their poll."""
    polls = pg.landed(poll_responses, pg.ENDPOINT_CLOCK).where(F.col("ok") & F.col("body").isNotNull())
    lines = pg.body_lines(F.col("body"))
    header = F.array_position(F.transform(lines, lambda x: F.trim(x).startswith("#,")), True)
    pattern = pg.int_fields_pattern(3)
    first_sync = F.regexp_extract(F.col("body"), r"First NTP sync epoch\s*=\s*(-?\d+)", 1).try_cast("bigint")
    rows = polls.select("device_id", "batch_id", "polled_at", first_sync.alias("first_sync_epoch"),
                        header.alias("_header"), F.posexplode(lines).alias("_pos", "_line"))
    text = F.trim(F.col("_line"))
    rows = rows.where((F.col("_header") > 0) & (F.col("_pos") + 1 > F.col("_header")) & text.rlike(pattern))
    rows = rows.select("device_id", "batch_id", "polled_at", "first_sync_epoch",
                       F.regexp_extract(text, pattern, 1).try_cast("int").alias("sample"),
                       F.regexp_extract(text, pattern, 2).try_cast("bigint").alias("expected_elapsed_rtc_sec"),
                       F.regexp_extract(text, pattern, 3).try_cast("bigint").alias("actual_elapsed_ntp_sec"))
    return rows.where(F.col("sample").isNotNull() & (F.col("expected_elapsed_rtc_sec") != 0)
                      & (F.col("actual_elapsed_ntp_sec") != 0))


def drift_slot_versions(poll_responses: DataFrame) -> DataFrame:
    """Keep a drift slot when it is new or its values changed since its last kept version."""
    return slot_versions(drift_slots(poll_responses))


def slot_versions(slots: DataFrame) -> DataFrame:
    """Changed-slot filter over parsed drift slots, per device and slot in batch order."""
    w = Window.partitionBy("device_id", "sample").orderBy("batch_id")
    same = F.lit(True)
    for c in ("first_sync_epoch", "expected_elapsed_rtc_sec", "actual_elapsed_ntp_sec"):
        same = same & F.col(c).eqNullSafe(F.lag(c).over(w))
    first = F.row_number().over(w) == 1
    return (slots.withColumn("_keep", first | ~same).where("_keep").drop("_keep")
            .select("device_id", "batch_id", "sample", "first_sync_epoch", "expected_elapsed_rtc_sec",
                    "actual_elapsed_ntp_sec"))


def parse_adc_page(poll_responses: DataFrame) -> DataFrame:
    """Analog-input pages to one row per (device_id, batch_id, input_no); first occurrence wins."""
    polls = pg.landed(poll_responses, pg.ENDPOINT_ADC).where(F.col("ok") & F.col("body").isNotNull())
    rows = polls.select("device_id", "batch_id", "polled_at",
                        F.posexplode(pg.adc_inputs(F.col("body"))).alias("pos", "kv"))
    rows = rows.select("device_id", "batch_id", "polled_at", "pos",
                       F.col("kv.n").try_cast("int").alias("input_no"), F.col("kv.v").try_cast("int").alias("adc"))
    first = (rows.where(F.col("input_no").isNotNull() & F.col("adc").isNotNull())
             .groupBy("device_id", "batch_id", "input_no")
             .agg(F.min(F.struct("pos", "adc", "polled_at")).alias("w")))
    return first.select("device_id", "batch_id", "w.polled_at", "input_no", "w.adc")


def parse_hourly(poll_responses: DataFrame, devices: DataFrame) -> DataFrame:
    """Hour-of-day lines with their fault; they compete for no time."""
    fault = F.when(~F.col("valid"), F.lit(pg.BAD_LINE))
    return hourly_snapshots(poll_responses, devices).withColumns({"ts": F.lit(None).cast("timestamp"), "fault": fault}).drop("valid")


def parse_all(poll_responses: DataFrame, devices: DataFrame) -> dict[str, DataFrame]:
    """The parsed lines and pages of each page kind that loads store."""
    return {pg.ENDPOINT_HISTORY: parse_history(poll_responses), pg.ENDPOINT_INSTANT: parse_instant(poll_responses, devices),
            pg.ENDPOINT_MEMORY: parse_memory(poll_responses, devices), pg.ENDPOINT_HOURLY: parse_hourly(poll_responses, devices),
            pg.ENDPOINT_CLOCK: parse_clock(poll_responses, devices)}


def claims(parsed: dict[str, DataFrame]) -> DataFrame:
    """Every line and page that a load could refuse: the parsed columns with endpoint and is_outage.

    Snapshot lines and clock pages never compete for a time, so only the faulty ones are here.
    """
    out = None
    for endpoint, rows in parsed.items():
        if endpoint in (pg.ENDPOINT_HOURLY, pg.ENDPOINT_CLOCK):
            rows = rows.where("fault is not null")
        outage = F.col("is_outage") if endpoint == pg.ENDPOINT_INSTANT else F.lit(False).alias("is_outage")
        rows = rows.select(*PARSED_COLUMNS, F.lit(endpoint).alias("endpoint"), outage)
        out = rows if out is None else out.unionByName(rows)
    return out


def judge_claims(found: DataFrame, readings: DataFrame, *more: str) -> DataFrame:
    """The rejected ones of :func:`claims`, as quarantine rows; stored readings count as known ring times."""
    known = readings.select("device_id", "ts", F.lit(pg.ENDPOINT_HISTORY).alias("endpoint"))
    return rejects_of(judge(found, known, ("device_id", "endpoint", "ts")), None, *more)


def all_rejects(poll_responses: DataFrame, readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Rejected lines and polls of every ingest pipeline, one row each."""
    return judge_claims(claims(parse_all(poll_responses, devices)), readings)


def quarantine_report(poll_responses: DataFrame, readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Rejections per page kind and reason: count, distinct devices, first and last batch."""
    return (all_rejects(poll_responses, readings, devices)
            .groupBy("endpoint", "reason")
            .agg(F.count(F.lit(1)).alias("rejected"), F.countDistinct("device_id").alias("devices"),
                 F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id")))
