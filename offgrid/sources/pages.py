"""Parsers for landed poll responses: one expression per page kind, all JVM-side.

A logger answers each poll with a small text page whose lines end in CRLF (a
few in LF only). Every page starts ``<!DOCTYPE HTML><html>`` + local page time
+ ``<br />`` and ends with ``</html>``. Bodies are split with ``split`` and read
with regular expressions and ``try_cast``, so a malformed line never fails a
job: it parses to NULL and is quarantined with a reason.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offgrid.functions import from_epoch, with_local_text_time
from offgrid.operators.dims import device_zones

ENDPOINT_HISTORY = "powerhistory"
ENDPOINT_INSTANT = "powermeter"
ENDPOINT_MEMORY = "memory"
ENDPOINT_HOURLY = "hourly"
ENDPOINT_CLOCK = "ntp"
ENDPOINT_ADC = "adc"

# Rejection reasons written to quarantine.
BAD_LINE = "bad line"
BAD_TIME = "bad time"
UNREADABLE = "unable to parse"
ALREADY_EXISTS = "record already exists"

# Categories of the live-value page: page label, output column, type, unit.
INSTANT_CATEGORIES = [
    ("SystemVoltage", "system_mv", "int", "mV"),
    ("BatteryRate", "battery_ma", "int", "mA"),
    ("BatteryNetCharge", "net_mah", "bigint", "mAh"),
    ("SolarStatus", "solar_mv", "int", "mV"),
    ("SolarSupply", "solar_ma", "int", "mA"),
    ("EstFullCapacity", "est_capacity_mah", "int", "mAh"),
    ("EstAvailCapacity", "est_available_mah", "int", "mAh"),
]

# Labels of the clock-status page, in page order.
CLOCK_LABELS = {
    "first_sync_epoch": "First NTP sync epoch",
    "last_sync_ts": "Local time of last outgoing NTP sync request",
    "last_sync_epoch": "Unix Epoch calculated",
    "last_client_ip": "Last outgoing NTP sync response sent to IP",
    "last_served_ts": "Last outgoing NTP sync response sent epoch value",
    "served_count": "Number of NTP requests served",
    "drift_model": "Adjustments to RTC",
    "current_est_drift": "Current drift adjustment to outgoing NTP response",
}

_INT = r"(-?\d+)"


def landed(poll_responses: DataFrame, endpoint: str) -> DataFrame:
    """Responses of one page kind; a response landed twice counts once.

    Copies of a (device_id, endpoint, batch_id) are identical, so a plain
    ``distinct`` (a hash aggregate with a map-side step) removes them.
    """
    return poll_responses.where(F.col("endpoint") == endpoint).distinct()


def body_lines(body: Column) -> Column:
    """The body split on CRLF or LF."""
    return F.split(body, r"\r?\n")


def ring_lines(body: Column, skip: int = 2) -> Column:
    """Data lines: after the first ``skip`` lines, without blank and ``</html>`` lines."""
    lines = body_lines(body)
    rest = F.slice(lines, skip + 1, F.greatest(F.size(lines) - skip, F.lit(0)))
    return F.filter(rest, lambda x: (F.trim(x) != "") & (F.trim(x) != "</html>"))


def int_fields_pattern(n: int) -> str:
    """A line of ``n`` comma-terminated integers followed by ``<br />``."""
    return "^" + ",".join([_INT] * n) + r",<br />$"


def page_time_text(body: Column) -> Column:
    """The page time text between ``<html>`` and the first ``<br``."""
    return F.regexp_extract(body, r"<html>(.*?)<br", 1)


def with_page_time(polls: DataFrame, devices: DataFrame) -> DataFrame:
    """Add tz and page_ts: the page time read in the device's zone (NULL when unreadable)."""
    zones = device_zones(devices)
    out = polls.join(zones, "device_id", "left")
    return with_local_text_time(out, page_time_text(F.col("body")), F.col("tz"), F.col("polled_at"), "page_ts")


def explode_ring(polls: DataFrame, n_fields: int, names: list[str], types: list[str]) -> DataFrame:
    """One row per data line with line_no (1-based), raw text and typed fields.

    ``valid`` is true when the trimmed line is ``n_fields`` integers and every
    field fits its type.
    """
    pattern = int_fields_pattern(n_fields)

    # cut before the lines become rows, so that each is matched once however many columns and filters use it
    def cut(line):
        text = F.trim(line)
        return F.struct(line.alias("raw"), F.when(text.rlike(pattern), F.split(text, ",")).alias("fields"))
    rows = polls.select("*", F.posexplode(F.transform(ring_lines(F.col("body")), cut)).alias("pos", "_line"))
    fields = {name: F.col("_line.fields")[i].try_cast(t) for i, (name, t) in enumerate(zip(names, types))}
    valid = F.lit(True)
    for c in fields.values():
        valid = valid & c.isNotNull()
    return (rows.withColumns({"raw": F.col("_line.raw"), "line_no": (F.col("pos") + 1).cast("int"), **fields, "valid": valid})
            .drop("pos", "_line"))


def history_lines(poll_responses: DataFrame) -> DataFrame:
    """Ring lines of ok history pages: device_id, batch_id, polled_at, line_no, raw, valid, epoch and measures."""
    polls = landed(poll_responses, ENDPOINT_HISTORY).where(F.col("ok") & F.col("body").isNotNull())
    names = ["epoch", "battery_ma", "system_mv", "solar_ma", "solar_mv"]
    lines = explode_ring(polls.select("device_id", "batch_id", "polled_at", "body"), 5, names,
                         ["bigint", "int", "int", "int", "int"])
    # an epoch that is no time makes a bad line
    lines = lines.drop("body").withColumn("ts", F.when(F.col("valid"), from_epoch(F.col("epoch"))))
    return lines.withColumn("valid", F.col("valid") & F.col("ts").isNotNull())


_CATEGORY_LINE = r"^[^,]*,[A-Za-z]+,-?\d+,[^,]*,<br />$"


def category_entries(body: Column) -> Column:
    """(category, value text) of each complete ``time,Category,value,unit,<br />`` line."""
    lines = F.filter(body_lines(body), lambda x: F.trim(x).rlike(_CATEGORY_LINE))
    fields = F.transform(lines, lambda x: F.split(x, ","))
    return F.transform(fields, lambda f: F.struct(f[1].alias("k"), f[2].alias("v")))


def category_value(entries: Column, label: str, cast: str) -> Column:
    """Value of the first complete line of ``label``; NULL if missing, cut off or out of range."""
    match = F.filter(entries, lambda e: e["k"] == label)
    return F.try_element_at(match, F.lit(1))["v"].try_cast(cast)


def memory_value(body: Column) -> Column:
    """Free bytes: the integer line after the ``free memory=`` line, itself ended by a line break."""
    return F.regexp_extract(body, r"free memory=[^\n]*\n[ \t]*" + _INT + r"[ \t]*\r?\n", 1).try_cast("int")


def label_entries(body: Column) -> Column:
    """(label, value) of each ``label=value`` line; the value loses a trailing ``,`` and ``<br />``."""
    lines = F.filter(body_lines(body), lambda x: x.contains("="))

    def entry(x):
        value = F.regexp_extract(x, r"^[^=]*=(.*)$", 1)
        value = F.regexp_replace(value, r"\s*(<br\s*/?>)?\s*$", "")
        value = F.trim(F.regexp_replace(value, r",\s*$", ""))
        return F.struct(F.trim(F.substring_index(x, "=", 1)).alias("k"), value.alias("v"))
    return F.transform(lines, entry)


def label_value(entries: Column, label: str) -> Column:
    """Value of the first entry whose label starts with ``label``; NULL when absent."""
    match = F.filter(entries, lambda e: e["k"].startswith(label))
    return F.try_element_at(match, F.lit(1))["v"]


def adc_inputs(body: Column) -> Column:
    """Array of (input_no, adc) for each complete ``analog input N is V<br`` occurrence, in page order."""
    pattern = r"analog input " + _INT + r" is " + _INT + r"<br"
    nums = F.regexp_extract_all(body, F.lit(pattern), F.lit(1))
    vals = F.regexp_extract_all(body, F.lit(pattern), F.lit(2))
    return F.arrays_zip(nums.alias("n"), vals.alias("v"))


def read_landed_pages(spark, path: str) -> DataFrame:
    """Read pages landed by a poller as one file per poll into the ``poll_responses`` shape.

    Layout: ``<path>/device_id=<id>/endpoint=<name>/batch_id=<poll epoch>/<file>``.
    Each file is read whole with the binary file source. A file whose name ends
    in ``.failed`` records a poll the logger did not answer (``ok`` false,
    ``body`` NULL; its content, such as the fetch error, is not kept). File
    sources skip empty files, so a failure marker must not be empty.
    ``polled_at`` is the poll epoch.
    """
    pages = (spark.read.format("binaryFile").option("basePath", path)
             .load(os.path.join(path, "device_id=*", "endpoint=*", "batch_id=*")))
    body = F.decode(F.col("content"), "UTF-8")
    answered = ~F.col("path").endswith(".failed")
    return pages.select(F.col("device_id").cast("bigint"), F.col("endpoint").cast("string"),
                        F.col("batch_id").cast("bigint"),
                        F.timestamp_seconds(F.col("batch_id").cast("bigint")).alias("polled_at"),
                        answered.alias("ok"), F.when(answered, body).alias("body"))

