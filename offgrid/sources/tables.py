"""Explicit schemas for the stored tables and a loader that applies them.

Every table is keyed by ``device_id``. Reading with a declared schema keeps the
scan's column pruning and filter pushdown and fails fast on a drifted file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "devices": T.StructType([
        T.StructField("device_id", T.LongType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("tz", T.StringType()),
        T.StructField("capacity_mah", T.LongType()),
        T.StructField("commissioned_at", T.TimestampType()),
        T.StructField("firmware", T.StringType()),
    ]),
    "sensor_calibration": T.StructType([
        T.StructField("device_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("offset_mv", T.IntegerType()),
        T.StructField("bn", T.LongType()),
        T.StructField("bd", T.LongType()),
        T.StructField("a", T.LongType()),
        T.StructField("unit", T.StringType()),
    ]),
    "soc_curves": T.StructType([
        T.StructField("mode", T.StringType()),
        T.StructField("rate", T.IntegerType()),
        T.StructField("mv", T.ArrayType(T.IntegerType())),
    ]),
    "readings": T.StructType([
        T.StructField("device_id", T.LongType()),
        T.StructField("boot_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("battery_ma", T.IntegerType()),
        T.StructField("system_mv", T.IntegerType()),
        T.StructField("solar_ma", T.IntegerType()),
        T.StructField("solar_mv", T.IntegerType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
    ]),
    "poll_responses": T.StructType([
        T.StructField("device_id", T.LongType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("body", T.StringType()),
    ]),
    "clock_syncs": T.StructType([
        T.StructField("device_id", T.LongType()),
        T.StructField("boot_id", T.LongType()),
        T.StructField("rtc_epoch", T.LongType()),
        T.StructField("ntp_epoch", T.LongType()),
    ]),
    "adc_samples": T.StructType([
        T.StructField("device_id", T.LongType()),
        T.StructField("boot_id", T.LongType()),
        T.StructField("burst_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("sample_no", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("adc", T.IntegerType()),
    ]),
}

TABLES = tuple(SCHEMAS)


def table_path(base: str, name: str) -> str:
    """Location of a stored table: ``<base>/<name>.parquet`` (a file or a folder)."""
    return os.path.join(base, f"{name}.parquet")


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
