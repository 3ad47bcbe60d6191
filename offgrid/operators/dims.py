"""Dimensions of the fleet, reduced to the columns that joins need; Spark's statistics choose the join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def device_zones(devices: DataFrame) -> DataFrame:
    """(device_id, tz) for the devices that have a zone."""
    return devices.select("device_id", "tz").where(F.col("tz").isNotNull())


def device_capacity(devices: DataFrame, default_mah: int = 300_000) -> DataFrame:
    """(device_id, cap): nominal capacity, ``default_mah`` when unknown."""
    return devices.select("device_id", F.coalesce(F.col("capacity_mah"), F.lit(default_mah)).cast("long").alias("cap"))
