"""Maintenance: versioned snapshots, landed responses gathered in one table, and replica merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offgrid.functions import utc_wall
from offgrid.sources.sinks import append_table, read_store, write_version
from offgrid.sources.tables import load

SNAPSHOT_TABLES = ("readings", "devices", "sensor_calibration", "clock_syncs")


def snapshot_tables(spark: SparkSession, tables_dir: str, out_base: str, label: str,
                    names=SNAPSHOT_TABLES) -> DataFrame:
    """Copy each table to ``out_base/<name>/version=<label>`` (zstd) and report rows per copied table.

    A label that already exists fails instead of overwriting, so earlier
    snapshots never change. The counts are read from the copies themselves.
    """
    counts = None
    for name in names:
        path = write_version(load(spark, tables_dir, name), f"{out_base}/{name}", label)
        c = spark.read.parquet(path).groupBy().count().select(F.lit(name).alias("table_name"),
                                                              F.col("count").alias("rows"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def compact_responses(poll_responses: DataFrame, path: str) -> DataFrame:
    """Add landed responses to the table at ``path``, each distinct one once, and report its page kinds and days.

    The table is partitioned by page kind and UTC day. Responses that it has already are left out, so
    it does not matter how often, or in how many pieces, they are handed in. Returns, per page kind
    and day: ``landed`` rows handed in now, ``stored`` rows and the characters of their bodies.
    """
    spark, columns = poll_responses.sparkSession, poll_responses.columns
    day = F.to_date(utc_wall(F.col("polled_at"))).alias("day")
    new = poll_responses.subtract(read_store(spark, path, poll_responses.schema))
    append_table(new.select(*columns, F.col("endpoint").alias("kind"), day).hint("rebalance", "kind", "day"), path,
                 ["kind", "day"])
    landed = poll_responses.groupBy("endpoint", day).agg(F.count(F.lit(1)).alias("landed"))
    kept = (read_store(spark, path, poll_responses.schema).groupBy("endpoint", day)
            .agg(F.count(F.lit(1)).alias("stored"),
                 F.coalesce(F.sum(F.char_length("body").cast("long")), F.lit(0)).alias("body_chars")))
    return (kept.join(landed, ["endpoint", "day"], "left")
            .select("endpoint", "day", F.coalesce("landed", F.lit(0)).alias("landed"), "stored", "body_chars"))


def merge_replica(local: DataFrame, remote: DataFrame, keys=("device_id", "ts")) -> DataFrame:
    """The local history plus the replica's rows whose key the local store lacks.

    An anti join rather than "newer than the local maximum": a replica row
    filling a local gap is kept, and merging twice adds nothing.
    """
    extra = remote.join(local.select(*keys), list(keys), "left_anti")
    return local.unionByName(extra.select(*local.columns))
