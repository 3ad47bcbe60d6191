"""Sinks: per-device JSON feeds, date-partitioned appends and versioned table copies.

A feed is one JSON array per device, ordered, with NULL fields written as JSON
nulls. Arrays are assembled per device with ``collect_list`` after a shuffle on
device_id, so each device's feed is built by one task and Spark's driver never
sees the rows; feeds are bounded by their top-k or by the days in the report.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

JSON_OPTIONS = {"ignoreNullFields": "false"}


def feed_rows(df: DataFrame, order: list[Column], columns: list[str] | None = None,
              descending: bool = False, sentinel: bool = False) -> DataFrame:
    """(device_id, feed): each device's rows as one JSON array ordered by ``order``.

    ``sentinel`` appends a trailing ``null`` element, which some chart pages
    expect at the end of a feed.
    """
    columns = columns or [c for c in df.columns if c != "device_id"]
    keyed = df.select("device_id", F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)]).alias("_k"),
                      F.struct(*columns).alias("_row"))
    arr = F.sort_array(F.collect_list(F.struct("_k", "_row")), asc=not descending)
    out = keyed.groupBy("device_id").agg(arr.alias("_a"))
    text = F.to_json(F.transform(F.col("_a"), lambda x: x["_row"]), JSON_OPTIONS)
    out = out.select("device_id", text.alias("feed"))
    if sentinel:
        body = F.expr("substring(feed, 1, length(feed) - 1)")
        closed = F.when(F.col("feed") == "[]", F.lit("[null]")).otherwise(F.concat(body, F.lit(",null]")))
        out = out.select("device_id", closed.alias("feed"))
    return out


def write_feeds(feeds: DataFrame, path: str) -> None:
    """Write (device_id, feed) as one text file per device under ``path/device_id=<id>/``; ``path`` must be new."""
    # Feeds are small but each is a file of its own: Spark would merge them into one task that writes file after file.
    # A number of partitions and a key of their own keep them apart.
    tasks = int(feeds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    feeds.repartition(tasks, F.hash("device_id")).write.mode("errorifexists").partitionBy("device_id").text(path)


def read_feed(spark, path: str, schema: str) -> DataFrame:
    """Read feeds back: whole-file text parsed as a JSON array of ``schema`` rows, exploded."""
    files = spark.read.option("wholetext", "true").text(path)
    arr = F.from_json(F.col("value"), f"array<struct<{schema}>>")
    return files.select("device_id", F.explode(arr).alias("r")).where(F.col("r").isNotNull()).select(
        "device_id", "r.*")


def read_store(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet rows under ``path``; none before anything was written. An unreadable store is an error."""
    try:
        # by name, as the folders add a column of their own
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def discard(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job wrote itself and needs no more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def append_table(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Append rows to a stored table, partitioned (typically by date) for pruning."""
    df.write.mode("append").partitionBy(*partition_cols).parquet(path)


def write_version(df: DataFrame, base: str, version: str, partition_cols: list[str] | None = None) -> str:
    """Write ``df`` as a new version ``base/version=<version>``; an existing version is never overwritten."""
    path = os.path.join(base, f"version={version}")
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
    return path


def export_profile(overall: DataFrame, grid: DataFrame) -> DataFrame:
    """(device_id, feed): the overall hour-of-day profile, then 12 arrays of 24 hourly cells.

    ``overall`` has hour_utc, hour_local, mah_avg, mah_total, sample_count;
    ``grid`` has for_month, hour_utc, hour_local, solar_mah_avg, mah_avg,
    mah_total, sample_count. Hour labels are strings as the chart expects.
    """
    first = (overall.select("device_id", F.lit(None).cast("int").alias("for_month"),
                            F.col("hour_utc").cast("string").alias("hour_utc"), "hour_local",
                            "mah_avg", "mah_total", "sample_count", F.col("hour_utc").alias("_h"))
             .groupBy("device_id")
             .agg(F.sort_array(F.collect_list(F.struct("_h", F.struct("for_month", "hour_utc", "hour_local",
                                                                      "mah_avg", "mah_total", "sample_count")
                                                       .alias("r")))).alias("_a"))
             .select("device_id", F.to_json(F.transform("_a", lambda x: x["r"]), JSON_OPTIONS).alias("overall")))
    months = (grid.groupBy("device_id", "for_month")
              .agg(F.sort_array(F.collect_list(F.struct(
                  F.col("hour_utc").alias("_h"),
                  F.struct("for_month", F.col("hour_utc").cast("string").alias("hour_utc"), "hour_local",
                           "solar_mah_avg", "mah_avg", "mah_total", "sample_count").alias("r")))).alias("_a"))
              .select("device_id", "for_month", F.to_json(F.transform("_a", lambda x: x["r"]), JSON_OPTIONS)
                      .alias("m"))
              .groupBy("device_id")
              .agg(F.sort_array(F.collect_list(F.struct("for_month", "m"))).alias("_ms"))
              .select("device_id", F.concat_ws(",", F.transform("_ms", lambda x: x["m"])).alias("months")))
    return (first.join(months, "device_id", "full")
            .select("device_id", F.concat(F.lit("["), F.coalesce(F.col("overall"), F.lit("[]")), F.lit(","),
                                          F.coalesce(F.col("months"), F.lit("")), F.lit("]")).alias("feed")))
