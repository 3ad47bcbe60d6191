"""Streaming scans of stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offgrid.sources.tables import SCHEMAS, table_path


def is_single_file(spark: SparkSession, path: str, schema) -> bool:
    """Whether ``path`` is one Parquet file rather than a folder, from Spark's own file listing."""
    files = spark.read.schema(schema).parquet(path).inputFiles()
    leaf = path.rstrip("/").rsplit("/", 1)[-1]
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + leaf)


def table_stream(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the files of one table: a folder of Parquet files, or a single ``<name>.parquet`` file.

    A file source streams folders, so a single file is streamed from its parent
    folder with a file-name filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if not is_single_file(spark, path, SCHEMAS[name]):
        return reader.parquet(path)
    parent, leaf = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", leaf).parquet(parent)


def run_available(writer, checkpoint: str, timeout_s: int | None = None):
    """Start a writer over everything available now and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception():
        raise query.exception()
    return query
