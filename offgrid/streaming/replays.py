"""Replay removal with bounded state.

A logger's ring repeats each line in every poll for a day. The state holds, per device, the lines that its polls of the last
25 hours brought, so it stays the size of the rings however long the stream runs. Its age is measured in poll times, not in
the device's own, so a wrong clock harms no one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offgrid.operators.readings import dedup_readings
from offgrid.sources.sinks import discard, read_store
from offgrid.streaming.day_store import epoch_path
from offgrid.streaming.sources import run_available

REMEMBER_S = 25 * 3600
STATE = "device_id long, ts timestamp, arrival struct<batch_id: long, line_no: int>, last_batch long"


def first_arrivals(stream: DataFrame, store: str, parse: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> DataFrame:
    """First arrival by (batch_id, line_no) of every (device_id, ts) in the ring lines that ``parse`` finds in a stream.

    Only lines that the state lacks, or that arrived earlier than the one it has, are stored. A line that comes back after
    its state expired is stored again and settled when the result is read, so the result is exact.
    """
    spark = stream.sparkSession
    key = ["device_id", "ts"]
    empty = spark.createDataFrame([], STATE)
    written: list[int] = []

    def process(polls: DataFrame, epoch: int) -> None:
        arrival = F.struct("batch_id", "line_no")
        state = read_store(spark, epoch_path(store, "state", epoch - 1), empty.schema)
        # written first, so that the pages are parsed once for all that follows
        offered = dedup_readings(parse(polls), None, F.max("batch_id").alias("last_batch"))
        offered.write.mode("overwrite").parquet(epoch_path(store, "offered", epoch))
        offered = read_store(spark, epoch_path(store, "offered", epoch), offered.schema)
        new = (offered.join(state.select(*key, "arrival"), key, "left")
               .where(F.col("arrival").isNull() | (arrival < F.col("arrival"))).select(*offered.drop("last_batch").columns))
        new.write.mode("overwrite").parquet(epoch_path(store, "rows", epoch))
        both = offered.select(*key, arrival.alias("arrival"), "last_batch").unionByName(state)
        seen = both.groupBy(*key).agg(F.min("arrival").alias("arrival"), F.max("last_batch").alias("last_batch"))
        newest = both.groupBy("device_id").agg(F.max("last_batch").alias("newest"))
        (seen.join(newest, "device_id").where(F.col("last_batch") > F.col("newest") - REMEMBER_S)
         .select(*empty.columns).write.mode("overwrite").parquet(epoch_path(store, "state", epoch)))
        discard(spark, epoch_path(store, "offered", epoch))
        written.append(epoch)
        # a retry of this micro-batch needs the state before it, none needs an older one
        while written[0] < epoch - 1:
            discard(spark, epoch_path(store, "state", written.pop(0)))

    run_available(stream.writeStream.foreachBatch(process), os.path.join(store, "rows_checkpoint"))
    return dedup_readings(read_store(spark, os.path.join(store, "rows"), parse(spark.createDataFrame([], stream.schema)).schema))
