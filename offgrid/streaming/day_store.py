"""Stream results kept up to date day by day.

Arriving rows are landed by UTC day. After each micro-batch only the device-days that it touched are computed anew, from
all rows landed for them, so late rows, wrong clocks and restarts give what one batch over everything would, and no run
reads days that did not change. Each micro-batch writes folders of its own, which a retry overwrites; of a device-day
computed several times the newest result counts.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offgrid.sources.sinks import read_store
from offgrid.streaming.sources import run_available

DAY_S = 86_400


def day_of(ts: Column, shift_s: int = 0) -> Column:
    """Days since 1970 of an instant, ``shift_s`` seconds earlier."""
    return F.floor((F.unix_seconds(ts) - shift_s) / DAY_S).cast("int")


def epoch_path(store: str, name: str, epoch: int) -> str:
    return os.path.join(store, name, f"epoch={epoch}")


def keep_days(stream: DataFrame, store: str, name: str, day: Column, summarize: Callable[[DataFrame], DataFrame],
              parse: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> DataFrame:
    """Run ``stream`` over everything available; return the newest ``summarize`` result of every device-day ever touched.

    What ``parse`` makes of each micro-batch is landed. ``summarize`` gets all landed rows of some device-days, with
    ``day``, and returns rows with device_id and day.
    """
    spark = stream.sparkSession
    landed_schema = T.StructType([*parse(spark.createDataFrame([], stream.schema)).schema, T.StructField("day", T.IntegerType())])
    result_schema = summarize(spark.createDataFrame([], landed_schema)).schema
    touched_schema = T.StructType([landed_schema["device_id"], landed_schema["day"]])
    landed, days, results = name, f"{name}_touched", f"{name}_results"

    def process(batch: DataFrame, epoch: int) -> None:
        # few files a day, also when a micro-batch holds years
        (parse(batch).withColumn("day", day).hint("rebalance", "day").write.mode("overwrite")
         .partitionBy("day").parquet(epoch_path(store, landed, epoch)))
        new = read_store(spark, epoch_path(store, landed, epoch), landed_schema)
        new.select("device_id", "day").distinct().write.mode("overwrite").parquet(epoch_path(store, days, epoch))
        touched = read_store(spark, epoch_path(store, days, epoch), touched_schema)
        # the days prune folders, the join keeps the devices concerned
        dates = [r.day for r in touched.select("day").distinct().collect()]
        rows = (read_store(spark, os.path.join(store, landed), landed_schema).where(F.col("day").isin(dates))
                .join(touched, ["device_id", "day"], "left_semi").select(*landed_schema.names))
        summarize(rows).write.mode("overwrite").parquet(epoch_path(store, results, epoch))

    run_available(stream.writeStream.foreachBatch(process), os.path.join(store, f"{name}_checkpoint"))

    def with_epoch(schema: T.StructType) -> T.StructType:
        return T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    newest = (read_store(spark, os.path.join(store, days), with_epoch(touched_schema))
              .groupBy("device_id", "day").agg(F.max("epoch").alias("epoch")))
    return (read_store(spark, os.path.join(store, results), with_epoch(result_schema))
            .join(newest, ["device_id", "day", "epoch"]).select(*result_schema.names))
