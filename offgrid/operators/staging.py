"""The staged tables and their weekly prune.

Everything that the loads read from landed pages is staged first: ring lines, hourly snapshot lines and drift slots
one by one, other pages as a whole. Every Tuesday at 02:30 UTC each staged table is cut down to its newest rows. Accepted
ring lines and all drift slots stay, as later loads compare with them.

Rows are ordered by (batch_id, device_id, line_no). The oldest row to keep is looked for step by step, in the day, the
poll second, the device and the line that holds it, so a table is never sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offgrid.operators import ingest
from offgrid.sources import pages as pg

KEEP = 144_000
WEEK_S = 7 * 86_400
# Tuesday 1970-01-06 02:30 UTC
FIRST_PRUNE_S = 5 * 86_400 + 9_000
ORDER = ["batch_id", "device_id", "line_no"]
WHOLE_PAGES = {"memory": pg.ENDPOINT_MEMORY, "instant": pg.ENDPOINT_INSTANT, "clock": pg.ENDPOINT_CLOCK}


def week_of(polled_at: Column) -> Column:
    """Number of the first weekly prune after a time; it is the first to see what was polled then."""
    return (F.floor((F.unix_micros(polled_at) - FIRST_PRUNE_S * 1_000_000) / (WEEK_S * 1_000_000)) + 1).cast("int")


def staged_rows(poll_responses: DataFrame, readings: DataFrame, devices: DataFrame) -> DataFrame:
    """All staged rows: stage, device_id, batch_id, line_no, polled_at, raw (line or page) and reason.

    ``reason`` says why a ring or snapshot line was rejected; it is NULL for accepted ones and for everything else.
    Empty slots and failed polls are not staged. A response landed twice counts once.
    """
    columns = ["device_id", "batch_id", "line_no", "polled_at", "raw", "reason"]
    none = F.lit(None).cast("string")
    hourly = ingest.hourly_snapshots(poll_responses, devices)
    slots = ingest.drift_lines(poll_responses)
    slots = slots.withColumns({"line_no": F.col("sample"), "reason": none, "raw": F.concat_ws(
        ",", "sample", "expected_elapsed_rtc_sec", "actual_elapsed_ntp_sec")})
    tables = {"history": ingest.judged_history(poll_responses, readings),
              "hourly": hourly.withColumn("reason", F.when(~F.col("valid"), F.lit(pg.BAD_LINE))),
              "drift_slots": slots}
    for stage, endpoint in WHOLE_PAGES.items():
        tables[stage] = (pg.landed(poll_responses, endpoint).where("ok")
                         .withColumns({"line_no": F.lit(0), "raw": F.col("body"), "reason": none}))
    out = None
    for stage, rows in tables.items():
        rows = rows.select(F.lit(stage).alias("stage"), *columns)
        out = rows if out is None else out.unionByName(rows)
    return out


def _removable() -> Column:
    return (F.col("stage") != "drift_slots") & ((F.col("stage") != "history") | F.col("reason").isNotNull())


def oldest_kept(staged: DataFrame, keep: int) -> DataFrame:
    """(stage, week, batch_id, device_id, line_no): the row with exactly ``keep`` later ones among those seen by each week.

    ``staged`` has ``week``, the first prune that sees a row. Weeks in which a table gained no rows, or holds too few, have no row.
    """
    day = F.call_function("div", F.col("batch_id"), F.lit(86_400))
    rows = staged.select("stage", "week", day.alias("day"), *ORDER)
    found, place = None, []
    for level in ["day", *ORDER]:
        if found is None:
            counts = rows.groupBy("stage", "week", level).agg(F.count(F.lit(1)).alias("n"))
            prunes = rows.select("stage", F.col("week").alias("prune")).distinct().withColumn("left", F.lit(keep).cast("long"))
            within = counts.join(prunes, "stage")
        else:
            # at most one place for each table and week
            within = rows.join(F.broadcast(found), ["stage", *place]).withColumn("n", F.lit(1))
        newer = Window.partitionBy("stage", "prune").orderBy(F.col(level).desc())
        upto = F.sum("n").over(newer.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        found = (within.where("week <= prune").groupBy("stage", "prune", "left", *place, level).agg(F.sum("n").alias("n"))
                 .withColumn("upto", upto).where("upto > left and upto - n <= left")
                 .withColumn("left", F.col("left") - F.col("upto") + F.col("n")).drop("upto", "n"))
        place.append(level)
    return found.select("stage", F.col("prune").alias("week"), *ORDER)


def with_removal(staged: DataFrame, keep: int = KEEP) -> DataFrame:
    """``staged`` (with ``week``) and ``removed_in``: the weekly prune that removes the row, NULL if none does.

    A prune counts all it sees, rows that earlier prunes removed included, so its oldest row to keep only moves
    forward and what is removed stays so.
    """
    day = F.call_function("div", F.col("batch_id"), F.lit(86_400))
    by_week = Window.partitionBy("stage").orderBy("week")
    cuts = oldest_kept(staged, keep).select("stage", "week", F.struct(*ORDER).alias("oldest"), day.alias("until"),
                                            F.lag(day).over(by_week).alias("since"))
    # the first cut that a row falls under lies on its day or is the first one after it: few to look through for each row
    days = staged.select("stage", day.alias("day")).distinct()
    near = F.coalesce(F.col("since") <= F.col("day"), F.lit(True)) & (F.col("day") <= F.col("until"))
    cuts = (days.join(F.broadcast(cuts), "stage").where(near).groupBy("stage", "day")
            .agg(F.sort_array(F.collect_list(F.struct("week", "oldest"))).alias("cuts")))
    over = F.try_element_at(F.filter("cuts", lambda c: c["oldest"] > F.struct(*ORDER)), F.lit(1))["week"]
    removed = F.when(_removable() & over.isNotNull(), F.greatest("week", over))
    # one row per staged table and day
    return (staged.withColumn("day", day).join(F.broadcast(cuts), ["stage", "day"], "left")
            .select(*staged.columns, removed.alias("removed_in")))


def weekly_totals(counts: DataFrame) -> DataFrame:
    """pruned_at, rows_before and rows_after of every weekly prune, all tables together.

    ``counts`` has week, removed_in and the ``count`` of such rows. One row per week from the first to the last that
    sees new rows, quiet ones included.
    """
    changes = (counts.withColumnRenamed("count", "n")
               .select(F.explode(F.array(
                   F.struct("week", F.col("n").alias("added"), F.lit(0).cast("long").alias("removed")),
                   F.struct(F.col("removed_in").alias("week"), F.lit(0).cast("long").alias("added"), F.col("n").alias("removed"))))
                   .alias("c")).select("c.*").where("week is not null"))
    weeks = changes.agg(F.min("week").alias("a"), F.max("week").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("week"))
    by_week = (weeks.join(changes, "week", "left").groupBy("week")
               .agg(F.coalesce(F.sum("added"), F.lit(0)).alias("added"), F.coalesce(F.sum("removed"), F.lit(0)).alias("removed")))
    # one row per week
    upto = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.sum(F.col("added") - F.col("removed")).over(upto)
    return by_week.select(F.timestamp_seconds(F.col("week").cast("long") * WEEK_S + FIRST_PRUNE_S).alias("pruned_at"),
                          (after + F.col("removed")).alias("rows_before"), after.alias("rows_after"))


def prune(staged: DataFrame, keep: int = KEEP) -> DataFrame:
    """``staged`` after one prune that sees all of it."""
    now = with_removal(staged.withColumn("week", F.lit(0)), keep)
    return now.where("removed_in is null").select(*staged.columns)


def totals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of each staged table before and after a prune, and how many of them are rejected lines."""
    def count(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("stage").agg(F.count(F.lit(1)).alias(f"rows_{name}"), F.count("reason").alias(f"rejected_{name}"))
    names = ["rows_before", "rows_after", "rejected_before", "rejected_after"]
    return (count(before, "before").join(count(after, "after"), "stage", "left")
            .select("stage", *[F.coalesce(n, F.lit(0)).alias(n) for n in names]))
