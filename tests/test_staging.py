"""Weekly prunes of the staged tables against a plain replay, on made-up rows and on landed polls."""

import datetime as dt
import os
import random
import re
import tempfile

import pytest

from offgrid.operators import staging
from offgrid.plans import jobs
from tests.test_plans import plan_text

WEEK = dt.timedelta(days=7)
SCHEMA = "stage string, device_id long, batch_id long, line_no int, polled_at timestamp, reason string"


def replay(rows: list[tuple], keep: int) -> tuple[list[tuple], set]:
    """Totals per Tuesday 02:30, and the rows left in the end, by going through all prunes one after the other."""
    polled = [r[4] for r in rows]
    prune = dt.datetime(2025, 12, 30, 2, 30)
    while prune <= min(polled):
        prune += WEEK
    removed, totals = set(), []
    while True:
        seen = [r for r in rows if r[4] < prune]
        before = len([r for r in seen if r not in removed])
        for stage in {r[0] for r in seen}:
            table = sorted((r for r in seen if r[0] == stage), key=lambda r: (r[2], r[1], r[3]), reverse=True)
            old = table[keep + 1:]
            removed |= {r for r in old if stage not in ("history", "drift_slots") or (stage == "history" and r[5])}
        totals.append((prune, before, len([r for r in seen if r not in removed])))
        if prune > max(polled):
            return totals, set(rows) - removed
        prune += WEEK


@pytest.mark.parametrize("keep", [0, 7, 40, 1000])
def test_weekly_prunes_against_a_replay(spark, keep):
    draw = random.Random(keep)
    # made-up staged rows over ten weeks with two quiet ones; some polls end after a prune that others precede
    start, rows = dt.datetime(2026, 1, 5), set()
    for _ in range(600):
        at = start + dt.timedelta(seconds=draw.choice([draw.randrange(0, 30 * 86400), draw.randrange(44 * 86400, 70 * 86400),
                                                       86400 + 9000 + draw.randint(-3, 1)]))
        batch = int((at - dt.datetime(1970, 1, 1)).total_seconds())
        stage = draw.choice(["history", "history", "hourly", "memory", "drift_slots"])
        rows.add((stage, draw.randint(1, 3), batch, draw.randint(1, 4), at + dt.timedelta(seconds=batch % 3),
                  draw.choice([None, "bad line"]) if stage == "history" else None))
    unique = {(r[:4]): r for r in rows}
    rows = list(unique.values())
    staged = spark.createDataFrame(rows, SCHEMA).withColumn("week", staging.week_of("polled_at"))
    marked = staging.with_removal(staged, keep)
    totals, left = replay(rows, keep)
    found = staging.weekly_totals(marked.groupBy("week", "removed_in").count()).collect()
    assert sorted(tuple(r) for r in found) == totals
    assert {tuple(r) for r in marked.where("removed_in is null").select(*SCHEMA.split()[::2]).collect()} == left


def test_a_row_is_compared_only_with_prunes_near_its_day(spark):
    row = ("memory", 1, 86_400, 0, dt.datetime(2026, 1, 1), None)
    staged = spark.createDataFrame([row], SCHEMA).withColumn("week", staging.week_of("polled_at"))
    text = plan_text(spark, staging.with_removal(staged, 5))
    assert re.search(r"Left keys \[2\]: \[stage#\d+, day#\d+L\]\nRight keys .*\nJoin type: LeftOuter", text)


def test_one_prune_keeps_the_newest_rows(spark):
    # made-up rows: ten lines in each table, every second one rejected
    rows = [(stage, 1, 100 + k, 1, dt.datetime(2026, 1, 1), "bad line" if k % 2 and stage != "memory" else None)
            for stage in ("history", "hourly", "memory", "drift_slots") for k in range(10)]
    kept = staging.prune(spark.createDataFrame(rows, SCHEMA), keep=3).collect()
    by_stage = {s: sorted(r.batch_id - 100 for r in kept if r.stage == s) for s in ("history", "hourly", "memory", "drift_slots")}
    assert by_stage == {"history": [0, 2, 4, 6, 7, 8, 9], "hourly": [6, 7, 8, 9], "memory": [6, 7, 8, 9],
                        "drift_slots": list(range(10))}


def test_prunes_of_landed_polls_are_stored(spark, sf_small):
    store = tempfile.mkdtemp(prefix="offgrid-staging-")
    weeks = jobs.staging_counts(spark, sf_small, store, keep=500).orderBy("pruned_at").collect()
    first, last = (spark.read.parquet(os.path.join(store, "staged", v)) for v in sorted(os.listdir(os.path.join(store, "staged"))))
    assert weeks[-1].rows_after == last.count() < first.count()
    assert all(b.pruned_at - a.pruned_at == WEEK and b.rows_before >= a.rows_after for a, b in zip(weeks, weeks[1:]))
    assert all(w.pruned_at.strftime("%a %H:%M") == "Tue 02:30" for w in weeks)
    report = {r.stage: r for r in jobs.prune_staging(spark, sf_small).collect()}
    assert report.keys() == {"history", "hourly", "memory", "instant", "clock", "drift_slots"}
    assert sum(r.rows_before for r in report.values()) == first.count()
