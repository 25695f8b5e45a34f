"""The late change monitor: batches in any order, restarts and replays give the report of the whole feed."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from reglink.sources.schemas import SCHEMAS
from reglink.sources.snapshots import SnapshotTable
from reglink.streaming import monitor
from reglink.streaming.feeds import read_change_stream


def feed(seed):
    """Made-up changes: few ids and times, so that copies, ties and overtaken changes are common."""
    rng = random.Random(seed)
    start = dt.datetime(2024, 5, 1)
    rows = []
    for _ in range(150):
        made = start + dt.timedelta(hours=rng.randint(0, 60), microseconds=rng.choice([0, 1]))
        arrived = made + dt.timedelta(hours=rng.choice([0, 0, 1, 30, -1]), seconds=rng.randint(0, 2))
        rows.append((rng.choice([1, 1, 2, 3]), rng.choice(["RUNNING", None]), rng.choice([None, "", "RUNNING"]), made, arrived))
    return rows + rows[:20]


def by_hand(rows):
    changes, out = set(rows), {}
    for c in changes:
        day = out.setdefault(c[4].date(), [0, 0, 0, None])
        late = (c[4] - c[3]) // dt.timedelta(seconds=1)
        day[0] += 1
        day[1] += rows.count(c) - 1
        day[2] += any(o[0] == c[0] and o[3] > c[3] and o[4] < c[4] for o in changes)
        day[3] = late if day[3] is None else max(day[3], late)
    return sorted((day, *figures) for day, figures in out.items())


@pytest.mark.parametrize("seed", [1, 2])
def test_report_does_not_depend_on_batches(spark, scratch_dir, seed):
    rows = feed(seed)
    shuffled = random.Random(0).sample(rows, len(rows))
    run = lambda: monitor.start_late_change_monitor(
        read_change_stream(spark, f"{scratch_dir}/feed/*", max_files_per_trigger=1), f"{scratch_dir}/ledger", f"{scratch_dir}/checkpoint"
    ).awaitTermination()
    write = lambda part, name: spark.createDataFrame(part, SCHEMAS["subscription_change"]).coalesce(1).write.parquet(f"{scratch_dir}/feed/{name}")
    write(shuffled[:60], "a")
    write(shuffled[60:90], "b")
    run()
    write(shuffled[90:], "c")
    run()
    run()
    report = lambda: sorted(map(tuple, monitor.late_change_report(monitor.read_ledger(spark, f"{scratch_dir}/ledger")).collect()))
    assert report() == by_hand(rows)
    assert len(SnapshotTable(spark, f"{scratch_dir}/ledger").snapshots()) == 3


def test_replayed_batch_changes_nothing(spark, scratch_dir):
    rows = feed(3)
    spark.createDataFrame(rows, SCHEMAS["subscription_change"]).coalesce(1).write.parquet(f"{scratch_dir}/feed")
    for attempt in ("first", "second"):
        # A new checkpoint folder makes Spark deliver batch 0 again.
        monitor.start_late_change_monitor(
            read_change_stream(spark, f"{scratch_dir}/feed"), f"{scratch_dir}/ledger", f"{scratch_dir}/{attempt}"
        ).awaitTermination()
        got = sorted(map(tuple, monitor.late_change_report(monitor.read_ledger(spark, f"{scratch_dir}/ledger")).collect()))
        assert got == by_hand(rows)


def test_empty_ledger(spark, scratch_dir):
    assert monitor.late_change_report(monitor.read_ledger(spark, f"{scratch_dir}/none")).count() == 0
