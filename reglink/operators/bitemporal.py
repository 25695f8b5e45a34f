"""Links in two times: which entrance an address met on one day, as known on another.

A subscription's versions are read in the order of their dates. For every time of knowledge,
a list of spans says which period was the latest one so far. A version replaces the spans from
the time it was known on, and thereby ends their periods. Spans that no later version can reach
any more are handed out at once, so a task holds only as much as late changes can still alter,
however many versions a subscription has.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reglink.operators.history import versions
from reglink.operators.matching import match_strict

#: Microseconds that stand for "known from the start": before every time that a timestamp can hold.
ALWAYS = -(2**62)
ROWS_PER_BATCH = 10_000
PERIODS = ("subscription_id", "egaid", "valid_from", "valid_to", "known_from", "known_to")


def replace_spans(spans: list[tuple], at: int | None, steps: list[tuple]) -> list[tuple]:
    """Enter a version dated ``at`` into ``spans``; returns the periods that it ends.

    ``spans`` are ``(known_from, egaid, valid_from)`` and each lasts until the next. ``steps`` are
    ``(known_from, egaid)``: what the version was known to match, from its first arrival on.
    Returned are ``(egaid, valid_from, valid_to, known_from, known_to)``.
    """
    first = steps[0][0]
    cut = bisect_left(spans, first, key=lambda span: span[0])
    replaced = spans[cut:]
    if cut and (not replaced or replaced[0][0] > first):
        replaced.insert(0, (first, *spans[cut - 1][1:]))
    del spans[cut:]
    ended, ending, since = [], None, None
    old = new = None
    olds, news = iter(replaced), iter(steps)
    next_old, next_new = next(olds, None), next(news, None)
    while next_old or next_new:
        known = min(step[0] for step in (next_old, next_new) if step)
        if next_old and next_old[0] == known:
            old, next_old = next_old[1:], next(olds, None)
        if next_new and next_new[0] == known:
            new, next_new = next_new[1], next(news, None)
        goes_on = old is not None and old[0] == new
        period = old if goes_on else (new, at)
        if not spans or spans[-1][1:] != period:
            spans.append((known, *period))
        over = None if goes_on else old
        if over != ending:
            if ending is not None:
                ended.append((*ending, at, since, known))
            ending, since = over, known
    if ending is not None:
        ended.append((*ending, at, since, None))
    return ended


def _periods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Periods of versions that are sorted by subscription, date and time of knowledge."""
    schema = pa.schema([(name, pa.int64()) for name in PERIODS])
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found, spans = [], []
    for (subscription, at), same_date in groupby(rows, key=lambda row: row[:2]):
        steps, settled = [], False
        for _, _, known, stored, egaid, later in same_date:
            if not settled and (not steps or steps[-1][1] != egaid):
                steps.append((known, egaid))
            settled = settled or stored
        found += [(subscription, *period) for period in replace_spans(spans, at, steps)]
        # ``later`` is when the first of all versions with a later date was known.
        final = len(spans) if later is None else max(bisect_left(spans, later + 1, key=lambda span: span[0]) - 1, 0)
        for i, (known, egaid, valid_from) in enumerate(spans[:final]):
            known_to = spans[i + 1][0] if i + 1 < len(spans) else None
            found.append((subscription, egaid, valid_from, None, known, known_to))
        del spans[:final]
        if len(found) >= ROWS_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], schema=schema)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], schema=schema)


def _time(name: str) -> Column:
    return F.when(F.col(name) > ALWAYS, F.timestamp_micros(name)).alias(name)


def links_as_known(subscription: DataFrame, changes: DataFrame, register: DataFrame) -> DataFrame:
    """``subscription_id, egaid, valid_from, valid_to, known_from, known_to``.

    One row per period of :func:`reglink.operators.history.link_history` and unbroken span of time
    in which exactly this period was known; ``known_to`` is NULL while it still is. A stored row is
    known from its own date, a change from its arrival. A change without an arrival time counts as
    known from the start, which ``known_from`` shows as NULL.
    """
    known = F.coalesce(F.unix_micros(F.when(F.col("stored"), F.col("at")).otherwise(F.col("received_at"))), F.lit(ALWAYS))
    arrived = (
        versions(subscription, changes).withColumn("known", known)
        .groupBy("id", "at", "known").agg(F.max(F.struct("stored", "contact")).alias("v"))
        .select(F.struct("id", F.unix_micros("at").alias("at"), "known", "v.stored").alias("id"), "v.contact")
    )
    matched = match_strict(arrived, register).select("subscription_id.*", "egaid")
    following = Window.partitionBy("id").orderBy(F.desc("at"), F.desc("known")).rowsBetween(Window.unboundedPreceding, -1)
    ordered = matched.withColumn("later", F.min("known").over(following)).sortWithinPartitions("id", "at", "known")
    periods = ordered.mapInArrow(_periods, ", ".join(f"{name} bigint" for name in PERIODS))
    return periods.select("subscription_id", "egaid", *[_time(name) for name in PERIODS[2:]])
