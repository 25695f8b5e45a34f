"""Micro-batch upserts of the subscription and link tables.

Each micro-batch is applied with ``foreachBatch``: the batch's latest change per id is
merged into the table's latest snapshot and the result is written as the next snapshot,
tagged with the batch id. Stream progress lives in the checkpoint folder, so a stopped
query resumes where it left off. A batch whose id is already recorded by a snapshot is
skipped, so a replay after a failure between the write and the commit changes nothing.
Late rows are handled by comparing change times with the times stored in the state, never
by arrival order.

Every micro-batch rewrites the whole table snapshot. That is exact and simple, but its cost
grows with the table; a table format with merge support would rewrite only touched files.
Both streams at least neither shuffle nor join the whole table per batch when the
batch is small: its ids fit under the broadcast threshold and it holds at most a tenth as
many rows as the table. Only the stored rows of those ids are then compared and merged;
the rest pass straight through to the new snapshot. The batch and its matches are held
until the snapshot is written, so each contact is matched once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reglink.operators.maintenance import (
    apply_subscription_changes,
    ids_fit_broadcast,
    latest_changes,
    rows_of_ids,
    upsert_few,
)
from reglink.operators.matching import address_candidates, subscription_keys
from reglink.sources.snapshots import SnapshotTable

# Largest batch, as a share of the table's rows, merged by splitting off the touched rows.
MAX_TOUCHED_SHARE = 0.1

# Hidden state columns: the change last applied per id, to reject older late arrivals.
APPLIED = ("_changed_at", "_received_at")
# Hidden state columns: the link row as it was before the stream, so that an id whose
# match returns to its original entrance keeps its original row, as in one batch.
ORIGINAL = ("_orig_present", "_orig_egaid", "_orig_updated_at")


def _small_batch(batch: DataFrame, state: DataFrame) -> bool:
    """Whether to merge ``batch`` by splitting off the stored rows of its ids.

    The batch's row count bounds its ids. Only a batch whose ids fit a broadcast and that
    holds a small share of the table's rows is worth it; a large one is cheaper to merge
    with one shuffle join.
    """
    rows = batch.count()
    return ids_fit_broadcast(batch.sparkSession, rows) and rows <= state.count() * MAX_TOUCHED_SHARE


def _seed(store: SnapshotTable, initial: DataFrame) -> None:
    if store.latest() is None:
        store.write(initial, batch_id=-1)


def start_subscription_stream(
    changes: DataFrame,
    subscription: DataFrame,
    store_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    keep_snapshots: int = 2,
) -> StreamingQuery:
    """Keep a subscription table current from a streaming change feed.

    ``subscription`` seeds the table when ``store_root`` holds no snapshot yet. Read the
    current table with :func:`read_subscription_state`. Of the snapshots that this run writes,
    the last ``keep_snapshots`` stay; with two, a reader of the last one can still finish.
    """
    spark = changes.sparkSession
    store = SnapshotTable(spark, store_root)
    _seed(store, subscription.select("id", "state", "contact", "updated_at",
                                     F.lit(None).cast("timestamp").alias("_received_at")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = store.last_batch_id()
        if done is not None and batch_id <= done:
            return
        state = store.read()
        batch = batch.persist()
        if _small_batch(batch, state):
            touched, untouched = rows_of_ids(state, batch, "id", True)
            merged = untouched.unionByName(apply_subscription_changes(touched, batch, track_receipt=True))
        else:
            merged = apply_subscription_changes(state, batch, track_receipt=True)
        store.write(merged, batch_id=batch_id)
        batch.unpersist()
        store.keep_last(keep_snapshots)

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_subscription_state(spark: SparkSession, store_root: str) -> DataFrame:
    """The subscription table as last written by the stream."""
    return SnapshotTable(spark, store_root).read().select("id", "state", "contact", "updated_at")


def start_match_stream(
    changes: DataFrame,
    link: DataFrame,
    register: DataFrame,
    store_root: str,
    checkpoint: str,
    trigger: dict | None = None,
    keep_snapshots: int = 2,
) -> StreamingQuery:
    """Keep the link table current by strictly matching each changed contact.

    ``register`` should be a stored ``register_by_address`` table, so that no batch rebuilds it.
    For each id, the latest change by ``changed_at`` then ``received_at`` decides; a change
    not newer than the one already applied is ignored. A changed ``egaid`` is written with
    the time the batch was applied; an equal one keeps the stored row. ``keep_snapshots`` is
    as in :func:`start_subscription_stream`.
    """
    spark = changes.sparkSession
    store = SnapshotTable(spark, store_root)
    _seed(store, link.select("subscription_id", "egaid", "updated_at",
                             *[F.lit(None).cast("timestamp").alias(c) for c in APPLIED],
                             F.lit(True).alias("_orig_present"), F.col("egaid").alias("_orig_egaid"),
                             F.col("updated_at").alias("_orig_updated_at")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = store.last_batch_id()
        if done is not None and batch_id <= done:
            return
        state = store.read()
        batch = batch.persist()
        small = _small_batch(batch, state)
        latest = latest_changes(batch)
        ids = latest.select(F.col("id").alias("subscription_id"))
        touched, _ = rows_of_ids(state, ids, "subscription_id", small)
        applied = touched.select(
            F.col("subscription_id").alias("id"),
            *[F.col(c) for c in APPLIED],
        )
        newer = latest.join(applied, "id", "left").where(
            F.col("_changed_at").isNull()
            | (F.col("changed_at") > F.col("_changed_at"))
            | ((F.col("changed_at") == F.col("_changed_at")) & (F.col("received_at") > F.col("_received_at")))
        ).select("id", "contact", "changed_at", "received_at")
        keys = subscription_keys(newer.select("id", "contact"))
        strict = address_candidates(keys, register).select(
            F.col("id").alias("subscription_id"), F.col("strict_egaid").alias("egaid")
        )
        stamped = strict.join(
            newer.select(
                F.col("id").alias("subscription_id"),
                F.col("changed_at").alias("_changed_at"),
                F.col("received_at").alias("_received_at"),
            ),
            "subscription_id",
        ).persist()
        merged = upsert_few(state, stamped, small, run_ts=F.current_timestamp(), extra=APPLIED + ORIGINAL)
        back = F.coalesce(F.col("_orig_present"), F.lit(False)) & F.col("egaid").eqNullSafe(F.col("_orig_egaid"))
        merged = merged.withColumn(
            "updated_at", F.when(back, F.col("_orig_updated_at")).otherwise(F.col("updated_at"))
        )
        store.write(merged, batch_id=batch_id)
        stamped.unpersist()
        batch.unpersist()
        store.keep_last(keep_snapshots)

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_link_state(spark: SparkSession, store_root: str) -> DataFrame:
    """The link table as last written by the stream."""
    return SnapshotTable(spark, store_root).read().select("subscription_id", "egaid", "updated_at")
