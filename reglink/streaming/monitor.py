"""Watching the subscription change feed: how many changes arrive each day, how late, and out of order.

The stream keeps a ledger: for each micro-batch, the ids, times and a digest of its distinct changes,
with the number of deliveries. A batch only adds to the ledger, so it costs what the batch holds.
Whether a change was overtaken may only turn out later, so the report is made from the whole
ledger, and no change is ever too late to count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reglink.sources.snapshots import SnapshotTable

CHANGE = ("id", "changed_at", "received_at", "digest")
DAY_MICROS = 86_400_000_000


def ledger_rows(changes: DataFrame) -> DataFrame:
    """``id, changed_at, received_at, digest, deliveries`` of distinct changes; times are microseconds."""
    content = F.xxhash64(F.col("state").isNull(), "state", F.col("contact").isNull(), "contact")
    times = [F.unix_micros(c).alias(c) for c in ("changed_at", "received_at")]
    return changes.select("id", *times, content.alias("digest")).groupBy(*CHANGE).agg(F.count("*").alias("deliveries"))


def start_late_change_monitor(
    changes: DataFrame, ledger: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write the ledger of a streaming change feed; read it with :func:`late_change_report`.

    A batch that the ledger already holds is skipped, so neither a restart nor a replay counts twice.
    """
    store = SnapshotTable(changes.sparkSession, ledger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        done = store.last_batch_id()
        if done is None or batch_id > done:
            store.write(ledger_rows(batch), batch_id=batch_id)

    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The rows of all batches; without any, an empty ledger."""
    shape = ", ".join(f"{c} bigint" for c in (*CHANGE, "deliveries"))
    paths = [s.path for s in SnapshotTable(spark, ledger).snapshots()]
    return spark.read.schema(shape).parquet(*paths) if paths else spark.createDataFrame([], shape)


def late_change_report(ledger: DataFrame) -> DataFrame:
    """``day, changes, copies, overtaken, longest_delay`` for each UTC day on which anything arrived.

    A change is overtaken when another one of its id was made later and arrived earlier.
    ``copies`` are further deliveries of equal changes; ``longest_delay`` is in whole seconds.
    """
    day = F.expr(f"(received_at - pmod(received_at, {DAY_MICROS})) DIV {DAY_MICROS}").cast("int")
    distinct = ledger.groupBy(*CHANGE).agg(F.sum("deliveries").alias("deliveries")).withColumn("day", day)
    # The newest change that had arrived before: within the day by a window over it, up to the day
    # before by one over a row for each day. So an id with a large share of all changes is spread.
    within = Window.partitionBy("id", "day").orderBy("received_at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = distinct.groupBy("id", "day").agg(F.max("changed_at").alias("newest")).select("id", "day", F.max("newest").over(before).alias("newest_before"))
    delay = F.expr("received_at - changed_at - pmod(received_at - changed_at, 1000000)") / 1_000_000
    overtaken = F.coalesce(F.greatest("newest", "newest_before") > F.col("changed_at"), F.lit(False))
    return (
        distinct.withColumn("newest", F.max("changed_at").over(within)).join(days, ["id", "day"]).groupBy("day")
        .agg(
            F.count("*").alias("changes"), F.sum(F.col("deliveries") - 1).alias("copies"),
            F.sum(overtaken.cast("bigint")).alias("overtaken"), F.max(delay).cast("bigint").alias("longest_delay"),
        )
        .withColumn("day", F.date_from_unix_date("day"))
    )
