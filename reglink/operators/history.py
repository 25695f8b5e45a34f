"""Which entrance each subscription's address met over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reglink.operators.matching import match_strict
from reglink.sources.workdir import checkpoint_root


def versions(subscription: DataFrame, changes: DataFrame) -> DataFrame:
    """``id, at, stored, received_at, state, contact``: every stored row and change, dated by its own time."""
    stored = subscription.select(
        "id", F.col("updated_at").alias("at"), F.lit(True).alias("stored"),
        F.lit(None).cast("timestamp").alias("received_at"), "state", "contact",
    )
    return stored.union(changes.select("id", F.col("changed_at").alias("at"), F.lit(False), "received_at", "state", "contact"))


def address_versions(subscription: DataFrame, changes: DataFrame) -> DataFrame:
    """``id, at, contact`` for each date on which a subscription's address is known.

    Of several versions with one date the stored row counts, else the last one received.
    """
    latest = F.max(F.struct("stored", "received_at", "contact")).alias("latest")
    return versions(subscription, changes).groupBy("id", "at").agg(latest).select("id", "at", "latest.contact")


def _with_neighbour(rows: DataFrame, value: str, into: str, later: bool) -> DataFrame:
    """``rows`` with the ``value`` of the same id's row before (or after, if ``later``).

    The value is wrapped in a struct, NULL only where there is no such row. Windows cover one
    id and day; a second one, over one row per day, carries values between days. So an id with
    a large share of all rows is spread over tasks.
    """
    def ordered(column: str):
        return F.col(column).desc() if later else F.col(column).asc()

    in_day = Window.partitionBy("id", "day").orderBy(ordered("at"))
    daily = rows.withColumn("day", F.to_date("at"))
    edge = (F.min_by if later else F.max_by)(F.struct(value), "at").alias("edge")
    days = daily.groupBy("id", "day").agg(edge).select(
        "id", "day", F.lag("edge").over(Window.partitionBy("id").orderBy(ordered("day"))).alias("carried")
    )
    return daily.withColumn(into, F.lag(F.struct(value)).over(in_day)).join(days, ["id", "day"]).select(
        *rows.columns, F.coalesce(into, "carried").alias(into)
    )


def link_history(subscription: DataFrame, changes: DataFrame, register: DataFrame) -> DataFrame:
    """``subscription_id, egaid, valid_from, valid_to``: one row per period with one match.

    Each version of an address is matched strictly. Neighbouring versions with the same result,
    none included, are one period; the last one has no end.
    """
    versions = address_versions(subscription, changes).select(F.struct("id", "at").alias("id"), "contact")
    matched = match_strict(versions, register).select("subscription_id.*", "egaid")
    checkpoint_root(matched.sparkSession)
    before = _with_neighbour(matched.checkpoint(), "egaid", "before", later=False)
    starts = before.where(F.col("before").isNull() | ~F.col("before.egaid").eqNullSafe(F.col("egaid")))
    periods = _with_neighbour(starts.select("id", "at", "egaid").checkpoint(), "at", "after", later=True)
    return periods.select(
        F.col("id").alias("subscription_id"), "egaid", F.col("at").alias("valid_from"),
        F.col("after.at").alias("valid_to"),
    )
