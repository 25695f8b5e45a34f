"""How many subscriptions run in each postal code, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reglink.functions.json import with_contact
from reglink.functions.keys import zip_key
from reglink.operators.history import versions


def monthly_areas(subscription: DataFrame, changes: DataFrame) -> DataFrame:
    """``id, month, running, postal_code`` at the end of each UTC month in which a subscription changed.

    The last version of the month counts; of several with one date the stored row, else the last
    one received. The postal code is NULL for subscriptions that do not run. Versions without a
    date are left out.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("at") / 86400).cast("int"))
    latest = F.max(F.struct("at", "stored", "received_at", "state", "contact")).alias("v")
    months = (
        versions(subscription, changes).where("at IS NOT NULL")
        .groupBy("id", F.trunc(day, "month").alias("month")).agg(latest)
        .select("id", "month", F.coalesce(F.col("v.state") == "RUNNING", F.lit(False)).alias("running"), "v.contact")
    )
    parsed = with_contact(months.withColumn("contact", F.when(F.col("running"), F.col("contact"))))
    return parsed.select("id", "month", "running", zip_key(F.col("_contact.zip")).alias("postal_code"))


def subscriber_growth(subscription: DataFrame, changes: DataFrame) -> DataFrame:
    """``month, postal_code, running, started, ended, moved_in, moved_out`` where one of the last four is above 0.

    Each month's end is compared with the one before. A subscription that runs at both, but under
    another postal code, moved; an unknown postal code (NULL) is an area like any other. Only one
    row per subscription and month is compared, so no window grows with the number of changes.
    """
    before = F.lag(F.struct("running", "postal_code")).over(Window.partitionBy("id").orderBy("month"))
    months = monthly_areas(subscription, changes).withColumn("before", before)
    now, was = F.col("running"), F.coalesce("before.running", F.lit(False))
    stayed = now & was & F.col("postal_code").eqNullSafe(F.col("before.postal_code"))
    one = lambda condition, name: condition.cast("bigint").alias(name)
    none = lambda name: F.lit(0).cast("bigint").alias(name)
    here = F.struct("postal_code", one(~was, "started"), none("ended"), one(was, "moved_in"), none("moved_out"))
    there = F.struct("before.postal_code", none("started"), one(~now, "ended"), none("moved_in"), one(now, "moved_out"))
    steps = F.filter(F.array(F.when(now, here), F.when(was, there)), lambda step: step.isNotNull())
    counts = (
        months.where(~stayed).select("month", F.inline(steps))
        .groupBy("month", "postal_code")
        .agg(*[F.sum(c).alias(c) for c in ("started", "ended", "moved_in", "moved_out")])
    )
    change = F.expr("started + moved_in - ended - moved_out")
    running = F.sum(change).over(Window.partitionBy("postal_code").orderBy("month"))
    return counts.select("month", "postal_code", running.alias("running"), "started", "ended", "moved_in", "moved_out")
