"""Next states of maintained tables: appends, upserts, updates and id assignment.

Every function returns the table's next state as a DataFrame; a job persists it as a new
snapshot (:class:`reglink.sources.SnapshotTable`). Clocks are parameters, so a run is
repeatable.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reglink.operators.numbering import dense_number
from reglink.sources.workdir import checkpoint_root


class AmbiguousMatchError(ValueError):
    """Raised when one subscription has several candidate entrances and one link is allowed."""


class DuplicateKeyError(ValueError):
    """Raised when an incoming batch holds a key more than once."""


def _ts(value: Column | _dt.datetime | None) -> Column:
    if value is None:
        return F.current_timestamp()
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def append_matches(
    matches: DataFrame,
    new: DataFrame,
    run_ts: Column | _dt.datetime | None = None,
    on_ambiguous: str = "error",
) -> DataFrame:
    """Add one link row per new subscription to ``matches``, keeping every existing row.

    ``new`` holds ``subscription_id, egaid`` candidate pairs; ids already linked are
    skipped. With ``on_ambiguous="error"`` a subscription with two candidates raises
    :class:`AmbiguousMatchError` before anything is returned, as a unique key would reject
    the whole insert; with ``"min"`` the smallest candidate wins.
    """
    if on_ambiguous not in ("error", "min"):
        raise ValueError("on_ambiguous must be 'error' or 'min'")
    fresh = new.join(matches.select("subscription_id"), "subscription_id", "left_anti")
    per_sub = fresh.groupBy("subscription_id").agg(
        F.count("*").alias("_n"), F.min("egaid").alias("egaid")
    )
    if on_ambiguous == "error":
        # Materialise the candidates once in the shared checkpoint folder, so that the check
        # and the later write do not both recompute the candidate join.
        checkpoint_root(per_sub.sparkSession)
        per_sub = per_sub.checkpoint(eager=True)
        clash = per_sub.where(F.col("_n") > 1).select("subscription_id").limit(1).collect()
        if clash:
            raise AmbiguousMatchError(
                f"subscription {clash[0][0]} has several candidate entrances"
            )
    added = per_sub.select("subscription_id", "egaid", _ts(run_ts).alias("updated_at"))
    return matches.select("subscription_id", "egaid", "updated_at").unionByName(added)


def upsert_matches(
    matches: DataFrame,
    new: DataFrame,
    run_ts: Column | _dt.datetime | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Insert new subscription ids and rewrite links whose ``egaid`` changed.

    A row changes only when the incoming ``egaid`` differs from the stored one, two NULLs
    counting as equal; it then takes ``run_ts``. A match can be overwritten by NULL. Stored
    rows without an incoming row are kept; nothing is deleted. Presence is tracked with
    flags, never inferred from a NULL ``egaid``. An incoming id that occurs twice fails the
    job, so the result is never written. ``extra`` names further bookkeeping columns (such as
    applied-change times): those present in ``new`` replace the stored ones on every
    incoming row, the others keep their stored values.
    """
    incoming = new.groupBy("subscription_id").agg(
        F.count("*").alias("_n"),
        F.min("egaid").alias("_new_egaid"),
        *[F.min(c).alias(f"_new_{c}") for c in extra if c in new.columns],
    )
    stored_cols = [c for c in extra if c in matches.columns]
    stored = matches.select(
        "subscription_id",
        F.col("egaid").alias("_old_egaid"),
        F.col("updated_at").alias("_old_ts"),
        *[F.col(c).alias(f"_old_{c}") for c in stored_cols],
        F.lit(True).alias("_has_old"),
    )
    j = stored.join(incoming, "subscription_id", "full_outer")
    has_new = F.col("_n").isNotNull()
    has_old = F.coalesce(F.col("_has_old"), F.lit(False))
    changed = has_new & (~has_old | ~F.col("_old_egaid").eqNullSafe(F.col("_new_egaid")))
    guard = F.when(
        F.col("_n") > 1,
        F.raise_error(F.concat(F.lit("repeated incoming subscription id "), F.col("subscription_id").cast("string"))),
    )
    egaid = F.coalesce(guard.cast("bigint"), F.when(changed, F.col("_new_egaid")).otherwise(F.col("_old_egaid")))
    out = [
        "subscription_id",
        egaid.alias("egaid"),
        F.when(changed, _ts(run_ts)).otherwise(F.col("_old_ts")).alias("updated_at"),
    ]
    for c in extra:
        old = F.col(f"_old_{c}") if c in stored_cols else F.lit(None)
        new_value = F.col(f"_new_{c}") if c in new.columns else old
        out.append(F.when(has_new, new_value).otherwise(old).alias(c))
    return j.select(*out)


# Bytes counted per incoming id when sizing its broadcast: a bigint with row overhead.
ID_ROW_BYTES = 32

_SIZE = re.compile(r"^\s*(-?\d+)\s*([kmgt]?)i?b?\s*$", re.IGNORECASE)


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; -1 when disabled."""
    text = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB")
    m = _SIZE.match(text)
    if not m:
        raise ValueError(f"cannot read broadcast threshold {text!r}")
    value = int(m.group(1))
    return value * 1024 ** "_kmgt".index((m.group(2) or "_").lower()) if value >= 0 else -1


def ids_fit_broadcast(spark: SparkSession, rows: int) -> bool:
    """Whether ``rows`` ids fit under the session's broadcast threshold."""
    limit = broadcast_limit(spark)
    return limit >= 0 and rows * ID_ROW_BYTES <= limit


def rows_of_ids(table: DataFrame, ids: DataFrame, key: str, small: bool) -> tuple[DataFrame, DataFrame]:
    """``table`` split into the rows whose ``key`` is in ``ids`` and the others.

    With ``small`` (checked with :func:`ids_fit_broadcast`) the ids are broadcast, so the
    table is scanned but not shuffled; otherwise both joins shuffle.
    """
    keys = ids.select(key).distinct()
    keys = F.broadcast(keys) if small else keys
    return table.join(keys, key, "left_semi"), table.join(keys, key, "left_anti")


def upsert_few(
    matches: DataFrame,
    new: DataFrame,
    small: bool,
    run_ts: Column | _dt.datetime | None = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """:func:`upsert_matches` for an incoming batch of a checked size.

    With ``small`` only the stored rows of incoming ids take part in the merge and the rest
    pass through, so the table is scanned once more but never shuffled. Without it this is
    :func:`upsert_matches`. The result is the same either way.
    """
    if not small:
        return upsert_matches(matches, new, run_ts, extra)
    touched, untouched = rows_of_ids(matches, new, "subscription_id", small)
    kept = untouched.select(
        "subscription_id", "egaid", "updated_at",
        *[F.col(c) if c in matches.columns else F.lit(None).alias(c) for c in extra],
    )
    return kept.unionByName(upsert_matches(touched, new, run_ts, extra))


def link_change_preview(matches: DataFrame, new: DataFrame) -> DataFrame:
    """What an upsert of ``new`` into ``matches`` would do, per subscription id.

    ``action`` is ``insert``, ``update``, ``unchanged`` or ``untouched`` (only stored).
    """
    stored = matches.select(
        "subscription_id", F.col("egaid").alias("old_egaid"), F.lit(True).alias("_has_old")
    )
    incoming = new.select(
        "subscription_id", F.col("egaid").alias("new_egaid"), F.lit(True).alias("_has_new")
    )
    j = stored.join(incoming, "subscription_id", "full_outer")
    has_old = F.coalesce(F.col("_has_old"), F.lit(False))
    has_new = F.coalesce(F.col("_has_new"), F.lit(False))
    action = (
        F.when(~has_old, "insert")
        .when(~has_new, "untouched")
        .when(F.col("old_egaid").eqNullSafe(F.col("new_egaid")), "unchanged")
        .otherwise("update")
    )
    return j.select("subscription_id", "old_egaid", "new_egaid", action.alias("action"))


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column | object]) -> DataFrame:
    """Set columns on the rows that meet ``condition``; a NULL condition leaves a row alone."""
    values = {
        name: F.when(condition, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(name))
        for name, v in assignments.items()
    }
    return df.withColumns(values).select(*df.columns)


def append_with_ids(
    table: DataFrame,
    rows: DataFrame,
    id_col: str,
    order_by: Sequence[str | Column],
    id_type: str = "bigint",
) -> DataFrame:
    """Append ``rows`` with consecutive ids after the table's largest id (from 1 if empty).

    This is the bulk form of inserting into a serial column. The largest id is one scalar
    aggregate; the numbering itself is distributed (:func:`dense_number`).
    """
    top = table.agg(F.max(id_col)).first()[0]
    start = (top or 0) + 1
    numbered = dense_number(rows, order_by, id_col="_new_id", start=start)
    added = numbered.withColumn(id_col, F.col("_new_id").cast(id_type)).drop("_new_id")
    return table.unionByName(added.select(*table.columns))


def insert_values(table: DataFrame, rows: Sequence[tuple], id_col: str = "id", id_type: str = "int") -> DataFrame:
    """Insert literal rows, giving each the next serial id, as ``INSERT ... VALUES`` would.

    ``rows`` hold the values of the table's other columns in table order; they are bound
    as data, never spliced into SQL text. Ids follow the order of ``rows``.
    """
    spark = table.sparkSession
    others = [f for f in table.schema.fields if f.name != id_col]
    schema = T.StructType([T.StructField("_order", T.LongType(), False), *others])
    values = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], schema)
    added = append_with_ids(table, values.select(*[f.name for f in others], "_order"), id_col, ["_order"], id_type)
    return added


def latest_changes(changes: DataFrame, key: str = "id") -> DataFrame:
    """The latest change per key: greatest ``changed_at``, then greatest ``received_at``.

    A max over a struct is a partial aggregate, so each task combines its rows before the
    shuffle and a key with a third of the rows never gathers them in one task.
    """
    latest = F.max(F.struct("changed_at", "received_at", "state", "contact")).alias("_c")
    return changes.groupBy(key).agg(latest).select(
        key,
        F.col("_c.state").alias("state"),
        F.col("_c.contact").alias("contact"),
        F.col("_c.changed_at").alias("changed_at"),
        F.col("_c.received_at").alias("received_at"),
    )


def apply_subscription_changes(
    subscription: DataFrame, changes: DataFrame, track_receipt: bool = False
) -> DataFrame:
    """Merge a change feed into the subscription table, latest change per id winning.

    A new id is inserted with the state and contact of its latest change and
    ``updated_at = changed_at``. A stored id takes its latest change when that change is
    later than the stored ``updated_at``. With ``track_receipt`` the state carries
    ``_received_at`` of the applied change, so that across micro-batches a change with the
    same ``changed_at`` but a later arrival still wins, exactly as in one batch.
    """
    latest = latest_changes(changes).select(
        "id",
        F.col("state").alias("_new_state"),
        F.col("contact").alias("_new_contact"),
        F.col("changed_at").alias("_new_changed_at"),
        F.col("received_at").alias("_new_received_at"),
        F.lit(True).alias("_has_new"),
    )
    stored_receipt = (
        F.col("_received_at") if "_received_at" in subscription.columns else F.lit(None).cast("timestamp")
    )
    stored = subscription.select(
        "id", "state", "contact", "updated_at", stored_receipt.alias("_old_received_at"),
        F.lit(True).alias("_has_old"),
    )
    j = stored.join(latest, "id", "full_outer")
    has_old = F.coalesce(F.col("_has_old"), F.lit(False))
    has_new = F.coalesce(F.col("_has_new"), F.lit(False))
    later = F.col("_new_changed_at") > F.col("updated_at")
    if track_receipt:
        later = later | (
            (F.col("_new_changed_at") == F.col("updated_at"))
            & F.col("_old_received_at").isNotNull()
            & (F.col("_new_received_at") > F.col("_old_received_at"))
        )
    take = has_new & (~has_old | later)
    out = [
        "id",
        F.when(take, F.col("_new_state")).otherwise(F.col("state")).alias("state"),
        F.when(take, F.col("_new_contact")).otherwise(F.col("contact")).alias("contact"),
        F.when(take, F.col("_new_changed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    ]
    if track_receipt:
        out.append(F.when(take, F.col("_new_received_at")).otherwise(F.col("_old_received_at")).alias("_received_at"))
    return j.select(*out)
