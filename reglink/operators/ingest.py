"""Storing mailed report attachments idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTACHMENT_KEY = ("mail_uid", "attachment_id")
ATTACHMENT_COLUMNS = ("mail_uid", "attachment_id", "filename", "mail_timestamp", "payload")


def ingest_attachments(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """The attachment store after adding incoming pairs it does not hold yet.

    One copy is kept per ``mail_uid, attachment_id``: the smallest by timestamp, file name
    and payload, so that repeated runs choose the same one. Stored pairs are never touched
    and payload bytes are kept unchanged, empty ones included. Stored pairs are dropped before
    the rest is grouped, so a repeated delivery does not move payloads that are not needed.
    """
    key = list(ATTACHMENT_KEY)
    pick = F.min(F.struct("mail_timestamp", "filename", "payload")).alias("_c")
    unseen = incoming.join(stored.select(*key), key, "left_anti")
    new = unseen.groupBy(*key).agg(pick).select(
        *key, F.col("_c.filename").alias("filename"), F.col("_c.mail_timestamp").alias("mail_timestamp"),
        F.col("_c.payload").alias("payload"),
    )
    return stored.select(*ATTACHMENT_COLUMNS).unionByName(new.select(*ATTACHMENT_COLUMNS))
