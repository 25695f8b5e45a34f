"""Prepares the documents of a folder for training, in five stages.

Each stage works on all that the one before it kept: toxic documents go, one document of each
group of near duplicates stays, passages that still occur twice are cut out, documents with
benchmark items go, and what is left is encoded as token ids. ``run`` writes every stage's
result to the shared folder before the next one starts, so a lost executor or a restart never
repeats more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reglink.llm import byte_bpe, decontamination, repeats, simhash, toxicity
from reglink.llm.columns import stored
from reglink.sources.tables import read_table
from reglink.sources.workdir import checkpoint_root

#: So many matched windows show that part of a benchmark item was re-used with other values.
LEAST_WINDOWS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity under one half."""
    checkpoint_root(spark)
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return toxicity.weigh_documents(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group.

    Rows are told apart by id and text, so another text under the id of a copy stays. Of rows
    with equal id and text one stays, or the next stage would find the text twice and cut both.
    Documents without an id come after all others of their group.
    """
    checkpoint_root(spark)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("doc_id", "text").alias("row"))
    keyed = docs.withColumn("row_key", key)
    groups = simhash.near_duplicates(keyed, doc_id="row_key", shingle=4, max_bits=4)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("row_key"))
    return keyed.join(copies, "row_key", "left_anti").dropDuplicates(["row_key"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 200 bytes or more that occur twice."""
    checkpoint_root(spark)
    left = repeats.remove_repeats(docs, length=200, whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, nor an unchanged passage of one.

    With other numbers or names, a single window may be a common phrase. It takes half of an
    item's windows, or ``LEAST_WINDOWS`` of a long one, to tell that the item was re-used.
    """
    checkpoint_root(spark)
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    found = decontamination.contaminated_passages(
        keyed.select(F.col("row_key").alias("doc_id"), "text"), read_table(spark, folder, "benchmark")
    ).where(
        (F.col("unchanged_windows") > 0) | (F.col("coverage") >= 0.5) | (F.col("matched_windows") >= LEAST_WINDOWS)
    ).select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(found, "row_key", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids in place of the text, packed as 32-bit integers, and their number."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(docs, ranks)
    return encoded.drop("text").withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark items", drop_benchmark_items),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded documents of ``folder`` after all stages."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
