"""Corpus jobs of ``(spark, folder)`` over the Parquet tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reglink.llm import byte_bpe, decontamination, html_text, licences, repeats, simhash, top_k, toxicity
from reglink.llm import vocabulary, warc
from reglink.sources.tables import read_table
from reglink.sources.workdir import checkpoint_root, work_dir


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that a fixed fifth of documents never trained."""
    checkpoint_root(spark)
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    scored = toxicity.weigh_documents(docs.select("doc_id", "text"), toxicity.train(docs, labels))
    return scored.select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "toxic_clauses",
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage found in the documents, with its item and place."""
    checkpoint_root(spark)
    docs, benchmark = (read_table(spark, folder, t) for t in ("documents", "benchmark"))
    return decontamination.contaminated_passages(docs, benchmark)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of 200 bytes that occur twice are removed."""
    checkpoint_root(spark)
    left = repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), length=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    checkpoint_root(spark)
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def token_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    encoded = byte_bpe.encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    decoded = byte_bpe.decode_documents(encoded.drop("text"), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector, among all others."""
    checkpoint_root(spark)
    return top_k.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record says, after all were written to archives and read back."""
    path = work_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    found = warc.read_archives(spark, path)
    return found.where("gap IS NULL").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Visible text of every page."""
    return html_text.extract_text(read_table(spark, folder, "pages")).select("page_id", "url", "text")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents, with their family."""
    checkpoint_root(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return licences.licence_notices(docs, licences.train(docs))


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words depart from the other sources of its language, and by which words."""
    checkpoint_root(spark)
    return vocabulary.source_divergence(read_table(spark, folder, "documents"))
