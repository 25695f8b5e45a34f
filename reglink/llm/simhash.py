"""SimHash fingerprints and exact near-duplicate groups found through pivot distances.

Fingerprints of 64 bits link when they differ in at most ``max_bits`` bits. The search works
on distinct fingerprints, so copies cost nothing. Two linked fingerprints agree on at least
two of six bit blocks if they differ in at most four bits, so every pair of blocks is a key
under which all links are found. Rows under one key are compared through a pivot table:
distances to fixed reference fingerprints, in which linked fingerprints can differ by no more
than ``max_bits`` in any coordinate. What passes is verified by its exact distance.

A crowded key is dealt to several tasks as pairs of tiles, and each task reports a spanning
forest of the links it finds, not the links themselves. That is all that groups need.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglink.llm.columns import with_columns
from reglink.operators.components import connected_components

SEED = 42
#: Reference fingerprints of the pivot table: a fixed pseudo-random sequence.
PIVOTS = np.random.default_rng(64).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Rows of one key that are compared in one tile; larger keys are split.
TILE = 2048


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the lower-cased (A-Z) words' shingles; zero for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = max(1, len(words) - shingle + 1)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    joined = b" ".join(words)
    starts = [0, *ends]
    width = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[starts[i] : ends[i + width] - 1], SEED) for i in range(size)])
    ones = np.zeros(64, np.int64)
    rows = np.frombuffer(hashes, np.uint8).reshape(size, 8)
    for at in range(0, size, 1 << 16):
        ones += np.unpackbits(rows[at : at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > size).tobytes(), "big")


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """Add ``simhash``: the 64-bit fingerprint of each whole text, as a signed long."""

    def compute(texts: list) -> list[pa.Array]:
        found = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
        return [pa.array(found.view(np.int64))]

    return with_columns(docs, text, "simhash bigint", lambda: compute)


def block_keys(max_bits: int) -> list[int]:
    """Masks of bits such that fingerprints within ``max_bits`` agree under one of them."""
    blocks = max_bits + 2
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:], strict=False)]
    return [a | b for a, b in combinations(masks, 2)]


def links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``(a, b)`` that join the same groups as all pairs within ``max_bits``.

    ``fingerprints`` holds distinct values in the column ``simhash``.
    """
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in block_keys(max_bits)])
    keyed = fingerprints.select("simhash", F.posexplode(masks).alias("mask", "bits")).select(
        "mask", F.col("simhash").bitwiseAND(F.col("bits")).alias("key"), "simhash"
    )
    sizes = keyed.groupBy("mask", "key").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    own = F.pmod(F.xxhash64("simhash"), F.col("tiles")).cast("int")
    dealt = (
        keyed.join(sizes.select("mask", "key", tiles.alias("tiles")), ["mask", "key"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("mask", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "simhash")
    )
    group = ["mask", "key", "low", "high"]
    return dealt.repartition(*group).sortWithinPartitions(*group).mapInArrow(
        lambda batches: _forests(batches, max_bits), "a bigint, b bigint"
    )


def _forests(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Spanning links of each group of sorted rows; a group may go on in the next batch."""
    held: np.ndarray | None = None
    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
        if held is not None:
            rows = np.concatenate([held, rows])
        if not len(rows):
            continue
        last = (rows[:, :4] == rows[-1, :4]).all(axis=1)
        held = rows[last]
        yield _as_links(*spanning_links(rows[~last], max_bits))
    if held is not None:
        yield _as_links(*spanning_links(held, max_bits))


def _as_links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def spanning_links(rows: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the groups of ``rows`` (four key columns, then the fingerprint).

    Each row is compared with the rows after it in its group, all groups at once. Links inside
    a part that is already joined are left out.
    """
    found: tuple[list, list] = ([], [])
    if len(rows) < 2:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    values = rows[:, 4].view(np.int64).copy().view(np.uint64)
    table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    new = np.concatenate([[True], (rows[1:, :4] != rows[:-1, :4]).any(axis=1)])
    starts = np.flatnonzero(new)
    end = np.repeat(np.append(starts[1:], len(rows)), np.diff(np.append(starts, len(rows))))
    part = np.arange(len(rows))
    left, gap = np.arange(len(rows)), 1
    while len(left := left[left + gap < end[left]]):
        right = left + gap
        near = np.ones(len(left), bool)
        for at in range(0, len(PIVOTS), 4):
            open_ = np.flatnonzero(near)
            apart = np.abs(table[left[open_], at : at + 4] - table[right[open_], at : at + 4]).max(axis=1)
            near[open_[apart > max_bits]] = False
        a, b = left[near], right[near]
        close = np.bitwise_count(values[a] ^ values[b]) <= max_bits
        a, b = a[close], b[close]
        apart = part[a] != part[b]
        a, b = a[apart], b[apart]
        if len(a):
            found[0].append(values[a].view(np.int64))
            found[1].append(values[b].view(np.int64))
            part = _join(part, a, b)
        gap += 1
    if not found[0]:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(found[0]), np.concatenate(found[1])


def _join(part: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``part`` after linking ``a`` with ``b``: every row points at the lowest row it reaches."""
    while True:
        x, y = part[a], part[b]
        if (x == y).all():
            return part
        low = np.minimum(x, y)
        np.minimum.at(part, x, low)
        np.minimum.at(part, y, low)
        while (further := part[part]).sum() != part.sum():
            part = further


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and group of each document: ``doc_id, simhash, component_id``.

    ``component_id`` is the smallest id that can be reached over links, the document's own
    included. Texts without words have fingerprint zero and link like any other. Rows without
    an id have a group but cannot name it; it is null if no row of the group has an id.
    """
    marked = with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle).drop("text").checkpoint()
    distinct = marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id")).checkpoint()
    parts = connected_components(links(distinct.select("simhash"), max_bits))
    joined = distinct.join(parts, distinct["simhash"] == parts["node"], "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("component")
    )
    # Grouped by a struct, so that the join reads both sides from a shuffle and can split a large group.
    lowest = joined.groupBy(F.struct("component").alias("g")).agg(F.min("first_id").alias("component_id")).select("g.component", "component_id")
    named = joined.join(lowest, "component").select("simhash", "component_id")
    return marked.join(named, "simhash").select("doc_id", "simhash", "component_id")
