"""Exact nearest vectors by integer inner product, in tiled matrix products.

Vectors are packed into blocks. Every block of queries meets every shard of candidates in one
matrix product, of which each query's best few are selected at once. These short lists are
merged within each task and then across tasks, so only a few rows per query and task move.

Blocks of queries are put together in groups that fit a task. A shard is sent once to each group,
and a group once to each handful of shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a shard, and queries in a block: a product of both takes 64 MB.
SHARD, QUERIES = 8192, 1024
#: Components of all queries in a group, about, and shards that are sent to the same task.
GROUP, HANDFUL = 1 << 23, 8


def _pack(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks ``(width, ids, components)`` of up to ``rows`` usable vectors of equal length."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(width: int) -> pa.RecordBatch:
            found = sorted(waiting.pop(width), key=lambda v: v[0])
            ids = np.array([i for i, _ in found], np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array([width], pa.int32()), pa.array([ids.tobytes()]), pa.array([np.stack([v for _, v in found]).tobytes()])],
                names=["width", "ids", "components"],
            )

        for batch in batches:
            for i, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if i is None or not vector.is_valid or vector.values.null_count:
                    continue
                scaled = np.floor(256 * vector.values.to_numpy(zero_copy_only=False).astype(np.float64))
                if not np.isfinite(scaled).all():
                    continue
                waiting.setdefault(len(scaled), []).append((i, scaled))
                if len(waiting[len(scaled)]) == rows:
                    yield block(len(scaled))
        for width in list(waiting):
            yield block(width)

    return vectors.mapInArrow(pack, "width int, ids binary, components binary")


def best_in_tile(queries: np.ndarray, query_ids: np.ndarray, shard: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """``(query id, id, score)`` of each query's ``k`` best; ``ids`` ascend, so ties go to the lower.

    Products are exact: in floating point while sums stay below 2^53 by a bound on the
    components, and in whole numbers of any size otherwise.
    """
    bound = np.abs(queries).max(initial=0) * np.abs(shard).max(initial=0) * max(1, queries.shape[1])
    if bound < 1 << 48:
        scores = (queries @ shard.T).astype(np.int64)
    else:
        whole = np.vectorize(int, otypes=[object])
        scores = whole(queries) @ whole(shard).T
    order = scores * len(ids) + (len(ids) - 1 - np.arange(len(ids)))
    own = query_ids[:, None] == ids
    if scores.dtype == object:
        top = np.argsort(-order, axis=1)[:, : k + int(own.sum(axis=1).max(initial=0))]
    else:
        order[own] = np.iinfo(np.int64).min
        keep = min(k, len(ids))
        top = np.argpartition(order, len(ids) - keep, axis=1)[:, len(ids) - keep :]
    rows = np.repeat(np.arange(len(queries)), top.shape[1])
    columns = top.ravel()
    other = ~own[rows, columns]
    rows, columns = rows[other], columns[other]
    return query_ids[rows], ids[columns], scores[rows, columns].astype(np.int64)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` best other rows: ``query_id, rank, vec_id, score``.

    Queries are the rows for which ``is_query`` holds. Components count as ``floor(256 * x)``.
    Vectors that are null, or hold null or non-finite components, take no part, nor do rows
    without an id. Vectors are compared with those of equal length, empty ones too, whose products are
    0. Ties go to the smaller id.
    A query without any partner has no row.
    """
    named = vectors.select(F.col(vec_id).cast("bigint"), F.col(vector))
    shards = _pack(named, SHARD).checkpoint()
    queries = _pack(vectors.where(is_query).select(F.col(vec_id).cast("bigint"), F.col(vector)), QUERIES).checkpoint()
    groups = -(-(queries.agg(F.sum(F.octet_length("components") / 8)).first()[0] or 0) // GROUP)
    groups, handfuls = max(1, int(groups)), max(1, -(-shards.count() // HANDFUL))
    columns = ["width", "ids", "components"]
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.monotonically_increasing_id(), F.lit(n)).cast("int")
    cells = (
        queries.select(*columns, F.lit(0).alias("part"), dealt(groups).alias("group")).withColumn("handful", every(handfuls))
        .union(shards.select(*columns, F.lit(1), F.lit(0), dealt(handfuls).alias("handful")).withColumn("group", every(groups)).select(*columns, F.lit(1), "group", "handful"))
        .repartitionById(groups * handfuls, F.col("group") * handfuls + F.col("handful")).sortWithinPartitions("part").select("part", *columns)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for part, width, ids, components in zip(*batch.columns, strict=True):
                ids = np.frombuffer(ids.as_buffer(), np.int64)
                matrix = np.frombuffer(components.as_buffer()).reshape(len(ids), width.as_py())
                if part.as_py() == 0:
                    waiting.setdefault(width.as_py(), []).append((ids, matrix))
                    continue
                for query_ids, own in waiting.get(width.as_py(), []):
                    found = best_in_tile(own, query_ids, matrix, ids, k)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["query_id", "vec_id", "score"])

    lists = cells.mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    # Spark keeps the first k of each task before the shuffle and merges those.
    return lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
