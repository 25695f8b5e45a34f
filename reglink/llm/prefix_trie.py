"""The trie of conversation prefixes: which first turns conversations share, and what that saves.

Every prefix of a conversation has a digest. A count-min sketch of all digests is built first, with
counters that stop at two. An estimate of one proves that a prefix occurs once, and so do all
longer prefixes of that conversation: these tails become trie nodes where they are, without a
shuffle. Only prefixes that may be shared are shuffled and grouped exactly.

What a node says about its subtree needs no walk down the trie. Each node belongs to its smallest
member, so a conversation owns its path from some depth on. A few numbers for each conversation,
summed over a node's members, then give the leaves, children and saved text below it.

Turns are sorted by ranges, so a conversation of any length is spread over tasks. The state in
which a task ends is handed to the next one: a digest of a whole prefix follows from those of its
two parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglink.llm.columns import stored
from reglink.sources.workdir import checkpoint_root

#: Prefix digests are polynomials of turn digests at a fixed point, modulo a prime.
PRIME, POINT = (1 << 127) - 1, 0x5851F42D4C957F2D14057B7EF767814F
#: Rows of the sketch, counters in a row for each prefix, and the most counters in a row. In a fuller
#: sketch fewer prefixes are proved single, and more are shuffled; results stay the same.
ROWS, SPARE, WIDEST = 3, 4, 1 << 24
#: Counters that are merged at a time.
PIECE = 1 << 16

PATH = "conv_id bigint, depth bigint, digest binary, above binary, chars bigint, chars_so_far bigint, is_last boolean"


@dataclass(frozen=True)
class Trie:
    """``nodes`` and their ``ends``: a row ``conv_id, depth, member`` for each conversation that ends at a node."""

    nodes: DataFrame
    ends: DataFrame


@dataclass(frozen=True)
class _State:
    """What is known of a conversation after some of its turns."""

    turns: int = 0
    digest: int = 0
    chars: int = 0

    def then(self, other: _State) -> _State:
        digest = (self.digest * pow(POINT, other.turns, PRIME) + other.digest) % PRIME
        return _State(self.turns + other.turns, digest, self.chars + other.chars)


def _turn(digest: bytes, chars: int) -> _State:
    return _State(1, int.from_bytes(digest) % PRIME, chars)


def prefixes(turns: DataFrame) -> DataFrame:
    """One row of ``PATH`` for each turn, about the conversation up to it."""
    said = F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text")
    filled = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).select("conv_id", "turn", F.unhex(F.md5(said.cast("binary"))).alias("digest"), F.length("text").cast("bigint").alias("chars"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "digest"]
    # Kept as dealt, as a second sort could draw other bounds.
    dealt = filled.repartitionByRange(*order).sortWithinPartitions(*order).select(
        F.spark_partition_id().alias("part"), "conv_id", "digest", "chars"
    ).checkpoint()

    def last_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = first = conv = None
        state = _State()
        for batch in batches:
            for part, now, digest, chars in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                first = now if first is None else first
                state = (state if now == conv else _State()).then(_turn(digest, chars))
                conv = now
        if part is not None:
            row = {"part": part, "first": first, "last": conv, "turns": state.turns, "digest": state.digest.to_bytes(16), "chars": state.chars}
            yield pa.RecordBatch.from_pylist([row])

    # One row for each task.
    found = sorted(dealt.mapInArrow(last_states, "part bigint, first bigint, last bigint, turns bigint, digest binary, chars bigint").collect())
    before: dict[int, _State] = {}
    goes_on = {a.part for a, b in zip(found, found[1:], strict=False) if a.last == b.first}
    conv, state = None, _State()
    for row in found:
        before[row.part] = state if row.first == conv else _State()
        own = _State(row.turns, int.from_bytes(row.digest), row.chars)
        state = before[row.part].then(own) if row.first == row.last else own
        conv = row.last

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, conv, state, part = None, None, _State(), None
        names = [c.split()[0] for c in PATH.split(", ")]
        for batch in batches:
            rows = []
            for part, now, digest, chars in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held:
                    rows.append((*held, now != conv))
                above = state if now == conv else before[part] if conv is None else _State()
                state, conv = above.then(_turn(digest, chars)), now
                held = (now, state.turns, state.digest.to_bytes(16), above.digest.to_bytes(16), chars, state.chars)
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema=PATH_TYPES)
        if held:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*held, part not in goes_on), strict=True))], schema=PATH_TYPES)

    return dealt.mapInArrow(follow, PATH)


PATH_TYPES = pa.schema([
    (c.split()[0], {"bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}[c.split()[1]]) for c in PATH.split(", ")
])


def _counters(digests: pa.Array, width: int) -> np.ndarray:
    """The place of each digest's counter in every row of a sketch, by rows."""
    halves = np.frombuffer(b"".join(digests.to_pylist()), ">u8").astype(np.uint64).reshape(-1, 2)
    steps = np.arange(ROWS, dtype=np.uint64)[:, None]
    return ((halves[:, 0] + steps * (halves[:, 1] | np.uint64(1))) % np.uint64(width)).astype(np.int64) + steps.astype(np.int64) * width


def _count(table: np.ndarray, places: np.ndarray) -> None:
    found, times = np.unique(places, return_counts=True)
    table[found] = np.minimum(table[found] + np.minimum(times, 2), 2)


def count_min(paths: DataFrame, width: int) -> np.ndarray:
    """The counters of all prefix digests, each 0, 1 or 2 for more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(ROWS * width, np.uint8)
        for batch in batches:
            for row in _counters(batch.column(0), width):
                _count(table, row)
        for at in range(0, len(table), PIECE):
            if table[at : at + PIECE].any():
                yield pa.RecordBatch.from_pylist([{"at": at, "counters": table[at : at + PIECE].tobytes()}])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counters in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                new = np.frombuffer(counters, np.uint8)
                pieces[at] = np.minimum(pieces[at] + new, 2) if at in pieces else new
        for at, counters in pieces.items():
            yield pa.RecordBatch.from_pylist([{"at": at, "counters": counters.tobytes()}])

    shape = "at bigint, counters binary"
    table = np.zeros(ROWS * width, np.uint8)
    for row in paths.select("digest").mapInArrow(count, shape).repartition("at").mapInArrow(merge, shape).toLocalIterator():
        table[row.at : row.at + len(row.counters)] = np.frombuffer(row.counters, np.uint8)
    return table


def _screened(paths: DataFrame, width: int) -> DataFrame:
    """``paths`` with ``in_tail``: whether the sketch proves that the prefix above occurs once."""
    table = paths.sparkSession.sparkContext.broadcast(count_min(paths, width))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            depth = batch.column(1).to_numpy()
            estimate = table.value[_counters(batch.column(3), width)].min(axis=0)
            single = pa.array((depth > 1) & (estimate == 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, single], names=[*batch.schema.names, "in_tail"])

    return paths.mapInArrow(screen, f"{PATH}, in_tail boolean")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all prefixes of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Turns are taken in order of ``turn``, null first; those with equal numbers follow each other
    in an arbitrary but fixed order. Null roles and texts are empty. ``conversations`` may name
    further ids, whose conversations have no turns. Rows without an id are no conversation.

    Each distinct sequence of first turns is a node, the root with none at depth 0 included.
    ``nodes`` has its smallest member as ``conv_id``, so its text is that conversation's turn
    ``depth``; then ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself included) and
    ``saved_chars`` (characters in its subtree that are said again by further members). Without
    any conversation there is no node.
    """
    checkpoint_root(turns.sparkSession)
    paths = stored(prefixes(turns), "conversation-prefixes")
    width = min(WIDEST, max(1 << 10, 1 << (SPARE * paths.count()).bit_length()))
    screened = _screened(paths, width)
    tails = screened.where("in_tail").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).cast("bigint").alias("n_convs"),
        (~F.col("is_last")).cast("bigint").alias("n_children"), F.lit(1).cast("bigint").alias("n_leaves"), F.lit(0).cast("bigint").alias("saved_chars"),
    )
    # Grouped by structs, so that the joins read both sides from a shuffle and can be split.
    open_ = screened.where("NOT in_tail").drop("in_tail", "above")
    owners = open_.groupBy(F.struct("digest").alias("g")).agg(
        F.min("conv_id").alias("owner"), F.min("is_last").alias("childless")
    ).select("g.digest", "owner", "childless")
    shared = stored(open_.join(owners, "digest").withColumn("own", F.col("owner") == F.col("conv_id")), "shared-prefixes")
    others = F.when(~F.col("own"), F.col("depth"))
    each = shared.groupBy(F.struct("conv_id").alias("g")).agg(
        (F.coalesce(F.max(others), F.lit(0)) + 1).alias("owned_from"),
        F.max_by("owner", others).alias("joined"),
        F.coalesce(F.max(F.when(~F.col("own"), F.col("chars_so_far"))), F.lit(0)).alias("said_before"),
        # A tail ends in a leaf of its own.
        F.min(~F.col("is_last") | (F.col("own") & F.col("childless"))).cast("bigint").alias("leaf"),
    ).select("g.conv_id", "owned_from", "joined", "said_before", "leaf")
    silent = turns.select("conv_id").limit(0) if conversations is None else conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(
        paths.where("depth = 1").select("conv_id"), "conv_id", "left_anti"
    )
    root = each.select("conv_id", (F.col("owned_from") == 1).cast("bigint").alias("child"), "leaf", "said_before").union(
        silent.select("conv_id", F.lit(0), F.lit(0), F.lit(0))
    ).agg(
        F.min("conv_id").alias("conv_id"), F.lit(0).cast("bigint").alias("depth"), F.lit(None).cast("bigint").alias("parent_conv_id"),
        F.count("*").alias("n_convs"), F.sum("child").alias("n_children"), F.greatest(F.sum("leaf"), F.lit(1)).alias("n_leaves"),
        F.sum("said_before").alias("saved_chars"),
    ).where("n_convs > 0")
    root = turns.sparkSession.createDataFrame(root.collect(), root.schema)
    first = F.lit((root.first() or {"conv_id": None})["conv_id"]).cast("bigint")
    begun = F.col("chars_so_far") - F.col("chars")
    parent = F.when(F.col("depth") > F.col("owned_from"), F.col("conv_id")).otherwise(F.coalesce("joined", first))
    nodes = shared.join(each, "conv_id").groupBy("digest").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.min_by(parent, "conv_id").alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.sum((~F.col("is_last") & (F.col("owned_from") <= F.col("depth") + 1)).cast("bigint")).alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.greatest(F.col("said_before") - begun, F.lit(0))).alias("saved_chars"),
    ).drop("digest")
    member = F.col("conv_id").alias("member")
    ends = (
        shared.where("is_last").select(F.col("owner").alias("conv_id"), "depth", member)
        .union(screened.where("in_tail AND is_last").select("conv_id", "depth", member))
        .union(silent.select(first.alias("conv_id"), F.lit(0), member))
    )
    return Trie(root.union(nodes).union(tails), ends)


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """``conv_id, depth, ends_sha256``: SHA-256 of the ids that end at a node, ascending, joined by commas.

    Ids are put together in parallel, by ranges. What is left to one task for a node with very many
    is to pass their text through the hash function, piece by piece.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            conv, depth, member = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero(np.append(True, (conv[1:] != conv[:-1]) | (depth[1:] != depth[:-1]))) if len(conv) else []
            for a, b in zip(starts, [*starts[1:], len(conv)], strict=True):
                row = {"conv_id": conv[a], "depth": depth[a], "from_id": member[a], "ids": ",".join(map(str, member[a:b].tolist()))}
                yield pa.RecordBatch.from_pylist([row])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, found = None, None
        result = lambda: pa.RecordBatch.from_pylist([{"conv_id": node[0], "depth": node[1], "ends_sha256": found.hexdigest()}])
        for batch in batches:
            for conv, depth, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node == (conv, depth):
                    found.update(b",")
                else:
                    if node:
                        yield result()
                    node, found = (conv, depth), hashlib.sha256()
                found.update(ids.encode())
        if node:
            yield result()

    order = ["conv_id", "depth", "member"]
    pieces = ends.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, "conv_id bigint, depth bigint, from_id bigint, ids string")
    return pieces.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "from_id").mapInArrow(
        digest, "conv_id bigint, depth bigint, ends_sha256 string"
    )
