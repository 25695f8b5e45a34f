"""Removal of passages that occur more than once in a corpus, to the byte.

Every byte covered by a string of ``length`` bytes that also starts anywhere else is removed.

1. Each window of that length is filed under its anchor, the 32-byte string of lowest hash
   in it. Equal windows have equal anchors. Consecutive windows whose anchor
   lies at the same place form a stretch.
2. Anchors that occur once are dropped; this settles most of the corpus. Equal stretches under
   one anchor are repeats as a whole, so copied text is settled by counting.
3. Different stretches under one anchor are compared: they are cut into phrases at places that
   depend only on nearby text, and a suffix array over the phrases finds the runs that occur
   twice. Windows around those runs are then checked byte for byte by hash.

Only distinct stretches are ever compared, so a passage copied a million times costs one row
per copy in a count. Where one anchor has very many different stretches, their windows are
counted by an aggregate instead of in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reglink.llm.columns import slices, stored, with_columns, without
from reglink.llm.suffix_array import suffix_array

ANCHOR = 32
#: A phrase starts at the lowest 8-byte hash of some 40 neighbouring ones.
GRAM, REACH = 8, 40
#: Different stretches of one anchor that are compared in one task.
CROWD = 20_000
#: Bytes handled at a time; the hash arrays take eight times as much each.
CHUNK = 4 << 20

_rng = np.random.default_rng(200)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_ODD = _rng.integers(1, 1 << 62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on, by joining ever longer halves."""
    out, width, level = _BYTE[data], 1, 0
    while width < size:
        step = min(width, size - width)
        out = out[:-step] * _ODD[level] + out[step:]
        out ^= out >> np.uint64(29)
        width, level = width + step, level + 1
    return out


def sliding(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``extreme`` over each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = extreme(values[:-step], values[step:])
        done += step
    return values


def stretches(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Text index, start, windows, anchor hash and content hash of each stretch."""
    data = b"".join(texts)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    if len(data) < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    grams = gram_hashes(np.frombuffer(data, np.uint8), ANCHOR)
    lowest = sliding(np.minimum, grams, length - ANCHOR + 1)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(lowest)]
    inside = np.arange(length, length + len(lowest)) <= ends[owner]
    new = np.ones(len(lowest), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
    # Where text repeats itself, the next window may have the same anchor further on.
    new[1:] |= grams[: len(lowest) - 1] == lowest[:-1]
    start = np.flatnonzero(new)
    stop = np.append(start[1:], len(lowest))
    start, stop = start[inside[start]], stop[inside[start]]
    digest = xxhash.xxh64_intdigest
    content = [digest(data[a : b + length - 1]) for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
    owner = owner[start]
    return owner, start - (ends - sizes)[owner], stop - start, lowest[start], np.array(content, np.uint64)


def phrases(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and symbol of each phrase in strings that lie end to end in ``data``."""
    low = sliding(np.minimum, hashes := gram_hashes(data, GRAM), REACH)
    padded = np.concatenate([np.zeros(REACH - 1, np.uint64), low, np.zeros(REACH - 1, np.uint64)])
    cuts = np.flatnonzero(sliding(np.maximum, padded, REACH) == hashes)
    begin, end = cuts[:-1], cuts[1:]
    same = np.searchsorted(ends, begin, "right") == np.searchsorted(ends, end, "right")
    begin, end = begin[same], end[same]
    powers = np.cumprod(np.full(len(data), _ODD[-1], np.uint64))
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * powers)])
    symbols = (total[end] - total[begin]) * powers[len(data) - 1 - begin]
    return begin, end, np.unique(symbols, return_inverse=True)[1]


def repeated_runs(owner: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """For each phrase, how many phrases from it on occur in that order elsewhere too."""
    count = int(owner.max()) + 1
    at = np.arange(len(owner)) + owner
    text = np.zeros(len(owner) + count + 1, np.int64)
    text[at] = symbols + count + 1
    gaps = np.flatnonzero(text[:-1] == 0)
    text[gaps] = np.arange(1, len(gaps) + 1)
    order = np.array(suffix_array(text))
    common, open_ = np.zeros(len(order), np.int64), np.arange(1, len(order))
    while len(open_):
        a, b = order[open_] + common[open_], order[open_ - 1] + common[open_]
        open_ = open_[text[a] == text[b]]
        common[open_] += 1
    longest = np.zeros(len(text), np.int64)
    longest[order] = np.maximum(common, np.append(common[1:], 0))
    return longest[at]


def repeated_windows(strings: list[bytes], length: int) -> np.ndarray:
    """Positions in the joined strings where a window starts that occurs twice in them."""
    data = np.frombuffer(b"".join(strings), np.uint8)
    ends = np.cumsum([len(s) for s in strings])
    begin, end, symbols = phrases(data, ends)
    if not len(begin):
        return np.empty(0, np.int64)
    owner = np.unique(np.searchsorted(ends, begin, "right"), return_inverse=True)[1]
    runs = repeated_runs(owner, symbols)
    run = np.flatnonzero(runs)
    # A repeated window has its first sure cut at most this far in, and its last one this far off.
    margin = GRAM + 2 * REACH
    first, last = begin[run] - margin, np.minimum(begin[run] + 1, end[run + runs[run] - 1] + margin - length + 1)
    first, last = np.maximum(first, 0), np.maximum(last, 0)
    marks = np.zeros(len(data) + 1, np.int64)
    np.add.at(marks, first[last > first], 1)
    np.add.at(marks, last[last > first], -1)
    maybe = np.flatnonzero(np.cumsum(marks[:-1]) > 0)
    maybe = maybe[maybe + length <= ends[np.minimum(np.searchsorted(ends, maybe, "right"), len(ends) - 1)]]
    _, back, times = np.unique(gram_hashes(data, length)[maybe], return_inverse=True, return_counts=True)
    return maybe[times[back] > 1]


def _rows(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names.split())


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def repeated_spans(keyed: DataFrame, length: int = 200) -> DataFrame:
    """Spans ``(key, begin, end)`` of bytes covered by repeated windows; they may overlap.

    ``keyed`` has a non-null ``key`` and a binary column ``body``; its other columns are not
    looked at.
    """
    if length < GRAM + 4 * REACH + 2 * GRAM:
        raise ValueError(f"passages under {3 * GRAM + 4 * REACH} bytes are not supported")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, bodies = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            for a, b in slices(bodies, CHUNK):
                owner, start, count, anchor, content = stretches([x or b"" for x in bodies[a:b]], length)
                yield _rows("anchor content key start count", _signed(anchor), _signed(content), keys[a:b][owner], start, count)

    found = stored(keyed.select("key", "body").mapInArrow(
        find, "anchor bigint, content bigint, key bigint, start bigint, count bigint"
    ), "stretches")
    # Grouped by a struct, so that the join shuffles the counts again and can split a hot anchor.
    shared = found.groupBy(F.struct("anchor").alias("a")).agg(F.count("*").alias("n")).where("n > 1").select("a.anchor")
    kept = found.join(shared, "anchor")
    distinct = stored(
        kept.groupBy(F.struct("anchor", "content").alias("s"))
        .agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("key", "start", "count")])
        .select("s.*", "copies", "key", "start", "count"),
        "distinct-stretches",
    )
    whole = kept.join(distinct.where("copies > 1").select("anchor", "content"), ["anchor", "content"]).select(
        "key", F.col("start").alias("begin"), (F.col("start") + F.col("count") + length - 1).alias("end")
    )
    mixed = distinct.groupBy(F.struct("anchor").alias("a")).agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = (
        distinct.join(mixed.select("a.anchor", "kinds"), "anchor")
        .groupBy(F.col("key").alias("wanted_by"))
        .agg(F.collect_list(F.struct("anchor", "kinds", "start", "count")).alias("parts"))
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for key, body, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for p in parts:
                    a = p["start"]
                    out.append((p["anchor"], p["kinds"], key, a, body[a : a + p["count"] + length - 1]))
            if out:
                yield _rows("anchor kinds key start bytes", *zip(*out, strict=True))

    strings = stored(
        keyed.select("key", "body").join(wanted, F.col("key") == F.col("wanted_by")).select("key", "body", "parts")
        .mapInArrow(read, "anchor bigint, kinds bigint, key bigint, start bigint, bytes binary"),
        "compared-stretches",
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, starts, texts in _whole_groups(batches):
            ends = np.cumsum([len(t) for t in texts])
            at = repeated_windows(texts, length)
            owner = np.searchsorted(ends, at, "right")
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) != 1) | (np.diff(owner) != 0)
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(at)) - 1 if len(at) else first
            offset = np.array(starts) - np.append(0, ends[:-1])
            mine = owner[first]
            yield _rows("key begin end", np.array(keys, np.int64)[mine], at[first] + offset[mine], at[last] + offset[mine] + length)

    compared = (
        strings.where(F.col("kinds") <= CROWD).select("anchor", "key", "start", "bytes")
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(compare, "key bigint, begin bigint, end bigint")
    )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, start, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                hashes = gram_hashes(np.frombuffer(text, np.uint8), length)
                yield _rows("window key begin", _signed(hashes), np.full(len(hashes), key), start + np.arange(len(hashes)))

    every = strings.where(F.col("kinds") > CROWD).select("key", "start", "bytes").mapInArrow(
        windows, "window bigint, key bigint, begin bigint"
    )
    twice = every.groupBy(F.struct("window").alias("w")).count().where("count > 1").select("w.window")
    crowded = every.join(twice, "window").select("key", "begin", (F.col("begin") + length).alias("end"))
    return whole.union(compared).union(crowded)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, list[bytes]]]:
    """Keys, starts and strings of sorted rows, cut between anchors into parts of bounded size."""
    held: tuple[list, list, list] = ([], [], [])
    size, last = 0, None
    for batch in batches:
        for anchor, key, start, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if anchor != last and size >= CHUNK:
                yield held
                held, size = ([], [], []), 0
            for into, value in zip(held, (key, start, text), strict=True):
                into.append(value)
            size, last = size + len(text), anchor
    if held[0]:
        yield held


def remove_repeats(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200, whole_characters: bool = False
) -> DataFrame:
    """Add what is left of each text: ``kept`` (bytes), ``n_bytes``, ``n_removed``, ``n_spans``.

    Null texts count as empty. Rows that repeat each other are different texts, so all of a
    repeated text of at least ``length`` bytes is removed. Passages are judged on the texts as
    given, not on what is left. With ``whole_characters``, a character that is partly covered
    is removed as well, so that what is left is text. All other columns are kept; columns with the new names are
    replaced.
    """
    base = without(docs, ["kept", "n_bytes", "n_removed", "n_spans", "repeat_key", "repeat_spans"])
    body = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    keyed = base.withColumn("repeat_key", F.xxhash64(F.col(doc_id), body))
    spans = repeated_spans(keyed.select(F.col("repeat_key").alias("key"), body.alias("body")), length)
    merged = spans.groupBy("key").agg(F.collect_set(F.struct("begin", "end")).alias("repeat_spans"))
    joined = keyed.join(merged, F.col("repeat_key") == F.col("key"), "left").drop("key", "repeat_key")
    with_text = joined.withColumn("repeat_spans", F.struct(body.alias("body"), F.col("repeat_spans").alias("spans")))

    def compute(rows: list) -> list[pa.Array]:
        out = [cut(r["body"], [(s["begin"], s["end"]) for s in r["spans"] or ()], whole_characters) for r in rows]
        kept, runs = [k for k, _ in out], [n for _, n in out]
        sizes = [len(r["body"]) for r in rows]
        removed = [n - len(k) for n, k in zip(sizes, kept, strict=True)]
        return [pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())]

    added = "kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    return with_columns(with_text, "repeat_spans", added, lambda: compute).drop("repeat_spans")


def cut(body: bytes, spans: list[tuple[int, int]], whole_characters: bool = False) -> tuple[bytes, int]:
    """``body`` without the spans, and the number of maximal runs that were removed."""
    parts, runs, done, reached = [], 0, 0, -1
    for begin, end in sorted(spans):
        if whole_characters:
            while begin > 0 and body[begin] & 0xC0 == 0x80:
                begin -= 1
            while end < len(body) and body[end] & 0xC0 == 0x80:
                end += 1
        if begin > reached:
            parts.append(body[done:begin])
            runs += 1
        reached = max(reached, end)
        done = reached
    return b"".join([*parts, body[done:]]), runs
