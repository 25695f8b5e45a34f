"""Byte-level BPE encoding and decoding in padded numpy matrices.

A text is cut into pieces by the vocabulary's split pattern. Pieces of words not met before are
encoded together: they are bucketed by length into padded matrices of token ids, and in each
round every row merges its leftmost pair of lowest rank, found through a hashed pair table.
The row is then compacted. Rows without a pair to merge leave the matrix. Words repeat
heavily in a corpus, so finished ones are remembered up to a bounded number.

Token ids are stored packed as little-endian unsigned 32-bit integers in a binary column.
"""

from __future__ import annotations

import base64
import hashlib
import heapq

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from reglink.llm.columns import with_columns

#: How texts are cut into pieces before merging, as published with the vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
NO_RANK = np.int32((1 << 31) - 1)
PADDING = np.int32(-1)
_EMPTY = np.int64(-1)
#: A space inside a run of white space, or after white space at the end of the text.
_INNER_SPACE = regex.compile(r"\s (?:\s|\Z)").search


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of their merger."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self.bits = max(4, int(4 * len(merged) + 1).bit_length())
        self.keys = np.full(1 << self.bits, _EMPTY)
        self.values = np.full(1 << self.bits, NO_RANK, np.int32)
        keys = (left.astype(np.int64) << 32) | right
        slots, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[slots[todo]] == _EMPTY]
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots[todo]] == keys[todo]
            self.values[slots[todo[placed]]] = merged[todo[placed]]
            todo = todo[~placed]
            slots[todo] = (slots[todo] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the merged pairs; ``NO_RANK`` where a pair has no merger."""
        keys = (left.astype(np.int64) << 32) | right
        slots = self._slot(keys)
        out = self.values[slots]
        open_ = np.flatnonzero(self.keys[slots] != keys)
        while len(open_):
            found = self.keys[slots[open_]]
            out[open_[found == _EMPTY]] = NO_RANK
            open_ = open_[found != _EMPTY]
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
            hit = self.keys[slots[open_]] == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit]
        return out


class ByteBPE:
    """Encoder and decoder for one vocabulary of ``(token bytes, rank)``."""

    #: Longer pieces are merged by a heap, as a matrix row would take a round per merge.
    MAX_ROW = 256
    #: Rows merged together; bounds the matrices.
    MAX_ROWS = 1 << 14
    #: Encoded words remembered at a time.
    MAX_WORDS = 150_000

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.find_pieces = regex.compile(pattern).findall
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append((left, right, rank))
        table = np.array(pairs or [(0, 0, NO_RANK)], dtype=np.int64)
        self.pairs = PairTable(table[:, 0], table[:, 1], table[:, 2])
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed token ids of each text; nothing for null and empty texts."""
        words = [self._words(t) if t else [] for t in texts]
        missing = {w for found in words for w in found if w not in self.known}
        if len(self.known) + len(missing) > self.MAX_WORDS:
            self.known = {}
            missing = {w for found in words for w in found}
        cut = {w: self.find_pieces(w) for w in missing}
        ids = self._merge({p for pieces in cut.values() for p in pieces})
        for word, pieces in cut.items():
            self.known[word] = b"".join([ids[p] for p in pieces])
        known = self.known
        return [b"".join([known[w] for w in found]) for found in words]

    def _words(self, text: str) -> list[str]:
        """Parts of a text that the split pattern never joins: a cut before every space.

        Inside a run of white space a piece may go on over a space, so such texts are cut by
        the pattern itself.
        """
        if "\0" in text or _INNER_SPACE(text):
            return self.find_pieces(text)
        return text.replace(" ", "\0 ").split("\0")

    def _merge(self, pieces: set[str]) -> dict[str, bytes]:
        out: dict[str, bytes] = {}
        buckets: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            whole = self.ranks.get(raw)
            if whole is not None:
                out[piece] = whole.to_bytes(4, "little")
            elif len(raw) > self.MAX_ROW:
                out[piece] = self._merge_long(raw)
            else:
                buckets.setdefault(len(raw) if len(raw) < 24 else -(-len(raw) // 8) * 8, []).append((piece, raw))
        for width, rows in buckets.items():
            for at in range(0, len(rows), self.MAX_ROWS):
                self._merge_rows(rows[at : at + self.MAX_ROWS], width, out)
        return out

    def _merge_rows(self, rows: list[tuple[str, bytes]], width: int, out: dict[str, bytes]) -> None:
        padded = np.frombuffer(b"".join([raw.ljust(width, b"\0") for _, raw in rows]), np.uint8)
        ids = self.byte_ids[padded.reshape(len(rows), width)]
        size = np.array([len(raw) for _, raw in rows])
        ids[np.arange(width) >= size[:, None]] = PADDING
        ranks = np.full(ids.shape, NO_RANK)
        r, c = np.nonzero(ids[:, 1:] != PADDING)
        ranks[r, c] = self.pairs.find(ids[r, c], ids[r, c + 1])
        row_of = np.arange(len(rows))
        while True:
            row = np.arange(len(ids))
            at = ranks.argmin(axis=1)
            best = ranks[row, at]
            open_ = best != NO_RANK
            if not open_.all():
                step, done = 4 * ids.shape[1], ~open_
                packed = ids[done].astype("<u4").tobytes()
                for k, (i, n) in enumerate(zip(row_of[done].tolist(), size[done].tolist(), strict=True)):
                    out[rows[i][0]] = packed[k * step : k * step + 4 * n]
                ids, ranks, row_of, size, at, best = (x[open_] for x in (ids, ranks, row_of, size, at, best))
                row = row[: len(ids)]
            if not len(ids):
                return
            ids[row, at] = best
            keep = np.ones(ids.shape, bool)
            keep[row, at + 1] = False
            ids = ids[keep].reshape(len(ids), -1)
            ranks = ranks[keep].reshape(ids.shape)
            size = size - 1
            for left in (at - 1, at):
                r = np.flatnonzero((left >= 0) & (left < size))
                c = left[r]
                ranks[r, c] = NO_RANK
                r, c = r[c + 1 < size[r]], c[c + 1 < size[r]]
                ranks[r, c] = self.pairs.find(ids[r, c], ids[r, c + 1])

    def _merge_long(self, raw: bytes) -> bytes:
        """The same merges for one long piece: a heap of pairs over a linked list."""
        part = [raw[i : i + 1] for i in range(len(raw))]
        after, before = list(range(1, len(raw) + 1)), list(range(-1, len(raw) - 1))
        ranks, end = self.ranks, len(raw)
        heap = [
            (rank, i, 2)
            for i in range(end - 1)
            if (rank := ranks.get(raw[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i]
            if not part[i] or j >= end or len(part[i]) + len(part[j]) != size:
                continue
            part[i] += part[j]
            part[j] = b""
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < end:
                    joined = part[left] + part[after[left]]
                    rank = ranks.get(joined)
                    if rank is not None:
                        heapq.heappush(heap, (rank, left, len(joined)))
        return np.array([ranks[p] for p in part if p], "<u4").tobytes()


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file of ``base64-token rank`` lines.

    The file is read on the driver: its size is that of a vocabulary, whatever the corpus.
    """
    with open(path, "rb") as lines:
        return {base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())}


#: The vocabulary last used by this worker process, so that its next tasks find it ready.
_READY: dict[str, ByteBPE] = {}


def _encoder(key: str, shared: Broadcast) -> ByteBPE:
    if key not in _READY:
        _READY.clear()
        _READY[key] = ByteBPE(shared.value)
    return _READY[key]


def _share(docs: DataFrame, ranks: dict[bytes, int]) -> tuple[str, Broadcast]:
    """The vocabulary for the executors, with a key that tells it from others."""
    key = hashlib.sha256(b"".join(b"%d %b\n" % (rank, token) for token, rank in ranks.items())).hexdigest()
    return key, docs.sparkSession.sparkContext.broadcast(ranks)


#: Characters encoded at a time.
CHUNK = 2 << 20


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """Add ``token_ids``: the packed ids of each whole text, without special tokens.

    Null and empty texts get an empty value. Texts are never cut, and other columns are kept.
    """
    key, shared = _share(docs, ranks)

    def make():
        encoder = _encoder(key, shared)
        return lambda texts: [pa.array(encoder.encode(texts), pa.binary())]

    return with_columns(docs, text, "token_ids binary", make, CHUNK)


def token_list(ranks: dict[bytes, int]) -> list[bytes]:
    """The bytes of each token, by id."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def decode(packed: bytes | None, tokens: list[bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join([tokens[i] for i in np.frombuffer(packed or b"", "<u4").tolist()])


def decode_documents(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes that the packed ids stand for; empty for null."""
    shared = docs.sparkSession.sparkContext.broadcast(token_list(ranks))

    def make():
        tokens = shared.value
        return lambda packed: [pa.array([decode(p, tokens) for p in packed], pa.binary())]

    return with_columns(docs, ids, "decoded binary", make, CHUNK)
