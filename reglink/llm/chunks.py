"""Fingerprints of documents that tell how much text two of them share, wherever it stands.

A text is cut where a rolling gear hash of its last bytes meets a mask, so cuts depend on what
is written there and not on how far from the start it stands: text that moved is cut as before.
Chunk sizes are normalised by two masks. Until a chunk has its usual size a cut must meet the
stricter one, after that the looser one. The fingerprint is the set of the chunks' digests with
their lengths, and two documents are compared by the bytes in chunks that both of them have.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from reglink.llm.columns import slices, without

#: Fixed pseudo-random values of the 256 bytes, for the rolling hash and for the digests.
GEAR, DIGEST = np.random.default_rng(13).integers(0, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes that the rolling hash looks back on: a power of two, and no more than a chunk has at least.
BACK = 8
#: Least and usual bytes of a chunk, and the masks for cuts before and after the usual size.
LEAST, USUAL = 8, 16
STRICT, LOOSE = np.uint64(0x1F << 40), np.uint64(0x07 << 40)
#: An odd factor and its inverse, to take the digest of any stretch from running sums.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
#: The upper bits of a chunk's entry are its digest, the lower ones its length.
LENGTH_BITS = 24
#: Bytes hashed at a time, which bounds the memory that a long text takes.
BLOCK = 1 << 20
#: Text that is taken at a time, or one row if that has more.
SLICE = 4 << 20


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values, kind="stable")
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _powers(factor: int, count: int) -> np.ndarray:
    out = np.full(count, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


FORWARD, BACKWARD = _powers(FACTOR, BLOCK), _powers(INVERSE, BLOCK)


def _places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places where the rolling hash meets the loose mask, and those where it meets the strict one."""
    loose, strict = [], []
    for at in range(0, len(data), BLOCK):
        before = min(at, BACK)
        rolling, back = GEAR[data[at - before : at + BLOCK]], 1
        while back < BACK:
            rolling[back:] += rolling[:-back] << np.uint64(back)
            back *= 2
        rolling = rolling[before:]
        met = np.flatnonzero(rolling & LOOSE == 0)
        loose.append(met + at + 1)
        strict.append(met[rolling[met] & STRICT == 0] + at + 1)
    return np.concatenate(loose), np.concatenate(strict)


def cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where chunks end. ``bounds`` are the ends of the texts in ``data``; no chunk spans two."""
    loose, strict = _places(data)
    # From each place where a chunk may begin, the next place where it ends, for all at once.
    begins = _distinct(np.concatenate([loose, [0], bounds]))
    early = np.append(strict, len(data) + USUAL)[np.searchsorted(strict, begins + LEAST)]
    late = np.append(loose, len(data))[np.searchsorted(loose, begins + USUAL)]
    text_end = np.append(bounds, len(data))[np.searchsorted(bounds, begins, "right")]
    follow = np.searchsorted(begins, np.minimum(np.where(early < begins + USUAL, early, late), text_end)).tolist()
    found, at, last = [], 0, len(begins) - 1
    while at < last:
        at = follow[at]
        found.append(at)
    return begins[found]


def _digests(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit digest of each chunk, which depends on its bytes alone."""
    sums, carry, scale = np.zeros(len(ends) + 1, np.uint64), np.uint64(0), 1
    for at in range(0, len(data), BLOCK):
        part = data[at : at + BLOCK]
        running = np.cumsum(DIGEST[part] * FORWARD[: len(part)], dtype=np.uint64) * np.uint64(scale) + carry
        a, b = np.searchsorted(ends, [at, at + len(part)], "right")
        sums[a + 1 : b + 1] = running[ends[a:b] - at - 1]
        carry, scale = running[-1], scale * pow(FACTOR, BLOCK, 1 << 64) % (1 << 64)
    begins = np.append(0, ends[:-1])
    far = _powers(pow(INVERSE, BLOCK, 1 << 64), len(data) // BLOCK + 1)
    digest = (sums[1:] - sums[:-1]) * far[begins // BLOCK] * BACKWARD[begins % BLOCK]
    return (digest ^ digest >> np.uint64(32)) * np.uint64(FACTOR)


def chunk_sets(texts: list[str | None]) -> list[bytes]:
    """The fingerprint of each text: its distinct chunks as ascending big-endian 64-bit entries.

    An entry holds 40 bits of digest and 24 bits of length. Greater lengths count as the largest.
    """
    parts = [(t or "").encode() for t in texts]
    bounds = np.cumsum([len(p) for p in parts], dtype=np.int64)
    data = np.frombuffer(b"".join(parts), np.uint8)
    if not len(data):
        return [b""] * len(parts)
    ends = cuts(data, bounds)
    size = np.minimum(np.diff(ends, prepend=0), (1 << LENGTH_BITS) - 1).astype(np.uint64)
    entries = _digests(data, ends) >> np.uint64(LENGTH_BITS) << np.uint64(LENGTH_BITS) | size
    edges = np.searchsorted(ends, bounds, "right").tolist()
    return [_distinct(entries[a:b]).astype(">u8").tobytes() for a, b in zip([0, *edges], edges, strict=False)]


def with_fingerprints(
    docs: DataFrame, texts: Mapping[str, str], alike: Mapping[str, tuple[str, str]] | None = None
) -> DataFrame:
    """Add the fingerprint of each whole text; ``texts`` maps columns to the names of their fingerprints.

    ``alike`` names further columns, each with the two new fingerprints whose likeness it gets.
    Null and empty texts have an empty fingerprint. Columns whose names clash with the new ones
    are replaced.
    """
    alike = dict(alike or {})
    kept = without(docs, [*texts.values(), *alike])
    added = [StructField(name, BinaryType()) for name in texts.values()] + [StructField(name, DoubleType()) for name in alike]
    schema = StructType([*kept.schema.fields, *added])
    places = [kept.columns.index(c) for c in texts]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Ranges stand for the rows, as they have the texts' lengths.
            lengths = np.sum([_lengths(batch.column(i)) for i in places], axis=0)
            for a, b in slices([range(n) for n in lengths], SLICE):
                part = batch.slice(a, b - a)
                found = {name: chunk_sets(part.column(i).to_pylist()) for name, i in zip(texts.values(), places, strict=True)}
                near = [[likeness(*both) for both in zip(found[x], found[y], strict=True)] for x, y in alike.values()]
                columns = [pa.array(c, pa.binary()) for c in found.values()] + [pa.array(c, pa.float64()) for c in near]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], names=schema.names)

    return kept.mapInArrow(mark, schema)


def _lengths(texts: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)


def likeness(a: bytes | None, b: bytes | None) -> float:
    """The share of the shorter document's chunks, by length, that the other one has too.

    Two empty fingerprints are alike (1), an empty one is like no other (0).
    """
    a, b = (np.frombuffer(x or b"", ">u8").astype(np.uint64) for x in (a, b))
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    weight = lambda entries: int((entries & np.uint64((1 << LENGTH_BITS) - 1)).sum())
    return weight(np.intersect1d(a, b, assume_unique=True)) / min(weight(a), weight(b))


@F.pandas_udf(DoubleType())
def likeness_of(a: pd.Series, b: pd.Series) -> pd.Series:
    """``likeness`` of two fingerprint columns."""
    return pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)], dtype=float)
