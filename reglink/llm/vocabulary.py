"""How far the vocabulary of each source departs from the other sources of its language.

Words are counted by sorting pointers, not by building strings. Every task lays its texts side
by side in one buffer and keeps a pointer to each place where a word starts. The pointers are
sorted by the words they point at, eight bytes at a time: only runs that are still equal and go
on are looked at again. A finished run of equal words gives the number of documents it lies in
and its count in each source, and only these counts are shuffled.

All figures are whole numbers, so results don't depend on how the work was split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reglink.llm.columns import slices, stored

#: Bytes that belong to words: ASCII letters and all of every other character.
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
#: Text that a task sorts at a time; sorting takes about ten times as much memory.
BUFFER = 16 << 20
#: Words that agree in so many bytes are compared as a whole.
LONG = 64
#: Shares are counted in billionths.
BILLION = 1_000_000_000


def sort_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pointers' order by word, and whether each one in that order begins a new word.

    Pointers to equal words keep their order. ``data`` has at least eight bytes after the last word.
    """
    order, new = np.arange(len(starts)), np.zeros(len(starts), bool)
    new[:1] = True
    eight = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    left, depth = order.copy(), 0
    while len(left):
        at, run = order[left], np.cumsum(new)[left]
        if depth < LONG:
            rest = np.minimum(sizes[at] - depth, 9)  # nine: the word goes on after these eight bytes
            key = eight[starts[at] + depth].astype(np.uint64) >> (64 - 8 * np.minimum(rest, 8)).astype(np.uint64)
            by_key = np.lexsort((key, rest, run)) if depth else np.lexsort((key, rest))
            changed = (key[by_key][1:] != key[by_key][:-1]) | (rest[by_key][1:] != rest[by_key][:-1])
        else:
            words = [data[a : a + n].tobytes() for a, n in zip(starts[at], sizes[at], strict=True)]
            by_key = np.array(sorted(range(len(at)), key=lambda i: (run[i], words[i])))
            changed = np.array([words[a] != words[b] for a, b in zip(by_key, by_key[1:], strict=False)], bool)
        order[left] = at[by_key]
        new[left[1:]] |= changed
        if depth >= LONG:
            break
        depth += 8
        alone = new & np.append(new[1:], True)
        left = left[(sizes[order[left]] > depth) & ~alone[left]]
    return order, new


def count_words(texts: pa.StringArray, sources: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """``(word, source, occurrences, documents)`` for every word and source.

    ``sources`` numbers each text's source and ascends, so that equal words lie source by source.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + 8, np.uint8)
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    data[(data >= ord("A")) & (data <= ord("Z"))] |= 32
    inside = IN_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    # A word doesn't go on in the next text.
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < size)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    sizes = np.flatnonzero(last) + 1 - starts
    order, new = sort_words(data, starts, sizes)
    text = np.searchsorted(offsets, starts[order], "right") - 1
    source = sources[text]
    group, document = new.copy(), new.copy()
    group[1:] |= source[1:] != source[:-1]
    document[1:] |= text[1:] != text[:-1]
    at = np.flatnonzero(group)
    occurrences = np.diff(np.append(at, len(order)))
    documents = np.add.reduceat(document.astype(np.int64), at) if len(at) else at
    begin, length = starts[order[at]], sizes[order[at]]
    ends = np.concatenate([[0], np.cumsum(length)])
    letters = data[np.repeat(begin - ends[:-1], length) + np.arange(ends[-1])]
    words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters))
    return words.cast(pa.string()), source[at], occurrences, documents


def word_counts(docs: DataFrame) -> DataFrame:
    """Rows ``lang, term, source, occurrences, documents``, several for a word that several tasks met.

    Words are runs of letters and of characters outside ASCII; A to Z count as lower case. Null
    values are empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Ranges stand for the texts, as they have the same lengths.
            lengths = pc.binary_length(batch.column(2)).to_pylist()
            for begin, end in slices([range(n) for n in lengths], BUFFER):
                part = pa.Table.from_batches([batch.slice(begin, end - begin)]).sort_by([("lang", "ascending"), ("source", "ascending")])
                part = part.combine_chunks()
                langs, sources, texts = (c.chunk(0) for c in part.columns)
                bounds = [0, *(np.flatnonzero(pc.not_equal(langs[1:], langs[:-1]).to_numpy(zero_copy_only=False)) + 1), len(part)]
                for a, b in zip(bounds, bounds[1:], strict=False):
                    names = sources[a:b].dictionary_encode()
                    words, source, occurrences, documents = count_words(texts[a:b], names.indices.to_numpy())
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(langs[a], len(words)), words, names.dictionary.take(pa.array(source)), pa.array(occurrences), pa.array(documents)],
                        names=["lang", "term", "source", "occurrences", "documents"],
                    )

    filled = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]
    return docs.select(*filled).mapInArrow(count, "lang string, term string, source string, occurrences bigint, documents bigint")


def shared_terms(docs: DataFrame, least_documents: int = 3) -> DataFrame:
    """``lang, term, occurrences, counts`` of words in at least ``least_documents`` of a language.

    ``counts`` holds the occurrences in each source that has the word.
    """
    # Dealt by word alone, both groupings need no further shuffle. Tasks have counted already, so
    # a common word comes as one row for each task and source.
    return (
        word_counts(docs).repartition("lang", "term")
        .groupBy("lang", "term", "source").agg(F.sum("occurrences").alias("n"), F.sum("documents").alias("documents"))
        .groupBy("lang", "term").agg(
            F.sum("documents").alias("documents"), F.sum("n").alias("occurrences"), F.collect_list(F.struct("source", "n")).alias("counts")
        )
        .where(F.col("documents") >= least_documents).drop("documents")
    )


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(10^9 * count / total)``, exact for totals up to 10^15."""
    out = np.zeros(np.broadcast(count, total).shape, np.int64)
    for _ in range(3):
        whole, count = np.divmod(count * 1000, total)
        out = out * 1000 + whole
    return out + 1


def departure(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def pair_sums(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """For sources s and t, the sum over words of the departure of s from t.

    ``counts`` has a row for each word and a column for each source. Most words lie in few
    sources, so the sum is first taken as if s had no word at all, then mended where it has.
    """
    p, none = share(counts + 1, totals), share(np.ones_like(totals), totals)
    source, word = np.nonzero(counts.T)
    bounds = np.searchsorted(source, np.arange(len(totals) + 1))
    there = p[word, source]
    out = np.empty((len(totals), len(totals)), np.int64)
    for s, base in enumerate(none):
        absent = departure(base, none)
        found = np.concatenate([[0], np.cumsum(departure(base, there) - absent[source])])
        own = p[word[bounds[s] : bounds[s + 1]]]
        mended = departure(own[:, s : s + 1], own) - departure(base, own)
        out[s] = len(counts) * absent + found[bounds[1:]] - found[bounds[:-1]] + mended.sum(axis=0)
    return out


def source_divergence(docs: DataFrame, least_documents: int = 3, top: int = 200) -> DataFrame:
    """How each source of a language departs from the others, and by which words.

    A word's share in a source is ``p = 1 + floor(10^9 * (count + 1) / (N + V))``, with V words
    kept in the language (those in ``least_documents`` documents) and N their occurrences in the
    source. The departure of p from another share q is ``floor((p - q)^2 / q)``.

    Rows of part ``pair`` hold another source as ``item`` and as ``value`` the departures from it,
    summed over all kept words (0 without any). Rows of part ``term`` hold a word that the source
    uses more than its whole language does, with the departure from the language, down to rank
    ``top``. ``rank`` counts from 1 in each language, source and part, by descending value and then
    by item. Null languages, sources and texts are empty; an empty table gives no rows.
    """
    kept = stored(shared_terms(docs, least_documents), "shared-terms")
    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    each = kept.select("lang", "term", "occurrences", F.inline("counts"))
    in_source = each.groupBy("lang", "source").agg(F.sum("n").alias("n_source"))
    in_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("occurrences").alias("n_lang"))
    groups = stored(
        filled.join(in_source, ["lang", "source"], "left").join(in_lang, "lang", "left").na.fill(0, ["n_source", "terms", "n_lang"]), "source-sizes"
    )
    # The result has a row for every pair of sources, so their list is small beside it.
    sizes: dict[str, list[tuple[str, int]]] = {}
    for row in groups.orderBy("lang", "source").collect():
        sizes.setdefault(row.lang, []).append((row.source, row.n_source + row.terms))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                names, totals = zip(*sizes[lang], strict=True)
                counts = batch.filter(pc.equal(batch.column(0), lang)).column(1)
                step = max(1, (4 << 20) // len(names))
                for at in range(0, len(counts), step):
                    part = counts[at : at + step]
                    found = part.flatten()
                    table = np.zeros((len(part), len(names)), np.int64)
                    table[pc.list_parent_indices(part), pc.index_in(found.field(0), pa.array(names))] = found.field(1)
                    sums[lang] = sums.get(lang, 0) + pair_sums(table, np.array(totals))
        for lang, found in sums.items():
            names = pa.array([name for name, _ in sizes[lang]])
            for at, row in enumerate(found):
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(names)), pa.repeat(names[at], len(names)), names, pa.array(row)], names=["lang", "source", "item", "value"]
                )

    sums = kept.select("lang", "counts").mapInArrow(compare, "lang string, source string, item string, value bigint")
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (
        groups.select("lang", "source").join(others, "lang").where("source <> item")
        .join(sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    scale = lambda count, total: F.expr(f"1 + ({BILLION} * CAST({count} + 1 AS DECIMAL(28, 0))) DIV ({total} + terms)")
    terms = (
        each.join(groups, ["lang", "source"])
        .withColumns({"p": scale("n", "n_source"), "q": scale("occurrences", "n_lang")}).where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) DIV q").alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    ranked = lambda rows: rows.withColumn("rank", rank)
    return ranked(pairs).union(ranked(terms).where(F.col("rank") <= top))
