"""Word counts and departures of sources against plain Python, on small rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from reglink.llm import vocabulary

DOCS = "doc_id long, text string, lang string, source string, rank string, VALUE string"
WORD = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def by_hand(rows, least=3, top=200):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source, *_ in rows:
        words = [lower(w) for w in WORD.findall(text or "")]
        groups.add((lang or "", source or ""))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = []
    for lang, source in groups:
        kept = sorted(w for w, n in docs[lang].items() if n >= least)
        whole = Counter()
        for (other, _), found in counts.items():
            if other == lang:
                whole.update(found)

        def shares(found):
            total = sum(found[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (found[w] + 1) // total for w in kept}

        depart = lambda p, q: (p - q) * (p - q) // q
        own, all_ = shares(counts[lang, source]), shares(whole)
        others = [(t, shares(counts[lang, t])) for l, t in groups if l == lang and t != source]
        pairs = [(t, sum(depart(own[w], q[w]) for w in kept)) for t, q in others]
        terms = [(w, depart(own[w], all_[w])) for w in kept if counts[lang, source][w] and own[w] > all_[w]]
        for part, found, most in (("pair", pairs, None), ("term", terms, top)):
            found.sort(key=lambda x: (-x[1], x[0].encode()))
            out += [(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(found[:most])]
    return sorted(out)


def test_sources_equal_brute_force(spark):
    rng = random.Random(4)
    words = ["a", "I", "Élan", "naïve", "x" * 8, "x" * 9, "x" * 16, "y" * 70 + "a", "y" * 70 + "b", "Straße", "日本", "İ", "The", "the"]
    rows = [
        (i, rng.choice([" ", "1", "_"]).join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "de", None]), rng.choice(["s0", "s0", "s1", "S2", None]), "r", "v")
        for i in range(150)
    ]
    rows += [(None, None, "fr", "a", "", ""), (1, "", "fr", "b", "", ""), (1, "once", "fr", None, "", ""), rows[0], rows[0]]
    got = vocabulary.source_divergence(spark.createDataFrame(rows, DOCS).repartition(5), top=5)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == by_hand(rows, top=5)
    assert vocabulary.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def test_word_runs_stop_at_text_ends():
    texts = pa.array(["skipped", "ab", "", "ab", "c" * 100 + " ab", "c" * 100])[1:]
    words, source, occurrences, documents = vocabulary.count_words(texts, np.array([0, 0, 0, 1, 1]))
    found = sorted(zip(words.to_pylist(), source.tolist(), occurrences.tolist(), documents.tolist(), strict=True))
    assert found == [("ab", 0, 2, 2), ("ab", 1, 1, 1), ("c" * 100, 1, 2, 2)]


def test_shares_of_large_counts_are_exact():
    rng = random.Random(2)
    for _ in range(200):
        total = rng.randint(1, 10**15)
        count = rng.randint(0, total)
        assert vocabulary.share(np.array([count]), np.array([total]))[0] == 1 + 10**9 * count // total
