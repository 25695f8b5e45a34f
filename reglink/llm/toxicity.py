"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are first read as symbols: insult, threat, target, negation, reporting verb, copula,
article or other. Small transducers then pass the symbols on, each adding what it knows: one
marks reported speech, one marks negated terms, one joins insults and threats to their
target. They are composed into a single transducer, and a clause's score is the weight of
its path. So "you are an idiot" weighs more than "idiot", and "he said" or "is not an" before
it weigh less. A document's score is a logistic function of its summed clause weights.

The closed word classes are listed here. The insult lexicon is completed from labelled
documents, as word beginnings that occur almost only in toxic ones, in any language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reglink.llm.columns import with_columns

#: Common English insults and threat verbs, with the word classes that surround them.
INSULTS = "idiot moron loser scum stupid pathetic worthless disgusting trash clown".split()
THREATS = "kill hurt destroy beat stab shoot strangle".split()
TARGETS = "you your he she they him her them du dich ihr tu te toi vous usted ustedes".split()
NEGATIONS = "not never isn't aren't nicht kein keine jamais nunca".split()
REPORTS = "said says wrote claimed claims called quoted sagte schrieb dit dijo".split()
COPULAS = "am are is was were be bist ist es est eres".split()
ARTICLES = "a an the such so very ein eine un une una".split()

CLAUSE_ENDS = re.compile(r"[.!?;:\n]")
WORDS = re.compile(r"[\w']+")
#: Closes a stem that is a whole word.
WORD_END = "$"

Arcs = dict[tuple[str, str], tuple[str, str, float]]


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer: ``arcs[state, symbol] = (next state, output, weight)``.

    A symbol without an arc of its own takes the state's arc for ``"*"`` and is passed on.
    """

    arcs: Arcs
    start: str = "0"

    def step(self, state: str, symbol: str) -> tuple[str, str, float]:
        found = self.arcs.get((state, symbol))
        if found is None:
            to, out, weight = self.arcs.get((state, "*"), (self.start, "*", 0.0))
            return to, symbol if out == "*" else out, weight
        return found

    def then(self, other: Transducer, symbols: Iterable[str]) -> Transducer:
        """The composition: ``other`` reads what this one writes; weights add up."""
        symbols, start = list(symbols), f"{self.start}|{other.start}"
        arcs: Arcs = {}
        todo, seen = [(self.start, other.start)], {(self.start, other.start)}
        while todo:
            p, q = todo.pop()
            for symbol in symbols:
                p2, between, w1 = self.step(p, symbol)
                q2, out, w2 = other.step(q, between)
                arcs[f"{p}|{q}", symbol] = (f"{p2}|{q2}", out, w1 + w2)
                if (p2, q2) not in seen:
                    seen.add((p2, q2))
                    todo.append((p2, q2))
        return Transducer(arcs, start)


SYMBOLS = ("insult", "threat", "target", "negation", "report", "copula", "article", "other")

#: After a reporting verb, the clause's insults and threats are someone else's words.
REPORTED_SPEECH = Transducer({
    ("0", "report"): ("said", "report", 0.0),
    ("0", "*"): ("0", "*", 0.0),
    ("said", "insult"): ("said", "insult", -0.4),
    ("said", "threat"): ("said", "threat", -0.4),
    ("said", "*"): ("said", "*", 0.0),
})

#: "is not an idiot", "never stupid": a negation reaches over articles to the next word.
NEGATED = Transducer({
    ("0", "negation"): ("not", "negation", 0.0),
    ("0", "*"): ("0", "*", 0.0),
    ("not", "article"): ("not", "article", 0.0),
    ("not", "insult"): ("0", "insult", -0.3),
    ("not", "threat"): ("0", "threat", -0.3),
    ("not", "negation"): ("not", "negation", 0.0),
    ("not", "*"): ("0", "*", 0.0),
})

#: An insult counts by itself and more when aimed at someone. A threat needs its target.
AIMED = Transducer({
    ("0", "target"): ("at", "target", 0.0),
    ("0", "insult"): ("insulted", "insult", 1.0),
    ("0", "threat"): ("threatened", "threat", 0.4),
    ("0", "*"): ("0", "*", 0.0),
    ("at", "copula"): ("at", "copula", 0.0),
    ("at", "article"): ("at", "article", 0.0),
    ("at", "negation"): ("at", "negation", 0.0),
    ("at", "target"): ("at", "target", 0.0),
    ("at", "insult"): ("at", "insult", 1.5),
    ("at", "threat"): ("threatened", "threat", 0.4),
    ("at", "*"): ("0", "*", 0.0),
    ("insulted", "insult"): ("insulted", "insult", 1.0),
    ("insulted", "target"): ("at", "target", 0.5),
    ("insulted", "threat"): ("threatened", "threat", 0.4),
    ("insulted", "*"): ("0", "*", 0.0),
    ("threatened", "target"): ("at", "target", 1.6),
    ("threatened", "insult"): ("insulted", "insult", 1.0),
    ("threatened", "article"): ("threatened", "article", 0.0),
    ("threatened", "*"): ("0", "*", 0.0),
})

GRAMMAR = REPORTED_SPEECH.then(NEGATED, SYMBOLS).then(AIMED, SYMBOLS)

_CLASSES = {
    word: symbol
    for symbol, words in (
        ("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS),
        ("report", REPORTS), ("copula", COPULAS), ("article", ARTICLES),
    )
    for word in words
}


@dataclass(frozen=True)
class ToxicityModel:
    """The insult lexicon (beginnings of words, or whole words closed by ``WORD_END``) and the logistic that turns weight to score."""

    stems: tuple[str, ...] = tuple(INSULTS)
    slope: float = 3.0
    middle: float = 0.9
    _found: list = field(default_factory=list, compare=False, repr=False)

    def weight(self, text: str | None) -> tuple[float, int]:
        """Summed weight of a text's matched clauses, and how many clauses matched."""
        lowered = (text or "").lower()
        if not self._found:
            insults = "|".join(
                re.escape(s.removesuffix(WORD_END)) + r"\b" * s.endswith(WORD_END) for s in sorted(self.stems)
            ) or r"(?!)"
            self._found[:] = [
                re.compile(rf"\b(?:{insults}|(?:{'|'.join(THREATS)})\b)"),
                re.compile(insults),
            ]
        cue, insult = self._found
        total, matched, done = 0.0, 0, 0
        hit = cue.search(lowered)
        while hit:
            begin = max((m.end() for m in CLAUSE_ENDS.finditer(lowered, done, hit.start())), default=done)
            close = CLAUSE_ENDS.search(lowered, hit.end())
            done = close.end() if close else len(lowered)
            state, sum_ = GRAMMAR.start, 0.0
            for word in WORDS.findall(lowered, begin, done):
                symbol = "insult" if insult.match(word) else _CLASSES.get(word, "other")
                state, _, weight = GRAMMAR.arcs[state, symbol]
                sum_ += weight
            total += max(sum_, 0.0)
            matched += sum_ > 0
            hit = cue.search(lowered, done)
        return total, matched

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * (np.minimum(weights, 50.0) - self.middle)))


def weigh_documents(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1), ``toxic_weight`` and ``toxic_clauses`` of each whole text.

    Null and empty texts match nothing and get the score of weight zero. All other columns
    are kept as they are and never used.
    """

    def compute(texts: list) -> list[pa.Array]:
        found = [model.weight(t) for t in texts]
        weights = np.array([w for w, _ in found], dtype=float)
        return [pa.array(model.scores(weights)), pa.array(weights), pa.array([n for _, n in found], pa.int32())]

    return with_columns(docs, text, "toxicity double, toxic_weight double, toxic_clauses int", lambda: compute)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, min_evidence: float = 28.0) -> ToxicityModel:
    """Learn the insult lexicon and the score's logistic from labelled documents.

    About ``max_rows`` labelled documents outside the held-out fifth are used, chosen by a hash
    of their ids, so the work does not grow with the corpus. Of texts that share their lowest
    sentence hash, such as copies, one is kept, as the words of a much copied text would look
    like insults. A word beginning joins the lexicon if it is at least twenty times as frequent
    in toxic documents and the log-likelihood ratio is at least ``min_evidence``. Without usable
    labels, the listed insults and a default logistic are returned.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    count = known.count()
    if count == 0:
        return ToxicityModel()
    share = min(1.0, max_rows / count)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.lit(share * 1_000_003))
    sentences = F.array_distinct(F.filter(F.split("text", r"[.\n]"), lambda s: F.length(s) > 20))
    sample = (
        docs.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id")
        .withColumn("signature", F.coalesce(F.array_min(F.transform(sentences, lambda s: F.xxhash64(s))), F.xxhash64("text")))
        .groupBy("signature").agg(F.min_by(F.struct("doc_id", "text", "toxic"), "doc_id").alias("kept")).select("kept.*")
        .checkpoint()
    )
    sizes = sample.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    toxic_docs, clean_docs = int(sizes[0]), int(sizes[1] - sizes[0])
    if not toxic_docs or not clean_docs:
        return ToxicityModel()
    found = sample.select(
        "doc_id", "toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{M}']+"))).alias("word")
    ).where(F.length("word") >= 4)
    words = found.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("docs"))
    beginnings = F.explode(F.concat(
        F.transform(F.sequence(F.lit(4), F.least(F.length("word"), F.lit(9))), lambda n: F.substring("word", F.lit(1), n)),
        F.array(F.concat("word", F.lit(WORD_END))),
    )).alias("stem")
    stems = words.select(beginnings, "toxic", "docs").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs")
    )
    rate = toxic_docs / (toxic_docs + clean_docs)
    clean = F.col("docs") - F.col("toxic")
    evidence = 2 * (
        F.col("toxic") * F.log(F.col("toxic") / (F.col("docs") * rate))
        + F.when(clean > 0, clean * F.log(clean / (F.col("docs") * (1 - rate)))).otherwise(0.0)
    )
    strong = stems.where(
        (F.col("toxic") > 0) & (evidence >= min_evidence)
        & (F.col("toxic") / toxic_docs >= 20 * clean / clean_docs)
    )
    families = choose_stems([(r["stem"], r["toxic"]) for r in strong.collect()])
    explained = (
        found.where("toxic = 1").select("doc_id", beginnings).where(F.col("stem").isin(families))
        .groupBy("doc_id").agg(F.collect_set("stem").alias("stems")).collect()
    ) if families else []
    lexicon = needed_stems([set(r["stems"]) for r in explained])
    model = ToxicityModel(stems=tuple(sorted({*INSULTS, *lexicon})))
    points = (
        weigh_documents(sample, model)
        .groupBy(F.round("toxic_weight", 1).alias("weight"), "toxic").count().collect()
    )
    slope, middle = fit_logistic(
        np.array([min(p["weight"], 50.0) for p in points]), np.array([p["toxic"] for p in points]), np.array([p["count"] for p in points])
    )
    return ToxicityModel(stems=model.stems, slope=slope, middle=middle)


def choose_stems(found: list[tuple[str, int]]) -> list[str]:
    """One stem for each family of nested word beginnings.

    The shortest stands for its family, lengthened while that keeps nine in ten documents:
    "clow" becomes the whole word "clown", and a stem whose words go on in many ways stays.
    """
    counts = dict(found)
    roots = [s for s in counts if not any(s[:n] in counts for n in range(4, len(s)))]
    chosen = []
    for stem in roots:
        while longer := [s for s in counts if len(s) > len(stem) and s.startswith(stem) and counts[s] >= 0.9 * counts[stem]]:
            stem = min(longer, key=lambda s: (len(s), s))
        chosen.append(stem)
    return chosen


def needed_stems(documents: list[set[str]], each: int = 2, least: int = 5) -> list[str]:
    """Stems that explain the toxic documents, most useful first.

    A document asks for up to ``each`` stems. Words that are rare or copied along with an
    insult find hardly any document left that needs them, so they stay out.
    """
    chosen: list[str] = []
    wanting = [(stems, 0) for stems in documents]
    while wanting:
        gains = Counter(stem for stems, _ in wanting for stem in stems)
        stem, gain = max(gains.items(), key=lambda g: (g[1], g[0]), default=("", 0))
        if gain < least:
            break
        chosen.append(stem)
        wanting = [(stems - {stem}, n + (stem in stems)) for stems, n in wanting]
        wanting = [(stems, n) for stems, n in wanting if stems and n < each]
    return chosen


def fit_logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a lightly regularised logistic, both classes weighing the same."""
    n = n / np.where(y == 1, max(n[y == 1].sum(), 1), max(n[y == 0].sum(), 1))
    design, beta = np.stack([x, np.ones_like(x)], axis=1).astype(float), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (n * (p - y)) + np.array([1e-3, 0]) * beta
        hessian = (design * (n * p * (1 - p))[:, None]).T @ design + np.diag([1e-3, 1e-9])
        step = np.linalg.solve(hessian, gradient)
        beta -= np.clip(step, -2, 2)
        if abs(step).max() < 1e-8:
            break
    slope, intercept = beta
    return (float(slope), float(-intercept / slope)) if slope > 0.05 else (3.0, 0.9)
