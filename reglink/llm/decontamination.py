"""Finding benchmark items in documents, also when their numbers or names were changed.

Texts are reduced to templates: numbers, units after a number, and names inside a sentence
become typed placeholders. Windows of template words are hashed and joined with the windows
of the benchmark. In each matched window, the placeholders' values are then compared: a re-used
question may have other values, but within a window each old value must stand for one new value.
Values that contradict each other discredit only the windows that hold them, and never a longer
run that equals the item. A number with a unit is another value than the same number without.

A window of hardly more than placeholders would match any list of numbers. It is hashed by its very
words instead, so such passages are found where they were copied as they are.

Everything runs as built-in DataFrame expressions. A table of window hashes lets each document pass
on only windows that may match, so the corpus itself is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
#: Items with fewer words say too little to be evidence; windows with fewer plain words must be equal.
LEAST_WORDS = 4
#: The hash table that documents are checked against first: slots for each benchmark window, and the
#: fewest and most slots, one byte each.
SPARE, LEAST_SLOTS, MOST_SLOTS = 8, 1 << 18, 1 << 24

NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
#: Units of measure and currencies that follow a number.
UNITS = (
    "mm|cm|m|km|g|kg|mg|t|ml|l|s|min|h|ms|kb|mb|gb|tb|w|kw|kwh|v|hz|%|°c|°f|€|\\$|£|usd|eur|"
    "miles?|feet|inch(?:es)?|pounds?|dollars?|euros?|hours?|minutes?|seconds?|days?|weeks?|"
    "months?|years?|meters?|metres?|grams?|litres?|liters?|percent"
)


def template_words(text: Column) -> Column:
    """The text's words with placeholders, one for each word that ``split`` gives."""
    named = F.regexp_replace(text, r"(?<=[\p{Ll},] )\p{Lu}[\p{L}'-]*", NAME)
    numbered = F.regexp_replace(F.lower(named), r"[$€£]?\d[\d.,:/]*", NUMBER)
    return plain_words(F.regexp_replace(numbered, rf"(?<={NUMBER}\s)(?:{UNITS})(?![\p{{L}}\d])", UNIT))


def plain_words(text: Column) -> Column:
    return F.split(text, r"\s+")


def windows(template: Column, words: Column, size: int) -> Column:
    """``struct(at, size, hash)`` for each run of ``size`` words, by template or, if that is bare, by words."""
    last = F.size(template) - size

    def every(digest: Callable[[Column, Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
            i.alias("at"), F.lit(size).alias("size"), digest(F.slice(template, i + 1, F.lit(size)), i).alias("hash")
        ))

    # Most texts have too few placeholders for any bare window, so windows need not be looked at for that.
    filled = F.size(template) - _plain(template) <= size - LEAST_WORDS
    return F.when(last < 0, F.array()).when(filled, every(lambda part, i: F.xxhash64(part))).otherwise(
        every(lambda part, i: _hash(part, words, i, F.lit(size)))
    )


def _plain(template: Column) -> Column:
    """The number of words that are no placeholder."""
    for placeholder in (NUMBER, UNIT, NAME):
        template = F.array_remove(template, placeholder)
    return F.size(template)


def _hash(part: Column, words: Column, at: Column, size: Column) -> Column:
    bare = _plain(part) < LEAST_WORDS
    exact = F.concat(F.lit("="), F.lower(F.array_join(F.slice(words, at + 1, size), " ")))
    return F.when(bare, F.xxhash64(exact)).otherwise(F.xxhash64(part))


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Hashed windows of each item, with their words and ``n_windows``, the number of all.

    Items shorter than ``size`` words form one window. Those under ``LEAST_WORDS`` words, null
    and empty ones are left out.
    """
    items = benchmark.where("text IS NOT NULL").select("item_id", F.trim("text").alias("text")).distinct().select(
        "item_id", template_words(F.col("text")).alias("template"), plain_words(F.col("text")).alias("words")
    ).where(F.size("template") >= LEAST_WORDS)
    template, words = F.col("template"), F.col("words")
    whole = F.struct(F.lit(0).alias("at"), F.size("template").alias("size"), _hash(template, words, F.lit(0), F.size("template")).alias("hash"))
    every = F.when(F.size("template") < size, F.array(whole)).otherwise(windows(template, words, size))
    measured = lambda i: (F.get("template", i) == NUMBER) & (F.get("template", i + 1) == UNIT)
    values = F.transform("words", lambda word, i: F.when(measured(i), F.concat_ws(" ", word, F.get("words", i + 1))).otherwise(word))
    valued = items.select("item_id", "template", "words", values.alias("values"), every.alias("every"))
    def begun(w: Column) -> Column:
        """The window's template, with each reading of its first word: what stands before it decides in a document."""
        word, after = F.get("words", w["at"]), F.slice("template", w["at"] + 2, w["size"])
        unit = F.regexp_replace(F.lower(word), rf"^(?:{UNITS})(?![\p{{L}}\d])", UNIT)
        first = F.array_distinct(F.array(F.get("template", w["at"]), F.lower(word), F.regexp_replace(word, r"^\p{Lu}[\p{L}'-]*", NAME), unit))
        return F.transform(first, lambda reading: F.concat(F.array(reading), F.slice(after, F.lit(1), w["size"] - 1)))

    # Each window takes its own part along, not the whole item.
    part = lambda column, w: F.slice(column, w["at"] + 1, w["size"])
    cut = F.flatten(F.transform("every", lambda w: F.transform(begun(w), lambda template: F.struct(
        w["at"].alias("item_at"), w["size"].alias("size"), _hash(template, words, w["at"], w["size"]).alias("hash"), template.alias("template"),
        part("words", w).alias("item_words"), part("values", w).alias("item_values"),
    ))))
    return valued.select("item_id", F.size("every").alias("n_windows"), F.inline(cut)).select(
        "item_id", "item_at", "size", "hash", "template", "item_words", "item_values", "n_windows"
    )


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Benchmark passages in documents, one row for each document, item and place.

    Columns: ``doc_id``, ``item_id``, ``first_word`` (where the item would start in the
    document, by words), ``matched_windows``, ``unchanged_windows`` (those that equal the item's
    words), ``coverage`` (share of the item's windows) and ``changed_slots``
    (placeholder values that differ from the item's). Null and empty texts match nothing.
    Repeated documents and items give one row each time they differ in id.
    """
    known = benchmark_windows(benchmark, size).checkpoint()
    count = min(MOST_SLOTS, max(LEAST_SLOTS, 1 << (SPARE * known.count()).bit_length()))
    slots = known.select(F.pmod("hash", F.lit(count)).cast("int").alias("slot"), "size").distinct().collect()
    table = bytearray(count)
    for row in slots:
        table[row["slot"]] = 1
    may_match = lambda w: F.substring(F.lit(bytes(table)), F.pmod(w["hash"], F.lit(count)).cast("int") + 1, F.lit(1)) == F.lit(b"\x01")
    sizes = sorted({row["size"] for row in slots}) or [size]
    split = docs.select("doc_id", F.trim("text").alias("text")).select(
        "doc_id", template_words(F.col("text")).alias("template"), plain_words(F.col("text")).alias("words")
    )
    maybe = F.filter(F.concat(*[windows(F.col("template"), F.col("words"), n) for n in sizes]), may_match)
    with_words = F.transform(maybe, lambda w: F.struct(w["at"].alias("at"), w["hash"].alias("hash"), F.slice("words", w["at"] + 1, w["size"]).alias("doc_words")))
    candidates = split.select("doc_id", F.explode(with_words).alias("w")).select("doc_id", "w.*")
    slots = F.filter(
        F.transform(
            F.arrays_zip("template", "item_words", "item_values", "doc_words"),
            lambda s, i: F.struct(
                (F.col("item_at") + i).alias("at"), s["template"].alias("kind"), s["item_values"].alias("old"),
                s["doc_words"].alias("new"), (s["item_words"] != s["doc_words"]).alias("changed"),
            ),
        ),
        lambda s: s["kind"].isin(NUMBER, UNIT, NAME),
    )
    contradicted = F.filter("slots", lambda s: F.exists("slots", lambda o: (o["old"] == s["old"]) & (o["new"] != s["new"])))
    same = F.lower(F.array_join("item_words", " ")) == F.lower(F.array_join("doc_words", " "))
    window = F.struct("item_at", "same", "slots")
    passages = (
        candidates.join(known, "hash")
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("first_word"), "item_at", "n_windows", same.alias("same"), slots.alias("slots"))
        .withColumn("contradicted", contradicted["at"])
        .groupBy("doc_id", "item_id", "first_word")
        .agg(
            F.first("n_windows").alias("n_windows"), F.collect_set(window).alias("windows"),
            F.array_distinct(F.flatten(F.collect_set("contradicted"))).alias("contradicted"),
        )
        .withColumn("same_at", F.filter("windows", lambda w: w["same"])["item_at"])
    )
    in_run = lambda w: w["same"] & (F.array_contains("same_at", w["item_at"] - 1) | F.array_contains("same_at", w["item_at"] + 1))
    sound = F.filter("windows", lambda w: ~F.arrays_overlap(w["slots"]["at"], "contradicted") | in_run(w))
    places = lambda windows: F.size(F.array_distinct(windows["item_at"]))
    changed = F.filter(F.flatten(F.col("sound")["slots"]), lambda s: s["changed"])
    return passages.withColumn("sound", sound).where(F.size("sound") > 0).select(
        "doc_id", "item_id", "first_word", places(F.col("sound")).alias("matched_windows"),
        places(F.filter("sound", lambda w: w["same"])).alias("unchanged_windows"),
        (places(F.col("sound")) / F.col("n_windows")).alias("coverage"),
        F.size(F.array_distinct(F.transform(changed, lambda s: F.struct(s["old"], s["new"])))).alias("changed_slots"),
    )
