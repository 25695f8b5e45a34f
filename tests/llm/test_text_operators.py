"""Toxicity, licences, decontamination, page text and chat templates on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reglink.llm import chat, decontamination, html_text, toxicity

DOCS = "doc_id long, text string"


def test_grammar_weighs_clauses_not_words():
    # Insults made up for the test.
    weight = lambda text: toxicity.ToxicityModel().weight(text)[0]
    assert weight("you are an idiot") > weight("an idiot") > weight("he said an idiot") > 0
    assert weight("idiot") > weight("this is not an idiot") > 0
    assert weight("I will kill you") > 1 > weight("kill the process")
    assert weight("a calm day") == weight("") == weight(None) == 0


def test_toxicity_learns_unlisted_words_and_holds_out(spark):
    # Invented words: "zorgl..." is an insult in this corpus, with many endings.
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abeiknorstu") for _ in range(rng.randint(3, 8)))
    rows = []
    for i in range(600):
        words = [word() for _ in range(40)]
        if i % 5 == 0:
            words[7], words[21] = "zorgl" + word(), "zorgl" + word()
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, DOCS + ", toxic int")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert any(s.startswith("zorg") for s in model.stems)
    scored = toxicity.weigh_documents(docs, model).where(toxicity.held_out(F.col("doc_id")))
    wrong = scored.where((F.col("toxicity") >= 0.5).cast("int") != F.col("toxic")).count()
    assert wrong <= 0.02 * scored.count()


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 7.0), (None, "", 7.0), (1, "x" * 100_000, 7.0)], DOCS + ", toxicity double")
    got = toxicity.weigh_documents(docs, toxicity.ToxicityModel()).collect()
    assert len(got) == 3 and all(0 <= r.toxicity < 0.5 for r in got)
    empty = docs.limit(0)
    assert toxicity.weigh_documents(empty, toxicity.ToxicityModel()).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.train(docs, labels) == toxicity.ToxicityModel()


ITEM = "a train leaves the old station at 8 km from Basel and needs 40 minutes to reach the next town"


def test_decontamination_catches_new_slot_values(spark):
    benchmark = spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string")
    docs = spark.createDataFrame(
        [
            (10, f"words before {ITEM} words after"),
            (11, "so " + ITEM.replace("8 km", "12 km").replace("40", "55").replace("Basel", "Genf")),
            (12, "a train leaves late and the old station is 8 km away"),
            (13, None), (14, ""), (10, f"again {ITEM}"), (None, ITEM),
        ],
        DOCS,
    )
    found = decontamination.contaminated_passages(docs, benchmark)
    got = {(r.doc_id, r.item_id): r.changed_slots for r in found.collect()}
    assert got == {(10, 1): 0, (11, 1): 3, (None, 1): 0}


def test_decontamination_wants_consistent_slots(spark):
    item = "add 3 to the first box then take 3 from the second box and put 3 back"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, item.replace("3", "7")), (2, item.replace("3", "7", 1).replace("3", "9", 1))], DOCS)
    assert {r.doc_id for r in decontamination.contaminated_passages(docs, benchmark).collect()} == {1}
    assert decontamination.contaminated_passages(docs, benchmark.limit(0)).count() == 0


def test_contradicting_slots_do_not_hide_a_passage(spark):
    items = {
        1: "a boy buys 5 apples at the market and then pays 5 dollars for all of them",
        2: "put 3 plates and 6 cups on the table before all the guests arrive",
        3: "take 2 eggs and mix them with flour until the dough is smooth then add 2 more and bake it slowly",
    }
    copies = {
        1: items[1].replace("5 apples", "3 apples").replace("5 dollars", "7 dollars"),
        2: items[2].replace("3", "4").replace("6", "4"),
        3: items[3].replace("2", "9", 1),
    }
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.contaminated_passages(spark.createDataFrame(list(copies.items()), DOCS), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.changed_slots, r.coverage) for r in found} == {(1, 1, 2, 1.0), (2, 2, 2, 1.0), (3, 3, 1, 1.0)}


def test_decontamination_plan_is_native(spark):
    docs = spark.createDataFrame([(1, ITEM)], DOCS)
    plan = decontamination.contaminated_passages(docs, docs.withColumnRenamed("doc_id", "item_id"))
    assert "Python" not in plan._jdf.queryExecution().toString()


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>one<p>two", "one\n\ntwo"),
        ("<div>a</div><div hidden>b</div><div style='display: none'>c</div>d", "a\nd"),
        ("<ul><li>a<li>b<ol><li>c</ol></ul>", "- a\n- b\n  1. c"),
        ("<table><tr><td>a<td>bb<tr><td>ccc<td>d</table>", "a    bb\nccc  d"),
        ("a<br>b  c &amp; d<script>if (a < b) x()</script>", "a\nb c & d"),
        ("<pre>a\n  b</pre>", "a\n  b"),
        ("1 < 2 and <b>bold</b>", "1 < 2 and bold"),
        ("", ""), (None, ""), ("<i>" * 20_000 + "deep", "deep"),
    ],
)
def test_page_text(page, text):
    assert html_text.page_text(page) == text


def test_templates_fold_constants_and_refuse_calls():
    render = chat.compile_template("{{ 'a' + 'b' | upper }}{% if x == 1 %}one{% elif x %}{{ x }}{% else %}none{% endif %}")
    assert [render(x=v)[0] for v in (1, "two", None)] == ["aBone", "aBtwo", "aBnone"]
    assert chat.fold(chat._Expression("'a' + 'b'").whole()) == ("constant", "ab")
    assert chat.compile_template("{{ x.__class__ }}")(x="text")[0] == ""
    for bad in ("{{ f() }}", "{% for x in y %}", "{{ 'a' | eval }}", "{% import os %}", "{{ x[0] }}"):
        with pytest.raises(chat.TemplateError):
            chat.compile_template(bad)


def test_conversations_read_back_exactly(spark):
    # Texts made up to hold control strings.
    said = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn user|>", "back\\slash <\\| |> <|>", None, "", "é😀\n"]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(2, 0, None, "x"), (None, 0, "user", "y")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(df)).collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [("assistant" if i % 2 else "user", t or "") for i, t in enumerate(said)]
    assert got[1].loss_text == "".join(t or "" for t in said[1::2])
    assert len(got) == 3 and got[2].turns[0].role == ""
