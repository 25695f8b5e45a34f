"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_one_document_of_each_group_stays(spark, scratch_dir):
    copied = "a quiet river runs past the old mill and under the stone bridge"
    other = "seven engineers measured the tunnel before winter closed the northern pass"
    unnamed = "bread and salt were set on every table when the guests arrived"
    docs = spark.createDataFrame(
        [(2, copied, "x"), (1, copied, "x"), (1, copied, "x"), (3, other, None), (None, unnamed, "x"), (None, unnamed, "y")],
        "doc_id long, text string, source string",
    )
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, unnamed), (1, copied), (3, other)]


def test_another_text_under_the_id_of_a_copy_stays(spark, scratch_dir):
    copied = "a quiet river runs past the old mill and under the stone bridge"
    other = "seven engineers measured the tunnel before winter closed the northern pass"
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, other), (None, copied + "!")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, copied), (2, other)]


def test_only_documents_with_a_benchmark_item_go(spark, tmp_path, scratch_dir):
    item = "after the war he was the King of Spain in the south and ruled 12 towns with the help of his brother"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = {
        1: "many years ago he was the Duke of York in the north of a cold country",
        2: f"it is said that {item}",
        3: "so " + item.replace("12", "30").replace("Spain", "France"),
        4: "they ruled 12 towns with the help of his brother for a year",
        5: None,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_items(spark, docs, str(tmp_path))
    assert {r.doc_id for r in kept.collect()} == {1, 5}
