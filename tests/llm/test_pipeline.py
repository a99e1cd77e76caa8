"""Tests for the corpus pipeline. The toxic texts are synthetic test data."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import as_multiset, documents, random_text


def write_corpus(output_dir, corpus_df, labels=(), benchmark_items=()):
    spark = corpus_df.sparkSession
    tables = {
        "documents": corpus_df,
        "labels": spark.createDataFrame([*labels], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [*benchmark_items], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_drops_exactly_its_target_rows(spark, tmp_path):
    benchmark_text = random_text(-1000, 30)
    bad_rows_by_stage = [
        [(1000 + i, f"{random_text(1000 + i, 60)} grok blarg") for i in range(30)],
        [(2000, random_text(1, 60)), (2001, random_text(2, 60).replace(" ", ""))],
        [(3000, f"{random_text(3, 60)} more"), (3001, random_text(3, 58))],
        [(4000, f"{random_text(4000, 60)} {benchmark_text}")],
    ]
    clean_rows = [(i, random_text(i, 60)) for i in range(200)]
    docs_df = documents(spark, sum(bad_rows_by_stage, clean_rows))
    labels = [(i, 0) for i in range(100)] + [(1000 + i, 1) for i in range(15)]
    corpus_dir = write_corpus(tmp_path, docs_df, labels, [(1, benchmark_text)])

    for (name, stage), bad_rows in zip(corpus_pipeline.STAGES, bad_rows_by_stage):
        stage(spark, docs_df, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        expected_df = docs_df.filter(
            ~F.col("doc_id").isin([doc_id for doc_id, _ in bad_rows])
        )
        docs_df = spark.read.parquet(f"{corpus_dir}/{name}")
        assert docs_df.columns == expected_df.columns and as_multiset(
            docs_df
        ) == as_multiset(expected_df), name
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert as_multiset(mixed_df.groupBy("epoch").count()) == as_multiset(
        [(1, 200), (2, 100)]
    )


def test_edge_case_rows_are_either_unchanged_or_dropped(
    spark, tmp_path, awkward_documents
):
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, awkward_documents))
    assert (
        set()
        < as_multiset(mixed_df.drop("epoch")).keys()
        <= as_multiset(awkward_documents).keys()
    )
    assert max(as_multiset(mixed_df).values()) == 1


def test_empty_input_returns_no_rows(spark, tmp_path, no_documents):
    mixed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, no_documents))
    assert mixed_df.isEmpty() and mixed_df.columns == [*no_documents.columns, "epoch"]
