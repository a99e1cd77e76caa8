import math
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    as_multiset,
    documents,
    collect_id_and_text,
    max_partition_share,
    session_without_join_optimisations,
    words,
)
from tickerloom.llm import queries
from tickerloom.llm.mixing import MixConfig, mix_sources, plan_mix, weights_by_name


def redistribute_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights, capped = dict(zip(names, cycle([5, 2, 1]))), {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in targets if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped
        weights = {
            name: weight for name, weight in weights.items() if name not in newly_capped
        }


def assert_matches_default_mix(plan_df, corpus_df):
    rows = plan_df.collect()
    rows_by_source = defaultdict(list)
    expected_sizes = (
        (doc_id, len(words(text))) for doc_id, text in collect_id_and_text(corpus_df)
    )
    assert as_multiset((row.doc_id, row.size) for row in rows) == as_multiset(
        expected_sizes
    )
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in redistribute_targets(sizes).items():
        source_rows, sampling_rate = rows_by_source[source], target / max(
            sizes[source], 1
        )
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            <= 1
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows)


def test_query_meets_source_targets(spark, sample_dir, sample_documents):
    plan_df = queries.source_mix(spark, sample_dir)
    assert_matches_default_mix(plan_df, sample_documents)
    assert plan_df.filter("taken != size * copies OR taken > 2 * size").isEmpty()


def test_edge_cases_meet_source_targets(awkward_documents):
    plan_df = plan_mix(awkward_documents, queries.default_mix_config())
    assert_matches_default_mix(plan_df, awkward_documents)


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(awkward_documents):
    config = queries.default_mix_config()
    mixed_df = mix_sources(
        awkward_documents.withColumn("epoch", F.lit("old")).repartition(7), config
    )
    plan_rows = plan_mix(awkward_documents, config).collect()
    assert mixed_df.columns == [*awkward_documents.columns, "epoch"]
    assert as_multiset(mixed_df.select("doc_id", "epoch")) == as_multiset(
        (row.doc_id, epoch + 1) for row in plan_rows for epoch in range(row.copies)
    )


def test_named_weights_exclude_other_sources_and_seed_changes_sample(spark):
    corpus_df = documents(spark, [(i, "a b", "abc"[i % 3]) for i in range(300)])
    weights = weights_by_name({"a": 1, "b": 4})
    first_df, second_df = (
        mix_sources(corpus_df, MixConfig(weights, 0.25, seed=seed)) for seed in (0, 1)
    )
    assert Counter(row.source for row in first_df.collect()) == {"a": 15, "b": 60}
    assert as_multiset(first_df) != as_multiset(second_df)


def test_source_of_identical_documents_does_not_skew_partitions(spark):
    corpus_df = (
        session_without_join_optimisations(spark)
        .range(5000)
        .selectExpr("id AS doc_id", "'a b' AS text", "'s' AS source")
    )
    assert (
        max_partition_share(
            plan_mix(corpus_df, queries.default_mix_config()).filter("copies > 0")
        )
        < 0.2
    )


def test_empty_input_returns_no_rows(no_documents):
    assert plan_mix(no_documents, queries.default_mix_config()).isEmpty()
    assert mix_sources(no_documents, queries.default_mix_config()).isEmpty()


def test_plan_counts_words_once_and_does_not_shuffle_text(sample_documents, capsys):
    plan_mix(sample_documents, queries.default_mix_config()).explain("formatted")
    physical_plan = capsys.readouterr().out
    assert physical_plan.count(") ArrowEvalPython") == 1
    assert not re.search(r"\) Exchange\nInput .*text#", physical_plan)
