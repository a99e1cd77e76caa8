import random
from itertools import combinations

import pytest

from tests.llm.corpora import (
    as_multiset,
    documents,
    collect_id_and_text,
    random_text,
    words,
)
from tickerloom.llm import jaccard_join, queries
from tickerloom.llm.jaccard_join import drop_near_duplicates, find_near_duplicates

SMALL_PARTITION_OPTIONS = {"group_tokens": 1000, "block_bytes": 10_000}


def brute_force(rows, percent=75, length=5):
    def shingles(text):
        tokens = words(text)
        return {
            (*tokens[i : i + length],)
            for i in range(max(len(tokens) - length + 1, bool(tokens)))
        }

    shingle_sets = [shingles(text) for _, text in rows]
    components = [{row_idx} for row_idx in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            merged = components[a] | components[b]
            for row_idx in merged:
                components[row_idx] = merged
    for (doc_id, _), doc_shingles, component, link_count in zip(
        rows, shingle_sets, components, link_counts
    ):
        ids = [
            rows[row_idx][0] for row_idx in component if rows[row_idx][0] is not None
        ]
        yield doc_id, len(doc_shingles), min(ids, default=None), link_count


def generate_near_duplicates(seed):
    """Generate variants of a few texts with a common suffix, many near the Jaccard threshold."""
    rng, rows = random.Random(seed), []
    for doc_id in rng.sample(range(1000), 300):
        tokens = random_text(doc_id % 4, rng.choice([70, 80, 90])).split()
        for _ in range(rng.randrange(4)):
            tokens[rng.randrange(len(tokens))] = rng.choice("xyz")
        rows.append((doc_id, " ".join([*tokens, random_text(9, 15)])))
    return rows


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    expected = as_multiset(brute_force(collect_id_and_text(sample_documents)))
    assert as_multiset(queries.near_copies(spark, sample_dir)) == expected


def test_edge_cases_match_brute_force(awkward_documents):
    expected = as_multiset(brute_force(collect_id_and_text(awkward_documents)))
    assert as_multiset(find_near_duplicates(awkward_documents)) == expected


@pytest.mark.parametrize(("percent", "length"), [(75, 5), (88, 2)])
def test_clusters_split_across_groups_and_blocks_keep_all_links(spark, percent, length):
    rows = generate_near_duplicates(percent)
    result_df = find_near_duplicates(
        documents(spark, rows), percent, length, **SMALL_PARTITION_OPTIONS
    )
    assert as_multiset(result_df) == as_multiset(brute_force(rows, percent, length))


def test_components_are_unchanged_without_link_counts(spark):
    rows = generate_near_duplicates(0)
    result_df = find_near_duplicates(
        documents(spark, rows), count_links=False, **SMALL_PARTITION_OPTIONS
    )
    assert as_multiset(result_df) == as_multiset(row[:3] for row in brute_force(rows))


def test_large_cluster_is_counted_without_computing_pairwise_overlaps(
    spark, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("A group was opened")

    monkeypatch.setattr(jaccard_join, "_overlaps", fail_if_called)
    base_tokens = random_text(0, 100).split()
    rows = [
        (i, " ".join([*base_tokens[: i % 100], f"edit{i}", *base_tokens[i % 100 :]]))
        for i in range(1, 30_000)
    ]
    result_df = find_near_duplicates(
        documents(spark, [(0, " ".join(base_tokens)), *rows])
    )
    assert as_multiset(
        result_df.groupBy("component_id", "n_links").count()
    ) == as_multiset([(0, 29_999, 30_000)])


@pytest.mark.parametrize("count_links", [True, False])
def test_templated_pages_link_only_when_unique_content_is_short(spark, count_links):
    rows = [
        (i, f"{random_text(-1000, 100)} {random_text(i, i % 40)}")
        for i in range(3, 300)
    ]
    result_df = find_near_duplicates(
        documents(spark, rows), count_links=count_links, **SMALL_PARTITION_OPTIONS
    )
    assert as_multiset(result_df) == as_multiset(
        row[: len(result_df.columns)] for row in brute_force(rows)
    )


def test_threshold_is_inclusive_and_transitive_duplicates_keep_min_id(spark):
    shingle_counts = {7: 16, 5: 12, 6: 9, 1: 6}
    corpus_df = documents(
        spark,
        [(doc_id, random_text(0, size + 4)) for doc_id, size in shingle_counts.items()],
    )
    assert as_multiset(drop_near_duplicates(corpus_df)) == as_multiset(
        corpus_df.filter("doc_id IN (1, 5)")
    )


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    retained_rows = [
        (1, random_text(1, 60)),
        (2, random_text(2, 60)),
        (3, random_text(3, 60), "books"),
        (None, random_text(4, 60)),
        (None, random_text(5, 60)),
        *[(6, None), (7, " ")] * 2,
    ]
    duplicate_rows = [
        (2, random_text(1, 59)),
        (None, random_text(1, 58)),
        (3, random_text(3, 60), "books"),
        (3, random_text(3, 60), "web"),
        (None, random_text(4, 60)),
    ]
    tied_rows = [(8, random_text(8, 60)), (8, random_text(8, 61))]
    actual = as_multiset(
        drop_near_duplicates(
            documents(spark, retained_rows + duplicate_rows + tied_rows)
        )
    )
    assert actual in [
        as_multiset(documents(spark, [*retained_rows, row])) for row in tied_rows
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert find_near_duplicates(no_documents).isEmpty()
