import hashlib
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    as_multiset,
    documents,
    collect_id_and_text,
    random_text,
    table,
    words,
)
from tickerloom.llm import queries
from tickerloom.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    build_temp_index,
)
from tickerloom.llm.phrase_search import find_window_matches
from tickerloom.llm.positional_index import PositionalIndex


def terms(text):
    return words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def benchmark(spark, items):
    return table(spark, items, item_id="int64", text="string")


def word_ngrams(text, length=13):
    tokens = terms(text)
    return {
        (*tokens[i : i + length],)
        for i in range(max(len(tokens) - length + 1, bool(tokens)))
    }


def brute_force(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in word_ngrams(text):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in rows:
        tokens, hit_positions, matched_ids = terms(text), set(), set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if (ngram := (*tokens[start : start + length],)) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        sorted_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        yield doc_id, len(tokens), len(hit_positions), (*sorted_ids,), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(tokens)


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    items = queries.read_table(spark, sample_dir, "benchmark").collect()
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, item_ids, contaminated in brute_force(
            collect_id_and_text(sample_documents), items
        )
    ]
    assert as_multiset(
        queries.benchmark_overlap(spark, sample_dir).drop("n_near")
    ) == as_multiset(expected)
    assert any(row[-1] for row in expected)


def test_edge_cases_match_brute_force(spark, awkward_documents):
    items = [(1, None), (2, ""), (3, "?!"), (10, "One, two"), (9, "two"), (9, "two")]
    items += [
        (None, random_text(5, 9)),
        (4, random_text(1, 7000)),
        (5, random_text(2, 20)),
        (6, "🙂 A_B"),
    ]
    actual = measure_contamination(
        build_temp_index(awkward_documents), benchmark(spark, items)
    ).collect()
    assert as_multiset((*row[:3], (*row[3],), row[4]) for row in actual) == as_multiset(
        brute_force(collect_id_and_text(awkward_documents), items)
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_index_search_matches_full_scan_across_segments_and_blocks(
    spark, tmp_path, slop
):
    rows = [(i, random_text(i, i % 40, vocabulary=4)) for i in range(60)]
    items = [
        (i, random_text(100 + i, length, vocabulary=4))
        for i, length in enumerate([2, 4, 9, 12])
    ]
    expected = []
    for doc_id, text in rows:
        tokens = terms(text)
        for item_id, ngram in (
            (i, item_ngram)
            for i, item_text in items
            for item_ngram in word_ngrams(item_text, 4)
        ):
            for start in (
                position for position, token in enumerate(tokens) if token == ngram[0]
            ):
                remaining = iter(
                    enumerate(tokens[start : start + len(ngram) + slop], start + 1)
                )
                ends = [
                    next((end for end, token in remaining if token == term), None)
                    for term in ngram
                ]
                if end := ends[-1]:
                    expected.append(
                        (doc_id, str(item_id), start, end, end - start == len(ngram))
                    )

    index = PositionalIndex.build(documents(spark, rows), str(tmp_path / "index"), 300)
    matches_df = find_window_matches(
        index, benchmark(spark, items), 4, slop, block_characters=30
    )
    assert index.documents.select("segment").distinct().count() > 8
    assert as_multiset(
        matches_df.select("doc_id", "item_id", "start", "end", "exact")
    ) == as_multiset(expected)


def test_inserted_words_produce_near_match_but_not_exact_match(spark):
    rows = [
        (1, "a b c d"),
        (2, "a b x y c d e"),
        (3, "a x b y z c d"),
        (4, "a a b c d"),
    ]
    index = build_temp_index(documents(spark, rows))
    benchmark_df = benchmark(spark, [(7, "a b c d")])
    overlap_df = measure_contamination(index, benchmark_df, slop=2).select(
        "doc_id", "n_hit", "n_near", "items"
    )
    assert sorted(overlap_df.collect()) == [
        (1, 4, 4, ["7"]),
        (2, 0, 6, []),
        (3, 0, 0, []),
        (4, 4, 5, ["7"]),
    ]


def test_five_percent_contamination_threshold_is_inclusive(spark):
    passage = random_text(0, 13)
    docs_df = documents(
        spark,
        [
            (num_words, passage + " other" * (num_words - 13))
            for num_words in (260, 261)
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, [(1, passage)]))
    assert as_multiset(clean_df) == as_multiset(docs_df.filter("doc_id = 261"))


def test_rows_with_null_or_duplicate_ids_are_filtered_by_text(spark):
    passage = random_text(0, 20)
    clean_rows = [
        (1, random_text(1, 40)),
        (1, None),
        (None, random_text(2, 40)),
        (None, random_text(2, 40)),
    ]
    contaminated_rows = [
        (1, passage),
        (None, f"{random_text(3, 40)} {passage}"),
        (4, passage),
        (4, passage),
    ]
    clean_df = drop_contaminated(
        documents(spark, clean_rows + contaminated_rows),
        benchmark(spark, [(1, passage)]),
    )
    assert as_multiset(clean_df) == as_multiset(documents(spark, clean_rows))


def test_handles_empty_inputs(spark, no_documents):
    assert drop_contaminated(no_documents, benchmark(spark, [(1, "a")])).isEmpty()
    assert (
        drop_contaminated(documents(spark, [(1, "a")]), benchmark(spark, [])).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "")]), benchmark(spark, [(1, "?")])
        ).count()
        == 1
    )
