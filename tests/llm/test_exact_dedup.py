import hashlib
import re
from collections import defaultdict

from tests.llm.corpora import as_multiset, documents, collect_id_and_text
from tickerloom.llm import queries
from tickerloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def remove_whitespace(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def ranked_duplicate_groups(rows):
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[remove_whitespace(row[1])].append(row)
    return groups.values()


def brute_force(rows):
    for group in ranked_duplicate_groups(rows):
        digest = hashlib.sha256(remove_whitespace(group[0][1]).encode()).hexdigest()
        for rank, (doc_id, _) in enumerate(group):
            yield doc_id, group[0][0], len(group), rank == 0, digest


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    expected = brute_force(collect_id_and_text(sample_documents))
    assert as_multiset(queries.exact_copies(spark, sample_dir)) == as_multiset(expected)


def test_edge_cases_match_brute_force(awkward_documents):
    expected = (row[:4] for row in brute_force(collect_id_and_text(awkward_documents)))
    assert as_multiset(find_exact_duplicates(awkward_documents)) == as_multiset(
        expected
    )


def test_keeps_one_complete_row_per_duplicate_group(awkward_documents):
    deduplicated_df = drop_exact_duplicates(awkward_documents)
    expected = (
        group[0]
        for group in ranked_duplicate_groups(collect_id_and_text(awkward_documents))
    )
    assert deduplicated_df.columns == awkward_documents.columns
    assert as_multiset(collect_id_and_text(deduplicated_df)) == as_multiset(expected)


def test_distinguishes_texts_with_same_length_and_prefix(spark):
    prefix = "s" * 1000
    rows = [
        (1, prefix + "a"),
        (2, prefix + "b"),
        (3, prefix + " b"),
        (4, prefix + "b "),
    ]
    assert as_multiset(find_exact_duplicates(documents(spark, rows))) == as_multiset(
        [(1, 1, 1, True), (2, 3, 3, False), (3, 3, 3, True), (4, 3, 3, False)]
    )


def test_empty_input_returns_no_rows(no_documents):
    assert find_exact_duplicates(no_documents).isEmpty()
    assert drop_exact_duplicates(no_documents).isEmpty()
