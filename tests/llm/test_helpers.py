import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    as_multiset,
    max_partition_share,
    session_without_join_optimisations,
    words,
)
from tickerloom.llm.components import connected_components
from tickerloom.llm.joins import (
    flag_bloom_matches,
    skew_safe_left_join,
    text_hash,
    anti_join_documents,
)
from tickerloom.llm.words import ALPHANUMERIC, NON_SPACE, TokenizedTexts
from tickerloom.llm.workers import limit_arrow_batch_size

TEXTS = st.lists(st.none() | st.text() | st.text("aAbZ0 \t\n.\x00é", max_size=60))


@pytest.mark.parametrize(
    ("word_bytes", "pattern"),
    [
        (NON_SPACE, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["non_space", "alphanumeric"],
)
@given(texts=TEXTS)
@settings(deadline=None)
def test_tokenizer_matches_regex_without_hash_collisions(texts, word_bytes, pattern):
    expected = [words(text, pattern) for text in texts]
    tokenized = TokenizedTexts(pa.array(texts, pa.string()), word_bytes)
    vocabulary, token_ids = tokenized.encoded()
    decoded_tokens = vocabulary.take(token_ids).to_pylist()
    hashes = tokenized.hashes().tolist()
    assert tokenized.sizes.tolist() == [len(tokens) for tokens in expected]
    assert decoded_tokens == [token for tokens in expected for token in tokens]
    assert (
        len(set(zip(decoded_tokens, hashes)))
        == len(set(decoded_tokens))
        == len(set(hashes))
    )


def test_skew_safe_join_distributes_hot_key_and_matches_left_join(spark):
    join_key = (
        F.when(F.col("id") % 2 == 0, 7)
        .when(F.col("id") > 12_000, F.col("id") % 997)
        .alias("key")
    )
    skewed_df = (
        session_without_join_optimisations(spark).range(20_000).select("id", join_key)
    )
    counts_df = skewed_df.groupBy("key").count().filter("key != 5")
    joined_df = skew_safe_left_join(
        skewed_df, counts_df, "key", "count", F.xxhash64("id")
    )
    assert as_multiset(joined_df) == as_multiset(
        skewed_df.join(counts_df, "key", "left")
    )
    assert max_partition_share(joined_df) < 0.2


def test_bloom_filter_flags_all_keys_with_few_false_positives(spark):
    flagged_df = flag_bloom_matches(
        spark.range(100_000), spark.range(0, 100_000, 10)
    ).filter("suspect")
    assert flagged_df.filter("id % 10 = 0").count() == 10_000
    assert flagged_df.count() < 10_010


def test_anti_join_preserves_columns_and_other_texts_with_same_id(awkward_documents):
    is_excluded = F.expr(
        "doc_id <=> 8 OR (doc_id <=> 11 OR doc_id IS NULL) AND source <=> 'web'"
    )
    excluded_df = awkward_documents.filter(is_excluded).select("doc_id", text_hash())
    unmatched_df = excluded_df.withColumn("doc_id", F.lit(99))
    remaining_df = anti_join_documents(
        awkward_documents, excluded_df.union(unmatched_df)
    )
    assert as_multiset(remaining_df) == as_multiset(
        awkward_documents.filter(~is_excluded)
    )


def test_anti_join_matches_int_ids_against_long_ids(spark):
    long_id_df = spark.range(4).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("text")
    )
    int_id_df = long_id_df.withColumn("doc_id", F.col("doc_id").cast("int"))
    excluded_df = long_id_df.filter("doc_id < 3").select("doc_id", text_hash())
    assert as_multiset(anti_join_documents(int_id_df, excluded_df)) == as_multiset(
        [(3, "a")]
    )


def test_shuffled_path_and_star_graphs_form_two_connected_components(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(999, leaf) for leaf in range(500, 900)]
    roots_df = connected_components(
        spark.createDataFrame(edges, "node long, parent long")
    )
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 500) for n in [*range(501, 900), 999]
    ]
    assert as_multiset(roots_df) == as_multiset(expected)


@pytest.mark.parametrize(("own_limit", "most_rows"), [(None, 5), ("32m", 20)])
def test_limits_arrow_batch_size_unless_already_configured(spark, own_limit, most_rows):
    session = spark.newSession()
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    limit_arrow_batch_size(session)
    texts_df = session.range(20, numPartitions=1).selectExpr(
        "rpad(id, 1000000, 'x') AS text"
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"rows": [len(batch)]}) for batch in batches),
        "rows long",
    )
    assert max(batch_sizes_df.collect()) == (most_rows,)
