"""Joins for corpora, where a hot key may hold a third of the rows and text is costly to shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.skew import get_shuffle_partitions
from tickerloom.workspace import checkpointed

_ROWS_PER_SALT = 128
_BLOOM_FILTER_WORDS = 1 << 20


def skew_safe_left_join(
    df: DataFrame, lookup: DataFrame, join_key: str, count_col: str, salt_hash: Column
) -> DataFrame:
    """Left-join to a lookup table with one row per key, salting hot keys to avoid skew.

    The lookup's ``count_col`` column holds the number of rows with each key. Rows with the most
    frequent keys are salted using ``salt_hash``. At most two keys per shuffle partition are
    salted, which bounds the broadcast and leaves no other key with more than half an average
    partition. Rows with a null key never match and are distributed across all partitions.
    """
    num_partitions = get_shuffle_partitions(df)
    salts_per_key = F.least(
        F.ceil(F.col(count_col) / _ROWS_PER_SALT), F.lit(num_partitions)
    )
    frequent_keys = lookup.filter(F.col(count_col) > _ROWS_PER_SALT).orderBy(
        F.desc(count_col), join_key
    )
    hot_keys = F.broadcast(
        frequent_keys.limit(2 * num_partitions).select(
            join_key, salts_per_key.alias("_salts")
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, join_key, "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    replicated = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    salt = F.when(F.isnull(join_key), salt_hash).otherwise(F.pmod(salt_hash, num_salts))
    return (
        add_salt(df, salt).join(replicated, [join_key, "_salt"], "left").drop("_salt")
    )


def flag_bloom_matches(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a ``suspect`` flag that is true for all rows matching ``keys`` and a few false positives.

    Rows are matched on the columns of ``keys``. The keys are broadcast as a blocked Bloom filter of
    at most 2^20 words, so ``df`` is not shuffled. Beyond roughly ten million keys the filter
    saturates and false positives increase, which slows callers down but never changes a result.
    """
    key_hash = F.xxhash64(*keys.columns)
    first_bit, second_bit, third_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.shiftright(key_hash, shift) % 64
        )
        for shift in (32, 40, 48)
    )
    probe_cols = {
        "_word": F.pmod(key_hash, _BLOOM_FILTER_WORDS),
        "_bits": first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit),
    }
    bloom_filter = (
        keys.withColumns(probe_cols)
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_set_bits"))
    )
    probed = df.withColumns(probe_cols).join(F.broadcast(bloom_filter), "_word", "left")
    might_match = (
        F.col("_set_bits").bitwiseAND(F.col("_bits")).eqNullSafe(F.col("_bits"))
    )
    return probed.withColumn("suspect", might_match).drop("_word", "_bits", "_set_bits")


def text_hash() -> Column:
    """Hash the text to distinguish documents whose ``doc_id`` is null or duplicated."""
    return F.xxhash64("text").alias("text_hash")


def anti_join_documents(
    documents: DataFrame, exclusions: DataFrame, keep_one: Column | bool = False
) -> DataFrame:
    """Return rows whose ``doc_id`` and ``text_hash`` are not in ``exclusions`` (null-safe).

    Where ``keep_one`` is true for an exclusion, one matching row is kept, chosen
    deterministically. Only rows flagged by the Bloom filter are shuffled, so most texts go straight
    to the output.
    """

    def build_join_key(hash_col: Column) -> Column:
        return F.struct(F.col("doc_id").cast("long").alias("doc_id"), hash_col).alias(
            "key"
        )

    excluded_keys = exclusions.select(
        build_join_key(F.col("text_hash")), F.lit(keep_one).alias("keep_one")
    )
    excluded_keys = checkpointed(excluded_keys)
    rows = documents.select(build_join_key(text_hash()), F.struct("*").alias("row"))
    rows = flag_bloom_matches(rows, excluded_keys.select("key"))
    candidates = rows.filter("suspect")
    dedup_keys = excluded_keys.filter("keep_one")
    unmatched = rows.filter("NOT suspect").unionByName(
        candidates.join(excluded_keys, "key", "left_anti")
    )
    if dedup_keys.isEmpty():
        return unmatched.select("row.*")
    deduplicated = candidates.groupBy("key").agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unmatched.select("row.*").union(
        deduplicated.join(dedup_keys, "key", "left_semi").select("row.*")
    )
