"""Test that hot keys are detected and split without changing results."""

from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tickerloom.operators.series import as_of_join, apply_per_series
from tickerloom.operators.skew import (
    HotKeys,
    TickerScope,
    fan_out_to_subscribers,
    skew_join,
)

NUM_ROWS = 300_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where one ticker has a third of the rows and all times are equal."""
    return spark.range(NUM_ROWS).selectExpr(
        "IF(id % 3 = 0, 'HOT', concat('T', id % 1000)) AS ticker",
        "0 AS time",
        "id AS seq",
    )


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(st.none() | st.integers(-9, 9), min_size=30, max_size=150),
    part_rows=st.sampled_from([1, 7, 40]),
)
def test_split_series_match_python_reference(spark, values, part_rows):
    def add_lag_and_lead(df, series):
        lag = F.lag("seq", 3).over(series.window)
        lead = F.lead("seq", 2).over(series.window)
        return df.withColumns({"back": lag, "ahead": lead})

    def apply_all_operations(df, series):
        value = F.col("value")
        df = series.sliding(series.distinct(df), add_lag_and_lead, before=3, after=2)
        df = series.with_previous(series.settled(df), "previous", value)
        df = series.with_earlier_max(series.settled(df), "most", value)
        df = series.with_earlier_sum(series.settled(df), "sum", value)
        return series.with_totals(
            series.numbered(series.settled(df), "place"), n=F.count("*")
        )

    count = len(values)
    data = [(ticker, seq, value) for ticker in "AB" for seq, value in enumerate(values)]
    df = spark.createDataFrame(data + data[::3], "ticker string, seq int, value int")
    actual = apply_per_series(
        df, ["seq"], apply_all_operations, hot=HotKeys({"A": count}, part_rows)
    ).collect()

    prior_values = list(
        accumulate(([] if value is None else [value] for value in values), initial=[])
    )
    assert sorted(map(tuple, actual)) == [
        (
            *(ticker, seq, value),
            seq - 3 if seq >= 3 else None,
            seq + 2 if seq + 2 < count else None,
            prior_values[seq][-1] if prior_values[seq] else None,
            max(prior_values[seq], default=None),
            *(sum(prior_values[seq]), seq + 1, count),
        )
        for ticker, seq, value in data
    ]


def test_only_dominant_key_is_hot(skewed):
    assert HotKeys.of(skewed).counts == {"HOT": NUM_ROWS // 3}
    assert HotKeys.of(skewed.filter("ticker != 'HOT'")).counts == {}


def test_hot_key_window_partition_size_is_bounded(skewed):
    def add_window_sizes(df, series):
        return series.sliding(
            df, lambda r, s: s.with_totals(r, held=F.count("*")), 20, 5
        )

    sizes = apply_per_series(skewed, ["time", "seq"], add_window_sizes)
    count, max_size = sizes.agg(F.count("*"), F.max("held")).first()
    assert count == NUM_ROWS
    assert max_size < NUM_ROWS / 30


def test_as_of_join_matches_equal_timestamps(spark, skewed):
    facts = spark.createDataFrame(
        [
            ("HOT", -1, "old"),
            ("HOT", 0, "now"),
            ("HOT", 1, "later"),
            ("T1", 1, "later"),
        ],
        "ticker string, since int, fact string",
    )
    joined_df = as_of_join(skewed, "time", facts, "since", HotKeys.of(skewed))
    assert dict(joined_df.groupBy("fact").count().collect()) == {
        "now": NUM_ROWS // 3,
        None: 2 * NUM_ROWS // 3,
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(skewed, how):
    lookup_df = skewed.filter("seq < 500").groupBy("ticker").count().hint("merge")
    assert_same_rows(
        skew_join(skewed, lookup_df, how), skewed.join(lookup_df, "ticker", how)
    )


def test_fan_out_spreads_hot_ticker_output_across_partitions(spark):
    subscribers = spark.range(3_000, numPartitions=1).selectExpr(
        "'HOT' AS ticker", "id AS reader"
    )
    events = spark.range(100, numPartitions=1).selectExpr(
        "'HOT' AS ticker", "id AS event"
    )
    pairs = fan_out_to_subscribers(events, subscribers)
    assert pairs.count() == pairs.distinct().count() == 300_000
    assert max_partition_rows(pairs) < 100_000


@pytest.mark.parametrize(
    ("limit", "rows_read"), [("1KB", 400), ("20b", NUM_ROWS), ("-1", NUM_ROWS)]
)
def test_ticker_scope_is_broadcast_only_below_threshold(
    spark, skewed, limit, rows_read
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    scope = TickerScope(session.createDataFrame([("T1",), ("T2",)], "ticker string"))
    prefiltered_df = scope.thin(skewed)
    assert prefiltered_df.count() == rows_read
    assert dict(scope.trim(prefiltered_df.groupBy("ticker").count()).collect()) == {
        "T1": 200,
        "T2": 200,
    }
