"""Test the physical plan properties that scalability depends on."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import QUERIES
from tickerloom.operators.sentiment import tokenize_with_negation
from tickerloom.operators.skew import join_word_table
from tickerloom.workspace import get_shared_folder


@pytest.fixture
def plan(spark, sample_dir, capsys):
    def explain_query(name):
        QUERIES[name](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def nodes(plan_text, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "technical_snapshot",
        "chart_series",
        "rsi_zone_spells",
        "macd_series",
        "quote_indicators",
        "price_alerts",
        "quote_feed_health",
        "ticker_sentiment",
        "headline_polarity",
        "history_gaps",
        "trend_changepoints",
    ],
)
def test_query_uses_single_shuffle(plan, name):
    assert nodes(plan(name), "Exchange") == 1


@pytest.mark.parametrize("name", ["alert_news_context", "quote_band_breaches"])
def test_query_uses_equi_joins_and_no_python_operators(plan, name):
    assert not re.search("Cartesian|NestedLoop|Python|MapIn", plan(name))


def test_lookback_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 30, Partial", plan("technical_snapshot"))


def test_predicate_pushdown_and_column_pruning(plan):
    assert "EqualTo(ticker," in plan("history_range_query")
    assert "struct<ticker:string,ts:timestamp_ntz,close_price:double>" in plan(
        "rsi_series"
    )
    assert "articles:array<struct<title:string>>" in plan("ticker_sentiment")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize(
    ("name", "scans", "exchanges"),
    [
        ("forecast_backtest", 1, 2),
        ("forecast_interval_coverage", 1, 3),
        ("ordered_series_export", 2, 2),
    ],
)
def test_scan_and_shuffle_counts_with_broadcast_disabled(
    without_broadcasts, sample_dir, capsys, name, scans, exchanges
):
    QUERIES[name](without_broadcasts, sample_dir).explain("formatted")
    plan_text = capsys.readouterr().out
    assert (nodes(plan_text, "Scan parquet"), nodes(plan_text, "Exchange")) == (
        scans,
        exchanges,
    )


def test_frequent_words_are_spread_across_partitions_with_broadcast_disabled(
    without_broadcasts,
):
    titles = without_broadcasts.range(200_000).selectExpr("id", "'rally' AS title")
    weights = without_broadcasts.createDataFrame(
        [("rally", 1.0), ("", 0.5)], ["word", "weight"]
    )
    joined_df = join_word_table(tokenize_with_negation(titles), weights)
    fractions = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("weight") / 400_000)
        .collect()
    )
    assert sum(fraction for _, fraction in fractions) == pytest.approx(1)
    assert max(fraction for _, fraction in fractions) < 0.25
