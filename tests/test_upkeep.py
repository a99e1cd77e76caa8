"""Test table maintenance: compaction, version retention and incremental updates."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import awkward
from tickerloom.jobs import indicator_table as indicator_job
from tickerloom.operators.ingest import get_fetched_tickers
from tickerloom.schemas import BAR_HISTORY_SCHEMA
from tickerloom.sources import folders
from tickerloom.sources.database import CONNECTIONS_SETTING, HistoryDatabase
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.tables import Published, Table


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def test_job_expires_only_its_own_versions(spark, tmp_path):
    Published(spark, str(tmp_path)).write(spark.range(1))
    published = Published(spark, str(tmp_path), folders.RotatingFolders(spark))
    for _ in range(20):
        with published.next_version():
            pass
    assert {path.name for path in tmp_path.iterdir()} == {
        f"version={n}" for n in (1, 19, 20, 21)
    }


def test_backfill_checkpoints_only_affected_ticker(inputs, tmp_path):
    table = indicator_job.indicator_table(inputs.spark, f"{tmp_path}/indicators")
    indicator_job.update_indicators(inputs.history, table)
    backfill_df = inputs.spark.createDataFrame(
        awkward.bars("T20", [1], datetime(2001, 1, 1)), BAR_HISTORY_SCHEMA
    )
    with patch.object(
        indicator_job, "checkpointed", wraps=indicator_job.checkpointed
    ) as spy:
        indicator_job.update_indicators(backfill_df, table)
    assert {
        row.ticker for call in spy.call_args_list for row in call.args[0].collect()
    } == {"T20"}
    assert table.read().filter("ticker = 'T20' AND upper_band IS NOT NULL").count() == 2


def test_database_reads_only_requested_bars_with_configured_connections(spark):
    session = spark.newSession()
    session.conf.set(CONNECTIONS_SETTING, "3")
    database = HistoryDatabase.of_session(session)
    tickers = ["A", "A ", "A' OR '1' = '1", "B\\", "O'X", "Z"]
    bars = [bar for ticker in tickers for bar in awkward.bars(ticker, [1, 2, 3])]
    database.seed(session.createDataFrame(bars, BAR_HISTORY_SCHEMA))
    requested_tickers = session.createDataFrame(
        [(name,) for name in (*tickers[1:3], "x" * 2000)], ["ticker"]
    )
    actual = database.read_tickers(requested_tickers, end=datetime(2024, 1, 3))
    assert sorted(actual.collect()) == [bar for bar in bars[3:9] if bar[2] < 3]
    partition_counts = database.read().groupBy(F.spark_partition_id()).count()
    assert [row["count"] for row in partition_counts.collect()] == [6, 6, 6]
    bar_counts = database.overview().select("ticker", "bars")
    assert sorted(bar_counts.collect()) == [(ticker, 3) for ticker in tickers]
