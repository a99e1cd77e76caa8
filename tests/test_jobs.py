"""Test batch jobs with reruns, interruptions and incremental input."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from tests.comparing import assert_same_rows, run_reference_sql
from tickerloom import cli
from tickerloom.forecasting.forecasts import forecast_targets
from tickerloom.jobs.export import export_series
from tickerloom.jobs.indicator_table import (
    indicator_table,
    revise_indicators,
    update_indicators,
)
from tickerloom.operators.indicators import compute_indicator_series
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.tables import Published


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def list_data_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def test_indicator_update_writes_only_changed_rows(inputs, tmp_path):
    table = indicator_table(inputs.spark, f"{tmp_path}/indicators")
    update_indicators(
        inputs.history.filter("ticker != 'BUSY' OR ts < '2025-03-10'"), table
    )
    existing_files = list_data_files(table.path)
    update_indicators(inputs.history, table)
    written_df = inputs.spark.read.parquet(
        *map(str, list_data_files(table.path) - existing_files)
    )
    assert [(row.ticker, row.ts) for row in written_df.collect()] == [
        ("BUSY", datetime(2025, 3, 10))
    ]


def test_corrected_closes_propagate_to_indicator_table(inputs, tmp_path):
    table = indicator_table(inputs.spark, f"{tmp_path}/indicators")
    provisional_close = F.expr("IF(hash(ts) % 9 = 0, open_price, close_price)")
    update_indicators(
        inputs.history.withColumn("close_price", provisional_close), table
    )
    revise_indicators(inputs.history, table)
    assert_same_rows(
        table.read(), compute_indicator_series(inputs.history).select(*table.columns)
    )


def test_export_numbers_rows_globally_across_files(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "40")
    exported_df = export_series(
        Inputs(session, awkward_dir).history, Published(session, str(tmp_path))
    )
    assert len(list_data_files(tmp_path)) > 16
    assert_same_rows(
        exported_df, run_reference_sql("ordered_series_export", awkward_dir)
    )


def test_parse_job_is_idempotent(inputs, tmp_path):
    for job in ("parse", "parse", "query news_payloads_read"):
        cli.main([*job.split(), "--data", inputs.folder, "--output", str(tmp_path)])
    query_by_table = {
        "parsed/bars": "bar_files_read",
        "parsed/quotes": "quote_payloads_read",
        "parsed/headlines": "news_payloads_read",
        "queries/news_payloads_read": "news_payloads_read",
    }
    for table, query_name in query_by_table.items():
        expected = run_reference_sql(query_name, inputs.folder)
        stored_df = inputs.spark.read.parquet(f"{tmp_path}/{table}")
        assert_same_rows(stored_df.select(*expected.column_names), expected)
    assert inputs.spark.read.parquet(f"{tmp_path}/parsed/quarantine").count() == 30
