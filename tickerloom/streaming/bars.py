"""Streaming ingestion of downloaded bars into the history table."""

from pyspark.sql import DataFrame

from tickerloom.jobs.history import bar_quarantine, quarantine_bars
from tickerloom.operators.ingest import get_first_versions
from tickerloom.schemas import BAR_KEY, BAR_VALUE_FIELDS
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.tables import Table
from tickerloom.streaming.job import StreamJob
from tickerloom.workspace import checkpointed, run_concurrently


class BarIngest(StreamJob):
    """Append new bars to ``history`` and record each bar's source feed row in ``additions``."""

    source = "bar_feed"

    def __init__(self, inputs: Inputs, folder: str, history: Table):
        super().__init__(inputs, folder)
        self.history = history
        self.quarantine = bar_quarantine(self.spark, f"{folder}/quarantine")
        schema = (
            "ticker string, ts timestamp_ntz, run_ts timestamp_ntz, ingest_seq bigint, "
            + BAR_VALUE_FIELDS
        )
        self.additions = Table(
            self.spark, f"{folder}/additions", schema, BAR_KEY, "ts", "month"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: quarantine_bars(batch_df, self.quarantine),
            lambda: self._add(batch_df),
        )

    def result(self) -> DataFrame:
        return self.additions.read()

    def _add(self, batch_df: DataFrame) -> None:
        new_bars_df = checkpointed(self.history.unstored(get_first_versions(batch_df)))
        # Write additions first: once a bar is in history, a replayed batch cannot tell it was new.
        self.additions.append_new(new_bars_df)
        self.history.append(new_bars_df)
