"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickerloom.sources.inputs import Inputs
from tickerloom.sources.tables import MergeOnReadTable

_BATCHES_PER_COMPACTION = 16


class StreamJob(ABC):
    """A streaming job over one input table, with its checkpoint, state and output in ``folder``.

    A job restarted with the same folder resumes from its checkpoint. Spark may then replay the
    last micro-batch, so ``process`` must be idempotent. Other inputs are reloaded for each
    micro-batch.
    """

    source: str
    output_mode = "append"

    def __init__(self, inputs: Inputs, folder: str):
        self.inputs = inputs
        self.spark = inputs.spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations upstream of ``process``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the results of one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    def finish(self) -> None:
        """Flush results that are still waiting for more input. Call after the feed has ended."""

    def start(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        If ``every`` is set (e.g. "1 hour"), run indefinitely at that trigger interval. Otherwise,
        process the available data and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(self.inputs.stream(self.source, files_per_batch))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.process)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available input and return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()


def compact_periodically(table: MergeOnReadTable, batch_id: int) -> None:
    """Compact all but the latest partition every ``_BATCHES_PER_COMPACTION`` micro-batches."""
    if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
        table.compact(spare_newest=True)
