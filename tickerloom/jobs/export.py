"""Export the bar history as sorted time series."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.forecasting.forecasts import training_series
from tickerloom.sources.tables import Published


def export_series(history: DataFrame, output: Published) -> DataFrame:
    """Write close prices sorted by ticker and time, and return them with row numbers.

    ``row_no`` is global and ``bar_no`` restarts for each ticker. Each sorted partition (``part``)
    is written with local row numbers. Only its first ticker can start in an earlier partition, so
    one row of offsets per partition gives the final numbers and the history is shuffled only once.
    """
    sorted_df = training_series(history).orderBy("ticker", "ds")
    schema = f"{sorted_df.schema.toDDL()}, part int, part_row_no long, part_bar_no long"
    exported_df = output.write(sorted_df.mapInArrow(_add_row_numbers, schema))
    partition_stats = exported_df.groupBy("part").agg(
        F.count("*").alias("rows"),
        F.min("ticker").alias("first_ticker"),
        F.max("ticker").alias("last_ticker"),
        F.max(F.expr("part_row_no - part_bar_no")).alias("before_last_ticker"),
    )
    window = Window.orderBy("part")
    continues_ticker = F.lag("last_ticker").over(window) == F.col("first_ticker")
    last_start = F.expr("min(offset + before_last_ticker)").over(
        Window.partitionBy("last_ticker")
    )
    offsets = (
        partition_stats.withColumn("offset", F.sum("rows").over(window) - F.col("rows"))
        .withColumn("last_start", last_start)
        .withColumn(
            "first_start", F.when(continues_ticker, F.lag("last_start").over(window))
        )
    )
    return exported_df.join(F.broadcast(offsets), "part").selectExpr(
        *sorted_df.columns,
        "offset + part_row_no AS row_no",
        "IF(ticker = first_ticker, coalesce(offset - first_start, 0), 0) + part_bar_no AS bar_no",
    )


def _add_row_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    row_offset = 0
    prev_ticker = None
    prev_start = 0
    for batch in filter(len, batches):
        tickers = batch["ticker"]
        is_start = pc.not_equal(tickers[1:], tickers[:-1]).fill_null(True)
        indices = row_offset + np.arange(len(batch))
        starts = np.where(
            np.append(tickers[0].as_py() != prev_ticker, is_start), indices, prev_start
        )
        starts = np.maximum.accumulate(starts)
        yield (
            batch.append_column(
                "part", pa.array(np.full(len(batch), partition_id, np.int32))
            )
            .append_column("part_row_no", pa.array(indices + 1))
            .append_column("part_bar_no", pa.array(indices - starts + 1))
        )
        row_offset = row_offset + len(batch)
        prev_ticker = tickers[-1].as_py()
        prev_start = starts[-1]
