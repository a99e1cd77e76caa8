"""Dashboard datasets: live prices, latest bars, chart series and news links."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.numbers import NOT_AVAILABLE, format_decimal
from tickerloom.operators.history import latest_bars
from tickerloom.operators.indicators import chart_series
from tickerloom.operators.quotes import get_latest_quotes, price_board
from tickerloom.operators.sentiment import build_news_links
from tickerloom.operators.skew import NO_HOT_KEYS, TickerScope
from tickerloom.operators.watchlists import get_watched_tickers
from tickerloom.schemas import BAR_HISTORY_SCHEMA
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.tables import Published, create_empty_df
from tickerloom.workspace import run_concurrently

DATASET_SCHEMAS = {
    "prices": (
        "ticker string, price double, change_pct double, arrow string, price_text string, "
        "change_text string"
    ),
    "latest_bars": BAR_HISTORY_SCHEMA,
    "charts": (
        "ticker string, ts timestamp_ntz, bar_no int, close_price double, upper_band double, "
        "lower_band double, rsi double, rsi_zone string"
    ),
    "news": "ticker string, pos int, title string, link string, markdown string",
    "refresh": "refreshed_at string",
}


class Dashboard:
    """Dashboard datasets, published as one version so readers see a consistent snapshot."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._published = Published(spark, path)

    def refresh(
        self, inputs: Inputs, refreshed_at: datetime, currency: str = "$"
    ) -> None:
        """Rebuild and publish all datasets for the watched tickers."""
        scope = TickerScope(get_watched_tickers(inputs.watchlists, inputs.defaults))
        bars = scope.thin(inputs.history)
        prices = price_board(
            scope.tickers, get_latest_quotes(scope.thin(inputs.quotes)), NO_HOT_KEYS
        )
        price_text = F.concat(F.lit(currency), format_decimal("price", 2))
        display_cols = {
            "price_text": F.when(F.col("price") != 0, price_text).otherwise(
                NOT_AVAILABLE
            ),
            "change_text": F.concat(
                format_decimal("change_pct", 2, signed=True), F.lit("%")
            ),
        }
        refreshed_at_col = F.lit(f"{refreshed_at:%Y-%m-%d %H:%M:%S}").alias(
            "refreshed_at"
        )
        datasets = {
            "prices": prices.withColumns(display_cols),
            "latest_bars": scope.trim(latest_bars(bars)),
            "charts": scope.trim(chart_series(bars)),
            "news": scope.trim(build_news_links(scope.thin(inputs.news))),
            "refresh": self._spark.range(1, numPartitions=1).select(refreshed_at_col),
        }
        with self._published.next_version() as path:
            writes = (
                partial(datasets[name].write.parquet, f"{path}/{name}")
                for name in datasets
            )
            run_concurrently(self._spark, *writes)

    def read(self) -> dict[str, DataFrame]:
        """Return the latest datasets by name, or empty DataFrames before the first refresh."""
        path = self._published.current()
        if path is None:
            return {
                name: create_empty_df(self._spark, schema)
                for name, schema in DATASET_SCHEMAS.items()
            }
        return {
            name: self._spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in DATASET_SCHEMAS.items()
        }

    def overview(self) -> DataFrame:
        """Return one summary row per ticker with its price, latest close, indicators and news."""
        datasets = self.read()
        latest = datasets["latest_bars"].selectExpr(
            "ticker", "ts AS latest_ts", "close_price"
        )
        aggs = (
            F.max_by(name, "ts").alias(name)
            for name in ("upper_band", "lower_band", "rsi")
        )
        charts = (
            datasets["charts"]
            .groupBy("ticker")
            .agg(F.count("*").alias("chart_bars"), *aggs)
        )
        links = F.sort_array(F.collect_list(F.struct("pos", "markdown")))["markdown"]
        news = (
            datasets["news"]
            .groupBy("ticker")
            .agg(F.array_join(links, "\n").alias("news_text"))
        )
        return (
            datasets["prices"]
            .join(latest, "ticker", "left")
            .join(charts, "ticker", "left")
            .join(news, "ticker", "left")
            .fillna({"chart_bars": 0})
        )
