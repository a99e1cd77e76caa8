"""Streaming jobs that maintain materialized views of the quote feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.indicators import (
    DEFAULT_SETTINGS,
    IndicatorSettings,
    array_tail,
)
from tickerloom.functions.times import hour_start
from tickerloom.operators.alerts import get_hourly_polls
from tickerloom.operators.indicators import with_macd, with_latest_indicators
from tickerloom.operators.quotes import (
    QUOTE_KEY,
    TIME_ORDER,
    get_latest_quotes,
    price_board,
    normalize_quotes,
)
from tickerloom.operators.ranking import get_latest_bars, newest
from tickerloom.operators.series import Series
from tickerloom.operators.skew import NO_HOT_KEYS
from tickerloom.operators.watchlists import get_watched_tickers
from tickerloom.schemas import INDICATOR_FIELDS, INDICATOR_COLUMNS
from tickerloom.sources.folders import RotatingFolders
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.tables import Published, MergeOnReadTable, Table
from tickerloom.streaming.carry import (
    LAST_QUOTE_SCHEMA,
    TickerStateStore,
    apply_over_new_quotes,
)
from tickerloom.streaming.job import StreamJob, compact_periodically
from tickerloom.workspace import checkpointed, run_concurrently


class HourlyQuotes(StreamJob):
    """Maintain the latest quote for each ticker and hour.

    Arbitrarily late quotes can still update their hour, which rules out a watermark. The output
    table serves as the state instead, and a micro-batch reads only the daily partitions it affects.
    """

    source = "quote_ticks"

    def __init__(self, inputs: Inputs, folder: str):
        super().__init__(inputs, folder)
        schema = (
            "ticker string, hour_start timestamp_ntz, seq bigint, quote_ts timestamp_ntz, "
            "price double, change_pct double"
        )
        self.hours = MergeOnReadTable(
            self.spark,
            f"{folder}/hours",
            schema,
            ("ticker", "hour_start"),
            "hour_start",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        polls_df = normalize_quotes(get_hourly_polls(batch_df)).withColumn(
            "hour_start", hour_start("quote_ts")
        )
        self.hours.upsert(polls_df, newer_by=TIME_ORDER)
        compact_periodically(self.hours, batch_id)

    def finish(self) -> None:
        self.hours.compact()

    def result(self) -> DataFrame:
        return self.hours.read()


class LivePriceBoard(StreamJob):
    """Publish the latest price, change and direction arrow for every watched ticker.

    The latest quotes come from a streaming aggregation, which partially aggregates before the
    shuffle and keeps one state row per ticker.
    """

    source = "quote_ticks"
    output_mode = "complete"

    def __init__(self, inputs: Inputs, folder: str):
        super().__init__(inputs, folder)
        self.board = Published(
            self.spark, f"{folder}/board", RotatingFolders(self.spark)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_quotes(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        watched_df = get_watched_tickers(self.inputs.watchlists, self.inputs.defaults)
        # Checkpoint first: the aggregation commits state only on a full read, which a join may skip.
        self.board.write(price_board(watched_df, checkpointed(batch_df), NO_HOT_KEYS))

    def result(self) -> DataFrame:
        return self.board.read(
            f"{LAST_QUOTE_SCHEMA}, price double, change_pct double, arrow string"
        )


class LiveIndicators(StreamJob):
    """Compute RSI, MACD and Bollinger Bands from each ticker's live prices.

    The state stores a window of recent prices and the three EMAs. Each micro-batch appends a row to
    the ``updates`` table for every ticker with a new price.
    """

    source = "quote_ticks"

    def __init__(
        self,
        inputs: Inputs,
        folder: str,
        settings: IndicatorSettings = DEFAULT_SETTINGS,
    ):
        super().__init__(inputs, folder)
        self.settings = settings
        self.state = TickerStateStore(
            self.spark,
            f"{folder}/state",
            f"{LAST_QUOTE_SCHEMA}, quotes bigint, closes array<double>, "
            "means struct<fast: double, slow: double, signal: double>",
        )
        schema = (
            "ticker string, quotes bigint, seq bigint, quote_ts timestamp_ntz, price double, "
            + INDICATOR_FIELDS
        )
        self.updates = Table(
            self.spark, f"{folder}/updates", schema, ("ticker", "seq"), "quote_ts"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = self.state.before(batch_id)
        batch_summary_df = apply_over_new_quotes(
            batch_df, state_df.select(*QUOTE_KEY, "means"), self._arrivals
        )
        all_closes = F.concat(
            *(F.coalesce(name, F.array()) for name in ("closes", "prices"))
        )
        state_update_exprs = {
            "quotes": F.expr("coalesce(quotes, 0) + priced"),
            "closes": array_tail(all_closes, self.settings.window_reach + 1),
            "means": F.coalesce("last_priced.means", "means"),
        }
        changed_df = checkpointed(
            batch_summary_df.join(state_df.drop("seq", "quote_ts"), "ticker", "left")
            .withColumns(state_update_exprs)
            .drop("prices")
        )
        indicators_df = with_latest_indicators(
            changed_df.filter("priced > 0"), self.settings
        )
        updates_df = indicators_df.select(
            "ticker", "quotes", "last_priced.*", *INDICATOR_COLUMNS
        )
        run_concurrently(
            self.spark,
            lambda: self.updates.append_new(updates_df),
            lambda: self.state.advance(batch_df, batch_id, changed_df),
        )

    def result(self) -> DataFrame:
        return newest(self.updates.read().drop("quote_ts"), ["ticker"], ["seq"])

    def _arrivals(self, quotes_df: DataFrame, series: Series) -> DataFrame:
        """Aggregate new quotes into each ticker's last quote, recent ``prices`` and latest EMAs."""
        quotes_df = series.settled(quotes_df)
        closes_df = quotes_df.filter("price IS NOT NULL").withColumnRenamed(
            "price", "close_price"
        )
        previous_emas = [
            F.col(f"carried.means.{name}") for name in ("fast", "slow", "signal")
        ]
        macd_df = with_macd(
            closes_df.drop("change_pct"), series, self.settings, previous_emas
        )
        emas_sql = (
            "struct(ema_fast AS fast, ema_slow AS slow, macd_signal AS signal) AS means"
        )
        quote_struct = F.expr(
            f"struct(seq, quote_ts, close_price AS price, {emas_sql})"
        )
        recent_prices_df = (
            get_latest_bars(macd_df, self.settings.window_reach + 1, order="seq")
            .groupBy("ticker")
            .agg(F.sort_array(F.collect_list(quote_struct)).alias("recent"))
            .selectExpr(
                "ticker",
                "recent.price AS prices",
                "element_at(recent, -1) AS last_priced",
            )
        )
        last_quotes_df = quotes_df.groupBy("ticker").agg(
            F.max("seq").alias("seq"),
            F.max("quote_ts").alias("quote_ts"),
            F.count("price").alias("priced"),
        )
        return last_quotes_df.join(recent_prices_df, "ticker", "left")
