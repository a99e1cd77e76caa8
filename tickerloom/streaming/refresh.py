"""Streaming job that refreshes the report metrics hourly."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.forecasting.models import LINEAR, Model
from tickerloom.functions.text import format_template
from tickerloom.functions.times import hour_end
from tickerloom.operators.alerts import get_in_order_hourly_polls
from tickerloom.operators.ingest import get_fetched_tickers
from tickerloom.operators.quotes import QUOTE_KEY
from tickerloom.operators.ranking import newest
from tickerloom.operators.sentiment import (
    FETCH_ORDER,
    get_top_titles,
    score_fetches,
    with_sentiment,
)
from tickerloom.operators.series import as_of_join
from tickerloom.operators.skew import NO_HOT_KEYS, TickerScope
from tickerloom.reporting.figures import history_figures
from tickerloom.schemas import INDICATOR_FIELDS
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.summaries import IncrementalSummary
from tickerloom.sources.tables import MergeOnReadTable
from tickerloom.streaming.carry import TickerStateStore, apply_over_new_quotes
from tickerloom.streaming.job import StreamJob, compact_periodically
from tickerloom.workspace import checkpointed, run_concurrently

# Heading text for each refresh.
HEADING_TEMPLATE = "─── UPDATE {time} ───"


class ReportRefresh(StreamJob):
    """Maintain one row of metrics per fetched ticker and hour in which it was quoted.

    Rows are keyed by ticker and ``tick_ts``, the end of the hour. A row is inserted on the hour's
    first quote and updated as more arrive. Bar metrics and news scores are kept in two incremental
    summaries, so a micro-batch reads those source tables only where they have new data.
    """

    source = "quote_ticks"

    def __init__(self, inputs: Inputs, folder: str, model: Model = LINEAR):
        super().__init__(inputs, folder)
        self.model = model
        self.state = TickerStateStore(self.spark, f"{folder}/state")
        schema = (
            "ticker string, tick_ts timestamp_ntz, heading string, price double, "
            f"change_pct double, score double, sentiment string, {INDICATOR_FIELDS}, "
            "forecast_price double"
        )
        self.refreshes = MergeOnReadTable(
            self.spark, f"{folder}/refreshes", schema, ("ticker", "tick_ts"), "tick_ts"
        )
        self.bar_figures = IncrementalSummary(
            self.spark,
            f"{folder}/bar_figures",
            f"ticker string, {INDICATOR_FIELDS}, forecast_price double, failure string",
        )
        self.news_scores = IncrementalSummary(
            self.spark,
            f"{folder}/news_scores",
            "ticker string, known_from timestamp_ntz, fetched_at timestamp_ntz, fetch_id bigint, "
            "score double",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        state_df = self.state.before(batch_id)
        polls_df = checkpointed(
            apply_over_new_quotes(
                batch_df,
                state_df,
                lambda df, _: get_in_order_hourly_polls(df.drop("carried")),
            )
        )
        last_quotes_df = newest(polls_df.select(*QUOTE_KEY), ["ticker"], ["seq"])
        run_concurrently(
            self.spark,
            lambda: self.refreshes.upsert(self._figures(polls_df, state_df)),
            lambda: self.state.advance(batch_df, batch_id, last_quotes_df),
        )
        compact_periodically(self.refreshes, batch_id)

    def finish(self) -> None:
        self.refreshes.compact()

    def result(self) -> DataFrame:
        return self.refreshes.read()

    def _figures(self, polls_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Enrich hourly polls with news sentiment, bar metrics and a heading.

        Polls and scores have at most one row per ticker and hour, so no skew handling is needed.
        """
        inputs = self.inputs
        bar_metrics_df, scores_df = run_concurrently(
            self.spark,
            lambda: self.bar_figures.refreshed(
                self._with_bars, inputs.feed, inputs.history
            ),
            lambda: self.news_scores.refreshed(
                partial(self._with_news, state_df), inputs.news
            ),
        )
        ticks_df = polls_df.select(
            "ticker", hour_end("quote_ts").alias("tick_ts"), "price", "change_pct"
        )
        scores_df = scores_df.select("ticker", "known_from", "score")
        enriched_df = with_sentiment(
            as_of_join(ticks_df, "tick_ts", scores_df, "known_from", NO_HOT_KEYS)
        )
        heading = format_template(
            HEADING_TEMPLATE, time=F.format_string("%02d:00:00", F.hour("tick_ts"))
        )
        return enriched_df.join(bar_metrics_df, "ticker").withColumn("heading", heading)

    def _with_bars(
        self, metrics_df: DataFrame, downloads_df: DataFrame, bars_df: DataFrame
    ) -> DataFrame:
        """Upsert metrics for newly fetched tickers and previously fetched tickers with new bars."""
        new_tickers_df = get_fetched_tickers(downloads_df).join(
            metrics_df, "ticker", "left_anti"
        )
        changed_tickers_df = (
            bars_df.select("ticker").distinct().join(metrics_df, "ticker", "left_semi")
        )
        refresh_scope = TickerScope(new_tickers_df.union(changed_tickers_df))
        new_metrics_df = history_figures(
            refresh_scope, self.inputs.history, self.model
        ).select(*metrics_df.columns)
        return metrics_df.join(
            refresh_scope.tickers, "ticker", "left_anti"
        ).unionByName(new_metrics_df)

    def _with_news(
        self, state_df: DataFrame, scores_df: DataFrame, news_df: DataFrame
    ) -> DataFrame:
        """Merge in the score of the latest fetch for each ticker and hour.

        Of the scores up to the hour of a ticker's last quote, only the latest needs to be retained.
        """
        hourly_key = ["ticker", "known_from"]
        fetches_df = get_top_titles(news_df).withColumn(
            "known_from", hour_end("fetched_at")
        )
        new_scores_df = score_fetches(
            newest(fetches_df, hourly_key, FETCH_ORDER), self.inputs.lexicon
        )
        combined_df = scores_df.unionByName(new_scores_df.drop("headlines")).join(
            state_df, "ticker", "left"
        )
        clamped_df = combined_df.withColumn(
            "known_from", F.greatest("known_from", hour_end("quote_ts"))
        )
        return newest(clamped_df.select(*scores_df.columns), hourly_key, FETCH_ORDER)
