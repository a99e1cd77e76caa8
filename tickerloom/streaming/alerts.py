"""Streaming price alert jobs. The last price per ticker is kept in state with no TTL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.alerts import (
    MOVE_FIELDS,
    POLL_SERIES,
    to_price_moves,
    build_monitor_alerts,
    get_alert_subscriptions,
    abs_move_pct,
    filter_moves_by_threshold,
    get_in_order_hourly_polls,
    with_previous_price,
)
from tickerloom.operators.quotes import QUOTE_KEY
from tickerloom.operators.ranking import newest
from tickerloom.operators.series import Series
from tickerloom.reporting.mail import alert_outbox, queue_alerts
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.tables import Table
from tickerloom.streaming.carry import (
    LAST_QUOTE_SCHEMA,
    TickerStateStore,
    apply_over_new_quotes,
)
from tickerloom.streaming.job import StreamJob
from tickerloom.workspace import checkpointed, run_concurrently

_LAST_MOVE_SCHEMA = f"{LAST_QUOTE_SCHEMA}, price double, old_price double"


class PriceAlerts(StreamJob):
    """Emit an alert as soon as the change between consecutive prices reaches the threshold."""

    source = "quote_ticks"

    def __init__(self, inputs: Inputs, folder: str, threshold: float = 2):
        super().__init__(inputs, folder)
        self.threshold = threshold
        self.state = TickerStateStore(self.spark, f"{folder}/state", _LAST_MOVE_SCHEMA)
        self.alerts = Table(
            self.spark, f"{folder}/alerts", MOVE_FIELDS, ("seq",), "quote_ts"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = checkpointed(
            apply_over_new_quotes(batch_df, self.state.before(batch_id), self._notable)
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.append_new(
                filter_moves_by_threshold(to_price_moves(candidates_df), self.threshold)
            ),
            lambda: self.state.advance(
                batch_df, batch_id, newest(candidates_df, ["ticker"], ["seq"])
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _notable(self, quotes_df: DataFrame, series: Series) -> DataFrame:
        """Return alerting quotes, plus each ticker's latest non-alerting quote for the state."""
        old_price = F.coalesce("old_price", "carried.price", "carried.old_price")
        price_pairs_df = with_previous_price(series.settled(quotes_df), series).select(
            *QUOTE_KEY, "price", old_price.alias("old_price")
        )
        alerting_seq = F.when(abs_move_pct() >= self.threshold, F.col("seq"))
        return newest(
            price_pairs_df.withColumn("alert", alerting_seq),
            ["ticker", "alert"],
            ["seq"],
        )


class PriceMonitor(StreamJob):
    """Poll the tickers of monitored watchlists hourly and alert at each watchlist's threshold.

    A poll is the last quote of an hour. It is final only once the ticker has a quote in a later
    hour, so the state stores each ticker's open poll and the previous polled price.
    """

    source = "quote_ticks"

    def __init__(self, inputs: Inputs, folder: str, currency: str = "$"):
        super().__init__(inputs, folder)
        self.currency = currency
        self.state = TickerStateStore(self.spark, f"{folder}/state", _LAST_MOVE_SCHEMA)
        schema = f"report_id bigint, {MOVE_FIELDS}"
        key = ("report_id", "seq")
        self.alerts = Table(self.spark, f"{folder}/alerts", schema, key, "quote_ts")
        self.outbox = alert_outbox(self.spark, f"{folder}/outbox")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        polls_df = checkpointed(self._polls(batch_df, self.state.before(batch_id)))
        run_concurrently(
            self.spark,
            lambda: self._raise_alerts(polls_df.filter("NOT is_open")),
            lambda: self.state.advance(batch_df, batch_id, polls_df.filter("is_open")),
        )

    def finish(self) -> None:
        """Check the remaining open polls for alerts, since no more quotes will arrive."""
        self._raise_alerts(self.state.newest())

    def result(self) -> DataFrame:
        return self.alerts.read()

    @staticmethod
    def _polls(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
        """Merge stored and new polls, add ``old_price`` and flag each ticker's latest as open."""
        poll_columns = (*QUOTE_KEY, "price")
        new_polls_df = apply_over_new_quotes(
            batch_df,
            state_df,
            lambda df, _: get_in_order_hourly_polls(df.select(*poll_columns)),
        )
        candidates_df = POLL_SERIES.gathered(
            new_polls_df.select(*poll_columns).union(state_df.select(*poll_columns))
        )
        price_pairs_df = with_previous_price(
            get_in_order_hourly_polls(candidates_df), POLL_SERIES
        )
        baselines_df = state_df.selectExpr("ticker", "old_price AS baseline")
        return POLL_SERIES.attach(price_pairs_df, baselines_df).select(
            *poll_columns,
            F.coalesce("old_price", "baseline").alias("old_price"),
            F.lead("seq").over(POLL_SERIES.window).isNull().alias("is_open"),
        )

    def _raise_alerts(self, polls_df: DataFrame) -> None:
        subscriptions_df = get_alert_subscriptions(
            self.inputs.watchlists, self.inputs.defaults
        )
        alerts_df = checkpointed(
            build_monitor_alerts(to_price_moves(polls_df), subscriptions_df)
        )
        run_concurrently(
            self.spark,
            lambda: self.alerts.append_new(alerts_df),
            lambda: queue_alerts(
                alerts_df, self.inputs.recipients, self.outbox, self.currency
            ),
        )
