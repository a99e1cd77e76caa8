"""Parse raw responses into typed tables or feeds, and derive report metrics and price alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.forecasting.models import ADDITIVE, Model
from tickerloom.jobs.daily_report import ReportStore
from tickerloom.jobs.history import load_history
from tickerloom.operators.alerts import MOVE_FIELDS, price_alerts
from tickerloom.operators.ingest import prune_history_to_feed_range, get_valid_bars
from tickerloom.operators.sentiment import make_lexicon_scorer
from tickerloom.operators.series import Series, apply_per_series
from tickerloom.reporting.figures import ticker_figures
from tickerloom.schemas import BAR_KEY, INPUT_SCHEMAS
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.payloads import (
    parse_bar_files,
    parse_fetches,
    parse_news,
    parse_quotes,
    get_quarantine_table,
)
from tickerloom.sources.tables import Published, Table, create_empty_df
from tickerloom.workspace import checkpointed, run_concurrently

# Table name -> (parser, key columns, fetch timestamp column).
_TABLE_SPECS = {
    "bars": (parse_bar_files, ("payload_id", "line_no"), "fetched_at"),
    "quotes": (parse_quotes, ("payload_id",), "quote_ts"),
    "headlines": (parse_news, ("payload_id", "pos"), "fetched_at"),
}


def parse_payloads(payloads: DataFrame, base_path: str) -> None:
    """Append parsed records to ``bars``, ``quotes`` and ``headlines``, and quarantine rejects."""
    spark = payloads.sparkSession
    quarantine = get_quarantine_table(spark, f"{base_path}/quarantine")
    for name, (parse, key_cols, ts_col) in _TABLE_SPECS.items():
        df, rejects = parse(payloads)
        Table(
            spark, f"{base_path}/{name}", df.schema.toDDL(), key_cols, ts_col
        ).append_new(df)
        quarantine.append_new(rejects)


def ingest_feeds(payloads: DataFrame, base_path: str) -> Inputs:
    """Append responses to ``bar_feed``, ``quote_ticks`` and ``news_feed`` under ``base_path``.

    Malformed records go to ``quarantine``. A malformed quote or news response is also recorded
    as a failed poll. Previously ingested responses are skipped.
    """
    feeds = Inputs(payloads.sparkSession, base_path)
    bars = parse_bar_files(payloads)
    quotes = parse_quotes(payloads)
    news = parse_fetches(payloads)
    # Responses with the same fetch time form one batch; keep only each bar's first response in it.
    first_response = F.min("payload_id").over(
        Window.partitionBy("fetched_at", *BAR_KEY)
    )
    bar_rows = (
        bars.rows.withColumn("first_response", first_response)
        .filter("payload_id = first_response")
        .selectExpr("*", "fetched_at AS run_ts", "string(ts) AS bar_time")
    )
    quote_rows = quotes.rows.withColumn("change_pct", F.col("source_change_pct"))
    rejects = bars.rejects.unionByName(quotes.rejects).unionByName(news.rejects)
    run_concurrently(
        feeds.spark,
        lambda: _append_to_feed(
            bar_rows, feeds, "bar_feed", "run_ts", ("payload_id", "line_no")
        ),
        lambda: _append_to_feed(
            quote_rows, feeds, "quote_ticks", "quote_ts", ("payload_id",)
        ),
        lambda: _append_to_feed(
            news.rows, feeds, "news_feed", "fetched_at", ("payload_id",)
        ),
        lambda: get_quarantine_table(feeds.spark, f"{base_path}/quarantine").append_new(
            rejects
        ),
    )
    return feeds


def run_from_responses(
    inputs: Inputs,
    base_path: str,
    threshold: float | None = None,
    model: Model = ADDITIVE,
) -> DataFrame:
    """Ingest responses into ``feeds``, load their bars, and publish metrics and price alerts.

    Returns the report metrics for each ticker with a valid bar, plus counts of ``alerts`` and
    ``added_bars`` (bars not in ``bar_history``). Alerts are disabled when ``threshold`` is None.
    Safe to rerun after a failure.
    """
    spark = inputs.spark
    feeds = ingest_feeds(inputs.payloads, f"{base_path}/feeds")
    store = ReportStore.opened(inputs, base_path)
    feed = feeds.feed
    tickers = load_history(feed, store.history, store.quarantine)

    scorer = make_lexicon_scorer(inputs.lexicon)
    metrics = store.figures.write(
        ticker_figures(
            tickers, store.history.read(), feeds.quotes, feeds.news, scorer, model
        )
    )
    price_moves = create_empty_df(spark, MOVE_FIELDS)
    if threshold is not None:
        price_moves = price_alerts(feeds.quotes, threshold)
    alerts = Published(spark, f"{base_path}/alerts").write(price_moves)

    new_bars = get_valid_bars(feed).select(*BAR_KEY).distinct()
    if inputs.has("bar_history"):
        new_bars = new_bars.join(
            prune_history_to_feed_range(inputs.history, feed),
            list(BAR_KEY),
            "left_anti",
        )
    for name, df in {"added_bars": new_bars, "alerts": alerts}.items():
        counts = df.groupBy("ticker").agg(F.count("*").alias(name))
        metrics = metrics.join(counts, "ticker", "left").fillna({name: 0})
    return metrics


def _append_to_feed(
    df: DataFrame, feeds: Inputs, name: str, ts_col: str, key_cols: tuple[str, ...]
) -> None:
    """Append new rows, assigning sequential IDs in timestamp order after the feed's maximum ID."""
    key_ddl = df.select(*key_cols).schema.toNullable().toDDL()
    feed = Table(
        feeds.spark, feeds.path(name), f"{INPUT_SCHEMAS[name]}, {key_ddl}", key_cols
    )
    id_col = feed.columns[0]
    (max_id,) = feed.read().agg(F.max(id_col)).first()

    def assign_ids(series_df: DataFrame, series: Series) -> DataFrame:
        return series.numbered(series_df, id_col).withColumn(
            id_col, F.col(id_col) + (max_id or 0)
        )

    new_rows = checkpointed(feed.unstored(df).withColumn("feed", F.lit(name)))
    feed.append(apply_per_series(new_rows, [ts_col, *key_cols], assign_ids, key="feed"))
