"""Command-line interface for running jobs that read input tables and write to an output directory."""

import argparse
from collections.abc import Sequence
from datetime import UTC, datetime

from tickerloom.forecasting.models import MODELS
from tickerloom.jobs.daily_report import ReportStore, run_daily_report
from tickerloom.jobs.dashboard import Dashboard
from tickerloom.jobs.history import load_history, merge_history
from tickerloom.jobs.indicator_table import indicator_table, revise_indicators
from tickerloom.jobs.models import (
    publish_forecasts,
    publish_learned_lexicon,
    publish_tone_model,
    load_tone_scorer,
)
from tickerloom.jobs.payloads import parse_payloads, run_from_responses
from tickerloom.jobs.readjustment import readjust_history
from tickerloom.plans.catalog import get_all_queries
from tickerloom.reporting.documents import ReportRun
from tickerloom.session import get_spark_session
from tickerloom.sources.database import URL_SETTING, HistoryDatabase
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.tables import Published
from tickerloom.streaming.alerts import PriceAlerts, PriceMonitor
from tickerloom.streaming.bars import BarIngest
from tickerloom.streaming.news import NewHeadlines, SentimentAlertLog
from tickerloom.streaming.quotes import HourlyQuotes, LiveIndicators, LivePriceBoard
from tickerloom.streaming.refresh import ReportRefresh

STREAMS = {
    "monitor": PriceMonitor,
    "price-alerts": PriceAlerts,
    "price-board": LivePriceBoard,
    "hourly-quotes": HourlyQuotes,
    "live-indicators": LiveIndicators,
    "report-refresh": ReportRefresh,
    "sentiment-log": SentimentAlertLog,
    "headlines": NewHeadlines,
}
_ALERTING_STREAMS = ("price-alerts", "sentiment-log")


def report(inputs: Inputs, options: argparse.Namespace) -> None:
    """Load the feed, save a report for each watchlist and queue the emails."""
    run = ReportRun(options.at, options.zone, options.currency)
    spark, model = inputs.spark, MODELS[options.model]
    scorer = options.tone_model and load_tone_scorer(
        Published(spark, options.tone_model)
    )
    database = (
        HistoryDatabase.of_session(spark) if spark.conf.get(URL_SETTING, None) else None
    )
    run_daily_report(inputs, options.output, run, model, scorer, database)


def load(inputs: Inputs, options: argparse.Namespace) -> None:
    """Load the feed into the history table."""
    store = ReportStore.opened(inputs, options.output)
    if options.every:
        ingest = BarIngest(inputs, f"{options.output}/streams/bars", store.history)
        ingest.start(options.every, options.files_per_batch).awaitTermination()
    else:
        write_history = merge_history if options.merge else load_history
        write_history(inputs.feed, store.history, store.quarantine)


def readjust(inputs: Inputs, options: argparse.Namespace) -> None:
    """Rescale stored price history to match adjustments made by the source."""
    adjustment_log = Published(inputs.spark, f"{options.output}/adjustments")
    readjust_history(
        inputs.feed, ReportStore.opened(inputs, options.output).history, adjustment_log
    )


def compact(inputs: Inputs, options: argparse.Namespace) -> None:
    """Compact the history and indicator tables, merging in all corrections."""
    ReportStore(inputs.spark, options.output).history.compact()
    indicator_table(inputs.spark, f"{options.output}/indicators").compact()


def parse(inputs: Inputs, options: argparse.Namespace) -> None:
    """Parse raw responses into bar, quote and headline tables."""
    parse_payloads(inputs.payloads, f"{options.output}/parsed")


def responses(inputs: Inputs, options: argparse.Namespace) -> None:
    """Load bars, compute report metrics and generate price alerts from raw responses."""
    run_from_responses(inputs, options.output, options.threshold, MODELS[options.model])


def dashboard(inputs: Inputs, options: argparse.Namespace) -> None:
    """Publish the dashboard datasets."""
    job = Dashboard(inputs.spark, f"{options.output}/dashboard")
    job.refresh(_with_stored_history(inputs, options), options.at, options.currency)


def indicators(inputs: Inputs, options: argparse.Namespace) -> None:
    """Update the indicator table from the stored history."""
    table = indicator_table(inputs.spark, f"{options.output}/indicators")
    revise_indicators(_with_stored_history(inputs, options).history, table)


def forecast(inputs: Inputs, options: argparse.Namespace) -> None:
    """Publish a price forecast for each ticker."""
    table = Published(inputs.spark, f"{options.output}/forecasts")
    publish_forecasts(
        _with_stored_history(inputs, options).history, table, MODELS[options.model]
    )


def learn(inputs: Inputs, options: argparse.Namespace) -> None:
    """Train a sentiment model and a lexicon on the labelled headlines."""
    labelled_df = inputs.rated_headlines
    spark = inputs.spark
    output_dir = options.output
    publish_tone_model(labelled_df, Published(spark, f"{output_dir}/tone_model"))
    publish_learned_lexicon(
        labelled_df, inputs.lexicon, Published(spark, f"{output_dir}/lexicon")
    )


def stream(inputs: Inputs, options: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    stream_dir = f"{options.output}/streams/{options.name}"
    job_kwargs = {} if options.threshold is None else {"threshold": options.threshold}
    job = STREAMS[options.name](
        _with_stored_history(inputs, options), stream_dir, **job_kwargs
    )
    job.start(options.every, options.files_per_batch).awaitTermination()
    if options.finish:
        job.finish()


def query(inputs: Inputs, options: argparse.Namespace) -> None:
    """Run a predefined query on the input tables and publish the result."""
    result_df = get_all_queries()[options.name](inputs.spark, inputs.folder)
    Published(inputs.spark, f"{options.output}/queries/{options.name}").write(result_df)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.job is stream
        and options.threshold is not None
        and options.name not in _ALERTING_STREAMS
    ):
        parser.error(
            f"--threshold applies only to the streams {' and '.join(_ALERTING_STREAMS)}"
        )
    options.job(
        Inputs(get_spark_session(options.cores), options.data, feeds=options.feeds),
        options,
    )


def _with_stored_history(inputs: Inputs, options: argparse.Namespace) -> Inputs:
    """Return inputs that read bars from the output directory's history table, if it exists."""
    history = ReportStore(inputs.spark, options.output).history
    return inputs.with_history(history) if history.exists() else inputs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickerloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    job_parsers = {}
    ingestion_jobs = (report, responses, parse, load, readjust, compact)
    for job in (*ingestion_jobs, dashboard, indicators, forecast, learn, stream, query):
        subparser = job_parsers[job] = subparsers.add_parser(
            job.__name__, help=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--feeds", help="folder of the three feeds, if not that of --data"
        )
        subparser.add_argument(
            "--output", required=True, help="folder that keeps all results"
        )
        subparser.add_argument(
            "--cores", type=int, default=0, help="run locally on so many cores"
        )
    for job in (report, dashboard):
        job_parsers[job].add_argument(
            "--at",
            type=datetime.fromisoformat,
            default=datetime.now(UTC),
            help="the run time to show (default: now in UTC)",
        )
        job_parsers[job].add_argument(
            "--currency", default="$", help="the sign before prices"
        )
    for job in (report, responses, forecast):
        job_parsers[job].add_argument("--model", choices=MODELS, default="additive")
    job_parsers[report].add_argument(
        "--zone", default="UTC", help="the label after the run time"
    )
    job_parsers[report].add_argument(
        "--tone-model", help="folder of a saved model to score news by"
    )
    for job in (responses, stream):
        job_parsers[job].add_argument(
            "--threshold", type=float, help="what it takes to raise an alert"
        )
    for job in (load, stream):
        job_parsers[job].add_argument(
            "--files-per-batch", type=int, help="work off a backlog in steps"
        )
    job_parsers[query].add_argument(
        "name", choices=get_all_queries(), metavar="name", help="%(choices)s"
    )

    interval_help = "keep running at this interval, such as '1 hour'"
    mode_group = job_parsers[load].add_mutually_exclusive_group()
    mode_group.add_argument(
        "--merge", action="store_true", help="let downloads correct stored bars"
    )
    mode_group.add_argument("--every", help=interval_help)
    job_parsers[stream].add_argument("name", choices=STREAMS)
    mode_group = job_parsers[stream].add_mutually_exclusive_group()
    mode_group.add_argument(
        "--finish", action="store_true", help="the feed has ended: close open hours"
    )
    mode_group.add_argument("--every", help=interval_help)
    return parser
