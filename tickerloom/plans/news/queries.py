"""News feed sentiment scoring and models trained on labelled headlines."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.models import (
    publish_learned_lexicon,
    publish_tone_model,
    load_tone_scorer,
)
from tickerloom.learning.tone import ticker_tone, train_tone_model
from tickerloom.operators import sentiment
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.tables import Published
from tickerloom.workspace import new_scratch_path


def headline_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each fetched headline from -1 to 1 using the opinion lexicon."""
    inputs = Inputs(spark, data_dir)
    return sentiment.headline_polarity(inputs.news, inputs.lexicon)


def ticker_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each ticker's current sentiment from the mean polarity of its first five headlines."""
    inputs = Inputs(spark, data_dir)
    return sentiment.ticker_sentiment(inputs.news, inputs.lexicon)


def sentiment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each ticker whose current news is strongly negative."""
    alerts_df = sentiment.build_negative_alerts(ticker_sentiment(spark, data_dir))
    return alerts_df.select("ticker", "score", "message")


def news_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ticker's first three current headlines as Markdown links for the news panel."""
    return sentiment.build_news_links(Inputs(spark, data_dir).news)


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's end-of-day sentiment alongside its previous day's value."""
    inputs = Inputs(spark, data_dir)
    return sentiment.compute_daily_sentiment(inputs.news, inputs.lexicon)


def sentiment_next_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute next-session returns after Positive, Neutral and Negative days, per exchange."""
    inputs = Inputs(spark, data_dir)
    return sentiment.sentiment_next_returns(inputs.news, inputs.lexicon, inputs.history)


def news_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of the stories and tickers fetched each day."""
    return sentiment.estimate_news_reach(Inputs(spark, data_dir).news)


def headline_tone_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tone model on 80% of the labelled headlines, then score all of them."""
    model_store = Published(spark, new_scratch_path(spark, "tone-model"))
    return publish_tone_model(Inputs(spark, data_dir).rated_headlines, model_store)


def ticker_model_sentiment(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score each ticker's current sentiment with a tone model that also covers non-lexicon words.

    The model is trained only if ``model_dir`` does not already contain one.
    """
    inputs = Inputs(spark, data_dir)
    model_store = Published(spark, model_dir or new_scratch_path(spark, "tone-model"))
    if not model_store.current():
        model_store.write(train_tone_model(inputs.rated_headlines))
    return ticker_tone(inputs.news, load_tone_scorer(model_store))


def lexicon_learning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word polarities from labelled headlines, for reviewing and extending the lexicon."""
    inputs = Inputs(spark, data_dir)
    table = Published(spark, new_scratch_path(spark, "lexicon"))
    return publish_learned_lexicon(inputs.rated_headlines, inputs.lexicon, table)
