"""Headline tone models trained on reader ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.text import NEGATORS
from tickerloom.operators.sentiment import (
    Scorer,
    get_latest_titles,
    score_fetches_with,
    tokenize_with_negation,
    with_sentiment,
)
from tickerloom.operators.series import Series, apply_per_series
from tickerloom.operators.skew import join_word_table
from tickerloom.workspace import checkpointed

TONES = {"negative": -1, "neutral": 0, "positive": 1}

# Fixed-point weights sum exactly, so identical titles always get identical predictions.
_WEIGHT_TYPE = "decimal(8,6)"
TONE_MODEL_SCHEMA = "word string, sign int, " + ", ".join(
    f"{name} {_WEIGHT_TYPE}" for name in TONES
)

_IS_LABELLED = "title IS NOT NULL AND tone IN (-1, 0, 1)"


def with_holdout(headlines: DataFrame, modulus: int = 5) -> DataFrame:
    """Add a ``held_out`` flag based on each title's minimum ID, so duplicates share a split."""

    def assign_split(df: DataFrame, series: Series) -> DataFrame:
        grouped = series.with_totals(df, first_id=F.min("headline_id"))
        return grouped.withColumn("held_out", F.col("first_id") % modulus == 0).drop(
            "first_id"
        )

    return apply_per_series(headlines, ["headline_id"], assign_split, key="title")


def train_tone_model(headlines: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Train a naive Bayes model and return log weights per tone for plain and negated words.

    The empty token occurs once in every title, so its row holds the class prior weights.
    """
    count_aggs = (
        F.count_if(F.col("tone") == tone).alias(name) for name, tone in TONES.items()
    )
    features = tokenize_with_negation(
        headlines.filter(_IS_LABELLED).select("tone", "title")
    )
    counts = checkpointed(features.groupBy("word", "sign").agg(*count_aggs))
    smoothed = {name: F.col(name) + smoothing for name in TONES}
    totals = (
        counts.filter("word != ''")
        .agg(*(F.sum(count) for count in smoothed.values()))
        .first()
    )
    weights = {
        name: F.log(count / F.when(F.col("word") == "", 1.0).otherwise(total)).cast(
            _WEIGHT_TYPE
        )
        for (name, count), total in zip(smoothed.items(), totals)
    }
    return counts.withColumns(weights)


def predict_tone(df: DataFrame, model: DataFrame) -> DataFrame:
    """Replace ``title`` with ``predicted_tone`` and ``polarity``, the tone's expected value.

    The remaining columns must uniquely identify a row. Ties favor neutral, then positive.
    """
    key_cols = [name for name in df.columns if name != "title"]
    log_scores = (
        join_word_table(tokenize_with_negation(df), model, also_on=["sign"])
        .groupBy(*key_cols)
        .agg(*(F.expr(f"coalesce(double(sum({name})), 0) AS {name}") for name in TONES))
    )
    relative_probs = {name: F.exp(F.col(name) - F.greatest(*TONES)) for name in TONES}
    return log_scores.withColumns(relative_probs).selectExpr(
        *key_cols,
        "CASE WHEN neutral = 1 THEN 0 WHEN positive = 1 THEN 1 ELSE -1 END AS predicted_tone",
        "(positive - negative) / (positive + neutral + negative) AS polarity",
    )


def ticker_tone(news: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute each ticker's score and sentiment with a tone model instead of the lexicon."""
    return with_sentiment(score_fetches_with(get_latest_titles(news), scorer))


def learn_polarities(headlines: DataFrame, min_headlines: int = 5) -> DataFrame:
    """Average the headline tone over each word's occurrences, flipping the sign after a negator."""
    tokens = tokenize_with_negation(
        headlines.filter(_IS_LABELLED).select("headline_id", "tone", "title")
    )
    per_headline = (
        tokens.filter(~F.col("word").isin("", *NEGATORS))
        .groupBy("word", "headline_id")
        .agg(F.count("*").alias("occurrences"), F.expr("sum(sign * tone) AS votes"))
    )
    polarities = per_headline.groupBy("word").agg(
        F.expr("count(*) AS headlines"),
        F.expr("sum(occurrences) AS occurrences"),
        F.expr("sum(votes) / sum(occurrences) AS learned_polarity"),
    )
    return polarities.filter(F.col("headlines") >= min_headlines)
