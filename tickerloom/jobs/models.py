"""Jobs that train models and publish the results."""

from pyspark.sql import DataFrame

from tickerloom.forecasting.forecasts import forecast_targets
from tickerloom.forecasting.models import ADDITIVE, Model
from tickerloom.learning.tone import (
    TONE_MODEL_SCHEMA,
    learn_polarities,
    predict_tone,
    train_tone_model,
    with_holdout,
)
from tickerloom.operators.sentiment import Scorer
from tickerloom.sources.tables import Published
from tickerloom.workspace import checkpointed


def publish_forecasts(
    history: DataFrame, output: Published, model: Model = ADDITIVE, horizon: int = 30
) -> DataFrame:
    """Publish each eligible ticker's forecast, and return the successful ones.

    A ticker whose fit failed stays in the table, with the reason in ``failure``.
    """
    targets = forecast_targets(history, model, horizon).select(
        "ticker", "bars", "forecast_ts", "forecast_price", "fit_rmse", "failure"
    )
    return output.write(targets).filter("failure IS NULL").drop("failure")


def publish_tone_model(rated_headlines: DataFrame, model_store: Published) -> DataFrame:
    """Train and save the tone model, and return predictions for headlines with non-empty titles.

    About 20% of titles are flagged ``held_out`` and excluded from training for use in evaluation.
    """
    headlines = checkpointed(with_holdout(rated_headlines.filter("title != ''")))
    model = model_store.write(train_tone_model(headlines.filter("NOT held_out")))
    return predict_tone(headlines, model)


def load_tone_scorer(model_store: Published) -> Scorer:
    """Load a saved tone model as a scorer. No retraining or labeled data is required."""
    if not model_store.current():
        raise FileNotFoundError(f"No tone model has been saved in {model_store.path}")
    model = model_store.read(TONE_MODEL_SCHEMA)
    return lambda titles: predict_tone(titles, model)


def publish_learned_lexicon(
    rated_headlines: DataFrame,
    lexicon: DataFrame,
    output: Published,
    min_headlines: int = 5,
) -> DataFrame:
    """Publish learned polarities as a lexicon and return them left-joined to ``lexicon``."""
    learned = checkpointed(learn_polarities(rated_headlines, min_headlines))
    output.write(learned.selectExpr("word", "learned_polarity AS polarity"))
    return learned.join(
        lexicon.selectExpr("word", "polarity AS lexicon_polarity"), "word", "left"
    )
