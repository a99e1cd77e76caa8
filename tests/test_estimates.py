"""Validate trained models and sketches against brute-force results or held-out labels."""

import numpy as np
import pytest
from pytest import approx

from tests.comparing import QUERIES, assert_same_rows, run_sql, run_reference_sql
from tickerloom.jobs.models import publish_learned_lexicon, publish_tone_model
from tickerloom.learning.direction import FEATURES, fit_direction_model
from tickerloom.learning.tone import TONE_MODEL_SCHEMA, predict_tone
from tickerloom.operators.sentiment import score_titles
from tickerloom.schemas import RATED_HEADLINES_SCHEMA, SENTIMENT_LEXICON_SCHEMA
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.tables import Published

SENTIMENT_QUERIES = ("ticker_model_sentiment", "ticker_sentiment")


def sorted_rows(table):
    return sorted(zip(*(column.to_pylist() for column in table.columns)))


def optimum_distance_bound(examples, model_rows):
    """Return a gradient-based upper bound on the distance to the optimal coefficients.

    The bound holds because the L2 penalty makes the loss strongly convex.
    """
    labels, features = examples[:, 0], examples[:, 1:]
    weights = np.array([row.coefficient for row in model_rows])
    errors = 1 / (1 + np.exp(-features @ weights)) - labels
    return np.linalg.norm(features.T @ errors / len(labels) + 0.001 * weights) / 0.001


@pytest.mark.parametrize(
    ("name", "all_values"),
    [
        ("volume_quantiles_approx", "sorted_volumes"),
        ("move_quantiles_approx", "sorted_moves"),
    ],
)
def test_approximate_quantiles_are_within_rank_error(spark, data_dir, name, all_values):
    estimates = sorted_rows(QUERIES[name](spark, data_dir).toArrow())
    groups = sorted_rows(run_reference_sql(all_values, data_dir))
    for estimate, (*key, values) in zip(estimates, groups, strict=True):
        assert estimate[:-3] == (*key, len(values), values[-1])
        ranks = np.arange(1, len(values) + 1)
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[-3:]):
            within_tolerance = (
                np.abs(ranks - quantile * len(values)) <= 0.001 * len(values) + 1
            )
            assert value in np.array(values)[within_tolerance]


def test_news_reach_is_close_to_exact_counts(spark, data_dir):
    estimates = sorted_rows(QUERIES["news_reach_approx"](spark, data_dir).toArrow())
    exact_counts = sorted_rows(run_reference_sql("exact_news_reach", data_dir))
    for estimate, exact in zip(estimates, exact_counts, strict=True):
        assert estimate[:4] == exact[:4]
        assert estimate[4:] == approx(exact[4:], rel=0.03)


def test_direction_model_converges_to_optimum(spark, data_dir):
    examples = (
        run_reference_sql("direction_cases", data_dir).to_pandas().to_numpy(float)
    )
    model_rows = QUERIES["next_close_direction_model"](spark, data_dir).collect()
    assert [(row.feature, row.cases) for row in model_rows] == [
        (name, len(examples)) for name in FEATURES
    ]
    assert optimum_distance_bound(examples, model_rows) < 0.001


def test_direction_model_converges_on_linearly_separable_data(spark):
    examples = [
        (float(sign > 0), 1.0, sign / 2, sign * 1.5, sign) for sign in (-1.0, 1.0, 1.0)
    ]
    model_rows = fit_direction_model(
        spark.createDataFrame(examples, ["label", *FEATURES])
    ).collect()
    assert optimum_distance_bound(np.array(examples), model_rows) < 0.001


def test_tone_model_is_accurate_on_held_out_titles(spark, sample_dir):
    predictions = (
        QUERIES["headline_tone_model"](spark, sample_dir).toArrow().to_pandas()
    )
    rated_headlines = run_sql(
        "FROM rated_headlines WHERE title <> ''", sample_dir
    ).to_pandas()
    joined = predictions.merge(
        rated_headlines[["headline_id", "title"]], validate="1:1"
    )
    assert len(joined) == len(rated_headlines)
    assert joined.held_out.equals(
        joined.groupby("title").headline_id.transform("min") % 5 == 0
    )
    assert joined.groupby("title").polarity.nunique().max() == 1
    assert joined.polarity.between(-1, 1).all()
    test_set = joined[joined.held_out & joined.tone.notna()]
    assert (test_set.predicted_tone == test_set.tone).mean() >= 0.75


def test_saved_tone_model_scores_new_titles_and_ignores_held_out_labels(
    spark, tmp_path
):
    # Synthetic headlines. The last is held out; training on it would flip the prediction for "up".
    rated_headlines = [
        (1, "Up", 1),
        (2, "down", -1),
        (3, "not up", -1),
        (4, "flat", 0),
        (5, "up " * 9, -1),
    ]
    model_table = Published(spark, str(tmp_path))
    publish_tone_model(
        spark.createDataFrame(rated_headlines, RATED_HEADLINES_SCHEMA), model_table
    )
    titles = [(title, title) for title in ("UP, up and away", "never up", "flat flat")]
    scored_df = predict_tone(
        spark.createDataFrame(titles, ["id", "title"]),
        model_table.read(TONE_MODEL_SCHEMA),
    )
    tones = {row.id: row.predicted_tone for row in scored_df.collect()}
    assert tones == {"UP, up and away": 1, "never up": -1, "flat flat": 0}


def test_model_sentiment_covers_same_titles_as_lexicon(spark, data_dir):
    coverage_exprs = ("ticker", "fetch_id", "headlines", "isnull(score)")
    assert_same_rows(
        *(
            QUERIES[name](spark, data_dir).selectExpr(*coverage_exprs)
            for name in SENTIMENT_QUERIES
        )
    )


def test_model_sentiment_correlates_with_independent_lexicon_scores(spark, sample_dir):
    scores = [
        QUERIES[name](spark, sample_dir).dropna().toArrow()
        for name in SENTIMENT_QUERIES
    ]
    assert (
        np.corrcoef([table.sort_by("ticker")["score"] for table in scores])[0, 1] > 0.7
    )


def test_learned_lexicon_can_replace_input_lexicon(spark, sample_dir, tmp_path):
    inputs = Inputs(spark, sample_dir)
    lexicon_table = Published(spark, str(tmp_path))
    train_df, test_df = inputs.rated_headlines.dropna().randomSplit([0.8, 0.2], seed=1)
    publish_learned_lexicon(train_df, inputs.lexicon, lexicon_table)
    assert (
        score_titles(test_df, lexicon_table.read(SENTIMENT_LEXICON_SCHEMA)).corr(
            "tone", "polarity"
        )
        > 0.6
    )
