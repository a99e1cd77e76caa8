"""Lexicon-based news sentiment scoring.

A title's polarity is the mean polarity of its lexicon matches, each negated if it follows a negator,
or 0 if none match. A fetch's score is the mean polarity of the titles among its first articles.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerloom.functions.numbers import NOT_AVAILABLE, percent_change, format_decimal
from tickerloom.functions.signals import sentiment_label
from tickerloom.functions.text import NEGATORS, exchange_code, format_template, words
from tickerloom.functions.times import extract_date
from tickerloom.operators.ranking import get_first_day_start, newest, with_day_end_flag
from tickerloom.operators.series import WholeSeries, apply_over_bars
from tickerloom.operators.skew import join_word_table
from tickerloom.schemas import CLOSE_COLUMNS

FETCH_KEY = ("fetch_id", "ticker", "fetched_at")
FETCH_ORDER = ("fetched_at", "fetch_id")

# Templates for sentiment alerts and news panel entries.
ALERT_MESSAGE_TEMPLATE = "{ticker}: Strong negative ({score})"
NEWS_LINK_TEMPLATE = "• [{title}]({link})"

# Replaces ``title`` with its ``polarity``. The other columns must uniquely identify a row.
Scorer = Callable[[DataFrame], DataFrame]


def tokenize_with_negation(df: DataFrame) -> DataFrame:
    """Explode ``title`` into one row per ``word``, with ``sign`` set to -1 after a negator.

    Each title also yields a trailing row with an empty word, so titles without words are kept.
    """
    key_columns = [name for name in df.columns if name != "title"]
    word_pairs = F.expr("arrays_zip(_words, array_prepend(_words, ''))")
    is_negated = F.isnotnull("word") & F.col("_before").isin(*NEGATORS)
    return (
        df.select(*key_columns, words("title").alias("_words"))
        .select(*key_columns, F.inline_outer(word_pairs).alias("word", "_before"))
        .withColumn("sign", F.when(is_negated, -1).otherwise(1))
        .fillna({"word": ""})
        .drop("_before")
    )


def score_titles(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace ``title`` with ``matched_words`` and ``polarity``. The other columns form the row key.

    If the lexicon is small enough to broadcast, the tokens are not shuffled.
    """
    scored_tokens = join_word_table(
        tokenize_with_negation(df), lexicon.filter("word != ''")
    )
    return scored_tokens.groupBy(*(name for name in df.columns if name != "title")).agg(
        F.expr("int(count(polarity)) AS matched_words"),
        F.expr("coalesce(avg(sign * polarity), 0D) AS polarity"),
    )


def make_lexicon_scorer(lexicon: DataFrame) -> Scorer:
    """Return a scorer that uses the given sentiment lexicon."""
    return lambda titles: score_titles(titles, lexicon)


def articles(fetches: DataFrame) -> DataFrame:
    """Explode each fetch into one row per article, with 1-based ``pos``, ``title`` and ``link``."""
    exploded_df = fetches.select(
        *FETCH_KEY, F.posexplode("articles").alias("index", "article")
    )
    return exploded_df.selectExpr(
        *FETCH_KEY, "index + 1 AS pos", "article.title", "article.link"
    )


def get_top_titles(news: DataFrame, max_articles: int = 5) -> DataFrame:
    """Return the ``titles`` of each fetch's first articles, dropping empty ones after the limit."""
    titles = F.filter(
        F.slice("articles.title", 1, max_articles), lambda title: title != ""
    )
    return news.select(*FETCH_KEY, titles.alias("titles"))


def score_fetches(fetches: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Replace each distinct fetch's ``titles`` with their count (``headlines``) and ``score``."""
    return score_fetches_with(fetches, make_lexicon_scorer(lexicon))


def score_fetches_with(fetches: DataFrame, scorer: Scorer) -> DataFrame:
    """Score fetches like ``score_fetches``, using the given scorer."""
    key_columns = [name for name in fetches.columns if name != "titles"]
    titles = fetches.select(
        *key_columns, F.posexplode_outer("titles").alias("index", "title")
    )
    return (
        scorer(titles)
        .groupBy(*key_columns)
        .agg(
            F.expr("int(count(index)) AS headlines"),
            F.expr("avg(polarity) FILTER (WHERE index IS NOT NULL) AS score"),
        )
    )


def with_sentiment(df: DataFrame, threshold: float = 0.15) -> DataFrame:
    """Add a ``sentiment`` label based on ``score``."""
    return df.withColumn("sentiment", sentiment_label("score", threshold))


def headline_polarity(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Deduplicate fetches and compute the polarity of every article that has a title."""
    fetches = news.select("fetch_id", "ticker", F.col("articles.title").alias("titles"))
    titles = (
        fetches.dropDuplicates(["fetch_id"])
        .select("fetch_id", "ticker", F.posexplode("titles").alias("index", "title"))
        .filter("title != ''")
        .selectExpr("fetch_id", "index + 1 AS pos", "ticker", "title")
    )
    return score_titles(titles, lexicon)


def get_latest_titles(news: DataFrame, max_articles: int = 5) -> DataFrame:
    """Return the top titles from each ticker's latest fetch, even if that fetch failed."""
    return newest(get_top_titles(news, max_articles), ["ticker"], FETCH_ORDER).select(
        "ticker", "fetch_id", "titles"
    )


def ticker_sentiment(
    news: DataFrame, lexicon: DataFrame, max_articles: int = 5, threshold: float = 0.15
) -> DataFrame:
    """Compute each ticker's score and sentiment from its latest titles."""
    return with_sentiment(
        score_fetches(get_latest_titles(news, max_articles), lexicon), threshold
    )


def build_negative_alerts(sentiments: DataFrame) -> DataFrame:
    """Return the rows whose ``sentiment`` is Negative, each with an alert ``message``."""
    negative_df = sentiments.filter("sentiment = 'Negative'")
    return negative_df.withColumn("message", format_alert_message())


def format_alert_message() -> Column:
    """Format the alert message from a row's ``ticker`` and ``score``."""
    return format_template(ALERT_MESSAGE_TEMPLATE, score=format_decimal("score", 2))


def compute_daily_sentiment(news: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute each ticker's sentiment from its last fetch of each day, with the previous label."""
    dated_titles = get_top_titles(news).withColumn(
        "news_date", extract_date("fetched_at")
    )
    latest_fetches = newest(dated_titles, ["ticker", "news_date"], FETCH_ORDER)
    scores = score_fetches(
        latest_fetches.select("ticker", "news_date", "titles"), lexicon
    )
    # A ticker has one row per day here, so the number of days bounds each window partition.
    previous_sentiment = F.lag("sentiment").over(
        Window.partitionBy("ticker").orderBy("news_date")
    )
    return with_sentiment(scores.drop("headlines")).withColumn(
        "previous_sentiment", previous_sentiment
    )


def build_news_links(news: DataFrame, max_articles: int = 3) -> DataFrame:
    """Format the first articles of each ticker's latest fetch as Markdown links, even if untitled."""
    truncated_df = news.withColumn("articles", F.slice("articles", 1, max_articles))
    display_fields = {
        name: F.coalesce(name, F.lit(NOT_AVAILABLE)) for name in ("title", "link")
    }
    return articles(newest(truncated_df, ["ticker"], FETCH_ORDER)).select(
        "ticker",
        "pos",
        "title",
        "link",
        format_template(NEWS_LINK_TEMPLATE, **display_fields).alias("markdown"),
    )


def estimate_news_reach(news: DataFrame, precision: int = 15) -> DataFrame:
    """Count fetches and links, and estimate distinct stories and tickers, per exchange and day.

    The estimates come from HyperLogLog sketches with ``2 ** precision`` registers.
    """
    links = F.filter("articles.link", lambda link: link != "").alias("links")
    exploded_df = (
        news.select(*FETCH_KEY, links)
        .dropDuplicates(["fetch_id"])
        .select(
            "ticker", "fetched_at", F.posexplode_outer("links").alias("index", "link")
        )
    )

    def estimate_distinct_count(value: Column | str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, precision))

    return exploded_df.groupBy(
        exchange_code().alias("exchange_code"),
        extract_date("fetched_at").alias("news_date"),
    ).agg(
        F.expr("count_if(coalesce(index, 0) = 0) AS fetches"),
        F.count("link").alias("sightings"),
        estimate_distinct_count("link").alias("stories"),
        estimate_distinct_count(F.expr("nvl2(link, ticker, NULL)")).alias(
            "covered_tickers"
        ),
    )


def sentiment_next_returns(
    news: DataFrame, lexicon: DataFrame, bars: DataFrame
) -> DataFrame:
    """Summarise next-session returns by exchange and daily sentiment label."""
    daily_scores = compute_daily_sentiment(news, lexicon).filter("score IS NOT NULL")
    observations = daily_scores.join(
        _compute_next_session_returns(bars, news), ["ticker", "news_date"]
    )
    # Treat scores as constant if they differ only because of floating-point summation order.
    has_variance = (
        "max(score) - min(score) > 1e-14 AND max(return_pct) > min(return_pct)"
    )
    pearson = "try_divide(covar_pop(score, return_pct), stddev_pop(score) * stddev_pop(return_pct))"
    return observations.groupBy(
        exchange_code().alias("exchange_code"), "sentiment"
    ).agg(
        F.expr("count(*) AS cases"),
        F.expr("avg(score) AS mean_score"),
        F.expr("avg(return_pct) AS mean_return_pct"),
        F.expr("count_if(return_pct > 0) / count(*) AS up_share"),
        F.expr(f"IF(count(*) >= 3 AND {has_variance}, {pearson}, NULL) AS correlation"),
    )


def _compute_next_session_returns(bars: DataFrame, news: DataFrame) -> DataFrame:
    """Compute the return from each day's last bar to the next bar, from the first news date on."""

    def with_next_close(df: DataFrame, series: WholeSeries) -> DataFrame:
        next_close = F.lead("close_price").over(series.window)
        return with_day_end_flag(df, series).withColumn("next_close", next_close)

    closes = bars.select(*CLOSE_COLUMNS).filter(
        F.col("ts") >= get_first_day_start(news, "fetched_at")
    )
    return (
        apply_over_bars(closes, with_next_close, before=0, after=1)
        .filter("ends_day AND close_price > 0 AND next_close IS NOT NULL")
        .select(
            "ticker",
            extract_date("ts").alias("news_date"),
            percent_change(F.col("close_price"), F.col("next_close")).alias(
                "return_pct"
            ),
        )
    )
