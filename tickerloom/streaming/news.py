"""Streaming jobs over news fetches. Their deduplication state has no TTL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.sentiment import (
    articles,
    get_top_titles,
    build_negative_alerts,
    score_fetches,
    score_titles,
    with_sentiment,
)
from tickerloom.sources.inputs import Inputs
from tickerloom.sources.tables import Table
from tickerloom.streaming.job import StreamJob
from tickerloom.workspace import checkpointed


class SentimentAlertLog(StreamJob):
    """Maintain a persistent log of news fetches with strongly negative sentiment."""

    source = "news_feed"

    def __init__(self, inputs: Inputs, folder: str, threshold: float = 0.15):
        super().__init__(inputs, folder)
        self.threshold = threshold
        schema = "fetch_id bigint, ticker string, fetched_at timestamp_ntz, score double, message string"
        self.log = Table(
            self.spark, f"{folder}/log", schema, ("fetch_id",), "fetched_at"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        fetches_df = get_top_titles(batch_df).dropDuplicates(["fetch_id"])
        scores_df = score_fetches(fetches_df, self.inputs.lexicon)
        self.log.append_new(
            build_negative_alerts(with_sentiment(scores_df, self.threshold))
        )

    def result(self) -> DataFrame:
        return self.log.read()


class NewHeadlines(StreamJob):
    """Record the first occurrence of each story per ticker, with the polarity of its title.

    Stories are deduplicated by a streaming aggregation keyed by ticker and link, so a micro-batch
    touches only the state and daily partitions of the stories it contains.
    """

    source = "news_feed"
    output_mode = "update"

    def __init__(self, inputs: Inputs, folder: str):
        super().__init__(inputs, folder)
        schema = (
            "ticker string, link string, fetch_id bigint, pos int, fetched_at timestamp_ntz, "
            "title string, polarity double"
        )
        key = ("ticker", "link")
        self.stories = Table(self.spark, f"{folder}/stories", schema, key, "fetched_at")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # current_timestamp() is constant within a micro-batch and keeps its value on replay.
        stories_df = articles(stream_df).filter("title != '' AND link != ''")
        return (
            stories_df.withColumn("batch_time", F.current_timestamp())
            .groupBy("ticker", "link")
            .agg(
                F.min(F.struct("fetch_id", "pos", "fetched_at", "title")).alias(
                    "first"
                ),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_stories_df = checkpointed(
            batch_df.filter("is_new").select("ticker", "link", "first.*")
        )
        scores_df = score_titles(
            new_stories_df.withColumn("shown", F.col("title")), self.inputs.lexicon
        )
        self.stories.append_new(scores_df.withColumnRenamed("shown", "title"))

    def result(self) -> DataFrame:
        return self.stories.read()
