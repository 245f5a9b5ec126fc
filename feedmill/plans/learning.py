"""Model training on the stored tables. Predictive models use the last day as a holdout set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmill.functions.times import at_hour
from feedmill.models.forecast import forecast_hourly_requests
from feedmill.models.hashtags import HashtagSuggester, first_hashtag
from feedmill.models.similar_words import train_word_vectors, suggest_terms
from feedmill.models.topics import fit_topics
from feedmill.sources.tables import read_table


def suggest_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first hashtag and the one predicted from the text for each original post of the last day."""
    posts = read_table(spark, data_dir, "posts")
    is_train = F.col("received_at") < _last_midnight(posts)
    originals = posts.filter(F.col("retweeted_status").isNull())
    predictions = HashtagSuggester.train(originals.filter(is_train)).suggest(
        originals.filter(~is_train)
    )
    return predictions.select(
        "arrival_no", first_hashtag(F.col("entities")).alias("label"), "suggested"
    )


def forecast_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast order counts per symbol and hour of the last day."""
    requests = read_table(spark, data_dir, "order_requests")
    holdout_start = _last_midnight(requests)
    is_train = F.col("received_at") < holdout_start
    actual_counts = (
        requests.filter(~is_train)
        .groupBy("symbol", F.hour("received_at").alias("hour"))
        .agg(F.count("*").alias("actual"))
    )
    return (
        forecast_hourly_requests(requests.filter(is_train))
        .join(actual_counts, ["symbol", "hour"], "left")
        .fillna(0, ["actual"])
        .select(
            "symbol",
            at_hour(holdout_start, F.col("hour")).alias("hour_start"),
            "actual",
            "forecast",
        )
    )


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the posts and return the top 15 words per topic."""
    return fit_topics(read_table(spark, data_dir, "posts"))


def suggest_track_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to 15 new keywords per subscriber list, by word-vector similarity to its tracked terms."""
    vectors = train_word_vectors(read_table(spark, data_dir, "posts"))
    return suggest_terms(vectors, read_table(spark, data_dir, "track_terms"))


def _last_midnight(df: DataFrame) -> Column:
    """Return the start of the latest ``received_at`` day, as a literal to allow predicate pushdown."""
    last_day = df.agg(F.max("received_at").cast("date").cast("string")).first()[0]
    return F.lit(last_day).cast("timestamp_ntz")
