"""Reports joining scores to posts: per community, per tag, per search term."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scores import emotion_of
from tidemark.functions.text import strip_space
from tidemark.functions.time import floor_time
from tidemark.operators.timeseries import HOUR
from tidemark.schemas import HEADLINE


def scored_posts(post_scores: DataFrame, posts: DataFrame) -> DataFrame:
    """Scores (one row per id) joined to normalised posts (one row per id).

    Scores without a post are left out. The post's tag column ``flair`` is
    renamed ``post_tag`` so it cannot be confused with the classifier score
    ``flair``. Both inputs come out of aggregations keyed by id, so they are
    already hash-partitioned by id and the join adds no shuffle of its own.
    """
    tagged = posts.select(
        "id", "subreddit", F.col("flair").alias("post_tag"), "author", "score", "num_comments"
    )
    return post_scores.join(tagged, "id", "inner").withColumn("community", F.lower("subreddit"))


def community_hourly_sentiment(joined: DataFrame, metrics=HEADLINE) -> DataFrame:
    """Per community and hour: n_posts, and mean and non-null count of each headline score."""
    aggs = [F.count(F.lit(1)).alias("n_posts")]
    for m in metrics:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.count(m).alias(f"{m}_count")]
    return joined.groupBy("community", floor_time("timestamp", HOUR).alias("bucket")).agg(*aggs)


def community_daily_emotions(joined: DataFrame) -> DataFrame:
    """Posts per community, calendar date and emotion class."""
    return joined.groupBy(
        "community", F.to_date("timestamp").alias("date"), emotion_of("flair").alias("emotion")
    ).agg(F.count(F.lit(1)).alias("n"))


def normalized_tag(tag_col: str = "post_tag"):
    """Post tag with edge white space removed and lower-cased; blank becomes null."""
    return F.nullif(F.lower(strip_space(tag_col)), F.lit(""))


def flair_tag_sentiment(joined: DataFrame) -> DataFrame:
    """Mean sentiment per post tag; spellings differing in case or edge spaces merge."""
    return joined.groupBy(normalized_tag().alias("tag")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg("flair").alias("flair_mean"),
        F.avg("vader_compound").alias("vader_compound_mean"),
    )


def engagement_by_emotion(joined: DataFrame) -> DataFrame:
    """Mean votes and comments of posts in each emotion class."""
    return joined.groupBy(emotion_of("flair").alias("emotion")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg("score").alias("score_mean"),
        F.avg("num_comments").alias("num_comments_mean"),
    )


def daily_sentiment(joined: DataFrame) -> DataFrame:
    """Per calendar date: posts, and mean classifier and compound valence scores."""
    return joined.groupBy(F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg("flair").alias("flair_mean"),
        F.avg("vader_compound").alias("vader_compound_mean"),
    )


def author_sentiment(joined: DataFrame) -> DataFrame:
    """Per author: posts and mean classifier and compound valence scores.

    Authors are as normalised ('None' for a missing author, '[deleted]' kept),
    so gone accounts form their own rows. A prolific author is one large group;
    the aggregation is reduced map-side before the shuffle.
    """
    return joined.groupBy("author").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg("flair").alias("flair_mean"),
        F.avg("vader_compound").alias("vader_compound_mean"),
    )


def community_model_agreement(joined: DataFrame) -> DataFrame:
    """Per community: how often the classifier and the valence model agree on sign.

    Only posts with both scores present and a non-zero compound valence count;
    ``agree_share`` is the share of them where both scores are positive or both
    negative.
    """
    both = joined.where(
        F.col("flair").isNotNull() & F.col("vader_compound").isNotNull() & (F.col("vader_compound") != 0)
    )
    agree = ((F.col("flair") > 0) == (F.col("vader_compound") > 0)).cast("double")
    return both.groupBy("community").agg(
        F.count(F.lit(1)).alias("n_posts"), F.avg(agree).alias("agree_share")
    )
