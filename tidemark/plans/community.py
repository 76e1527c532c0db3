"""Sentiment reports that join each post's scores to the post itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import community as ops
from tidemark.operators import posts as post_ops
from tidemark.operators import scores as score_ops
from tidemark.plans.posts import (
    LATEST_SNAPSHOT_SQL,
    NORMALIZE_POSTS_SQL,
    SEARCH_POSTS_SQL,
    SEARCH_TERMS,
    latest_posts,
    strip_sql,
)
from tidemark.plans.score_store import FIRST_RUN_PER_POST_SQL
from tidemark.sources.tables import read_table


def scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's earliest-run scores joined to its normalised latest snapshot."""
    scores = score_ops.dedup_by_post(read_table(spark, data_dir, "score_runs"))
    posts = post_ops.normalize_posts(latest_posts(spark, data_dir), extra=("subreddit",))
    return ops.scored_posts(scores, posts)


def community_hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.community_hourly_sentiment(scored_posts(spark, data_dir))


def community_daily_emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.community_daily_emotions(scored_posts(spark, data_dir))


def flair_tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.flair_tag_sentiment(scored_posts(spark, data_dir))


def engagement_by_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.engagement_by_emotion(scored_posts(spark, data_dir))


def author_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.author_sentiment(scored_posts(spark, data_dir))


def community_model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.community_model_agreement(scored_posts(spark, data_dir))


def search_term_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    matches = post_ops.search_posts(latest_posts(spark, data_dir), SEARCH_TERMS).select("id")
    scores = score_ops.dedup_by_post(read_table(spark, data_dir, "score_runs"))
    return ops.daily_sentiment(scores.join(matches, "id", "inner"))


# ---------------------------------------------------------------- SQL statements
# Plain SQL statements of what the queries above return, over the tables
# registered as views under their names; tests compare them with DuckDB.

_EMOTION = """CASE WHEN flair >= 0.9 THEN 'Very Positive' WHEN flair >= 0.5 THEN 'Positive'
  WHEN flair <= -0.9 THEN 'Very Negative' WHEN flair <= -0.5 THEN 'Negative' ELSE 'Neutral' END"""

SCORED_POSTS_SQL = f"""
SELECT s.*, lower(l.subreddit) AS community, p.flair AS post_tag, p.author, p.score, p.num_comments
FROM ({FIRST_RUN_PER_POST_SQL}) s
JOIN ({NORMALIZE_POSTS_SQL}) p ON s.id = p.id
JOIN ({LATEST_SNAPSHOT_SQL}) l ON s.id = l.id
"""

COMMUNITY_HOURLY_SENTIMENT_SQL = f"""
SELECT community, date_trunc('hour', timestamp) AS bucket, count(*) AS n_posts,
       avg(flair) AS flair_mean, count(flair) AS flair_count,
       avg(tb_polarity) AS tb_polarity_mean, count(tb_polarity) AS tb_polarity_count,
       avg(vader_compound) AS vader_compound_mean, count(vader_compound) AS vader_compound_count
FROM ({SCORED_POSTS_SQL}) GROUP BY 1, 2
"""

COMMUNITY_DAILY_EMOTIONS_SQL = f"""
SELECT community, CAST(timestamp AS DATE) AS date, {_EMOTION} AS emotion, count(*) AS n
FROM ({SCORED_POSTS_SQL}) GROUP BY 1, 2, 3
"""

FLAIR_TAG_SENTIMENT_SQL = f"""
SELECT nullif(lower({strip_sql("post_tag")}), '') AS tag, count(*) AS n_posts,
       avg(flair) AS flair_mean, avg(vader_compound) AS vader_compound_mean
FROM ({SCORED_POSTS_SQL}) GROUP BY 1
"""

ENGAGEMENT_BY_EMOTION_SQL = f"""
SELECT {_EMOTION} AS emotion, count(*) AS n_posts, avg(score) AS score_mean,
       avg(num_comments) AS num_comments_mean
FROM ({SCORED_POSTS_SQL}) GROUP BY 1
"""

SEARCH_TERM_DAILY_TREND_SQL = f"""
SELECT CAST(s.timestamp AS DATE) AS date, count(*) AS n_posts, avg(s.flair) AS flair_mean,
       avg(s.vader_compound) AS vader_compound_mean
FROM ({FIRST_RUN_PER_POST_SQL}) s JOIN ({SEARCH_POSTS_SQL}) m ON s.id = m.id GROUP BY 1
"""

AUTHOR_SENTIMENT_SQL = f"""
SELECT author, count(*) AS n_posts, avg(flair) AS flair_mean, avg(vader_compound) AS vader_compound_mean
FROM ({SCORED_POSTS_SQL}) GROUP BY author
"""

COMMUNITY_MODEL_AGREEMENT_SQL = f"""
SELECT community, count(*) AS n_posts,
       avg(CASE WHEN (flair > 0) = (vader_compound > 0) THEN 1.0 ELSE 0.0 END) AS agree_share
FROM ({SCORED_POSTS_SQL})
WHERE flair IS NOT NULL AND vader_compound IS NOT NULL AND vader_compound <> 0
GROUP BY community
"""
