"""Queries that explain stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import compose_text
from tidemark.operators import insights as ops
from tidemark.operators import scores as score_ops
from tidemark.operators.classifier import majority_labels
from tidemark.operators.posts import publish_date
from tidemark.plans.community import scored_posts
from tidemark.plans.posts import LATEST_SNAPSHOT_SQL, NORMALIZE_POSTS_SQL, POST_TEXT_SQL, latest_posts
from tidemark.plans.score_store import FIRST_RUN_PER_POST_SQL, SCORES_WITHOUT_NAN_SQL
from tidemark.sources.tables import read_table


def sentiment_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sentiment_spikes(scored_posts(spark, data_dir))


def model_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = score_ops.compact_runs(read_table(spark, data_dir, "score_runs"))
    labels = majority_labels(read_table(spark, data_dir, "post_labels"))
    return ops.model_label_accuracy(score_ops.with_nan_as_null(runs), labels)


def word_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = score_ops.dedup_by_post(read_table(spark, data_dir, "score_runs")).select("id", "flair")
    return ops.word_sentiment(latest_posts(spark, data_dir).select("id", "title", "selftext").join(scores, "id"))


def explain_missing_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why collected posts are missing from the cleaned report, by publish date."""
    text = compose_text("title", "selftext")
    posts = latest_posts(spark, data_dir).select(
        "id", publish_date().alias("publish_date"), F.coalesce(F.length(text) > 0, F.lit(False)).alias("has_text")
    )
    return ops.missing_posts(posts, read_table(spark, data_dir, "score_runs"))


# ---------------------------------------------------------------- SQL statements
# What the queries above return, over the tables registered as views under
# their names; tests compare them with DuckDB.

SENTIMENT_SPIKES_SQL = f"""
WITH s AS (
  SELECT lower(p.subreddit) AS community, f.timestamp, f.flair
  FROM ({FIRST_RUN_PER_POST_SQL}) f JOIN ({LATEST_SNAPSHOT_SQL}) p USING (id) WHERE f.flair IS NOT NULL),
h AS (
  SELECT community, date_trunc('hour', timestamp) AS bucket, avg(flair) AS flair_mean, count(*) AS n_posts
  FROM s GROUP BY 1, 2),
t AS (
  SELECT h.community, h.bucket, h.flair_mean, h.n_posts, avg(s.flair) AS trailing_mean, count(*) AS trailing_n
  FROM h JOIN s ON s.community = h.community AND s.timestamp < h.bucket AND s.timestamp >= h.bucket - INTERVAL 24 HOUR
  GROUP BY 1, 2, 3, 4)
SELECT *, flair_mean - trailing_mean AS change FROM t WHERE abs(flair_mean - trailing_mean) > 0.75 + 1e-9
"""

MODEL_LABEL_ACCURACY_SQL = """
WITH labels AS (
  SELECT id, CASE WHEN 2 * sum(label) > count(*) THEN 1 ELSE 0 END AS label
  FROM post_labels GROUP BY id HAVING 2 * sum(label) <> count(*)),
runs AS (SELECT * FROM score_runs QUALIFY row_number() OVER (PARTITION BY id, run_seq ORDER BY timestamp) = 1),
judged AS (
  SELECT run_seq, m.model, label, CASE WHEN isnan(m.score) THEN NULL ELSE m.score END AS score
  FROM (SELECT run_seq, label, unnest([{'model': 'flair', 'score': flair}, {'model': 'tb_polarity', 'score': tb_polarity},
        {'model': 'vader_compound', 'score': vader_compound}]) AS m FROM runs JOIN labels USING (id))),
counted AS (
  SELECT run_seq, model, count(*) FILTER (score > 0 AND label = 1) AS true_pos,
         count(*) FILTER (score > 0 AND label = 0) AS false_pos, count(*) FILTER (score < 0 AND label = 0) AS true_neg,
         count(*) FILTER (score < 0 AND label = 1) AS false_neg, count(*) FILTER (score = 0) AS undecided
  FROM judged GROUP BY 1, 2)
SELECT *, (true_pos + true_neg) / nullif(true_pos + false_pos + true_neg + false_neg, 0)::DOUBLE AS accuracy FROM counted
"""

WORD_SENTIMENT_SQL = f"""
WITH posts AS (
  SELECT f.flair, lower(concat_ws(' ', p.title, p.selftext)) AS text
  FROM ({FIRST_RUN_PER_POST_SQL}) f JOIN ({LATEST_SNAPSHOT_SQL}) p USING (id) WHERE f.flair IS NOT NULL),
words AS (
  SELECT flair, unnest(list_distinct(regexp_extract_all(text, '[\\p{{L}}\\p{{N}}'']+'))) AS word FROM posts)
SELECT word, count(*) AS n_posts, avg(flair) AS flair_mean, avg(flair) - (SELECT avg(flair) FROM posts) AS lift
FROM words GROUP BY word
"""

EXPLAIN_MISSING_POSTS_SQL = f"""
WITH kept AS (
  SELECT id, flair + tb_polarity + tb_subjectivity + vader_pos + vader_neg + vader_neu + vader_compound IS NOT NULL AS whole
  FROM ({SCORES_WITHOUT_NAN_SQL}) QUALIFY row_number() OVER (PARTITION BY timestamp ORDER BY run_seq, id) = 1),
states AS (
  SELECT CAST(publish_date AS DATE) AS date, CASE
    WHEN id IN (SELECT id FROM kept WHERE whole) THEN 'complete'
    WHEN id IN (SELECT id FROM kept) THEN 'partial'
    WHEN id IN (SELECT id FROM score_runs) THEN 'hidden'
    WHEN id IN (SELECT id FROM ({POST_TEXT_SQL})) THEN 'waiting' ELSE 'no_text' END AS state
  FROM ({NORMALIZE_POSTS_SQL}))
SELECT date, count(*) AS n_posts, count(*) FILTER (state = 'complete') AS n_complete,
       count(*) FILTER (state = 'partial') AS n_partial, count(*) FILTER (state = 'hidden') AS n_hidden,
       count(*) FILTER (state = 'no_text') AS n_no_text, count(*) FILTER (state = 'waiting') AS n_waiting
FROM states GROUP BY date
"""
