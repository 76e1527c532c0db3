"""Jobs that keep the stored tables whole: the weekly run, the backlog, and removals."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import posts as post_ops
from tidemark.plans import posts as post_plans
from tidemark.plans.feed import folded_batches, without_posts
from tidemark.plans.posts import LATEST_SNAPSHOT_SQL, WEEK
from tidemark.plans.score_store import clean_and_bucketize_runs, refuse_same_paths
from tidemark.plans.scoring import score_posts_job, sentiment_report_job, train_classifier
from tidemark.schemas import METRICS, POSTS, SCORE_RUNS
from tidemark.sources import fs, store, versioned
from tidemark.sources.tables import fresh_dir, read_table

AS_OF = dt.datetime(2025, 4, 30)


def weekly_job(
    spark: SparkSession,
    submissions: DataFrame,
    as_of: dt.datetime,
    posts_path: str,
    store_path: str,
    cleaned_path: str,
    buckets_path: str,
    model: PipelineModel | None,
    lexicon: DataFrame | None,
    modifiers: DataFrame | None,
) -> DataFrame:
    """Collect the seven days up to ``as_of``, score the stored posts, clean and bucketize.

    Writes the posts table, a score store with this run, the cleaned scores and
    the hourly buckets, each at its own path, and returns the buckets as written.
    """
    refuse_same_paths(spark, posts_path, store_path, cleaned_path, buckets_path)
    posts = post_ops.normalize_posts(post_ops.latest_snapshot(submissions))
    post_ops.filter_window(posts, as_of - WEEK, as_of).write.mode("overwrite").parquet(posts_path)
    texts = post_ops.post_text(spark.read.schema(POSTS).parquet(posts_path))
    scores = score_posts_job(texts, model, lexicon, modifiers)
    store.import_store(spark, store_path, scores.withColumn("run_seq", F.lit(1).cast("long")))
    return clean_and_bucketize_runs(spark, store.read_store(spark, store_path), cleaned_path, buckets_path)


def weekly_sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "weekly_sentiment_report")
    return weekly_job(
        spark,
        read_table(spark, data_dir, "submissions"),
        AS_OF,
        f"{root}/posts",
        f"{root}/store",
        f"{root}/cleaned",
        f"{root}/buckets",
        train_classifier(spark, data_dir),
        read_table(spark, data_dir, "lexicon"),
        read_table(spark, data_dir, "modifiers"),
    )


def backlog(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """The texts whose id has no stored row with every metric present."""
    whole = runs
    for metric in METRICS:
        whole = whole.where(F.col(metric).isNotNull() & ~F.isnan(metric))
    return texts.join(whole.select("id").distinct(), "id", "left_anti")


def score_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the posts that lack a full set of scores, as the store's next run; returns its rows."""
    root = fresh_dir(spark, "score_backlog")
    store.import_store(spark, root, read_table(spark, data_dir, "score_runs"))
    texts = backlog(post_plans.post_text(spark, data_dir), store.read_store(spark, root))
    if texts.isEmpty():
        return spark.createDataFrame([], SCORE_RUNS)
    model = train_classifier(spark, data_dir)
    lexicon, modifiers = (read_table(spark, data_dir, name) for name in ("lexicon", "modifiers"))
    run = sentiment_report_job(spark, texts, root, model, lexicon, modifiers)
    return store.read_run(spark, root, run)


@dataclass
class Purge:
    """How many rows a removal took out of each table, and where older copies remain.

    ``leftovers`` are the superseded folders and folded batches of both
    tables. Nothing reads them any more, but they can hold removed posts until
    whoever owns the tables deletes them.
    """

    posts: int
    scores: int
    leftovers: list[str]


def purge_job(spark: SparkSession, submissions: DataFrame, posts_root: str, store_root: str) -> Purge:
    """Remove posts whose author is gone from the stored posts and from the score store.

    The latest snapshot decides. Each table is replaced at once, so a stop midway
    leaves both whole, and running the job again finishes it. The job deletes no
    folder of an earlier run: it names them in ``leftovers``.
    """
    gone = post_ops.latest_snapshot(submissions).where(F.col("author").isNull() | (F.col("author") == "[deleted]"))
    gone = gone.select("id")
    posts = without_posts(spark, posts_root, gone)
    scores = store.read_store(spark, store_root).join(gone, "id", "left_semi").count()
    store.rewrite_store(spark, store_root, lambda rows: rows.join(gone, "id", "left_anti"))
    leftovers = versioned.superseded(spark, posts_root) + store.replaced(spark, store_root)
    return Purge(posts, scores, leftovers + folded_batches(spark, posts_root))


def purge_deleted_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score store after the removal; the tables as they were before it are deleted."""
    root = fresh_dir(spark, "purge_deleted_authors")
    versioned.commit(spark, f"{root}/posts", post_plans.normalize_posts(spark, data_dir))
    store.import_store(spark, f"{root}/store", read_table(spark, data_dir, "score_runs"))
    purge = purge_job(spark, read_table(spark, data_dir, "submissions"), f"{root}/posts", f"{root}/store")
    for path in purge.leftovers:
        fs.remove(spark, path)
    return store.read_store(spark, f"{root}/store")


# What purge_deleted_authors returns, over the tables registered as views.
PURGE_DELETED_AUTHORS_SQL = f"""
SELECT * FROM score_runs WHERE id NOT IN (
  SELECT id FROM ({LATEST_SNAPSHOT_SQL}) WHERE author IS NULL OR author = '[deleted]')
"""
