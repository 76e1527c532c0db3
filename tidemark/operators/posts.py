"""Operators over post snapshots: latest snapshot, normalisation, filters, top-N."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import clean_selftext, compose_text, contains_word
from tidemark.functions.time import from_epoch_seconds
from tidemark.operators.dashboard import _as_timestamp
from tidemark.schemas import POSTS


def latest_snapshot(snapshots: DataFrame, seen_col: str = "retrieved_utc") -> DataFrame:
    """Each post's most recent snapshot (greatest ``seen_col``).

    Snapshots tied on id and time are copies, so any of them will do. Planned as
    a per-id top-1: Spark applies the limit inside each map task before the
    shuffle, so repeated copies of a hot post are dropped early.
    """
    w = Window.partitionBy("id").orderBy(F.desc(seen_col))
    return snapshots.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def publish_date(created_col: str = "created_utc", tz: str = "UTC"):
    """``created_utc`` (epoch seconds) as wall time in ``tz``, UTC by default."""
    return from_epoch_seconds(created_col, tz)


def normalize_posts(posts: DataFrame, extra=()) -> DataFrame:
    """Project raw post fields to the eleven normalised post columns.

    Body line feeds become spaces and a missing body becomes ''; a missing
    author becomes the text 'None'; the tag is kept as is, null included;
    nothing is trimmed or re-cased. ``extra`` raw columns are carried after them.
    """
    return posts.select(
        "id",
        "title",
        clean_selftext("selftext").alias("selftext"),
        "url",
        F.coalesce(F.col("author"), F.lit("None")).alias("author"),
        "score",
        "created_utc",
        "num_comments",
        "permalink",
        F.col("link_flair_text").alias("flair"),
        publish_date().alias("publish_date"),
        *extra,
    ).select(*POSTS.fieldNames(), *extra)


def filter_community(posts: DataFrame, community: str) -> DataFrame:
    """Posts of one community, matching the name without regard to case."""
    return posts.where(F.lower("subreddit") == F.lit(community.lower()))


def holds_terms(terms=()) -> Column:
    """True where title or body holds every term as a whole word, ignoring case.

    Words are maximal runs of Unicode letters, numbers and apostrophes. Terms may
    be met in different fields. Always true without terms.
    """
    hits = [contains_word("title", t) | contains_word("selftext", t) for t in terms if t]
    return reduce(lambda a, b: a & b, hits, F.lit(True))


def search_posts(posts: DataFrame, terms=()) -> DataFrame:
    """Posts that hold every term (see :func:`holds_terms`)."""
    return posts.where(holds_terms(terms))


def filter_window(posts: DataFrame, start, end, time_col: str = "publish_date") -> DataFrame:
    """Posts with ``start <= time <= end``; a date alone means midnight at its start."""
    return posts.where(F.col(time_col).between(_as_timestamp(start), _as_timestamp(end)))


def newest_first() -> tuple:
    """Sort order of the collector's listing: created_utc descending, then id."""
    return (F.desc("created_utc"), F.asc("id"))


def newest(posts: DataFrame, limit: int | None) -> DataFrame:
    """The ``limit`` newest posts (created_utc descending, then id), or all of them."""
    ordered = posts.orderBy(*newest_first())
    return ordered.limit(limit) if limit is not None else ordered


def newest_ranked(posts: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` newest posts with ``rank`` 1 for the newest.

    The cap is planned as a per-partition top-N and one merge of at most
    ``limit`` rows, so only those rows are ranked.
    """
    top = posts.orderBy(*newest_first()).limit(limit)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*newest_first())).cast("long")
    return top.withColumn("rank", rank)


def post_text(posts: DataFrame, keep_title_only: bool = False) -> DataFrame:
    """Scoring input: id, timestamp (publish time) and composed text, empty texts dropped.

    ``posts`` carries raw ``title`` and ``selftext`` plus ``publish_date``.
    """
    text = compose_text("title", "selftext", keep_title_only)
    return (
        posts.select("id", F.col("publish_date").alias("timestamp"), text.alias("text"))
        .where(F.length("text") > 0)
    )
