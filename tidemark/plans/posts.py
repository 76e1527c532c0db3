"""Collecting posts from landed dumps, as the collector job does.

The collector pages through a community's newest posts, newest first, up
to a cap, keeps those published inside a date window and stops at the first
post older than the window. Here the landed dumps play the role of
the live listing: each post's latest snapshot is a candidate.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import posts as ops
from tidemark.operators.dashboard import _as_timestamp
from tidemark.schemas import POSTS
from tidemark.sources import csv
from tidemark.sources.tables import fresh_dir, read_table

# Parameters of the collection the report queries run.
COMMUNITY = "snakecraft"
WINDOW_START = dt.datetime(2025, 4, 23, 0, 0, 0)
WINDOW_END = dt.datetime(2025, 4, 29, 23, 59, 59)
LIMIT = 1000
SEARCH_TERMS = ("really", "great")

WEEK = dt.timedelta(days=7)
# Posts of a listing whose ids are sent to every task, a few megabytes at most.
SMALL_LISTING = 100_000


@dataclass
class Collection:
    """What one collection run produced."""

    posts: DataFrame  # the kept posts, normalised
    wrote: bool  # False when no post was kept and nothing was written
    summary: DataFrame  # n_posts, first_publish, last_publish
    scanned: DataFrame  # earliest, latest publish time among scanned candidates


def latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's latest snapshot from the landed dumps."""
    return ops.latest_snapshot(read_table(spark, data_dir, "submissions"))


def listing(submissions: DataFrame, community: str, terms=()) -> DataFrame:
    """The community's posts that hold all terms, by their latest snapshots: ids and times, no text.

    Terms are looked up while the dumps are scanned, so no text is shuffled.
    """
    found = ops.holds_terms(terms).alias("found")
    latest = ops.latest_snapshot(submissions.select("id", "retrieved_utc", "subreddit", "created_utc", found))
    return ops.filter_community(latest, community).where("found").select("id", "retrieved_utc", "created_utc")


def fetch(submissions: DataFrame, listed: DataFrame, limit: int | None) -> DataFrame:
    """The whole snapshots of listed posts, at most ``limit``; only these are shuffled."""
    keys = listed.select("id", "retrieved_utc")
    if limit is not None and limit <= SMALL_LISTING:
        keys = F.broadcast(keys)
    same = submissions["id"].eqNullSafe(keys["id"]) & submissions["retrieved_utc"].eqNullSafe(keys["retrieved_utc"])
    return ops.latest_snapshot(submissions.join(keys, same, "left_semi"))


def scanned_bounds(cands: DataFrame, start, limit: int | None) -> DataFrame:
    """Earliest and latest publish time the newest-first scan saw before it stopped.

    The scan takes at most ``limit`` candidates and stops right after the first
    one published before ``start``; that one counts as scanned.
    """
    dated = cands.withColumn("publish_date", ops.publish_date())
    top = ops.newest(dated, limit)
    older = top.where(F.col("publish_date") < _as_timestamp(start))
    stop = older.orderBy(*ops.newest_first()).select("created_utc", "id").limit(1).collect()
    scanned = top
    if stop:
        c0, id0 = stop[0]["created_utc"], stop[0]["id"]
        scanned = top.where(
            (F.col("created_utc") > F.lit(c0))
            | ((F.col("created_utc") == F.lit(c0)) & (F.col("id") <= F.lit(id0)))
        )
    return scanned.agg(F.min("publish_date").alias("earliest"), F.max("publish_date").alias("latest"))


def summarize(posts: DataFrame) -> DataFrame:
    """Count and publish-time range of a collection; zero and nulls when empty."""
    return posts.agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.min("publish_date").alias("first_publish"),
        F.max("publish_date").alias("last_publish"),
    )


def collect_job(
    spark: SparkSession,
    submissions: DataFrame,
    output_path: str,
    community: str,
    start: dt.datetime | dt.date | None = None,
    end: dt.datetime | dt.date | None = None,
    terms=(),
    limit: int | None = LIMIT,
) -> Collection:
    """Collect one community's newest posts inside a window into the posts table.

    The window ends now (UTC) and starts seven days before its end, unless given.
    The cap applies before the window filter, as the collector's listing does, so
    an old window can come back empty. The table is written as Parquet,
    replacing earlier output; nothing is written when no post is kept.
    """
    end = end or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    start = start or end - WEEK
    cands = listing(submissions, community, terms)
    top = ops.newest(cands, limit).withColumn("publish_date", ops.publish_date())
    listed = ops.filter_window(top, start, end)
    wrote = not listed.isEmpty()
    if wrote:
        kept = ops.normalize_posts(fetch(submissions, listed, limit))
        kept.orderBy(*ops.newest_first()).write.mode("overwrite").parquet(output_path)
        posts = spark.read.schema(POSTS).parquet(output_path)
    else:
        posts = spark.createDataFrame([], POSTS)
    return Collection(posts, wrote, summarize(posts), scanned_bounds(cands, start, limit))


# ---------------------------------------------------------------- report queries


def _collection(spark: SparkSession, data_dir: str, name: str) -> Collection:
    out = fresh_dir(spark, name, "posts")
    return collect_job(spark, read_table(spark, data_dir, "submissions"), out, COMMUNITY, WINDOW_START, WINDOW_END)


def collect_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _collection(spark, data_dir, "collect_posts").posts


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _collection(spark, data_dir, "collection_summary").summary


def scanned_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    cands = listing(read_table(spark, data_dir, "submissions"), COMMUNITY)
    return scanned_bounds(cands, WINDOW_START, LIMIT)


def normalize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.normalize_posts(latest_posts(spark, data_dir))


def texts_of(submissions: DataFrame) -> DataFrame:
    """Scoring input (id, timestamp, text) from each post's latest snapshot."""
    return ops.post_text(ops.latest_snapshot(submissions).withColumn("publish_date", ops.publish_date()))


def post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return texts_of(read_table(spark, data_dir, "submissions"))


def filter_community(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = ops.filter_community(latest_posts(spark, data_dir), COMMUNITY)
    return kept.select("id", "subreddit", ops.publish_date().alias("publish_date"))


def search_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.search_posts(latest_posts(spark, data_dir), SEARCH_TERMS).select("id", "title")


def filter_post_window(spark: SparkSession, data_dir: str) -> DataFrame:
    dated = latest_posts(spark, data_dir).select("id", ops.publish_date().alias("publish_date"))
    return ops.filter_window(dated, dt.datetime(2025, 4, 1), dt.datetime(2025, 4, 7, 23, 59, 59))


def newest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    cands = ops.filter_community(latest_posts(spark, data_dir), COMMUNITY)
    return ops.newest_ranked(cands, LIMIT).select("id", "created_utc", "rank")


def posts_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalised posts as a CSV folder and read them back with their schema.

    All text survives, empty titles and tags included; only an empty body reads
    back as null, as in the posts files.
    Nothing is written when there are no posts.
    """
    out = fresh_dir(spark, "posts_csv_round_trip")
    if not csv.write_csv_unless_empty(normalize_posts(spark, data_dir), out):
        return spark.createDataFrame([], POSTS)
    posts = csv.read_csv(spark, out, POSTS, multiline=True)
    return posts.withColumn("selftext", F.nullif("selftext", F.lit("")))


# ---------------------------------------------------------------- SQL statements
# Plain SQL statements of what the queries above return, over the tables
# registered as views under their names; tests compare them with DuckDB.

LATEST_SNAPSHOT_SQL = """
SELECT * FROM submissions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_utc DESC) = 1
"""

_PUBLISH_DATE = "make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT))"

NORMALIZE_POSTS_SQL = f"""
SELECT id, title, coalesce(replace(selftext, chr(10), ' '), '') AS selftext, url,
       coalesce(author, 'None') AS author, score, created_utc, num_comments, permalink,
       link_flair_text AS flair, {_PUBLISH_DATE} AS publish_date
FROM ({LATEST_SNAPSHOT_SQL})
"""


def strip_sql(expr: str) -> str:
    # The white-space set of tidemark.functions.text.WHITESPACE, as code points.
    points = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
    chars = " || ".join(f"chr({p})" for p in points)
    return f"trim({expr}, {chars})"


POST_TEXT_SQL = f"""
SELECT id, timestamp, text FROM (
  SELECT id, {_PUBLISH_DATE} AS timestamp,
         {strip_sql("replace(title || ' ' || selftext, chr(10), ' ')")} AS text
  FROM ({LATEST_SNAPSHOT_SQL}) WHERE selftext IS NOT NULL AND selftext <> '')
WHERE length(text) > 0
"""

FILTER_COMMUNITY_SQL = f"""
SELECT id, subreddit, {_PUBLISH_DATE} AS publish_date FROM ({LATEST_SNAPSHOT_SQL})
WHERE lower(subreddit) = 'snakecraft'
"""


def _word_sql(col: str, term: str) -> str:
    pattern = f"(^|[^\\p{{L}}\\p{{N}}''])" + term + f"($|[^\\p{{L}}\\p{{N}}''])"
    return f"coalesce(regexp_matches(lower({col}), '{pattern}'), false)"


SEARCH_POSTS_SQL = f"""
SELECT id, title FROM ({LATEST_SNAPSHOT_SQL})
WHERE ({_word_sql("title", "really")} OR {_word_sql("selftext", "really")})
  AND ({_word_sql("title", "great")} OR {_word_sql("selftext", "great")})
"""

FILTER_POST_WINDOW_SQL = f"""
SELECT id, {_PUBLISH_DATE} AS publish_date FROM ({LATEST_SNAPSHOT_SQL})
WHERE {_PUBLISH_DATE} BETWEEN TIMESTAMP '2025-04-01 00:00:00' AND TIMESTAMP '2025-04-07 23:59:59'
"""

NEWEST_POSTS_SQL = f"""
SELECT id, created_utc, row_number() OVER (ORDER BY created_utc DESC, id) AS rank
FROM ({LATEST_SNAPSHOT_SQL}) WHERE lower(subreddit) = 'snakecraft'
QUALIFY rank <= 1000
"""

_TOP_CANDIDATES = f"""
SELECT *, {_PUBLISH_DATE} AS publish_date, row_number() OVER (ORDER BY created_utc DESC, id) AS rk
FROM ({LATEST_SNAPSHOT_SQL}) WHERE lower(subreddit) = 'snakecraft' QUALIFY rk <= 1000
"""

COLLECT_POSTS_SQL = f"""
SELECT id, title, coalesce(replace(selftext, chr(10), ' '), '') AS selftext, url,
       coalesce(author, 'None') AS author, score, created_utc, num_comments, permalink,
       link_flair_text AS flair, publish_date
FROM ({_TOP_CANDIDATES})
WHERE publish_date BETWEEN TIMESTAMP '2025-04-23 00:00:00' AND TIMESTAMP '2025-04-29 23:59:59'
"""

COLLECTION_SUMMARY_SQL = f"""
SELECT count(*) AS n_posts, min(publish_date) AS first_publish, max(publish_date) AS last_publish
FROM ({COLLECT_POSTS_SQL})
"""

SCANNED_TIME_BOUNDS_SQL = f"""
WITH top AS ({_TOP_CANDIDATES}),
stop AS (SELECT min(rk) AS k FROM top WHERE publish_date < TIMESTAMP '2025-04-23 00:00:00')
SELECT min(publish_date) AS earliest, max(publish_date) AS latest
FROM top, stop WHERE stop.k IS NULL OR top.rk <= stop.k
"""

POSTS_CSV_ROUND_TRIP_SQL = f"""
SELECT id, title, nullif(selftext, '') AS selftext, url, author, score, created_utc,
       num_comments, permalink, flair, publish_date
FROM ({NORMALIZE_POSTS_SQL})
"""
