"""Ingesting collector feed lines and merging them into the posts table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import feed as ops
from tidemark.schemas import FEED_POSTS, POST_FIELDS, QUARANTINE
from tidemark.sources import fs, versioned
from tidemark.sources.tables import fresh_dir, read_table


def ingest_job(lines: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Parse feed lines once and write accepted records and the quarantine.

    One pass writes both outputs: parsed lines are written partitioned by
    outcome, then each side is moved to its own folder by a cheap read.
    """
    parsed = ops.parse_feed_lines(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    )
    staged = accepted_path.rstrip("/") + "_parsed"
    parsed.write.mode("overwrite").partitionBy("outcome").parquet(staged)

    def side(outcome: str) -> DataFrame:
        # Partition pruning reads only that outcome's files.
        return parsed.sparkSession.read.parquet(staged).where(F.col("outcome") == outcome)

    side("accepted").select(*FEED_POSTS.fieldNames()).write.mode("overwrite").parquet(accepted_path)
    side("rejected").select(*QUARANTINE.fieldNames()).write.mode("overwrite").parquet(quarantine_path)


def ingest_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "ingest_feed_lines")
    ingest_job(read_table(spark, data_dir, "feed_lines"), f"{out}/accepted", f"{out}/quarantine")
    return spark.read.schema(FEED_POSTS).parquet(f"{out}/accepted")


def reject_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fresh_dir(spark, "reject_malformed_lines")
    ingest_job(read_table(spark, data_dir, "feed_lines"), f"{out}/accepted", f"{out}/quarantine")
    return spark.read.schema(QUARANTINE).parquet(f"{out}/quarantine")


# ---------------------------------------------------------------- posts table

_STORED = (*POST_FIELDS, "seen_utc", "from_feed", "line_id")


def read_posts_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The current posts table with its tie-break columns, or None if never written."""
    path = versioned.current_path(spark, root)
    return None if path is None else spark.read.parquet(path).select(*_STORED)


def upsert_job(spark: SparkSession, root: str, snapshots: DataFrame, note: str = "") -> str:
    """Merge post snapshots into the posts table at ``root`` by id.

    The new table holds, per id, the snapshot seen last among the stored row and
    the new snapshots (feed lines beat landed rows at equal times, later lines
    beat earlier ones). It is committed as a new generation, so readers never
    see a half-merged table, and merging the same snapshots again leaves the
    rows unchanged.
    """
    current = read_posts_table(spark, root)
    merged_input = snapshots if current is None else current.unionByName(snapshots)
    return versioned.commit(spark, root, ops.merge_snapshots(merged_input).select(*_STORED), note=note)


_LOG = "_log"


def log_batch(spark: SparkSession, root: str, snapshots: DataFrame, stream: str, batch_id: int) -> str:
    """Record one micro-batch's snapshots next to the posts table at ``root``.

    The batch folder is rewritten whole when the batch is replayed, so each
    batch's snapshots are recorded once. Several streams may feed one table.
    """
    path = f"{root}/{_LOG}/batch={stream}-{batch_id}"
    snapshots.select(*_STORED).write.mode("overwrite").parquet(path)
    return path


def _folded(spark: SparkSession, root: str) -> dict[str, int]:
    """The last folded batch of each stream."""
    return json.loads(versioned.current_note(spark, root) or "{}")


def _pending_batches(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    folded = _folded(spark, root)
    names = [n.removeprefix("batch=") for n in fs.list_names(spark, f"{root}/{_LOG}") if n.startswith("batch=")]
    batches = [(stream, int(number)) for stream, _, number in (name.rpartition("-") for name in names)]
    return sorted((stream, number) for stream, number in batches if number > folded.get(stream, -1))


def _merged(spark: SparkSession, root: str, batches: list[tuple[str, int]]) -> DataFrame | None:
    current = read_posts_table(spark, root)
    if not batches:
        return current
    logged = spark.read.parquet(*(f"{root}/{_LOG}/batch={stream}-{n}" for stream, n in batches)).select(*_STORED)
    merged_input = logged if current is None else current.unionByName(logged)
    return ops.merge_snapshots(merged_input).select(*_STORED)


def read_posts_view(spark: SparkSession, root: str) -> DataFrame | None:
    """The posts table as of every recorded batch: the last folded generation
    merged by id with the batches recorded after it (merge on read)."""
    return _merged(spark, root, _pending_batches(spark, root))


def without_posts(spark: SparkSession, root: str, gone: DataFrame) -> int:
    """Commit the posts table without the ids in ``gone``; returns how many rows left.

    The recorded batches are folded in first and noted as folded, so that no
    later read or fold brings a removed post back from them.
    """
    batches = _pending_batches(spark, root)
    folded = _folded(spark, root) | dict(batches)
    rows = _merged(spark, root, batches) if batches else versioned.read_current(spark, root)
    removed = rows.join(gone, "id", "left_semi").count()
    versioned.commit(spark, root, rows.join(gone, "id", "left_anti"), note=json.dumps(folded))
    return removed


def folded_batches(spark: SparkSession, root: str) -> list[str]:
    """Folders of the recorded batches that the posts table already holds."""
    names = {n for n in fs.list_names(spark, f"{root}/{_LOG}") if n.startswith("batch=")}
    pending = {f"batch={stream}-{n}" for stream, n in _pending_batches(spark, root)}
    return [f"{root}/{_LOG}/{name}" for name in sorted(names - pending)]


def fold_log(spark: SparkSession, root: str) -> str:
    """Fold the recorded batches into a new table generation."""
    batches = _pending_batches(spark, root)
    folded = _folded(spark, root) | dict(batches)
    return versioned.commit(spark, root, _merged(spark, root, batches), note=json.dumps(folded))


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed snapshots and accepted feed lines into a fresh posts table."""
    root = fresh_dir(spark, "upsert_posts")
    lines = read_table(spark, data_dir, "feed_lines")
    fed = ops.accepted_lines(ops.parse_feed_lines(lines))
    snaps = ops.snapshots(read_table(spark, data_dir, "submissions"), fed)
    upsert_job(spark, root, snaps)
    return ops.posts_table(read_posts_table(spark, root))


# ---------------------------------------------------------------- SQL statements
# Plain SQL statements of what the queries above return, over the tables
# registered as views under their names; tests compare them with DuckDB.

_STRING_FIELDS_SQL = ("subreddit", "title", "selftext", "url", "author", "permalink", "link_flair_text")

PARSED_FEED_LINES_SQL = f"""
SELECT *, CASE
  WHEN line IS NULL OR trim(line) = '' THEN 'empty line'
  WHEN NOT json_valid(line) THEN 'not valid JSON'
  WHEN json_type(line) <> 'OBJECT' THEN 'not a JSON object'
  WHEN json_type(line, '$.id') IS DISTINCT FROM 'VARCHAR' OR json_extract_string(line, '$.id') = ''
    THEN 'id missing or not a non-empty string'
  WHEN coalesce(json_type(line, '$.created_utc') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'), true)
    THEN 'created_utc missing or not a number'
  WHEN json_type(line, '$.score') NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'score not an integer'
  WHEN json_type(line, '$.num_comments') NOT IN ('BIGINT', 'UBIGINT', 'NULL') THEN 'num_comments not an integer'
  {" ".join(f"WHEN json_type(line, '$.{f}') NOT IN ('VARCHAR', 'NULL') THEN '{f} not a string'" for f in _STRING_FIELDS_SQL)}
END AS reason FROM feed_lines
"""

INGEST_FEED_LINES_SQL = f"""
SELECT line_id, received_at, json_extract_string(line, '$.id') AS id,
       {", ".join(f"json_extract_string(line, '$.{f}') AS {f}" for f in ("subreddit", "title", "selftext", "url", "author"))},
       CAST(json_extract_string(line, '$.score') AS BIGINT) AS score,
       CAST(json_extract_string(line, '$.created_utc') AS DOUBLE) AS created_utc,
       CAST(json_extract_string(line, '$.num_comments') AS BIGINT) AS num_comments,
       json_extract_string(line, '$.permalink') AS permalink,
       json_extract_string(line, '$.link_flair_text') AS link_flair_text
FROM ({PARSED_FEED_LINES_SQL}) WHERE reason IS NULL
"""

REJECT_MALFORMED_LINES_SQL = f"""
SELECT line_id, source_file, line, reason FROM ({PARSED_FEED_LINES_SQL}) WHERE reason IS NOT NULL
"""

_FIELDS = "id, subreddit, title, selftext, url, author, score, created_utc, num_comments, permalink, link_flair_text"

UPSERT_POSTS_SQL = f"""
WITH snaps AS (
  SELECT {_FIELDS}, retrieved_utc AS seen_utc, 0 AS from_feed, CAST(NULL AS BIGINT) AS line_id FROM submissions
  UNION ALL
  SELECT {_FIELDS}, epoch_us(received_at) / 1000000.0 AS seen_utc, 1 AS from_feed, line_id
  FROM ({INGEST_FEED_LINES_SQL}))
SELECT {_FIELDS}, seen_utc FROM snaps
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seen_utc DESC, from_feed DESC, line_id DESC NULLS LAST) = 1
"""

COMMUNITY_VOLUME_SQL = f"""
SELECT lower(subreddit) AS community, CAST(make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT)) AS DATE) AS day,
       count(DISTINCT id) AS n_posts
FROM ({INGEST_FEED_LINES_SQL}) WHERE subreddit IS NOT NULL GROUP BY 1, 2
"""
