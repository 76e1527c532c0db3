"""Streaming ingest of collector feed lines, post upserts and community volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import feed as ops
from tidemark.operators.posts import publish_date
from tidemark.plans.feed import fold_log, log_batch, upsert_job
from tidemark.schemas import COMMUNITY_VOLUME, FEED_LINES, FEED_POSTS, QUARANTINE
from tidemark.sources import fs, versioned

KEPT_VERSIONS = 5


def feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines landing as Parquet files in ``landing_dir``, read with the declared schema."""
    reader = spark.readStream.schema(FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def batch_folder(root: str, stream: str, batch_id: int) -> str:
    return f"{root}/batch={stream}-{batch_id}"


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    accepted_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Parse feed lines as they land; accepted records and quarantined lines per batch.

    Each micro-batch writes ``batch=<stream>-<id>`` folders in both outputs with
    overwrite, so a batch replayed after a stop rewrites its own folders and
    every line ends up written exactly once. Progress is in ``checkpoint_dir``.
    """

    stream = fs.stream_id(spark, checkpoint_dir)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        parsed = ops.parse_feed_lines(lines).persist()
        ops.accepted_lines(parsed).write.mode("overwrite").parquet(batch_folder(accepted_dir, stream, batch_id))
        ops.rejected_lines(parsed).write.mode("overwrite").parquet(batch_folder(quarantine_dir, stream, batch_id))
        parsed.unpersist()

    writer = (
        feed_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, interval).start()


def read_accepted(spark: SparkSession, accepted_dir: str) -> DataFrame:
    return spark.read.parquet(accepted_dir).select(*FEED_POSTS.fieldNames())


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    return spark.read.parquet(quarantine_dir).select(*QUARANTINE.fieldNames())


def start_upsert(
    spark: SparkSession,
    landing_dir: str,
    posts_root: str,
    checkpoint_dir: str,
    submissions: DataFrame | None = None,
    fold_every: int = 10,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the posts table at ``posts_root`` current by merging each feed batch by id.

    When the table does not exist yet it is started from ``submissions``. Each
    micro-batch records only its own accepted lines (rewritten whole if the
    batch is replayed), so a batch costs its own size, not the table's;
    :func:`tidemark.plans.feed.read_posts_view` merges them by id with the
    snapshot-seen-last rule on read. Every ``fold_every`` batches the recorded
    batches are folded into a new table generation (``fold_log`` can also be
    called after a run). Merging is idempotent, so a replayed batch changes
    nothing.
    """
    if submissions is not None and versioned.current_path(spark, posts_root) is None:
        upsert_job(spark, posts_root, ops.snapshots(submissions, None))
    stream = fs.stream_id(spark, checkpoint_dir)

    def merge_batch(lines: DataFrame, batch_id: int) -> None:
        fed = ops.accepted_lines(ops.parse_feed_lines(lines))
        log_batch(spark, posts_root, ops.snapshots(None, fed), stream, batch_id)
        if (batch_id + 1) % fold_every == 0:
            fold_log(spark, posts_root)

    writer = (
        feed_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, interval).start()


def community_volume(lines: DataFrame) -> DataFrame:
    """Streaming count of distinct posts per community and publish day.

    No watermark is set, so lines arriving days late still count; the state
    keeps each (community, day, id) once, so replays and re-fetches of one id
    count once.
    """
    fed = ops.accepted_lines(ops.parse_feed_lines(lines)).where(F.col("subreddit").isNotNull())
    keyed = fed.select(
        F.lower("subreddit").alias("community"),
        F.to_date(publish_date()).alias("day"),
        "id",
    ).dropDuplicates(["community", "day", "id"])
    return keyed.groupBy("community", "day").agg(F.count(F.lit(1)).alias("n_posts"))


def read_community_volume(spark: SparkSession, result_dir: str) -> DataFrame:
    """Distinct posts per community and day as published last; no rows before the first batch."""
    volume = versioned.read_current(spark, result_dir, COMMUNITY_VOLUME)
    return spark.createDataFrame([], COMMUNITY_VOLUME) if volume is None else volume


def start_community_volume(
    spark: SparkSession,
    landing_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain the community volume table at ``result_dir``; read it with :func:`read_community_volume`.

    Each batch publishes the whole table as its next version. Of the versions that
    this run has made, the latest few stay for readers that still use them.
    """
    made: list[str] = []

    def write_batch(counts: DataFrame, batch_id: int) -> None:
        made.append(versioned.commit(spark, result_dir, counts))
        if len(made) > KEPT_VERSIONS:
            fs.remove(spark, made.pop(0))

    writer = (
        community_volume(feed_stream(spark, landing_dir, max_files_per_trigger))
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, interval).start()
