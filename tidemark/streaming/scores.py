"""Streaming maintenance of hourly buckets and emotion counts as score runs land.

The cleaning rule keeps, per timestamp, the row with the lowest run number
(then the lowest id). A streaming aggregation holds that winner per timestamp
in its state and emits, each micro-batch, the timestamps whose winner changed,
late rows and lower run numbers included. The jobs then fold those changes
into their output tables, so the final tables equal a batch recompute.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.scores import emotion_of, nan_to_null
from tidemark.functions.text import compose_text
from tidemark.functions.time import floor_time
from tidemark.operators import feed as feed_ops
from tidemark.operators import timeseries as ts
from tidemark.operators.posts import latest_snapshot, publish_date
from tidemark.plans.scoring import score_posts_job
from tidemark.schemas import METRICS, SCORE_RUNS, SCORES, bucket_schema
from tidemark.sources import fs, store, versioned
from tidemark.streaming.feed import _trigger, feed_stream


def score_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score rows landing as Parquet files in ``landing_dir``, read with the declared schema."""
    reader = spark.readStream.schema(SCORE_RUNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def winner_changes(scores: DataFrame) -> DataFrame:
    """Streaming winners per timestamp (lowest run_seq, then id), NaN read as null.

    In update mode each micro-batch holds only the timestamps whose winner changed.
    """
    clean = scores.select("timestamp", "run_seq", "id", *[nan_to_null(m).alias(m) for m in METRICS])
    best = F.min(F.struct("run_seq", "id", *METRICS)).alias("w")
    return clean.groupBy("timestamp").agg(best)


def _flatten(changed: DataFrame) -> DataFrame:
    return changed.select("timestamp", *[F.col(f"w.{m}").alias(m) for m in METRICS])


def _current(spark: SparkSession, root: str, schema) -> DataFrame:
    df = versioned.read_current(spark, root, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def _applied(spark: SparkSession, root: str, batch_id: int) -> bool:
    note = versioned.current_note(spark, root)
    return note is not None and note.isdigit() and int(note) >= batch_id


def _claim(spark: SparkSession, out_root: str, checkpoint_dir: str) -> None:
    """Refuse to continue tables that a stream with another checkpoint keeps.

    Its batch numbers would be taken for ones already applied.
    """
    stream, owner = fs.stream_id(spark, checkpoint_dir), f"{out_root}/stream-id"
    fs.create_marker(spark, owner, stream)
    if fs.read_text(spark, owner) != stream:
        raise ValueError(f"{out_root!r} belongs to another checkpoint than {checkpoint_dir!r}")


def fold_winners(spark: SparkSession, winners_root: str, changed: DataFrame, batch_id: int) -> DataFrame:
    """Replace the changed timestamps' rows in the winners table; returns the new table."""
    if not _applied(spark, winners_root, batch_id):
        current = _current(spark, winners_root, SCORES)
        kept = current.join(changed.select("timestamp"), "timestamp", "left_anti")
        versioned.commit(spark, winners_root, kept.unionByName(changed), note=str(batch_id))
    return _current(spark, winners_root, SCORES)


def start_hourly_buckets(
    spark: SparkSession,
    landing_dir: str,
    out_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain hourly per-metric means and counts at ``out_root/buckets``.

    Only buckets touched by changed winners are recomputed, from the winners
    table at ``out_root/winners``; every other bucket row is carried over.
    """
    winners_root, buckets_root = f"{out_root}/winners", f"{out_root}/buckets"
    schema = bucket_schema()
    _claim(spark, out_root, checkpoint_dir)

    def fold(changes: DataFrame, batch_id: int) -> None:
        changed = _flatten(changes).persist()
        winners = fold_winners(spark, winners_root, changed, batch_id)
        if not _applied(spark, buckets_root, batch_id):
            touched = changed.select(floor_time("timestamp", ts.HOUR).alias("bucket")).distinct()
            in_touched = winners.withColumn("bucket", floor_time("timestamp", ts.HOUR)).join(
                touched, "bucket", "left_semi"
            )
            fresh = ts.bucket_mean_count(in_touched).select(*schema.fieldNames())
            current = _current(spark, buckets_root, schema)
            kept = current.join(touched, "bucket", "left_anti")
            versioned.commit(spark, buckets_root, kept.unionByName(fresh), note=str(batch_id))
        changed.unpersist()

    writer = (
        winner_changes(score_stream(spark, landing_dir, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(fold)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, interval).start()


def start_emotion_counts(
    spark: SparkSession,
    landing_dir: str,
    out_root: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep running counts of cleaned score rows per emotion at ``out_root/counts``.

    Each changed winner adds one to its new emotion and, when it replaces an
    earlier winner, takes one from that winner's emotion. The counts are
    committed before the winners table, and a batch already folded into the
    counts is not folded again when replayed.
    """
    winners_root, counts_root = f"{out_root}/winners", f"{out_root}/counts"
    schema = "emotion string, n long"
    _claim(spark, out_root, checkpoint_dir)

    def fold(changes: DataFrame, batch_id: int) -> None:
        changed = _flatten(changes).persist()
        if not _applied(spark, counts_root, batch_id):
            old = _current(spark, winners_root, SCORES).join(changed.select("timestamp"), "timestamp", "inner")
            delta = (
                old.select(emotion_of("flair").alias("emotion"), F.lit(-1).alias("d"))
                .unionByName(changed.select(emotion_of("flair").alias("emotion"), F.lit(1).alias("d")))
                .groupBy("emotion")
                .agg(F.sum("d").alias("d"))
            )
            current = _current(spark, counts_root, spark.createDataFrame([], schema).schema)
            counts = current.join(delta, "emotion", "full_outer").select(
                "emotion", (F.coalesce("n", F.lit(0)) + F.coalesce("d", F.lit(0))).cast("long").alias("n")
            )
            versioned.commit(spark, counts_root, counts.where(F.col("n") > 0), note=str(batch_id))
        fold_winners(spark, winners_root, changed, batch_id)
        changed.unpersist()

    writer = (
        winner_changes(score_stream(spark, landing_dir, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(fold)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, interval).start()


def read_buckets(spark: SparkSession, out_root: str) -> DataFrame:
    return _current(spark, f"{out_root}/buckets", bucket_schema())


def read_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return _current(spark, f"{out_root}/counts", spark.createDataFrame([], "emotion string, n long").schema)


def start_scoring(
    spark: SparkSession,
    landing_dir: str,
    store_root: str,
    checkpoint_dir: str,
    model: PipelineModel | None,
    lexicon: DataFrame | None,
    modifiers: DataFrame | None,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Score posts arriving in the feed and append each micro-batch to the store.

    Each batch with posts becomes the next run. The store remembers the last batch
    of each checkpoint, so a replayed batch is not stored again. Within a batch
    each post is scored from its latest line; posts whose text is empty are not
    scored.
    """
    stream = fs.stream_id(spark, checkpoint_dir)

    def score_batch(lines: DataFrame, batch_id: int) -> None:
        fed = feed_ops.accepted_lines(feed_ops.parse_feed_lines(lines))
        latest = latest_snapshot(fed.withColumn("seen", F.col("line_id")), "seen")
        texts = latest.select(
            "id",
            publish_date().alias("timestamp"),
            compose_text("title", "selftext").alias("text"),
        ).where(F.length("text") > 0)
        scores = score_posts_job(texts, model, lexicon, modifiers)
        store.append_run(spark, store_root, scores, source=(stream, batch_id))

    writer = (
        feed_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(score_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _trigger(writer, available_now, interval).start()
