"""Streaming jobs reach the same tables as their batch counterparts."""

import datetime as dt

from pyspark.sql import functions as F

from compare import diff, duck
from tidemark.operators import feed as feed_ops
from tidemark.plans.dashboard import EMOTION_COUNTS_SQL
from tidemark.plans.feed import COMMUNITY_VOLUME_SQL, UPSERT_POSTS_SQL, fold_log, read_posts_view
from tidemark.plans.score_store import BUCKET_MEAN_COUNT_SQL
from tidemark.schemas import SCORE_RUNS
from tidemark.sources import versioned
from tidemark.sources.tables import read_table
from tidemark.streaming import feed as feed_stream
from tidemark.streaming import scores as score_stream

T = dt.datetime


def land(df, landing, parts):
    """Write ``df`` as ``parts`` files, one append per file."""
    chunk = F.pmod(F.xxhash64(*df.columns[:2]), F.lit(parts))
    for c in reversed(range(parts)):
        (
            df.where(chunk == c)
            .coalesce(1)
            .write.mode("append")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .parquet(landing)
        )


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_ingest_stream_matches_batch_and_resumes(spark, sf001, scratch):
    lines = read_table(spark, sf001, "feed_lines")
    land(lines, f"{scratch}/landing", 4)
    run(feed_stream.start_ingest(spark, f"{scratch}/landing", f"{scratch}/ok", f"{scratch}/bad", f"{scratch}/ck", max_files_per_trigger=1))
    # More lines land after a stop; the restarted query picks up from its checkpoint.
    land(lines.withColumn("line_id", F.col("line_id") + 1_000_000), f"{scratch}/landing", 2)
    run(feed_stream.start_ingest(spark, f"{scratch}/landing", f"{scratch}/ok", f"{scratch}/bad", f"{scratch}/ck", max_files_per_trigger=1))
    got = feed_stream.read_accepted(spark, f"{scratch}/ok")
    parsed = feed_ops.parse_feed_lines(lines)
    n_ok = feed_ops.accepted_lines(parsed).count()
    assert got.count() == 2 * n_ok
    assert got.select("line_id").distinct().count() == 2 * n_ok
    bad = feed_stream.read_quarantine(spark, f"{scratch}/bad")
    assert bad.count() == 2 * feed_ops.rejected_lines(parsed).count()


def test_hourly_bucket_stream_handles_late_lower_runs(spark, scratch):
    t = T(2025, 3, 1, 10, 5)
    early = [("b", 2, t, 0.9, 0.1, 0.2, 0.1, 0.0, 0.9, 0.1), ("c", 2, T(2025, 3, 1, 11, 0), 0.7, 0.1, 0.2, 0.1, 0.0, 0.9, 0.1)]
    late = [("a", 1, t, -0.6, 0.1, 0.2, 0.1, 0.0, 0.9, float("nan"))]
    for rows in (early, late):
        (
            spark.createDataFrame(rows, SCORE_RUNS)
            .coalesce(1)
            .write.mode("append")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .parquet(f"{scratch}/landing")
        )
    run(score_stream.start_hourly_buckets(spark, f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1))
    got = {r["bucket"].hour: r for r in score_stream.read_buckets(spark, f"{scratch}/out").collect()}
    assert got[10]["flair_mean"] == -0.6 and got[10]["vader_compound_count"] == 0
    assert got[11]["flair_mean"] == 0.7


def test_score_streams_equal_batch_on_sample(spark, sf001, scratch):
    land(read_table(spark, sf001, "score_runs"), f"{scratch}/landing", 5)
    run(score_stream.start_hourly_buckets(spark, f"{scratch}/landing", f"{scratch}/b", f"{scratch}/ckb", max_files_per_trigger=1))
    run(score_stream.start_emotion_counts(spark, f"{scratch}/landing", f"{scratch}/e", f"{scratch}/cke", max_files_per_trigger=1))
    con = duck(sf001)
    assert diff(score_stream.read_buckets(spark, f"{scratch}/b"), con, BUCKET_MEAN_COUNT_SQL) is None
    assert diff(score_stream.read_counts(spark, f"{scratch}/e"), con, EMOTION_COUNTS_SQL) is None


def test_stream_upsert_view_equals_batch_upsert(spark, sf001, scratch):
    land(read_table(spark, sf001, "feed_lines"), f"{scratch}/landing", 5)
    run(
        feed_stream.start_upsert(
            spark, f"{scratch}/landing", f"{scratch}/posts", f"{scratch}/ck",
            submissions=read_table(spark, sf001, "submissions"), fold_every=2, max_files_per_trigger=1,
        )
    )
    view = feed_ops.posts_table(read_posts_view(spark, f"{scratch}/posts"))
    assert diff(view, duck(sf001), UPSERT_POSTS_SQL) is None
    fold_log(spark, f"{scratch}/posts")
    folded = feed_ops.posts_table(read_posts_view(spark, f"{scratch}/posts"))
    assert diff(folded, duck(sf001), UPSERT_POSTS_SQL) is None


def test_a_second_checkpoint_adds_its_lines(spark, sf001, scratch):
    lines = read_table(spark, sf001, "feed_lines").limit(40)
    for n in (0, 1):
        lines.where(f"line_id % 2 = {n}").write.parquet(f"{scratch}/landing{n}")
        feed_stream.start_ingest(
            spark, f"{scratch}/landing{n}", f"{scratch}/accepted", f"{scratch}/quarantine", f"{scratch}/checkpoint{n}"
        ).awaitTermination()
    read = feed_stream.read_accepted(spark, f"{scratch}/accepted").count()
    assert read + feed_stream.read_quarantine(spark, f"{scratch}/quarantine").count() == 40


def test_volume_is_published_in_whole_versions(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    out = f"{scratch}/volume"
    assert feed_stream.read_community_volume(spark, out).count() == 0
    land(read_table(spark, data_dir, "feed_lines"), f"{scratch}/landing", feed_stream.KEPT_VERSIONS + 2)
    run(feed_stream.start_community_volume(spark, f"{scratch}/landing", out, f"{scratch}/ck", max_files_per_trigger=1))
    assert diff(feed_stream.read_community_volume(spark, out), duck(data_dir), COMMUNITY_VOLUME_SQL) is None
    assert len(versioned.superseded(spark, out)) == feed_stream.KEPT_VERSIONS - 1
