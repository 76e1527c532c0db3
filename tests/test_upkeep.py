"""The weekly run and the backlog, checked by what they leave in the store."""

from pyspark.sql import functions as F

from tidemark.operators import feed as feed_ops
from tidemark.plans import feed
from tidemark.plans import posts as post_plans
from tidemark.plans import scoring, upkeep
from tidemark.schemas import METRICS
from tidemark.sources import fs, store
from tidemark.sources.tables import read_table, work_dir


def test_weekly_buckets_count_this_weeks_scored_posts(spark, sf001):
    rows = upkeep.weekly_sentiment_report(spark, sf001).toPandas()
    texts = post_plans.post_text(spark, sf001)
    week = texts.where(F.col("timestamp").between(F.lit(upkeep.AS_OF - upkeep.WEEK), F.lit(upkeep.AS_OF)))
    assert rows["flair_count"].sum() == week.select("timestamp").distinct().count() > 0
    assert rows["bucket"].is_unique and rows["flair_mean"].between(-1, 1).all()


def test_backlog_is_scored_once(spark, sf001):
    appended = upkeep.score_backlog(spark, sf001)
    runs = read_table(spark, sf001, "score_runs")
    assert {r[0] for r in appended.select("run_seq").distinct().collect()} == {runs.agg(F.max("run_seq")).first()[0] + 1}
    texts = post_plans.post_text(spark, sf001)
    assert appended.count() == upkeep.backlog(texts, runs).count() > 0
    assert appended.dropna(subset=METRICS).count() == appended.count()
    assert upkeep.backlog(texts, runs.unionByName(appended)).count() == 0


def removed_ids(spark, data_dir):
    gone = F.col("author").isNull() | (F.col("author") == "[deleted]")
    return upkeep.post_ops.latest_snapshot(read_table(spark, data_dir, "submissions")).where(gone).select("id")


def test_no_file_holds_a_removed_post(spark, sf001):
    base = work_dir(spark, "purge_deleted_authors")
    before = set(fs.list_names(spark, base))
    upkeep.purge_deleted_authors(spark, sf001)
    (run,) = set(fs.list_names(spark, base)) - before
    gone = removed_ids(spark, sf001)
    assert gone.count() > 0
    for name in ("posts", "store"):
        files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
        kept = files.parquet(f"{base}/{run}/{name}")
        assert kept.count() > 0 and kept.join(gone, "id", "left_semi").count() == 0


def test_removed_posts_do_not_return_from_recorded_batches(spark, sf001, scratch):
    submissions = read_table(spark, sf001, "submissions")
    snapshots = feed_ops.snapshots(submissions, None)
    posts, scores = f"{scratch}/posts", f"{scratch}/scores"
    feed.log_batch(spark, posts, snapshots, "s", 0)
    feed.fold_log(spark, posts)
    feed.log_batch(spark, posts, snapshots, "s", 1)
    store.import_store(spark, scores, read_table(spark, sf001, "score_runs"))
    purged = upkeep.purge_job(spark, submissions, posts, scores)
    gone = removed_ids(spark, sf001)
    assert purged.posts == gone.count() > 0
    view = feed.read_posts_view(spark, posts)
    assert view.count() > 0 and view.join(gone, "id", "left_semi").count() == 0
    assert sorted(path.removeprefix(scratch) for path in purged.leftovers if path.startswith(posts)) == [
        "/posts/_log/batch=s-0",
        "/posts/_log/batch=s-1",
        "/posts/gen-00000001",
    ]
    (old_scores,) = [path for path in purged.leftovers if path.startswith(scores)]
    assert spark.read.parquet(old_scores).join(gone, "id", "left_semi").count() == purged.scores


def test_a_week_without_posts_gives_no_buckets(spark, sf001, scratch):
    submissions = read_table(spark, sf001, "submissions").limit(0)
    paths = [f"{scratch}/{name}" for name in ("posts", "store", "cleaned", "buckets")]
    assert upkeep.weekly_job(spark, submissions, upkeep.AS_OF, *paths, None, None, None).count() == 0


def test_without_labels_posts_still_get_lexicon_scores(spark, sf001, scratch):
    for name in ("submissions", "lexicon", "modifiers"):
        read_table(spark, sf001, name).write.parquet(f"{scratch}/{name}.parquet")
    read_table(spark, sf001, "post_labels").limit(0).write.parquet(f"{scratch}/post_labels.parquet")
    scores = scoring.score_posts(spark, scratch)
    assert scores.count() == post_plans.post_text(spark, sf001).count()
    assert scores.where("flair is not null or tb_polarity is null or vader_compound is null").count() == 0
