"""Round trips through CSV folders, the score store and the posts table."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.operators import feed as feed_ops
from tidemark.operators import posts as post_ops
from tidemark.plans import posts as post_plans
from tidemark.plans import score_store
from tidemark.plans.feed import read_posts_table, upsert_job
from tidemark.plans.score_store import compact_store
from tidemark.schemas import POSTS, SCORE_RUNS, SCORES, SUBMISSIONS
from tidemark.sources import csv, store, versioned

T = dt.datetime


def test_posts_csv_keeps_awkward_text(spark, scratch):
    # Made-up post text with the characters CSV handling tends to lose.
    awkward = [
        ("a", '"quoted", with comma', "line\r\nbreak\tand tab", "u", "None", 3, 1.5e9, 2, "/p/a", " Tag ", T(2017, 7, 14, 2, 40)),
        ("b", "  edge spaces  ", "", "u", "[deleted]", -1, 0.0, 0, "/p/b", None, T(1970, 1, 1)),
        ("c", "émoji 😀 NA", "NA", "u", "x", 0, 1.0, 0, "/p/c", "", T(1970, 1, 1, 0, 0, 1)),
    ]
    df = spark.createDataFrame(awkward, POSTS)
    path = f"{scratch}/posts_csv"
    assert csv.write_csv_unless_empty(df, path)
    back = {r["id"]: r for r in csv.read_csv(spark, path, POSTS, multiline=True).collect()}
    for row in awkward:
        got = back[row[0]]
        assert list(got) == list(row)


def test_nothing_is_written_for_no_posts(spark, scratch):
    assert not csv.write_csv_unless_empty(spark.createDataFrame([], POSTS), f"{scratch}/none")
    assert not os.path.exists(f"{scratch}/none")


def test_scores_csv_round_trip_is_exact(spark, scratch):
    rows = [(T(2025, 3, 1, 1, 2, 3), 0.1 + 0.2, None, 1 / 3, 0.0, 1e-7, 0.999, -0.4349)]
    df = spark.createDataFrame(rows, SCORES)
    csv.write_csv(df, f"{scratch}/scores")
    assert csv.read_csv(spark, f"{scratch}/scores", SCORES).collect() == df.collect()


def test_store_appends_runs_without_rewriting(spark, scratch):
    root = f"{scratch}/store"
    batch = spark.createDataFrame(
        [("a", None, T(2025, 3, 1), 0.6, 0.1, 0.2, 0.1, 0.0, 0.9, float("nan"))], SCORE_RUNS
    ).drop("run_seq")
    assert store.append_run(spark, root, batch) == 1
    first_files = set(store.read_store(spark, root).inputFiles())
    assert store.append_run(spark, root, batch) == 2
    stored = store.read_store(spark, root)
    assert first_files <= set(stored.inputFiles())
    assert stored.columns == SCORE_RUNS.fieldNames()
    assert sorted(r["run_seq"] for r in stored.collect()) == [1, 2]


def test_compaction_leaves_the_replaced_files(spark, scratch):
    root = f"{scratch}/store"
    rows = [("a", 1, T(2025, 3, 1), 0.6, 0.1, 0.2, 0.1, 0.0, 0.9, 0.1)] * 3
    store.import_store(spark, root, spark.createDataFrame(rows, SCORE_RUNS))
    assert store.replaced(spark, root) == []
    compact_store(spark, root)
    assert store.read_store(spark, root).count() == 1
    (before,) = store.replaced(spark, root)
    assert spark.read.parquet(before).count() == 3


def test_upsert_is_idempotent_and_prefers_feed_lines(spark, scratch):
    subs = spark.createDataFrame(
        [
            ("a", "c", "old", None, "u", None, 1, 10.0, 0, "/a", None, 100.0),
            ("a", "c", "older", None, "u", None, 1, 10.0, 0, "/a", None, 50.0),
            ("b", "c", "landed", None, "u", None, 1, 10.0, 0, "/b", None, 100.0),
        ],
        SUBMISSIONS,
    )
    fed = spark.createDataFrame(
        [
            (7, T(1970, 1, 1, 0, 1, 40), "b", "c", "fed", None, "u", None, 2, 10.0, 0, "/b", None),
            (9, T(1970, 1, 1, 0, 1, 40), "b", "c", "fed later", None, "u", None, 2, 10.0, 0, "/b", None),
        ],
        "line_id long, received_at timestamp_ntz, id string, subreddit string, title string, selftext string, "
        "url string, author string, score long, created_utc double, num_comments long, permalink string, "
        "link_flair_text string",
    )
    root = f"{scratch}/posts"
    snaps = feed_ops.snapshots(subs, fed)
    upsert_job(spark, root, snaps)
    once = sorted(tuple(r) for r in read_posts_table(spark, root).collect())
    upsert_job(spark, root, snaps)
    twice = sorted(tuple(r) for r in read_posts_table(spark, root).collect())
    assert once == twice
    titles = {r["id"]: r["title"] for r in read_posts_table(spark, root).collect()}
    assert titles == {"a": "old", "b": "fed later"}


def test_latest_snapshot_keeps_one_row_per_post(spark):
    subs = spark.createDataFrame(
        [("a", "c", "t", None, "u", None, 1, 1.0, 0, "/a", None, s) for s in (3.0, 1.0, 3.0, 2.0)], SUBMISSIONS
    )
    latest = post_ops.latest_snapshot(subs)
    assert latest.count() == 1 and latest.first()["retrieved_utc"] == 3.0
    assert latest.where(F.col("id") == "a").count() == 1


def _rows(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=repr)


def test_score_export_reads_back_exactly(spark, sf001):
    assert _rows(score_store.export_clean_scores_csv(spark, sf001)) == _rows(score_store.cleaned_scores(spark, sf001))


def test_posts_csv_reads_back_exactly(spark, sf001):
    written = post_plans.normalize_posts(spark, sf001).withColumn("selftext", F.nullif("selftext", F.lit("")))
    assert _rows(post_plans.posts_csv_round_trip(spark, sf001)) == _rows(written)
