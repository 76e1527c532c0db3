"""Hand-built cases for the pipeline's non-standard semantics."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidemark.operators import dashboard as dash
from tidemark.operators import feed as feed_ops
from tidemark.operators import posts as post_ops
from tidemark.operators import scores as score_ops
from tidemark.operators import timeseries as ts
from tidemark.plans import posts as post_plans
from tidemark.plans import score_store
from tidemark.plans.score_store import clean_job
from tidemark.plans.scoring import score_posts_job
from tidemark.functions.time import from_epoch_seconds
from tidemark.schemas import FEED_LINES, METRICS, SCORE_RUNS, SUBMISSIONS
from tidemark.sources.tables import read_dumps

T = dt.datetime


def score_rows(spark, rows):
    """Rows of (id, run_seq, timestamp, flair); other metrics get fixed values."""
    full = [(i, r, t, f, 0.1, 0.5, 0.2, 0.1, 0.7, 0.3) for i, r, t, f in rows]
    return spark.createDataFrame(full, SCORE_RUNS)


def post_rows(spark, rows):
    """Rows of (id, title, selftext, created_utc, subreddit, retrieved_utc)."""
    full = [
        (i, sub, title, body, f"u/{i}", "someone", 1, created, 0, f"/p/{i}", None, seen)
        for i, title, body, created, sub, seen in rows
    ]
    return spark.createDataFrame(full, SUBMISSIONS)


def test_title_only_posts_are_dropped(spark):
    posts = post_rows(
        spark,
        [("a", "T", None, 0.0, "c", 1.0), ("b", "T", "", 0.0, "c", 1.0), ("c", "T", "NA", 0.0, "c", 1.0)],
    ).withColumn("publish_date", post_ops.publish_date())
    kept = {r["id"]: r["text"] for r in post_ops.post_text(posts).collect()}
    assert kept == {"c": "T NA"}


def test_text_is_stripped_of_unicode_space_and_line_feeds(spark):
    posts = post_rows(spark, [("a", "\tHi", "a\nb\r", 0.0, "c", 1.0)]).withColumn(
        "publish_date", post_ops.publish_date()
    )
    assert post_ops.post_text(posts).first()["text"] == "Hi a b"
    nbsp = post_rows(spark, [("b", " 　x", "y ", 0.0, "c", 1.0)]).withColumn(
        "publish_date", post_ops.publish_date()
    )
    assert post_ops.post_text(nbsp).first()["text"] == "x y"


def test_epoch_zero_is_utc_midnight(spark):
    posts = post_rows(spark, [("a", "T", "b", 0.0, "c", 1.0)])
    row = post_ops.normalize_posts(posts).first()
    assert row["publish_date"] == T(1970, 1, 1, 0, 0, 0)
    assert row["author"] == "someone" and row["selftext"] == "b"


def test_missing_author_and_body_are_defaulted(spark):
    raw = [("a", "c", "T", None, "u", None, 1, 5.0, 0, "/p", None, 1.0)]
    row = post_ops.normalize_posts(spark.createDataFrame(raw, SUBMISSIONS)).first()
    assert row["author"] == "None" and row["selftext"] == "" and row["flair"] is None


def test_dedup_by_timestamp_keeps_earliest_run(spark):
    t = T(2025, 3, 1, 10, 0, 0)
    cleaned = score_ops.clean_scores(score_rows(spark, [("x", 2, t, 0.9), ("y", 1, t, -0.7)])).collect()
    assert len(cleaned) == 1 and cleaned[0]["flair"] == -0.7


def test_clean_refuses_to_overwrite_its_input(spark, scratch):
    path = f"{scratch}/store"
    score_rows(spark, [("x", 1, T(2025, 3, 1), 0.9)]).write.parquet(path)
    with pytest.raises(ValueError):
        clean_job(spark, spark.read.parquet(path), path, path + "/")
    assert spark.read.parquet(path).count() == 1


@pytest.mark.parametrize(
    "times,expected",
    [
        ((T(2025, 3, 1, 10, 15), T(2025, 3, 1, 12, 30)), [10, 11, 12, 13]),
        ((T(2025, 3, 1, 10, 15), T(2025, 3, 1, 12, 0)), [10, 11, 12]),
    ],
)
def test_spine_ends_at_the_ceiling_of_the_last_time(spark, times, expected):
    scores = score_ops.clean_scores(score_rows(spark, [(str(i), 1, t, 0.6) for i, t in enumerate(times)]))
    hours = sorted(r["bucket"].hour for r in ts.dense_buckets(scores).collect())
    assert hours == expected


def test_bucket_mean_ignores_nulls_and_counts_values(spark):
    rows = [("a", 1, T(2025, 3, 1, 10, 5), 0.8), ("b", 1, T(2025, 3, 1, 10, 6), None)]
    row = ts.dense_buckets(score_ops.clean_scores(score_rows(spark, rows))).first()
    assert row["flair_mean"] == 0.8 and row["flair_count"] == 1 and row["tb_polarity_count"] == 2


def test_empty_gap_is_zero_and_empty_input_has_no_buckets(spark):
    rows = [("a", 1, T(2025, 3, 1, 10, 5), 0.8), ("b", 1, T(2025, 3, 1, 12, 5), 0.6)]
    dense = {r["bucket"].hour: r for r in ts.dense_buckets(score_ops.clean_scores(score_rows(spark, rows))).collect()}
    assert dense[11]["flair_mean"] == 0 and dense[11]["flair_count"] == 0
    assert ts.dense_buckets(score_ops.clean_scores(score_rows(spark, []))).count() == 0


def test_emotion_thresholds(spark):
    values = [0.9, 0.5, 0.49, -0.5, -0.9, None, float("nan")]
    rows = [(str(i), 1, T(2025, 3, 1, 0, 0, i), v) for i, v in enumerate(values)]
    labelled = dash.label_emotions(score_rows(spark, rows)).orderBy("timestamp").collect()
    assert [r["emotion"] for r in labelled] == [
        "Very Positive", "Positive", "Neutral", "Negative", "Very Negative", "Neutral", "Neutral"
    ]


def test_date_end_bound_means_midnight(spark):
    rows = [("a", 1, T(2024, 1, 2, 0, 0), 0.6), ("b", 1, T(2024, 1, 2, 9, 0), 0.6)]
    kept = dash.filter_range(score_rows(spark, rows), dt.date(2024, 1, 1), dt.date(2024, 1, 2)).collect()
    assert [r["timestamp"] for r in kept] == [T(2024, 1, 2, 0, 0)]
    whole = dash.filter_range(score_rows(spark, rows), dt.date(2024, 1, 1), dt.date(2024, 1, 2), whole_end_day=True)
    assert whole.count() == 2


def test_daily_trend_keeps_empty_days_as_null(spark):
    rows = [("a", 1, T(2024, 1, 1, 5), 0.6), ("b", 1, T(2024, 1, 3, 5), 0.8)]
    days = {r["date"].day: r["flair_mean"] for r in dash.daily_trend(score_rows(spark, rows)).collect()}
    assert days == {1: 0.6, 2: None, 3: 0.8}


def test_heatmap_always_has_24_hour_columns(spark):
    rows = dash.label_emotions(score_rows(spark, [("a", 1, T(2024, 1, 1, 5, 30), 0.6)]))
    out = dash.hourly_heatmap(rows).collect()
    assert len(out) == 1 and len(out[0]) == 25
    assert out[0]["h05"] == 0.6 and sum(v is None for v in out[0][1:]) == 23


def test_cap_applies_before_the_window(spark, scratch):
    rows = [
        ("p1", "T", "b", T(2025, 4, 30).timestamp(), "c", 1.0),
        ("p2", "T", "b", T(2025, 4, 29, 12).timestamp(), "c", 1.0),
        ("p3", "T", "b", T(2025, 4, 23, 12).timestamp(), "c", 1.0),
    ]
    subs = post_rows(spark, rows)
    got = post_plans.collect_job(
        spark, subs, f"{scratch}/posts", "c", T(2025, 4, 23), T(2025, 4, 24), limit=2
    )
    assert got.posts.count() == 0 and not got.wrote
    summary = got.summary.first()
    assert summary["n_posts"] == 0 and summary["first_publish"] is None


def test_malformed_line_is_rejected_and_missing_classifier_nulls_flair(spark, lexicon, modifiers):
    # Made-up feed lines; the second is deliberately truncated JSON.
    lines = spark.createDataFrame(
        [
            (1, "f", T(2025, 3, 1), '{"id": "a", "title": "great", "selftext": "x", "created_utc": 1.0}'),
            (2, "f", T(2025, 3, 1), '{"id": "b", "created_utc": '),
        ],
        FEED_LINES,
    )
    parsed = feed_ops.parse_feed_lines(lines)
    assert [r["line_id"] for r in feed_ops.rejected_lines(parsed).collect()] == [2]
    texts = spark.createDataFrame([("a", T(2025, 3, 1), "great day")], "id string, timestamp timestamp_ntz, text string")
    scored = score_posts_job(texts, None, lexicon, modifiers).collect()
    assert scored[0]["flair"] is None and scored[0]["tb_polarity"] is not None


def test_top_rows_break_ties_by_time_and_skip_nulls(spark):
    rows = [(str(i), 1, T(2024, 1, 1, i), 0.7) for i in range(4)] + [("n", 1, T(2024, 1, 1, 9), None)]
    labelled = dash.label_emotions(score_rows(spark, rows))
    for highest in (True, False):
        top = dash.top_rows(labelled, 3, highest).orderBy("rank").collect()
        assert [r["timestamp"].hour for r in top] == [0, 1, 2]
        assert [r["rank"] for r in top] == [1, 2, 3]


def test_nan_is_null_after_cleaning(spark):
    rows = [("a", 1, T(2024, 1, 1), float("nan"))]
    cleaned = score_ops.clean_scores(score_rows(spark, rows)).first()
    assert cleaned["flair"] is None
    assert not any(isinstance(cleaned[m], float) and math.isnan(cleaned[m]) for m in METRICS)


def test_publish_time_in_another_zone(spark):
    row = spark.range(1).select(
        from_epoch_seconds(F.lit(0.0), "America/New_York").alias("ny"), from_epoch_seconds(F.lit(0.0)).alias("utc")
    ).first()
    assert row["utc"] == T(1970, 1, 1) and row["ny"] == T(1969, 12, 31, 19, 0)


def test_json_dumps_read_with_declared_schema(spark, scratch):
    path = f"{scratch}/dump.json"
    # Made-up dump records; the second is deliberately broken JSON.
    with open(path, "w") as out:
        out.write('{"id": "a", "subreddit": "c", "title": "t", "created_utc": 5.0, "retrieved_utc": 9.0}\n')
        out.write('{"id": "b", "subreddit": \n')
    rows = read_dumps(spark, path, "json").collect()
    assert len(rows) == 2 and rows[0]["id"] == "a" and rows[0]["score"] is None and rows[1]["id"] is None


def test_exported_scores_drop_id_and_run(spark):
    cleaned = score_ops.project_scores(score_rows(spark, [("a", 1, T(2024, 1, 1), 0.6)]))
    assert cleaned.columns == ["timestamp", *METRICS]


def test_no_cap_keeps_older_posts_and_title_only_option(spark, scratch):
    rows = [
        ("p1", "T", "b", T(2025, 4, 30).timestamp(), "c", 1.0),
        ("p2", "T", "b", T(2025, 4, 29, 12).timestamp(), "c", 1.0),
        ("p3", "Only a title", None, T(2025, 4, 23, 12).timestamp(), "c", 1.0),
    ]
    got = post_plans.collect_job(
        spark, post_rows(spark, rows), f"{scratch}/posts", "C", T(2025, 4, 23), T(2025, 4, 24), limit=None
    )
    assert [r["id"] for r in got.posts.collect()] == ["p3"] and got.wrote
    dated = post_rows(spark, rows).withColumn("publish_date", post_ops.publish_date())
    assert post_ops.post_text(dated).count() == 2
    titled = {r["id"]: r["text"] for r in post_ops.post_text(dated, keep_title_only=True).collect()}
    assert titled["p3"] == "Only a title"


def test_unfilled_buckets_keep_null_means(spark):
    rows = [("a", 1, T(2025, 3, 1, 10, 5), 0.8), ("b", 1, T(2025, 3, 1, 12, 5), 0.6)]
    dense = {r["bucket"].hour: r for r in ts.dense_buckets(score_ops.clean_scores(score_rows(spark, rows)), fill=False).collect()}
    assert dense[11]["flair_mean"] is None and dense[11]["flair_count"] == 0


def test_feed_lines_with_more_than_one_value_are_set_aside(spark):
    """Made-up feed lines: only a line that is one object and nothing else is a post."""
    post = '{"id": "a1", "created_utc": 1.0, "x": 1, "x": 2}'
    lines = [post, f" {post} ", f"{post} trailing", f"{post}]", f"{post} {post}", f"{post}, {post}", f"[{post}]", f"{post}}}"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    df = df.selectExpr("line_id", "'f' source_file", "timestamp_ntz'2025-01-01' received_at", "line")
    parsed = feed_ops.parse_feed_lines(df)
    assert sorted(r["line_id"] for r in feed_ops.accepted_lines(parsed).select("line_id").collect()) == [0, 1]
    plan = feed_ops.accepted_lines(parsed)._jdf.queryExecution().optimizedPlan().toString()
    assert not any("parseJson" in line for line in plan.splitlines() if "Filter" in line)


def test_a_lexicon_without_polarity_leaves_valence_scores(spark, lexicon, modifiers):
    texts = spark.createDataFrame([("a", "a great day")], "id string, text string").withColumn(
        "timestamp", F.lit("2025-01-01").cast("timestamp_ntz")
    )
    whole = score_posts_job(texts, None, lexicon, modifiers).first()
    part = score_posts_job(texts, None, lexicon.drop("polarity"), modifiers).first()
    assert part["tb_polarity"] is None and part["tb_subjectivity"] is None
    assert part["vader_compound"] == whole["vader_compound"] > 0


def test_outputs_of_one_job_need_different_paths(spark, scratch):
    with pytest.raises(ValueError):
        score_store.clean_and_bucketize_job(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/out/")
