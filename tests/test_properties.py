"""Laws the report queries must obey on the sample tables."""

import math
import os

from pyspark.sql import functions as F

from tidemark.operators import dashboard as dash
from tidemark.operators import scores as score_ops
from tidemark.operators import timeseries as ts
from tidemark.plans import dashboard as dash_plans
from tidemark.schemas import METRICS
from tidemark.sources.tables import read_table


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_bucket_counts_sum_to_non_null_values(spark, sf001):
    cleaned = score_ops.clean_scores(read_table(spark, sf001, "score_runs"))
    dense = ts.dense_buckets(cleaned)
    sums = dense.agg(*[F.sum(f"{m}_count").alias(m) for m in METRICS]).first()
    counts = cleaned.agg(*[F.count(m).alias(m) for m in METRICS]).first()
    assert sums.asDict() == counts.asDict()


def test_spine_has_no_holes(spark, sf001):
    cleaned = score_ops.clean_scores(read_table(spark, sf001, "score_runs"))
    hours = sorted(r["bucket"] for r in ts.time_spine(cleaned).collect())
    gaps = {(b - a).total_seconds() for a, b in zip(hours, hours[1:])}
    assert gaps == {3600.0}
    lo, hi = cleaned.agg(F.min("timestamp"), F.max("timestamp")).first()
    assert hours[0] <= lo and hours[-1] >= hi


def test_cleaning_is_idempotent_and_order_free(spark, sf001):
    runs = read_table(spark, sf001, "score_runs")
    once = score_ops.clean_scores(runs)
    again = score_ops.dedup_by_timestamp(
        once.withColumn("id", F.lit("x")).withColumn("run_seq", F.lit(1).cast("long"))
    )
    assert _sorted(once) == _sorted(again)
    shuffled = score_ops.clean_scores(runs.repartition(17, "id").sortWithinPartitions(F.rand(3)))
    assert _sorted(once) == _sorted(shuffled)


def test_post_dedup_and_compaction_are_idempotent(spark, sf001):
    runs = read_table(spark, sf001, "score_runs")
    first = score_ops.dedup_by_post(runs)
    assert _sorted(first) == _sorted(score_ops.dedup_by_post(first))
    compact = score_ops.compact_runs(runs)
    assert compact.count() == runs.select("id", "run_seq").distinct().count()
    assert compact.count() == score_ops.compact_runs(compact).count()


def test_panel_laws(spark, sf001):
    rows = dash_plans.dashboard_rows(spark, sf001)
    shares = dash.emotion_distribution(rows).agg(F.sum("share")).first()[0]
    assert math.isclose(shares, 1.0)
    corr = {(r["emotion"], r["x"], r["y"]): r["n"] for r in dash.model_pair_correlation(rows).collect()}
    bins = dash.model_pair_bins(rows).groupBy("emotion", "x", "y").agg(F.sum("n").alias("n")).collect()
    assert len(corr) == 3 * rows.select("emotion").distinct().count()
    assert {(r["emotion"], r["x"], r["y"]): r["n"] for r in bins} == {pair: n for pair, n in corr.items() if n}
    long = dash.emotion_profile_long(rows)
    wide = long.groupBy("emotion").pivot("model", ["flair", "tb_polarity", "vader_compound"]).agg(F.first("mean"))
    profile = dash.emotion_model_profile(rows).toDF("emotion", "flair", "tb_polarity", "vader_compound")
    assert _sorted(wide) == _sorted(profile)


def test_sample_is_reproducible_and_near_its_fraction(spark, sf001):
    rows = dash_plans.dashboard_rows(spark, sf001)
    a = _sorted(dash.sample_rows(rows, 0.05, seed=7).select("timestamp"))
    b = _sorted(dash.sample_rows(rows.repartition(13), 0.05, seed=7).select("timestamp"))
    assert a == b
    n = rows.count()
    assert abs(len(a) - 0.05 * n) <= 5 * math.sqrt(0.0475 * n) + 1


def test_sample_holds_each_emotion_within_its_bound(spark, data_root):
    rows = dash_plans.dashboard_rows(spark, os.path.join(data_root, "sf0.1"))
    total = {r["emotion"]: r["count"] for r in rows.groupBy("emotion").count().collect()}
    kept = {r["emotion"]: r["count"] for r in dash.sample_rows(rows, 0.05, seed=7).groupBy("emotion").count().collect()}
    for emotion, n in total.items():
        assert abs(kept.get(emotion, 0) - 0.05 * n) <= 5 * math.sqrt(0.0475 * n) + 1, emotion
