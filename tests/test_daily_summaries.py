"""Panels and buckets from stored summaries equal those computed from all scores."""

import datetime as dt
import random


from tidemark.operators import dashboard as panels
from tidemark.operators import scores as score_ops
from tidemark.operators import timeseries as ts
from tidemark.plans import daily_summaries
from tidemark.schemas import METRICS, SCORE_RUNS
from tidemark.sources import day_tables

FULL = {
    "daily_trend": panels.daily_trend,
    "emotion_distribution": panels.emotion_distribution,
    "hourly_heatmap": panels.hourly_heatmap,
    "emotion_model_profile": panels.emotion_model_profile,
    "model_pair_correlation": panels.model_pair_correlation,
    "top_positive": lambda rows: panels.top_rows(rows, 3, highest=True),
    "top_negative": lambda rows: panels.top_rows(rows, 3, highest=False),
}


def made_up_runs(n):
    """Scores of six days in three runs, many in the same second, with nulls, NaN and constant columns."""
    rng = random.Random(11)
    rows = []
    for i in range(n):
        day, second = rng.choice([1, 2, 3, 7, 8, 9]), rng.randrange(300) * 240
        values = [rng.choice([None, float("nan"), 0.95, 0.6, -0.7, -0.99]), *(rng.uniform(-1, 1) for _ in METRICS[1:])]
        values[1] = 0.25 if day == 9 else values[1]
        rows.append((f"p{i}", rng.randint(1, 3), dt.datetime(2025, 3, day) + dt.timedelta(seconds=second), *values))
    return rows


def values(table):
    def rounded(value):
        return round(value, 9) if isinstance(value, float) else value

    return sorted((tuple(map(rounded, row)) for row in table.collect()), key=repr)


def test_panels_and_buckets_equal_a_full_computation(spark, scratch):
    runs = spark.createDataFrame(made_up_runs(900), SCORE_RUNS)
    for run in (2, 1, 3, 1):
        daily_summaries.add_scores(spark, scratch, runs.where(f"run_seq = {run}"))
    daily_summaries.add_scores(spark, scratch, runs.limit(0))
    labelled = panels.label_emotions(score_ops.clean_scores(runs))
    for first, last in ((None, None), (dt.date(2025, 3, 2), dt.date(2025, 3, 8)), (dt.date(2025, 3, 9), None), (dt.date(2026, 1, 1), None)):
        rows = labelled
        if first:
            rows = rows.where(f"timestamp >= '{first}'")
        if last:
            rows = rows.where(f"timestamp < '{last + dt.timedelta(days=1)}'")
        found = daily_summaries.dashboard_panels(spark, scratch, first, last)
        for name, panel in FULL.items():
            full = panel(rows)
            assert found[name].columns == full.columns
            assert values(found[name]) == values(full), (name, first)
    assert values(daily_summaries.hourly_buckets(spark, scratch)) == values(ts.dense_buckets(labelled))


def test_a_run_leaves_the_files_of_other_days_alone(spark, scratch):
    runs = spark.createDataFrame(made_up_runs(60), SCORE_RUNS)
    daily_summaries.add_scores(spark, scratch, runs)
    before = day_tables.versions(spark, scratch)
    daily_summaries.add_scores(spark, scratch, runs.where("to_date(timestamp) = '2025-03-02'"))
    after = day_tables.versions(spark, scratch)
    assert {day for day in after if after[day] != before[day]} == {"2025-03-02"}
    one = day_tables.read_days(spark, scratch, "rows", SCORE_RUNS, after, [dt.date(2025, 3, 7)])
    assert one.count() > 0
    assert day_tables.publish(spark, scratch, "v0", [dt.date(2025, 3, 2)], before) is False


def test_an_empty_store_gives_empty_panels(spark, scratch):
    found = daily_summaries.dashboard_panels(spark, scratch)
    assert {name: table.count() for name, table in found.items()} == dict.fromkeys(FULL, 0)
    assert daily_summaries.hourly_buckets(spark, scratch).count() == 0
