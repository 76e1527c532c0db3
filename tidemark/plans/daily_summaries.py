"""Dashboard and hourly buckets from stored summaries of days.

Each scoring run is folded in as it arrives. Only the days that it touches are
written anew: their cleaned rows, which decide between runs, and the sums, moments
and extremes taken from them. Panels for any range of whole days then read a few
rows per day and no scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dashboard as panels
from tidemark.operators import scores as score_ops
from tidemark.operators import summaries as ops
from tidemark.schemas import SCORE_RUNS
from tidemark.sources import day_tables

_SUMMARIES = {
    "hours": (ops.HOURS, ops.hour_sums),
    "pairs": (ops.PAIRS, ops.pair_moments),
    "tops": (ops.TOPS, ops.day_tops),
}


def add_scores(spark: SparkSession, root: str, runs: DataFrame) -> None:
    """Fold rows of one or more scoring runs into the summaries at ``root``.

    Runs may arrive in any order and more than once. If another job changes one
    of the same days meanwhile, the days are computed anew from its result.
    """
    runs = score_ops.with_nan_as_null(runs)
    day = F.to_date("timestamp").alias("day")
    days = [row["day"] for row in runs.select(day).distinct().collect()]
    published = not days
    while not published:
        held = day_tables.versions(spark, root)
        known = day_tables.read_days(spark, root, "rows", SCORE_RUNS, held, days).drop("day")
        cleaned = score_ops.earliest_by_timestamp(known.unionByName(runs))
        version = day_tables.new_version()
        day_tables.write_version(root, "rows", version, cleaned.select("*", day))
        rows = panels.label_emotions(day_tables.read_version(spark, root, "rows", SCORE_RUNS, version).drop("day"))
        for table, (_, summarise) in _SUMMARIES.items():
            day_tables.write_version(root, table, version, summarise(rows))
        published = day_tables.publish(spark, root, version, days, held)


def _tables(spark: SparkSession, root: str, first: dt.date | None, last: dt.date | None) -> dict[str, DataFrame]:
    held = {
        day: version
        for day, version in day_tables.versions(spark, root).items()
        if (first is None or day >= str(first)) and (last is None or day <= str(last))
    }
    return {table: day_tables.read_days(spark, root, table, schema, held) for table, (schema, _) in _SUMMARIES.items()}


def dashboard_panels(
    spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None
) -> dict[str, DataFrame]:
    """Every panel over the whole days from ``first`` to ``last``, by name."""
    stored = _tables(spark, root, first, last)
    hours = stored["hours"]
    return {
        "daily_trend": ops.daily_trend(hours),
        "emotion_distribution": ops.emotion_distribution(hours),
        "hourly_heatmap": ops.hourly_heatmap(hours),
        "emotion_model_profile": ops.emotion_model_profile(hours),
        "model_pair_correlation": ops.model_pair_correlation(stored["pairs"]),
        "top_positive": panels.top_rows(stored["tops"], ops.TOP, highest=True),
        "top_negative": panels.top_rows(stored["tops"], ops.TOP, highest=False),
    }


def hourly_buckets(spark: SparkSession, root: str) -> DataFrame:
    """The dense hourly series of all cleaned scores, from the stored sums."""
    return ops.hourly_buckets(_tables(spark, root, None, None)["hours"])


#: Columns that identify a panel's rows.
_KEYS = {
    "daily_trend": ["date"],
    "emotion_distribution": ["emotion"],
    "hourly_heatmap": ["date"],
    "emotion_model_profile": ["emotion"],
    "model_pair_correlation": ["emotion", "x", "y"],
    "top_positive": ["rank"],
    "top_negative": ["rank"],
}


def panel_values(tables: dict[str, DataFrame]) -> DataFrame:
    """All numbers of several panels as rows (panel, item, measure, value), nulls left out."""
    parts = []
    for name, table in tables.items():
        keys = _KEYS[name]
        numbers = [c for c, kind in table.dtypes if c not in keys and kind in ("double", "bigint")]
        cells = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numbers])
        item = F.concat_ws("/", *[F.col(key).cast("string") for key in keys])
        parts.append(table.select(F.lit(name).alias("panel"), item.alias("item"), F.inline(cells)))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.where(F.col("value").isNotNull())
