"""The dashboard refresh: panels over one labelled, range-filtered score table.

The dashboard reads the cleaned scores, labels each row with an emotion class
and keeps the chosen date range; every panel reads that same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import dashboard as ops
from tidemark.plans.score_store import CLEANED_SCORES_SQL, cleaned_scores
from tidemark.sources.tables import fresh_dir

# The range the report queries use: 2025-03-10 up to midnight at the start of 2025-04-20.
DEFAULT_START = dt.date(2025, 3, 10)
DEFAULT_END = dt.date(2025, 4, 20)


def labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.label_emotions(cleaned_scores(spark, data_dir))


def dashboard_rows(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return ops.filter_range(labelled_scores(spark, data_dir), start, end)


PANELS = {
    "daily_trend": ops.daily_trend,
    "emotion_distribution": ops.emotion_distribution,
    "hourly_heatmap": ops.hourly_heatmap,
    "emotion_model_profile": ops.emotion_model_profile,
    "emotion_profile_long": ops.emotion_profile_long,
    "model_pair_correlation": ops.model_pair_correlation,
    "model_pair_bins": ops.model_pair_bins,
    "top_positive": lambda rows: ops.top_rows(rows, 3, highest=True),
    "top_negative": lambda rows: ops.top_rows(rows, 3, highest=False),
}


def refresh_dashboard(
    spark: SparkSession, labelled: DataFrame, start, end, out_dir: str
) -> dict[str, str]:
    """Compute every panel for one range and write each as Parquet under ``out_dir``.

    The filtered rows are written once to ``out_dir/rows`` and every panel reads
    that table, so the range filter and labelling run once and the panels do
    not depend on a long lineage. Returns panel name to written path.
    """
    rows_path = f"{out_dir}/rows"
    ops.filter_range(labelled, start, end).write.mode("overwrite").parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    written = {"rows": rows_path}
    for name, panel in PANELS.items():
        path = f"{out_dir}/{name}"
        panel(rows).write.mode("overwrite").parquet(path)
        written[name] = path
    return written


# ---------------------------------------------------------------- report queries


def label_emotions(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_scores(spark, data_dir)


def score_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.time_bounds(cleaned_scores(spark, data_dir))


def filter_score_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard_rows(spark, data_dir)


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_trend(dashboard_rows(spark, data_dir))


def emotion_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.emotion_distribution(dashboard_rows(spark, data_dir))


def hourly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.hourly_heatmap(dashboard_rows(spark, data_dir))


def emotion_model_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.emotion_model_profile(dashboard_rows(spark, data_dir))


def emotion_profile_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.emotion_profile_long(dashboard_rows(spark, data_dir))


def model_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.model_pair_correlation(dashboard_rows(spark, data_dir))


def model_pair_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.model_pair_bins(dashboard_rows(spark, data_dir))


def top_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_rows(dashboard_rows(spark, data_dir), 3, highest=True)


def top_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_rows(dashboard_rows(spark, data_dir), 3, highest=False)


def model_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ops.sample_rows(dashboard_rows(spark, data_dir), 0.05, seed=7)
    return rows.select("timestamp", "flair", "tb_polarity", "vader_compound", "emotion")


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every panel for the default range; one row per panel with its row count."""
    out = fresh_dir(spark, "dashboard_tables")
    written = refresh_dashboard(spark, labelled_scores(spark, data_dir), DEFAULT_START, DEFAULT_END, out)
    counts = [(name, spark.read.parquet(path).count(), path) for name, path in written.items()]
    return spark.createDataFrame(counts, "panel string, n_rows long, path string")


# ---------------------------------------------------------------- SQL statements
# Plain SQL statements of what the panel queries return, over the tables
# registered as views under their names; tests compare them with DuckDB.

LABEL_EMOTIONS_SQL = f"""
SELECT *, CASE WHEN flair >= 0.9 THEN 'Very Positive' WHEN flair >= 0.5 THEN 'Positive'
               WHEN flair <= -0.9 THEN 'Very Negative' WHEN flair <= -0.5 THEN 'Negative'
               ELSE 'Neutral' END AS emotion
FROM ({CLEANED_SCORES_SQL})
"""

SCORE_TIME_BOUNDS_SQL = f"SELECT min(timestamp) AS first_ts, max(timestamp) AS last_ts FROM ({CLEANED_SCORES_SQL})"

FILTER_SCORE_WINDOW_SQL = f"""
SELECT * FROM ({LABEL_EMOTIONS_SQL})
WHERE timestamp >= TIMESTAMP '2025-03-10 00:00:00' AND timestamp <= TIMESTAMP '2025-04-20 00:00:00'
"""

_ROWS = f"({FILTER_SCORE_WINDOW_SQL})"
_M = ["flair", "tb_polarity", "tb_subjectivity", "vader_pos", "vader_neg", "vader_neu", "vader_compound"]

DAILY_TREND_SQL = f"""
WITH d AS (SELECT CAST(timestamp AS DATE) AS date, {", ".join(f"avg({m}) AS {m}_mean" for m in _M)}
           FROM {_ROWS} GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(CAST(timestamp AS DATE)), max(CAST(timestamp AS DATE)), INTERVAL 1 day)) AS DATE) AS date
      FROM {_ROWS} HAVING count(*) > 0)
SELECT s.date, {", ".join(f"d.{m}_mean" for m in _M)} FROM s LEFT JOIN d ON s.date = d.date
"""

EMOTION_DISTRIBUTION_SQL = f"""
SELECT emotion, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       row_number() OVER (ORDER BY count(*) DESC, emotion) AS rank
FROM {_ROWS} GROUP BY emotion
"""

HOURLY_HEATMAP_SQL = f"""
SELECT CAST(timestamp AS DATE) AS date,
       {", ".join(f"avg(flair) FILTER (WHERE hour(timestamp) = {h}) AS h{h:02d}" for h in range(24))}
FROM {_ROWS} WHERE flair IS NOT NULL GROUP BY 1
"""

EMOTION_MODEL_PROFILE_SQL = f"""
SELECT emotion, avg(flair) AS flair_mean, avg(tb_polarity) AS tb_polarity_mean,
       avg(vader_compound) AS vader_compound_mean
FROM {_ROWS} GROUP BY emotion
"""

EMOTION_PROFILE_LONG_SQL = f"""
SELECT emotion, 'flair' AS model, avg(flair) AS mean FROM {_ROWS} GROUP BY emotion
UNION ALL SELECT emotion, 'tb_polarity', avg(tb_polarity) FROM {_ROWS} GROUP BY emotion
UNION ALL SELECT emotion, 'vader_compound', avg(vader_compound) FROM {_ROWS} GROUP BY emotion
"""

_PAIRS_LONG = " UNION ALL ".join(
    f"SELECT emotion, '{x}' AS x, '{y}' AS y, CASE WHEN {y} IS NOT NULL THEN {x} END AS xv, "
    f"CASE WHEN {x} IS NOT NULL THEN {y} END AS yv FROM {_ROWS}"
    for x, y in [("flair", "tb_polarity"), ("flair", "vader_compound"), ("tb_polarity", "vader_compound")]
)

MODEL_PAIR_CORRELATION_SQL = f"""
SELECT emotion, x, y, count(xv) AS n,
       CASE WHEN count(xv) < 2 OR stddev_samp(xv) = 0 OR stddev_samp(yv) = 0 THEN NULL
            ELSE corr(xv, yv) END AS r
FROM ({_PAIRS_LONG}) GROUP BY 1, 2, 3
"""

MODEL_PAIR_BINS_SQL = f"""
SELECT emotion, x, y, CAST(least(floor((xv + 1) / 0.1), 19) AS INTEGER) AS x_bin,
       CAST(least(floor((yv + 1) / 0.1), 19) AS INTEGER) AS y_bin, count(*) AS n
FROM ({_PAIRS_LONG}) WHERE xv BETWEEN -1 AND 1 AND yv BETWEEN -1 AND 1 GROUP BY 1, 2, 3, 4, 5
"""

TOP_POSITIVE_SQL = f"""
SELECT row_number() OVER (ORDER BY flair DESC, timestamp) AS rank, timestamp, flair, emotion
FROM {_ROWS} WHERE flair IS NOT NULL ORDER BY flair DESC, timestamp LIMIT 3
"""

TOP_NEGATIVE_SQL = f"""
SELECT row_number() OVER (ORDER BY flair, timestamp) AS rank, timestamp, flair, emotion
FROM {_ROWS} WHERE flair IS NOT NULL ORDER BY flair, timestamp LIMIT 3
"""

EMOTION_COUNTS_SQL = f"SELECT emotion, count(*) AS n FROM ({LABEL_EMOTIONS_SQL}) GROUP BY emotion"
