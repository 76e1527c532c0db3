"""Cleaning, bucketizing and maintaining the score store.

The cleaning and bucketizing jobs form the report pipeline:
scores are deduplicated by timestamp (earliest run first), written sorted by
time, then aggregated into a dense hourly series with empty hours filled with
zeros and written as CSV.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import scores as ops
from tidemark.operators import timeseries as ts
from tidemark.schemas import SCORE_RUNS, SCORES, bucket_schema
from tidemark.sources import csv, fs, store, versioned
from tidemark.sources.tables import fresh_dir, read_table, table_path

FIFTEEN_MINUTES = dt.timedelta(minutes=15)


# ---------------------------------------------------------------- jobs


def refuse_same_paths(spark: SparkSession, *paths: str) -> None:
    """Raise unless all paths differ, so that no job overwrites what it reads or has written."""
    taken = set()
    for path in paths:
        if fs.qualified(spark, path) in taken:
            raise ValueError(f"path {path!r} is named twice; refusing to overwrite it")
        taken.add(fs.qualified(spark, path))


def write_cleaned(spark: SparkSession, scores: DataFrame, path: str) -> None:
    """Publish the cleaned scores, sorted by timestamp, as the next version of ``path``.

    Readers see the version before it until all rows are written, also after a stop.
    """
    versioned.commit(spark, path, ops.clean_scores(scores).orderBy("timestamp"))


def clean_job(spark: SparkSession, scores: DataFrame, input_path: str, output_path: str) -> None:
    """:func:`write_cleaned` for scores of ``input_path``, which must not be the output path as well."""
    refuse_same_paths(spark, input_path, output_path)
    write_cleaned(spark, scores, output_path)


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """The cleaned scores that were published last."""
    return versioned.read_current(spark, path, SCORES)


def write_buckets(buckets: DataFrame, path: str) -> None:
    """Publish a bucket table as the next version of ``path``, CSV files with a header sorted by bucket."""
    rows = buckets.orderBy("bucket")
    versioned.commit_files(buckets.sparkSession, path, lambda folder: csv.write_csv(rows, folder))


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """The buckets that were published last."""
    return csv.read_csv(spark, versioned.current_path(spark, path), bucket_schema())


def clean_and_bucketize_runs(
    spark: SparkSession, runs: DataFrame, cleaned_path: str, buckets_path: str, width: dt.timedelta = ts.HOUR
) -> DataFrame:
    """Clean ``runs``, publish them, bucketize them and publish the buckets; returns the buckets as written."""
    refuse_same_paths(spark, cleaned_path, buckets_path)
    write_cleaned(spark, runs, cleaned_path)
    write_buckets(ts.dense_buckets(read_cleaned(spark, cleaned_path), width), buckets_path)
    return read_buckets(spark, buckets_path)


def clean_and_bucketize_job(
    spark: SparkSession,
    input_path: str,
    cleaned_path: str,
    buckets_path: str,
    width: dt.timedelta = ts.HOUR,
) -> DataFrame:
    """:func:`clean_and_bucketize_runs` over the Parquet files at ``input_path``."""
    refuse_same_paths(spark, input_path, cleaned_path, buckets_path)
    runs = spark.read.schema(SCORE_RUNS).parquet(input_path)
    return clean_and_bucketize_runs(spark, runs, cleaned_path, buckets_path, width)


# ---------------------------------------------------------------- report queries


def cleaned_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned score table, computed lazily from the score store."""
    return ops.clean_scores(read_table(spark, data_dir, "score_runs"))


def clean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the score store and write it sorted by time; returns the written rows."""
    out = fresh_dir(spark, "clean_report")
    clean_job(spark, read_table(spark, data_dir, "score_runs"), table_path(data_dir, "score_runs"), out)
    return read_cleaned(spark, out)


def dedup_scores_by_post(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedup_by_post(read_table(spark, data_dir, "score_runs"))


def latest_scores_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.latest_by_post(read_table(spark, data_dir, "score_runs"))


def export_clean_scores_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cleaned scores as a CSV folder (header, time order) and read it back."""
    out = fresh_dir(spark, "export_clean_scores_csv")
    csv.write_csv(cleaned_scores(spark, data_dir).orderBy("timestamp"), out)
    return csv.read_csv(spark, out, SCORES)


def bucketize_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense hourly buckets of the cleaned scores, written as CSV and read back."""
    out = fresh_dir(spark, "bucketize_report")
    write_buckets(ts.dense_buckets(cleaned_scores(spark, data_dir)), out)
    return read_buckets(spark, out)


def bucketize_report_15min(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.dense_buckets(cleaned_scores(spark, data_dir), FIFTEEN_MINUTES)


def bucket_mean_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.bucket_mean_count(cleaned_scores(spark, data_dir))


def bucket_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.time_spine(cleaned_scores(spark, data_dir))


def gap_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.gap_buckets(cleaned_scores(spark, data_dir))


def clean_and_bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean-then-bucketize entry point over the stored score table."""
    out = fresh_dir(spark, "clean_and_bucketize")
    return clean_and_bucketize_job(
        spark, table_path(data_dir, "score_runs"), f"{out}/cleaned", f"{out}/buckets"
    )


def validate_score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows breaking a documented score range, written to a quarantine folder."""
    out = fresh_dir(spark, "validate_score_rows")
    bad = ops.invalid_rows(read_table(spark, data_dir, "score_runs"))
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def run_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.run_drift(read_table(spark, data_dir, "score_runs"))


def compact_score_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the score table into a store, compact it, and read the store.

    Readers see the store as it was before or after, never a partial rewrite.
    """
    root = fresh_dir(spark, "compact_score_store")
    store.import_store(spark, root, read_table(spark, data_dir, "score_runs"))
    compact_store(spark, root)
    return store.read_store(spark, root)


def compact_store(spark: SparkSession, root: str) -> None:
    """Rewrite the store at ``root`` without copies of ``(id, run_seq)``; runs appended meanwhile stay."""
    store.rewrite_store(spark, root, ops.compact_runs)


# ---------------------------------------------------------------- SQL statements
# Plain SQL statements of what the queries above return, over the tables
# registered as views under their names. Tests run them with DuckDB and compare.

_METRIC_LIST = ", ".join(
    ["flair", "tb_polarity", "tb_subjectivity", "vader_pos", "vader_neg", "vader_neu", "vader_compound"]
)
_NAN_AS_NULL = ", ".join(
    f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}"
    for m in ["flair", "tb_polarity", "tb_subjectivity", "vader_pos", "vader_neg", "vader_neu", "vader_compound"]
)

SCORES_WITHOUT_NAN_SQL = f"SELECT id, run_seq, timestamp, {_NAN_AS_NULL} FROM score_runs"

CLEANED_SCORES_SQL = f"""
SELECT timestamp, {_METRIC_LIST} FROM ({SCORES_WITHOUT_NAN_SQL})
QUALIFY row_number() OVER (PARTITION BY timestamp ORDER BY run_seq, id) = 1
"""

CLEAN_REPORT_SQL = CLEANED_SCORES_SQL

EXPORT_CLEAN_SCORES_CSV_SQL = CLEANED_SCORES_SQL

FIRST_RUN_PER_POST_SQL = f"""
SELECT id, run_seq, timestamp, {_METRIC_LIST} FROM ({SCORES_WITHOUT_NAN_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_seq) = 1
"""

LATEST_RUN_PER_POST_SQL = f"""
SELECT id, run_seq, timestamp, {_METRIC_LIST} FROM ({SCORES_WITHOUT_NAN_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_seq DESC) = 1
"""

_MEAN_COUNT = ", ".join(
    f"avg({m}) AS {m}_mean, count({m}) AS {m}_count"
    for m in ["flair", "tb_polarity", "tb_subjectivity", "vader_pos", "vader_neg", "vader_neu", "vader_compound"]
)
_FILLED = ", ".join(
    f"coalesce(o.{m}_mean, 0) AS {m}_mean, coalesce(o.{m}_count, 0) AS {m}_count"
    for m in ["flair", "tb_polarity", "tb_subjectivity", "vader_pos", "vader_neg", "vader_neu", "vader_compound"]
)


def _bucketing_sql(width: str) -> dict[str, str]:
    floor = f"time_bucket(INTERVAL {width}, timestamp, TIMESTAMP '1970-01-01')"
    observed = f"SELECT {floor} AS bucket, {_MEAN_COUNT} FROM ({CLEANED_SCORES_SQL}) GROUP BY 1"
    bounds = f"""
        SELECT time_bucket(INTERVAL {width}, min(timestamp), TIMESTAMP '1970-01-01') AS lo,
               CASE WHEN time_bucket(INTERVAL {width}, max(timestamp), TIMESTAMP '1970-01-01') = max(timestamp)
                    THEN max(timestamp)
                    ELSE time_bucket(INTERVAL {width}, max(timestamp), TIMESTAMP '1970-01-01') + INTERVAL {width}
               END AS hi
        FROM ({CLEANED_SCORES_SQL})"""
    spine = f"SELECT unnest(generate_series(lo, hi, INTERVAL {width})) AS bucket FROM ({bounds}) WHERE lo IS NOT NULL"
    dense = f"SELECT s.bucket, {_FILLED} FROM ({spine}) s LEFT JOIN ({observed}) o ON s.bucket = o.bucket"
    seen = f"SELECT DISTINCT {floor} AS bucket FROM ({CLEANED_SCORES_SQL})"
    gaps = f"SELECT bucket FROM ({spine}) WHERE bucket NOT IN (SELECT bucket FROM ({seen}))"
    return {"observed": observed, "spine": spine, "dense": dense, "gaps": gaps}


_HOURLY = _bucketing_sql("1 hour")

BUCKETIZE_REPORT_SQL = _HOURLY["dense"]
CLEAN_AND_BUCKETIZE_SQL = _HOURLY["dense"]
BUCKETIZE_REPORT_15MIN_SQL = _bucketing_sql("15 minute")["dense"]
BUCKET_MEAN_COUNT_SQL = _HOURLY["observed"]
BUCKET_SPINE_SQL = _HOURLY["spine"]
GAP_HOURS_SQL = _HOURLY["gaps"]

VALIDATE_SCORE_ROWS_SQL = """
SELECT id, run_seq, timestamp, reason FROM (
  SELECT id, run_seq, timestamp, CASE
    WHEN isnan(flair) OR isnan(tb_polarity) OR isnan(tb_subjectivity) OR isnan(vader_pos)
         OR isnan(vader_neg) OR isnan(vader_neu) OR isnan(vader_compound) THEN 'NaN metric'
    WHEN abs(flair) < 0.5 OR abs(flair) > 1 THEN 'flair magnitude outside [0.5, 1]'
    WHEN tb_polarity < -1 OR tb_polarity > 1 THEN 'tb_polarity outside [-1, 1]'
    WHEN vader_compound < -1 OR vader_compound > 1 THEN 'vader_compound outside [-1, 1]'
    WHEN tb_subjectivity < 0 OR tb_subjectivity > 1 THEN 'tb_subjectivity outside [0, 1]'
    WHEN vader_pos < 0 OR vader_pos > 1 THEN 'vader_pos outside [0, 1]'
    WHEN vader_neg < 0 OR vader_neg > 1 THEN 'vader_neg outside [0, 1]'
    WHEN vader_neu < 0 OR vader_neu > 1 THEN 'vader_neu outside [0, 1]'
    WHEN abs(vader_pos + vader_neg + vader_neu - 1) > 0.002 THEN 'valence shares do not sum to 1'
  END AS reason FROM score_runs)
WHERE reason IS NOT NULL
"""

RUN_DRIFT_SQL = f"""
WITH runs AS (
  SELECT id, run_seq, flair, tb_polarity, vader_compound FROM ({SCORES_WITHOUT_NAN_SQL})
  QUALIFY row_number() OVER (PARTITION BY id, run_seq) = 1),
pairs AS (
  SELECT run_seq AS from_run, lead(run_seq) OVER w AS to_run,
         abs(lead(flair) OVER w - flair) AS fd,
         abs(lead(tb_polarity) OVER w - tb_polarity) AS pd,
         abs(lead(vader_compound) OVER w - vader_compound) AS vd
  FROM runs WINDOW w AS (PARTITION BY id ORDER BY run_seq))
SELECT from_run, to_run, count(*) AS n_pairs,
       avg(fd) AS flair_mad, count(fd) AS flair_n,
       avg(pd) AS tb_polarity_mad, count(pd) AS tb_polarity_n,
       avg(vd) AS vader_compound_mad, count(vd) AS vader_compound_n
FROM pairs WHERE to_run IS NOT NULL GROUP BY 1, 2
"""

COMPACT_SCORE_STORE_SQL = """
SELECT * FROM score_runs QUALIFY row_number() OVER (PARTITION BY id, run_seq) = 1
"""
