"""Fixed-width time buckets: per-bucket aggregates, the dense spine and gap filling.

Buckets are left-closed ``[start, start + width)`` and anchored at the Unix
epoch, so any fixed width (an hour, fifteen minutes, a day) lines up the same
way in the aggregates and in the spine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import (
    ceil_time,
    epoch_micros,
    floor_time,
    from_epoch_micros,
    width_micros,
)
from tidemark.schemas import METRICS

HOUR = dt.timedelta(hours=1)

# Spine buckets generated per array in the first level of the two-level expansion.
_SPINE_CHUNK = 4096


def mean_count_aggs(metrics=METRICS) -> list:
    """``<m>_mean`` (mean of non-null values) and ``<m>_count`` (their number) per metric."""
    aggs = []
    for m in metrics:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.count(m).alias(f"{m}_count")]
    return aggs


def bucket_mean_count(
    scores: DataFrame,
    width: dt.timedelta = HOUR,
    time_col: str = "timestamp",
    metrics=METRICS,
    keys=(),
) -> DataFrame:
    """Mean and non-null count of each metric per observed bucket (and optional keys).

    Only buckets holding at least one row appear; a metric with no values there
    has a null mean and a count of 0.
    """
    bucket = floor_time(time_col, width).alias("bucket")
    return scores.groupBy(*keys, bucket).agg(*mean_count_aggs(metrics))


def _spine_between(bounds: DataFrame, width: dt.timedelta) -> DataFrame:
    """Expand a one-row frame of ``lo``/``hi`` epoch microseconds into bucket starts."""
    w = width_micros(width)
    bounds = bounds.where(F.col("lo").isNotNull())
    n = ((F.col("hi") - F.col("lo")) / F.lit(w)).cast("long")  # index of the last bucket
    chunks = bounds.select(
        "lo",
        n.alias("n"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor(n / _SPINE_CHUNK).cast("long"))).alias("c"),
    )
    first = F.col("c") * _SPINE_CHUNK
    last = F.least(first + _SPINE_CHUNK - 1, F.col("n"))
    idx = chunks.select("lo", F.explode(F.sequence(first, last)).alias("i"))
    return idx.select(from_epoch_micros(F.col("lo") + F.col("i") * F.lit(w)).alias("bucket"))


def time_spine(scores: DataFrame, width: dt.timedelta = HOUR, time_col: str = "timestamp") -> DataFrame:
    """Every bucket start from floor(min) to ceil(max) of ``time_col``, both included.

    The last bucket is ceil(max): max itself when it lies on a bucket start,
    else the next start, so it is empty unless max is on a boundary. Empty input
    gives no rows. The bounds come from one global min/max aggregate; the spine
    is expanded in two levels (chunks, then buckets) so no single array grows
    with the length of the span.
    """
    bounds = scores.agg(
        epoch_micros(floor_time(F.min(time_col), width)).alias("lo"),
        epoch_micros(ceil_time(F.max(time_col), width)).alias("hi"),
    )
    return _spine_between(bounds, width)


def zero_fill(df: DataFrame, metrics=METRICS) -> DataFrame:
    """Null means and counts of the given metrics become 0."""
    cols = [f"{m}_mean" for m in metrics] + [f"{m}_count" for m in metrics]
    return df.fillna(0, subset=cols)


def dense_buckets(
    scores: DataFrame,
    width: dt.timedelta = HOUR,
    time_col: str = "timestamp",
    metrics=METRICS,
    fill: bool = True,
) -> DataFrame:
    """The dense bucket series: one row per spine bucket with per-metric mean and count.

    Empty buckets hold mean 0 and count 0 (``fill=False`` leaves the means null).
    Counts are per metric, never a row count, so they sum to the number of
    non-null values of each metric. The spine's bounds are taken from the
    per-bucket aggregate (which also keeps each bucket's latest time), so the
    scores are read once.
    """
    bucket = floor_time(time_col, width).alias("bucket")
    observed = scores.groupBy(bucket).agg(*mean_count_aggs(metrics), F.max(time_col).alias("_last"))
    return fill_gaps(observed, width, metrics, fill)


def fill_gaps(observed: DataFrame, width: dt.timedelta, metrics=METRICS, fill: bool = True) -> DataFrame:
    """The dense series of ``observed`` buckets, whose ``_last`` is the latest time in each."""
    bounds = observed.agg(
        epoch_micros(F.min("bucket")).alias("lo"),
        epoch_micros(ceil_time(F.max("_last"), width)).alias("hi"),
    )
    cols = ["bucket"]
    for m in metrics:
        cols += [f"{m}_mean", f"{m}_count"]
    dense = _spine_between(bounds, width).join(observed.select(*cols), "bucket", "left")
    if fill:
        return zero_fill(dense, metrics)
    return dense.fillna(0, subset=[f"{m}_count" for m in metrics])


def gap_buckets(scores: DataFrame, width: dt.timedelta = HOUR, time_col: str = "timestamp") -> DataFrame:
    """Spine buckets that hold no row at all."""
    seen = scores.select(floor_time(time_col, width).alias("bucket"))
    return time_spine(scores, width, time_col).join(seen, "bucket", "left_anti")
