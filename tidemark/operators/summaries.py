"""Sums of scores by day from which the dashboard's panels can be put together.

Means, counts, correlations and extremes of any range of whole days follow from
the sums, moments and extremes of its days. The functions that build panels return
the same columns as those of :mod:`tidemark.operators.dashboard`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import dashboard as panels
from tidemark.operators import timeseries as ts
from tidemark.schemas import HEADLINE, METRICS

TOP = 3

_D, _L, _S = T.DoubleType(), T.LongType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(*field) for field in fields])


HOURS = _schema(
    ("hour", T.IntegerType()),
    ("emotion", _S),
    ("n", _L),
    ("last", T.TimestampNTZType()),
    *((f"{m}_{part}", kind) for m in METRICS for part, kind in (("sum", _D), ("count", _L))),
)
MOMENTS = ("mean_x", "mean_y", "square_x", "square_y", "product", "min_x", "max_x", "min_y", "max_y")
PAIRS = _schema(("emotion", _S), ("x", _S), ("y", _S), ("n", _L), *((name, _D) for name in MOMENTS))
TOPS = _schema(("timestamp", T.TimestampNTZType()), ("flair", _D), ("emotion", _S))


def hour_sums(rows: DataFrame) -> DataFrame:
    """Rows, sums and counts of every metric by day, hour and emotion."""
    sums = [f(m).alias(f"{m}_{name}") for m in METRICS for name, f in (("sum", F.sum), ("count", F.count))]
    keys = F.to_date("timestamp").alias("day"), F.hour("timestamp").alias("hour"), "emotion"
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max("timestamp").alias("last"), *sums)


def pair_moments(rows: DataFrame) -> DataFrame:
    """Means, centred squares and products, and ranges of each score pair by day and emotion."""
    n = F.count("xv")
    return panels.score_pairs(rows, F.to_date("timestamp").alias("day")).groupBy("day", "emotion", "x", "y").agg(
        n.alias("n"),
        F.avg("xv").alias("mean_x"),
        F.avg("yv").alias("mean_y"),
        (F.var_pop("xv") * n).alias("square_x"),
        (F.var_pop("yv") * n).alias("square_y"),
        (F.covar_pop("xv", "yv") * n).alias("product"),
        *[f(v).alias(f"{name}_{v[0]}") for v in ("xv", "yv") for name, f in (("min", F.min), ("max", F.max))],
    )


def day_tops(rows: DataFrame) -> DataFrame:
    """The rows of each day with the highest and the lowest classifier scores, ties by earlier time."""
    present = rows.where(F.col("flair").isNotNull()).select(F.to_date("timestamp").alias("day"), *TOPS.fieldNames())
    ends = []
    for order in (F.desc("flair"), F.asc("flair")):
        place = F.row_number().over(Window.partitionBy("day").orderBy(order, "timestamp"))
        ends.append(present.withColumn("place", place).where(F.col("place") <= TOP).drop("place"))
    return ends[0].union(ends[1]).distinct()


def _means(metrics, hours: DataFrame, *keys: str) -> DataFrame:
    means = [F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_count")).alias(f"{m}_mean") for m in metrics]
    return hours.groupBy(*keys).agg(*means)


def daily_trend(hours: DataFrame) -> DataFrame:
    return panels.every_day(_means(METRICS, hours.withColumnRenamed("day", "date"), "date"))


def emotion_distribution(hours: DataFrame) -> DataFrame:
    return panels.ranked_shares(hours.groupBy("emotion").agg(F.sum("n").alias("n")))


def hourly_heatmap(hours: DataFrame) -> DataFrame:
    present = hours.where(F.col("flair_count") > 0)
    cells = [
        F.try_divide(*(F.sum(F.when(F.col("hour") == h, F.col(f"flair_{part}"))) for part in ("sum", "count"))).alias(f"h{h:02d}")
        for h in range(24)
    ]
    return present.groupBy(F.col("day").alias("date")).agg(*cells)


def emotion_model_profile(hours: DataFrame) -> DataFrame:
    return _means(HEADLINE, hours, "emotion")


def model_pair_correlation(pairs: DataFrame) -> DataFrame:
    """Correlations over all days, from each day's moments about its own means."""
    everywhere = Window.partitionBy("emotion", "x", "y")
    centred = pairs.withColumns(
        {
            f"off_{v}": F.col(f"mean_{v}")
            - F.try_divide(F.sum(F.col("n") * F.col(f"mean_{v}")).over(everywhere), F.sum("n").over(everywhere))
            for v in "xy"
        }
    )
    n = F.col("n")
    totals = centred.groupBy("emotion", "x", "y").agg(
        F.sum("n").alias("n"),
        *[F.sum(F.col(f"square_{v}") + n * F.col(f"off_{v}") ** 2).alias(f"square_{v}") for v in "xy"],
        F.sum(F.col("product") + n * F.col("off_x") * F.col("off_y")).alias("product"),
        *[(F.min(f"min_{v}") == F.max(f"max_{v}")).alias(f"constant_{v}") for v in "xy"],
    )
    r = F.try_divide(F.col("product"), F.sqrt("square_x") * F.sqrt("square_y"))
    varies = (F.col("n") > 1) & ~F.col("constant_x") & ~F.col("constant_y")
    return totals.select("emotion", "x", "y", "n", F.when(varies, r).alias("r"))


def hourly_buckets(hours: DataFrame) -> DataFrame:
    """The dense hourly series over all days, as ``timeseries.dense_buckets`` makes it from the scores."""
    start = F.timestamp_add("HOUR", F.col("hour"), F.col("day").cast("timestamp_ntz"))
    columns = []
    for m in METRICS:
        columns.append(F.try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_count")).alias(f"{m}_mean"))
        columns.append(F.sum(f"{m}_count").alias(f"{m}_count"))
    observed = hours.groupBy(start.alias("bucket")).agg(*columns, F.max("last").alias("_last"))
    return ts.fill_gaps(observed, ts.HOUR)
