"""The tables behind the sentiment dashboard.

All panels read one labelled, range-filtered score table (the "dashboard
rows"): timestamp, the seven metrics and an emotion class.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scores import emotion_of
from tidemark.schemas import HEADLINE, HEADLINE_PAIRS, METRICS


def label_emotions(scores: DataFrame, flair_col: str = "flair") -> DataFrame:
    """Add ``emotion``, one of five classes from the classifier score."""
    return scores.withColumn("emotion", emotion_of(flair_col))


def _as_timestamp(bound) -> F.Column:
    if isinstance(bound, dt.datetime):
        bound = bound.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(bound, dt.date):
        bound = bound.isoformat()
    return F.lit(str(bound)).cast("timestamp_ntz")


def filter_range(
    df: DataFrame, start, end, time_col: str = "timestamp", whole_end_day: bool = False
) -> DataFrame:
    """Rows with ``start <= time <= end``.

    A bound given as a date alone means midnight at its start, so by default the
    end day is kept only at 00:00:00. ``whole_end_day`` keeps all of the end day.
    """
    lo = _as_timestamp(start)
    if whole_end_day:
        hi_next = F.date_add(F.to_date(_as_timestamp(end)), 1).cast("timestamp_ntz")
        return df.where((F.col(time_col) >= lo) & (F.col(time_col) < hi_next))
    return df.where(F.col(time_col).between(lo, _as_timestamp(end)))


def time_bounds(df: DataFrame, time_col: str = "timestamp", names=("first_ts", "last_ts")) -> DataFrame:
    """One row: smallest and largest time, both null for empty input."""
    return df.agg(F.min(time_col).alias(names[0]), F.max(time_col).alias(names[1]))


def daily_trend(rows: DataFrame, metrics=METRICS, time_col: str = "timestamp") -> DataFrame:
    """Daily mean of each metric from the first to the last date, empty days null.

    Means are over the day's rows, not over hourly means. No day is added after
    the last row's date.
    """
    daily = rows.groupBy(F.to_date(time_col).alias("date")).agg(
        *[F.avg(m).alias(f"{m}_mean") for m in metrics]
    )
    return every_day(daily)


def every_day(daily: DataFrame) -> DataFrame:
    """``daily`` (one row per ``date``) with a row of nulls for each date missing between its first and last."""
    days = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).where(F.col("lo").isNotNull())
    spine = days.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return spine.join(daily, "date", "left").select(*daily.columns)


def emotion_distribution(rows: DataFrame) -> DataFrame:
    """Rows per emotion with share of all rows and rank by count (ties by name)."""
    return ranked_shares(rows.groupBy("emotion").agg(F.count(F.lit(1)).alias("n")))


def ranked_shares(counts: DataFrame) -> DataFrame:
    """``counts`` (emotion, n) with each emotion's share of all rows and its rank by count."""
    # At most five rows remain, so an unpartitioned window is cheap here.
    everything = Window.partitionBy(F.lit(0))
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc("n"), F.asc("emotion"))
    return counts.select(
        "emotion",
        "n",
        (F.col("n") / F.sum("n").over(everything)).alias("share"),
        F.row_number().over(order).cast("long").alias("rank"),
    )


def hourly_heatmap(rows: DataFrame, value_col: str = "flair", time_col: str = "timestamp") -> DataFrame:
    """Mean ``value_col`` per date and hour of day, always with columns h00 to h23.

    Rows with a null value are left out; a date appears when it holds at least
    one value. One aggregation computes all 24 conditional means.
    """
    hour = F.hour(time_col)
    present = rows.where(F.col(value_col).isNotNull())
    cells = [F.avg(F.when(hour == h, F.col(value_col))).alias(f"h{h:02d}") for h in range(24)]
    return present.groupBy(F.to_date(time_col).alias("date")).agg(*cells)


def emotion_model_profile(rows: DataFrame, models=HEADLINE) -> DataFrame:
    """Mean of each headline score per emotion, over non-null values."""
    return rows.groupBy("emotion").agg(*[F.avg(m).alias(f"{m}_mean") for m in models])


def emotion_profile_long(rows: DataFrame, models=HEADLINE) -> DataFrame:
    """The per-emotion means as one row per emotion and model."""
    profile = emotion_model_profile(rows, models)
    named = profile.select("emotion", *[F.col(f"{m}_mean").alias(m) for m in models])
    return named.unpivot("emotion", list(models), "model", "mean")


def score_pairs(rows: DataFrame, *keys, pairs=HEADLINE_PAIRS) -> DataFrame:
    """One row per input row and score pair; both values are null unless both are present."""
    cells = F.array(
        *[
            F.struct(
                F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(x).alias("xv"), F.col(y).alias("yv")
            )
            for x, y in pairs
        ]
    )
    both = F.col("xv").isNotNull() & F.col("yv").isNotNull()
    value = {v: F.when(both, F.col(v)) for v in ("xv", "yv")}
    return rows.select(*keys, "emotion", F.inline(cells)).withColumns(value)


def model_pair_correlation(rows: DataFrame, pairs=HEADLINE_PAIRS) -> DataFrame:
    """Sample Pearson correlation per emotion and score pair.

    Every emotion that occurs has all pairs. ``n`` counts rows where both scores are present; ``r`` is null when n < 2 or
    either score is constant.
    """
    stats = score_pairs(rows, pairs=pairs).groupBy("emotion", "x", "y").agg(
        F.count("xv").alias("n"),
        F.covar_samp("xv", "yv").alias("c"),
        F.stddev_samp("xv").alias("sx"),
        F.stddev_samp("yv").alias("sy"),
    )
    return stats.select("emotion", "x", "y", "n", F.try_divide("c", F.col("sx") * F.col("sy")).alias("r"))


def score_bin(v, width: float = 0.1, lo: float = -1.0, n_bins: int = 20):
    """Bin of a score in [lo, lo + n_bins * width]; the top edge joins the last bin."""
    b = F.floor((v - F.lit(lo)) / F.lit(width)).cast("int")
    return F.least(b, F.lit(n_bins - 1))


def model_pair_bins(rows: DataFrame, pairs=HEADLINE_PAIRS) -> DataFrame:
    """Joint 20 x 20 histogram of each score pair per emotion; values outside [-1, 1] left out."""
    inside = score_pairs(rows, pairs=pairs).where(
        F.col("xv").between(-1.0, 1.0) & F.col("yv").between(-1.0, 1.0)
    )
    binned = inside.select(
        "emotion", "x", "y", score_bin(F.col("xv")).alias("x_bin"), score_bin(F.col("yv")).alias("y_bin")
    )
    return binned.groupBy("emotion", "x", "y", "x_bin", "y_bin").agg(F.count(F.lit(1)).alias("n"))


def top_rows(rows: DataFrame, k: int = 3, highest: bool = True, value_col: str = "flair") -> DataFrame:
    """The ``k`` rows with the highest (or lowest) non-null score; ties by earlier time.

    No sign test is applied. Planned as a per-partition top-k and one small merge.
    """
    order = [F.desc(value_col) if highest else F.asc(value_col), F.asc("timestamp")]
    top = rows.where(F.col(value_col).isNotNull()).orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("long")
    return top.select(rank.alias("rank"), "timestamp", value_col, "emotion")


def sample_rows(rows: DataFrame, fraction: float = 0.05, seed: int = 7, key_cols=("timestamp",)) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    The decision is a hash of the row's key and the seed, so the same rows are
    kept whatever the partitioning or row order of the input.
    """
    resolution = 1 << 30
    h = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed)), F.lit(resolution))
    return rows.where(h < F.lit(int(round(fraction * resolution))))
