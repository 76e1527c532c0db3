"""Operators over the score store (one row per post per scoring run)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.scores import nan_to_null
from tidemark.schemas import HEADLINE, METRICS, SCORE_RUNS


def with_nan_as_null(scores: DataFrame, metrics=METRICS) -> DataFrame:
    """Replace NaN by null in every metric column present."""
    present = [m for m in metrics if m in scores.columns]
    return scores.withColumns({m: nan_to_null(m) for m in present})


def earliest_by_timestamp(scores: DataFrame, metrics=METRICS) -> DataFrame:
    """One whole row per distinct timestamp: the lowest ``run_seq``, then the lowest ``id``.

    It is a grouped minimum over ``(run_seq, id, metrics)``, so each map task first
    reduces its own rows per timestamp and only those partial winners are
    shuffled, which keeps a hot timestamp cheap.
    """
    best = F.min(F.struct("run_seq", "id", *metrics)).alias("best")
    return scores.groupBy("timestamp").agg(best).select(
        "best.id", "best.run_seq", "timestamp", *[F.col(f"best.{m}").alias(m) for m in metrics]
    )


def dedup_by_timestamp(scores: DataFrame, metrics=METRICS) -> DataFrame:
    """The report's cleaning rule, without id and run: see :func:`earliest_by_timestamp`.

    Different posts scored in the same second collapse into one, and the earliest run wins.
    """
    return earliest_by_timestamp(scores, metrics).select("timestamp", *metrics)


def clean_scores(scores: DataFrame, metrics=METRICS) -> DataFrame:
    """The cleaned score table: NaN as null, deduplicated by timestamp, id and run dropped."""
    return dedup_by_timestamp(with_nan_as_null(scores, metrics), metrics)


def _one_per_post(scores: DataFrame, pick, metrics=METRICS) -> DataFrame:
    chosen = pick(F.struct("run_seq", "timestamp", *metrics)).alias("row")
    return scores.groupBy("id").agg(chosen).select(
        "id",
        F.col("row.run_seq").alias("run_seq"),
        F.col("row.timestamp").alias("timestamp"),
        *[F.col(f"row.{m}").alias(m) for m in metrics],
    )


def project_scores(scores: DataFrame) -> DataFrame:
    """The exported score columns: timestamp then the seven metrics, without id or run."""
    return scores.select("timestamp", *METRICS)


def dedup_by_post(scores: DataFrame, metrics=METRICS) -> DataFrame:
    """One row per post id: its earliest run. Posts sharing a timestamp all stay."""
    return _one_per_post(with_nan_as_null(scores, metrics), F.min, metrics)


def latest_by_post(scores: DataFrame, metrics=METRICS) -> DataFrame:
    """One row per post id: its most recent run, null metrics left as they are."""
    return _one_per_post(with_nan_as_null(scores, metrics), F.max, metrics)


def compact_runs(scores: DataFrame) -> DataFrame:
    """One row per ``(id, run_seq)``; copies written by a replayed append are dropped.

    Values are kept exactly, NaN included.
    """
    return scores.dropDuplicates(["id", "run_seq"]).select(*SCORE_RUNS.fieldNames())


def union_batches(*batches: DataFrame, columns=None) -> DataFrame:
    """Union score batches by column name; a column a batch lacks is null there.

    The result has ``columns`` (by default the store's columns) in that order.
    """
    columns = list(columns or SCORE_RUNS.fieldNames())
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
    missing = [c for c in columns if c not in merged.columns]
    if missing:
        types = {f.name: f.dataType for f in SCORE_RUNS.fields}
        merged = merged.withColumns({c: F.lit(None).cast(types[c]) for c in missing})
    return merged.select(*columns)


def _outside(c: str, lo: float, hi: float):
    return (F.col(c) < lo) | (F.col(c) > hi)


def validation_reason(share_tolerance: float = 0.002):
    """Expression naming the first range rule a score row breaks, null when none.

    Rules: no metric is NaN; a non-null ``flair`` has magnitude in [0.5, 1];
    ``tb_polarity`` and ``vader_compound`` lie in [-1, 1]; ``tb_subjectivity``
    and the three valence shares lie in [0, 1]; the three shares, when all are
    present, sum to 1 within ``share_tolerance``. Nulls alone break nothing.
    """
    any_nan = reduce(lambda a, b: a | b, [F.isnan(m) for m in METRICS])
    rules = [
        (any_nan, "NaN metric"),
        ((F.abs("flair") < 0.5) | (F.abs("flair") > 1), "flair magnitude outside [0.5, 1]"),
        (_outside("tb_polarity", -1, 1), "tb_polarity outside [-1, 1]"),
        (_outside("vader_compound", -1, 1), "vader_compound outside [-1, 1]"),
    ]
    for m in ("tb_subjectivity", "vader_pos", "vader_neg", "vader_neu"):
        rules.append((_outside(m, 0, 1), f"{m} outside [0, 1]"))
    share_sum = F.col("vader_pos") + F.col("vader_neg") + F.col("vader_neu")
    rules.append((F.abs(share_sum - 1) > share_tolerance, "valence shares do not sum to 1"))
    expr = None
    for cond, reason in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def invalid_rows(scores: DataFrame) -> DataFrame:
    """Stored rows breaking a documented range, each with the first broken rule."""
    return (
        scores.withColumn("reason", validation_reason())
        .where(F.col("reason").isNotNull())
        .select("id", "run_seq", "timestamp", "reason")
    )


def run_drift(scores: DataFrame, metrics=HEADLINE) -> DataFrame:
    """How much re-scoring moved each score between a run and a post's next run.

    Copies on ``(id, run_seq)`` count once. Each run of a post is paired with the
    next higher run that scored the same post; per ``(from_run, to_run)`` the
    result holds the pair count and, per metric, the mean absolute change over
    pairs where both values are present and the number of such pairs.
    """
    runs = compact_runs(with_nan_as_null(scores)).select("id", "run_seq", *metrics)
    nxt = Window.partitionBy("id").orderBy("run_seq")
    paired = runs.select(
        "id",
        F.col("run_seq").alias("from_run"),
        F.lead("run_seq").over(nxt).alias("to_run"),
        *[F.abs(F.lead(m).over(nxt) - F.col(m)).alias(f"{m}_d") for m in metrics],
    ).where(F.col("to_run").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n_pairs")]
    for m in metrics:
        aggs += [F.avg(f"{m}_d").alias(f"{m}_mad"), F.count(f"{m}_d").alias(f"{m}_n")]
    return paired.groupBy("from_run", "to_run").agg(*aggs)
