"""Document quality from the text and from the site it comes from.

A classifier reads how a text is written: repeated words and lines, symbols,
capitals. Its probabilities are summed by host and by path; each site's mean is
shrunk toward its host's, and each host's toward the global mean, by as much as
the spread between sites says that a site of its size is worth (empirical Bayes).
A document's score combines its own odds with those of its site.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import held_out, table

FEATURES = 8


def text_features(text: str | None) -> list[float]:
    """Shares between 0 and 1 that describe how a text is written; all 0 for an empty one."""
    words = text.split() if isinstance(text, str) else []
    if not words:
        return [0.0] * FEATURES
    counts = Counter(words)
    lines = text.split("\n")
    bare = sum(map(str.isalpha, counts))
    return [
        len(counts) / len(words),
        max(counts.values()) / len(words),
        sum(map(str.isupper, counts)) / len(counts),
        bare / len(counts),
        1 - len(set(lines)) / len(lines),
        sum(a == b for a, b in zip(words, words[1:])) / len(words),
        min(len(words), 1000) / 1000,
        1.0,
    ]


def _fit_logistic(x: np.ndarray, label: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Newton's method on squares and products of the features."""
    weights = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(hessian, x.T @ (label - p) - ridge * weights)
    return weights


def _products(features: list[list[float]]) -> np.ndarray:
    rows = np.array(features, float).reshape(-1, FEATURES)
    return np.column_stack([rows[:, i] * rows[:, j] for i in range(FEATURES) for j in range(i, FEATURES)])


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> np.ndarray:
    """Weights of the text classifier, from a uniform sample of at most ``rows`` labelled documents."""
    sample = labels.filter(~held_out("doc_id") & F.col("quality").isNotNull())
    sample = sample.select("doc_id", (F.col("quality") > 0).cast("int").alias("good"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"good": batch["good"], "x": list(map(text_features, batch["text"]))})

    seen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("good", "text")
    seen = seen.mapInPandas(measure, "good int, x array<double>").toPandas()
    return _fit_logistic(_products(list(seen["x"])), seen["good"].to_numpy(float))


def text_quality(weights: np.ndarray, text: str | Column) -> Column:
    """Log-odds that a text is good by how it is written."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(np.clip(_products(list(map(text_features, batch))) @ weights, -12, 12))

    return score(text)


def _shrunk(groups: DataFrame, prior: Column) -> DataFrame:
    """Posterior mean of each group's share of good documents, given its prior mean.

    ``groups`` has n and good. The prior's weight in documents comes from the
    spread of the shares beyond what groups of their sizes show by chance.
    """
    share = F.col("good") / F.col("n")
    chance = prior * (1 - prior)
    spread = groups.agg(
        F.sum(F.col("n") * (share - prior) ** 2), F.sum(chance), F.sum(F.col("n") * chance)
    ).first()
    squares, expected, total = (value or 0.0 for value in spread)
    between = max((squares - expected) / total, 1e-4) if total else 1.0
    weight = min(max(1 / between - 1, 1.0), 10_000.0)
    return groups.withColumn("posterior", (F.col("good") + weight * prior) / (F.col("n") + weight))


def score_quality(docs: DataFrame, weights: np.ndarray, host: str, path: str) -> DataFrame:
    """Quality of ``docs``: doc_id, text_score, site_score and score, all from 0 to 1.

    ``host`` and ``path`` name the columns of a document's site. Documents
    without one share the site of the missing value.
    """
    site = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(alias) for name, alias in ((host, "host"), (path, "path"))]
    scored = docs.select("doc_id", *site, text_quality(weights, "text").alias("odds"))
    good = 1 / (1 + F.exp(-F.col("odds")))
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(good).alias("good"))
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = hosts.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = min(max(overall if overall is not None else 0.5, 1e-6), 1 - 1e-6)
    hosts = _shrunk(hosts, F.lit(overall)).select("host", F.col("posterior").alias("above"))
    sites = _shrunk(paths.join(hosts, "host"), F.col("above")).select("host", "path", F.col("posterior").alias("site_score"))
    shift = F.log(F.col("site_score") / (1 - F.col("site_score"))) - F.lit(float(np.log(overall / (1 - overall))))
    return scored.join(sites, ["host", "path"]).select(
        "doc_id",
        good.alias("text_score"),
        "site_score",
        (1 / (1 + F.exp(-(F.col("odds") + shift)))).alias("score"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; its source is the host and its language section the path.

    Returns doc_id, held_out, text_score, site_score, score and keep (score of 0.5 or more).
    """
    docs = table(spark, data_dir, "documents")
    scored = score_quality(docs, fit_quality(docs, table(spark, data_dir, "labels")), "source", "lang")
    return scored.withColumn("held_out", held_out("doc_id")).withColumn("keep", F.col("score") >= 0.5)
