"""Stored versions of the sentiment classifier, one of them in use.

Every trained version is kept in a folder of its own. A commit log lists the
versions and how well each did on held-out posts. A new version comes into use
unless it does worse than the one before it; if its training fails or there is
nothing to learn from, the version in use stays.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import classifier as clf
from tidemark.sources import commit_log

VERSIONS = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("n_train", T.LongType()),
        T.StructField("n_heldout", T.LongType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("in_use", T.BooleanType()),
    ]
)


def _stored(root: str, entry: dict) -> PipelineModel:
    return PipelineModel.load(f"{root.rstrip('/')}/models/{entry['folder']}")


def model_in_use(spark: SparkSession, root: str) -> PipelineModel | None:
    """The version in use, ready to score texts; None when no version is stored."""
    state = commit_log.current(spark, root)
    return _stored(root, state["versions"][state["in_use"]]) if state else None


def refresh_classifier(spark: SparkSession, root: str, examples: DataFrame, heldout: DataFrame) -> int | None:
    """Train on ``examples`` (text, label), store the version and use it unless it does worse.

    The new version and the one in use are both judged on ``heldout`` as it is
    now. Without held-out posts there is nothing to say against the new version.
    Returns its number, or None when ``examples`` lack one of the two labels.
    """
    model = clf.train(examples)
    if model is None:
        return None
    folder = uuid.uuid4().hex
    model.write().save(f"{root.rstrip('/')}/models/{folder}")
    new = {"folder": folder, "n_train": examples.count()} | clf.holdout_accuracy(model, heldout).first().asDict()
    judged: dict[str, dict] = {}

    def add(state: dict) -> dict:
        versions, used = list(state.get("versions", [])), state.get("in_use")
        better = True
        if used is not None:
            old = versions[used]
            if old["folder"] not in judged:
                judged[old["folder"]] = clf.holdout_accuracy(_stored(root, old), heldout).first().asDict()
            versions[used] = old | judged[old["folder"]]
            better = new["accuracy"] is None or new["accuracy"] >= versions[used]["accuracy"]
        return {"versions": [*versions, new], "in_use": len(versions) if better else used}

    return len(commit_log.change(spark, root, add)["versions"])


def stored_versions(spark: SparkSession, root: str) -> DataFrame:
    """One row per version: its number, posts learned from and judged on, accuracy, and whether it is in use."""
    state = commit_log.current(spark, root)
    rows = [
        (i + 1, entry["n_train"], entry["n_heldout"], entry["accuracy"], i == state["in_use"])
        for i, entry in enumerate(state.get("versions", []))
    ]
    return spark.createDataFrame(rows, VERSIONS)
