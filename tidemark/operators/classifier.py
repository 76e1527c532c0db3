"""Binary sentiment classifier on post text, with MLlib.

A ``Pipeline`` of a word tokenizer, feature hashing, IDF weighting and
logistic regression learns from labelled post texts. Hashing needs no
vocabulary pass, so feature extraction is a per-row map at any scale; only the
IDF document frequencies and the regression's gradient sums are aggregated.
The output score is a signed confidence: the positive-class probability when
positive wins, else minus the negative-class probability, so its magnitude is
always at least 0.5.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scores import emotion_of, signed_confidence

NUM_FEATURES = 1 << 16


def majority_labels(labels: DataFrame) -> DataFrame:
    """One label per post: the majority of its judgements; tied posts are left out."""
    votes = labels.groupBy("id").agg(F.sum("label").alias("ones"), F.count(F.lit(1)).alias("n"))
    return votes.where(F.col("ones") * 2 != F.col("n")).select(
        "id", F.when(F.col("ones") * 2 > F.col("n"), 1).otherwise(0).cast("int").alias("label")
    )


def is_held_out(id_col: str = "id"):
    """Posts whose id ends in one of the characters 0 to 6 are held out for evaluation."""
    return F.substring(F.col(id_col), -1, 1).isin(*[str(d) for d in range(7)])


def sentiment_pipeline(reg_param: float = 0.05, max_iter: int = 30) -> Pipeline:
    tokenizer = RegexTokenizer(inputCol="text", outputCol="words", pattern="[^\\p{L}\\p{N}']+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="tf", numFeatures=NUM_FEATURES)
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[tokenizer, tf, idf, lr])


def train(examples: DataFrame, reg_param: float = 0.05) -> PipelineModel | None:
    """Fit the pipeline on ``examples`` (text, label); None unless both labels occur."""
    data = examples.select("text", F.col("label").cast("double").alias("label")).persist()
    try:
        if data.select("label").distinct().count() < 2:
            return None
        return sentiment_pipeline(reg_param).fit(data)
    finally:
        data.unpersist()


def score(model: PipelineModel | None, posts: DataFrame, keep=("id",)) -> DataFrame:
    """``keep`` columns plus ``flair``, the signed confidence of the positive class; null without a model."""
    if model is None:
        return posts.select(*keep, F.lit(None).cast("double").alias("flair"))
    scored = model.transform(posts)
    p = vector_to_array("probability")[1]
    return scored.select(*keep, signed_confidence(p).alias("flair"))


def accuracy(scored: DataFrame) -> DataFrame:
    """One row: number of rows of ``scored`` (flair, label), and the share whose sign is right, null if none."""
    predicted = F.when(F.col("flair") >= 0.5, 1).otherwise(0)
    return scored.agg(
        F.count(F.lit(1)).alias("n_heldout"),
        F.avg((predicted == F.col("label")).cast("double")).alias("accuracy"),
    )


def holdout_accuracy(model: PipelineModel | None, heldout: DataFrame) -> DataFrame:
    """:func:`accuracy` of a model on ``heldout`` (text, label)."""
    return accuracy(score(model, heldout, keep=("label",)))


def with_emotion(scored: DataFrame) -> DataFrame:
    return scored.withColumn("emotion", emotion_of("flair"))
