"""Reports that explain scores: sudden changes, agreement with people, telling words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.functions.text import WORD_CHAR
from tidemark.functions.time import epoch_seconds, floor_time
from tidemark.operators.scores import earliest_by_timestamp, with_nan_as_null
from tidemark.operators.timeseries import HOUR
from tidemark.schemas import HEADLINE, METRICS

# Differences that small come from the order in which scores are added up.
_NOISE = 1e-9


def sentiment_spikes(scored: DataFrame, threshold: float = 0.75, hours: int = 24) -> DataFrame:
    """Hours in which a community's mean ``flair`` leaves its mean over the hours before.

    ``scored`` has community, timestamp and flair. Scores are summed by hour
    first; the trailing mean weighs every score alike. Hours without an earlier
    score in the span have nothing to compare with and are left out.
    """
    hourly = (
        scored.where(F.col("flair").isNotNull())
        .groupBy("community", floor_time("timestamp", HOUR).alias("bucket"))
        .agg(F.sum("flair").alias("total"), F.count("flair").alias("n_posts"))
        .withColumn("hour", F.round(epoch_seconds("bucket") / 3600).cast("long"))
    )
    before = Window.partitionBy("community").orderBy("hour").rangeBetween(-hours, -1)
    change = F.col("flair_mean") - F.col("trailing_mean")
    return (
        hourly.withColumn("trailing_n", F.sum("n_posts").over(before))
        .withColumn("trailing_mean", F.sum("total").over(before) / F.col("trailing_n"))
        .withColumn("flair_mean", F.col("total") / F.col("n_posts"))
        .withColumn("change", change)
        .where(F.abs("change") > threshold + _NOISE)
        .select("community", "bucket", "flair_mean", "n_posts", "trailing_mean", "trailing_n", "change")
    )


def model_label_accuracy(runs: DataFrame, labels: DataFrame, models=HEADLINE) -> DataFrame:
    """How each run's models agree with ``labels(id, label)``: one row per run and model.

    A score above 0 says positive, below 0 negative, and 0 is undecided.
    ``runs`` has one row per id and run, with nulls for missing scores.
    """
    cells = F.array(*(F.struct(F.lit(m).alias("model"), F.col(m).alias("score")) for m in models))
    judged = runs.join(labels.select("id", "label"), "id").select("run_seq", "label", F.inline(cells))
    score, label = F.col("score"), F.col("label")
    counts = judged.groupBy("run_seq", "model").agg(
        F.count_if((score > 0) & (label == 1)).alias("true_pos"),
        F.count_if((score > 0) & (label == 0)).alias("false_pos"),
        F.count_if((score < 0) & (label == 0)).alias("true_neg"),
        F.count_if((score < 0) & (label == 1)).alias("false_neg"),
        F.count_if(score == 0).alias("undecided"),
    )
    decided = F.col("true_pos") + F.col("false_pos") + F.col("true_neg") + F.col("false_neg")
    right = F.col("true_pos") + F.col("true_neg")
    return counts.withColumn("accuracy", F.when(decided > 0, right / decided))


def word_sentiment(posts: DataFrame) -> DataFrame:
    """Mean ``flair`` of the posts that hold each word, and its lift over all posts.

    ``posts`` has title, selftext and flair. A word counts once per post,
    whatever its case.
    """
    scored = posts.where(F.col("flair").isNotNull())
    text = F.lower(F.concat_ws(" ", "title", "selftext"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(f"[{WORD_CHAR}]+"), F.lit(0)))
    overall = scored.agg(F.avg("flair").alias("overall"))
    return (
        scored.select("flair", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n_posts"), F.avg("flair").alias("flair_mean"))
        .join(F.broadcast(overall))
        .select("word", "n_posts", "flair_mean", (F.col("flair_mean") - F.col("overall")).alias("lift"))
    )


def missing_posts(posts: DataFrame, runs: DataFrame) -> DataFrame:
    """For each publish date, how many posts the cleaned report shows whole, in part or not at all.

    ``posts`` has one row per post: id, publish_date and ``has_text``. A post is
    complete if a row of the cleaned report comes from it and has all metrics, and
    partial if that row lacks some. It is hidden if another post of its second was
    kept. Posts without scores have no text, or they wait for their first run.
    """
    whole = reduce(lambda a, b: a & b, [F.col(m).isNotNull() for m in METRICS])
    shown = earliest_by_timestamp(with_nan_as_null(runs)).groupBy("id").agg(F.bool_or(whole).alias("whole"))
    scored = runs.select("id", F.lit(True).alias("scored")).distinct().join(shown, "id", "left")
    state = (
        F.when(F.col("whole"), "complete")
        .when(F.col("whole").isNotNull(), "partial")
        .when(F.col("scored"), "hidden")
        .when(F.col("has_text"), "waiting")
        .otherwise("no_text")
    )
    states = posts.join(scored, "id", "left").select(F.to_date("publish_date").alias("date"), state.alias("state"))
    classes = ("complete", "partial", "hidden", "no_text", "waiting")
    counts = [F.count_if(F.col("state") == name).alias(f"n_{name}") for name in classes]
    return states.groupBy("date").agg(F.count("*").alias("n_posts"), *counts)
