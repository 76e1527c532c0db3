"""Scoring post text with the three sentiment models and storing the scores.

The classifier is trained on labelled posts; the two lexicon methods take the
lexicon and modifier tables as input. Each scoring run is appended to the
score store under the next run number.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import classifier as clf
from tidemark.operators import lexicon as lex
from tidemark.operators import timeseries as ts
from tidemark.plans import posts as post_plans
from tidemark.functions.text import WHITESPACE
from tidemark.plans.posts import POST_TEXT_SQL
from tidemark.plans.score_store import clean_job, read_cleaned
from tidemark.schemas import METRICS
from tidemark.sources import store
from tidemark.sources.tables import fresh_dir, read_table

_log = logging.getLogger(__name__)

_POLARITY = ("tb_polarity", "tb_subjectivity")
_VALENCE = ("vader_pos", "vader_neg", "vader_neu", "vader_compound")


def _typed_nulls(df: DataFrame, cols) -> DataFrame:
    return df.withColumns({c: F.lit(None).cast("double") for c in cols})


def score_posts_job(
    texts: DataFrame,
    model: PipelineModel | None,
    lexicon: DataFrame | None,
    modifiers: DataFrame | None,
) -> DataFrame:
    """Apply all three models to ``texts`` (id, timestamp, text).

    Returns id, timestamp and the seven metrics. The classifier adds ``flair``
    to each post row; the two lexicon methods then run in one tokenising pass
    that carries ``timestamp`` and ``flair`` along, so the post rows are read
    once and no join is needed. A model that is missing, or whose part of the
    lexicon is, leaves only its own columns null and is named in the log.
    """
    rows = texts.select("id", "timestamp", "text")
    if model is None:
        _log.warning("no classifier: flair is left null")
    rows = clf.score(model, rows, keep=("id", "timestamp", "text"))
    lacking = [
        (columns, [c for c in needs if lexicon is None or c not in lexicon.columns])
        for columns, needs in ((_POLARITY, ("polarity", "subjectivity")), (_VALENCE, ("valence",)))
    ]
    usable = lexicon is not None and "token" in lexicon.columns and modifiers is not None
    if not usable or all(missing for _, missing in lacking):
        _log.warning("no lexicon or modifiers: lexicon scores are left null")
        return _typed_nulls(rows, [*_POLARITY, *_VALENCE]).select("id", "timestamp", *METRICS)
    for columns, missing in lacking:
        if missing:
            _log.warning("the lexicon lacks %s: %s are left null", ", ".join(missing), ", ".join(columns))
            lexicon = _typed_nulls(lexicon, missing)
    out = lex.lexicon_scores(rows, lexicon, modifiers, keep=("timestamp", "flair"))
    for columns, missing in lacking:
        if missing:
            out = _typed_nulls(out, columns)
    return out.select("id", "timestamp", *METRICS)


def label_texts(submissions: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of the posts that have a majority label (id, timestamp, text, label).

    Posts without one are dropped before any text is compared or composed.
    """
    majority = clf.majority_labels(labels)
    texts = post_plans.texts_of(submissions.join(majority, "id", "left_semi"))
    return texts.join(majority, "id")


def labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post texts with a majority label."""
    return label_texts(read_table(spark, data_dir, "submissions"), read_table(spark, data_dir, "post_labels"))


def train_classifier(spark: SparkSession, data_dir: str) -> PipelineModel | None:
    """A classifier of all labelled posts; None when they don't show both labels."""
    return clf.train(labelled_examples(spark, data_dir))


def sentiment_report_job(
    spark: SparkSession, texts: DataFrame, store_root: str, model, lexicon, modifiers
) -> int | None:
    """Score ``texts`` and append the scores to the store as a new run; returns its number, if it has rows."""
    scores = score_posts_job(texts, model, lexicon, modifiers)
    return store.append_run(spark, store_root, scores)


# ---------------------------------------------------------------- report queries


def polarity_subjectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = post_plans.post_text(spark, data_dir)
    return lex.polarity_subjectivity(
        texts, read_table(spark, data_dir, "lexicon"), read_table(spark, data_dir, "modifiers")
    )


def valence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = post_plans.post_text(spark, data_dir)
    return lex.valence_scores(
        texts, read_table(spark, data_dir, "lexicon"), read_table(spark, data_dir, "modifiers")
    )


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on posts not held out, save the model, and score the held-out posts."""
    examples = labelled_examples(spark, data_dir)
    model = clf.train(examples.where(~clf.is_held_out()))
    if model is not None:
        model.write().save(fresh_dir(spark, "train_sentiment_classifier", "model"))
    held = examples.where(clf.is_held_out())
    return clf.score(model, held, keep=("id", "label"))


def classifier_holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return clf.accuracy(train_sentiment_classifier(spark, data_dir))


def classify_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on every labelled post, then score every post text."""
    model = train_classifier(spark, data_dir)
    texts = post_plans.post_text(spark, data_dir)
    return clf.with_emotion(clf.score(model, texts, keep=("id",)))


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    texts = post_plans.post_text(spark, data_dir)
    return score_posts_job(
        texts,
        train_classifier(spark, data_dir),
        read_table(spark, data_dir, "lexicon"),
        read_table(spark, data_dir, "modifiers"),
    )


def sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every post and append the run to a store started from the stored runs.

    Returns the new run's rows as stored.
    """
    root = fresh_dir(spark, "sentiment_report")
    store.import_store(spark, root, read_table(spark, data_dir, "score_runs"))
    run = sentiment_report_job(
        spark,
        post_plans.post_text(spark, data_dir),
        root,
        train_classifier(spark, data_dir),
        read_table(spark, data_dir, "lexicon"),
        read_table(spark, data_dir, "modifiers"),
    )
    return store.read_run(spark, root, run)


def score_clean_bucketize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main pipeline: score posts into the store, clean the store, bucketize it hourly."""
    root = fresh_dir(spark, "score_clean_bucketize")
    store_root = f"{root}/store"
    store.import_store(spark, store_root, read_table(spark, data_dir, "score_runs"))
    sentiment_report_job(
        spark,
        post_plans.post_text(spark, data_dir),
        store_root,
        train_classifier(spark, data_dir),
        read_table(spark, data_dir, "lexicon"),
        read_table(spark, data_dir, "modifiers"),
    )
    cleaned_path = f"{root}/cleaned"
    clean_job(spark, store.read_store(spark, store_root), store_root, cleaned_path)
    return ts.dense_buckets(read_cleaned(spark, cleaned_path))


# ---------------------------------------------------------------- SQL statements
# Plain SQL statement of what polarity_subjectivity returns, over the tables
# registered as views under their names; tests compare it with DuckDB.

_WS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]+"
_PUNCT = "^[^\\P{P}'']+|[^\\P{P}'']+$"

POLARITY_SUBJECTIVITY_SQL = f"""
WITH pt AS ({POST_TEXT_SQL}),
edge AS (SELECT token FROM lexicon WHERE regexp_replace(token, '{_PUNCT}', '', 'g') <> token),
pieces AS (
  SELECT id, unnest(arr) AS piece, generate_subscripts(arr, 1) AS i
  FROM (SELECT id, string_split_regex(lower(text), '{_WS}') AS arr FROM pt)),
cleaned AS (
  SELECT id, i, CASE WHEN piece IN (SELECT token FROM edge) THEN piece
                     ELSE regexp_replace(piece, '{_PUNCT}', '', 'g') END AS tok
  FROM pieces),
numbered AS (SELECT id, tok, row_number() OVER (PARTITION BY id ORDER BY i) AS pos FROM cleaned WHERE tok <> ''),
ctx AS (
  SELECT id, pos, tok, lag(tok, 1) OVER w AS p1, lag(tok, 2) OVER w AS p2
  FROM numbered WINDOW w AS (PARTITION BY id ORDER BY pos)),
degree AS (SELECT token, weight FROM modifiers WHERE kind = 'degree'),
negator AS (SELECT token, weight FROM modifiers WHERE kind = 'negator'),
matched AS (
  SELECT c.id, l.polarity, l.subjectivity, d.weight AS deg_w, n1.weight AS neg1_w, n2.weight AS neg2_w
  FROM ctx c JOIN lexicon l ON c.tok = l.token
  LEFT JOIN degree d ON c.p1 = d.token
  LEFT JOIN negator n1 ON c.p1 = n1.token
  LEFT JOIN negator n2 ON c.p2 = n2.token),
per_post AS (
  SELECT id,
         avg(polarity * coalesce(1 + deg_w, 1)
             * coalesce(CASE WHEN deg_w IS NOT NULL THEN neg2_w ELSE neg1_w END, 1)) AS p,
         avg(subjectivity * coalesce(1 + deg_w, 1)) AS s
  FROM matched GROUP BY id)
SELECT pt.id, least(greatest(coalesce(p, 0), -1), 1) AS tb_polarity,
       least(greatest(coalesce(s, 0), 0), 1) AS tb_subjectivity
FROM pt LEFT JOIN per_post USING (id)
"""
