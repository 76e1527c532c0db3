"""Declared schemas and column lists shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven per-post sentiment measures, in the order the score store keeps them.
METRICS = (
    "flair",
    "tb_polarity",
    "tb_subjectivity",
    "vader_pos",
    "vader_neg",
    "vader_neu",
    "vader_compound",
)

# The three scores the dashboard compares against each other.
HEADLINE = ("flair", "tb_polarity", "vader_compound")

# Pairs of headline scores shown in the model-comparison panel.
HEADLINE_PAIRS = (
    ("flair", "tb_polarity"),
    ("flair", "vader_compound"),
    ("tb_polarity", "vader_compound"),
)

# The eleven post fields a collector record carries.
POST_FIELDS = (
    "id",
    "subreddit",
    "title",
    "selftext",
    "url",
    "author",
    "score",
    "created_utc",
    "num_comments",
    "permalink",
    "link_flair_text",
)

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_POST = _struct(
    ("id", _S),
    ("subreddit", _S),
    ("title", _S),
    ("selftext", _S),
    ("url", _S),
    ("author", _S),
    ("score", _L),
    ("created_utc", _D),
    ("num_comments", _L),
    ("permalink", _S),
    ("link_flair_text", _S),
)

SUBMISSIONS = T.StructType(RAW_POST.fields + [T.StructField("retrieved_utc", _D, True)])

COMMUNITY_VOLUME = _struct(("community", _S), ("day", T.DateType()), ("n_posts", _L))

FEED_LINES = _struct(
    ("line_id", _L), ("source_file", _S), ("received_at", _TS), ("line", _S)
)

SCORE_RUNS = _struct(
    ("id", _S), ("run_seq", _L), ("timestamp", _TS), *[(m, _D) for m in METRICS]
)

POST_LABELS = _struct(("id", _S), ("label", _I), ("annotator", _S), ("labelled_at", _TS))

LEXICON = _struct(("token", _S), ("valence", _D), ("polarity", _D), ("subjectivity", _D))

MODIFIERS = _struct(("token", _S), ("kind", _S), ("weight", _D))

# The normalised posts table the collector writes.
POSTS = _struct(
    ("id", _S),
    ("title", _S),
    ("selftext", _S),
    ("url", _S),
    ("author", _S),
    ("score", _L),
    ("created_utc", _D),
    ("num_comments", _L),
    ("permalink", _S),
    ("flair", _S),
    ("publish_date", _TS),
)

# Exported scores: time plus the seven metrics, without id or run number.
SCORES = _struct(("timestamp", _TS), *[(m, _D) for m in METRICS])

# Accepted feed lines, typed.
FEED_POSTS = T.StructType(
    [T.StructField("line_id", _L, True), T.StructField("received_at", _TS, True)]
    + RAW_POST.fields
)

QUARANTINE = _struct(("line_id", _L), ("source_file", _S), ("line", _S), ("reason", _S))

# Tables of a data folder and their declared schemas.
TABLES = {
    "submissions": SUBMISSIONS,
    "feed_lines": FEED_LINES,
    "score_runs": SCORE_RUNS,
    "post_labels": POST_LABELS,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
}


def bucket_schema(metrics=METRICS) -> T.StructType:
    """Schema of a bucket table: the bucket start, then mean and count per metric."""
    fields = [T.StructField("bucket", _TS, True)]
    for m in metrics:
        fields.append(T.StructField(f"{m}_mean", _D, True))
        fields.append(T.StructField(f"{m}_count", _L, True))
    return T.StructType(fields)
