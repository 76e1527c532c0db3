"""Parsing collector feed lines into typed post records.

Each line is parsed once into a VARIANT value on the JVM; field types are then
checked on that value, so no line is ever coerced into a type it does not
hold. A line that breaks a rule is set aside with the first rule it breaks;
one bad line never stops the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import epoch_seconds
from tidemark.schemas import FEED_POSTS, POST_FIELDS, SUBMISSIONS

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_STRING_FIELDS = ("subreddit", "title", "selftext", "url", "author", "permalink", "link_flair_text")


def _type_of(v, field: str):
    """Variant type name of a field: 'STRING', 'BIGINT', 'VOID' for JSON null, null when absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def _is_number(t):
    return t.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def _integer_or_null(t):
    return t.isNull() | t.isin("VOID", *_INTEGER_TYPES)


def _string_or_null(t):
    return t.isNull() | t.isin("VOID", "STRING")


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Every feed line with its typed post fields and ``reason`` (null when accepted).

    A line is accepted when it is one JSON object whose ``id`` is a non-empty
    string, whose ``created_utc`` is a number, whose ``score`` and
    ``num_comments`` are integers, null or absent, and whose other known fields
    are strings, null or absent. Unknown fields are ignored.
    """
    # A field that occurs twice counts with its last value, as in most JSON readers.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops at the end of the first value. Inside an array and inside
    # an object, only a line that is one value and nothing else parses as one.
    alone = F.json_array_length(F.concat(F.lit("["), "line", F.lit("]"))) == 1
    whole = F.try_parse_json(F.concat(F.lit('{"v":'), "line", F.lit("}"))).isNotNull()
    # A generator keeps filters on the result from repeating the parse.
    value = F.struct(F.when(alone & whole, F.try_parse_json("line")).alias("_v"))
    parsed = lines.select("*", F.inline(F.array(value)))
    v = F.col("_v")
    id_type = _type_of(v, "id")
    id_value = F.try_variant_get(v, "$.id", "string")
    checks = [
        (F.col("line").isNull() | (F.btrim("line") == ""), "empty line"),
        (v.isNull(), "not valid JSON"),
        (~F.schema_of_variant(v).startswith("OBJECT"), "not a JSON object"),
        ((id_type.isNull()) | (id_type != "STRING") | (id_value == ""), "id missing or not a non-empty string"),
        (~F.coalesce(_is_number(_type_of(v, "created_utc")), F.lit(False)), "created_utc missing or not a number"),
        (~_integer_or_null(_type_of(v, "score")), "score not an integer"),
        (~_integer_or_null(_type_of(v, "num_comments")), "num_comments not an integer"),
    ]
    checks += [(~_string_or_null(_type_of(v, f)), f"{f} not a string") for f in _STRING_FIELDS]
    reason = None
    for cond, text in checks:
        reason = F.when(cond, F.lit(text)) if reason is None else reason.when(cond, F.lit(text))
    types = {f.name: f.dataType.simpleString() for f in SUBMISSIONS.fields}
    fields = [
        F.when(F.col("reason").isNull(), F.try_variant_get(v, f"$.{f}", types[f])).alias(f)
        for f in POST_FIELDS
    ]
    return parsed.withColumn("reason", reason).select(
        "line_id", "source_file", "received_at", "line", "reason", *fields
    )


def accepted_lines(parsed: DataFrame) -> DataFrame:
    """Typed post records of the accepted lines, one per line."""
    return parsed.where(F.col("reason").isNull()).select(*FEED_POSTS.fieldNames())


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The lines that could not be read as posts, unchanged, with a reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line_id", "source_file", "line", "reason")


def snapshots(submissions: DataFrame | None, fed: DataFrame | None) -> DataFrame:
    """All post snapshots with their seen time and tie-break keys.

    Landed submissions are seen at ``retrieved_utc``; accepted feed lines at
    ``received_at`` as epoch seconds. ``from_feed`` and ``line_id`` break ties:
    a feed line beats a landed snapshot, a later line beats an earlier one.
    """
    parts = []
    if submissions is not None:
        parts.append(
            submissions.select(
                *POST_FIELDS,
                F.col("retrieved_utc").alias("seen_utc"),
                F.lit(False).alias("from_feed"),
                F.lit(None).cast("long").alias("line_id"),
            )
        )
    if fed is not None:
        parts.append(
            fed.select(
                *POST_FIELDS,
                epoch_seconds("received_at").alias("seen_utc"),
                F.lit(True).alias("from_feed"),
                F.col("line_id"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_snapshots(snaps: DataFrame) -> DataFrame:
    """One row per id: the snapshot seen last, with the feed and line-id tie rules.

    The winner is the maximum of ``(seen_utc, from_feed, line_id)``; grouping
    by id with a max over that key reduces each map task's rows per id before
    the shuffle. Merging the result again with the same input changes nothing.
    """
    key = F.struct("seen_utc", "from_feed", F.coalesce("line_id", F.lit(-1).cast("long")).alias("lid"))
    best = F.max_by(F.struct(*POST_FIELDS[1:], "seen_utc", "from_feed", "line_id"), key).alias("w")
    return snaps.groupBy("id").agg(best).select(
        "id", *[F.col(f"w.{c}").alias(c) for c in (*POST_FIELDS[1:], "seen_utc", "from_feed", "line_id")]
    )


def posts_table(merged: DataFrame) -> DataFrame:
    """The public posts table: the eleven fields and the seen time."""
    return merged.select(*POST_FIELDS, "seen_utc")
