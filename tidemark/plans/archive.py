"""An archive of posts by day of publication, with an index of their words.

New dump files are taken in once; each run reads only those that arrived since the
last one. It writes anew the days that they touch: every post's latest snapshot,
and for each word the posts that hold it. Both become visible together. So a window
of days reads only these days, and a search reads the lists of its words instead of
all texts.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.text import WORD_CHAR
from tidemark.operators import posts as ops
from tidemark.schemas import SUBMISSIONS
from tidemark.sources import day_tables

WORDS = T.StructType([T.StructField("word", T.StringType()), T.StructField("id", T.StringType())])


def post_words(posts: DataFrame) -> DataFrame:
    """Each distinct lower-cased word of a post's title and body: word, id and day."""
    text = F.lower(F.concat_ws("\n", "title", "selftext"))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(f"[{WORD_CHAR}]+"), F.lit(0)))
    return posts.select(F.explode(words).alias("word"), "id", "day")


def words_of(term: str) -> list[str]:
    """The words of a search term, as :func:`post_words` finds them in texts."""
    return re.findall(r"(?:[^\W_]|')+", term.lower())


def add_snapshots(spark: SparkSession, root: str, snapshots: DataFrame) -> None:
    """Merge snapshots into the archive; each post's latest one stays.

    All snapshots of a post must agree on its creation time, which names its day.
    Adding snapshots again changes nothing. Those without an id or a creation time
    belong to no post and no day, and are left out. If another job changes one of
    the same days meanwhile, the merge is done again on its result.
    """
    new = snapshots.select(*SUBMISSIONS.fieldNames(), F.to_date(ops.publish_date()).alias("day"))
    new = new.where("id is not null and day is not null")
    days = [row["day"] for row in new.select("day").distinct().collect()]
    published = not days
    while not published:
        held = day_tables.versions(spark, root)
        known = day_tables.read_days(spark, root, "posts", SUBMISSIONS, held, days)
        version = day_tables.new_version()
        day_tables.write_version(root, "posts", version, ops.latest_snapshot(known.unionByName(new)), ["id"])
        posts = day_tables.read_version(spark, root, "posts", SUBMISSIONS, version)
        day_tables.write_version(root, "words", version, post_words(posts), ["word", "id"])
        published = day_tables.publish(spark, root, version, days, held)


def take_in(spark: SparkSession, root: str, dumps_dir: str, files_at_once: int = 1_000) -> None:
    """Merge the dump files that arrived in ``dumps_dir`` since the last call.

    Which files are done is kept in a checkpoint under ``root``. After a stop, files
    that were not finished are read again, which changes nothing in the archive.
    """
    arriving = spark.readStream.schema(SUBMISSIONS).option("maxFilesPerTrigger", files_at_once).parquet(dumps_dir)
    run = (
        arriving.writeStream.foreachBatch(lambda batch, _: add_snapshots(spark, root, batch))
        .option("checkpointLocation", f"{root.rstrip('/')}/intake")
        .trigger(availableNow=True)
        .start()
    )
    run.awaitTermination()


def _held(spark: SparkSession, root: str, first: dt.date | None, last: dt.date | None) -> dict[str, str]:
    return {
        day: version
        for day, version in day_tables.versions(spark, root).items()
        if (first is None or day >= str(first)) and (last is None or day <= str(last))
    }


def read_posts(spark: SparkSession, root: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Latest snapshots of the posts published on the days from ``first`` to ``last``."""
    return day_tables.read_days(spark, root, "posts", SUBMISSIONS, _held(spark, root, first, last)).drop("day")


def search(spark: SparkSession, root: str, terms=(), first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Posts of some days that hold every term as whole words, ignoring case, found through the word lists.

    Equals :func:`tidemark.operators.posts.search_posts` over the same posts. Texts
    are read only if a term is more than one word, or if the caller selects them.
    """
    held = _held(spark, root, first, last)
    posts = day_tables.read_days(spark, root, "posts", SUBMISSIONS, held)
    words = sorted({word for term in terms for word in words_of(term)})
    if words:
        lists = day_tables.read_days(spark, root, "words", WORDS, held).where(F.col("word").isin(words))
        holding = lists.groupBy("day", "id").agg(F.count("*").alias("n")).where(F.col("n") == len(words))
        posts = posts.join(holding, ["day", "id"], "left_semi")
    unsure = [term for term in terms if words_of(term) != [term.lower()]]
    return ops.search_posts(posts, unsure).drop("day")
