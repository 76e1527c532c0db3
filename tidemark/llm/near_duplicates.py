"""Near-duplicate documents by order min-hashing and banded alignment.

A document is the sequence of its five-word runs, repeats told apart by number.
Each of several hash functions picks the three smallest runs and keeps them in
text order; documents that share such a sketch are candidates. They are compared
by aligning their runs within a band: similarity is the share of the longer
text's words that lie in aligned runs, 0.8 or more by default. So each changed
word costs little more than itself. Linked documents form classes.

A sketch can be shared by thousands of texts, so its pairs are not formed at
once. In each round some members of each sketch, its centres, are compared with
all others that are not in their class yet, and classes are joined. Centres come
from the smallest classes and leave their sketches afterwards; a sketch is done
when one class is left. So a large group of copies is settled by few comparisons
and no link between sketch partners is lost. Two texts that share several sketches
meet in one of them only.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.window import Window

from tidemark.llm.corpus import WordHashes, mix, shingles, table, word_hashes
from tidemark.sources.tables import fresh_dir

WORDS = 5
SKETCHES = 16
PICKED = 3
#: Partners that a round may look at, by posting.
PARTNERS = 64
#: Parts that the comparisons with one text are dealt to.
PARTS = 64
_SALTS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def labelled_runs(text: str | None, known: WordHashes) -> np.ndarray:
    """Hashes of a text's word runs in order; the second of two equal runs differs from the first."""
    runs = shingles(word_hashes(text, known), WORDS)
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    repeats = ordered[1:] == ordered[:-1]
    if repeats.any():
        place = np.arange(len(runs))
        first = np.maximum.accumulate(np.where(np.concatenate(([True], ~repeats)), place, 0))
        runs = runs.copy()
        runs[order] = mix(ordered + (place - first).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    return runs


def order_sketches(runs: np.ndarray) -> np.ndarray:
    """One key per hash function: its smallest runs, in text order."""
    hashes = runs[None, :] * _SALTS[:, None]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    picked = min(PICKED, len(runs))
    if picked < len(runs):
        places = np.sort(np.argpartition(hashes, picked - 1, axis=1)[:, :picked], axis=1)
    else:
        places = np.tile(np.arange(picked), (SKETCHES, 1))
    key = _SALTS.copy()
    for i in range(picked):
        key = mix(key * np.uint64(31) + runs[places[:, i]])
    return key


def covered_words(places: np.ndarray) -> int:
    """Words covered by the runs that start at these places, which ascend."""
    return int(np.minimum(np.diff(places), WORDS).sum()) + WORDS if len(places) else 0


def _in_order(places: np.ndarray) -> np.ndarray:
    """Indexes of a longest ascending subsequence."""
    ends: list[int] = []
    at_end: list[int] = []
    before = np.full(len(places), -1)
    for i, place in enumerate(places.tolist()):
        length = bisect_left(ends, place)
        before[i] = at_end[length - 1] if length else -1
        ends[length : length + 1] = [place]
        at_end[length : length + 1] = [i]
    chosen = [at_end[-1]]
    while before[chosen[-1]] >= 0:
        chosen.append(int(before[chosen[-1]]))
    return np.array(chosen[::-1])


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Share of the longer text's words that both texts have in aligned runs; 0 if below ``threshold``.

    Labelled runs are distinct within a text, so the best alignment is the
    longest ascending sequence of matched places. Places further apart than the
    words that may differ can't be part of an alignment that reaches the threshold.
    """
    if not len(a) or not len(b):
        return 0.0
    words = max(len(a), len(b)) + WORDS - 1
    needed = threshold * words - 1e-9
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(in_a - in_b) <= words - needed
    order = np.argsort(in_a[near])
    in_a, in_b = in_a[near][order], in_b[near][order]
    if covered_words(in_a) < needed:
        return 0.0
    if (np.diff(in_b) < 0).any():
        chosen = _in_order(in_b)
        in_a, in_b = in_a[chosen], in_b[chosen]
    covered = min(covered_words(in_a), covered_words(in_b))
    return covered / words if covered >= needed else 0.0


def _parts(batches: Iterator[pd.DataFrame], rows: int = 1_000) -> Iterator[pd.DataFrame]:
    """Cut batches into smaller ones, so that a task holds the runs of few texts at once."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known = WordHashes()
    for batch in _parts(batches):
        runs = [labelled_runs(text, known) for text in batch["text"]]
        keys = [order_sketches(r).view(np.int64) if len(r) else None for r in runs]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "digest": batch["digest"], "runs": list(map(len, runs)), "keys": keys})


def _list_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known = WordHashes()
    for batch in _parts(batches):
        runs = [labelled_runs(text, known).view(np.int64) for text in batch["text"]]
        short = [sequence.astype(np.int32) for sequence in runs]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "sequence": runs, "short": short})


def _stored(df: DataFrame, path: str) -> DataFrame:
    """Write a table to the shared folder, so that a lost executor costs no recomputation."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Smallest linked id of each id in ``edges(a, b)``: columns id and class_id.

    Alternates between joining every larger and every smaller neighbour to the
    smallest one until only stars are left; neighbours are never gathered in a list.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    for step in range(1_000):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.unionByName(edges.groupBy("a").agg(F.min("b").alias("b"))).filter("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = _stored(small.select("e.*").filter("a != b").distinct(), f"{folder}/{step}")
        # Done when each id has one smaller neighbour, which itself has none.
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("up")), F.struct(F.col("b").alias("id"), F.lit(0).alias("up")))).alias("e"))
        ends = ends.groupBy("e.id").agg(F.sum("e.up").alias("up"), F.min("e.up").alias("least"))
        if not ends.agg(F.count_if(F.expr("up > 1 or up > least"))).first()[0]:
            break
    return edges.select(F.col("a").alias("id"), F.col("b").alias("class_id"))


def _words_of_own(own: str, runs: str) -> F.Column:
    """How many words lie only in runs that no other text has; ``own`` lists where these start."""
    edge = F.array(*[F.lit(-i) for i in range(WORDS - 1, 0, -1)]), F.sequence(F.col(runs), F.col(runs) + WORDS - 2)
    places = F.array_sort(F.concat(edge[0], F.coalesce(own, F.array().cast("array<int>")), edge[1]))
    ends = F.slice(places, WORDS, F.size(places))
    return F.size(F.filter(F.zip_with(places, ends, lambda a, b: b - a), lambda gap: gap == WORDS - 1))


def near_duplicate_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Class of each row of ``docs(doc_id, text)``: doc_id and class_id.

    A class is named by its smallest doc_id. Texts without words, null ones
    included, are alone in their class. Ids should be unique.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near-duplicates")
    texts = docs.select("doc_id", "text")
    sketches = _stored(
        texts.withColumn("digest", F.unhex(F.md5("text"))).mapInPandas(
            _sketch, "doc_id long, digest binary, runs int, keys array<long>"
        ),
        f"{folder}/sketches",
    )
    worded = sketches.filter("runs > 0")
    firsts = worded.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    posted = worded.join(firsts.select("doc_id"), "doc_id", "left_semi").select("doc_id", "runs", F.explode("keys").alias("key"))
    shared = posted.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key")
    posted = _stored(posted.join(shared, "key"), f"{folder}/posted")

    candidates = posted.select("doc_id").distinct()
    sequences = _stored(
        texts.join(candidates, "doc_id", "left_semi").mapInPandas(_list_runs, "doc_id long, sequence array<long>, short array<int>"),
        f"{folder}/sequences",
    )
    # "common" bounds the words that a text can share with any other candidate.
    own = (
        sequences.select("doc_id", F.posexplode("sequence").alias("place", "run"))
        .groupBy("run")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "place")).alias("first"))
        .filter("n = 1")
        .groupBy("first.doc_id")
        .agg(F.collect_list("first.place").alias("own"))
    )
    words = F.col("runs") + WORDS - 1
    posted = posted.join(own, "doc_id", "left").select("key", "doc_id", words.alias("words"), (words - _words_of_own("own", "runs")).alias("common"))
    posted = _stored(posted.filter(F.col("common") >= threshold * F.col("words")), f"{folder}/bounded")

    def linked(pairs: DataFrame, step: int) -> DataFrame:
        """The pairs (a, b) whose texts are similar enough."""
        pairs = _stored(pairs.withColumn("part", F.pmod(F.xxhash64("a"), F.lit(PARTS))), f"{folder}/pairs-{step}")
        left = sequences.select(F.col("doc_id").alias("a"), F.col("short").alias("left"))
        right = sequences.select(F.col("doc_id").alias("b"), F.col("short").alias("right"))
        # A centre can be in most of the pairs, so each part of them gets a copy of its runs.
        right = pairs.select("b", "part").distinct().join(right, "b")
        similarity = F.arrow_udf(lambda x, y: _similarities(x, y, threshold), DoubleType())
        pairs = pairs.join(left, "a").join(right, ["b", "part"])
        return _stored(pairs.filter(similarity("left", "right") >= threshold).select("a", "b"), f"{folder}/links-{step}")

    def unsettled(waiting: DataFrame) -> DataFrame:
        """Postings of the keys that more than one class is left of."""
        split = waiting.groupBy("key").agg(F.min("class_id").alias("lo"), F.max("class_id").alias("hi")).filter("lo < hi")
        return waiting.join(split.select("key"), "key")

    def joined_classes(name: int | str) -> DataFrame:
        """Classes by all links so far."""
        return connected_components(reduce(DataFrame.unionByName, links), f"{folder}/classes-{name}").withColumnRenamed("id", "doc_id")

    # A round looks at about PARTNERS partners for each posting of the first one; fewer postings get more centres.
    links: list[DataFrame] = []
    postings = waiting_now = posted.count()
    waiting = posted.withColumn("class_id", F.col("doc_id"))
    possible = F.least("x.common", "y.common") >= threshold * F.greatest("x.words", "y.words")
    while waiting_now:
        step = len(links)
        if step:
            sizes = waiting.groupBy("key", "class_id").agg(F.count("*").alias("members"))
            smallest = Window.partitionBy("key").orderBy("members", F.col("words") - F.col("common"), "words", "doc_id")
            ranked = waiting.join(sizes, ["key", "class_id"]).withColumn("place", F.row_number().over(smallest))
            chosen = ranked.filter(F.col("place") <= PARTNERS * postings // waiting_now).select("doc_id", F.lit(True).alias("central"))
            waiting = waiting.join(chosen.distinct(), "doc_id", "left").withColumn("central", F.col("central").isNotNull())
            waiting = _stored(waiting, f"{folder}/centred-{step}")
            x, y = waiting.alias("x"), waiting.filter("central").alias("y")
            once = ~F.col("x.central") | (F.col("x.doc_id") > F.col("y.doc_id"))
            first_shared = F.array_min(F.array_intersect("x.keys", "y.keys")) == F.col("x.key")
            pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.class_id") != F.col("y.class_id")) & possible & once & first_shared)
            pairs = pairs.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
            # Centres meet all others of their keys.
            waiting = unsettled(waiting.filter("not central").drop("central"))
        else:
            # Most copies are linked by one comparison, which saves those with the centres of their other sketches.
            centre = F.min(F.struct(F.col("words") - F.col("common"), "words", "doc_id", "common")).alias("y")
            x, y = waiting.alias("x"), waiting.groupBy("key").agg(centre).select("key", "y.*").alias("y")
            nearest = F.min(F.struct(F.col("y.words") - F.col("y.common"), "y.words", "y.doc_id")).alias("c")
            pairs = x.join(y, "key").filter((F.col("x.doc_id") != F.col("y.doc_id")) & possible)
            pairs = pairs.groupBy(F.col("x.doc_id").alias("a")).agg(nearest).select("a", F.col("c.doc_id").alias("b"))
        links.append(linked(pairs, step))
        if not step:
            # Each text has one link at most, so two steps along them lead most copies to the same one.
            after = links[0].select(F.col("a").alias("b"), F.col("b").alias("c"))
            classes = links[0].join(after, "b", "left").select(F.col("a").alias("doc_id"), F.coalesce("c", "b").alias("class_id"))
        elif waiting.count():
            classes = joined_classes(step)
        else:
            break
        waiting = waiting.select("key", "doc_id", "words", "common").join(classes, "doc_id", "left")
        waiting = waiting.withColumn("class_id", F.coalesce("class_id", "doc_id"))
        waiting = waiting.withColumn("keys", F.collect_list("key").over(Window.partitionBy("doc_id")))
        waiting = _stored(unsettled(waiting), f"{folder}/waiting-{step}")
        waiting_now = waiting.count()

    classes = joined_classes("all") if links else spark.createDataFrame([], "doc_id long, class_id long")
    named = firsts.join(classes, "doc_id", "left")
    named = named.select("digest", F.coalesce("class_id", "doc_id").alias("class_id"))
    alone = sketches.filter("runs = 0").select("doc_id", F.col("doc_id").alias("class_id"))
    return worded.select("doc_id", "digest").join(named, "digest").select("doc_id", "class_id").unionByName(alone)


def _similarities(left: pa.Array, right: pa.Array, threshold: float) -> pa.Array:
    rows = zip(left, right)
    return pa.array([aligned_similarity(a.values.to_numpy(), b.values.to_numpy(), threshold) for a, b in rows], pa.float64())


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: doc_id and class_id."""
    return near_duplicate_classes(table(spark, data_dir, "documents"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, all columns kept: the smallest doc_id."""
    others = near_duplicate_classes(docs).filter("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
