"""Approximate nearest neighbours by the order in which vectors see pivots.

Every vector is represented by its nearest pivots in order of nearness. Each
block of vectors posts its rows in one inverted file per pivot. A query reads
the files of its own nearest pivots only and adds up how far the positions agree
(Spearman's footrule over the prefixes); the best rows of each block are then
ranked by their true cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.corpus import table


def unit_rows(vectors: list) -> np.ndarray:
    """Rows of length 1, in double precision."""
    rows = np.array([np.asarray(v, np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def spread_pivots(sample: np.ndarray, pivots: int) -> np.ndarray:
    """Rows of ``sample`` that lie far apart: each next one is the farthest from those before it.

    Pivots that are close copies of each other would fill every prefix in random order.
    """
    chosen, closest = [0], sample @ sample[0]
    while len(chosen) < min(pivots, len(sample)):
        closest[chosen[-1]] = np.inf
        chosen.append(int(closest.argmin()))
        closest = np.maximum(closest, sample @ sample[chosen[-1]])
    return sample[chosen]


@dataclass(frozen=True)
class PermutationIndex:
    """Pivots, how many of them represent a vector, and the share of rows to rank exactly.

    Rows whose agreement is within ``margin`` of that of the last row in the
    share are ranked too, however many: among close copies of one vector the
    order of pivots says little.
    """

    pivots: np.ndarray
    prefix: int = 64
    share: float = 0.15
    least: int = 200
    margin: float = 0.25

    def permutations(self, rows: np.ndarray) -> np.ndarray:
        return np.argsort(-(rows @ self.pivots.T), axis=1, kind="stable")[:, : self.prefix]

    def search(self, rows: np.ndarray, queries: np.ndarray, nearest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query: its number, its best rows and their cosines."""
        order = self.permutations(rows)
        pivot = order.ravel()
        by_pivot = np.argsort(pivot, kind="stable")
        posted, position = np.divmod(by_pivot, order.shape[1])
        ends = np.searchsorted(pivot[by_pivot], np.arange(len(self.pivots) + 1))
        ranked = min(len(rows), max(self.least, int(self.share * len(rows))))
        for number, seen in enumerate(self.permutations(queries)):
            agreement = np.zeros(len(rows), np.int32)
            for place, p in enumerate(seen):
                file = slice(ends[p], ends[p + 1])
                agreement[posted[file]] += self.prefix - np.abs(position[file] - place)
            cut = np.partition(agreement, len(rows) - ranked)[len(rows) - ranked]
            best = (agreement >= (1 - self.margin) * cut).nonzero()[0]
            cosine = rows[best] @ queries[number]
            top = np.lexsort((best, -cosine))[:nearest]
            yield number, best[top], cosine[top]


def usable(vector: str | Column) -> Column:
    """Whether a vector has a direction: no null, NaN or infinite part, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    nearest: int = 5,
    pivots: int = 256,
    block: int = 8_192,
) -> DataFrame:
    """The ``nearest`` rows by cosine for each query row of ``vectors(vec_id, embedding)``.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id
    and a query is not its own neighbour. Vectors without a direction take no
    part, nor do those of another length than most. Equal vectors are searched
    once, however many rows hold them. Queries are sent to the data in blocks,
    so any number of them can be asked. The pivots are spread over a uniform sample.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "embedding", is_query.alias("asks")).filter(usable("embedding"))
    length = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.filter(F.size("embedding") == (length["length"] if length else 0))
    rows = rows.withColumn("same", F.struct(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")))
    place = F.row_number().over(Window.partitionBy("same").orderBy("vec_id"))
    distinct = (
        rows.withColumn("place", place)
        .filter(F.col("place") <= nearest + 1)
        .groupBy("same")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.min_by("embedding", "vec_id").alias("embedding"))
    )
    asked = rows.filter("asks").select("same", F.col("vec_id").alias("query_id"))
    questions = distinct.join(asked.select("same").distinct(), "same", "left_semi")
    sample = rows.dropDuplicates(["same"]).orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * pivots).collect()
    schema = "query struct<a: long, b: long>, ids array<long>, score double"
    found = spark.createDataFrame([], schema)
    if sample:
        chosen = spread_pivots(unit_rows([row["embedding"] for row in sample]), pivots)
        index = PermutationIndex(chosen, min(64, len(chosen)))
        blocks = 1 + questions.count() // block
        for number in range(blocks):
            part = questions.filter(F.pmod(F.hash("same"), F.lit(blocks)) == number).select("same", "embedding").collect()
            if part:
                names = [tuple(row["same"]) for row in part]
                asked_for = (index, names, unit_rows([row["embedding"] for row in part]))
                found = found.unionByName(_search(distinct, asked_for, nearest, schema))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0])
    found = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= nearest + 1)
    found = found.select(
        F.struct(F.col("query.a"), F.col("query.b")).alias("same"), F.explode("ids").alias("vec_id"), "score"
    )
    closest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    asked = asked.select(F.struct(*(F.col("same")[c].alias(n) for c, n in zip(_names(asked), "ab"))).alias("same"), "query_id")
    return (
        asked.join(found, "same")
        .filter("vec_id != query_id")
        .withColumn("rank", F.row_number().over(closest))
        .filter(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )


def _names(df: DataFrame) -> list[str]:
    return df.schema["same"].dataType.names


def _search(distinct: DataFrame, asked_for: tuple, nearest: int, schema: str) -> DataFrame:
    shipped = distinct.sparkSession.sparkContext.broadcast(asked_for)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, names, queries = shipped.value
        for batch in batches:
            if len(batch):
                ids = batch["ids"].to_numpy()
                out = [
                    {"query": {"a": names[n][0], "b": names[n][1]}, "ids": ids[row], "score": min(score, 1.0)}
                    for n, rows, scores in index.search(unit_rows(batch["embedding"]), queries, nearest + 1)
                    for row, score in zip(rows.tolist(), scores.tolist())
                ]
                yield pd.DataFrame(out)

    return distinct.select("ids", "embedding").mapInPandas(search, schema)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one: query_id, rank, vec_id, score."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
