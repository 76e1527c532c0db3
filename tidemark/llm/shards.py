"""Shards of bounded size by extendible hashing.

A document's hash decides its shard. The directory looks at as many leading bits
as it must: a bucket that is too large is split on the next bit, and the others
stay whole. So shards stay balanced without moving documents that fit, and a
document's shard follows from its hash and the directory alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.corpus import table
from tidemark.sources.tables import fresh_dir

#: Bits by which the directory can grow in one pass over the sizes.
STEP = 12
_BITS = 60


def assign_shards(docs: DataFrame, limit: int) -> DataFrame:
    """Shard of each row of ``docs(doc_id, text)``: doc_id, n_bytes and shard.

    A shard is named by the bits that its documents' hashes share, and holds at
    most ``limit`` bytes of text; a longer document has a shard of its own. Rows
    that are equal in id and text can't be split by hash: they get numbered
    overflow shards, as in ``0110.2``. A null text has no bytes.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "shards")
    hashed = F.lpad(F.bin(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _BITS)), _BITS, "0")
    docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), hashed.alias("bits")
    ).write.parquet(f"{folder}/sizes")
    rest = spark.read.parquet(f"{folder}/sizes")
    done = None
    for depth in range(0, _BITS, STEP):
        cells = rest.groupBy(F.substring("bits", 1, depth + STEP).alias("bits")).agg(
            F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("rows")
        )
        depths = F.explode(F.sequence(F.lit(depth), F.lit(depth + STEP))).alias("depth")
        grown = cells.select("bits", "n_bytes", "rows", depths).withColumn("shard", F.expr("substring(bits, 1, depth)"))
        fits = grown.groupBy("shard").agg(F.sum("n_bytes").alias("total"), F.sum("rows").alias("rows"))
        fits = fits.filter((F.col("total") <= limit) | (F.col("rows") == 1)).select("shard")
        directory = grown.join(fits, "shard").groupBy("bits").agg(F.min_by("shard", "depth").alias("shard"))
        directory = directory.withColumnRenamed("bits", "cell")
        placed = rest.withColumn("cell", F.substring("bits", 1, depth + STEP)).join(directory, "cell", "left").drop("cell")
        placed.write.parquet(f"{folder}/{depth}")
        placed = spark.read.parquet(f"{folder}/{depth}")
        settled = placed.filter(F.col("shard").isNotNull()).drop("bits")
        done = settled if done is None else done.unionByName(settled)
        rest = placed.filter(F.col("shard").isNull()).drop("shard")
        if rest.isEmpty():
            return done.select("doc_id", "n_bytes", "shard")
    before = F.row_number().over(Window.partitionBy("bits").orderBy("doc_id")) - 1
    fitting = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest("n_bytes", F.lit(1))))
    page = F.floor(before / fitting).cast("string")
    overflow = rest.select("doc_id", "n_bytes", F.concat_ws(".", "bits", page).alias("shard"))
    return done.select("doc_id", "n_bytes", "shard").unionByName(overflow)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of at most 16 MiB of text: doc_id, n_bytes, shard."""
    return assign_shards(table(spark, data_dir, "documents"), limit=16 << 20)
