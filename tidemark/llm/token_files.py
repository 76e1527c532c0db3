"""Token ids as Parquet files that can be read in part.

A data set holds one row per document: its id, its number of tokens and the ids
as a list column. Rows are in ascending order of document id, within and across
files. Ids are delta encoded, row groups and pages are kept small, and each page
is indexed, so a reader fetches the ids of a few documents, or only the counts,
without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from tidemark.llm.corpus import table, tokenizer_file
from tidemark.sources.tables import fresh_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0


class CachedTokenizer:
    """A byte-level tokenizer that encodes each stretch between spaces once.

    Such a tokenizer always starts a new piece at a space that follows another
    character, unless several spaces stand together; texts with double spaces
    are encoded whole.
    """

    LIMIT = 600_000

    def __init__(self, definition: str):
        self.definition = definition
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.spaced = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.known: dict[str, bytes] = {}

    def __reduce__(self):
        return CachedTokenizer, (self.definition,)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces as one text; each begins at a token with a space."""
        for start in range(0, len(pieces), 2_000):
            part = pieces[start : start + 2_000]
            ids = self._whole(" " + " ".join(part))
            first = np.append(self.spaced[ids].nonzero()[0], len(ids)) * 4
            data = ids.tobytes()
            self.known.update(zip(part, (data[a:b] for a, b in zip(first[:-1].tolist(), first[1:].tolist()))))

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def encode(self, texts: pa.Array, end: int) -> pa.ListArray:
        """Ids of each text, closed by ``end``; a null text counts as empty."""
        texts = texts.fill_null("")
        whole = pc.or_(pc.match_substring(texts, "  "), pc.ends_with(texts, " "))
        split = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts, pieces = split.offsets.to_numpy(), split.flatten()
        firsts = pc.if_else(whole, texts, pieces.take(pa.array(starts[:-1])))
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > self.LIMIT:
            # What occurs again is worth its room; most pieces occur once.
            self.known = {piece: self.known[piece] for piece in distinct if piece in self.known}
        self._learn([piece for piece in distinct if piece and piece not in self.known])

        rows = [self.known.get(piece, b"") for piece in distinct]
        for first in self.tokenizer.encode_batch_fast(firsts.to_pylist(), add_special_tokens=False):
            rows.append(np.array(first.ids, "<u4").tobytes())
        rows.append(np.array([end], "<u4").tobytes())
        bounds = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
        ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(rows), np.int32)))

        order = pieces.indices.to_numpy().copy()
        order[starts[:-1]] = len(distinct) + np.arange(len(texts))
        found = ids.take(pa.array(np.insert(order, starts[1:], len(rows) - 1)))
        ends = found.offsets.to_numpy()[starts + np.arange(len(starts))]
        return pa.ListArray.from_arrays(pa.array(ends), found.values)


def encode_documents(text: str | Column, path: str | None = None, end: int = END_OF_DOCUMENT) -> Column:
    """Token ids of a text, closed by ``end``; a null text counts as empty."""
    with open(path or tokenizer_file(TOKENIZER_FILE), encoding="utf-8") as file:
        shipped = SparkSession.active().sparkContext.broadcast(CachedTokenizer(file.read()))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield shipped.value.encode(batch, end)

    return encode(text)


def write_token_files(
    docs: DataFrame, ids: Column, path: str, row_group_bytes: int = 16 << 20, page_rows: int = 200
) -> None:
    """Write ``ids`` of each row of ``docs(doc_id, text)`` to a new folder, by ascending doc_id.

    Rows are put in order before ``ids`` is computed, so finding the range of
    each file doesn't compute it as well. Equal ids stay next to each other,
    null ids come first.
    """
    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .select("doc_id", ids.alias("ids"))
        .select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")
        .write.option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.row.count.limit", page_rows)
        .option("compression", "zstd")
        .parquet(path)
    )


def document_starts(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids start in the whole data set: doc_id, start, n_tokens.

    Only the counts are read. Sums per file give each file its offset, so no
    task sees more than the counts of one file.
    """
    rows = spark.read.parquet(path).select(
        "doc_id", "n_tokens", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")
    )
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("file", F.coalesce(earlier, F.lit(0)).alias("offset"))
    before = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("row")) - F.col("n_tokens")
    return rows.withColumn("before", before).join(files, "file").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "file", "row"
    )


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned crc32 of ids as little-endian unsigned 32-bit integers."""
    return pa.array([zlib.crc32(row.values.to_numpy().astype("<u4").tobytes()) if row.is_valid else None for row in ids], pa.int64())


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document, write the ids as files and describe what they hold.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32, all read back from the files.
    """
    docs = table(spark, data_dir, "documents")
    path = fresh_dir(spark, "tokens")
    write_token_files(docs, encode_documents("text"), path)
    rows = spark.read.parquet(path).select(
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("row"),
        ids_crc32("ids").alias("ids_crc32"),
    )
    starts = document_starts(spark, path)
    return starts.join(rows, ["file", "row"]).select("doc_id", "start", "n_tokens", "ids_crc32")
