"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved until the pieces are short, the pieces are encoded on their own,
and neighbours are joined on the way up. Only tokens near the seam can differ
from those of the whole text. A join re-encodes a window around the seam and
widens it until both its edges are places where the split pattern must cut
whatever lies beyond: a space behind a visible character. The tokens outside
then stay as they are. Decoding joins the bytes of the tokens.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import table, tokenizer_file

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Where the encoder splits a text; each match is encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest piece that is encoded in one go, in characters.
LEAF = 16_384


class BytePairCodec:
    """Encodes and decodes with the ranks of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = LEAF):
        self.ranks, self.leaf = ranks, max(1, leaf)

    def __reduce__(self):
        return BytePairCodec, (self.ranks, self.leaf)

    @cached_property
    def _library(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def _edges(self) -> tuple[frozenset[int], frozenset[int]]:
        """Tokens that end in a visible ASCII character, and those that begin with a space."""
        visible = frozenset(i for token, i in self.ranks.items() if 0x20 < token[-1] < 0x7F)
        return visible, frozenset(i for token, i in self.ranks.items() if token[0] == 0x20)

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self._library.encode_ordinary(text)
        half = len(text) // 2
        return self.join(self.encode(text[:half]), self.encode(text[half:]))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of two texts joined, from the tokens of each."""
        visible, space = self._edges
        width, start, end = 8, None, None
        while start is None or end is None:
            if start is None:
                lowest = max(len(left) - width, 0)
                places = range(len(left) - 1, lowest, -1)
                start = next((i for i in places if left[i - 1] in visible and left[i] in space), None)
                start = 0 if start is None and not lowest else start
            if end is None:
                highest = min(width, len(right))
                end = next((i for i in range(1, highest) if right[i - 1] in visible and right[i] in space), None)
                end = len(right) if end is None and highest == len(right) else end
            width *= 2
        seam = self.decode(left[start:] + right[:end]).decode("utf-8")
        return left[:start] + self._library.encode_ordinary(seam) + right[end:]

    def decode(self, ids: list[int]) -> bytes:
        return self._library.decode_bytes(ids)


def load_codec(path: str | None = None) -> BytePairCodec:
    """Codec of a rank file: one base64 token and its rank on each line."""
    with open(path or tokenizer_file(RANKS_FILE), "rb") as lines:
        return BytePairCodec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def int_lists(rows: Iterable[list[int]]) -> pa.Array:
    """An Arrow list column of 32-bit integers; only one row at a time is held as a list."""
    flat, ends = array("i"), array("i", [0])
    for row in rows:
        flat.extend(row)
        ends.append(len(flat))
    return pa.ListArray.from_arrays(*(pa.array(np.frombuffer(part, np.int32)) for part in (ends, flat)))


def encode_text(codec: BytePairCodec, text: str | Column) -> Column:
    """Token ids of a text; a null text counts as empty and has none."""
    shipped = SparkSession.active().sparkContext.broadcast(codec)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield int_lists(shipped.value.encode(value.as_py() or "") for value in batch)

    return encode(text)


def decode_ids(codec: BytePairCodec, ids: str | Column) -> Column:
    """The bytes that token ids stand for; null ids give null."""
    shipped = SparkSession.active().sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = (value.values.to_numpy().tolist() if value.is_valid else None for value in batch)
            yield pa.array([None if row is None else shipped.value.decode(row) for row in rows], pa.binary())

    return decode(ids)


def _encode_and_decode(codec: BytePairCodec, texts: pa.Array, decoded: list[bytes]) -> Iterator[list[int]]:
    """Token ids of each text; the bytes that they decode to are added to ``decoded``."""
    for text in texts:
        ids = codec.encode(text.as_py() or "")
        decoded.append(codec.decode(ids))
        yield ids


def round_trip(codec: BytePairCodec, text: str | Column) -> Column:
    """Struct (ids, decoded): a text's token ids and the bytes that these decode to.

    Same as ``decode_ids`` over ``encode_text``, but a task needs one Python
    worker for both and sends the ids through it once.
    """
    shipped = SparkSession.active().sparkContext.broadcast(codec)

    @F.arrow_udf("ids array<int>, decoded binary")
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            decoded: list[bytes] = []
            ids = int_lists(_encode_and_decode(shipped.value, batch, decoded))
            yield pa.StructArray.from_arrays([ids, pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return convert(text)


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again and return digests of both.

    Returns doc_id, n_tokens, ids_sha256 (decimal ids joined by spaces) and
    decoded_sha256 (the decoded bytes).
    """
    docs = table(spark, data_dir, "documents")
    return round_trip_digests(docs, load_codec()).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def round_trip_digests(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """``docs`` with its token ids decoded again: n_tokens, ids_sha256 and decoded_sha256."""
    encoded = docs.select("doc_id", round_trip(codec, "text").alias("trip"))
    decimal = F.concat_ws(" ", F.col("trip.ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(decimal, 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )
