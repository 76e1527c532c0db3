"""How the tokens of two vocabularies line up over the same text.

Both token sequences are written as the byte offsets where tokens end. Offsets
that occur in both cut the tokens into groups. Most groups hold one token of
each side, and then both sequences advance in step: at the current shift between
their indexes, ever longer stretches are compared at once and jumped over. Only
where they differ are offsets walked one by one, until a common end sets the
next shift.

Both vocabularies start a new token at a space next to visible characters. So
each stretch of a text between spaces is aligned once for each Python worker, in
a run with all other new stretches, and texts are put together from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import batched
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.byte_pairs import RANKS_FILE, BytePairCodec, load_codec
from tidemark.llm.corpus import table, text_slices, tokenizer_file
from tidemark.sources.tables import fresh_dir

PIECES_FILE = "piece_bpe_32k.model"
#: Most distinct token pairs that are sent to every executor; beyond that, they are joined by shuffle.
SMALL_PAIRS = 1_000_000
_OFFSET = np.dtype("<i8")


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes i and j of all offsets with ``a[i] == b[j]``, ascending.

    Both sequences ascend strictly and end in the same offset.
    """
    size = _OFFSET.itemsize
    left, right = memoryview(a.astype(_OFFSET).tobytes()), memoryview(b.astype(_OFFSET).tobytes())
    ends_a, ends_b = a.tolist(), b.tolist()
    runs: list[tuple[int, int, int]] = []
    i = j = 0
    while i < len(ends_a):
        at, to, width, longer = i * size, j * size, size, True
        while width >= size:
            if at < len(left) and left[at : at + width] == right[to : to + width]:
                at, to = at + width, to + width
            else:
                longer = False
            width = width * 2 if longer else width // 2
        run = min(at, len(left)) // size - i
        i, j = i + run, j + run
        runs.append((i - run, j - run, run))
        while i < len(ends_a) and ends_a[i] != ends_b[j]:
            if ends_a[i] < ends_b[j]:
                i += 1
            else:
                j += 1
    starts_a, starts_b, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(starts_a, lengths) + within, np.repeat(starts_b, lengths) + within


class TokenAligner:
    """Aligns the tokens of a byte-pair codec with those of a sentencepiece model.

    Both encode a text with one space put before it.
    """

    LIMIT = 300_000
    #: Groups as text, token pairs as bytes and the number of the codec's tokens.
    Stretch = tuple[str, bytes, int]

    def __init__(self, codec: BytePairCodec, model: bytes):
        self.codec, self.model = codec, model
        self.known: dict[str, TokenAligner.Stretch | None] = {}

    def __reduce__(self):
        return TokenAligner, (self.codec, self.model)

    @cached_property
    def _pieces(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _bytes(self) -> list[bytes]:
        """What each piece stands for."""
        pieces = self._pieces
        names = map(pieces.id_to_piece, range(pieces.get_piece_size()))
        return [
            bytes([int(name[3:-1], 16)]) if pieces.is_byte(i) else name.replace("\u2581", " ").encode()
            for i, name in enumerate(names)
        ]

    @cached_property
    def _lengths(self) -> tuple[np.ndarray, np.ndarray]:
        first = np.zeros(max(self.codec.ranks.values(), default=0) + 1, np.int64)
        for token, i in self.codec.ranks.items():
            first[i] = len(token)
        return first, np.fromiter(map(len, self._bytes), np.int64, len(self._bytes))

    def _align(self, stretches: list[str]) -> list[Stretch | None]:
        """Align stretches as one text; None for those that the two sides do not cut out or spell alike."""
        text = " ".join(stretches)
        ids_a, ids_b = self.codec.encode(" " + text), self._pieces.encode(text)
        if b"".join(map(self._bytes.__getitem__, ids_b)) != f" {text}".encode():
            half = len(stretches) // 2
            return self._align(stretches[:half]) + self._align(stretches[half:]) if half else [None]
        a, b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        ends_a, ends_b = np.cumsum(self._lengths[0][a]), np.cumsum(self._lengths[1][b])
        last_a, last_b = common_ends(ends_a, ends_b)
        names_a, names_b = list(map(str, ids_a)), list(map(str, ids_b))
        groups, i, j = [], 0, 0
        for to_i, to_j in zip((last_a + 1).tolist(), (last_b + 1).tolist()):
            if to_i - i == 1 == to_j - j:
                groups.append(f"{names_a[i]}|{names_b[j]}")
            else:
                groups.append(f"{','.join(names_a[i:to_i])}|{','.join(names_b[j:to_j])}")
            i, j = to_i, to_j
        # Two tokens overlap where neither has ended yet: one pair for each end on either side.
        ends = np.union1d(ends_a, ends_b)
        links = (a[np.searchsorted(ends_a, ends)] << 32) | b[np.searchsorted(ends_b, ends)]

        stops = np.cumsum([len(stretch.encode()) + 1 for stretch in stretches])
        group = np.searchsorted(ends_a[last_a], stops, "right").tolist()
        link = np.searchsorted(ends, stops, "right").tolist()
        token = np.searchsorted(ends_a, stops, "right").tolist()
        shared = (ends_a[last_a][np.array(group, np.int64) - 1] == stops).tolist()
        out: list[TokenAligner.Stretch | None] = []
        g = n = t = 0
        clean = True
        for to_g, to_n, to_t, cut in zip(group, link, token, shared):
            out.append((";".join(groups[g:to_g]), links[n:to_n].tobytes(), to_t - t) if clean and cut else None)
            g, n, t, clean = to_g, to_n, to_t, cut
        return out

    def align(self, texts: list[str]) -> Iterator[Stretch]:
        """Groups, token pairs and number of tokens of each text; empty where the two sides spell it differently."""
        if len(self.known) > self.LIMIT:
            self.known.clear()
        split = [text.split(" ") for text in texts]
        new = sorted({piece for pieces in split for piece in pieces if piece not in self.known})
        # A space among other white space may be part of a longer token: such texts are aligned whole.
        self.known.update((piece, None) for piece in new if not piece or piece[0].isspace())
        for part in batched((piece for piece in new if piece not in self.known), 2_000):
            self.known.update(zip(part, self._align(list(part))))
        for text, pieces in zip(texts, split):
            found = list(map(self.known.__getitem__, pieces))
            if None in found:
                found = [(self._align([text])[0] if text else None) or ("", b"", 0)]
            yield ";".join(map(itemgetter(0), found)), b"".join(map(itemgetter(1), found)), sum(map(itemgetter(2), found))


def load_aligner(folder: str | None = None) -> TokenAligner:
    """Aligner of the byte-level and the sentencepiece vocabulary of a tokenizer folder."""
    with open(tokenizer_file(PIECES_FILE, folder), "rb") as file:
        return TokenAligner(load_codec(tokenizer_file(RANKS_FILE, folder)), file.read())


def align_tokens(aligner: TokenAligner, text: str | Column) -> Column:
    """Struct (n_a, groups, pairs, times) of a text.

    ``n_a`` counts the first vocabulary's tokens. ``groups`` lists the ids of each
    group, ``a1,a2|b1;a3|b2``. ``pairs`` holds each pair of overlapping tokens once,
    the first id in the upper 32 bits, and ``times`` how often it occurs. Null and
    empty texts have no tokens, and neither have texts that the second
    vocabulary does not spell byte for byte.
    """
    shipped = SparkSession.active().sparkContext.broadcast(aligner)

    @F.arrow_udf("n_a bigint, groups string, pairs array<bigint>, times array<int>")
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in text_slices(batch.to_pylist()):
                groups, links, n_a = zip(*shipped.value.align(part))
                counted = [np.unique(np.frombuffer(link, np.int64), return_counts=True) for link in links]
                ends = pa.array(np.cumsum([0, *(len(pairs) for pairs, _ in counted)]), pa.int32())
                pairs, times = map(np.concatenate, zip(*counted))
                yield pa.StructArray.from_arrays(
                    [
                        pa.array(n_a, pa.int64()),
                        pa.array(groups, pa.string()),
                        pa.ListArray.from_arrays(ends, pa.array(pairs)),
                        pa.ListArray.from_arrays(ends, pa.array(times, pa.int32())),
                    ],
                    ["n_a", "groups", "pairs", "times"],
                )

    return align(text)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many rows of ``aligned(pairs)`` each pair occurs, and whether no pair of its first token has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    most = F.max("n_docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "n_docs", (F.col("n_docs") == most).alias("best"))


def alignment_report(docs: DataFrame, aligner: TokenAligner, folder: str) -> DataFrame:
    """How the tokens of each row of ``docs(doc_id, text)`` line up, and how usual their pairs are.

    Returns doc_id, n_a, n_b, n_groups, n_links (overlapping token pairs), n_best
    (those that are the most frequent of their first token), count_sum (in how
    many rows each occurs, summed) and groups_sha256 (empty without tokens).
    Texts are tokenized once; the result and the counts go to tables in ``folder``.
    """
    spark = docs.sparkSession
    tokens = docs.select("doc_id", align_tokens(aligner, "text").alias("t")).select("doc_id", "t.*")
    n_links = F.aggregate("times", F.lit(0).cast("long"), lambda total, n: total + n)
    tokens.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "n_a",
        (F.length("groups") - F.length(F.translate("groups", "|", ""))).cast("long").alias("n_groups"),
        n_links.alias("n_links"),
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
        "pairs",
        "times",
    ).write.parquet(f"{folder}/tokens")
    aligned = spark.read.parquet(f"{folder}/tokens")
    pair_counts(aligned).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")
    if counts.count() <= SMALL_PAIRS:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.*")
    usual = links.join(counts, links["pairs"] == counts["pair"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"),
    )
    return aligned.join(usual, "row", "left").select(
        "doc_id",
        "n_a",
        (F.col("n_links") + F.col("n_groups") - F.col("n_a")).alias("n_b"),
        "n_groups",
        "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256",
    )


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the byte-level and the sentencepiece tokens of every document."""
    return alignment_report(table(spark, data_dir, "documents"), load_aligner(), fresh_dir(spark, "alignment"))
