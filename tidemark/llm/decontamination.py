"""Benchmark passages in training documents, found by pieces and edit distance.

An item may be copied with a few words changed, added or left out. Cut into one
piece more than the errors allowed, at least one piece must survive as it is. So
documents are searched for exact pieces, and only the words around a hit are
compared with the item, by Myers's bit-parallel edit distance. Case, punctuation
and white space don't count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import WordHashes, shingles, table, word_hashes

LEAK = "array<struct<item_id: long, errors: int, last_word: int>>"


def myers_search(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Fewest edits between ``pattern`` and any stretch of ``text``, and where it ends."""
    size = len(pattern)
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(pattern):
        places[word] |= 1 << i
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, errors = full, 0, size
    best = (size, -1)
    for end, word in enumerate(text):
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        grown = down | (full & ~(diagonal | up))
        shrunk = up & diagonal
        errors += bool(grown & last) - bool(shrunk & last)
        grown, shrunk = (grown << 1) & full, (shrunk << 1) & full
        up = shrunk | (full & ~(diagonal | grown))
        down = grown & diagonal
        best = min(best, (errors, end))
    return best


@dataclass
class BenchmarkIndex:
    """Pieces of benchmark items by length and hash."""

    errors_per_word: float = 0.15
    min_words: int = 8
    phrase_words: int = 3
    items: list[tuple[int, list[int], int]] = field(default_factory=list)
    pieces: dict[int, dict[int, list[tuple[int, int]]]] = field(default_factory=dict)
    short: dict[tuple[int, ...], list[int]] = field(default_factory=dict)

    def add(self, item_id: int, words: np.ndarray) -> None:
        """Index an item. One under ``min_words`` must occur without errors.

        One under ``phrase_words`` is a usual phrase in any text, so it only
        matches a document of the same words.
        """
        if not len(words):
            return
        if len(words) < self.phrase_words:
            self.short.setdefault(tuple(words.tolist()), []).append(item_id)
            return
        errors = int(len(words) * self.errors_per_word) if len(words) >= self.min_words else 0
        for piece in np.array_split(np.arange(len(words)), errors + 1):
            key = int(shingles(words[piece], len(piece))[0])
            self.pieces.setdefault(len(piece), {}).setdefault(key, []).append((len(self.items), int(piece[0])))
        self.items.append((item_id, words.tolist(), errors))

    def keys(self) -> dict[int, np.ndarray]:
        return {size: np.sort(np.fromiter(keys, np.uint64, len(keys))) for size, keys in self.pieces.items()}

    def search(self, words: np.ndarray, keys: dict[int, np.ndarray]) -> list[tuple[int, int, int]]:
        """(item, errors, last word) of each item that the document holds, its best place."""
        found = {item: (0, len(words) - 1) for item in self.short.get(tuple(words[: self.phrase_words].tolist()), [])}
        tried: set[tuple[int, int]] = set()
        for size, sorted_keys in keys.items():
            if len(words) < size:
                continue
            runs = shingles(words, size)
            at = np.minimum(np.searchsorted(sorted_keys, runs), len(sorted_keys) - 1)
            for place in (sorted_keys[at] == runs).nonzero()[0].tolist():
                for number, offset in self.pieces[size][int(runs[place])]:
                    if (number, place - offset) not in tried:
                        tried.add((number, place - offset))
                        item_id, pattern, allowed = self.items[number]
                        first = max(place - offset - allowed, 0)
                        near = words[first : place - offset + len(pattern) + allowed].tolist()
                        errors, end = myers_search(pattern, near)
                        if errors <= allowed:
                            found[item_id] = min(found.get(item_id, (errors, first + end)), (errors, first + end))
        return [(item, *place) for item, place in sorted(found.items())]


def benchmark_indexes(benchmark: DataFrame, errors_per_word: float = 0.15, block_chars: int = 20_000_000) -> Iterator[BenchmarkIndex]:
    """Indexes of ``benchmark(item_id, text)``, each over about ``block_chars`` at most.

    A benchmark of any size is searched whole: a larger one gives more indexes,
    and each is searched for in all documents. Null and empty texts match nothing.
    """
    rows = benchmark.select("item_id", "text").filter(F.col("text").isNotNull() & F.col("item_id").isNotNull())
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // block_chars
    for block in range(blocks):
        index, known = BenchmarkIndex(errors_per_word), WordHashes()
        for item_id, text in rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect():
            index.add(item_id, word_hashes(text, known))
        yield index


def leaked_items(index: BenchmarkIndex, text: str | Column) -> Column:
    """The items that a text holds, with the number of errors and where each ends.

    Places count words from 0. A null or empty text holds none.
    """
    shipped = SparkSession.active().sparkContext.broadcast(index)

    @F.pandas_udf(LEAK)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known, keys = WordHashes(), shipped.value.keys()
        names = ("item_id", "errors", "last_word")
        for batch in batches:
            found = (shipped.value.search(word_hashes(text, known), keys) for text in batch)
            yield pd.Series([[dict(zip(names, leak)) for leak in leaks] for leaks in found], dtype=object)

    return search(text)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item that a document holds: doc_id, item_id, errors, last_word."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    parts = [
        docs.select("doc_id", F.explode(leaked_items(index, "text")).alias("leak")).select("doc_id", "leak.*")
        for index in benchmark_indexes(table(spark, data_dir, "benchmark"))
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, all columns kept."""
    for index in benchmark_indexes(benchmark):
        docs = docs.filter(F.size(leaked_items(index, "text")) == 0)
    return docs
