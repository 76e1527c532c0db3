"""What the corpus operators share: tables, the held-out split, words and batches."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
#: Letters of scripts written without spaces: Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters.
SPACELESS = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str | Column) -> Column:
    """True for the fifth of the ids that no model may learn from."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def text_slices(texts: Iterable[str | None], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Cut a batch into lists of about ``chars`` characters, nulls read as empty.

    A longer text makes a list of its own, so memory follows the longest text
    and not the number of rows in a batch.
    """
    held: list[str] = []
    size = 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if held and size + len(text) > chars:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


class WordHashes(dict):
    """64-bit hashes of words by their spelling in a text, for a fixed number of spellings.

    Case and punctuation don't count; a string of punctuation alone gives 0.
    """

    LIMIT = 150_000

    def __missing__(self, written: str) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        word = "".join(WORD.findall(written.lower()))
        self[written] = value = xxhash.xxh64_intdigest(word) | 1 if word else 0
        return value


def word_hashes(text: str | None, known: WordHashes) -> np.ndarray:
    """One unsigned 64-bit hash for each word between white space.

    In scripts that are written without spaces, each letter is a word.
    """
    text = text if isinstance(text, str) else ""
    written = (text if text.isascii() else SPACELESS.sub(r" \g<0> ", text)).split()
    hashes = np.fromiter(map(known.__getitem__, written), np.uint64, len(written))
    return hashes[hashes != 0]


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words in text order; a shorter text is one run."""
    size = min(size, len(words))
    if not size:
        return words
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(out)]
    return mix(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))
