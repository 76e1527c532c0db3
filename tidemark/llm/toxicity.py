"""Toxicity scores from two Kneser-Ney language models, one per class.

A toxic and an ordinary model count words and pairs of words in labelled
documents. Both back off to the same distribution: in how many different left
contexts a word stands, over all documents. Where the labelled documents say
little about a word, its letters decide how the classes share that probability,
so an unknown form of a known stem is still judged.

A document's evidence is normalised by its length in two ways: the mean of its
words' likelihood ratios, which one insult can raise, and the mean of their
logarithms, which needs many toxic words. Clean text around an insult lowers both.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import WORD, held_out, mix, shingles, table, text_slices

#: Taken off every count. Above 1, as near copies of a text repeat its chance words.
DISCOUNT = 2.0
#: Letters of context before the one that is predicted; "^" starts a word, "$" ends it.
CONTEXT = 5
_LETTERS = 600


def _runs(word: str) -> list[str]:
    """Each letter of a word behind its context."""
    word = f"^{word}$"
    return [word[max(0, i - CONTEXT) : i + 1] for i in range(1, len(word))]


def _letter_codes(text: str) -> np.ndarray:
    """Code points of a text as numbers under ``_LETTERS``; rare scripts share numbers."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return points.astype(np.int64) % _LETTERS


class _Hashes(dict):
    """64-bit hashes of words, for a fixed number of words."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 150_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word) | 1
        return value

    def of(self, text: str) -> np.ndarray:
        """The words of a text in order, behind a 0 for its start."""
        return np.array([0, *map(self.__getitem__, WORD.findall(text.lower()))], np.uint64)


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted value in sorted ``keys``; ``len(keys)`` where it is missing."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, len(keys))


def _hash_runs(letters: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of contexts and of whole runs, from code points by place in the run, 0 where it is shorter."""
    context = np.zeros(len(letters[-1]), np.uint64)
    for points in letters[:-1]:
        context = (context + points) * np.uint64(0x9E3779B97F4A7C15)
    return mix(context), mix(context + letters[-1])


def _listed_runs(runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    padded = np.array([run.rjust(CONTEXT + 1, "\0") for run in runs], f"<U{CONTEXT + 1}")
    return _hash_runs(list(padded.view(np.uint32).reshape(-1, CONTEXT + 1).T.astype(np.uint64)))


@dataclass
class LetterModel:
    """Log-likelihood ratios of letter runs, toxic over ordinary, by sorted hashes.

    ``seen`` belongs to ``runs`` that a class has; ``unseen`` to ``contexts``: the ratio
    of the classes' backoff weights, as their shared probability cancels out. Both
    end with a 0 for what is not listed.
    """

    runs: np.ndarray
    seen: np.ndarray
    contexts: np.ndarray
    unseen: np.ndarray

    @classmethod
    def of(cls, seen: dict[str, float], unseen: dict[str, float]) -> LetterModel:
        runs = _listed_runs(list(seen))[1]
        contexts = _listed_runs([f"{context}$" for context in unseen])[0]
        tables = []
        for hashes, ratios in ((runs, seen), (contexts, unseen)):
            order = np.argsort(hashes)
            tables += [hashes[order], np.append(np.array(list(ratios.values()), float)[order], 0.0)]
        return cls(*tables)

    def ratios(self, words: list[str]) -> np.ndarray:
        """Sum of the ratios of all letters, for each word."""
        points = np.frombuffer("".join(f"^{word}$" for word in words).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        starts = np.cumsum(sizes) - sizes
        place = np.arange(len(points)) - np.repeat(starts, sizes)
        letters = []
        for back in range(CONTEXT, -1, -1):
            earlier = np.zeros(len(points), np.uint64)
            earlier[back:] = points[: len(points) - back]
            letters.append(np.where(place >= back, earlier, 0))
        contexts, runs = _hash_runs(letters)
        at = _find(self.runs, runs)
        found = self.seen[at]
        missing = at == len(self.runs)
        found[missing] = self.unseen[_find(self.contexts, contexts[missing])]
        found[starts] = 0.0
        return np.add.reduceat(found, starts)


@dataclass
class ToxicityModel:
    """Probabilities of words and word pairs in both classes, column 1 for toxic.

    ``words`` and ``pairs`` are sorted hashes. ``single`` and ``paired`` hold what
    the classes' own counts give; ``rest`` is the weight left for the shorter
    context after each word, and ``open`` the weight of the shared distribution.
    The last row of each table stands for everything that is not listed.
    """

    letters: LetterModel
    words: np.ndarray
    single: np.ndarray
    shared: np.ndarray
    open: np.ndarray
    pairs: np.ndarray
    paired: np.ndarray
    rest: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def ratios(self, texts: list[list[str]], known: KnownWords) -> np.ndarray:
        """Log-likelihood ratio of each word of all texts after the word before it."""
        number = known.numbers([word for words in texts for word in words])
        row = np.insert(number, np.cumsum([0, *map(len, texts)]), known.START)
        word = row[1:] != known.START
        paired = self.paired[_find(self.pairs, shingles(known.hashes[row], 2)[word])]
        both = paired + known.rest[row[:-1][word]] * known.single[number]
        return np.log(both[:, 1] / both[:, 0])

    def evidence(self, texts: list[str], known: KnownWords) -> np.ndarray:
        """For each text: the logarithm of its words' mean likelihood ratio, and their mean log-ratio."""
        out = np.zeros((len(texts), 2))
        split = [WORD.findall(text.lower()) for text in texts]
        if not any(split):
            return out
        found, end = self.ratios(split, known), 0
        for i, words in enumerate(split):
            if words:
                ratios = found[end : end + len(words)]
                end += len(words)
                top = ratios.max()
                out[i] = top + np.log(np.exp(ratios - top).mean()), ratios.mean()
        return out

    def score(self, texts: list[str], known: KnownWords) -> np.ndarray:
        return _logistic(self.evidence(texts, known), self.weights)


class KnownWords:
    """What a model says about the words met so far, for a bounded number of words.

    The first row of the tables stands for the start of a text.
    """

    LIMIT = 150_000
    START = 0

    def __init__(self, model: ToxicityModel) -> None:
        self.model = model
        self._clear()

    def _clear(self) -> None:
        self.number: dict[str, int] = {}
        self.hashes = np.zeros(1, np.uint64)
        self.single, self.rest = np.zeros((1, 2)), self.model.rest[-1:]

    def numbers(self, words: list[str]) -> np.ndarray:
        """Row of each word in the tables, which are extended by new words."""
        new = set(words).difference(self.number)
        if new and len(self.number) > self.LIMIT:
            self._clear()
            new = set(words)
        if new:
            self._add(list(new))
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def _add(self, words: list[str]) -> None:
        model, first = self.model, len(self.number) + 1
        self.number.update(zip(words, range(first, first + len(words))))
        hashes = np.array([xxhash.xxh64_intdigest(word) | 1 for word in words], np.uint64)
        at = _find(model.words, hashes)
        toxic = 1 / (1 + np.exp(-np.clip(model.letters.ratios(words), -30, 30)))
        split = np.column_stack((1 - toxic, toxic))
        single = model.single[at] + model.open * model.shared[at, None] * split
        if first + len(words) > len(self.hashes):
            more = max(len(self.hashes), len(words), 10_000)
            self.hashes = np.concatenate((self.hashes, np.zeros(more, np.uint64)))
            self.single = np.concatenate((self.single, np.zeros((more, 2))))
            self.rest = np.concatenate((self.rest, np.zeros((more, 2))))
        rows = slice(first, first + len(words))
        self.hashes[rows], self.single[rows], self.rest[rows] = hashes, single, model.rest[at]


def _logistic(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[1:] + weights[0], -30, 30)))


def _fit_logistic(features: np.ndarray, label: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Newton's method on a few thousand rows of two features."""
    x = np.column_stack((np.ones(len(features)), features))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = _logistic(features, weights)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights = weights + np.linalg.solve(hessian, x.T @ (label - p) - ridge * weights)
    return weights


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Letter runs by class, each word once per document so that repeats don't add up."""

    def flush() -> pd.DataFrame:
        runs: dict[str, list[int]] = {}
        for toxic, counted in enumerate(words):
            for word, n in counted.items():
                for run in _runs(word):
                    runs.setdefault(run, [0, 0])[toxic] += n
            counted.clear()
        c0, c1 = np.array(list(runs.values()), np.int64).reshape(-1, 2).T
        return pd.DataFrame({"run": pd.Series(list(runs), dtype=object), "c0": c0, "c1": c1})

    words: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
    for batch in batches:
        for toxic, text in zip(batch["toxic"], batch["text"]):
            words[toxic].update(set(WORD.findall(text.lower())))
            if len(words[toxic]) > 200_000:
                yield flush()
    yield flush()


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Word pairs by class, each once per document so that repeats don't add up."""
    known = _Hashes()
    for batch in batches:
        for toxic in (0, 1):
            for part in text_slices(batch["text"][batch["toxic"] == toxic]):
                rows = []
                for text in part:
                    words = known.of(text)
                    pairs, at = np.unique(shingles(words, 2), return_index=True)
                    if len(words) > 1:
                        rows.append(np.column_stack((pairs, words[at], words[at + 1])))
                if rows:
                    pair, left, word = np.concatenate(rows).view(np.int64).T
                    yield pd.DataFrame({"pair": pair, "left": left, "word": word, "c0": 1 - toxic, "c1": toxic})


class _Smallest:
    """The smallest ``FEW`` left contexts of each word, as 63-bit hashes, repeats left out."""

    FEW = 128
    ROOM = 500_000

    def __init__(self, words: int) -> None:
        self.limit = np.full(words, np.iinfo(np.int64).max)
        self.parts = [(np.zeros(0, np.int32), np.zeros(0, np.int64))]
        self.size = 0

    def add(self, word: np.ndarray, left: np.ndarray) -> None:
        small = left < self.limit[word]
        self.parts.append((word[small].astype(np.int32), left[small]))
        self.size += int(small.sum())
        if self.size > self.ROOM:
            self.size = 0
            self.rows()

    def rows(self) -> tuple[np.ndarray, np.ndarray]:
        """Words and left contexts kept so far."""
        word, left = map(np.concatenate, zip(*self.parts))
        order = np.lexsort((left, word))
        word, left = word[order], left[order]
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (left[1:] != left[:-1])
        word, left = word[new], left[new]
        place = np.arange(len(word)) - np.searchsorted(word, word)
        full = place == self.FEW - 1
        self.limit[word[full]] = left[full]
        self.parts = [(word[place < self.FEW], left[place < self.FEW])]
        return self.parts[0]


def _left_contexts(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """After how many different words each of ``words`` stands in all documents.

    The last number is that of all other words, taken as one. Up to 127 contexts
    are counted exactly. Of more, the 128 smallest hashes are kept, and the number
    follows from how small they are, within about 9 %.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(words)

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, smallest = _Hashes(), _Smallest(len(shipped.value) + 1)
        for batch in batches:
            for part in text_slices(batch["text"].to_pylist()):
                hashes = np.concatenate([known.of(text) for text in part])
                left, word = hashes[:-1], hashes[1:]
                left, word = left[word != 0], _find(shipped.value, word[word != 0])
                smallest.add(word, (mix(left * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)) >> np.uint64(1)).astype(np.int64))
        word, left = smallest.rows()
        words, first = np.unique(word, return_index=True)
        lists = pa.ListArray.from_arrays(np.append(first, len(left)).astype(np.int32), left)
        for start in range(0, len(words), 10_000):
            rows = slice(start, start + 10_000)
            yield pa.RecordBatch.from_arrays([pa.array(words[rows]), lists[rows]], ["word", "left"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        smallest = _Smallest(len(shipped.value) + 1)
        for batch in batches:
            sizes = pc.list_value_length(batch["left"]).to_numpy()
            smallest.add(np.repeat(batch["word"].to_numpy(), sizes), batch["left"].flatten().to_numpy())
        word, left = smallest.rows()
        words, first, n = np.unique(word, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n), pa.array(left[first + n - 1])], ["word", "n", "top"])

    found = docs.select("text").mapInArrow(contexts, "word int, left array<long>")
    found = found.repartition("word").mapInArrow(merge, "word int, n long, top long").toPandas()
    n = found["n"].to_numpy(float)
    out = np.zeros(len(words) + 1)
    out[found["word"].to_numpy(np.int64)] = np.where(n < _Smallest.FEW, n, (n - 1) / ((found["top"] + 1.0) / 2**63))
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = 8_000, min_count: int = 3) -> ToxicityModel:
    """Fit the models from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    The labelled rows are a uniform sample of at most ``rows_per_class`` for each
    class, held-out ids left out and equal texts taken once, which bounds the
    models; counts under ``min_count`` are left to the backoff. The shared counts
    cover every document. A quarter of the sample is kept apart to turn ratios
    into probabilities. If a class is missing, all scores are near the other's.
    """
    usable = labels.filter(~held_out("doc_id") & F.col("toxic").isNotNull())
    usable = usable.select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    samples = [
        usable.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class)
        for k in (0, 1)
    ]
    sample = samples[0].unionByName(samples[1]).dropDuplicates(["doc_id"])
    texts = (
        docs.select("doc_id", "text")
        .filter(F.col("text").isNotNull())
        .join(F.broadcast(sample), "doc_id")
        .dropDuplicates(["text"])
        .withColumn("apart", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 4)
        .persist(StorageLevel.DISK_ONLY)
    )
    runs = (
        texts.filter(~F.col("apart"))
        .select("toxic", "text")
        .mapInPandas(_count_runs, "run string, c0 long, c1 long")
        .groupBy("run")
        .agg(F.sum("c0").alias("c0"), F.sum("c1").alias("c1"))
        .filter(F.col("c0") + F.col("c1") >= min_count)
        .toPandas()
    )
    counts = (
        texts.filter(~F.col("apart"))
        .select("toxic", "text")
        .mapInPandas(_count_pairs, "pair long, left long, word long, c0 long, c1 long")
        .groupBy("pair", "left", "word")
        .agg(F.sum("c0").alias("c0"), F.sum("c1").alias("c1"))
        .persist(StorageLevel.DISK_ONLY)
    )
    often = F.col("c0") + F.col("c1") >= min_count
    words = counts.groupBy("word").agg(F.sum("c0").alias("c0"), F.sum("c1").alias("c1"))
    total = words.agg(F.sum("c0"), F.sum("c1")).first()
    words, pairs = words.filter(often).toPandas(), counts.filter(often).drop("word").toPandas()
    counts.unpersist()
    words = words.set_index(words.pop("word").to_numpy().view(np.uint64)).sort_index()
    contexts = _left_contexts(docs, words.index.to_numpy())
    model = _word_model(_letter_model(runs), words, np.array([n or 0 for n in total], float), pairs, contexts)

    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = KnownWords(shipped.value)
        for batch in batches:
            single, mean = shipped.value.evidence(list(batch["text"]), known).T
            yield pd.DataFrame({"toxic": batch["toxic"], "single": single, "mean": mean})

    apart = texts.filter("apart").select("toxic", "text")
    seen = apart.mapInPandas(measure, "toxic int, single double, mean double").toPandas()
    texts.unpersist()
    if seen["toxic"].nunique() < 2:
        only = 30.0 if runs["c1"].sum() > runs["c0"].sum() else -30.0
        return replace(model, weights=np.array([only, 0.0, 0.0]))
    return replace(model, weights=_fit_logistic(seen[["single", "mean"]].to_numpy(), seen["toxic"].to_numpy(float)))


def _word_model(
    letters: LetterModel, words: pd.DataFrame, total: np.ndarray, pairs: pd.DataFrame, contexts: np.ndarray
) -> ToxicityModel:
    """Kneser-Ney probabilities from the counts of both classes and the shared left contexts."""
    columns = ["c0", "c1"]
    hashes = words.index.to_numpy(np.uint64)
    counted = np.vstack((words[columns].to_numpy(float), np.zeros((1, 2))))
    single = np.maximum(counted - DISCOUNT, 0) / (total + 1)
    pairs = pairs.assign(pair=pairs["pair"].to_numpy(np.int64).view(np.uint64)).sort_values("pair")
    before = _find(hashes, pairs["left"].to_numpy(np.int64).view(np.uint64))
    kept = np.maximum(pairs[columns].to_numpy(float) - DISCOUNT, 0) * (before < len(hashes))[:, None]
    paired = kept / (counted[before] + 1)
    rest = np.ones_like(counted)
    np.subtract.at(rest, before, paired)
    return ToxicityModel(
        letters,
        hashes,
        single,
        (contexts + 1) / (contexts + 1).sum(),
        1 - single.sum(axis=0),
        pairs["pair"].to_numpy(np.uint64),
        np.vstack((paired, np.zeros((1, 2)))),
        np.maximum(rest, 1e-3),
    )


def _letter_model(runs: pd.DataFrame) -> LetterModel:
    """Kneser-Ney probabilities of letters in both classes over their shared pairs, kept as ratios."""
    contexts: dict[str, list[float]] = {}
    rows = list(zip(runs["run"], runs["c0"], runs["c1"]))
    for run, *counts in rows:
        total = contexts.setdefault(run[:-1], [0, 0, 0, 0])
        for k, c in enumerate(counts):
            total[k] += c
            total[2 + k] += min(c, DISCOUNT)
    pairs = np.zeros((_LETTERS, _LETTERS))
    for run, *counts in rows:
        before, letter = _letter_codes(run[-2:].replace("^", " ").replace("$", " "))
        pairs[before, letter] += sum(counts)
    shared = (pairs + 1) / (pairs + 1).sum(axis=1, keepdims=True)

    def backoff(context: list[float], k: int) -> float:
        return (context[2 + k] + 1) / (context[k] + 1)

    seen = {}
    for run, *counts in rows:
        context = contexts[run[:-1]]
        before, letter = _letter_codes(run[-2:].replace("^", " ").replace("$", " "))
        toxic, ordinary = (
            max(counts[k] - DISCOUNT, 0) / (context[k] + 1) + backoff(context, k) * shared[before, letter]
            for k in (1, 0)
        )
        seen[run] = log(toxic / ordinary)
    return LetterModel.of(seen, {h: log(backoff(c, 1) / backoff(c, 0)) for h, c in contexts.items()})


def toxicity_score(model: ToxicityModel, text: str | Column) -> Column:
    """Probability that a text is toxic. Null and empty texts carry no evidence."""
    shipped = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = KnownWords(shipped.value)
        for batch in batches:
            found = [shipped.value.score(part, known) for part in text_slices(batch)]
            yield pd.Series(np.concatenate(found) if found else [], dtype=float)

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).
    """
    docs = table(spark, data_dir, "documents")
    model = fit_toxicity(docs, table(spark, data_dir, "labels"))
    return docs.select(
        "doc_id", held_out("doc_id").alias("held_out"), toxicity_score(model, "text").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_ordinary(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose toxicity score is under ``threshold``, all columns kept."""
    return docs.filter(toxicity_score(fit_toxicity(docs, labels), "text") < threshold)
