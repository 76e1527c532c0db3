"""Stretches of a text that say the same words over and over.

A run is a stretch of words with a period: words that far apart are the same. If
a run repeats its period p, its suffixes that start p words apart agree for long.
So suffixes are sorted, and classes of them are united from the longest common
prefix down. Each class keeps its positions in order. When two positions become
neighbours, their distance is the smallest one at which the text agrees with
itself there; if it is short against the common prefix, the two seed a run.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import mix, text_slices

#: Words are cut at spaces, tabs and line breaks of ASCII alone.
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
#: A run holds at least this many words, and its period this many times.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: The first two suffixes of any such run share at least this many words.
LEAST_COMMON = min(max(LEAST_WORDS - p, (LEAST_PERIODS - 1) * p) for p in range(1, LEAST_WORDS))

Run = tuple[int, int, int]


def _suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many symbols each shares with the next; the last symbol must be unique."""
    ranks, width = [np.unique(symbols, return_inverse=True)[1]], 1
    while True:
        rank = ranks[-1]
        after = np.zeros_like(rank)
        after[:-width] = rank[width:] + 1
        key = rank * (len(rank) + 1) + after
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(rank)
        rank[order] = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        if rank[order[-1]] == len(rank) - 1:
            break
        ranks.append(rank)
        width *= 2
    first, second = order[:-1], order[1:]
    common = np.zeros(len(first), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        common += (ranks[level][first + common] == ranks[level][second + common]) << level
    return order, common


def _seeds(positions: np.ndarray, order: np.ndarray, common: np.ndarray) -> Iterator[Run]:
    """(position, distance, common words) of suffixes that become neighbours close to each other."""
    long = np.flatnonzero(common >= LEAST_COMMON)
    long = long[np.argsort(-common[long], kind="stable")]
    classes: dict[int, list[int]] = {}
    firsts, seconds = positions[order[long]].tolist(), positions[order[long + 1]].tolist()
    for first, second, shared in zip(firsts, seconds, common[long].tolist()):
        large = classes.setdefault(first, [first])
        small = classes.setdefault(second, [second])
        if len(large) < len(small):
            large, small = small, large
        reach = shared // (LEAST_PERIODS - 1) if shared >= LEAST_WORDS else 1
        last = None
        for x, following in pairwise([*small, None]):
            at = bisect_left(large, x)
            if at < len(large) and large[at] - x <= reach and (following is None or large[at] < following):
                yield x, large[at] - x, shared
            if at and x - large[at - 1] <= reach and large[at - 1] != last:
                yield large[at - 1], x - large[at - 1], shared
            large.insert(at, x)
            last = x
            classes[x] = large


def find_runs(texts: list[list[str]]) -> list[list[Run]]:
    """Runs (start, length, period) of each text's words, by start and then period.

    A run has the smallest period that its words allow, and no neighbouring word
    continues it. Only words near a sequence that its text repeats are sorted.
    """
    number: defaultdict[str, int] = defaultdict(count(1).__next__)
    starts = np.cumsum([0, *(len(words) + 1 for words in texts)])
    flat = np.zeros(starts[-1], np.int64)
    for start, words in zip(starts.tolist(), texts):
        flat[start : start + len(words)] = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    runs: list[list[Run]] = [[] for _ in texts]

    size = len(flat) - LEAST_COMMON
    if size <= 0:
        return runs
    hashed = text[:size].astype(np.uint64)
    whole = np.ones(size, bool)
    for i in range(LEAST_COMMON):
        part = flat[i : i + size]
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + part.astype(np.uint64)
        whole &= part != 0
    places = np.flatnonzero(whole)
    places = places[np.argsort(mix(hashed)[places], kind="stable")]
    same = np.flatnonzero(hashed[places[1:]] == hashed[places[:-1]])
    near = np.zeros(len(flat), bool)
    for i in range(LEAST_COMMON):
        near[places[same] + i] = near[places[same + 1] + i] = True
    positions = np.flatnonzero(near)
    if not len(positions):
        return runs

    symbols = text[positions] * (len(number) + 1) + flat[positions]
    ends = np.append(np.flatnonzero(np.diff(positions) > 1) + 1, len(positions))
    symbols = np.insert(symbols, ends, -1 - np.arange(len(ends)))
    positions = np.insert(positions, ends, -1)
    found: dict[tuple[int, int], int] = {}
    for at, period, shared in _seeds(positions, *_suffix_order(symbols)):
        end = at + period + shared
        found[end, period] = min(at, found.get((end, period), at))
    for (end, period), at in found.items():
        if end - at >= max(LEAST_WORDS, LEAST_PERIODS * period):
            owner = text[at]
            runs[owner].append((int(at - starts[owner]), end - at, period))
    return [sorted(part, key=lambda run: (run[0], run[2])) for part in runs]


def without_repeats(words: list[str], runs: Iterable[Run]) -> list[str]:
    """The words left when each run keeps its first period only."""
    gone = bytearray(len(words))
    for start, length, period in runs:
        gone[start + period : start + length] = b"\1" * (length - period)
    return [word for word, dropped in zip(words, gone) if not dropped] if any(gone) else words


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def repetitions(text: str | Column) -> Column:
    """Struct (runs, collapsed) of a text: its runs, and its words with each run said once.

    The words left are joined by single spaces. A null text counts as empty and
    has no run; its collapsed text is empty.
    """

    @F.arrow_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            runs: list[list[dict[str, int]]] = []
            collapsed: list[str] = []
            for part in text_slices(batch.to_pylist()):
                texts = [WORDS.findall(text) for text in part]
                for words, found in zip(texts, find_runs(texts)):
                    runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                    collapsed.append(" ".join(without_repeats(words, found)))
            yield pa.StructArray.from_arrays(
                [pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.string())], ["runs", "collapsed"]
            )

    return find(text)


def _more_periods(a: Column, b: Column) -> Column:
    """Order of two runs: more repeats of the period first, then the earlier, then the shorter period."""
    repeats = b["length"] * a["period"] - a["length"] * b["period"]
    order = F.when(repeats != 0, repeats).when(a["start"] != b["start"], a["start"] - b["start"])
    return F.signum(order.otherwise(a["period"] - b["period"])).cast("int")


def repetition_report(docs: DataFrame) -> DataFrame:
    """The most repetitive run of each row of ``docs(doc_id, text)``, and digests of all runs.

    Returns doc_id, n_runs; start, length, period and exponent_milli (length
    over period in thousandths) of the run that repeats its period most, null if
    there is none; runs_sha256 (a line ``start,length,period`` for each run) and
    collapsed_sha256 (the text with each run said once). Repeated rows stay.
    """
    found = docs.select("doc_id", repetitions("text").alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    top = found.withColumn("top", F.get(F.array_sort("runs", _more_periods), F.lit(0)))
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
