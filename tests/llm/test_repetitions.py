"""Repeated stretches, compared with a search that tries every period at every word."""

import random

from pyspark.sql import functions as F

from tidemark.llm.repetitions import find_runs, repetition_report, repetitions, without_repeats


def slow_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            run = words[start:end]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(6, 4 * period) and not smaller:
                found.append((start, len(run), period))
            start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_text(rng):
    letters, words = rng.choice(["a", "ab", "abc", "abcdefgh"]), []
    while len(words) < rng.choice([0, 5, 20, 60]):
        unit = rng.choices(letters, k=rng.randint(1, 6))
        words += (unit * rng.randint(1, 7))[: rng.randint(1, 40)]
    return words


def test_runs_equal_an_exhaustive_search():
    rng = random.Random(1)
    texts = [repetitive_text(rng) for _ in range(3000)]
    expected = [slow_runs(words) for words in texts]
    assert sum(map(len, expected)) > 1000
    assert find_runs(texts) == expected
    assert [find_runs([words])[0] for words in texts[:300]] == expected[:300]
    assert find_runs([]) == [] and find_runs([[]]) == [[]]


def test_a_long_text_of_one_period():
    unit = [str(i) for i in range(700)]
    assert find_runs([unit * 40, ["x"] * 30_000]) == [[(0, 28_000, 700)], [(0, 30_000, 1)]]


def test_only_the_first_period_stays():
    words = list("zababababq")
    assert without_repeats(words, find_runs([words])[0]) == list("zabq")


def test_report_on_odd_rows(spark):
    """Made-up texts: null, empty, other white space, repeated rows and two runs that repeat equally often."""
    texts = [None, "", " \t\n", "a a a a a", "b b b b b b", "b b b b b b", "x x " * 8, "c c c c c c d e f d e f d e f d e f d e f d e f"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit("mine"))
    rows = {row["doc_id"]: row for row in repetition_report(docs).collect()}
    assert [rows[i]["n_runs"] for i in range(8)] == [0, 0, 0, 0, 1, 1, 1, 2]
    assert rows[0][2:6] == (None,) * 4 and rows[4][2:6] == (0, 6, 1, 6000)
    assert rows[7][2:6] == (0, 6, 1, 6000)
    found = docs.select("doc_id", repetitions("text").alias("found")).filter("doc_id in (2, 6)").orderBy("doc_id").collect()
    assert [row["found"]["collapsed"] for row in found] == ["", "x x"]
    assert repetition_report(docs.limit(0)).count() == 0
