"""Operators that compare documents or vectors, against brute force on small made-up rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import decontamination, near_duplicates, neighbours
from tidemark.llm.corpus import WordHashes


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def edits(pattern, text):
    before = [0] * (len(text) + 1)
    for i, a in enumerate(pattern):
        row = [i + 1]
        for j, b in enumerate(text):
            row.append(min(before[j] + (a != b), before[j + 1] + 1, row[j] + 1))
        before = row
    return min(before)


def test_edit_search_equals_dynamic_programming():
    rng = random.Random(1)
    for _ in range(500):
        pattern = [rng.randrange(4) for _ in range(rng.randint(1, 12))]
        text = [rng.randrange(4) for _ in range(rng.randint(0, 20))]
        assert decontamination.myers_search(pattern, text)[0] == edits(pattern, text)


def test_benchmark_items_are_found_with_some_words_changed(spark):
    item, rest = words(1, 40), words(2, 300)
    changed = [w if i % 10 else "changed" for i, w in enumerate(item)]
    docs = [
        (1, " ".join(rest[:100] + item + rest[100:])),
        (2, " ".join(rest + changed).upper().replace(" ", ",  ")),
        (3, " ".join(rest)),
        (4, " ".join(rest[:50] + item[:15] + rest[50:])),
        (5, None),
        (6, ""),
        (7, "too short"),
        (8, "it is too short to tell"),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("mine"))
    items = [(1, " ".join(item)), (2, None), (3, ""), (4, "too short"), (1, " ".join(item))]
    items = spark.createDataFrame(items, "item_id long, text string")
    kept = decontamination.without_leaks(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 5, 6, 8]
    assert decontamination.without_leaks(docs, items.limit(0)).count() == 8
    blocks = list(decontamination.benchmark_indexes(items, block_chars=100))
    assert len(blocks) > 1 and sum(len(block.items) for block in blocks) == 2


def test_near_duplicates_equal_all_pairs(spark):
    base, passage = words(3, 150), words(4, 60)
    texts = [" ".join(base)] * 3 + [" ".join(passage + words(50 + i, 5 + i % 12)) for i in range(40)]
    for seed in range(60):
        copy, rng = list(base), random.Random(seed)
        for _ in range(rng.randrange(8)):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(60)}"
        texts.append(" ".join(copy))
    texts += [None, "", "", "one", "one", " ".join(words(9, 400)), "a b c d e f g " * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("key", F.lit(1))
    known = WordHashes()
    runs = [near_duplicates.labelled_runs(text, known) for text in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(runs):
        for j in range(i):
            if len(a) and near_duplicates.aligned_similarity(a, runs[j], 0.8) >= 0.8:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == dict(enumerate(group))
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_no_two_texts_are_compared_twice_in_a_round(spark, monkeypatch):
    """Made-up texts: copies of one text with a third of it changed in turn, so many sketches are shared by unlike texts."""
    base, rows, compared = words(5, 120), [], []
    for i in range(90):
        copy, rng = list(base), random.Random(i)
        start = rng.randrange(80)
        copy[start : start + 40] = words(100 + i % 30, 40)
        copy[rng.randrange(120)] = "new"
        rows.append((i, " ".join(copy)))
    stored = near_duplicates._stored

    def watched(df, path):
        out = stored(df, path)
        if "/pairs-" in path:
            compared.append(out)
        return out

    monkeypatch.setattr(near_duplicates, "_stored", watched)
    near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(compared) > 1
    for pairs in compared[1:]:
        pairs = [frozenset((r["a"], r["b"])) for r in pairs.collect()]
        assert pairs and len(pairs) == len(set(pairs))


def word_edits(a, b):
    """Least number of words to insert, delete or replace."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_copies_with_few_changed_words_are_linked_and_no_others(spark):
    """Made-up texts of 100 words: originals, copies with up to 12 edits, and texts that share half their words."""
    rng = random.Random(4)
    texts, originals = [], []
    for i in range(150):
        original = words(1000 + i, 100)
        copy = list(original)
        for n in range(edits := i % 13):
            place = rng.randrange(len(copy))
            copy[place : place + rng.choice([0, 1, 1, 1, 2])] = [f"other{n}"] * rng.choice([0, 1, 1, 1])
        originals.append((2 * i, edits))
        texts += [original, copy]
    shared = words(7, 50)
    texts += [shared + words(5000 + i, 50) for i in range(30)]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    few = [classes[i + 1] == i for i, edits in originals if edits <= 5]
    assert np.mean(few) >= 0.95
    for i, class_id in classes.items():
        if class_id != i:
            assert word_edits(texts[i], texts[class_id]) <= 0.2 * max(len(texts[i]), len(texts[class_id]))


def test_neighbours_equal_brute_force_on_few_rows(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(150)]
    rows += [(i, [1.0] * 8) for i in range(200, 212)] + [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8), (303, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("mine"))
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, nearest=5).collect()
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in rows if i < 300}
    for query in (0, 50, 100, 200):
        order = sorted((-round(float(usable[query] @ v), 9), i) for i, v in usable.items() if i != query)[:5]
        got = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [i for _, i in got] == [i for _, i in order]
    assert len(found) == 20
    assert neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def test_neighbours_reach_nine_tenths_of_the_true_ones():
    rows = neighbours.unit_rows(list(np.random.default_rng(1).normal(size=(4_000, 64))))
    index = neighbours.PermutationIndex(rows[:256])
    found = {number: set(best.tolist()) for number, best, _ in index.search(rows, rows[:100], 6)}
    true = np.argsort(-(rows[:100] @ rows.T), axis=1)[:, :6]
    assert np.mean([len(found[i] & set(true[i].tolist())) / 6 for i in range(100)]) >= 0.9


def test_neighbours_among_many_close_copies(spark):
    """Made-up vectors, a third of them slightly changed copies of one."""
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4_500, 64))
    vectors[::3] = vectors[0] + 0.05 * rng.normal(size=(1_500, 64))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(rows.coalesce(1), F.col("vec_id") % 25 == 0).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    recall = {True: [], False: []}
    for query, part in found.groupby("query_id"):
        cosine = unit @ unit[query]
        cosine[query] = -2
        recall[query % 3 == 0].append(len(set(part["vec_id"]) & set(np.argsort(-cosine)[:5].tolist())) / 5)
    assert min(np.mean(recall[True]), np.mean(recall[False])) >= 0.95


def test_texts_without_spaces_and_short_questions(spark):
    """Made-up texts; the Chinese ones are characters in random order."""
    rng = random.Random(7)
    page = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(200))
    docs = [(1, page), (2, page[:100] + "新" + page[101:]), (3, page[::-1]), (4, "Quiz: who wrote the old song? Nobody knows it today.")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {1: 1, 2: 1, 3: 3, 4: 4}
    items = spark.createDataFrame([(1, page[120:150]), (2, "Who wrote the old song?")], "item_id long, text string")
    assert [r["doc_id"] for r in decontamination.without_leaks(docs, items).collect()] == [3]
