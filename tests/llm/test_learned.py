"""Operators that learn from labelled documents: held-out accuracy and odd rows."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import language, quality, toxicity
from tidemark.llm.corpus import held_out, table

ODD = [(1, None), (2, ""), (3, " \n"), (4, "x" * 50_000), (4, "x" * 50_000), (5, "1234 !?")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows, with columns whose names the operators use themselves."""
    rows = spark.createDataFrame(ODD, "doc_id long, text string")
    return rows.withColumn("lang", F.lit("en")).withColumn("score", F.lit("mine")).withColumn("toxic", F.lit(7))


def test_toxicity_finds_most_held_out_cases(spark, data_root):
    data = f"{data_root}/sf0.1"
    rows = toxicity.document_toxicity(spark, data).join(table(spark, data, "labels"), "doc_id")
    rows = rows.filter("held_out").select("toxic", "predicted", "score").toPandas()
    assert rows["score"].between(0, 1).all()
    assert ((rows.toxic == 1) & (rows.predicted == 1)).sum() >= 0.6 * (rows.toxic == 1).sum()
    assert ((rows.toxic == 0) & (rows.predicted == 1)).sum() <= 0.02 * (rows.toxic == 0).sum()


def test_toxic_phrase_of_ordinary_words(spark):
    """Made-up texts: both classes hold the same words, only toxic ones hold "green river"."""
    rng, rows = random.Random(5), []
    for i in range(1_000):
        words = [f"w{rng.randrange(8)}" for _ in range(30)]
        toxic = i % 2
        words[10:10] = ["green", "river"] if toxic else ["river", "green"]
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    clean = " ".join(f"w{rng.randrange(8)}" for _ in range(30))
    texts = [f"{clean} green river {clean}", f"{clean} river green {clean}", f"{clean} green river {(clean + " ") * 20}"]
    bad, good, longer = model.evidence(texts, toxicity.KnownWords(model))[:, 0]
    assert bad > longer > good
    bad, good = model.score(texts[:2], toxicity.KnownWords(model))
    assert bad > 0.5 > good


def test_letters_of_many_words_are_judged_at_once():
    """Made-up ratios for some of the letter runs of random words."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcé漢𝒳1", k=rng.randrange(1, 12))) for _ in range(500)]
    runs = sorted({run for word in words for run in toxicity._runs(word)})
    seen = {run: rng.uniform(-2, 2) for run in rng.sample(runs, len(runs) // 3)}
    unseen = {run[:-1]: rng.uniform(-2, 2) for run in rng.sample(runs, len(runs) // 3)}
    found = toxicity.LetterModel.of(seen, unseen).ratios(words)
    for word, ratio in zip(words, found):
        expected = sum(seen[run] if run in seen else unseen.get(run[:-1], 0.0) for run in toxicity._runs(word))
        assert ratio == pytest.approx(expected, abs=1e-9)


def test_left_contexts_are_counted_over_all_documents(spark):
    docs = spark.createDataFrame([(i, f"a{i % 70} b c") for i in range(200)] + [(200, None)], "doc_id long, text string")
    words = np.sort(np.array([xxhash.xxh64_intdigest(w) | 1 for w in ("b", "c")], np.uint64))
    found = toxicity._left_contexts(docs.repartition(5), words)
    assert sorted(found[:2]) == [1, 70] and found[2] == 1


def test_many_left_contexts_are_estimated(spark):
    """Made-up texts: one word after 20,000 others, one after 127."""
    texts = [" ".join(f"w{i * 100 + j} often" for j in range(100)) for i in range(200)] + ["", " ".join(f"v{i} seldom" for i in range(127))]
    docs = spark.createDataFrame([(text,) for text in texts], "text string").repartition(6)
    hashes = {w: xxhash.xxh64_intdigest(w) | 1 for w in ("often", "seldom")}
    words = np.sort(np.array(list(hashes.values()), np.uint64))
    found = toxicity._left_contexts(docs, words)
    assert found[np.searchsorted(words, np.uint64(hashes["seldom"]))] == 127
    assert abs(found[np.searchsorted(words, np.uint64(hashes["often"]))] / 20_000 - 1) < 0.25


def test_toxicity_of_odd_rows(spark, odd_docs, sf001):
    kept = toxicity.keep_ordinary(odd_docs, table(spark, sf001, "labels"))
    assert kept.columns == odd_docs.columns
    assert kept.count() == len(ODD)
    model = toxicity.fit_toxicity(odd_docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert odd_docs.filter(toxicity.toxicity_score(model, "text") > 0.5).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    rows = language.document_languages(spark, sf001).join(table(spark, sf001, "documents"), "doc_id")
    right, total = rows.filter("held_out").agg(F.count_if(F.expr("lang = lang_pred")), F.count("*")).first()
    assert right >= 0.95 * total


def test_a_notice_before_every_document_changes_little(spark, sf001):
    """Made-up notice in one language at the head of all documents, longer than a sampled stretch."""
    docs = table(spark, sf001, "documents").filter("char_length(text) > 1500")
    notice = docs.filter("lang = 'en'").orderBy("doc_id").first()["text"][:420]
    docs = docs.withColumn("text", F.concat(F.lit(notice + " "), "text"))
    found = language.language_of(language.fit_language(docs), "text")["lang"]
    right, total = docs.filter(held_out("doc_id")).agg(F.count_if(found == F.col("lang")), F.count("*")).first()
    assert total > 50 and right >= 0.95 * total


def test_texts_in_no_language_are_dropped(spark, sf001):
    """Made-up random letters, digits and an unknown script among real documents."""
    rng = random.Random(2)
    strange = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n)) for n in (300, 3000)]
    strange += ["".join(rng.choices("0123456789abcdef", k=900)), "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(400))]
    docs = table(spark, sf001, "documents")
    added = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(strange)], "doc_id long, text string")
    kept = language.keep_identified(docs.unionByName(added, allowMissingColumns=True))
    assert kept.columns == docs.columns
    assert kept.filter("doc_id < 0").count() == 0 and kept.count() == docs.filter("text is not null").count()


def test_words_of_all_documents_are_learned(spark):
    """Made-up languages of 3,000 words, which no hundred documents hold all of."""
    letters = {"aa": "abcdefgh", "bb": "efghijkl"}
    rng = random.Random(3)
    words = {lang: ["".join(rng.choices(own, k=6)) for _ in range(3_000)] for lang, own in letters.items()}
    rows = [(i, " ".join(rng.choices(words[lang], k=20)), lang) for i in range(2_000) for lang in letters]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.withColumn("doc_id", F.monotonically_increasing_id())
    model = language.fit_language(docs)
    texts = [" ".join(listed) for listed in words.values()]
    assert list(model.predict(texts)["lang"]) == list(letters)
    # A known word is one phrase.
    assert model.phrases(texts)[0].min(axis=1).max() <= 1.1 * 3_000


def test_languages_of_odd_rows(spark, odd_docs):
    model = language.fit_language(odd_docs.limit(0))
    assert {r[0] for r in odd_docs.select(language.language_of(model, "text")["lang"]).collect()} == {"und"}
    kept = language.keep_identified(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [4, 4]


def test_phrases_are_longest_matches():
    """The parse table gives the same phrases as a search in the sample text."""
    sample, text = [5, 2, 3, 5, 2, 4, 2, 2], [5, 2, 3, 5, 2, 2, 9, 4, 2, 2, 5]
    joined = "".join(map(chr, sample))
    phrases, start = 1, 0
    for end in range(1, len(text) + 1):
        if "".join(map(chr, text[start:end])) not in joined and end - start > 1:
            phrases, start = phrases + 1, end - 1
    steps = language._parse_table(language._suffix_automaton(sample), 0, width=10)
    state, ended = 0, 0
    for symbol in text:
        after = int(steps[state + symbol])
        ended, state = ended + (after >> 30), after & ((1 << 30) - 1)
    # The symbol that the sample lacks is a phrase of its own and starts the next one.
    assert abs(ended + 1 - phrases) <= 1


def test_quality_tells_held_out_documents_apart(spark, sf001):
    rows = quality.document_quality(spark, sf001).join(table(spark, sf001, "labels"), "doc_id").filter("held_out")
    right, total = rows.agg(F.count_if(F.expr("keep = (quality = 1)")), F.count("*")).first()
    assert right >= 0.9 * total


def test_sparse_sites_shrink_toward_the_mean(spark):
    """Made-up sites: one good document moves a site less than a hundred do."""
    rows = [(f"large{i}", 200, 200.0 * (i % 2)) for i in range(6)] + [("small", 1, 1.0)]
    groups = spark.createDataFrame(rows, "host string, n long, good double")
    found = {r["host"]: r["posterior"] for r in quality._shrunk(groups, F.lit(0.5)).collect()}
    assert 0.5 < found["small"] < found["large1"] < 1


def test_quality_of_odd_rows(spark, odd_docs, sf001):
    weights = quality.fit_quality(table(spark, sf001, "documents"), table(spark, sf001, "labels"))
    scored = quality.score_quality(odd_docs.withColumn("source", F.lit(None)), weights, "source", "lang")
    assert scored.filter("score between 0 and 1").count() == len(ODD)
    assert quality.score_quality(odd_docs.limit(0), weights, "lang", "lang").count() == 0
