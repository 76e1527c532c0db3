"""Lexicon scoring on hand-written sentences, and the classifier's laws and quality."""

import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import lexicon as lex
from tidemark.plans import scoring
from tidemark.sources.tables import read_table


def texts(spark, *sentences):
    return spark.createDataFrame([(str(i), s) for i, s in enumerate(sentences)], "id string, text string")


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_polarity_modifiers(spark, lexicon, modifiers):
    out = by_id(
        lex.polarity_subjectivity(
            texts(spark, "good", "very good", "not good", "not very good", "nothing here", "Good, :) bad!"),
            lexicon,
            modifiers,
        )
    )
    assert out["0"]["tb_polarity"] == pytest.approx(0.7)
    assert out["1"]["tb_polarity"] == pytest.approx(0.7 * 1.293)
    assert out["1"]["tb_subjectivity"] == pytest.approx(0.6 * 1.293)
    assert out["2"]["tb_polarity"] == pytest.approx(0.7 * -0.74)
    assert out["3"]["tb_polarity"] == pytest.approx(0.7 * 1.293 * -0.74)
    assert (out["4"]["tb_polarity"], out["4"]["tb_subjectivity"]) == (0.0, 0.0)
    assert out["5"]["tb_polarity"] == pytest.approx((0.7 + 0.5 - 0.7) / 3)


def test_polarity_is_clamped(spark, lexicon, modifiers):
    out = lex.polarity_subjectivity(texts(spark, "very very awful"), lexicon, modifiers).first()
    assert out["tb_polarity"] == -1.0 and out["tb_subjectivity"] == 1.0


def test_valence_shapes(spark, lexicon, modifiers):
    out = by_id(
        lex.valence_scores(
            texts(spark, "nothing to see", "great", "not great", "good but bad", "GREAT stuff!!!", "great stuff"),
            lexicon,
            modifiers,
        )
    )
    assert (out["0"]["vader_neu"], out["0"]["vader_pos"], out["0"]["vader_compound"]) == (1.0, 0.0, 0.0)
    assert out["1"]["vader_compound"] > 0 and out["1"]["vader_pos"] == 1.0
    assert out["2"]["vader_compound"] < 0
    assert out["3"]["vader_compound"] < 0
    assert out["4"]["vader_compound"] > out["5"]["vader_compound"]
    for r in out.values():
        assert -1 <= r["vader_compound"] <= 1
        assert abs(r["vader_pos"] + r["vader_neg"] + r["vader_neu"] - 1) <= 0.002


def test_valence_ranges_on_sample(spark, sf001):
    out = scoring.valence_scores(spark, sf001)
    bad = out.where(
        (F.abs(F.col("vader_pos") + F.col("vader_neg") + F.col("vader_neu") - 1) > 0.002)
        | (F.abs("vader_compound") > 1)
    )
    assert bad.count() == 0
    assert out.count() == scoring.post_plans.post_text(spark, sf001).count()


def test_classifier_laws_and_held_out_accuracy(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    held = scoring.train_sentiment_classifier(spark, data_dir)
    assert held.where((F.abs("flair") < 0.5) | (F.abs("flair") > 1)).count() == 0
    acc = scoring.classifier_holdout_accuracy(spark, data_dir).first()
    assert acc["n_heldout"] >= 200 and acc["accuracy"] >= 0.65


def test_fused_lexicon_pass_equals_separate_jobs(spark, sf001):
    texts = scoring.post_plans.post_text(spark, sf001)
    lexicon, modifiers = read_table(spark, sf001, "lexicon"), read_table(spark, sf001, "modifiers")
    fused = by_id(lex.lexicon_scores(texts, lexicon, modifiers, keep=("timestamp",)))
    pol = by_id(lex.polarity_subjectivity(texts, lexicon, modifiers))
    val = by_id(lex.valence_scores(texts, lexicon, modifiers))
    assert fused.keys() == pol.keys() == val.keys()
    for k, r in fused.items():
        for c in ("tb_polarity", "tb_subjectivity"):
            assert r[c] == pytest.approx(pol[k][c], abs=1e-12)
        for c in ("vader_pos", "vader_neg", "vader_neu", "vader_compound"):
            assert r[c] == pytest.approx(val[k][c], abs=1e-12)
