"""Queries without SQL, checked against plain-Python versions and exact round trips."""

import math
import os
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.operators import lexicon as lex
from tidemark.plans import dashboard as dash_plans
from tidemark.plans import posts as post_plans
from tidemark.plans import scoring
from tidemark.sources.tables import read_table


def _round(x: float, places: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def _strip_punct(piece: str) -> str:
    def is_p(c):
        return unicodedata.category(c).startswith("P") and c != "'"

    start, end = 0, len(piece)
    while start < end and is_p(piece[start]):
        start += 1
    while end > start and is_p(piece[end - 1]):
        end -= 1
    return piece[start:end]


def valence_by_hand(text, valence, kinds, edges):
    """The valence rules of tidemark.operators.lexicon.valence_scores, one post at a time."""
    raw = [p if p.lower() in edges else _strip_punct(p) for p in text.split()]
    raw = [t for t in raw if t]
    low = [t.lower() for t in raw]
    cased = [t != t.lower() for t in raw]
    caps = [c and t == t.upper() for c, t in zip(cased, raw)]
    n_caps, n_cased = sum(caps), sum(cased)
    mixed = 0 < n_caps < n_cased
    contrast = next(((i, kinds[t][1]) for i, t in enumerate(low) if kinds.get(t, ("",))[0] == "contrast"), None)
    n_q = text.count("?")
    em = min(text.count("!"), 4) * 0.292 + (0.96 if n_q > 3 else n_q * 0.18 if n_q > 1 else 0.0)
    vs = []
    for i, tok in enumerate(low):
        v0 = valence.get(tok, 0.0)
        if v0 == 0:
            vs.append(0.0)
            continue
        sign = math.copysign(1.0, v0)
        v = v0 + (sign * 0.733 if caps[i] and mixed else 0.0)
        for k, decay in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if i - k >= 0 and kinds.get(low[i - k], ("",))[0] == "degree":
                v += kinds[low[i - k]][1] * sign * decay
        for k in (1, 2, 3):
            if i - k >= 0 and kinds.get(low[i - k], ("",))[0] == "negator":
                v *= kinds[low[i - k]][1]
        if contrast is not None:
            v *= 0.5 if i < contrast[0] else contrast[1] if i > contrast[0] else 1.0
        vs.append(v)
    s = sum(vs)
    s = s + em if s > 1e-9 else s - em if s < -1e-9 else 0.0
    compound = max(-1.0, min(1.0, s / math.sqrt(s * s + 15.0)))
    ps = sum(v + 1 for v in vs if v > 0)
    ns = sum(v - 1 for v in vs if v < 0)
    nu = float(sum(1 for v in vs if v == 0))
    margin = ps - abs(ns)
    ps, ns = (ps + em if margin > 1e-9 else ps), (ns - em if margin < -1e-9 else ns)
    total = ps + abs(ns) + nu
    share = (lambda x: _round(abs(x) / total, 3)) if total > 0 else (lambda x: 0.0)
    return share(ps), share(ns), share(nu), _round(compound, 4)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_valence_matches_plain_python(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    lexicon, modifiers = read_table(spark, data_dir, "lexicon"), read_table(spark, data_dir, "modifiers")
    valence = {r["token"]: r["valence"] for r in lexicon.collect()}
    kinds = {r["token"]: (r["kind"], r["weight"]) for r in modifiers.collect()}
    edges = set(lex.edge_tokens(lexicon))
    texts = {r["id"]: r["text"] for r in post_plans.post_text(spark, data_dir).collect()}
    got = {r["id"]: tuple(r)[1:] for r in scoring.valence_scores(spark, data_dir).collect()}
    assert set(got) == set(texts)
    wrong = [
        (i, got[i], valence_by_hand(t, valence, kinds, edges))
        for i, t in texts.items()
        if not all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got[i], valence_by_hand(t, valence, kinds, edges)))
    ]
    assert not wrong, wrong[:3]


def test_report_run_equals_scored_posts(spark, sf001):
    appended = scoring.sentiment_report(spark, sf001).drop("run_seq")
    scored = scoring.score_posts(spark, sf001)
    key = ["id"]
    a = {r["id"]: r for r in appended.collect()}
    b = {r["id"]: r for r in scored.select(*appended.columns).collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in appended.columns:
            x, y = a[k][c], b[k][c]
            assert (x == y) or (isinstance(x, float) and math.isclose(x, y, abs_tol=1e-12)), (k, c, x, y)
    assert appended.count() == appended.select(*key).distinct().count()


def test_dashboard_refresh_writes_every_panel(spark, sf001):
    catalog = {r["panel"]: r for r in dash_plans.dashboard_tables(spark, sf001).collect()}
    assert set(catalog) == {"rows", *dash_plans.PANELS}
    rows = dash_plans.dashboard_rows(spark, sf001)
    assert catalog["rows"]["n_rows"] == rows.count()
    heat = spark.read.parquet(catalog["hourly_heatmap"]["path"])
    assert sorted(map(tuple, heat.collect())) == sorted(map(tuple, dash_plans.hourly_heatmap(spark, sf001).collect()))
    top = spark.read.parquet(catalog["top_positive"]["path"]).orderBy("rank").collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in dash_plans.top_positive(spark, sf001).orderBy("rank").collect()]
    assert rows.where(F.col("emotion").isNull()).count() == 0
