"""Random small score tables: cleaning and hourly buckets against a plain-Python version."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import scores as score_ops
from tidemark.operators import timeseries as ts
from tidemark.schemas import METRICS, SCORE_RUNS

BASE = dt.datetime(2025, 3, 1)
value = st.one_of(st.none(), st.just(float("nan")), st.sampled_from([-1.0, -0.5, 0.0, 0.25, 0.5, 0.9, 1.0]))
row = st.tuples(
    st.sampled_from(["a", "b", "c", "d"]),
    st.integers(1, 3),
    st.integers(0, 5 * 3600).map(lambda s: BASE + dt.timedelta(seconds=s)),
    st.lists(value, min_size=7, max_size=7),
)


def _clean_by_hand(rows):
    best = {}
    for i, r, t, vals in rows:
        if t not in best or (r, i) < best[t][0]:
            best[t] = ((r, i), [None if v is not None and math.isnan(v) else v for v in vals])
    return {t: vals for t, (_, vals) in best.items()}


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=0, max_size=25))
def test_clean_and_buckets_match_plain_python(spark, rows):
    # Made-up rows; (id, run_seq) copies must be equal, so derive the metrics from the key.
    first = {}
    rows = [(i, r, t, first.setdefault((i, r), (t, vals))[1]) for i, r, t, vals in rows]
    rows = [(i, r, first[(i, r)][0], vals) for i, r, _, vals in rows]
    df = spark.createDataFrame([(i, r, t, *vals) for i, r, t, vals in rows], SCORE_RUNS)
    expected = _clean_by_hand(rows)
    cleaned = score_ops.clean_scores(df)
    got = {r["timestamp"]: [r[m] for m in METRICS] for r in cleaned.collect()}
    assert got == expected

    dense = {r["bucket"]: r for r in ts.dense_buckets(cleaned).collect()}
    if not expected:
        assert dense == {}
        return
    lo = min(expected).replace(minute=0, second=0)
    top = max(expected)
    hi = top if top == top.replace(minute=0, second=0) else top.replace(minute=0, second=0) + dt.timedelta(hours=1)
    assert sorted(dense) == [lo + dt.timedelta(hours=h) for h in range(int((hi - lo).total_seconds() // 3600) + 1)]
    for k, m in enumerate(METRICS):
        for bucket, r in dense.items():
            vals = [v[k] for t, v in expected.items() if bucket <= t < bucket + dt.timedelta(hours=1) and v[k] is not None]
            assert r[f"{m}_count"] == len(vals)
            assert math.isclose(r[f"{m}_mean"], sum(vals) / len(vals) if vals else 0.0, abs_tol=1e-12)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=0, max_size=25))
def test_per_post_runs_match_plain_python(spark, rows):
    # Made-up rows; copies on (id, run_seq) are made equal as the store promises.
    first = {}
    rows = [(i, r, *first.setdefault((i, r), (t, vals))) for i, r, t, vals in rows]
    df = spark.createDataFrame([(i, r, t, *vals) for i, r, t, vals in rows], SCORE_RUNS)

    def by_hand(pick):
        chosen = {}
        for i, r, t, vals in rows:
            if i not in chosen or pick(r, chosen[i][0]):
                chosen[i] = (r, t, [None if v is not None and math.isnan(v) else v for v in vals])
        return {i: (r, t, vals) for i, (r, t, vals) in chosen.items()}

    def got(df_out):
        return {x["id"]: (x["run_seq"], x["timestamp"], [x[m] for m in METRICS]) for x in df_out.collect()}

    assert got(score_ops.dedup_by_post(df)) == by_hand(lambda r, best: r < best)
    assert got(score_ops.latest_by_post(df)) == by_hand(lambda r, best: r > best)
