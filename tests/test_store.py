"""The score store while several jobs change it at the same time."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from tidemark.plans.score_store import compact_store
from tidemark.schemas import METRICS, SCORE_RUNS
from tidemark.sources import commit_log, fs, store


def batch(spark, ids):
    rows = spark.createDataFrame([(i,) for i in ids], "id string")
    rows = rows.withColumn("timestamp", F.lit("2025-03-01").cast("timestamp_ntz"))
    return rows.withColumns({m: F.lit(0.5) for m in METRICS})


def stored(spark, root):
    return sorted((row["run_seq"], row["id"]) for row in store.read_store(spark, root).collect())


def test_log_changes_are_applied_once_each(spark, scratch):
    def add(i):
        commit_log.change(spark, scratch, lambda state: {"seen": [*state.get("seen", []), i]})

    with ThreadPoolExecutor(8) as jobs:
        list(jobs.map(add, range(40)))
    assert sorted(commit_log.current(spark, scratch)["seen"]) == list(range(40))
    assert [len(state["seen"]) for state in commit_log.history(spark, scratch)] == list(range(1, 41))
    assert not [name for name in fs.list_names(spark, f"{scratch}/_log") if "draft" in name]


def test_appends_and_compaction_at_the_same_time_lose_nothing(spark, scratch):
    store.import_store(spark, scratch, batch(spark, ["a", "a", "b"]).withColumn("run_seq", F.lit(4).cast("long")))
    with ThreadPoolExecutor(5) as jobs:
        appended = [jobs.submit(store.append_run, spark, scratch, batch(spark, [f"x{i}", f"y{i}"])) for i in range(3)]
        rewrites = [jobs.submit(compact_store, spark, scratch) for _ in range(2)]
        runs = {job.result(): i for i, job in enumerate(appended)}
        assert [job.result() for job in rewrites] == [None, None]
    assert sorted(runs) == [5, 6, 7]
    expected = [(run, f"{name}{i}") for run, i in runs.items() for name in "xy"]
    assert stored(spark, scratch) == sorted([(4, "a"), (4, "b"), *expected])
    assert sorted(row["id"] for row in store.read_run(spark, scratch, 6).collect()) == [f"x{runs[6]}", f"y{runs[6]}"]


def test_a_compaction_keeps_runs_appended_while_it_reads(spark, scratch):
    store.append_run(spark, scratch, batch(spark, ["a", "a"]))
    seen = []

    def slow(rows):
        if not seen:
            store.append_run(spark, scratch, batch(spark, ["late"]))
            compact_store(spark, scratch)
        seen.append(rows.count())
        return rows.where("id != 'a'")

    store.rewrite_store(spark, scratch, slow)
    assert seen == [2, 2] and stored(spark, scratch) == [(2, "late")]


def test_half_written_runs_and_empty_batches_take_no_number(spark, scratch):
    assert store.append_run(spark, scratch, batch(spark, ["a"])) == 1
    # Made-up remains of a job that stopped before its run entered the log.
    lost = batch(spark, ["lost"]).withColumn("run_seq", F.lit(None).cast("long"))
    lost.select(*SCORE_RUNS.fieldNames()).write.parquet(f"{scratch}/runs/batch=b0")
    assert store.append_run(spark, scratch, batch(spark, ["a"]).limit(0)) is None
    assert store.append_run(spark, scratch, batch(spark, ["b"])) == 2
    assert stored(spark, scratch) == [(1, "a"), (2, "b")]
    assert store.read_run(spark, scratch, None).count() == 0


def test_a_replayed_stream_batch_is_stored_once(spark, scratch):
    for number in (0, 1, 1, 0, 2):
        store.append_run(spark, scratch, batch(spark, [f"n{number}"]), source=("feed", number))
    store.append_run(spark, scratch, batch(spark, ["other"]), source=("shares", 0))
    assert stored(spark, scratch) == [(1, "n0"), (2, "n1"), (3, "n2"), (4, "other")]
