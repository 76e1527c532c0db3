"""The score store: an append-only table of scoring runs.

Rows lie in folders ``runs/batch=<name>``, each written once. A commit log (see
:mod:`tidemark.sources.commit_log`) lists the folders that make up the store. A
run gets its number when its folder enters the log, so jobs that append at the
same time never share one, and a rewrite only swaps the folders that it has read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schemas import SCORE_RUNS
from tidemark.sources import commit_log

STORE_COLUMNS = SCORE_RUNS.fieldNames()
_STORED = T.StructType([*SCORE_RUNS.fields, T.StructField("batch", T.StringType())])


def _folder(root: str, batch: str) -> str:
    return f"{root.rstrip('/')}/runs/batch={batch}"


def _write(root: str, rows: DataFrame) -> str:
    batch = f"b{uuid.uuid4().hex}"
    rows.select(*STORE_COLUMNS).write.parquet(_folder(root, batch))
    return batch


def _read(spark: SparkSession, root: str, batches: dict[str, int | None]) -> DataFrame:
    """Rows of the folders in ``batches``; a folder with a number there is that run."""
    if not batches:
        return spark.createDataFrame([], SCORE_RUNS)
    reader = spark.read.schema(_STORED).option("basePath", f"{root.rstrip('/')}/runs")
    rows = reader.parquet(*(_folder(root, batch) for batch in batches))
    numbered = [(batch, run) for batch, run in batches.items() if run is not None]
    if numbered:
        numbers = F.broadcast(spark.createDataFrame(numbered, "batch string, number long"))
        rows = rows.join(numbers, "batch", "left").withColumn("run_seq", F.coalesce("number", "run_seq"))
    return rows.select(*STORE_COLUMNS)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """All stored runs in store column order; an absent store reads as empty."""
    return _read(spark, root, commit_log.current(spark, root).get("batches", {}))


def read_run(spark: SparkSession, root: str, run: int | None) -> DataFrame:
    """One run's rows, from the folders that can hold it; no rows for None."""
    batches = commit_log.current(spark, root).get("batches", {})
    rows = _read(spark, root, {batch: number for batch, number in batches.items() if number in (None, run)})
    return rows.where(F.col("run_seq") == F.lit(run))


def last_run(spark: SparkSession, root: str) -> int:
    """Largest run number that the store has given out, 0 when it is empty or absent."""
    return commit_log.current(spark, root).get("last_run", 0)


def append_run(spark: SparkSession, root: str, rows: DataFrame, source: tuple[str, int] | None = None) -> int | None:
    """Append ``rows`` (score columns without ``run_seq``) as the next run, and return its number.

    Earlier runs' files are left untouched. A batch without rows takes no number
    and gives None. ``source`` names a stream and the number of its batch: what a
    stream has appended before is not appended again.
    """
    batch = _write(root, rows.withColumn("run_seq", F.lit(None).cast("long")))
    empty = _read(spark, root, {batch: None}).isEmpty()
    run: int | None = None

    def add(state: dict) -> dict | None:
        nonlocal run
        run = None
        streams = state.get("streams", {})
        if source and streams.get(source[0], -1) >= source[1]:
            return None
        batches, last = state.get("batches", {}), state.get("last_run", 0)
        if not empty:
            run = last = last + 1
            batches = batches | {batch: run}
        return state | {
            "batches": batches,
            "last_run": last,
            "streams": streams | ({source[0]: source[1]} if source else {}),
        }

    commit_log.change(spark, root, add)
    return run


def import_store(spark: SparkSession, root: str, runs: DataFrame) -> None:
    """Make an existing table of runs, numbers included, the whole content of the store at ``root``."""
    batch = _write(root, runs)
    last = _read(spark, root, {batch: None}).agg(F.max("run_seq")).first()[0] or 0
    commit_log.change(spark, root, lambda state: {"batches": {batch: None}, "last_run": last})


def rewrite_store(spark: SparkSession, root: str, step: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the stored rows by what ``step`` makes of them, at once for all readers.

    Runs appended meanwhile stay as they are. If another rewrite was faster,
    ``step`` is applied anew to its result.
    """
    done = False
    while not done:
        read = commit_log.current(spark, root).get("batches", {})
        if not read:
            return
        batch = _write(root, step(_read(spark, root, read)))

        def swap(state: dict) -> dict | None:
            nonlocal done
            now = state["batches"]
            done = read.items() <= now.items()
            kept = {name: run for name, run in now.items() if name not in read}
            return state | {"batches": {batch: None} | kept} if done else None

        commit_log.change(spark, root, swap)


def replaced(spark: SparkSession, root: str) -> list[str]:
    """Folders that were part of the store once and no longer are."""
    states = [state["batches"] for state in commit_log.history(spark, root)]
    return [_folder(root, batch) for batch in dict.fromkeys(b for s in states for b in s) if batch not in states[-1]]
