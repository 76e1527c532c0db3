"""Datasets whose readers only ever see a whole, committed version.

A versioned dataset is a folder of generations, ``gen-00000001``, ``gen-00000002``
and so on, each a complete Parquet dataset, plus a ``_commits`` folder. A
generation becomes visible only when its commit marker ``_commits/<n>`` is
created, after Spark's write of that generation has finished. Creating a file
that must not exist yet is atomic, so a reader sees either the old generation
or the new one, never a partial write; a writer that dies mid-write leaves an
uncommitted generation that readers ignore and the next commit skips past.

The commit marker may carry a short note, used by streaming jobs to record the
last micro-batch folded into a generation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sources import fs

_COMMITS = "_commits"


def _gen_name(n: int) -> str:
    return f"gen-{n:08d}"


def committed(spark: SparkSession, root: str) -> list[int]:
    """Committed generation numbers of ``root``, ascending."""
    out = []
    for name in fs.list_names(spark, f"{root}/{_COMMITS}"):
        if name.isdigit():
            out.append(int(name))
    return sorted(out)


def current_path(spark: SparkSession, root: str) -> str | None:
    gens = committed(spark, root)
    return f"{root}/{_gen_name(gens[-1])}" if gens else None


def current_note(spark: SparkSession, root: str) -> str | None:
    gens = committed(spark, root)
    if not gens:
        return None
    return fs.read_text(spark, f"{root}/{_COMMITS}/{gens[-1]}")


def read_current(
    spark: SparkSession, root: str, schema: T.StructType | None = None
) -> DataFrame | None:
    """The committed generation of ``root``, or None when nothing was committed."""
    path = current_path(spark, root)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path)
    return df.select(*schema.fieldNames()) if schema is not None else df


def _next_number(spark: SparkSession, root: str) -> int:
    taken = set(committed(spark, root))
    for name in fs.list_names(spark, root):
        if name.startswith("gen-") and name[4:].isdigit():
            taken.add(int(name[4:]))
    return max(taken, default=0) + 1


def commit_files(spark: SparkSession, root: str, write: Callable[[str], None], note: str = "") -> str:
    """Let ``write`` fill the folder of a new generation of ``root`` and make it the visible one.

    Returns the folder. ``write`` may read the current generation: the new one
    lies in a different folder until the switch.
    """
    n = _next_number(spark, root)
    path = f"{root}/{_gen_name(n)}"
    write(path)
    if not fs.publish(spark, f"{root}/{_COMMITS}/{n}", note):
        raise RuntimeError(f"generation {n} of {root} was committed by another writer")
    return path


def commit(
    spark: SparkSession, root: str, df: DataFrame, partition_by: Sequence[str] = (), note: str = ""
) -> str:
    """Write ``df`` as Parquet files of a new generation of ``root``; see :func:`commit_files`."""
    return commit_files(spark, root, lambda path: df.write.partitionBy(*partition_by).parquet(path), note)


def superseded(spark: SparkSession, root: str) -> list[str]:
    """Folders of the generations before the current one, as far as they still exist."""
    path = current_path(spark, root)
    names = [name for name in fs.list_names(spark, root) if name.startswith("gen-")]
    return [f"{root}/{name}" for name in sorted(names) if path and f"{root}/{name}" < path]
