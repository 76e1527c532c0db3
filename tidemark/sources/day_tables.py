"""Tables kept by calendar day, where any set of days is replaced at once.

New rows of some days are written to a version folder, ``<table>/version=<name>/day=<date>``.
A commit log (see :mod:`tidemark.sources.commit_log`) says which version holds each
day, so readers never see half of a change, and the files of other days stay as
they are. A window of days reads the folders of those days only.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources import commit_log

_PLACE = [T.StructField("version", T.StringType()), T.StructField("day", T.DateType())]


def versions(spark: SparkSession, root: str) -> dict[str, str]:
    """The version that holds each stored day, by date as text."""
    return commit_log.current(spark, root).get("days", {})


def new_version() -> str:
    return f"v{uuid.uuid4().hex}"


def write_version(root: str, table: str, version: str, rows: DataFrame, order: Iterable[str] = ()) -> None:
    """Write ``rows`` with their ``day`` as one table's part of a version that is not visible yet.

    Each file is sorted by the columns of ``order``, so that filters on them skip most of it.
    """
    rows = rows.hint("rebalance", "day").sortWithinPartitions("day", *order)
    rows.write.partitionBy("day").parquet(f"{root.rstrip('/')}/{table}/version={version}")


def read_version(spark: SparkSession, root: str, table: str, schema: T.StructType, version: str) -> DataFrame:
    """What :func:`write_version` has written."""
    return _read(spark, root, table, schema, [version]).drop("version")


def _read(spark: SparkSession, root: str, table: str, schema: T.StructType, names: Iterable[str]) -> DataFrame:
    folder = f"{root.rstrip('/')}/{table}"
    reader = spark.read.schema(T.StructType([*schema.fields, *_PLACE])).option("basePath", folder)
    return reader.parquet(*(f"{folder}/version={name}" for name in names))


def read_days(
    spark: SparkSession, root: str, table: str, schema: T.StructType, held: dict[str, str], days: Iterable[dt.date] | None = None
) -> DataFrame:
    """Rows of ``table`` with their ``day``, for all days of ``held`` or for some of them.

    ``held`` is what :func:`versions` gave; several tables read with it agree.
    """
    wanted = held if days is None else {str(day): held[str(day)] for day in days if str(day) in held}
    by_version: dict[str, list[str]] = {}
    for day, version in wanted.items():
        by_version.setdefault(version, []).append(day)
    if not by_version:
        return spark.createDataFrame([], T.StructType([*schema.fields, _PLACE[1]]))
    places = [
        (F.col("version") == version) & F.col("day").isin([dt.date.fromisoformat(day) for day in part])
        for version, part in by_version.items()
    ]
    return _read(spark, root, table, schema, by_version).where(reduce(lambda a, b: a | b, places)).drop("version")


def publish(spark: SparkSession, root: str, version: str, days: Iterable[dt.date], seen: dict[str, str]) -> bool:
    """Let ``version`` hold ``days`` from now on; False if one of them has changed since ``seen`` was read."""
    names = [str(day) for day in days]

    def place(state: dict) -> dict | None:
        held = state.get("days", {})
        if any(held.get(name) != seen.get(name) for name in names):
            return None
        return {"days": held | dict.fromkeys(names, version)}

    return commit_log.change(spark, root, place) is not None
