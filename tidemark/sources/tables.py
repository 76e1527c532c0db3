"""Typed scans of a data folder's Parquet tables and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.schemas import SUBMISSIONS, TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_dumps(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed post dumps (Parquet or JSON lines) with the declared snapshot schema.

    JSON is read in PERMISSIVE mode with the declared schema, so a malformed
    record becomes a row of nulls instead of stopping the scan; feed lines that
    need per-field checks and a reason go through
    :func:`tidemark.operators.feed.parse_feed_lines` instead.
    """
    reader = spark.read.schema(SUBMISSIONS)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    if fmt == "parquet":
        return reader.parquet(path)
    raise ValueError(f"unsupported dump format {fmt!r}")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint folder for job outputs.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder); jobs never fall back to a machine-local temporary folder.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir)"
        )
    return "/".join([base.rstrip("/"), "tidemark", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under :func:`work_dir` for one run of a job."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])
