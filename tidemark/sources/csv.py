"""CSV folders for posts, scores and buckets.

Spark writes a folder of part files, each with its own header. Options are set
so text survives a round trip: no trimming of edge spaces on write, quotes
escaped by doubling, multi-line fields read as one record, timestamps as
``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Spark reads quoted empty text as null if null is written as an empty string.
_NEVER = "\x01"

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "timestampNTZFormat": TIME_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header, replacing earlier output."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def write_csv_unless_empty(df: DataFrame, path: str) -> bool:
    """Write ``df`` like :func:`write_csv`, but write nothing when it has no rows."""
    if df.isEmpty():
        return False
    write_csv(df, path)
    return True


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False
) -> DataFrame:
    """Read a CSV folder with a header and a declared schema.

    A bare empty field reads as null, a quoted one as empty text. ``multiline`` allows quoted fields with line
    breaks; such files are read whole, one task per file.
    """
    return (
        spark.read.schema(schema)
        .options(
            header="true",
            escape='"',
            quote='"',
            nullValue=_NEVER,
            timestampNTZFormat=TIME_FORMAT,
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
            multiLine="true" if multiline else "false",
            mode="FAILFAST",
        )
        .csv(path)
    )
