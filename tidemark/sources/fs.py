"""Small file-system operations through Hadoop's FileSystem API.

Going through Hadoop keeps paths portable: the same code works for local
folders, HDFS and object stores configured on the cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it is absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def create_marker(spark: SparkSession, path: str, text: str = "") -> bool:
    """Create a small file only if it does not exist yet; False when it already did.

    File creation without overwrite is atomic, which makes these markers usable
    as commit records.
    """
    fs, p = _fs(spark, path)
    try:
        out = fs.create(p, False)
    except Exception as err:
        if fs.exists(p):
            return False
        raise err
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def publish(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with its whole text at once; False when ``path`` exists already.

    The text goes to a file of its own first. Where files are local, that file is
    linked to ``path``; elsewhere it is renamed, which must fail if ``path`` exists,
    as it does in HDFS.
    """
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    create_marker(spark, draft, text)
    fs, source = _fs(spark, draft)
    _, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    if fs.getScheme() != "file":
        published = bool(fs.rename(source, target))
    else:
        files = [jvm.java.io.File(p.toUri().getPath()).toPath() for p in (target, source)]
        try:
            jvm.java.nio.file.Files.createLink(*files)
            published = True
        except Exception:
            if not fs.exists(target):
                raise
            published = False
    if fs.exists(source):
        fs.delete(source, False)
    return published


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder. Only for what the caller made itself in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """A name for the stream that a checkpoint belongs to, kept in the checkpoint.

    Batch numbers start again with every new checkpoint; together with this name
    they stay unique.
    """
    path = f"{checkpoint_dir.rstrip('/')}/stream-id"
    create_marker(spark, path, uuid.uuid4().hex[:12])
    return read_text(spark, path)


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme, authority, no trailing slash)."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p).toString()).rstrip("/")


def same_path(spark: SparkSession, a: str, b: str) -> bool:
    return qualified(spark, a) == qualified(spark, b)
