"""Small-file and directory utilities for the cluster's file system, built on the Hadoop FileSystem API."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching the glob ``pattern``, or ``None`` if nothing matches."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    sorted_statuses = fs.globStatus(hadoop_path)
    return sorted_statuses[-1].getPath().toString() if sorted_statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first non-blank line of an optionally compressed UTF-8 file, or ``''`` if there is none."""
    jvm = spark._jvm
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    codec = codec_factory.getCodec(hadoop_path)
    stream = (
        codec.createInputStream(fs.open(hadoop_path)) if codec else fs.open(hadoop_path)
    )
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        return next(filter(str.strip, iter(reader.readLine, None)), "").removeprefix(
            "\N{BYTE ORDER MARK}"
        )
    finally:
        reader.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small file to ``path``; raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, which the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine falls back on a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linentrace-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused directory path under ``get_shared_dir``."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def temporary_dir(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory at a ``new_shared_path`` and delete it on exit."""
    temp_dir = new_shared_path(spark, "temporary")
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    path = new_shared_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
