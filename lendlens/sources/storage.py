"""Helpers for small files and temporary directories on any Hadoop-compatible file system.

Temporary directories are created under the session's checkpoint directory and share its lifetime. A job
overwrites only its own tables inside its output directory, never the directory itself or its other contents.
"""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from lendlens.errors import InputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def join(folder: str, *names: str) -> str:
    """Join path segments onto `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def as_pattern(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a JSON document to a single file."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise InputError(f"There is no file {path}.")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON document, or return None if the file is missing or malformed, e.g. after a partial write."""
    try:
        return json.loads(read_bytes(spark, path))
    except (InputError, json.JSONDecodeError):
        return None


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="lendlens-")


def make_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory, which is optional only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise InputError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return join(root or _get_local_temp_dir(), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory and delete it on exit. DataFrames used after the block must not read from it."""
    folder = make_temp_path(spark, purpose)
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def ensure_checkpoint_folder(spark: SparkSession) -> None:
    """Set a checkpoint directory if the session does not already have one."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(make_temp_path(spark, "checkpoints"))


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as Parquet, overwriting any existing output, and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for reuse within the block and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame for later passes that read all columns. The checkpoint survives executor loss."""
    ensure_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize the DataFrame as temporary Parquet files and read it back.

    This is more expensive to write than `checkpoint_reliably`, but later passes benefit from column pruning,
    and Spark gets accurate size statistics before deciding on a broadcast join.
    """
    return store(rows, make_temp_path(rows.sparkSession, purpose))
