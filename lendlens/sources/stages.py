"""Track the completion status and lineage of a job's output directory.

A job writes several tables, so Spark's per-table _SUCCESS marker cannot distinguish complete output
from an interrupted rerun that overwrote only the first table.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from lendlens.errors import InputError
from lendlens.sources import storage

STATUS_FILE = "_status.json"


def _read_status(spark: SparkSession, folder: str) -> dict:
    return storage.read_json(spark, storage.join(folder, STATUS_FILE)) or {}


def _fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of all files under `paths`, without reading their contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(map(storage.as_pattern, paths)))
    )
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


def _build_lineage(spark: SparkSession, inputs: Sequence[str], settings: str) -> dict:
    """Build a lineage record: upstream run IDs, a fingerprint of inputs without a run ID, and the settings."""
    run_ids = [_read_status(spark, path).get("run_id") for path in inputs]
    external = [
        path
        for path, run_id in zip(inputs, run_ids, strict=True)
        if not run_id and storage.exists(spark, path)
    ]
    return {
        "runs": run_ids,
        "paths": external,
        "files": external and _fingerprint(spark, external),
        "settings": settings,
    }


@contextmanager
def publishing(
    spark: SparkSession, folder: str, inputs: Sequence[str] = (), settings: str = ""
) -> Iterator[None]:
    """Mark the output as incomplete while the block runs, and as complete only if it succeeds."""
    path = storage.join(folder, STATUS_FILE)
    status = {
        "run_id": uuid.uuid4().hex,
        "origin": _build_lineage(spark, inputs, settings),
    }
    storage.write_json(spark, path, {**status, "finished": False})
    yield
    storage.write_json(spark, path, {**status, "finished": True})


def is_current(
    spark: SparkSession, folder: str, inputs: Sequence[str] = (), settings: str = ""
) -> bool:
    """Return whether the output is complete and up to date with the given inputs and settings."""
    status = _read_status(spark, folder)
    return status.get("finished", False) and status.get("origin") == _build_lineage(
        spark, inputs, settings
    )


def require_finished(
    spark: SparkSession, folder: str, subpaths: Sequence[str] = ()
) -> None:
    """Raise `InputError` if `folder` or any of its `subpaths` is missing, or a job left the output incomplete."""
    for path in [folder, *(storage.join(folder, subpath) for subpath in subpaths)]:
        if not storage.exists(spark, path):
            raise InputError(f"{path} is missing; run the job that writes it first.")
    if storage.exists(spark, storage.join(folder, STATUS_FILE)) and not _read_status(
        spark, folder
    ).get("finished"):
        raise InputError(f"{folder} is unfinished; run the job that writes it again.")
