"""SparkSession defaults, and execution helpers that work with any session."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from lendlens.sources import storage

T = TypeVar("T")

# The JVM does not JIT-compile methods over 8,000 bytes, and whole-stage codegen over all gold columns exceeds
# that. With this limit Spark generates smaller methods instead, which run up to five times as fast.
PERFORMANCE_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_PARALLEL_ACTIONS = 8

_PACKAGE = Path(__file__).parent
_SHIPPED_SUFFIXES = (".py", ".sql", ".txt")
_ship_lock = threading.Lock()
_shipped_to: set[str] = set()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the launcher's setting applies."""
    builder = SparkSession.builder.appName("lendlens").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return apply_performance_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_performance_settings(spark: SparkSession) -> SparkSession:
    """Apply any `PERFORMANCE_SETTINGS` not already set and return the session. They do not affect results."""
    for key, value in PERFORMANCE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_to or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE.rglob("*.*"):
                if source.suffix in _SHIPPED_SUFFIXES:
                    archive.writestr(
                        source.relative_to(_PACKAGE.parent).as_posix(),
                        source.read_bytes(),
                    )
        path = storage.join(
            storage.make_temp_path(spark, "code"), f"{_PACKAGE.name}.zip"
        )
        storage.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_to.add(sc.applicationId)
