"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from lendlens.models.training_set import TrainingSet
from lendlens.session import build_session
from tests import odd_tables, planted


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        # Keeps even small shuffles in several partitions, as they would be on a cluster.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        "spark.driver.memory": "6g",
        # The suite runs hundreds of queries that are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory) -> str:
    return odd_tables.write_edge_case_tables(tiny_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    return odd_tables.write_mostly_empty_tables(
        tiny_dir, tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(scope="session")
def planted_gold(spark, tmp_path_factory) -> str:
    return planted.write_gold_layer(spark, str(tmp_path_factory.mktemp("planted")))


@pytest.fixture(scope="session")
def training(spark, planted_gold) -> TrainingSet:
    return TrainingSet.split(spark.read.parquet(f"{planted_gold}/train"))
