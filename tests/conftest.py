"""Fixtures for a local Spark session, shared test tables and a small synthetic market dataset."""

import os
from collections.abc import Callable
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from marketframe.session import build_session
from marketframe.sources.store import Store
from marketframe.workspace import create_small_dataframe
from tests.builders import write_market_data

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    folder = tmp_path_factory.mktemp("spark")
    java_options = (
        "-XX:+UseParallelGC -Xmn400m -XX:ReservedCodeCacheSize=512m "
        f"-Dderby.stream.error.file={folder}/derby.log"
    )
    settings = {
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.shuffle.partitions": "4",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": java_options,
        "spark.log.level": "FATAL",
    }
    # Start where workers cannot import the package, to simulate a cluster without it installed.
    with chdir(folder):
        return build_session("local[4]", settings)


@pytest.fixture(scope="session")
def tables() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def market(spark, tmp_path_factory) -> str:
    """Return a directory of small landed tables with a learnable signal and many edge cases."""
    return write_market_data(tmp_path_factory.mktemp("market"))


@pytest.fixture
def frame(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and tuples."""

    def make_dataframe(schema: str, rows) -> DataFrame:
        columns = StructType.fromDDL(schema).names
        return create_small_dataframe(
            spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
        )

    return make_dataframe


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config until the test ends."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[tuple[str, str]]:
    """Capture the output path and physical plan of every write to a stored table."""
    plans, original_save = [], DataFrameWriter.save

    def record_plan_and_save(writer, path, *args, **options):
        writer._df.explain()
        plans.append((path, capsys.readouterr().out))
        original_save(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", record_plan_and_save)
    return plans


@pytest.fixture
def scattered(settings) -> None:
    """Split even tiny DataFrames into many partitions and Arrow batches; disable auto-broadcast."""
    settings(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
        }
    )
