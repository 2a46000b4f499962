from __future__ import annotations

import os
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import DataFrameWriter

from tallylake.session import build_session
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import get_physical_plan, write_inputs

# Every example runs Spark jobs, so use a few examples with many rows each.
hypothesis.settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use an unusual time zone to catch code that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # The test tables are so small that JIT optimisation costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small datasets span many partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so that plans match those for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def write_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def data_dirs(data_root, odd_dir, tmp_path_factory) -> dict[str, str]:
    """Return the directories of the sample, edge-case and empty datasets."""
    empty_dir = write_inputs(tmp_path_factory.mktemp("empty"))
    return {"sample": str(data_root / "sf0.001"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, data_dirs) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return data_dirs[request.param]


@pytest.fixture
def root(tmp_path) -> str:
    """Return a temporary root path for the test's tables."""
    return str(tmp_path / "tables")
