from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import copy_with_edge_case_rows
from tests.support import data_folder
from tillwatch.session import build_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose unintended time zone dependencies.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return an input folder with the smallest sample fleet dataset plus edge-case rows."""
    return copy_with_edge_case_rows(
        data_folder("sf0.001"), tmp_path_factory.mktemp("odd_fleet")
    )
