import os
from pathlib import Path

import pytest

from shortlist.session import build_session
from tests import sample


@pytest.fixture(scope="session")
def spark():
    """Spark session whose time zone has a DST transition within the sample data, to expose time zone bugs."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Test runs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Directory containing the generated tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Directory of small edge-case tables with ties, nulls, duplicates and unusual names."""
    return sample.write_tables(
        tmp_path_factory.mktemp("odd"), **sample.generate_edge_case_tables(seed=1)
    )
