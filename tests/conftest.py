import os
from pathlib import Path

import hypothesis
import pytest

from ratemill.session import build_session
from ratemill.warehouse import Warehouse
from ratemill.warehouse.tables import COUNTRIES
from tests import awkward_data
from tests.support import COUNTRY_ROWS, table, write_inputs

# Each example runs a Spark job, so property-based tests use a few examples with many inputs each.
hypothesis.settings.register_profile(
    "spark",
    max_examples=12,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.explicit, hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.driver.memory": "6g",
        # The optimising JIT compiler is not worth its overhead for many small, distinct queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Checksum files would double the number of small files that the tests write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        # A half-hour UTC offset with daylight saving time exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def folders(data_root, tmp_path_factory) -> dict[str, str]:
    """Return the input directories for the sample, edge-case and empty datasets."""
    return {
        "sample": str(data_root / "sf0.01"),
        "awkward": write_inputs(
            tmp_path_factory.mktemp("awkward"), **awkward_data.tables()
        ),
        "empty": write_inputs(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(params=["awkward", "sample"])
def folder(request, folders) -> str:
    return folders[request.param]


@pytest.fixture
def warehouse(spark) -> Warehouse:
    """Create a temporary warehouse seeded with the default test countries."""
    temp_warehouse = Warehouse.temporary(spark)
    temp_warehouse.replace(COUNTRIES, table(spark, "countries", COUNTRY_ROWS))
    return temp_warehouse
