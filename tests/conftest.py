import os

import pytest

from tests.awkward_tables import make_edge_case_tables
from tests.support import (
    TEST_TABLE_SCHEMAS,
    TIGHT_LIMITS,
    append_table_files,
    write_tables,
)
from vitalsieve.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        # The DST gap on 2024-03-10 exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("vitalsieve-tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight_spark(spark):
    """Return a session with thresholds so low that nearly every group is treated as large."""
    session = spark.newSession()
    for name, value in TIGHT_LIMITS.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(params=["spark", "tight_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def awkward_folders_dir(tmp_path_factory):
    """Write each edge-case table as a folder, with its rows split out of order across two files."""
    folder = tmp_path_factory.mktemp("folders")
    tables = make_edge_case_tables()
    for offset in (1, 0):
        append_table_files(
            folder, **{name: table[offset::2] for name, table in tables.items()}
        )
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TEST_TABLE_SCHEMAS, [])
    )
