import os
from pathlib import Path

import pytest

from eventlens.operators.hot_keys import HOT_KEY_ROWS_SETTING
from eventlens.session import build_session
from eventlens.workspace import CHECKPOINT_DIR_SETTING
from tests import made_up_shop

pytest.register_assert_rewrite("tests.comparison")

# Tests run many tiny jobs, so these settings favor low startup overhead over peak throughput.
_SPARK_CONFIG = {
    "spark.master": "local[8]",
    "spark.default.parallelism": "2",
    "spark.sql.shuffle.partitions": "2",
    "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
    "spark.driver.memory": "6g",
    "spark.buffer.pageSize": "1m",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -Xms2g -Xmn768m -XX:MetaspaceSize=512m"
        " -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    dir_config = {
        CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("eventlens-tests", {**_SPARK_CONFIG, **dir_config})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark):
    """A non-UTC session that plans queries on small tables as if they were large and skewed."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set(HOT_KEY_ROWS_SETTING, "20")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(params=["spark", "large_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(sample_tables):
    return f"{sample_tables}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables(sample_tables):
    return f"{sample_tables}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return made_up_shop.write_shop(
        tmp_path_factory.mktemp("odd"), **made_up_shop.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return made_up_shop.write_shop(tmp_path_factory.mktemp("empty"))
