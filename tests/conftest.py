import os
from pathlib import Path

import pytest

from unspent import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-XX:+UseParallelGC -Dderby.stream.error.file={scratch_dir}/derby.log",
        "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the test data root, which contains one directory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for a single test."""
    overridden_keys = []

    def set_conf(overrides):
        overridden_keys.extend(overrides)
        for key, value in overrides.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)
