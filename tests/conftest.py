import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from newsdesk.operators.tagging import Gazetteer
from newsdesk.schemas import GAZETTEER
from newsdesk.session import build_session
from tests.awkward import generate_edge_case_tables, write_dataset
from tests.rows import NAMED_ENTITIES, make_df

settings.register_profile(
    "spark",
    deadline=None,
    max_examples=8,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    """Create a session with one task retry and an unusual time zone to expose time zone bugs."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_dataset(
        spark, tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def gazetteer(spark):
    return Gazetteer.index(make_df(spark, GAZETTEER, NAMED_ENTITIES))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
