import os
from pathlib import Path

import pytest

from tests.awkward_wiki import build_edge_case_wiki
from tests.wiki_builder import WikiBuilder
from wikiops.scratch import MaterializedTable
from wikiops.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        # This time zone has a half-hour offset and DST; neither should affect any result.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def saved_tables(monkeypatch):
    """Record the DataFrame and row count of each materialized table, and disable table cleanup."""
    recorded = []
    original_init = MaterializedTable.__init__

    def recording_init(table, df, **metrics):
        original_init(table, df, **metrics)
        recorded.append((df, table.count))

    monkeypatch.setattr(MaterializedTable, "__init__", recording_init)
    monkeypatch.setattr(MaterializedTable, "discard", lambda table: None)
    return recorded


@pytest.fixture
def wiki(tmp_path):
    """Return an empty wiki builder for the test to populate."""
    return WikiBuilder(tmp_path / "wiki")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture(scope="session")
def data_folder():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_folder):
    return data_folder / "sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return build_edge_case_wiki(tmp_path_factory.mktemp("awkward"), seed=1).write()


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return WikiBuilder(tmp_path_factory.mktemp("empty")).write()
