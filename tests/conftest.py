from __future__ import annotations

import os
from pathlib import Path

import pytest

from clickcast.models import sums
from clickcast.runtime import (
    BROADCAST_SETTING,
    SHARED_FOLDER_SETTING,
    build_session,
    session_setting,
)
from clickcast.sources.tables import Tables
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_folder() -> str:
    return _dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return _dataset_path("sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def odd(spark, odd_folder) -> Tables:
    return Tables(spark, odd_folder)


@pytest.fixture
def cluster_sized(spark, monkeypatch):
    """Force the large-scale code paths on small inputs: many partitions and no broadcasts."""
    monkeypatch.setattr(sums, "MIN_ROWS_PER_TASK", 1)
    with (
        session_setting(spark, BROADCAST_SETTING, "0"),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield


@pytest.fixture(params=["small", "cluster_sized"])
def either_size(request):
    if request.param == "cluster_sized":
        request.getfixturevalue("cluster_sized")
