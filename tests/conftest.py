from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from coverloom.operators import joins
from coverloom.session import build_session
from tests.support import write_tables


@pytest.fixture(scope="session", autouse=True)
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of sample tables large enough to train a model on."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return get_sample_data_dir("sf0.1")


@pytest.fixture
def tables(tmp_path):
    """Provide a function that writes rows as input tables and returns their directory."""
    return partial(write_tables, tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Disable broadcasting and key pushdown so lookups and key filters use their large-data code paths."""
    for threshold_name in ("BROADCAST_BYTES", "BROADCAST_ROWS"):
        monkeypatch.setattr(joins, threshold_name, -1)
    monkeypatch.setattr(joins, "PUSHDOWN_KEYS", 0)
