"""Shared pytest fixtures for input and output directories."""

import os
from pathlib import Path

import pytest
from tests.awkward_data import generate_edge_case_tables
from tests.support import DataFolder


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic sample tables covering about a hundred feeds."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables in which nearly every row is an edge case."""
    return (
        DataFolder(tmp_path_factory.mktemp("awkward"))
        .add(**generate_edge_case_tables())
        .path
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every input table is empty."""
    return DataFolder(tmp_path_factory.mktemp("empty")).path


@pytest.fixture
def data(tmp_path):
    """An empty data folder for a test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
