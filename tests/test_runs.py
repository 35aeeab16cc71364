"""End-to-end tests for the pipeline stages, the data mart and the CLI that reads their outputs."""

import shutil
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from creditloom.features.master import model_matrix
from creditloom.queries.mart import mart_load, mart_release
from creditloom.queries.sql import statement
from tests.compare import run_reference_sql


@pytest.fixture(scope="module")
def test_loans(small_dir) -> pd.DataFrame:
    return (
        run_reference_sql(small_dir, "model_matrix")
        .to_pandas()
        .query("split_name == 'test'")
    )
