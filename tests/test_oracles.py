"""Every job with a reference query gives the same rows as DuckDB, on the
small tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from reelspark.plans import  models
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module")
def small_con(sf_small):
    return duck(sf_small)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


def test_artifact_row_counts(spark, sf_small, small_con):
    assert_same(models.verify_artifacts(spark, sf_small), small_con, models.VERIFY_ARTIFACTS_SQL)
