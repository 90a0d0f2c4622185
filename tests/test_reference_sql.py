"""Every job with reference SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

from compare import diff, duckdb_rows, spark_rows
from tables import data_root
from triagebox.plans import catalog

JOBS = catalog.jobs()
REFERENCE = catalog.reference_sql()
NAMES = sorted(REFERENCE)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf001(spark, sf001, name):
    result = diff(spark_rows(JOBS[name](spark, sf001)), duckdb_rows(sf001, REFERENCE[name]))
    assert result is None, result


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_irregular_rows(spark, name):
    """The irregular sample repeats rows and keys and holds NULLs in every column."""
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        pytest.skip("no irregular sample next to the scale folders")
    result = diff(spark_rows(JOBS[name](spark, folder)), duckdb_rows(folder, REFERENCE[name]))
    assert result is None, result


@pytest.mark.parametrize("name", catalog.REFUSING_JOBS)
def test_refusing_jobs_refuse_shipped_tables(spark, sf001, name):
    from triagebox.errors import ValidationError

    with pytest.raises(ValidationError):
        JOBS[name](spark, sf001)
