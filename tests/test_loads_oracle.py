"""Load jobs against DuckDB check SQL on clean and odd tables."""

from __future__ import annotations

import pytest

from shelfwise.plans import loads
from tests.oracle import compare, duck

CASES = [
    (loads.load_ratings_full, loads.LOAD_RATINGS_FULL_SQL),
    (loads.load_books_full, loads.LOAD_BOOKS_FULL_SQL),
    (loads.catalog_load_report, loads.CATALOG_LOAD_REPORT_SQL),
    (loads.source_id_changes, loads.SOURCE_ID_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_job_sf001(spark, sf001, job, sql):
    compare(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_job_odd(spark, odd_dir, job, sql):
    compare(job(spark, odd_dir), duck(odd_dir), sql)


def test_sample_load_sf001(spark, sf001):
    compare(loads.load_books_sample(spark, sf001), duck(sf001), loads.LOAD_BOOKS_SAMPLE_SQL)
