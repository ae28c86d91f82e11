"""Delivery jobs (staging, quarantine, merges, profiles, audits) against DuckDB check SQL."""

from __future__ import annotations

import pytest

from shelfwise.operators.constraints import ConstraintViolation
from shelfwise.plans import deliveries as jobs
from tests.oracle import compare, duck

CASES = [
    (jobs.stage_rating_delivery, jobs.STAGE_RATING_DELIVERY_SQL),
    (jobs.rejected_rating_rows, jobs.REJECTED_RATING_ROWS_SQL),
    (jobs.dedupe_ratings_max, jobs.DEDUPE_RATINGS_MAX_SQL),
    (jobs.upsert_ratings, jobs.UPSERT_RATINGS_SQL),
    (jobs.stage_catalog_delivery, jobs.STAGE_CATALOG_DELIVERY_SQL),
    (jobs.catalog_delivery_conflicts, jobs.CATALOG_DELIVERY_CONFLICTS_SQL),
    (jobs.upsert_book_source_ids, jobs.UPSERT_BOOK_SOURCE_IDS_SQL),
    (jobs.staged_ratings_profile, jobs.STAGED_RATINGS_PROFILE_SQL),
    (jobs.ratings_load_report, jobs.RATINGS_LOAD_REPORT_SQL),
    (jobs.rating_changes_by_delivery, jobs.RATING_CHANGES_BY_DELIVERY_SQL),
    (jobs.post_load_quality_report, jobs.POST_LOAD_QUALITY_REPORT_SQL),
    (jobs.rating_drift_by_delivery, jobs.RATING_DRIFT_BY_DELIVERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_delivery_job_sf001(spark, sf001, job, sql):
    compare(job(spark, sf001), duck(sf001), sql)


# The odd copy's second delivery has a NULL book_id, which the merge refuses.
ODD_CASES = [case for case in CASES if case[0] is not jobs.upsert_book_source_ids]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_delivery_job_odd(spark, odd_dir, job, sql):
    compare(job(spark, odd_dir), duck(odd_dir), sql)


def test_merge_of_an_unusable_delivery_fails(spark, odd_dir):
    with pytest.raises(ConstraintViolation):
        jobs.upsert_book_source_ids(spark, odd_dir)
