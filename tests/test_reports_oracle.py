"""Report and check jobs against their DuckDB check queries, on clean and odd tables."""

from __future__ import annotations

import pytest

from shelfwise.operators import catalog, constraints, dashboard, quality, ratings
from shelfwise.plans import reports
from tests.oracle import compare, duck

# (job, check SQL, whether the row order is part of the result)
CASES = [
    (reports.bayesian_top_books, catalog.BAYESIAN_TOP_BOOKS_SQL, True),
    (reports.top_authors, catalog.TOP_AUTHORS_SQL, True),
    (reports.book_rating_histogram, catalog.BOOK_RATING_HISTOGRAM_SQL, False),
    (reports.yearly_rating_trend, catalog.YEARLY_RATING_TREND_SQL, False),
    (reports.earliest_years, catalog.EARLIEST_YEARS_SQL, True),
    (reports.top_rated_books, catalog.TOP_RATED_BOOKS_SQL, True),
    (reports.most_popular_books, catalog.MOST_POPULAR_BOOKS_SQL, True),
    (reports.language_summary, catalog.LANGUAGE_SUMMARY_SQL, False),
    (reports.most_rated_books, ratings.MOST_RATED_BOOKS_SQL, True),
    (reports.most_active_users, ratings.MOST_ACTIVE_USERS_SQL, True),
    (reports.rating_distribution, ratings.RATING_DISTRIBUTION_SQL, False),
    (reports.bayesian_top_books_from_facts, ratings.BAYESIAN_TOP_BOOKS_FROM_FACTS_SQL, True),
    (reports.bayesian_top_books_from_facts_small_prior,
     ratings.BAYESIAN_TOP_BOOKS_FROM_FACTS_SMALL_PRIOR_SQL, True),
    (reports.bayesian_scores_all_books, ratings.BAYESIAN_SCORES_ALL_BOOKS_SQL, False),
    (reports.book_fact_stats, ratings.BOOK_FACT_STATS_SQL, False),
    (reports.user_rating_profile, ratings.USER_RATING_PROFILE_SQL, False),
    (reports.catalog_vs_fact_drift, ratings.CATALOG_VS_FACT_DRIFT_SQL, False),
    (reports.orphan_ratings_by_book, ratings.ORPHAN_RATINGS_BY_BOOK_SQL, False),
    (reports.unrated_books, ratings.UNRATED_BOOKS_SQL, False),
    (reports.author_ratings_from_facts, ratings.AUTHOR_RATINGS_FROM_FACTS_SQL, False),
    (reports.user_star_counts, ratings.USER_STAR_COUNTS_SQL, False),
    (reports.missing_titles, quality.MISSING_TITLES_SQL, False),
    (reports.missing_authors, quality.MISSING_AUTHORS_SQL, False),
    (reports.duplicate_books, quality.DUPLICATE_BOOKS_SQL, False),
    (reports.book_rating_range, quality.BOOK_RATING_RANGE_SQL, False),
    (reports.fact_row_count, quality.FACT_ROW_COUNT_SQL, False),
    (reports.fact_null_counts, quality.FACT_NULL_COUNTS_SQL, False),
    (reports.fact_rating_range, quality.FACT_RATING_RANGE_SQL, False),
    (reports.duplicate_ratings, quality.DUPLICATE_RATINGS_SQL, True),
    (reports.referential_match, quality.REFERENTIAL_MATCH_SQL, False),
    (reports.referential_match_public_key, quality.REFERENTIAL_MATCH_PUBLIC_KEY_SQL, False),
    (reports.rating_counts_check, quality.RATING_COUNTS_CHECK_SQL, False),
    (reports.out_of_range_ratings, quality.OUT_OF_RANGE_RATINGS_SQL, True),
    (reports.active_users_check, quality.ACTIVE_USERS_CHECK_SQL, True),
    (reports.top_books_check, quality.TOP_BOOKS_CHECK_SQL, True),
    (reports.top_books_check_public_key, quality.TOP_BOOKS_CHECK_PUBLIC_KEY_SQL, True),
    (reports.table_counts, quality.TABLE_COUNTS_SQL, False),
    (reports.validate_fact_constraints, constraints.VALIDATE_FACT_CONSTRAINTS_SQL, False),
    (reports.dashboard_top_books, dashboard.DASHBOARD_TOP_BOOKS_SQL, True),
    (reports.dashboard_rating_distribution, dashboard.DASHBOARD_RATING_DISTRIBUTION_SQL, False),
    (reports.dashboard_top_users, dashboard.DASHBOARD_TOP_USERS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_check_sql_sf001(spark, sf001, job, sql, ordered):
    compare(job(spark, sf001), duck(sf001), sql, ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_check_sql_odd(spark, odd_dir, job, sql, ordered):
    compare(job(spark, odd_dir), duck(odd_dir), sql, ordered)
