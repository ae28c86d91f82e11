"""Approximate summaries checked against exact answers within their stated error."""

from __future__ import annotations

import pytest

from shelfwise.plans import summaries
from tests.oracle import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    import os

    from tests.conftest import data_root
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip("missing tables")
    return path


def test_distinct_users_within_two_percent(spark, tables):
    est = summaries.approx_distinct_users(spark, tables).first()["approx_users"]
    exact = duck(tables).execute("SELECT COUNT(DISTINCT user_id) FROM rating_deliveries").fetchall()[0][0]
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_raters_per_book_error_bounds(spark, tables):
    est = {r["book_id"]: r["approx_users"] for r in summaries.approx_distinct_raters_per_book(spark, tables).collect()}
    exact = dict(duck(tables).execute(
        "SELECT book_id, COUNT(DISTINCT user_id) FROM rating_deliveries "
        "WHERE user_id IS NOT NULL AND book_id IS NOT NULL GROUP BY book_id").fetchall())
    assert set(est) == set(exact)
    errors = [abs(est[b] - n) / n for b, n in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_book_mean_quantiles_rank_bounds(spark, tables):
    rows = summaries.approx_book_mean_quantiles(spark, tables).collect()
    means = sorted(r[0] for r in duck(tables).execute(
        "SELECT AVG(rating) FROM fact_ratings GROUP BY book_id").fetchall())
    n = len(means)
    assert [r["quantile"] for r in rows] == [0.1, 0.25, 0.5, 0.75, 0.9]
    for r in rows:
        q, v = r["quantile"], r["value"]
        lo = sum(m < v - 1e-12 for m in means)
        hi = sum(m <= v + 1e-12 for m in means)
        # some rank of v in the sorted means lies within (q ± 0.01)·N
        assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n, (q, v, lo, hi, n)


def test_heavy_books_thresholds(spark, tables):
    rows = {r["book_id"]: r["est_lines"] for r in summaries.approx_heavy_books(spark, tables).collect()}
    counts = dict(duck(tables).execute(
        "SELECT book_id, COUNT(*) FROM rating_deliveries "
        "WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY book_id").fetchall())
    total = sum(counts.values())
    for book, n in counts.items():
        if n >= 0.01 * total:
            assert book in rows
        if n < 0.005 * total:
            assert book not in rows
    for book, est in rows.items():
        assert abs(est - counts[book]) <= 0.001 * total
