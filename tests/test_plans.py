"""Physical plans: no Python in the hot path, top-k without a full sort, pruned scans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from shelfwise.plans import deliveries, reports, summaries


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = [reports.bayesian_top_books_from_facts, reports.most_rated_books, reports.most_active_users,
        reports.top_authors, reports.book_labels, reports.author_ratings_from_facts,
        deliveries.post_load_quality_report, deliveries.rating_changes_by_delivery,
        deliveries.ratings_load_report, summaries.approx_distinct_raters_per_book]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [reports.bayesian_top_books_from_facts, reports.most_active_users,
                                 reports.top_authors, reports.dashboard_top_books])
def test_top_k_uses_take_ordered(spark, sf001, job):
    assert "TakeOrderedAndProject" in _plan(job(spark, sf001))


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(reports.most_active_users(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,rating:smallint>" in plan


def test_rating_filters_reach_the_scan(spark, sf001):
    plan = _plan(deliveries.upsert_ratings(spark, sf001))
    assert "PushedFilters" in plan and "EqualTo(delivery,2)" in plan


def _simple_plan(df) -> list[str]:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue().splitlines()


@pytest.mark.parametrize("job", [reports.most_rated_books, reports.bayesian_top_books_from_facts,
                                 reports.catalog_vs_fact_drift, reports.author_ratings_from_facts])
def test_fact_is_aggregated_below_the_dimension_join(spark, sf001, job):
    lines = _simple_plan(job(spark, sf001))
    join_at = next(i for i, line in enumerate(lines) if "Join" in line and "Exchange" not in line)
    below = lines[join_at + 1:]
    assert any("partial_count" in line for line in below), "\n".join(lines)
    fact_scans = [line for line in below if "FileScan" in line and "fact_ratings" in line]
    assert fact_scans and all("user_id" not in line.split("ReadSchema")[-1] for line in fact_scans)


def test_global_rank_broadcasts_only_partition_offsets(spark, sf001):
    lines = _simple_plan(reports.bayesian_scores_all_books(spark, sf001))
    joins = [line for line in lines if "Join" in line and "_part" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins), "\n".join(lines)
    assert not any("Window" in line and "row_number" in line for line in lines)
