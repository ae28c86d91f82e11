"""Laws of the load pipelines: failures publish nothing, restarts finish the same, reports add up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import audit
from shelfwise.operators.constraints import ConstraintViolation
from shelfwise.plans.books_load import load_books_sample
from shelfwise.plans.ratings_load import load_ratings
from shelfwise.sources.tables import book_deliveries, fact_ratings, rating_deliveries, table_path
from shelfwise.sources.warehouse import Warehouse
from tests.oracle import rows_of


def _warehouse(spark, work_dir, tables, name):
    return Warehouse(spark, work_dir, namespace=name,
                     seeds={"books": table_path(tables, "dim_books"),
                            "fact_rating": table_path(tables, "fact_ratings")})


def _sorted(df):
    return sorted(rows_of(df))


@pytest.fixture(scope="module")
def sf0001():
    import os

    from tests.conftest import data_root
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def uninterrupted(spark, sf0001):
    import tempfile
    wh = _warehouse(spark, tempfile.mkdtemp(prefix="shelfwise-test-"), sf0001, "dwh_law_base")
    result = load_ratings(wh, rating_deliveries(spark, sf0001))
    return _sorted(result.fact), rows_of(result.report)


class _Stop(RuntimeError):
    pass


@pytest.mark.parametrize("step,delivery", [("staged", 1), ("published", 1), ("staged", 2), ("published", 3)])
def test_restart_after_any_stop_matches_uninterrupted(spark, work_dir, sf0001, uninterrupted, step, delivery):
    wh = _warehouse(spark, work_dir, sf0001, f"dwh_law_{step}_{delivery}")
    lines = rating_deliveries(spark, sf0001)

    def hook(s, d):
        if (s, d) == (step, delivery):
            raise _Stop()

    with pytest.raises(_Stop):
        load_ratings(wh, lines, hook=hook)
    published = wh.published_deliveries("fact_rating")
    assert published == list(range(1, delivery + (1 if step == "published" else 0)))
    assert _sorted(load_ratings(wh, lines).fact) == uninterrupted[0]


def test_report_matches_audit(spark, sf0001, uninterrupted):
    expected = rows_of(audit.ratings_load_report(fact_ratings(spark, sf0001), rating_deliveries(spark, sf0001)))
    assert uninterrupted[1] == expected


def test_result_independent_of_line_order_and_split(spark, work_dir, sf0001, uninterrupted):
    lines = rating_deliveries(spark, sf0001).repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    wh = _warehouse(spark, work_dir, sf0001, "dwh_law_shuffled")
    assert _sorted(load_ratings(wh, lines).fact) == uninterrupted[0]


def test_failed_check_leaves_previous_fact(spark, work_dir, sf0001):
    wh = _warehouse(spark, work_dir, sf0001, "dwh_law_fail")
    wh.create()
    before = _sorted(wh.current("fact_rating"))
    # a fact with a repeated pair must be refused
    broken = wh.current("fact_rating").unionByName(wh.current("fact_rating").limit(1))
    with pytest.raises(ConstraintViolation):
        wh.publish("fact_rating", broken, [99], key=("user_id", "book_id"),
                   not_null=("user_id", "book_id", "rating"))
    assert _sorted(wh.current("fact_rating")) == before
    assert wh.published_deliveries("fact_rating") == []


def test_sample_load_twice_fails_and_writes_nothing(spark, work_dir, sf0001):
    wh = _warehouse(spark, work_dir, sf0001, "dwh_law_sample")
    lines = book_deliveries(spark, sf0001)
    first = load_books_sample(wh, lines)
    size = first.count()
    assert size == spark.read.parquet(table_path(sf0001, "dim_books")).count() + 10
    assert first.where(F.col("source_book_id").isNull()).count() >= 10
    with pytest.raises(ConstraintViolation):
        load_books_sample(wh, lines)
    assert wh.current("books").count() == size


@pytest.mark.parametrize("per_commit", [None, 2])
def test_fewer_publications_same_fact_and_report(spark, work_dir, sf0001, uninterrupted, per_commit):
    wh = _warehouse(spark, work_dir, sf0001, f"dwh_law_commit_{per_commit}")
    result = load_ratings(wh, rating_deliveries(spark, sf0001), deliveries_per_commit=per_commit)
    assert _sorted(result.fact) == uninterrupted[0]
    assert rows_of(result.report) == uninterrupted[1]
    written = spark.table(f"{wh.namespace}.applied_deliveries").select("table").distinct()
    assert written.count() == (1 if per_commit is None else 2)


def test_stop_before_a_shared_publication_publishes_nothing(spark, work_dir, sf0001, uninterrupted):
    wh = _warehouse(spark, work_dir, sf0001, "dwh_law_shared_stop")
    lines = rating_deliveries(spark, sf0001)

    def hook(step, delivery):
        if (step, delivery) == ("staged", 3):
            raise _Stop()

    with pytest.raises(_Stop):
        load_ratings(wh, lines, hook=hook, deliveries_per_commit=None)
    assert wh.published_deliveries("fact_rating") == []
    assert _sorted(load_ratings(wh, lines, deliveries_per_commit=None).fact) == uninterrupted[0]


def test_bucketed_fact_same_fact_and_no_fact_shuffle(spark, work_dir, sf0001, uninterrupted):
    import io
    from contextlib import redirect_stdout

    from shelfwise.operators.cleaning import stage_rating_lines
    from shelfwise.operators.merge import merge_rating_deliveries

    # Spark reuses a bucketed side when it has at least as many buckets as shuffle partitions.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    wh = Warehouse(spark, work_dir, namespace="dwh_law_bucketed", fact_buckets=buckets,
                   seeds={"books": table_path(sf0001, "dim_books"),
                          "fact_rating": table_path(sf0001, "fact_ratings")})
    result = load_ratings(wh, rating_deliveries(spark, sf0001))
    assert _sorted(result.fact) == uninterrupted[0]
    assert rows_of(result.report) == uninterrupted[1]
    assert wh.is_bucketed("fact_rating")
    lines = stage_rating_lines(rating_deliveries(spark, sf0001).where("delivery = 3"))
    buf = io.StringIO()
    with redirect_stdout(buf):
        merge_rating_deliveries(wh.current("fact_rating"), lines).explain()
    plan = buf.getvalue()
    scan = [line for line in plan.splitlines() if "FileScan" in line and "Bucketed: true" in line]
    assert scan, plan
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_bucketed_load_restarts_after_a_refused_or_interrupted_publish(spark, work_dir, sf0001, uninterrupted, monkeypatch):
    wh = Warehouse(spark, work_dir, namespace="dwh_law_restart", fact_buckets=8,
                   seeds={"books": table_path(sf0001, "dim_books"),
                          "fact_rating": table_path(sf0001, "fact_ratings")})
    wh.create()
    broken = wh.current("fact_rating").unionByName(wh.current("fact_rating").limit(1))
    with pytest.raises(ConstraintViolation):
        wh.publish("fact_rating", broken, [99], key=("user_id", "book_id"))
    lines = rating_deliveries(spark, sf0001)

    def stop(*args):
        raise _Stop()

    with monkeypatch.context() as patch:
        patch.setattr(wh, "_switch", stop)
        with pytest.raises(_Stop):
            load_ratings(wh, lines)
    assert _sorted(load_ratings(wh, lines).fact) == uninterrupted[0]
