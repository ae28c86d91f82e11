"""Withdrawn deliveries, running totals, delivery summaries and the fact in parts."""

from __future__ import annotations

import pytest

from shelfwise.operators import merge
from shelfwise.operators import upkeep as operators
from shelfwise.operators.constraints import ConstraintViolation
from shelfwise.plans import upkeep
from shelfwise.schemas import FACT_RATINGS
from shelfwise.sources.parts import PartedFact
from tests.oracle import compare, duck

CASES = [
    (upkeep.withdraw_rating_delivery, upkeep.WITHDRAW_RATING_DELIVERY_SQL),
    (upkeep.maintain_book_totals, upkeep.MAINTAIN_BOOK_TOTALS_SQL),
    (upkeep.keep_book_history, upkeep.KEEP_BOOK_HISTORY_SQL),
    (upkeep.readers_over_delivery_ranges, upkeep.READERS_OVER_DELIVERY_RANGES_SQL),
]
LINES = "delivery int, user_id long, book_id long, rating int"


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, tables, job, sql):
    folder = request.getfixturevalue(tables)
    compare(job(spark, folder), duck(folder), sql)


@pytest.fixture()
def table(spark, work_dir):
    """400 ratings in 50 parts."""
    fact = PartedFact(spark, work_dir, parts=50)
    fact.replace(spark.createDataFrame([(u, b, 1 + (u + b) % 5) for u in range(20) for b in range(20)], "user_id long, book_id long, rating int"))
    return fact


def test_a_small_change_rewrites_only_its_parts(spark, table):
    before, old = table.folders(), table.read()
    changes = spark.createDataFrame([(3, 4, 5), (7, 7, None), (999, 1, 2)], FACT_RATINGS)
    expected = merge.upsert(old, changes).where("rating is not null").collect()
    touched = table.change(changes)
    after = table.folders()
    assert 1 <= len(touched) <= 3
    assert {p for p in after if after[p] != before.get(p)} == set(touched)
    assert sorted(table.read().collect()) == sorted(expected)
    assert old.count() == 400
    assert table.change(changes.limit(0)) == [] and table.folders() == after


def test_parts_are_checked_and_changed_where_they_lie(spark, table):
    old = spark.table(table.view)
    counted = old.groupBy("user_id", "book_id").count()
    assert "Exchange hashpartitioning" not in counted._jdf.queryExecution().executedPlan().toString()
    table.change(spark.createDataFrame([(3, 4, 5)], FACT_RATINGS))
    counted = spark.table(table.view).groupBy("user_id", "book_id").count()
    assert "Exchange hashpartitioning" not in counted._jdf.queryExecution().executedPlan().toString()
    assert counted.count() == 400


def test_a_change_that_breaks_a_rule_is_not_published(spark, table):
    before = table.folders()
    for bad in ([(3, 4, 9)], [(None, 4, 3)], [(500, 1, 2), (500, 1, 3)]):
        with pytest.raises(ConstraintViolation):
            table.change(spark.createDataFrame(bad, FACT_RATINGS))
    assert table.folders() == before and table.read().count() == 400


def test_withdrawing_again_changes_nothing(spark):
    fact = spark.createDataFrame([(1, 1, 3), (2, 1, 4)], FACT_RATINGS)
    staged = spark.createDataFrame([(1, 1, 1, 2), (2, 1, 1, 5), (2, 2, 1, 1), (3, 2, 1, 4), (2, 3, 1, 1), (2, 4, 1, 2), (5, 4, 1, 2)], LINES)
    found = operators.withdrawn_ratings(fact, staged, 2).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 5, 2), (3, 1, 1, None)]
    assert operators.withdrawn_ratings(fact, staged.where("delivery <> 2"), 2).isEmpty()


def test_a_stored_fact_tells_the_withdrawal_without_moving_ratings(spark, work_dir):
    fact = spark.createDataFrame([(1, 1, 3), (2, 1, 4)], FACT_RATINGS)
    staged = spark.createDataFrame([(1, 1, 1, 2), (2, 1, 1, 5), (2, 2, 1, 1), (3, 2, 1, 4), (2, 3, 1, 1)], LINES)
    table = PartedFact(spark, work_dir, parts=8)
    loaded = table.replace(merge.apply_rating_deliveries(fact, staged, without=2), "restored_rating")
    found = operators.withdrawn_ratings(fact, staged, 2, loaded)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 5, 2), (3, 1, 1, None)]
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert table.read().columns == FACT_RATINGS.fieldNames() and table.read().count() == 3


def test_totals_carry_over_a_delivery_without_valid_lines(spark):
    fact = spark.createDataFrame([(1, 1, 3), (1, 2, 5)], FACT_RATINGS)
    staged = spark.createDataFrame([(-5, 1, 1, 1), (9, 2, 1, 5), (9, 2, 7, 2)], LINES)
    changes = operators.total_changes(fact, staged)
    totals = operators.carried_totals(operators.book_totals(fact), changes, [-5, 3, 9])
    assert {tuple(r[c] for c in ("delivery", "book_id", "ratings", "stars")) for r in totals.collect()} == {
        (-5, 1, 1, 1), (-5, 2, 1, 5), (3, 1, 1, 1), (3, 2, 1, 5), (9, 1, 2, 6), (9, 2, 1, 5), (9, 7, 1, 2)}


def test_versions_of_a_book(spark):
    columns = "delivery int, book_id long, source_book_id long, title string, authors string, original_publication_year long, language_code string"
    rows = [(None, 1, 5, "A", None, 1990, "eng"), (1, 1, 5, "A", None, 1990, "eng"), (2, 1, None, "A", None, 1990, "eng"),
            (4, 1, 5, "A", None, 1990, "eng"), (2, 2, 7, None, None, None, None), (3, 2, 7, None, None, None, None)]
    frame = spark.createDataFrame(rows, columns)
    found = operators.book_versions(frame.where("delivery is null"), frame.where("delivery is not null")).collect()
    assert sorted((tuple(r)[:5] for r in found), key=lambda r: r[:2]) == [
        (1, 1, None, 2, 5), (1, 2, 2, 4, None), (1, 3, 4, None, 5), (2, 1, 2, None, 7)]
