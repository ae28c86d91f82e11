"""Deliveries numbered zero or below apply like any others."""

from __future__ import annotations

from shelfwise.operators.audit import rating_changes_by_delivery
from shelfwise.operators.dashboard import dashboard_rating_distribution
from shelfwise.operators.merge import apply_rating_deliveries, merge_rating_deliveries
from shelfwise.plans.refresh import refresh_dashboard


def test_every_delivery_number_wins_over_the_stored_fact(spark):
    fact = spark.createDataFrame([(1, 1, 5), (2, 1, 4)], "user_id long, book_id long, rating smallint")
    lines = spark.createDataFrame([(1, 1, 3, -1), (1, 1, 2, 0), (2, 1, 1, 0), (3, 1, 4, 1)],
                                  "user_id long, book_id long, rating int, delivery int")
    expected = {(1, 1, 2), (2, 1, 1), (3, 1, 4)}
    for merge in (apply_rating_deliveries, merge_rating_deliveries):
        assert {tuple(r) for r in merge(fact, lines).collect()} == expected
    assert {tuple(r) for r in rating_changes_by_delivery(fact, lines).collect()} == {
        (-1, 1, 1, 5, 3), (0, 1, 1, 3, 2), (0, 2, 1, 4, 1)}


def test_refreshed_distribution_keeps_every_rating(spark, work_dir):
    fact = spark.createDataFrame([(1, 1, 5), (2, 1, 9), (3, 2, None)], "user_id long, book_id long, rating smallint")
    books = spark.createDataFrame([(7, 1, "T", "A")], "book_id long, source_book_id long, title string, authors string")
    refresh_dashboard(spark, fact, books, f"{work_dir}/out")
    found = spark.read.parquet(f"{work_dir}/out/rating_distribution").collect()
    assert sorted(map(str, found)) == sorted(map(str, dashboard_rating_distribution(fact).collect()))
