"""Author links, similar books, renumbered books and the load of everything, against SQL and by hand."""

from __future__ import annotations

import os
import re

import pytest

from shelfwise.operators import readers as operators
from shelfwise.operators.authors import book_authors
from shelfwise.operators.constraints import ConstraintViolation
from shelfwise.operators.readers import move_ratings, renumbered_ids
from shelfwise.plans import whole_load
from shelfwise.sources.tables import book_deliveries, dim_books, fact_ratings, rating_deliveries


def test_pairs_of_books_are_dealt_to_more_tasks_the_more_there_are(spark, sf001, monkeypatch):
    fact, books = fact_ratings(spark, sf001), dim_books(spark, sf001)
    plain = sorted(map(tuple, operators.similar_books(fact, books).collect()))
    monkeypatch.setattr(operators, "PAIRS_A_TASK", 500)
    dealt = operators.similar_books(fact, books)
    assert sorted(map(tuple, dealt.collect())) == plain
    found = re.findall(r"hashpartitioning\(a#\d+L?, b#\d+L?, (\d+)\), REPARTITION_BY_NUM", dealt._jdf.queryExecution().toString())
    assert found and int(found[0]) > 20
    ranked = re.findall(r"hashpartitioning\(source_book_id#\d+L?, (\d+)\), REPARTITION_BY_NUM", dealt._jdf.queryExecution().toString())
    assert ranked and int(ranked[0]) > 20


def test_authors_with_roles_and_white_space(spark):
    text = " Ann \t Reed  ( Chief  Translator ), ,(Editor),Bo (Jr) (),ANN REED,Li)"
    books = spark.createDataFrame([(1, text), (2, None), (3, " ")], "book_id long, authors string")
    rows = [tuple(r) for r in book_authors(books).drop("name").orderBy("position").collect()]
    assert rows == [(1, 1, "ann reed", "Chief Translator"), (1, 2, "bo (jr)", None), (1, 3, "ann reed", None), (1, 4, "li)", None)]


def test_ratings_follow_a_renumbered_book_once(spark):
    lines = spark.createDataFrame(
        [(1, 1, 10), (2, 1, 11), (1, 2, 20), (2, 2, 10 ** 6), (1, 3, 20), (2, 3, None), (1, 4, 30), (2, 4, None)],
        "delivery int, book_id long, id long")
    fact = spark.createDataFrame([(7, 10, 2), (7, 11, 4), (8, 10, 5), (8, 20, 1), (9, 30, 3), (9, 99, 3)],
                                 "user_id long, book_id long, rating short")
    moves = renumbered_ids(lines)
    once = move_ratings(fact, moves)
    assert {tuple(r) for r in once.collect()} == {(7, 11, 4), (8, 11, 5), (8, 20, 1), (9, 30, 3), (9, 99, 3)}
    assert {tuple(r) for r in move_ratings(once, moves).collect()} == {tuple(r) for r in once.collect()}


def test_loading_everything_again_changes_nothing(spark, odd_dir, work_dir):
    lines = book_deliveries(spark, odd_dir), rating_deliveries(spark, odd_dir)
    first = whole_load.load_and_publish(dim_books(spark, odd_dir), fact_ratings(spark, odd_dir), *lines, f"{work_dir}/1")
    second = whole_load.load_and_publish(first.books, first.fact, *lines, f"{work_dir}/2")
    for old, new in ((first.books, second.books), (first.fact, second.fact)):
        assert old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()


def test_nothing_is_published_when_the_new_fact_breaks_a_rule(spark, sf001, work_dir):
    fact = spark.createDataFrame([(1, 1, 9)], "user_id long, book_id long, rating short")
    with pytest.raises(ConstraintViolation):
        whole_load.load_and_publish(dim_books(spark, sf001), fact, book_deliveries(spark, sf001).limit(0),
                                    rating_deliveries(spark, sf001).limit(0), f"{work_dir}/broken")
    assert not os.path.exists(f"{work_dir}/broken/release.json")
