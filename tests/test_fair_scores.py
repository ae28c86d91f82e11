"""Fair book scores against the dense solution of the same equations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfwise.operators.fair_scores import fair_scores
from shelfwise.schemas import FACT_RATINGS


def solved(rows, penalty=5.0):
    """Scores by solving for all books and users at once."""
    books, users = sorted({r[1] for r in rows}), sorted({r[0] for r in rows})
    place = {("b", b): i for i, b in enumerate(books)} | {("u", u): len(books) + i for i, u in enumerate(users)}
    mean = sum(r[2] for r in rows) / len(rows)
    left, right = np.eye(len(place)) * penalty, np.zeros(len(place))
    for user, book, rating in rows:
        at = [place["b", book], place["u", user]]
        left[np.ix_(at, at)] += 1
        right[at] += rating - mean
    return dict(zip(books, mean + np.linalg.solve(left, right)[:len(books)]))


def scores(spark, rows, **options):
    return {r["book_id"]: r for r in fair_scores(spark.createDataFrame(rows, FACT_RATINGS), **options).collect()}


@pytest.mark.parametrize("penalty", [5.0, 0.5])
def test_scores_equal_the_dense_solution(spark, penalty):
    """Harsh and generous users, one book that all have rated, one user who rated all books, and a repeated row."""
    rng = random.Random(3)
    rows = [(u, b, max(1, min(5, round(rng.gauss(3 + u % 3 - 1 + b % 5 / 4, 1)))))
            for u in range(120) for b in range(40) if u == 0 or b == 0 or rng.random() < .1]
    rows.append(rows[5])
    found, expected = scores(spark, rows, penalty=penalty), solved(rows, penalty)
    assert found.keys() == expected.keys()
    assert max(abs(found[b]["fair_score"] - expected[b]) for b in expected) <= 1e-5
    assert found[0]["ratings_count"] == sum(r[1] == 0 for r in rows)


def test_equal_ratings_stay_as_they_are(spark):
    found = scores(spark, [(u, b, 4) for u in range(9) for b in range(u + 1)])
    assert {r["fair_score"] for r in found.values()} == {4.0}


def test_a_harsh_reader_costs_a_book_less(spark):
    """Books 1 and 2 both have one rating of 2, but the reader of book 1 rates everything low."""
    rows = [(1, b, 2) for b in (1, *range(10, 30))] + [(2, b, 5) for b in range(10, 30)] + [(2, 2, 2)]
    found = scores(spark, rows)
    assert found[1]["fair_score"] > found[2]["fair_score"]
    assert str(found[1]["avg_rating"]) == "2.00"


def test_no_ratings_and_nulls(spark):
    assert scores(spark, []) == {}
    assert set(scores(spark, [(1, 1, 3), (None, 1, 5), (1, None, 5), (2, 2, None)])) == {1}
    with pytest.raises(ValueError):
        scores(spark, [], penalty=0)
