"""Fitted priors and respelled books, against SQL and made-up books."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfwise.operators import priors, respelled
from shelfwise.schemas import FACT_RATINGS


def test_prior_of_simulated_ratings_is_recovered(spark):
    """Books' true means vary with a variance of 0.25 around 3 and ratings with 1 around these: a weight of 4."""
    rng = np.random.default_rng(2)
    rows = []
    for book in range(3000):
        n = int(rng.integers(1, 40))
        x = rng.normal(rng.normal(3, .5), 1, n)
        rows.append((n, float(x.mean()), float(((x - x.mean()) ** 2).sum())))
    weight, mean = priors.fitted_prior(spark.createDataFrame(rows, "n long, x double, w double"))
    assert weight == pytest.approx(4, rel=.1) and mean == pytest.approx(3, abs=.03)


def test_scores_without_a_prior(spark):
    books = spark.createDataFrame([(10, 1), (20, 2), (30, None), (40, 9)], "book_id long, source_book_id long")
    for rows in ([(1, 1, 5), (1, 2, 2)], [(1, 1, 5), (2, 1, 2)], [(1, 1, 5), (2, 1, 2), (1, 2, 5), (2, 2, 2)]):
        found = priors.scores_with_fitted_prior(spark.createDataFrame(rows, FACT_RATINGS), books).collect()
        assert {(r["prior_weight"], r["prior_mean"], r["bayesian_score"]) for r in found} == {(None, 3.5, 3.5)}
    assert priors.scores_with_fitted_prior(spark.createDataFrame([], FACT_RATINGS), books).count() == 0


def test_labels(spark):
    rows = [(1, " Winter (Iron Saga, #2) ", "Ann Reed, Bo"), (2, "(Untitled)", "Ann"), (3, "A (b) c", "X"), (4, "Öl — Über!", "É. x"),
            (5, "...", "Ann"), (6, "T", None), (7, None, "T"), (8, "A (b) (c)", " ,x")]
    books = spark.createDataFrame(rows, "book_id long, title string, authors string")
    assert {tuple(r) for r in respelled.book_labels(books).collect()} == {
        (1, "winter ann reed"), (2, "untitled ann"), (3, "a b c x"), (4, "öl über é x")}


def test_planted_spellings_are_found(spark):
    """Of made-up titles with small spelling changes, nearly all pairs above the limit must be found."""
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    rows = []
    for i in range(1500):
        title = " ".join("".join(rng.choices(letters, k=rng.randrange(3, 9))) for _ in range(4))
        other = list(title)
        for _ in range(rng.randrange(3)):
            other[rng.randrange(len(other))] = rng.choice(letters)
        rows += [(2 * i, title.title(), "Ann Reed"), (2 * i + 1, "".join(other) + "!", "ANN REED, Bo")]

    def grams(row):
        label = f"{row[1].strip('!').lower()} ann reed"
        return {label[k:k + 3] for k in range(len(label) - 2)}

    sets = [grams(r) for r in rows]
    expected = {i for i in range(1500) if len(sets[2 * i] & sets[2 * i + 1]) >= .7 * len(sets[2 * i] | sets[2 * i + 1])}
    found = respelled.respelled_books(spark.createDataFrame(rows, "book_id long, title string, authors string")).collect()
    assert all(r["other_book_id"] == r["book_id"] + 1 and r["book_id"] // 2 in expected for r in found)
    assert len(expected) > 1000 and len(found) >= .98 * len(expected)
    same = {i for i in range(1500) if sets[2 * i] == sets[2 * i + 1] and rows[2 * i][1].lower() == rows[2 * i + 1][1].strip("!")}
    assert same <= {r["book_id"] // 2 for r in found}


def test_labels_that_differ_are_dropped_where_they_meet(spark):
    # Made-up labels that all begin alike, so that most of them meet in some band.
    rows = [(f"the long and winding story of {i * 7919 % 100003} {i * 104729 % 1000003} by someone",) for i in range(400)]
    rows.append((rows[0][0] + "s",))
    met = respelled.met_labels(spark.createDataFrame(rows, "label string"), 0.9).collect()
    assert [tuple(r) for r in met] == [(rows[0][0], rows[-1][0])]


def test_pairs_are_finished_where_they_meet(spark):
    # Labels made up for this test.
    labels = spark.createDataFrame([("the long winter ann reed", [1]), ("the long winters ann reed", [2])], "label string, books array<long>")
    found = respelled.similar_labels(labels, 0.7)
    assert [tuple(r) for r in found.collect()] == [
        ("the long winter ann reed", "the long winters ann reed", [1], [2], 0.8)]
    after_the_join = found._jdf.queryExecution().sparkPlan().toString().split("Join")[0]
    assert "Aggregate" not in after_the_join and "Exchange" not in after_the_join


def test_every_copy_of_a_label_is_paired(spark, monkeypatch):
    monkeypatch.setattr(respelled, "BOOKS", 2)
    # Books made up for this test.
    rows = [(i, "The Long Winter" if i < 5 else "The Long Winters", "Ann Reed") for i in range(8)]
    found = respelled.respelled_books(spark.createDataFrame(rows, "book_id long, title string, authors string")).collect()
    assert sorted((r["book_id"], r["other_book_id"]) for r in found) == [(a, b) for a in range(8) for b in range(a + 1, 8)]
