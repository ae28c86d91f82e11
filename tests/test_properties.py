"""Results do not depend on how the input is partitioned or ordered; staging keeps text exactly."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import audit, catalog, cleaning, merge, quality, ratings
from shelfwise.schemas import BOOK_DELIVERIES
from shelfwise.sources.tables import dim_books, fact_ratings, rating_deliveries
from tests.conftest import data_root
from tests.oracle import rows_of


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.01")


def _shuffled(df, n, seed):
    return df.repartition(n, F.rand(seed=seed)).sortWithinPartitions(F.rand(seed=seed + 1))


OPERATORS = [
    ("most_rated_books", lambda f, b, lines: ratings.most_rated_books(f, b)),
    ("bayesian_small_prior", lambda f, b, lines: ratings.bayesian_top_books_from_facts(f, b, c=10)),
    ("author_ratings", lambda f, b, lines: ratings.author_ratings_from_facts(f, b)),
    ("top_authors", lambda f, b, lines: catalog.top_authors(b)),
    ("quality_summary", lambda f, b, lines: quality.fact_quality_summary(f, b)),
    ("load_report", lambda f, b, lines: audit.ratings_load_report(f, lines)),
    ("changes", lambda f, b, lines: audit.rating_changes_by_delivery(f, lines)),
    ("applied", lambda f, b, lines: merge.apply_rating_deliveries(f, cleaning.stage_rating_lines(lines))),
]


@pytest.mark.parametrize("name,op", OPERATORS, ids=[o[0] for o in OPERATORS])
@pytest.mark.parametrize("parts,seed", [(1, 1), (5, 7), (13, 11)])
def test_same_result_for_any_partitioning(spark, tables, name, op, parts, seed):
    fact, books, lines = fact_ratings(spark, tables), dim_books(spark, tables), rating_deliveries(spark, tables)
    expected = sorted(rows_of(op(fact, books, lines)), key=repr)
    got = op(_shuffled(fact, parts, seed), _shuffled(books, parts, seed + 2), _shuffled(lines, parts, seed + 4))
    assert sorted(rows_of(got), key=repr) == expected


def _line(**values):
    row = {f.name: None for f in BOOK_DELIVERIES.fields}
    row.update(values)
    return tuple(row[f.name] for f in BOOK_DELIVERIES.fields)


def test_staging_maps_only_exact_tokens(spark):
    rows = [
        _line(delivery=1, line_no=1, id=1, book_id=10, title="NA", authors=" NA", isbn="0012345678",
              isbn13="nan", language_code="N/a", average_rating=4.125),
        _line(delivery=1, line_no=2, id=None, book_id=11, title="  Spaced  ", authors="null", isbn="#N/A",
              isbn13="None", language_code="", average_rating=3.994),
    ]
    staged = {r["book_id"]: r for r in cleaning.stage_catalog_lines(spark.createDataFrame(rows, BOOK_DELIVERIES))
              .collect()}
    first, second = staged[10], staged[11]
    assert first["title"] is None and first["authors"] == " NA" and first["isbn"] == "0012345678"
    assert first["isbn13"] is None and first["language_code"] == "N/a"
    assert first["average_rating"] == Decimal("4.13") and first["source_book_id"] == 1
    assert second["title"] == "  Spaced  " and second["authors"] is None and second["isbn"] is None
    assert second["isbn13"] is None and second["language_code"] is None
    assert second["average_rating"] == Decimal("3.99") and second["source_book_id"] is None
    assert second["goodreads_book_id"] is None


def test_rejected_and_staged_lines_partition_the_input(spark, tables):
    lines = rating_deliveries(spark, tables)
    staged = cleaning.stage_rating_lines(lines).count()
    rejected = cleaning.rejected_rating_lines(lines)
    reasons = dict(rejected.groupBy("reason").count().collect())
    assert staged + sum(reasons.values()) == lines.count()
    counts = cleaning.rating_load_counts(lines).agg(
        F.sum("dropped_nulls"), F.sum("dropped_out_of_range"), F.sum("rows_staged")).first()
    assert (counts[0], counts[1], counts[2]) == (reasons.get("null", 0), reasons.get("out_of_range", 0), staged)
