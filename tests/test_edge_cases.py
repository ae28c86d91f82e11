"""Hand-worked cases for the catalogue reports, the loads, the upserts and the labels."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.text import wrap_text
from shelfwise.operators import catalog, dashboard, merge, quality, ratings
from shelfwise.plans.books_load import DeliveryRejected, load_books
from shelfwise.plans.ratings_load import load_ratings
from shelfwise.schemas import BOOK_DELIVERIES, DIM_BOOKS, FACT_RATINGS, RATING_DELIVERIES
from shelfwise.sources.warehouse import Warehouse

D = Decimal


def _book(source_book_id, book_id, title, authors, year, rating, count):
    row = {f.name: None for f in DIM_BOOKS.fields}
    row.update(source_book_id=source_book_id, book_id=book_id, title=title, authors=authors,
               original_publication_year=year, average_rating=None if rating is None else D(rating),
               ratings_count=count)
    return tuple(row[f.name] for f in DIM_BOOKS.fields)


@pytest.fixture()
def books(spark):
    rows = [
        _book(1, 900, 'Salt, "Sea" and Stone', "Ann Reed, Bo Lund", 2008, "4.50", 5000),
        _book(2, 1, "Tide", "Ann Reed", -720, "5.00", 4999),
        _book(3, 902, None, None, None, None, 10),
        _book(4, 903, "Ember", "Céline Roux", 2008, "3.99", None),
    ]
    return spark.createDataFrame(rows, DIM_BOOKS)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_bayesian_top_books(books):
    got = [(r["book_id"], r["bayesian_score"]) for r in catalog.bayesian_top_books(books).collect()]
    assert got == [(902, None), (1, D("4.500")), (900, D("4.250"))]


def test_top_authors(books):
    assert _rows(catalog.top_authors(books)) == [("Céline Roux", None, D("3.99"), 1), ("Ann Reed", 9999, D("4.75"), 2)]


def test_histogram_trend_and_years(books):
    assert _rows(catalog.book_rating_histogram(books)) == [(3, 1), (4, 1), (5, 1)]
    assert _rows(catalog.yearly_rating_trend(books)) == []
    assert _rows(catalog.earliest_years(books)) == [(-720, D("5.00"), 1), (2008, D("4.25"), 2)]


def test_top_rated_and_popular(books):
    assert [r["book_id"] for r in catalog.top_rated_books(books).collect()] == [900]
    assert [r["book_id"] for r in catalog.most_popular_books(books).collect()] == [903, 900, 1, 902]


def test_catalogue_checks(books):
    assert quality.missing_titles(books).first()[0] == 1
    assert tuple(quality.book_rating_range(books).first()) == (D("3.99"), D("5.00"))
    assert quality.missing_authors(books).first()[0] == 1


def test_blank_but_not_spaces(spark):
    rows = [_book(1, 1, "", "  ", None, None, None), _book(2, 2, "   ", "", None, None, None)]
    df = spark.createDataFrame(rows, DIM_BOOKS)
    assert quality.missing_titles(df).first()[0] == 1
    assert quality.missing_authors(df).first()[0] == 1


def _lines(spark, delivery, triples):
    return spark.createDataFrame([(u, b, r, delivery) for u, b, r in triples], RATING_DELIVERIES)


LOAD_1 = [(1, 1, 3), (1, 1, 5), (2, 1, 4), (2, 2, 1), (3, 99, 2), (None, 1, 9), (4, 1, None), (4, 2, 0), (4, 3, 6)]
LOAD_2 = [(1, 1, 2), (5, 3, 4)]


def test_two_ratings_loads(spark, work_dir, books):
    wh = Warehouse(spark, work_dir, namespace="dwh_edge_ratings")
    first = load_ratings(wh, _lines(spark, 1, LOAD_1))
    assert sorted(_rows(first.fact)) == [(1, 1, 5), (2, 1, 4), (2, 2, 1), (3, 99, 2)]
    assert _rows(first.report) == [(1, 9, 2, 2, 5, 4, 4)]

    match = quality.referential_match(first.fact, books).first()
    assert tuple(match) == (4, 3)
    assert tuple(quality.referential_match(first.fact, books, "book_id").first()) == (4, 2)
    scores = {r["book_id"]: (r["ratings_count"], r["fact_avg_rating"], r["bayesian_score"])
              for r in ratings.bayesian_top_books_from_facts(first.fact, books).collect()}
    assert scores == {900: (2, D("4.50"), D("4.000")), 1: (1, D("1.00"), D("3.999"))}

    both = _lines(spark, 1, LOAD_1).unionByName(_lines(spark, 2, LOAD_2))
    second = load_ratings(wh, both)
    assert sorted(_rows(second.fact)) == [(1, 1, 2), (2, 1, 4), (2, 2, 1), (3, 99, 2), (5, 3, 4)]
    assert spark.table("dwh_edge_ratings.fact_rating").count() == 5
    assert spark.table("dwh_edge_ratings.ratings_stg").where("delivery = 2").count() == 2
    again = load_ratings(wh, both)
    assert sorted(_rows(again.fact)) == sorted(_rows(second.fact))
    assert _rows(again.report) == []
    # replaying the same deliveries on the result changes nothing either
    staged = both.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull()
                        & F.col("rating").between(1, 5))
    replay = merge.apply_rating_deliveries(second.fact, staged.withColumn("rating", F.col("rating").cast("smallint")))
    assert sorted(_rows(replay)) == sorted(_rows(second.fact))


def _dim_row(book_id, source_book_id, title):
    return _book(source_book_id, book_id, title, None, None, None, None)


def test_upsert_columns_cases(spark):
    target = spark.createDataFrame([_dim_row(900, None, "Old")], DIM_BOOKS)
    source = spark.createDataFrame([_dim_row(900, 1, "New")], DIM_BOOKS)
    row = merge.upsert_columns(target, source).first()
    assert (row["source_book_id"], row["title"]) == (1, "Old")

    target = spark.createDataFrame([_dim_row(900, 1, "A")], DIM_BOOKS)
    source = spark.createDataFrame([_dim_row(900, None, "A")], DIM_BOOKS)
    assert merge.upsert_columns(target, source).first()["source_book_id"] is None

    source = spark.createDataFrame([_dim_row(903, 4, "B")], DIM_BOOKS)
    assert sorted(r["book_id"] for r in merge.upsert_columns(target, source).collect()) == [900, 903]


def _delivery_line(delivery, line_no, id_, book_id, title="T"):
    row = {f.name: None for f in BOOK_DELIVERIES.fields}
    row.update(delivery=delivery, line_no=line_no, id=id_, book_id=book_id, title=title)
    return tuple(row[f.name] for f in BOOK_DELIVERIES.fields)


def test_repeated_book_rejects_delivery_and_keeps_dimension(spark, work_dir):
    wh = Warehouse(spark, work_dir, namespace="dwh_edge_books")
    ok = spark.createDataFrame([_delivery_line(1, 1, 1, 900, "NA"), _delivery_line(1, 2, 2, 901)], BOOK_DELIVERIES)
    first = load_books(wh, ok)
    assert sorted((r["book_id"], r["title"]) for r in first.dimension.collect()) == [(900, None), (901, "T")]
    bad = ok.unionByName(spark.createDataFrame(
        [_delivery_line(2, 1, 5, 900), _delivery_line(2, 2, 6, 900)], BOOK_DELIVERIES))
    with pytest.raises(DeliveryRejected) as err:
        load_books(wh, bad)
    assert err.value.delivery == 2
    assert sorted(r["book_id"] for r in wh.current("books").collect()) == [900, 901]
    assert [r["source_book_id"] for r in wh.current("books").where("book_id = 900").collect()] == [1]


def test_older_catalogue_delivery_after_newer_is_refused(spark, work_dir):
    from shelfwise.plans.ratings_load import OutOfOrderDelivery

    wh = Warehouse(spark, work_dir, namespace="dwh_edge_order")
    load_books(wh, spark.createDataFrame([_delivery_line(2, 1, 1, 900)], BOOK_DELIVERIES))
    late = spark.createDataFrame([_delivery_line(1, 1, 2, 901), _delivery_line(2, 1, 1, 900)], BOOK_DELIVERIES)
    with pytest.raises(OutOfOrderDelivery):
        load_books(wh, late)
    assert [r["book_id"] for r in wh.current("books").collect()] == [900]


# Titles and authors below are made up for the test.
LABEL_CASES = [
    ("A Short Title", "Ann Reed, Bo Lund"),
    ("The Extraordinarily Long and Winding Chronicle of the Northern Lighthouse Keepers", "Céline Roux"),
    ("Supercalifragilisticexpialidociousantidisestablishmentarianism and more", "X"),
    ("Line one\nline two   with  spaces\tand a tab", "Émile Lomiku (Translator)"),
    ("Carriage\rreturn and a next\u0085line inside a fairly long title text", "R"),
    ("   leading spaces", ",Nobody"),
    ("Exactly forty-five characters long title ab", "Z"),
]


def _java_wrap(text: str, width: int = 45) -> str:
    """Brute-force greedy wrap following the documented rule."""
    space = set(" \t\n\x0b\f\r")
    breaks = {"\n"}
    lines, i, n = [], 0, len(text)
    while i < n:
        if text[i] in space:
            i += 1
            continue
        taken = None
        for size in range(min(width, n - i), 0, -1):
            piece = text[i:i + size]
            if any(ch in breaks for ch in piece[1:]):
                continue
            if i + size == n or text[i + size] in space:
                taken = size
                break
        if taken is None:
            piece = text[i:i + width]
            if len(piece) == width and not any(ch in space for ch in piece):
                taken = width
            else:
                i += 1
                continue
        lines.append(text[i:i + taken])
        i += taken
    return "\n".join(lines)


def test_labels_match_brute_force(spark):
    df = spark.createDataFrame([(i, t, a, 100 + i, D("4.12")) for i, (t, a) in enumerate(LABEL_CASES)],
                               "book_id int, title string, authors string, ratings_count long, "
                               "avg_rating decimal(4,2)")
    got = {r["book_id"]: r for r in dashboard.book_labels(df).collect()}
    for i, (title, authors) in enumerate(LABEL_CASES):
        label = f"{title} — {authors.split(',')[0]}"
        assert got[i]["label"] == label
        assert got[i]["label_wrapped"] == _java_wrap(label)
        assert got[i]["value_label"] == f"{100 + i} • 4.12"


def test_label_is_null_without_title(spark):
    df = spark.createDataFrame([(1, None, "A", 1, D("1.00")), (2, "T", None, 1, D("1.00"))],
                               "book_id int, title string, authors string, ratings_count long, "
                               "avg_rating decimal(4,2)")
    rows = dashboard.book_labels(df).collect()
    assert all(r["label"] is None and r["label_wrapped"] is None for r in rows)


def test_wrap_width_parameter(spark):
    df = spark.createDataFrame([("aaa bbb ccc",)], "t string")
    assert df.select(wrap_text(F.col("t"), 7)).first()[0] == "aaa bbb\nccc"


def test_fact_matching_two_books_counts_twice(spark):
    books = spark.createDataFrame([_dim_row(10, 1, "A"), _dim_row(11, 1, "B")], DIM_BOOKS)
    fact = spark.createDataFrame([(1, 1, 5), (2, 1, 4)], FACT_RATINGS)
    assert tuple(quality.referential_match(fact, books).first()) == (2, 4)
    got = sorted((r["book_id"], r["ratings_count"]) for r in ratings.most_rated_books(fact, books).collect())
    assert got == [(10, 2), (11, 2)]
