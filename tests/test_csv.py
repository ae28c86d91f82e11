"""CSV readers on small files built here, including malformed ones (all rows made up for the test)."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from shelfwise.sources.csv import CsvSchemaError, read_catalog_csv, read_csv_sample, read_ratings_csv

CATALOG_HEADER = ("title,book_id,id,extra,books_count,isbn,isbn13,authors,original_publication_year,"
                  "original_title,language_code,average_rating,ratings_count,work_ratings_count,"
                  "work_text_reviews_count,best_book_id,work_id")


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_catalog_by_header_name_with_quotes_newlines_and_tokens(spark, work_dir):
    body = (CATALOG_HEADER + "\n"
            '"Salt, ""Sea""\nand Stone",900,1,zz,3,0012345678,9.7876770467e+12,"Ann Reed, Bo Lund",2008.0,'
            'NA,eng,4.5,5000,5100,7,900,77\n'
            'NA,901,2,,1.0,,,,,,,,,,,,\n')
    path = _write(work_dir, "books.csv", body)
    rows = {r["book_id"]: r for r in read_catalog_csv(spark, path, with_origin=False).collect()}
    first = rows[900]
    assert first["title"] == 'Salt, "Sea"\nand Stone'
    assert first["isbn"] == "0012345678" and first["isbn13"] == "9.7876770467e+12"
    assert first["original_publication_year"] == 2008 and first["original_title"] is None
    assert first["goodreads_book_id"] is None and first["id"] == 1 and first["average_rating"] == 4.5
    assert rows[901]["title"] is None and rows[901]["books_count"] == 1


def test_header_only_file_loads_nothing(spark, work_dir):
    path = _write(work_dir, "empty.csv", CATALOG_HEADER + "\n")
    assert read_catalog_csv(spark, path, with_origin=False).count() == 0


def test_missing_required_column_raises(spark, work_dir):
    path = _write(work_dir, "r.csv", "user_id,rating\n1,4\n")
    with pytest.raises(CsvSchemaError):
        read_ratings_csv(spark, path)


@pytest.mark.parametrize("bad", ["4.5", "abc"])
def test_bad_rating_fails_the_read(spark, work_dir, bad):
    path = _write(os.path.join(work_dir, "delivery=1"), "part.csv", f"rating,book_id,user_id\n4,1,1\n{bad},2,2\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_ratings_csv(spark, work_dir).collect()


def test_delivery_from_file_name(spark, work_dir):
    _write(work_dir, "7.csv", "user_id,book_id,rating\n1,2,3\n")
    assert [tuple(r) for r in read_ratings_csv(spark, os.path.join(work_dir, "7.csv")).collect()] == [(1, 2, 3, 7)]


def test_ratings_delivery_from_path_and_extra_column(spark, work_dir):
    _write(os.path.join(work_dir, "delivery=2"), "a.csv", "rating,book_id,user_id,src\n5,10,1,x\n,11,2,y\n")
    _write(os.path.join(work_dir, "delivery=3"), "b.csv", "book_id,user_id,rating\n10,1,2\n")
    rows = sorted(tuple(r) for r in read_ratings_csv(spark, work_dir).collect())
    assert rows == [(1, 10, 2, 3), (1, 10, 5, 2), (2, 11, None, 2)]


def test_year_with_fraction_fails(spark, work_dir):
    body = CATALOG_HEADER + "\nT,900,1,,3,,,,2008.5,,,,,,,,\n"
    path = _write(work_dir, "books.csv", body)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_catalog_csv(spark, path, with_origin=False).collect()


def test_sample_reads_first_lines(spark, work_dir):
    lines = [CATALOG_HEADER] + [f"T{i},{1000 + i},{i},,1,,,,,,,,,,,," for i in range(25)]
    path = _write(work_dir, "books.csv", "\n".join(lines) + "\n")
    got = [r["book_id"] for r in read_csv_sample(spark, path, 10).collect()]
    assert got == list(range(1000, 1010))


def test_files_in_one_folder_with_other_orders_fail(spark, work_dir):
    _write(work_dir, "a.csv", "rating,book_id,user_id\n5,10,1\n")
    _write(work_dir, "b.csv", "book_id,user_id,rating\n10,1,2\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_ratings_csv(spark, work_dir).collect()


def test_many_folders_two_headers(spark, work_dir):
    for d in range(1, 6):
        header = "rating,book_id,user_id" if d % 2 else "user_id,rating,book_id"
        row = f"{d},{10 + d},{100 + d}" if d % 2 else f"{100 + d},{d},{10 + d}"
        _write(os.path.join(work_dir, f"delivery={d}"), "part-0.csv", f"{header}\n{row}\n")
    rows = sorted(tuple(r) for r in read_ratings_csv(spark, work_dir).collect())
    assert rows == [(100 + d, 10 + d, d, d) for d in range(1, 6)]


def test_empty_first_file_and_files_beside_folders_are_read(spark, work_dir):
    folder = os.path.join(work_dir, "mixed")
    os.makedirs(os.path.join(folder, "delivery=1"))
    for name, text in (("delivery=1/a.csv", ""), ("delivery=1/b.csv", "user_id,book_id,rating\n1,2,3\n"),
                       ("2.csv", "user_id,book_id,rating\n4,5,5\n")):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    assert {tuple(r) for r in read_ratings_csv(spark, folder).collect()} == {(1, 2, 3, 1), (4, 5, 5, 2)}


@pytest.mark.parametrize("bad", ["4.0000001", "4.5f", "0x1p3", "Infinity", "4,0"])
def test_texts_that_only_look_like_numbers_fail(spark, work_dir, bad):
    with open(os.path.join(work_dir, "1.csv"), "w", encoding="utf-8") as fh:
        fh.write(f'user_id,book_id,rating\n1,2,"{bad}"\n')
    with pytest.raises(Exception, match="not an integer"):
        read_ratings_csv(spark, work_dir).collect()
