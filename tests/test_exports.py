"""CSV files for bulk loading: exact round trips and what other readers see in them."""

from __future__ import annotations

import csv
import glob
from decimal import Decimal

import pytest

from shelfwise.plans import exports
from shelfwise.sources.bulk_files import read_bulk_files, write_bulk_files
from tests.oracle import compare, duck

# Made-up texts that careless CSV code changes.
TEXTS = ["", None, " ", "a,b", 'say "hi"', '"', '""', "line\nbreak", "carriage\r\nreturn", "\r", "back\\slash", '\\"', "NULL", "\\N",
         "Ünï — 書", "# no comment", " padded ", "\t", "\n", "1", "'"]


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_records_match_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    compare(exports.write_bulk_load_files(spark, folder), duck(folder), exports.WRITE_BULK_LOAD_FILES_SQL)


@pytest.mark.parametrize("parts", [1, 4])
def test_round_trip(spark, work_dir, parts):
    rows = [(i if i % 3 else None, text, Decimal("-1.50") if i % 2 else None, other)
            for i, text in enumerate(TEXTS) for other in (None, "", "x\n")]
    table = spark.createDataFrame(rows, "id long, text string, price decimal(5,2), other string").repartition(parts)
    write_bulk_files(table, f"{work_dir}/t")
    found = [tuple(r) for r in read_bulk_files(spark, f"{work_dir}/t", table.schema).collect()]
    assert sorted(found, key=repr) == sorted(rows, key=repr)

    files = glob.glob(f"{work_dir}/t/*.txt")
    assert len(files) == parts
    seen = []
    for name in files:
        with open(name, encoding="utf-8", newline="") as lines:
            header, *records = csv.reader(lines, strict=True)
        assert header == ["id", "text", "price", "other"]
        seen += records
    plain = [["" if v is None else str(v) for v in row] for row in rows]
    assert sorted(seen) == sorted(plain)


def test_empty_table(spark, work_dir):
    table = spark.createDataFrame([], "id long, text string")
    write_bulk_files(table, f"{work_dir}/t")
    assert read_bulk_files(spark, f"{work_dir}/t", table.schema).count() == 0
