"""Layouts of the fact: row order, and how many files a lookup has to open."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest

from shelfwise.plans import layout
from shelfwise.schemas import FACT_RATINGS
from shelfwise.sources.tables import fact_ratings


def files(path: str) -> list[str]:
    return sorted(glob.glob(f"{path}/*.parquet"))


def files_that_may_hold(path: str, column: str, value: int) -> int:
    """How many files the statistics in their footers don't rule out, which is what a filtered read opens."""
    found = 0
    for file in files(path):
        meta = pq.ParquetFile(file).metadata
        at = meta.schema.names.index(column)
        groups = [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
        found += any(s.min <= value <= s.max for s in groups)
    return found


def test_clustered_fact_is_in_order_of_book_and_user(spark, sf001, work_dir):
    path = layout.write_clustered(fact_ratings(spark, sf001), f"{work_dir}/fact", files=8)
    keys = []
    for file in files(path):
        table = pq.read_table(file)
        keys += zip(table["book_id"].to_pylist(), table["user_id"].to_pylist())
    assert len(keys) == 50_000 and keys == sorted(keys)


@pytest.mark.parametrize("column", ["book_id", "user_id"])
def test_lookup_by_either_id_skips_most_files(spark, sf001, work_dir, column):
    fact = fact_ratings(spark, sf001)
    path = layout.write_interleaved(fact, f"{work_dir}/fact", files=64)
    written = spark.read.schema(FACT_RATINGS).parquet(path)
    assert written.exceptAll(fact).isEmpty() and fact.exceptAll(written).isEmpty()
    ids = [r[0] for r in fact.select(column).distinct().orderBy(column).collect()]
    opened = [files_that_may_hold(path, column, i) for i in ids]
    assert sum(opened) / len(opened) <= 0.25 * len(files(path))
    # The job reports the same average.
    row = layout.files_a_lookup(written, column).first()
    assert row["files"] == len(files(path)) and row["files_a_lookup"] == pytest.approx(sum(opened) / len(opened))


def test_layout_report(spark, odd_dir):
    found = {(r["layout"], r["lookup_by"]): r["files_a_lookup"] / r["files"] for r in layout.compare_fact_layouts(spark, odd_dir).collect()}
    assert found["by_book", "user_id"] > .9 and found["by_book", "book_id"] < .1
    assert found["interleaved", "user_id"] < .25 and found["interleaved", "book_id"] < .25


def test_layout_of_few_and_missing_ids(spark, work_dir):
    frame = spark.createDataFrame([(None, 1, 3), (5, None, 3), (5, 1, 3), (5, 1, 3)], FACT_RATINGS)
    for rows, name in ((frame, "few"), (frame.limit(0), "none")):
        path = layout.write_interleaved(rows, f"{work_dir}/{name}")
        assert sorted(map(str, spark.read.schema(FACT_RATINGS).parquet(path).collect())) == sorted(map(str, rows.collect()))
