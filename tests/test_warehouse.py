"""The warehouse: creation is repeatable, and readers see a new table only once it is published."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.constraints import ConstraintViolation
from shelfwise.plans import loads
from shelfwise.schemas import FACT_RATINGS
from shelfwise.sources.tables import fact_ratings, rating_deliveries, read_table, table_path
from shelfwise.sources.warehouse import STAGED_RATINGS, Warehouse
from tests.conftest import data_root

KEY = ("user_id", "book_id")


def test_create_is_repeatable(spark, work_dir):
    tables = os.path.join(data_root(), "sf0.001")
    wh = Warehouse(spark, work_dir, namespace="dwh_layout",
                   seeds={"books": table_path(tables, "dim_books"), "fact_rating": table_path(tables, "fact_ratings")})
    first = sorted(tuple(r) for r in wh.create().collect())
    names = {r.tableName for r in spark.sql("SHOW TABLES IN dwh_layout").collect()}
    assert {"books", "fact_rating", "books_stg", "ratings_stg", "applied_deliveries"} <= names
    assert sorted(tuple(r) for r in Warehouse(spark, work_dir, namespace="dwh_layout").create().collect()) == first
    assert {r.tableName for r in spark.sql("SHOW TABLES IN dwh_layout").collect()} == names
    assert spark.table("dwh_layout.fact_rating").count() == read_table(spark, tables, "fact_ratings").count()


@pytest.mark.parametrize("buckets", [None, 4])
def test_readers_follow_what_is_published(spark, work_dir, buckets):
    name = f"dwh_follow_{buckets}"
    wh = Warehouse(spark, work_dir, namespace=name, fact_buckets=buckets)
    wh.create()
    before = wh.current("fact_rating")
    assert before.count() == 0 and wh.published_deliveries("fact_rating") == [] and not wh.is_bucketed("fact_rating")
    rows = spark.createDataFrame([(1, 2, 3), (2, 2, 5)], FACT_RATINGS)
    assert wh.publish("fact_rating", rows, [1], key=KEY, not_null=KEY) == 2
    with pytest.raises(ConstraintViolation):
        wh.publish("fact_rating", rows.unionByName(rows), [2], key=KEY)
    assert spark.table(f"{name}.fact_rating").agg(F.sum("rating")).first()[0] == 8
    assert wh.published_deliveries("fact_rating") == [1] and wh.is_bucketed("fact_rating") == bool(buckets)
    assert before.count() == 0
    wh.publish("fact_rating", rows.limit(1), [3], key=KEY)
    assert Warehouse(spark, work_dir, namespace=name).published_deliveries("fact_rating") == [1, 3]


def test_staging_starts_empty(spark, work_dir):
    wh = Warehouse(spark, work_dir, namespace="dwh_staging")
    wh.create()
    rows = spark.createDataFrame([(1, 1, 2, 3), (2, 2, 2, 5)], STAGED_RATINGS)
    assert wh.stage("ratings_stg", rows).count() == 2
    assert wh.stage("ratings_stg", rows.limit(0)).count() == 0
    assert spark.table("dwh_staging.ratings_stg").count() == 0


def test_staged_lines_are_not_sorted_for_partitions(spark, work_dir):
    wh = Warehouse(spark, work_dir, namespace="dwh_staging_plain")
    wh.create()
    staged = wh.stage("ratings_stg", spark.createDataFrame([(1, 1, 2, 3), (2, 2, 2, 5)], STAGED_RATINGS))
    assert not any("delivery=" in path for path in staged.inputFiles())
    assert sorted(map(tuple, staged.collect())) == [(1, 1, 2, 3), (2, 2, 2, 5)]


def test_buckets_grow_with_the_lines_to_load(spark, sf001, monkeypatch):
    fact, lines = fact_ratings(spark, sf001), rating_deliveries(spark, sf001)
    monkeypatch.setattr(loads, "ROWS_A_BUCKET", 5000)
    warehouse = loads.new_warehouse(spark, sf001, "buckets", lines)
    assert warehouse.buckets["fact_rating"] == (fact.count() + lines.count()) // 5000
