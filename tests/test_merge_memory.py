"""Ratings are dealt to more tasks the more there are, so that none has to hold too many pairs."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from shelfwise.operators import audit, merge
from shelfwise.schemas import FACT_RATINGS


def test_tasks_grow_with_the_ratings(spark, monkeypatch):
    # Made-up ratings: every user rates five books, and a delivery raises a third of them.
    fact = spark.range(3000).select((F.col("id") / 5).cast("long").alias("user_id"), (F.col("id") % 5).alias("book_id"),
                                    F.lit(3).cast("smallint").alias("rating"))
    lines = fact.where("user_id % 3 = 0").select("user_id", "book_id", F.lit(5).alias("rating"), F.lit(1).alias("delivery"))
    plain = sorted(map(tuple, merge.apply_rating_deliveries(fact, lines).collect()))
    report = audit.ratings_load_report(fact, lines).collect()

    monkeypatch.setattr(merge, "ROWS_A_TASK", 100)
    loaded = merge.apply_rating_deliveries(fact, lines)
    assert loaded.columns == FACT_RATINGS.fieldNames() and sorted(map(tuple, loaded.collect())) == plain
    assert audit.ratings_load_report(fact, lines).collect() == report
    tasks = Counter(r[0] for r in loaded.select(F.spark_partition_id()).collect())
    assert len(tasks) >= 35 and max(tasks.values()) <= 200
