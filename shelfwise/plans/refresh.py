"""Refresh every dashboard dataset and sanity count in one run.

The fact is reduced once per book, once per user and once per rating value;
the other chart tables are derived from the first two aggregates, which are
written first so that later steps read small tables instead of rescanning
the fact.  Each dataset is written to ``<out>/<name>`` and the run returns
one row per dataset with its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.exact import half_up_div, scaled_to_decimal
from shelfwise.operators.dashboard import book_labels, dashboard_rating_distribution
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import dim_books, fact_ratings

TOP_K = 10


def refresh_dashboard(spark: SparkSession, fact: DataFrame, books: DataFrame, out: str) -> DataFrame:
    """Write the chart datasets under ``out`` and return ``dataset, rows, path``."""
    stats_path = f"{out}/_book_stats"
    (fact.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("ratings_count"),
        F.sum(F.col("rating").cast("long")).alias("rating_sum"),
        F.count("rating").alias("rated"))
     .write.parquet(stats_path))
    users_path = f"{out}/_user_stats"
    (fact.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings_given"),
                                 F.sum(F.col("rating").cast("long")).alias("rating_sum"),
                                 F.count("rating").alias("rated"))
     .write.parquet(users_path))
    per_book = spark.read.parquet(stats_path)
    per_user = spark.read.parquet(users_path)

    dim = books.where(F.col("source_book_id").isNotNull()).select(
        "book_id", "source_book_id", "title", "authors")
    rated = per_book.withColumnRenamed("book_id", "_fact_book_id").join(
        dim, F.col("_fact_book_id") == dim["source_book_id"], "inner").select(
        "book_id", "source_book_id", "title", "authors", "ratings_count",
        scaled_to_decimal(half_up_div(F.col("rating_sum") * 100, F.col("rated")), 2, 4).alias("avg_rating"))
    top_books = rated.orderBy(F.col("ratings_count").desc_nulls_first(), F.col("avg_rating").desc_nulls_first(),
                              F.col("title").asc_nulls_last(), F.col("book_id").asc_nulls_last()).limit(TOP_K)
    labels = book_labels(top_books)
    all_labels = book_labels(rated).select("book_id", "ratings_count", "avg_rating", "label",
                                           "label_wrapped", "value_label")
    top_users = (per_user.select(
        "user_id", "ratings_given",
        scaled_to_decimal(half_up_div(F.col("rating_sum") * 100, F.col("rated")), 2, 4).alias("avg_rating_given"))
        .orderBy(F.col("ratings_given").desc_nulls_first(), F.col("user_id").asc_nulls_last()).limit(TOP_K)
        .withColumn("label", F.col("user_id").cast("string")))
    counts = (books.agg(F.count(F.lit(1)).alias("count")).select(F.lit("books").alias("t"), "count")
              .unionByName(per_book.agg(F.sum("ratings_count").cast("long").alias("count"))
                           .select(F.lit("fact_rating").alias("t"), F.coalesce("count", F.lit(0)).alias("count"))))
    datasets = {"top_books": labels, "book_labels": all_labels, "rating_distribution": dashboard_rating_distribution(fact),
                "top_users": top_users, "table_counts": counts}
    summary = []
    for name, df in datasets.items():
        path = f"{out}/{name}"
        df.write.parquet(path)
        summary.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(summary, "dataset string, rows long, path string")


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh all chart datasets from the stored fact and dimension into a new folder."""
    return refresh_dashboard(spark, fact_ratings(spark, tables_dir), dim_books(spark, tables_dir),
                             new_work_dir(spark, "dashboard"))
