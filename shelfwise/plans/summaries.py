"""Named jobs for the approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import approx
from shelfwise.sources.tables import fact_ratings, rating_deliveries


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users across all delivered rating lines."""
    return approx.approx_distinct_users(rating_deliveries(spark, tables_dir))


def approx_distinct_raters_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per book over all delivered rating lines."""
    return approx.approx_distinct_raters_per_book(rating_deliveries(spark, tables_dir))


def approx_book_mean_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate deciles and quartiles of the per-book mean fact rating."""
    return approx.approx_book_mean_quantiles(fact_ratings(spark, tables_dir))


def approx_heavy_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books holding at least one percent of valid delivered rating lines."""
    return approx.heavy_books(rating_deliveries(spark, tables_dir))
