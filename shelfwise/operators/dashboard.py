"""Chart-ready tables for the ratings dashboard.

Each dataset is the query behind one chart plus the text columns the chart
shows, computed as column expressions so that labels for the whole catalogue
cost no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exact import scaled_to_decimal
from shelfwise.functions.sql_text import dec_sql
from shelfwise.functions.text import LABEL_WIDTH, book_label, value_label, wrap_text
from shelfwise.operators.ratings import _RATED_BOOKS_CTE, most_active_users, rated_books, rating_distribution


def dashboard_top_books(fact: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    """Most-rated books ordered by count, then rounded mean, then title (binary order)."""
    return (rated_books(fact, books)
            .select("book_id", "source_book_id", "title", "authors", "ratings_count",
                    scaled_to_decimal(F.col("avg_h"), 2, 4).alias("avg_rating"))
            .orderBy(F.col("ratings_count").desc_nulls_first(), F.col("avg_rating").desc_nulls_first(),
                     F.col("title").asc_nulls_last(), F.col("book_id").asc_nulls_last())
            .limit(k))


DASHBOARD_TOP_BOOKS_SQL = f"""{_RATED_BOOKS_CTE}
SELECT book_id, source_book_id, title, authors, ratings_count, {dec_sql('avg_h', 2, 4)} AS avg_rating
FROM rated
ORDER BY ratings_count DESC, avg_rating DESC NULLS FIRST, title NULLS LAST, book_id
LIMIT 10
"""


def book_labels(rated: DataFrame, width: int = LABEL_WIDTH) -> DataFrame:
    """Add ``label``, ``label_wrapped`` and ``value_label`` to rows with title, authors, count and mean."""
    label = book_label(F.col("title"), F.col("authors"))
    return (rated.withColumn("label", label)
            .withColumn("label_wrapped", wrap_text(F.col("label"), width))
            .withColumn("value_label", value_label(F.col("ratings_count"), F.col("avg_rating"))))


def rated_book_labels(fact: DataFrame, books: DataFrame, width: int = LABEL_WIDTH) -> DataFrame:
    """Chart labels for every rated book."""
    rated = rated_books(fact, books).select(
        "book_id", "title", "authors", "ratings_count",
        scaled_to_decimal(F.col("avg_h"), 2, 4).alias("avg_rating"))
    return book_labels(rated, width).select(
        "book_id", "ratings_count", "avg_rating", "label", "label_wrapped", "value_label")


def dashboard_rating_distribution(fact: DataFrame) -> DataFrame:
    """Fact rows per star with the star as a text category."""
    return rating_distribution(fact).withColumn("label", F.col("rating").cast("string"))


DASHBOARD_RATING_DISTRIBUTION_SQL = """
SELECT rating, COUNT(*) AS ratings_count, CAST(rating AS VARCHAR) AS label
FROM fact_ratings GROUP BY rating ORDER BY rating
"""


def dashboard_top_users(fact: DataFrame, k: int = 10) -> DataFrame:
    """Most active users with their mean rating and the user id as a text label."""
    return most_active_users(fact, k).withColumn("label", F.col("user_id").cast("string"))


DASHBOARD_TOP_USERS_SQL = f"""
SELECT user_id, COUNT(*) AS ratings_given,
       {dec_sql("CASE WHEN COUNT(rating) > 0 THEN (2 * SUM(CAST(rating AS BIGINT)) * 100 + COUNT(rating)) // (2 * COUNT(rating)) END", 2, 4)}
         AS avg_rating_given,
       CAST(user_id AS VARCHAR) AS label
FROM fact_ratings GROUP BY user_id ORDER BY ratings_given DESC, user_id LIMIT 10
"""
