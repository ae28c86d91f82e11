"""Reports over the book dimension alone, using the file-supplied counts and means.

Descending sorts put NULLs first and ascending sorts put them last, and each
top-k adds the row key as a final ascending tie-breaker, so that the same
rows are chosen on every run and on every partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exact import (
    bayesian_thousandths,
    hundredths_of,
    mean_hundredths,
    scaled_to_decimal,
)
from shelfwise.functions.sql_text import bayes3_sql, dec_sql, mean2_sql
from shelfwise.functions.text import first_author


def _mean2(value: Column) -> Column:
    """Two-place mean of a decimal(3,2) column, as decimal(4,2)."""
    return scaled_to_decimal(mean_hundredths(hundredths_of(value), 1), 2, 4)


def bayesian_top_books(books: DataFrame, m: Decimal | str = Decimal("4.0"), c: int = 5000,
                       k: int = 100) -> DataFrame:
    """Books ranked by ``(c·m + n·r) / (c + n)`` using the stored count ``n`` and mean ``r``.

    Books without a stored count are left out; a NULL mean gives a NULL
    score, which sorts first.  Ties go to the larger count, then the
    smaller ``book_id``.
    """
    n = F.col("ratings_count")
    score = bayesian_thousandths(n, hundredths_of(F.col("average_rating")), m, c)
    return (books.where(n.isNotNull())
            .select("book_id", "title", "authors", "average_rating", "ratings_count",
                    scaled_to_decimal(score, 3, 6).alias("bayesian_score"))
            .orderBy(F.col("bayesian_score").desc_nulls_first(),
                     F.col("ratings_count").desc_nulls_first(),
                     F.col("book_id").asc_nulls_last())
            .limit(k))


BAYESIAN_TOP_BOOKS_SQL = f"""
SELECT book_id, title, authors, average_rating, ratings_count,
       {dec_sql(bayes3_sql('ratings_count', 'CAST(average_rating * 100 AS BIGINT)', 400, 5000), 3, 6)}
         AS bayesian_score
FROM dim_books
WHERE ratings_count IS NOT NULL
ORDER BY bayesian_score DESC NULLS FIRST, ratings_count DESC NULLS FIRST, book_id
LIMIT 100
"""


def top_authors(books: DataFrame, k: int = 20) -> DataFrame:
    """First authors by the sum of their books' stored counts.

    The first author is the text before the first comma, untrimmed and
    case-sensitive.  ``avg_rating`` is the plain mean of the books' means.
    """
    return (books.where(F.col("authors").isNotNull())
            .groupBy(first_author(F.col("authors")).alias("main_author"))
            .agg(F.sum("ratings_count").alias("total_ratings"),
                 _mean2(F.col("average_rating")).alias("avg_rating"),
                 F.count(F.lit(1)).alias("books_count"))
            .orderBy(F.col("total_ratings").desc_nulls_first(), F.col("main_author").asc_nulls_last())
            .limit(k))


TOP_AUTHORS_SQL = f"""
SELECT split_part(authors, ',', 1) AS main_author,
       CAST(SUM(ratings_count) AS BIGINT) AS total_ratings,
       {dec_sql(mean2_sql('average_rating'), 2, 4)} AS avg_rating,
       COUNT(*) AS books_count
FROM dim_books
WHERE authors IS NOT NULL
GROUP BY main_author
ORDER BY total_ratings DESC NULLS FIRST, main_author
LIMIT 20
"""


def book_rating_histogram(books: DataFrame) -> DataFrame:
    """Books per whole-star bucket of the stored mean; empty buckets are absent."""
    return (books.where(F.col("average_rating").isNotNull())
            .groupBy(F.floor("average_rating").cast("int").alias("rating_bucket"))
            .agg(F.count(F.lit(1)).alias("books_count"))
            .orderBy("rating_bucket"))


BOOK_RATING_HISTOGRAM_SQL = """
SELECT CAST(floor(average_rating) AS INTEGER) AS rating_bucket, COUNT(*) AS books_count
FROM dim_books
WHERE average_rating IS NOT NULL
GROUP BY rating_bucket
ORDER BY rating_bucket
"""


def _per_year(books: DataFrame) -> DataFrame:
    return (books.where(F.col("original_publication_year").isNotNull())
            .groupBy("original_publication_year")
            .agg(_mean2(F.col("average_rating")).alias("avg_rating"),
                 F.count(F.lit(1)).alias("books_published")))


def yearly_rating_trend(books: DataFrame, min_books: int = 5) -> DataFrame:
    """Mean stored rating and book count per publication year with at least ``min_books`` books."""
    return (_per_year(books)
            .where(F.col("books_published") >= min_books)
            .orderBy("original_publication_year"))


YEARLY_RATING_TREND_SQL = f"""
SELECT original_publication_year,
       {dec_sql(mean2_sql('average_rating'), 2, 4)} AS avg_rating,
       COUNT(*) AS books_published
FROM dim_books
WHERE original_publication_year IS NOT NULL
GROUP BY original_publication_year
HAVING COUNT(*) >= 5
ORDER BY original_publication_year
"""


def earliest_years(books: DataFrame, k: int = 20) -> DataFrame:
    """The per-year mean and count for the ``k`` earliest publication years."""
    return _per_year(books).orderBy("original_publication_year").limit(k)


EARLIEST_YEARS_SQL = f"""
SELECT original_publication_year,
       {dec_sql(mean2_sql('average_rating'), 2, 4)} AS avg_rating,
       COUNT(*) AS books_published
FROM dim_books
WHERE original_publication_year IS NOT NULL
GROUP BY original_publication_year
ORDER BY original_publication_year
LIMIT 20
"""


def top_rated_books(books: DataFrame, min_ratings: int = 5000, k: int = 10) -> DataFrame:
    """Best stored means among books with at least ``min_ratings`` stored ratings."""
    return (books.where(F.col("ratings_count") >= min_ratings)
            .select("book_id", "title", "authors", "average_rating", "ratings_count")
            .orderBy(F.col("average_rating").desc_nulls_first(),
                     F.col("ratings_count").desc_nulls_first(),
                     F.col("book_id").asc_nulls_last())
            .limit(k))


TOP_RATED_BOOKS_SQL = """
SELECT book_id, title, authors, average_rating, ratings_count
FROM dim_books
WHERE ratings_count >= 5000
ORDER BY average_rating DESC NULLS FIRST, ratings_count DESC NULLS FIRST, book_id
LIMIT 10
"""


def most_popular_books(books: DataFrame, k: int = 10) -> DataFrame:
    """Books with the largest stored count; NULL counts are kept and sort first."""
    return (books.select("book_id", "title", "authors", "ratings_count", "average_rating")
            .orderBy(F.col("ratings_count").desc_nulls_first(), F.col("book_id").asc_nulls_last())
            .limit(k))


MOST_POPULAR_BOOKS_SQL = """
SELECT book_id, title, authors, ratings_count, average_rating
FROM dim_books
ORDER BY ratings_count DESC NULLS FIRST, book_id
LIMIT 10
"""


def language_summary(books: DataFrame) -> DataFrame:
    """Books and mean stored rating per exact language code; NULL is its own group."""
    return (books.groupBy("language_code")
            .agg(F.count(F.lit(1)).alias("books"),
                 _mean2(F.col("average_rating")).alias("avg_rating"))
            .orderBy(F.col("language_code").asc_nulls_last()))


LANGUAGE_SUMMARY_SQL = f"""
SELECT language_code, COUNT(*) AS books,
       {dec_sql(mean2_sql('average_rating'), 2, 4)} AS avg_rating
FROM dim_books
GROUP BY language_code
ORDER BY language_code NULLS LAST
"""
