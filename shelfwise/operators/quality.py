"""Data-quality checks over the book dimension and the rating fact.

The checks are built on a few helpers that accept any table (blank counts,
NULL profile, value range, repeated keys, key coverage).  Each returns a
small DataFrame; none collects rows inside the operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ratings import rated_books


# -- generic helpers ---------------------------------------------------------

def blank_count(df: DataFrame, column: str, alias: str) -> DataFrame:
    """One row: rows where ``column`` is NULL or exactly ''. Spaces count as present."""
    return df.agg(F.count_if(F.coalesce(F.col(column), F.lit("")) == "").alias(alias))


def null_counts(df: DataFrame, columns: list[str], prefix: str = "null_") -> DataFrame:
    """One row with the number of NULLs in each column, all from one scan."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"{prefix}{c}") for c in columns])


def value_range(df: DataFrame, column: str) -> DataFrame:
    """One row: ``min_rating`` and ``max_rating`` of a column (NULL when there are no values)."""
    return df.agg(F.min(column).alias("min_rating"), F.max(column).alias("max_rating"))


def repeated_keys(df: DataFrame, keys: list[str], count_name: str = "count") -> DataFrame:
    """Key values on two or more rows, with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(count_name) > 1))


def _in_range(col: Column, lo: int, hi: int) -> Column:
    return col.between(lo, hi)


# -- catalogue checks --------------------------------------------------------

def missing_titles(books: DataFrame) -> DataFrame:

    """One row: catalogue rows whose title is NULL or exactly empty."""
    return blank_count(books, "title", "missing_titles")


MISSING_TITLES_SQL = "SELECT COUNT(*) AS missing_titles FROM dim_books WHERE title IS NULL OR title = ''"


def missing_authors(books: DataFrame) -> DataFrame:


    """One row: catalogue rows whose authors text is NULL or exactly empty."""
    return blank_count(books, "authors", "missing_authors")


MISSING_AUTHORS_SQL = "SELECT COUNT(*) AS missing_authors FROM dim_books WHERE authors IS NULL OR authors = ''"


def duplicate_books(books: DataFrame) -> DataFrame:
    """Public book ids on more than one dimension row, with no limit."""
    return repeated_keys(books, ["book_id"], "count")


DUPLICATE_BOOKS_SQL = "SELECT book_id, COUNT(*) AS count FROM dim_books GROUP BY book_id HAVING COUNT(*) > 1"


def book_rating_range(books: DataFrame) -> DataFrame:


    """One row: smallest and largest stored mean."""
    return value_range(books, "average_rating")


BOOK_RATING_RANGE_SQL = "SELECT MIN(average_rating) AS min_rating, MAX(average_rating) AS max_rating FROM dim_books"


# -- fact checks -------------------------------------------------------------

def fact_row_count(fact: DataFrame) -> DataFrame:

    """One row: rows of the fact."""
    return fact.agg(F.count(F.lit(1)).alias("fact_rows"))


FACT_ROW_COUNT_SQL = "SELECT COUNT(*) AS fact_rows FROM fact_ratings"


def fact_null_counts(fact: DataFrame) -> DataFrame:


    """One row: NULLs in each fact column, from one scan."""
    return null_counts(fact, ["user_id", "book_id", "rating"])


FACT_NULL_COUNTS_SQL = """
SELECT COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
       COUNT(*) FILTER (WHERE book_id IS NULL) AS null_book_id,
       COUNT(*) FILTER (WHERE rating IS NULL) AS null_rating
FROM fact_ratings
"""


def fact_rating_range(fact: DataFrame) -> DataFrame:


    """One row: smallest and largest stored rating."""
    return value_range(fact, "rating")


FACT_RATING_RANGE_SQL = "SELECT MIN(rating) AS min_rating, MAX(rating) AS max_rating FROM fact_ratings"


def duplicate_ratings(fact: DataFrame, limit: int = 50) -> DataFrame:
    """The first ``limit`` repeated (user_id, book_id) pairs in key order, with ``dup_cnt``."""
    return (repeated_keys(fact, ["user_id", "book_id"], "dup_cnt")
            .orderBy(F.col("user_id").asc_nulls_last(), F.col("book_id").asc_nulls_last())
            .limit(limit))


DUPLICATE_RATINGS_SQL = """
SELECT user_id, book_id, COUNT(*) AS dup_cnt FROM fact_ratings
GROUP BY user_id, book_id HAVING COUNT(*) > 1
ORDER BY user_id, book_id LIMIT 50
"""


def referential_match(fact: DataFrame, books: DataFrame, dim_key: str = "source_book_id") -> DataFrame:
    """Fact rows, and rows of the inner join of fact ``book_id`` to ``books.<dim_key>``.

    Each joined pair of rows counts, so a fact matching two books counts
    twice.  Both sides are first reduced to counts per key, and the join
    result is the sum of products, so no side is shuffled row by row.
    """
    fact_counts = fact.groupBy("book_id").agg(F.count(F.lit(1)).alias("_facts"))
    dim_counts = (books.where(F.col(dim_key).isNotNull())
                  .groupBy(F.col(dim_key).alias("book_id")).agg(F.count(F.lit(1)).alias("_books")))
    joined = fact_counts.join(dim_counts, "book_id", "left")
    return joined.agg(
        F.coalesce(F.sum("_facts"), F.lit(0)).cast("long").alias("total_ratings"),
        F.coalesce(F.sum(F.col("_facts") * F.coalesce(F.col("_books"), F.lit(0))), F.lit(0))
        .cast("long").alias("matched_book_ids"))


REFERENTIAL_MATCH_SQL = """
SELECT (SELECT COUNT(*) FROM fact_ratings) AS total_ratings,
       (SELECT COUNT(*) FROM fact_ratings f JOIN dim_books b ON b.source_book_id = f.book_id) AS matched_book_ids
"""

REFERENTIAL_MATCH_PUBLIC_KEY_SQL = """
SELECT (SELECT COUNT(*) FROM fact_ratings) AS total_ratings,
       (SELECT COUNT(*) FROM fact_ratings f JOIN dim_books b ON b.book_id = f.book_id) AS matched_book_ids
"""


def rating_counts_check(fact: DataFrame) -> DataFrame:
    """Rows per non-NULL rating value."""
    return (fact.where(F.col("rating").isNotNull()).groupBy("rating")
            .agg(F.count(F.lit(1)).alias("cnt")).orderBy("rating"))


RATING_COUNTS_CHECK_SQL = """
SELECT rating, COUNT(*) AS cnt FROM fact_ratings WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating
"""


def out_of_range_ratings(fact: DataFrame, lo: int = 1, hi: int = 5, limit: int = 50) -> DataFrame:
    """The first ``limit`` rows, in key order, whose non-NULL rating lies outside ``lo..hi``."""
    rating = F.col("rating")
    return (fact.where(rating.isNotNull() & ~_in_range(rating, lo, hi))
            .orderBy(F.col("user_id").asc_nulls_last(), F.col("book_id").asc_nulls_last(),
                     rating.asc_nulls_last())
            .limit(limit))


OUT_OF_RANGE_RATINGS_SQL = """
SELECT * FROM fact_ratings WHERE rating < 1 OR rating > 5
ORDER BY user_id, book_id, rating LIMIT 50
"""


def active_users_check(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with the most fact rows; ties go to the smaller user id."""
    return (fact.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings_given"))
            .orderBy(F.col("ratings_given").desc_nulls_first(), F.col("user_id").asc_nulls_last())
            .limit(k))


ACTIVE_USERS_CHECK_SQL = """
SELECT user_id, COUNT(*) AS ratings_given FROM fact_ratings
GROUP BY user_id ORDER BY ratings_given DESC, user_id LIMIT 10
"""


def top_books_check(fact: DataFrame, books: DataFrame, dim_key: str = "source_book_id",
                    k: int = 10) -> DataFrame:
    """The ``k`` books with the most joined fact rows, joining fact ``book_id`` to ``dim_key``."""
    return (rated_books(fact, books, dim_key, ("book_id", "title"))
            .select("book_id", "title", "ratings_count")
            .orderBy(F.col("ratings_count").desc_nulls_first(), F.col("book_id").asc_nulls_last())
            .limit(k))


def _top_books_check_sql(dim_key: str) -> str:
    return f"""
SELECT b.book_id, b.title, f.n AS ratings_count
FROM (SELECT book_id, COUNT(*) AS n FROM fact_ratings GROUP BY book_id) f
JOIN dim_books b ON b.{dim_key} = f.book_id
ORDER BY ratings_count DESC, b.book_id LIMIT 10
"""


TOP_BOOKS_CHECK_SQL = _top_books_check_sql("source_book_id")
TOP_BOOKS_CHECK_PUBLIC_KEY_SQL = _top_books_check_sql("book_id")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One labelled row count per table: columns ``t`` and ``count``."""
    parts = [df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("t"), "count")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


TABLE_COUNTS_SQL = """
SELECT 'books' AS t, COUNT(*) AS count FROM dim_books
UNION ALL
SELECT 'fact_rating' AS t, COUNT(*) AS count FROM fact_ratings
"""


def fact_quality_summary(fact: DataFrame, books: DataFrame) -> DataFrame:
    """The fact checks in one row: size, NULLs, range, repeated pairs and orphan rows.

    The fact is reduced per (user_id, book_id) and then per book id before it
    meets the dimension, so a hot pair or a hot book costs one row at each
    step; the last step is a single global aggregate.
    """
    pairs = fact.groupBy("user_id", "book_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("rating").isNull()).alias("_null_rating"),
        F.min("rating").alias("_min"),
        F.max("rating").alias("_max"))
    per_book = pairs.groupBy("book_id").agg(
        F.sum("_rows").alias("_rows"),
        F.sum(F.when(F.col("user_id").isNull(), F.col("_rows")).otherwise(0)).alias("_null_user"),
        F.sum("_null_rating").alias("_null_rating"),
        F.min("_min").alias("_min"),
        F.max("_max").alias("_max"),
        F.count_if(F.col("_rows") > 1).alias("_dup_pairs"))
    known = (books.where(F.col("source_book_id").isNotNull())
             .select(F.col("source_book_id").alias("book_id")).distinct()
             .withColumn("_known", F.lit(True)))
    joined = per_book.join(known, "book_id", "left")
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce(F.sum("_null_user"), F.lit(0)).cast("long").alias("null_user_id"),
        F.coalesce(F.sum(F.when(F.col("book_id").isNull(), F.col("_rows"))), F.lit(0))
        .cast("long").alias("null_book_id"),
        F.coalesce(F.sum("_null_rating"), F.lit(0)).cast("long").alias("null_rating"),
        F.min("_min").alias("min_rating"),
        F.max("_max").alias("max_rating"),
        F.coalesce(F.sum("_dup_pairs"), F.lit(0)).cast("long").alias("duplicate_pairs"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_rows"))), F.lit(0))
        .cast("long").alias("orphan_rows"))
