"""Reports computed from the rating fact, alone or joined to the book dimension.

Fact rows refer to ``dim_books.source_book_id`` (the file's book number), not
to the public ``book_id``.  Every join to the dimension first reduces the fact
to one row per book id (count and sum of ratings) with map-side partial
aggregation, so a book holding a large share of all ratings costs one row,
not one skewed join partition.  Joining the per-book totals instead of the
raw facts gives the same answer: a fact that matches two dimension rows is
counted for both either way.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exact import (
    bayesian_thousandths,
    half_up_div,
    mean_hundredths,
    scaled_to_decimal,
)
from shelfwise.functions.sql_text import bayes3_sql, dec_sql, half_up_sql, mean2_sql
from shelfwise.functions.text import first_author
from shelfwise.operators.ranking import global_row_number


def book_rating_totals(fact: DataFrame) -> DataFrame:
    """One row per fact ``book_id``: ``ratings_count`` rows and ``rating_sum``."""
    return (fact.groupBy("book_id")
            .agg(F.count(F.lit(1)).alias("ratings_count"),
                 F.sum(F.col("rating").cast("long")).alias("rating_sum"),
                 F.count("rating").alias("rated")))


def _mean_from_totals(total: Column, rated: Column) -> Column:
    return half_up_div(total * 100, rated)


def rated_books(fact: DataFrame, books: DataFrame, dim_key: str = "source_book_id",
                book_columns: tuple[str, ...] = ("book_id", "source_book_id", "title", "authors")) -> DataFrame:
    """Per dimension row with facts: its columns, ``ratings_count`` and ``avg_h`` (mean in hundredths).

    ``dim_key`` names the dimension column that fact ``book_id`` refers to.
    Books without facts and facts without a book drop out.
    """
    totals = book_rating_totals(fact).withColumnRenamed("book_id", "_fact_book_id")
    keep = list(dict.fromkeys(book_columns + (dim_key,)))
    dim = books.select(*keep).where(F.col(dim_key).isNotNull())
    joined = totals.join(dim, totals["_fact_book_id"] == dim[dim_key], "inner")
    return joined.select(
        *[dim[c] for c in book_columns],
        F.col("ratings_count"),
        _mean_from_totals(F.col("rating_sum"), F.col("rated")).alias("avg_h"))


def most_rated_books(fact: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    """Books with the most fact ratings and their two-place mean fact rating."""
    return (rated_books(fact, books)
            .select("book_id", "source_book_id", "title", "authors", "ratings_count",
                    scaled_to_decimal(F.col("avg_h"), 2, 4).alias("avg_rating"))
            .orderBy(F.col("ratings_count").desc_nulls_first(), F.col("book_id").asc_nulls_last())
            .limit(k))


_RATED_BOOKS_CTE = f"""
WITH rated AS (
  SELECT b.book_id, b.source_book_id, b.title, b.authors,
         f.n AS ratings_count, {half_up_sql('f.s * 100', 'f.n')} AS avg_h
  FROM (SELECT book_id, COUNT(*) AS n, CAST(SUM(rating) AS BIGINT) AS s
        FROM fact_ratings GROUP BY book_id) f
  JOIN dim_books b ON b.source_book_id = f.book_id
)"""

MOST_RATED_BOOKS_SQL = f"""{_RATED_BOOKS_CTE}
SELECT book_id, source_book_id, title, authors, ratings_count, {dec_sql('avg_h', 2, 4)} AS avg_rating
FROM rated
ORDER BY ratings_count DESC, book_id
LIMIT 10
"""


def _user_stats(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("ratings_given"),
                 scaled_to_decimal(mean_hundredths(F.col("rating")), 2, 4).alias("avg_rating_given")))


def most_active_users(fact: DataFrame, k: int = 10) -> DataFrame:
    """Users with the most fact ratings (orphan books included) and their mean rating."""
    return (_user_stats(fact)
            .orderBy(F.col("ratings_given").desc_nulls_first(), F.col("user_id").asc_nulls_last())
            .limit(k))


MOST_ACTIVE_USERS_SQL = f"""
SELECT user_id, COUNT(*) AS ratings_given, {dec_sql(mean2_sql('rating'), 2, 4)} AS avg_rating_given
FROM fact_ratings
GROUP BY user_id
ORDER BY ratings_given DESC, user_id
LIMIT 10
"""


def rating_distribution(fact: DataFrame) -> DataFrame:
    """Fact rows per star value; unused values are absent."""
    return (fact.groupBy("rating").agg(F.count(F.lit(1)).alias("ratings_count"))
            .orderBy(F.col("rating").asc_nulls_last()))


RATING_DISTRIBUTION_SQL = """
SELECT rating, COUNT(*) AS ratings_count FROM fact_ratings GROUP BY rating ORDER BY rating
"""


def _bayesian_scored(fact: DataFrame, books: DataFrame, m, c: int) -> DataFrame:
    rated = rated_books(fact, books)
    score = bayesian_thousandths(F.col("ratings_count"), F.col("avg_h"), m, c)
    return rated.select(
        "book_id", "source_book_id", "title", "authors", "ratings_count",
        scaled_to_decimal(F.col("avg_h"), 2, 4).alias("fact_avg_rating"),
        scaled_to_decimal(score, 3, 6).alias("bayesian_score"))


def _bayes_order() -> list[Column]:
    return [F.col("bayesian_score").desc_nulls_first(),
            F.col("ratings_count").desc_nulls_first(),
            F.col("book_id").asc_nulls_last()]


def bayesian_top_books_from_facts(fact: DataFrame, books: DataFrame, m: Decimal | str = Decimal("4.0"),
                                  c: int = 5000, k: int = 100) -> DataFrame:
    """Top books by Bayesian score with the count and mean taken from the fact.

    The mean is rounded to two places before it enters the score, and the
    score is rounded to three; ties go to the larger count, then the smaller
    ``book_id``.
    """
    return _bayesian_scored(fact, books, m, c).orderBy(*_bayes_order()).limit(k)


def bayesian_top_books_from_facts_sql(c: int = 5000, m_hundredths: int = 400, k: int = 100) -> str:


    """DuckDB check SQL for the fact-based Bayesian top books with weight ``c``."""
    return f"""{_RATED_BOOKS_CTE}
SELECT book_id, source_book_id, title, authors, ratings_count,
       {dec_sql('avg_h', 2, 4)} AS fact_avg_rating,
       {dec_sql(bayes3_sql('ratings_count', 'avg_h', m_hundredths, c), 3, 6)} AS bayesian_score
FROM rated
ORDER BY bayesian_score DESC NULLS FIRST, ratings_count DESC, book_id
LIMIT {k}
"""


BAYESIAN_TOP_BOOKS_FROM_FACTS_SQL = bayesian_top_books_from_facts_sql(c=5000)
BAYESIAN_TOP_BOOKS_FROM_FACTS_SMALL_PRIOR_SQL = bayesian_top_books_from_facts_sql(c=10)


def bayesian_scores_all_books(fact: DataFrame, books: DataFrame, m: Decimal | str = Decimal("4.0"),
                              c: int = 5000) -> DataFrame:
    """Bayesian score and 1-based rank for every rated book, with no cut."""
    scored = _bayesian_scored(fact, books, m, c).drop("title", "authors")
    return global_row_number(scored, _bayes_order(), "score_rank")


BAYESIAN_SCORES_ALL_BOOKS_SQL = f"""{_RATED_BOOKS_CTE},
scored AS (
  SELECT book_id, source_book_id, ratings_count,
         {dec_sql('avg_h', 2, 4)} AS fact_avg_rating,
         {dec_sql(bayes3_sql('ratings_count', 'avg_h', 400, 5000), 3, 6)} AS bayesian_score
  FROM rated
)
SELECT *, CAST(row_number() OVER (ORDER BY bayesian_score DESC NULLS FIRST, ratings_count DESC, book_id)
               AS INTEGER) AS score_rank
FROM scored
ORDER BY score_rank
"""


def book_fact_stats(fact: DataFrame) -> DataFrame:
    """Per fact book id (orphans included): count, two-place mean and count per star."""
    stars = [F.count_if(F.col("rating") == s).alias(f"stars_{s}") for s in range(1, 6)]
    return (fact.groupBy("book_id")
            .agg(F.count(F.lit(1)).alias("ratings_count"),
                 scaled_to_decimal(mean_hundredths(F.col("rating")), 2, 4).alias("avg_rating"),
                 *stars))


BOOK_FACT_STATS_SQL = f"""
SELECT book_id, COUNT(*) AS ratings_count, {dec_sql(mean2_sql('rating'), 2, 4)} AS avg_rating,
       COUNT(*) FILTER (WHERE rating = 1) AS stars_1, COUNT(*) FILTER (WHERE rating = 2) AS stars_2,
       COUNT(*) FILTER (WHERE rating = 3) AS stars_3, COUNT(*) FILTER (WHERE rating = 4) AS stars_4,
       COUNT(*) FILTER (WHERE rating = 5) AS stars_5
FROM fact_ratings
GROUP BY book_id
"""


def user_rating_profile(fact: DataFrame) -> DataFrame:
    """Per user: ratings given, two-place mean, lowest and highest rating."""
    return (fact.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("ratings_given"),
                 scaled_to_decimal(mean_hundredths(F.col("rating")), 2, 4).alias("avg_rating_given"),
                 F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating")))


USER_RATING_PROFILE_SQL = f"""
SELECT user_id, COUNT(*) AS ratings_given, {dec_sql(mean2_sql('rating'), 2, 4)} AS avg_rating_given,
       MIN(rating) AS min_rating, MAX(rating) AS max_rating
FROM fact_ratings
GROUP BY user_id
"""


def catalog_vs_fact_drift(fact: DataFrame, books: DataFrame) -> DataFrame:
    """Each book's file-supplied count and mean beside the ones computed from the fact."""
    totals = book_rating_totals(fact).withColumnRenamed("book_id", "_fact_book_id")
    dim = books.where(F.col("source_book_id").isNotNull()).select(
        "book_id", "source_book_id", "ratings_count", "average_rating")
    joined = dim.join(totals.withColumnRenamed("ratings_count", "_n"),
                      dim["source_book_id"] == totals["_fact_book_id"], "left")
    fact_avg = scaled_to_decimal(_mean_from_totals(F.col("rating_sum"), F.col("rated")), 2, 4)
    return joined.select(
        "book_id", "source_book_id",
        F.col("ratings_count").alias("file_ratings_count"),
        F.col("average_rating").alias("file_average_rating"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("fact_ratings_count"),
        fact_avg.alias("fact_avg_rating"),
    ).withColumn("rating_gap",
                 (F.col("fact_avg_rating") - F.col("file_average_rating")).cast("decimal(4,2)"))


CATALOG_VS_FACT_DRIFT_SQL = f"""
WITH f AS (SELECT book_id, COUNT(*) AS n, CAST(SUM(rating) AS BIGINT) AS s FROM fact_ratings GROUP BY book_id),
d AS (
  SELECT b.book_id, b.source_book_id, b.ratings_count AS file_ratings_count,
         b.average_rating AS file_average_rating, COALESCE(f.n, 0) AS fact_ratings_count,
         {dec_sql(half_up_sql('f.s * 100', 'f.n'), 2, 4)} AS fact_avg_rating
  FROM dim_books b LEFT JOIN f ON f.book_id = b.source_book_id
  WHERE b.source_book_id IS NOT NULL
)
SELECT *, CAST(fact_avg_rating - file_average_rating AS DECIMAL(4,2)) AS rating_gap FROM d
"""


def orphan_ratings_by_book(fact: DataFrame, books: DataFrame) -> DataFrame:
    """Fact book ids that no catalogue source id carries, with their fact rows."""
    totals = book_rating_totals(fact).select("book_id", "ratings_count")
    known = books.where(F.col("source_book_id").isNotNull()).select(
        F.col("source_book_id").alias("book_id"))
    return totals.join(known, "book_id", "left_anti")


ORPHAN_RATINGS_BY_BOOK_SQL = """
SELECT book_id, COUNT(*) AS ratings_count
FROM fact_ratings f
WHERE NOT EXISTS (SELECT 1 FROM dim_books b WHERE b.source_book_id = f.book_id)
GROUP BY book_id
"""


def unrated_books(fact: DataFrame, books: DataFrame) -> DataFrame:
    """Catalogue rows that no fact reaches through ``source_book_id`` (NULL ids included)."""
    rated_ids = fact.select(F.col("book_id").alias("_fact_book_id")).distinct()
    dim = books.select("book_id", "source_book_id", "title")
    return dim.join(rated_ids, dim["source_book_id"] == rated_ids["_fact_book_id"], "left_anti")


UNRATED_BOOKS_SQL = """
SELECT book_id, source_book_id, title
FROM dim_books b
WHERE b.source_book_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM fact_ratings f WHERE f.book_id = b.source_book_id)
"""


def author_ratings_from_facts(fact: DataFrame, books: DataFrame) -> DataFrame:
    """Per first author: fact ratings received, their mean and the number of rated books."""
    totals = book_rating_totals(fact).withColumnRenamed("book_id", "_fact_book_id")
    dim = books.where(F.col("authors").isNotNull() & F.col("source_book_id").isNotNull()).select(
        "book_id", "source_book_id", first_author(F.col("authors")).alias("main_author"))
    joined = totals.join(dim, totals["_fact_book_id"] == dim["source_book_id"], "inner")
    return (joined.groupBy("main_author")
            .agg(F.sum("ratings_count").alias("ratings_count"),
                 F.sum("rating_sum").alias("_s"),
                 F.sum("rated").alias("_rated"),
                 F.countDistinct("book_id").alias("books_rated"))
            .select("main_author", "ratings_count",
                    scaled_to_decimal(_mean_from_totals(F.col("_s"), F.col("_rated")), 2, 4)
                    .alias("avg_rating"),
                    "books_rated"))


AUTHOR_RATINGS_FROM_FACTS_SQL = f"""
SELECT split_part(b.authors, ',', 1) AS main_author, COUNT(*) AS ratings_count,
       {dec_sql(mean2_sql('f.rating'), 2, 4)} AS avg_rating,
       COUNT(DISTINCT b.book_id) AS books_rated
FROM fact_ratings f JOIN dim_books b ON b.source_book_id = f.book_id
WHERE b.authors IS NOT NULL
GROUP BY main_author
"""


def user_star_counts(fact: DataFrame) -> DataFrame:
    """Per user: ratings given and how many of them carry each star value."""
    stars = [F.count_if(F.col("rating") == s).alias(f"stars_{s}") for s in range(1, 6)]
    return fact.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings_given"), *stars)


USER_STAR_COUNTS_SQL = """
SELECT user_id, COUNT(*) AS ratings_given,
       COUNT(*) FILTER (WHERE rating = 1) AS stars_1, COUNT(*) FILTER (WHERE rating = 2) AS stars_2,
       COUNT(*) FILTER (WHERE rating = 3) AS stars_3, COUNT(*) FILTER (WHERE rating = 4) AS stars_4,
       COUNT(*) FILTER (WHERE rating = 5) AS stars_5
FROM fact_ratings GROUP BY user_id
"""
