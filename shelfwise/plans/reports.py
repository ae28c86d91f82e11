"""Named report and check jobs over whole tables.

Every function reads the tables it needs from ``tables_dir`` (one Parquet
dataset per table: ``dim_books``, ``fact_ratings``, ``rating_deliveries``,
``book_deliveries``) and returns the operator's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import catalog, constraints, dashboard, quality, ratings
from shelfwise.sources.tables import dim_books, fact_ratings, rating_deliveries


# -- catalogue reports -------------------------------------------------------

def bayesian_top_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top hundred books by Bayesian-smoothed stored mean (prior 4.0, weight 5000)."""
    return catalog.bayesian_top_books(dim_books(spark, tables_dir))


def top_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty first authors with the most stored ratings, their plain mean rating and book count."""
    return catalog.top_authors(dim_books(spark, tables_dir))


def book_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books per whole-star bucket of the stored mean."""
    return catalog.book_rating_histogram(dim_books(spark, tables_dir))


def yearly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stored rating and book count per publication year with at least five books."""
    return catalog.yearly_rating_trend(dim_books(spark, tables_dir))


def earliest_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stored rating and book count for the twenty earliest publication years."""
    return catalog.earliest_years(dim_books(spark, tables_dir))


def top_rated_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best stored means among books with at least 5000 stored ratings."""
    return catalog.top_rated_books(dim_books(spark, tables_dir))


def most_popular_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten books with the largest stored ratings count (NULL counts first)."""
    return catalog.most_popular_books(dim_books(spark, tables_dir))


def language_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Books and mean stored rating per exact language code."""
    return catalog.language_summary(dim_books(spark, tables_dir))


# -- fact reports ------------------------------------------------------------

def most_rated_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten books with the most fact ratings, with their mean fact rating."""
    return ratings.most_rated_books(fact_ratings(spark, tables_dir), dim_books(spark, tables_dir))


def most_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten users with the most fact ratings, with their mean rating given."""
    return ratings.most_active_users(fact_ratings(spark, tables_dir))


def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact ratings per star value."""
    return ratings.rating_distribution(fact_ratings(spark, tables_dir))


def bayesian_top_books_from_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top hundred books by Bayesian score from fact counts and means (weight 5000)."""
    return ratings.bayesian_top_books_from_facts(fact_ratings(spark, tables_dir),
                                                 dim_books(spark, tables_dir), c=5000)


def bayesian_top_books_from_facts_small_prior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact-based Bayesian top hundred with prior weight 10, so scores spread out."""
    return ratings.bayesian_top_books_from_facts(fact_ratings(spark, tables_dir),
                                                 dim_books(spark, tables_dir), c=10)


def bayesian_scores_all_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bayesian score and 1-based rank of every rated book."""
    return ratings.bayesian_scores_all_books(fact_ratings(spark, tables_dir), dim_books(spark, tables_dir))


def book_fact_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact book id: count, mean and count per star."""
    return ratings.book_fact_stats(fact_ratings(spark, tables_dir))


def user_rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: ratings given, mean, lowest and highest rating."""
    return ratings.user_rating_profile(fact_ratings(spark, tables_dir))


def catalog_vs_fact_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each book's file-supplied count and mean beside those computed from the fact."""
    return ratings.catalog_vs_fact_drift(fact_ratings(spark, tables_dir), dim_books(spark, tables_dir))


def orphan_ratings_by_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact book ids that no catalogue source id carries, with their fact rows."""
    return ratings.orphan_ratings_by_book(fact_ratings(spark, tables_dir), dim_books(spark, tables_dir))


def unrated_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue books that no fact rating reaches through the source id."""
    return ratings.unrated_books(fact_ratings(spark, tables_dir), dim_books(spark, tables_dir))


def author_ratings_from_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per first author: fact ratings received, their mean and the books rated."""
    return ratings.author_ratings_from_facts(fact_ratings(spark, tables_dir), dim_books(spark, tables_dir))


def user_star_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: ratings given and the count for each star, to spot users who only give one value."""
    return ratings.user_star_counts(fact_ratings(spark, tables_dir))


# -- quality checks ----------------------------------------------------------

def missing_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows whose title is NULL or empty."""
    return quality.missing_titles(dim_books(spark, tables_dir))


def missing_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows whose authors text is NULL or empty."""
    return quality.missing_authors(dim_books(spark, tables_dir))


def duplicate_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Public book ids on more than one dimension row."""
    return quality.duplicate_books(dim_books(spark, tables_dir))


def book_rating_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest stored mean in the catalogue."""
    return quality.book_rating_range(dim_books(spark, tables_dir))


def fact_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the rating fact."""
    return quality.fact_row_count(fact_ratings(spark, tables_dir))


def fact_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per fact column, in one pass."""
    return quality.fact_null_counts(fact_ratings(spark, tables_dir))


def fact_rating_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest and largest stored rating."""
    return quality.fact_rating_range(fact_ratings(spark, tables_dir))


def duplicate_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to fifty repeated (user, book) pairs of the fact, in key order."""
    return quality.duplicate_ratings(fact_ratings(spark, tables_dir))


def referential_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows and how many join a catalogue book by its source id."""
    return quality.referential_match(fact_ratings(spark, tables_dir), dim_books(spark, tables_dir),
                                     "source_book_id")


def referential_match_public_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The referential check with fact ``book_id`` joined to the public ``book_id`` instead of the source id."""
    return quality.referential_match(fact_ratings(spark, tables_dir), dim_books(spark, tables_dir),
                                     "book_id")


def rating_counts_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows per non-NULL rating value."""
    return quality.rating_counts_check(fact_ratings(spark, tables_dir))


def out_of_range_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to fifty fact rows with a rating outside 1 to 5, in key order."""
    return quality.out_of_range_ratings(fact_ratings(spark, tables_dir))


def active_users_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten users with the most stored ratings."""
    return quality.active_users_check(fact_ratings(spark, tables_dir))


def top_books_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten books with the most joined fact ratings, joined by source id."""
    return quality.top_books_check(fact_ratings(spark, tables_dir), dim_books(spark, tables_dir),
                                   "source_book_id")


def top_books_check_public_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top-books check with fact ``book_id`` joined to the public ``book_id`` instead of the source id."""
    return quality.top_books_check(fact_ratings(spark, tables_dir), dim_books(spark, tables_dir),
                                   "book_id")


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One labelled row count per warehouse table."""
    return quality.table_counts({"books": dim_books(spark, tables_dir),
                                 "fact_rating": fact_ratings(spark, tables_dir)})


def validate_fact_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered rating lines, taken as a would-be fact, checked against the fact's rules."""
    lines = rating_deliveries(spark, tables_dir).select("user_id", "book_id", "rating")
    return constraints.fact_violations(lines)


# -- dashboard ---------------------------------------------------------------

def dashboard_top_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: ten most-rated books by count, then mean, then title."""
    return dashboard.dashboard_top_books(fact_ratings(spark, tables_dir), dim_books(spark, tables_dir))


def book_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart labels for every rated book: wrapped title and author, count and mean."""
    return dashboard.rated_book_labels(fact_ratings(spark, tables_dir), dim_books(spark, tables_dir))


def dashboard_rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: fact ratings per star, with the star as text."""
    return dashboard.dashboard_rating_distribution(fact_ratings(spark, tables_dir))


def dashboard_top_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: ten most active users with their mean rating and a text label."""
    return dashboard.dashboard_top_users(fact_ratings(spark, tables_dir))
