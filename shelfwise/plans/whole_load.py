"""One load of everything: catalogue, ratings, checks, and one publication of both tables.

New tables are written to folders of their own and checked there.  A release file
that names both is then created in one step, so readers see the old pair of tables or
the new pair, never one of each, and a run that fails leaves the old pair readable.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.exact import bayesian_thousandths, mean_hundredths, scaled_to_decimal
from shelfwise.functions.sql_text import bayes3_sql, dec_sql, half_up_sql
from shelfwise.operators import cleaning, constraints, merge
from shelfwise.plans.deliveries import LOADED_FACT_SQL
from shelfwise.plans.loads import LOAD_BOOKS_FULL_SQL, first_rejected_delivery
from shelfwise.schemas import DIM_BOOK_COLUMNS, DIM_BOOKS, FACT_RATINGS
from shelfwise.session import new_work_dir
from shelfwise.sources.files import create_new_file
from shelfwise.sources.tables import book_deliveries, dim_books, fact_ratings, rating_deliveries

log = logging.getLogger(__name__)


@dataclass
class Release:
    """The published pair of tables and the catalogue delivery that was rejected, if any."""
    books: DataFrame
    fact: DataFrame
    rejected_delivery: int | None


def merge_book_deliveries(books: DataFrame, staged: DataFrame) -> DataFrame:
    """The dimension after all ``staged`` deliveries: new books whole, known ones only their latest source id.

    ``staged`` holds accepted lines, so a ``book_id`` has at most one in each delivery.
    """
    rest = [c for c in DIM_BOOK_COLUMNS if c not in ("book_id", "source_book_id")]
    once = staged.groupBy("book_id").agg(
        F.min_by(F.struct(*rest), "delivery").alias("_first"),
        F.max_by(F.struct("source_book_id"), "delivery").alias("_last"))
    return merge.upsert_columns(books, once.select("book_id", "_last.source_book_id", "_first.*"))


def load_and_publish(books: DataFrame, fact: DataFrame, book_lines: DataFrame, rating_lines: DataFrame,
                     folder: str) -> Release:
    """Load all deliveries into new tables under the new ``folder`` and publish them together.

    The first catalogue delivery with a NULL or repeated ``book_id`` is logged and ends the
    catalogue load; the ratings load runs all the same.  Raises
    ``ConstraintViolation``, publishing nothing, if a new table breaks its rules.
    """
    spark = books.sparkSession
    rejected = first_rejected_delivery(book_lines)
    if rejected is not None:
        log.warning("catalogue delivery %s rejected: NULL or repeated book_id", rejected)
        book_lines = book_lines.where(F.col("delivery") < rejected)
    new = {"books": merge_book_deliveries(books, cleaning.stage_catalog_lines(book_lines)),
           "fact": merge.apply_rating_deliveries(fact, cleaning.stage_rating_lines(rating_lines))}
    written = {}
    for name, table in new.items():
        table.write.mode("errorifexists").parquet(f"{folder}/{name}")
        written[name] = spark.read.schema(table.schema).parquet(f"{folder}/{name}")
    constraints.enforce(constraints.book_violations(written["books"]), "books")
    constraints.enforce(constraints.fact_violations(written["fact"]), "fact")
    release = {name: f"{folder}/{name}" for name in new} | {"rejected_delivery": rejected}
    if not create_new_file(spark, f"{folder}/release.json", json.dumps(release) + "\n"):
        raise RuntimeError(f"{folder} already holds a release")
    return read_release(spark, folder)


def read_release(spark: SparkSession, folder: str) -> Release:
    """The pair of tables that ``load_and_publish`` published in ``folder``."""
    release = spark.read.schema("books string, fact string, rejected_delivery int").json(f"{folder}/release.json").first()
    return Release(spark.read.schema(DIM_BOOKS).parquet(release["books"]), spark.read.schema(FACT_RATINGS).parquet(release["fact"]),
                   release["rejected_delivery"])


def scored_books(books: DataFrame, fact: DataFrame, prior_mean: str = "4.0", prior_weight: int = 5000) -> DataFrame:
    """Ratings, exact mean and Bayesian score of every book; books without ratings have neither mean nor score."""
    rated = fact.groupBy(F.col("book_id").alias("source_book_id")).agg(
        F.count(F.lit(1)).alias("_n"), mean_hundredths(F.col("rating")).alias("_mean"))
    score = bayesian_thousandths(F.col("_n"), F.col("_mean"), prior_mean, prior_weight)
    return books.select("book_id", "source_book_id").join(rated, "source_book_id", "left").select(
        "book_id", "source_book_id", F.coalesce("_n", F.lit(0)).alias("ratings_count"),
        scaled_to_decimal(F.col("_mean"), 2, 4).alias("avg_rating"), scaled_to_decimal(score, 3, 6).alias("bayesian_score"))


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load catalogue and ratings, publish both tables together and score every book on the new data."""
    release = load_and_publish(
        dim_books(spark, tables_dir), fact_ratings(spark, tables_dir), book_deliveries(spark, tables_dir),
        rating_deliveries(spark, tables_dir), new_work_dir(spark, "whole-load"))
    return scored_books(release.books, release.fact)


LOAD_WAREHOUSE_SQL = f"""
WITH books AS ({LOAD_BOOKS_FULL_SQL}), fact AS ({LOADED_FACT_SQL}),
rated AS (SELECT book_id, COUNT(*) AS n, {half_up_sql('SUM(rating) * 100', 'COUNT(*)')} AS mean FROM fact GROUP BY book_id)
SELECT b.book_id, b.source_book_id, COALESCE(r.n, 0) AS ratings_count, {dec_sql('r.mean', 2, 4)} AS avg_rating,
       {dec_sql(bayes3_sql('r.n', 'r.mean', 400, 5000), 3, 6)} AS bayesian_score
FROM books b LEFT JOIN rated r ON r.book_id = b.source_book_id
"""
