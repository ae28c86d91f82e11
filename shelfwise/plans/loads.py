"""Named jobs that run the loads into a fresh warehouse and return what they publish.

Each job builds a warehouse in a new folder under the session's shared
checkpoint folder, seeded with the given ``dim_books`` and ``fact_ratings``
as its first tables, then runs the load on the whole delivery tables.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import audit
from shelfwise.operators.cleaning import stage_catalog_lines
from shelfwise.plans.books_load import load_books, load_books_sample as run_sample_load
from shelfwise.plans.deliveries import staged_catalog_select
from shelfwise.plans.ratings_load import load_ratings
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import book_deliveries, dim_books, rating_deliveries, table_path
from shelfwise.sources.warehouse import PUBLISHED_TABLES, Warehouse

log = logging.getLogger(__name__)

ROWS_A_BUCKET = 1_000_000


def new_warehouse(spark: SparkSession, tables_dir: str, purpose: str, lines: DataFrame | None = None) -> Warehouse:
    """A warehouse in a new shared folder, seeded with the stored dimension and fact.

    The fact is bucketed on (user_id, book_id), so every load after the first merges
    without shuffling it: about ``ROWS_A_BUCKET`` ratings in each, those in ``lines`` that
    will be loaded included, and no fewer buckets than shuffle partitions, as Spark
    would otherwise move them.
    """
    rows = spark.read.parquet(table_path(tables_dir, "fact_ratings")).count() + (lines.count() if lines is not None else 0)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_A_BUCKET)
    return Warehouse(spark, new_work_dir(spark, purpose), namespace=f"dwh_{uuid.uuid4().hex[:10]}",
                     seeds={"books": table_path(tables_dir, "dim_books"),
                            "fact_rating": table_path(tables_dir, "fact_ratings")},
                     fact_buckets=buckets)


def create_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the namespace, staging tables, dimension and fact; list what exists, published tables with their rows."""
    warehouse = new_warehouse(spark, tables_dir, "warehouse")
    tables = warehouse.create()
    rows = spark.createDataFrame([(name, warehouse.current(name).count()) for name in PUBLISHED_TABLES], "table string, rows long")
    return tables.join(rows, "table", "left")


def _log_report(report: DataFrame) -> None:
    """Log the counts of each delivery, one line per delivery."""
    for row in report.collect():
        log.info("loaded %s", row.asDict())


def load_ratings_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact after loading every ratings delivery, as published.

    All pending deliveries are merged into one new fact, so it is rewritten once;
    each is still counted and recorded on its own.
    """
    lines = rating_deliveries(spark, tables_dir)
    warehouse = new_warehouse(spark, tables_dir, "ratings-load", lines)
    load = load_ratings(warehouse, lines, deliveries_per_commit=None)
    _log_report(load.report)
    return load.fact


def load_books_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension after the last accepted catalogue delivery.

    Loading stops at the first delivery with a NULL or repeated ``book_id``;
    that delivery and any later ones are not applied.
    """
    warehouse = new_warehouse(spark, tables_dir, "books-load")
    load = load_books(warehouse, book_deliveries(spark, tables_dir), raise_on_reject=False)
    _log_report(load.report)
    if load.rejected is not None:
        log.warning("%s", load.rejected)
    return load.dimension


def catalog_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per processed catalogue delivery: lines staged, accepted, new and matched books, size after."""
    warehouse = new_warehouse(spark, tables_dir, "books-load")
    return load_books(warehouse, book_deliveries(spark, tables_dir), raise_on_reject=False).report


def load_books_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimension with the first ten lines of delivery 1 appended as new books."""
    warehouse = new_warehouse(spark, tables_dir, "books-sample")
    return run_sample_load(warehouse, book_deliveries(spark, tables_dir))


def first_rejected_delivery(lines: DataFrame) -> int | None:
    """The lowest delivery with a NULL or repeated ``book_id`` (None when every delivery is clean)."""
    per_key = lines.groupBy("delivery", "book_id").agg(F.count(F.lit(1)).alias("_n"))
    bad = per_key.where(F.col("book_id").isNull() | (F.col("_n") > 1))
    row = bad.agg(F.min("delivery").alias("d")).first()
    return None if row is None or row["d"] is None else int(row["d"])


def source_id_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known books whose source id an accepted catalogue delivery changed (NULL is a value)."""
    lines = book_deliveries(spark, tables_dir)
    stop = first_rejected_delivery(lines)
    accepted = lines if stop is None else lines.where(F.col("delivery") < stop)
    staged = stage_catalog_lines(accepted).select("delivery", "book_id", "source_book_id")
    return audit.source_id_changes(dim_books(spark, tables_dir), staged)


# -- DuckDB check SQL for the loads -------------------------------------------

_VALID = "user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5"

LOAD_RATINGS_FULL_SQL = f"""
WITH d AS (SELECT delivery, user_id, book_id, MAX(rating) AS rating FROM rating_deliveries
           WHERE {_VALID} GROUP BY delivery, user_id, book_id),
e AS (SELECT 0 AS delivery, user_id, book_id, rating FROM fact_ratings
      UNION ALL SELECT delivery, user_id, book_id, rating FROM d)
SELECT user_id, book_id, CAST(arg_max(rating, delivery) AS SMALLINT) AS rating
FROM e GROUP BY user_id, book_id
"""

_STAGED_LINES = staged_catalog_select()

_ACCEPTED = f"""
bad AS (SELECT MIN(delivery) AS d FROM (SELECT delivery, book_id FROM book_deliveries
        GROUP BY delivery, book_id HAVING book_id IS NULL OR COUNT(*) > 1)),
acc AS (SELECT * FROM ({_STAGED_LINES}) WHERE delivery < COALESCE((SELECT d FROM bad), 2147483647))"""

_DIM_COLS = ("source_book_id, book_id, goodreads_book_id, best_book_id, work_id, books_count, isbn, isbn13, "
             "authors, original_publication_year, original_title, title, language_code, average_rating, "
             "ratings_count, work_ratings_count, work_text_reviews_count")

LOAD_BOOKS_FULL_SQL = f"""
WITH {_ACCEPTED},
latest AS (SELECT book_id, source_book_id AS sid FROM (
  SELECT book_id, source_book_id, row_number() OVER (PARTITION BY book_id ORDER BY delivery DESC) AS rn
  FROM acc) WHERE rn = 1),
first_rows AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY delivery) AS rn FROM acc) WHERE rn = 1),
kept AS (
  SELECT CASE WHEN l.book_id IS NOT NULL THEN l.sid ELSE t.source_book_id END AS source_book_id,
         t.* EXCLUDE (source_book_id)
  FROM dim_books t LEFT JOIN latest l ON l.book_id = t.book_id),
added AS (
  SELECT l.sid AS source_book_id, f.* EXCLUDE (source_book_id, delivery, line_no)
  FROM first_rows f JOIN latest l ON l.book_id = f.book_id
  WHERE NOT EXISTS (SELECT 1 FROM dim_books t WHERE t.book_id = f.book_id))
SELECT {_DIM_COLS} FROM kept
UNION ALL
SELECT {_DIM_COLS} FROM added
"""

CATALOG_LOAD_REPORT_SQL = f"""
WITH bad AS (SELECT MIN(delivery) AS d FROM (SELECT delivery, book_id FROM book_deliveries
             GROUP BY delivery, book_id HAVING book_id IS NULL OR COUNT(*) > 1)),
stop AS (SELECT COALESCE((SELECT d FROM bad), 2147483647) AS d),
ids AS (SELECT DISTINCT delivery, book_id FROM book_deliveries WHERE delivery < (SELECT d FROM stop)),
firsts AS (SELECT book_id, MIN(delivery) AS first_delivery FROM (
  SELECT 0 AS delivery, book_id FROM dim_books UNION ALL SELECT delivery, book_id FROM ids) GROUP BY book_id),
per AS (SELECT delivery, COUNT(*) AS lines_staged FROM book_deliveries
        WHERE delivery <= (SELECT d FROM stop) GROUP BY delivery),
base AS (SELECT COUNT(*) AS n FROM dim_books)
SELECT CAST(p.delivery AS INTEGER) AS delivery, p.lines_staged,
       p.delivery < (SELECT d FROM stop) AS accepted,
       CASE WHEN p.delivery < (SELECT d FROM stop)
            THEN (SELECT COUNT(*) FROM firsts WHERE first_delivery = p.delivery) ELSE 0 END AS new_books,
       CASE WHEN p.delivery < (SELECT d FROM stop)
            THEN (SELECT COUNT(*) FROM ids i JOIN firsts f ON f.book_id = i.book_id
                  WHERE i.delivery = p.delivery AND f.first_delivery < p.delivery) ELSE 0 END AS matched_books,
       (SELECT n FROM base) + (SELECT COUNT(*) FROM firsts WHERE first_delivery BETWEEN 1 AND
          CASE WHEN p.delivery < (SELECT d FROM stop) THEN p.delivery ELSE p.delivery - 1 END) AS books_after
FROM per p ORDER BY p.delivery
"""

LOAD_BOOKS_SAMPLE_SQL = f"""
WITH trial AS (SELECT * FROM ({_STAGED_LINES}) WHERE delivery = 1 ORDER BY line_no LIMIT 10)
SELECT {_DIM_COLS} FROM dim_books
UNION ALL
SELECT CAST(NULL AS BIGINT) AS source_book_id, * EXCLUDE (delivery, line_no, source_book_id) FROM trial
"""

SOURCE_ID_CHANGES_SQL = f"""
WITH {_ACCEPTED},
e AS (SELECT 0 AS delivery, book_id, source_book_id FROM dim_books
      UNION ALL SELECT delivery, book_id, source_book_id FROM acc),
h AS (SELECT *, lag(source_book_id) OVER w AS old_source_book_id, row_number() OVER w AS rn
      FROM e WINDOW w AS (PARTITION BY book_id ORDER BY delivery))
SELECT CAST(delivery AS INTEGER) AS delivery, book_id, old_source_book_id, source_book_id AS new_source_book_id
FROM h WHERE delivery > 0 AND rn > 1 AND old_source_book_id IS DISTINCT FROM source_book_id
"""
