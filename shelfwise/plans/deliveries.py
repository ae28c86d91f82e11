"""Named jobs over the raw deliveries: staging, quarantine, merges, profiles and audits.

These are the building blocks of the loads run on whole delivery tables
without writing to the warehouse (except the quarantine table), so that each
step can be inspected on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.text import MISSING_VALUE_TOKENS
from shelfwise.operators import audit, cleaning, constraints, merge, quality
from shelfwise.schemas import DIM_BOOK_COLUMNS, FACT_KEY
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import book_deliveries, dim_books, fact_ratings, rating_deliveries

UPSERT_DELIVERY = 2

_VALID = "user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5"


def stage_rating_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid delivered rating lines typed for the fact, repeated lines kept."""
    return cleaning.stage_rating_lines(rating_deliveries(spark, tables_dir))


STAGE_RATING_DELIVERY_SQL = f"""
SELECT delivery, user_id, book_id, CAST(rating AS SMALLINT) AS rating
FROM rating_deliveries WHERE {_VALID}
"""


def rejected_rating_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped rating lines with the reason, written as a quarantine table and read back."""
    rejected = cleaning.rejected_rating_lines(rating_deliveries(spark, tables_dir))
    path = f"{new_work_dir(spark, 'quarantine')}/rejected_rating_rows"
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


REJECTED_RATING_ROWS_SQL = f"""
SELECT delivery, user_id, book_id, rating,
       CASE WHEN user_id IS NULL OR book_id IS NULL OR rating IS NULL THEN 'null' ELSE 'out_of_range' END
         AS reason
FROM rating_deliveries WHERE NOT coalesce({_VALID}, FALSE)
"""


def dedupe_ratings_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines collapsed to the highest rating per (delivery, user, book)."""
    staged = cleaning.stage_rating_lines(rating_deliveries(spark, tables_dir))
    return merge.dedupe_max(staged, ("delivery",) + FACT_KEY)


DEDUPE_RATINGS_MAX_SQL = f"""
SELECT delivery, user_id, book_id, CAST(MAX(rating) AS SMALLINT) AS rating
FROM rating_deliveries WHERE {_VALID} GROUP BY delivery, user_id, book_id
"""


def upsert_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery 2's deduplicated valid lines upserted into the stored fact."""
    lines = rating_deliveries(spark, tables_dir).where(F.col("delivery") == UPSERT_DELIVERY)
    source = merge.dedupe_max(cleaning.stage_rating_lines(lines).drop("delivery"))
    return merge.upsert(fact_ratings(spark, tables_dir), source)


UPSERT_RATINGS_SQL = f"""
WITH src AS (
  SELECT user_id, book_id, CAST(MAX(rating) AS SMALLINT) AS rating
  FROM rating_deliveries WHERE delivery = {UPSERT_DELIVERY} AND {_VALID} GROUP BY user_id, book_id)
SELECT f.user_id, f.book_id, f.rating FROM fact_ratings f
WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.user_id = f.user_id AND s.book_id = f.book_id)
UNION ALL
SELECT user_id, book_id, rating FROM src
"""


def stage_catalog_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue line in the staging shape, with ``delivery`` and ``line_no``."""
    return cleaning.stage_catalog_lines(book_deliveries(spark, tables_dir))


_TOKENS_SQL = ", ".join("'" + t + "'" for t in MISSING_VALUE_TOKENS)


def staged_catalog_select(where: str = "TRUE") -> str:
    """SQL selecting catalogue delivery lines in the staged shape (used by the DuckDB check queries)."""
    cols = []
    for c in DIM_BOOK_COLUMNS:
        if c == "source_book_id":
            cols.append("id AS source_book_id")
        elif c in ("isbn", "isbn13", "authors", "original_title", "title", "language_code"):
            cols.append(f"CASE WHEN {c} IN ({_TOKENS_SQL}) THEN NULL ELSE {c} END AS {c}")
        elif c == "average_rating":
            cols.append("CAST(average_rating AS DECIMAL(3,2)) AS average_rating")
        else:
            cols.append(c)
    return "SELECT delivery, line_no, " + ", ".join(cols) + f" FROM book_deliveries WHERE {where}"


STAGE_CATALOG_DELIVERY_SQL = staged_catalog_select()


def catalog_delivery_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery keys that block a catalogue load: NULL or repeated ``book_id``."""
    return delivery_conflicts(book_deliveries(spark, tables_dir))


def delivery_conflicts(lines: DataFrame) -> DataFrame:
    """Per (delivery, book_id) with a NULL id or two or more lines: ``lines`` and ``distinct_ids``."""
    return (lines.groupBy("delivery", "book_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("id").alias("distinct_ids"))
            .where(F.col("book_id").isNull() | (F.col("lines") >= 2)))


CATALOG_DELIVERY_CONFLICTS_SQL = """
SELECT delivery, book_id, COUNT(*) AS lines, COUNT(DISTINCT id) AS distinct_ids
FROM book_deliveries GROUP BY delivery, book_id
HAVING book_id IS NULL OR COUNT(*) >= 2
"""


def upsert_book_source_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged catalogue delivery 2 merged into the dimension (only source ids change).

    Raises ``ConstraintViolation`` when the delivery has a NULL or repeated ``book_id``.
    """
    lines = book_deliveries(spark, tables_dir).where(F.col("delivery") == UPSERT_DELIVERY)
    staged = cleaning.stage_catalog_lines(lines, keep_origin=False)
    constraints.enforce(constraints.book_violations(staged), "books_stg")
    return merge.upsert_columns(dim_books(spark, tables_dir), staged)


def _upsert_book_source_ids_sql() -> str:
    picks = []
    for c in DIM_BOOK_COLUMNS:
        if c == "book_id":
            picks.append("COALESCE(t.book_id, s.book_id) AS book_id")
        elif c == "source_book_id":
            picks.append("CASE WHEN s.book_id IS NOT NULL THEN s.source_book_id ELSE t.source_book_id END "
                         "AS source_book_id")
        else:
            picks.append(f"CASE WHEN t.book_id IS NOT NULL THEN t.{c} ELSE s.{c} END AS {c}")
    return f"""
WITH src AS ({staged_catalog_select(f'delivery = {UPSERT_DELIVERY}')}),
bad AS (SELECT COUNT(*) AS n FROM (SELECT book_id FROM src GROUP BY book_id
        HAVING book_id IS NULL OR COUNT(*) > 1))
SELECT {', '.join(picks)}
FROM dim_books t FULL OUTER JOIN src s ON t.book_id = s.book_id
WHERE (SELECT n FROM bad) = 0
"""


UPSERT_BOOK_SOURCE_IDS_SQL = _upsert_book_source_ids_sql()


def staged_ratings_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw delivery: lines, NULLs per column, rating range, out-of-range lines, repeated pairs."""
    return ratings_profile(rating_deliveries(spark, tables_dir))


def ratings_profile(lines: DataFrame) -> DataFrame:
    """Profile raw rating lines per delivery in one pass over (delivery, user, book) groups."""
    rating = F.col("rating")
    per_pair = lines.groupBy("delivery", *FACT_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(rating.isNull()).alias("_null_rating"),
        F.min(rating).alias("_min"),
        F.max(rating).alias("_max"),
        F.count_if(rating.isNotNull() & ~rating.between(1, 5)).alias("_oor"))
    both = F.col("user_id").isNotNull() & F.col("book_id").isNotNull()
    return (per_pair.groupBy("delivery").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum(F.when(F.col("user_id").isNull(), F.col("_rows")).otherwise(0)).cast("long").alias("null_user_id"),
        F.sum(F.when(F.col("book_id").isNull(), F.col("_rows")).otherwise(0)).cast("long").alias("null_book_id"),
        F.sum("_null_rating").cast("long").alias("null_rating"),
        F.min("_min").cast("int").alias("min_rating"),
        F.max("_max").cast("int").alias("max_rating"),
        F.sum("_oor").cast("long").alias("out_of_range"),
        F.count_if(both & (F.col("_rows") >= 2)).alias("repeated_pairs"))
        .orderBy("delivery"))


STAGED_RATINGS_PROFILE_SQL = """
WITH p AS (
  SELECT delivery, COUNT(*) AS rows,
         COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
         COUNT(*) FILTER (WHERE book_id IS NULL) AS null_book_id,
         COUNT(*) FILTER (WHERE rating IS NULL) AS null_rating,
         MIN(rating) AS min_rating, MAX(rating) AS max_rating,
         COUNT(*) FILTER (WHERE rating < 1 OR rating > 5) AS out_of_range
  FROM rating_deliveries GROUP BY delivery),
r AS (
  SELECT delivery, COUNT(*) AS repeated_pairs FROM (
    SELECT delivery, user_id, book_id FROM rating_deliveries
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL
    GROUP BY delivery, user_id, book_id HAVING COUNT(*) >= 2) GROUP BY delivery)
SELECT p.delivery, p.rows, p.null_user_id, p.null_book_id, p.null_rating, p.min_rating, p.max_rating,
       p.out_of_range, COALESCE(r.repeated_pairs, 0) AS repeated_pairs
FROM p LEFT JOIN r ON r.delivery = p.delivery
ORDER BY p.delivery
"""


# -- audits of the ratings load ------------------------------------------------

def ratings_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-delivery counters of loading every ratings delivery into the stored fact."""
    return audit.ratings_load_report(fact_ratings(spark, tables_dir), rating_deliveries(spark, tables_dir))


_FINAL_ENTRIES_SQL = f"""
WITH v AS (SELECT delivery, user_id, book_id, rating FROM rating_deliveries WHERE {_VALID}),
d AS (SELECT delivery, user_id, book_id, MAX(rating) AS rating FROM v GROUP BY delivery, user_id, book_id),
e AS (SELECT 0 AS delivery, user_id, book_id, rating FROM fact_ratings
      UNION ALL SELECT delivery, user_id, book_id, rating FROM d)"""

RATINGS_LOAD_REPORT_SQL = f"""{_FINAL_ENTRIES_SQL},
c AS (
  SELECT delivery, COUNT(*) AS rows_read,
         COUNT(*) FILTER (WHERE user_id IS NULL OR book_id IS NULL OR rating IS NULL) AS dropped_nulls,
         COUNT(*) FILTER (WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating IS NOT NULL
                          AND (rating < 1 OR rating > 5)) AS dropped_out_of_range,
         COUNT(*) FILTER (WHERE {_VALID}) AS rows_staged
  FROM rating_deliveries GROUP BY delivery),
firsts AS (SELECT MIN(delivery) AS first_delivery FROM e GROUP BY user_id, book_id)
SELECT c.delivery, c.rows_read, c.dropped_nulls, c.dropped_out_of_range, c.rows_staged,
       (SELECT COUNT(*) FROM d WHERE d.delivery = c.delivery) AS pairs_merged,
       CAST((SELECT COUNT(*) FROM firsts WHERE first_delivery <= c.delivery) AS BIGINT) AS fact_rows_after
FROM c ORDER BY c.delivery
"""


def rating_changes_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ratings that each delivery changed, with the old and new rating."""
    return audit.rating_changes_by_delivery(fact_ratings(spark, tables_dir),
                                            rating_deliveries(spark, tables_dir))


RATING_CHANGES_BY_DELIVERY_SQL = f"""{_FINAL_ENTRIES_SQL},
h AS (SELECT *, lag(rating) OVER (PARTITION BY user_id, book_id ORDER BY delivery) AS old_rating FROM e)
SELECT CAST(delivery AS INTEGER) AS delivery, user_id, book_id, CAST(old_rating AS SMALLINT) AS old_rating,
       CAST(rating AS SMALLINT) AS new_rating
FROM h WHERE delivery > 0 AND old_rating IS NOT NULL AND old_rating <> rating
"""


def post_load_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact checks, in one row, over the fact that loading every delivery produces."""
    loaded = merge.apply_rating_deliveries(
        fact_ratings(spark, tables_dir),
        cleaning.stage_rating_lines(rating_deliveries(spark, tables_dir)))
    return quality.fact_quality_summary(loaded, dim_books(spark, tables_dir))


LOADED_FACT_SQL = f"""{_FINAL_ENTRIES_SQL}
SELECT user_id, book_id, CAST(arg_max(rating, delivery) AS SMALLINT) AS rating
FROM e GROUP BY user_id, book_id
"""

POST_LOAD_QUALITY_REPORT_SQL = f"""
WITH f AS ({LOADED_FACT_SQL})
SELECT COUNT(*) AS fact_rows,
       COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
       COUNT(*) FILTER (WHERE book_id IS NULL) AS null_book_id,
       COUNT(*) FILTER (WHERE rating IS NULL) AS null_rating,
       MIN(rating) AS min_rating, MAX(rating) AS max_rating,
       (SELECT COUNT(*) FROM (SELECT 1 FROM f GROUP BY user_id, book_id HAVING COUNT(*) > 1)) AS duplicate_pairs,
       COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_books b WHERE b.source_book_id = f.book_id))
         AS orphan_rows
FROM f
"""


def rating_drift_by_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: how many stored ratings it raised and lowered, and the mean change."""
    return audit.rating_drift_by_delivery(fact_ratings(spark, tables_dir), rating_deliveries(spark, tables_dir))


RATING_DRIFT_BY_DELIVERY_SQL = f"""
WITH c AS ({RATING_CHANGES_BY_DELIVERY_SQL})
SELECT delivery, COUNT(*) FILTER (WHERE new_rating > old_rating) AS raised,
       COUNT(*) FILTER (WHERE new_rating < old_rating) AS lowered,
       CAST(CAST(sign(SUM(new_rating - old_rating)) * ((2 * abs(SUM(new_rating - old_rating)) * 100 + COUNT(*))
            // (2 * COUNT(*))) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(4,2)) AS mean_change
FROM c GROUP BY delivery ORDER BY delivery
"""
