"""Named jobs that keep loaded tables right: withdrawn deliveries, running totals, delivery summaries and book history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.sql_text import bayes3_sql, dec_sql, half_up_sql
from shelfwise.operators import merge, upkeep
from shelfwise.operators.cleaning import stage_catalog_lines, stage_rating_lines
from shelfwise.plans.deliveries import staged_catalog_select
from shelfwise.plans.loads import first_rejected_delivery
from shelfwise.session import new_work_dir
from shelfwise.sources.parts import PartedFact
from shelfwise.sources.tables import book_deliveries, dim_books, fact_ratings, rating_deliveries

log = logging.getLogger(__name__)

ROWS_A_PART = 1_000_000
FAULTY_DELIVERY = 2


def _delivery_numbers(lines: DataFrame) -> list[int]:
    """The deliveries found in ``lines``, one number per file."""
    return sorted(r["delivery"] for r in lines.select("delivery").distinct().collect())


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.mode("errorifexists").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def loaded_fact(spark: SparkSession, tables_dir: str, folder: str) -> tuple[PartedFact, DataFrame]:
    """The fact after all deliveries, published in parts of about ``ROWS_A_PART`` ratings, 64 at least.

    Beside it what was written, which also tells each rating without the faulty delivery.
    """
    fact, staged = fact_ratings(spark, tables_dir), stage_rating_lines(rating_deliveries(spark, tables_dir))
    # No fewer parts than shuffle partitions, as Spark would otherwise move ratings to check or change them.
    parts = max(64, int(spark.conf.get("spark.sql.shuffle.partitions")), (fact.count() + staged.count()) // ROWS_A_PART)
    table = PartedFact(spark, folder, parts)
    loaded = table.replace(merge.apply_rating_deliveries(fact, staged, parts=parts, without=FAULTY_DELIVERY), "restored_rating")
    return table, loaded


def withdraw_rating_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivery, then take the faulty delivery 2 back out; returns the ratings that this changes.

    The restored fact is checked before readers see it, and parts of the table that hold
    none of these ratings stay as they are.
    """
    folder = new_work_dir(spark, "withdrawal")
    table, loaded = loaded_fact(spark, tables_dir, folder)
    changes = _written(upkeep.withdrawn_ratings(
        fact_ratings(spark, tables_dir), stage_rating_lines(rating_deliveries(spark, tables_dir)), FAULTY_DELIVERY, loaded), f"{folder}/changes")
    parts = table.change(changes.select(*merge.FACT_KEY, F.col("restored_rating").alias("rating")))
    log.info("withdrew delivery %s from %s of %s parts of %s", FAULTY_DELIVERY, len(parts), table.parts, table.view)
    return changes


_VALID_PAIRS_SQL = """
WITH d AS (SELECT delivery, user_id, book_id, MAX(rating) AS rating FROM rating_deliveries
           WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY ALL),
e AS (SELECT NULL AS delivery, user_id, book_id, rating FROM fact_ratings UNION ALL SELECT * FROM d)"""

WITHDRAW_RATING_DELIVERY_SQL = f"""{_VALID_PAIRS_SQL},
loaded AS (SELECT user_id, book_id, arg_max(rating, COALESCE(delivery, -2147483649)) AS rating FROM e GROUP BY ALL),
without AS (SELECT user_id, book_id, arg_max(rating, COALESCE(delivery, -2147483649)) AS rating FROM e
            WHERE delivery IS DISTINCT FROM {FAULTY_DELIVERY} GROUP BY ALL)
SELECT l.user_id, l.book_id, CAST(l.rating AS SMALLINT) AS withdrawn_rating, CAST(w.rating AS SMALLINT) AS restored_rating
FROM loaded l LEFT JOIN without w ON w.user_id = l.user_id AND w.book_id = l.book_id WHERE w.rating IS DISTINCT FROM l.rating
"""


def maintain_book_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every book's count, mean and Bayesian score after each ratings delivery, carried forward by its changes.

    The totals after the last delivery are also written as a table of their own, for
    the next delivery to start from.
    """
    folder = new_work_dir(spark, "totals")
    fact, lines = fact_ratings(spark, tables_dir), rating_deliveries(spark, tables_dir)
    deliveries = _delivery_numbers(lines)
    start = _written(upkeep.book_totals(fact), f"{folder}/before")
    changes = upkeep.total_changes(fact, stage_rating_lines(lines))
    totals = _written(upkeep.carried_totals(start, changes, deliveries), f"{folder}/by_delivery")
    latest = totals.where(F.col("delivery") == deliveries[-1]).drop("delivery") if deliveries else start
    _written(latest, f"{folder}/latest")
    return upkeep.scored_totals(totals)


MAINTAIN_BOOK_TOTALS_SQL = f"""{_VALID_PAIRS_SQL},
n AS (SELECT DISTINCT delivery FROM rating_deliveries),
f AS (SELECT n.delivery, user_id, book_id, arg_max(rating, COALESCE(e.delivery, -2147483649)) AS rating
      FROM n JOIN e ON COALESCE(e.delivery, -2147483649) <= n.delivery GROUP BY ALL),
t AS (SELECT delivery, book_id, COUNT(*) AS n, {half_up_sql('SUM(rating) * 100', 'COUNT(*)')} AS mean FROM f GROUP BY ALL)
SELECT delivery, book_id, n AS ratings_count, {dec_sql('mean', 2, 4)} AS avg_rating,
       {dec_sql(bayes3_sql('n', 'mean', 400, 5000), 3, 6)} AS bayesian_score FROM t
"""


def readers_over_delivery_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact raters and rating quartiles of every book over every run of consecutive deliveries.

    One summary per delivery is stored; the runs are answered from these alone.
    """
    lines = rating_deliveries(spark, tables_dir)
    path = f"{new_work_dir(spark, 'raters')}/summaries"
    summaries = upkeep.delivery_summaries(stage_rating_lines(lines))
    summaries.write.partitionBy("delivery").parquet(path)
    return upkeep.raters_of_ranges(spark.read.schema(summaries.schema).parquet(path), _delivery_numbers(lines))


READERS_OVER_DELIVERY_RANGES_SQL = """
WITH v AS (SELECT * FROM rating_deliveries WHERE user_id IS NOT NULL AND book_id IS NOT NULL AND rating BETWEEN 1 AND 5),
n AS (SELECT DISTINCT delivery FROM rating_deliveries)
SELECT a.delivery AS first_delivery, b.delivery AS last_delivery, book_id, COUNT(DISTINCT user_id) AS raters,
       CAST(quantile_disc(rating, 0.25) AS INTEGER) AS lower_quartile, CAST(quantile_disc(rating, 0.5) AS INTEGER) AS median_rating,
       CAST(quantile_disc(rating, 0.75) AS INTEGER) AS upper_quartile
FROM n a JOIN n b ON a.delivery <= b.delivery JOIN v ON v.delivery BETWEEN a.delivery AND b.delivery GROUP BY ALL
"""


def keep_book_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every book's catalogue entry, written as a table.

    The first delivery with a NULL or repeated ``book_id`` is logged; it and later ones don't count.
    """
    lines = book_deliveries(spark, tables_dir)
    rejected = first_rejected_delivery(lines)
    if rejected is not None:
        log.warning("catalogue delivery %s rejected: NULL or repeated book_id", rejected)
        lines = lines.where(F.col("delivery") < rejected)
    history = upkeep.book_versions(dim_books(spark, tables_dir), stage_catalog_lines(lines))
    return _written(history, f"{new_work_dir(spark, 'history')}/book_history")


_VERSIONED = "source_book_id, title, authors, original_publication_year, language_code"

KEEP_BOOK_HISTORY_SQL = f"""
WITH bad AS (SELECT MIN(delivery) AS d FROM (SELECT delivery, book_id FROM book_deliveries
             GROUP BY delivery, book_id HAVING book_id IS NULL OR COUNT(*) > 1)),
e AS (SELECT -2147483649 AS d, book_id, {_VERSIONED} FROM dim_books UNION ALL
      SELECT delivery, book_id, {_VERSIONED} FROM ({staged_catalog_select()}) WHERE delivery < COALESCE((SELECT d FROM bad), 2147483648)),
h AS (SELECT *, lag(row({_VERSIONED})) OVER w AS before, row_number() OVER w AS place FROM e WINDOW w AS (PARTITION BY book_id ORDER BY d)),
v AS (SELECT * FROM h WHERE place = 1 OR before IS DISTINCT FROM row({_VERSIONED}))
SELECT book_id, CAST(row_number() OVER w AS INTEGER) AS version, CAST(CASE WHEN d > -2147483649 THEN d END AS INTEGER) AS from_delivery,
       CAST(lead(d) OVER w AS INTEGER) AS to_delivery, {_VERSIONED}
FROM v WINDOW w AS (PARTITION BY book_id ORDER BY d)
"""
