"""Summaries that follow the ratings deliveries without recounting everything.

Each summary has one row per delivery and book in which something changed.  What holds
at a delivery without a row is what held at the one before, so results are carried
forward from row to row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.exact import bayesian_thousandths, half_up_div, scaled_to_decimal
from shelfwise.operators.merge import STORED, apply_rating_deliveries, rating_history
from shelfwise.schemas import FACT_KEY

STARS = (1, 2, 3, 4, 5)
# A change in any of these starts a new version of a book's catalogue entry.
VERSIONED = ("source_book_id", "title", "authors", "original_publication_year", "language_code")


def withdrawn_ratings(fact: DataFrame, staged: DataFrame, delivery: int, loaded: DataFrame | None = None) -> DataFrame:
    """What taking ``delivery`` back changes: ``user_id, book_id, withdrawn_rating, restored_rating``.

    ``fact`` is the fact before any of the staged deliveries.  ``restored_rating`` is NULL
    for a pair that only the withdrawn delivery brought.  ``loaded`` may hold the fact after
    all deliveries, stored with each ``restored_rating``; then no rating is moved again.
    """
    if loaded is None:
        loaded = apply_rating_deliveries(fact, staged, without=delivery)
    return loaded.select(*FACT_KEY, F.col("rating").alias("withdrawn_rating"), "restored_rating").where(
        ~F.col("withdrawn_rating").eqNullSafe(F.col("restored_rating")))


def book_totals(fact: DataFrame) -> DataFrame:
    """``book_id``, its number of ``ratings`` and their sum ``stars``."""
    return fact.groupBy("book_id").agg(F.count("rating").alias("ratings"), F.sum(F.col("rating").cast("long")).alias("stars"))


def total_changes(fact: DataFrame, staged: DataFrame) -> DataFrame:
    """By how much each delivery changes each book's totals: old ratings are taken off, new ones added.

    Only pairs that some delivery holds are looked up in ``fact``.
    """
    touched = fact.join(staged.select(*FACT_KEY).distinct(), list(FACT_KEY), "left_semi")
    before = F.lag("rating").over(Window.partitionBy(*FACT_KEY).orderBy("delivery"))
    steps = rating_history(touched, staged).withColumn("_before", before).where(F.col("delivery") > STORED)
    return steps.groupBy(F.col("delivery").cast("int").alias("delivery"), "book_id").agg(
        F.count_if(F.col("_before").isNull()).alias("ratings"),
        F.sum(F.col("rating").cast("long") - F.coalesce("_before", F.lit(0))).alias("stars"))


def carried_totals(totals: DataFrame, changes: DataFrame, deliveries: list[int]) -> DataFrame:
    """``delivery, book_id, ratings, stars``: the totals after each of ``deliveries``.

    ``totals`` holds before the first of them; ``changes`` is made by ``total_changes``.
    """
    steps = totals.select(F.lit(STORED).alias("_since"), "book_id", "ratings", "stars").unionByName(
        changes.select(F.col("delivery").cast("long").alias("_since"), "book_id", "ratings", "stars"))
    so_far = Window.partitionBy("book_id").orderBy("_since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = steps.select("_since", "book_id", *(F.sum(c).over(so_far).alias(c) for c in ("ratings", "stars")))
    return carried_forward(sums, deliveries, ["book_id"], "delivery").select("delivery", "book_id", "ratings", "stars")


def carried_forward(rows: DataFrame, deliveries: list[int], keys: list[str], name: str) -> DataFrame:
    """Each row once for every delivery at which it holds: from ``_since`` until the next row of the same ``keys``."""
    following = F.lead("_since").over(Window.partitionBy(*keys).orderBy("_since"))
    holds = F.filter(_numbers(deliveries), lambda d: (d >= F.col("_since")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    return rows.withColumn("_next", following).withColumn(name, F.explode(holds)).drop("_since", "_next")


def _numbers(deliveries: list[int]) -> Column:
    return F.array(*map(F.lit, deliveries)).cast("array<int>")


def scored_totals(totals: DataFrame) -> DataFrame:
    """Totals with ``ratings_count``, the exact mean and the Bayesian score (prior 4.0, weight 5000) instead."""
    mean = half_up_div(F.col("stars") * 100, F.col("ratings"))
    rest = [c for c in totals.columns if c not in ("ratings", "stars")]
    return totals.select(
        *rest, F.col("ratings").alias("ratings_count"), scaled_to_decimal(mean, 2, 4).alias("avg_rating"),
        scaled_to_decimal(bayesian_thousandths(F.col("ratings"), mean, "4.0", 5000), 3, 6).alias("bayesian_score"))


def delivery_summaries(staged: DataFrame) -> DataFrame:
    """One row per delivery and book, from which any run of deliveries is answered: ``delivery, book_id, raters, stars``.

    ``raters`` says how many users rated the book, by the delivery before in which they
    rated it too (NULL: none).  A user counts once in a run: at its first delivery that
    holds the user, which is where the one before lies outside the run.  ``stars`` are
    the lines with 1 to 5 stars.
    """
    lines = staged.groupBy("delivery", *FACT_KEY).agg(*(F.count_if(F.col("rating") == s).alias(f"_{s}") for s in STARS))
    before = F.lag("delivery").over(Window.partitionBy(*FACT_KEY).orderBy("delivery"))
    by_previous = lines.withColumn("previous", before).groupBy("delivery", "book_id", "previous").agg(
        F.count(F.lit(1)).alias("users"), *(F.sum(f"_{s}").alias(f"_{s}") for s in STARS))
    return by_previous.groupBy("delivery", "book_id").agg(
        F.collect_list(F.struct("previous", "users")).alias("raters"), F.array(*(F.sum(f"_{s}") for s in STARS)).alias("stars"))


def raters_of_ranges(summaries: DataFrame, deliveries: list[int]) -> DataFrame:
    """Raters and rating quartiles of every book in every run of consecutive ``deliveries``, from their summaries alone."""
    starts = F.filter(_numbers(deliveries), lambda a: a <= F.col("delivery"))
    opened = summaries.withColumn("first_delivery", F.explode(starts))
    new = F.aggregate(F.filter("raters", lambda r: r["previous"].isNull() | (r["previous"] < F.col("first_delivery"))),
                      F.lit(0).cast("long"), lambda total, r: total + r["users"])
    so_far = Window.partitionBy("first_delivery", "book_id").orderBy("delivery").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up_to = [F.sum(sum((F.get("stars", F.lit(s)) for s in range(1, stars)), F.get("stars", F.lit(0)))).over(so_far) for stars in STARS]
    sums = opened.withColumn("_new", new).select(
        F.col("delivery").cast("long").alias("_since"), "first_delivery", "book_id", F.sum("_new").over(so_far).alias("raters"),
        F.array(*up_to).alias("_up_to"))

    def quantile(quarters: int) -> Column:
        reached = F.transform("_up_to", lambda n: 4 * n >= quarters * F.get("_up_to", F.lit(4)))
        return F.array_position(reached, True).cast("int")

    runs = carried_forward(sums, deliveries, ["first_delivery", "book_id"], "last_delivery")
    return runs.select("first_delivery", "last_delivery", "book_id", "raters", quantile(1).alias("lower_quartile"),
                       quantile(2).alias("median_rating"), quantile(3).alias("upper_quartile"))


def book_versions(books: DataFrame, staged: DataFrame) -> DataFrame:
    """Every version of each book's entry: ``book_id, version, from_delivery, to_delivery`` and the ``VERSIONED`` columns.

    ``books`` are the entries before the accepted, ``staged`` deliveries; their
    ``from_delivery`` is NULL, as is ``to_delivery`` of the version that still holds.  NULL is a value.
    """
    entries = books.select(F.lit(STORED).alias("_since"), "book_id", *VERSIONED).unionByName(
        staged.select(F.col("delivery").cast("long").alias("_since"), "book_id", *VERSIONED))
    by_book = Window.partitionBy("book_id").orderBy("_since")
    entry = F.struct(*VERSIONED)
    starts = entries.withColumn("_before", F.lag(entry).over(by_book)).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(entry))
    since = F.when(F.col("_since") > STORED, F.col("_since")).cast("int")
    return starts.select("book_id", F.row_number().over(by_book).alias("version"), since.alias("from_delivery"),
                         F.lead("_since").over(by_book).cast("int").alias("to_delivery"), *VERSIONED)
