"""Load audits computed straight from the inputs, without replaying the load.

Because the later delivery always wins for a pair, and a catalogue delivery
only resets source ids, the effect of a sequence of deliveries can be
computed with aggregations and per-key windows:

* the rows of the fact after delivery ``d`` are the pairs whose first
  appearance (the stored fact comes first) is at or before ``d``;
* a pair's rating before delivery ``d`` is the rating left by the previous
  entry for that pair, so a window over each pair's (at most one per
  delivery) entries yields every change.

Windows are partitioned by the pair or book key, so each window partition
holds at most one row per delivery plus one, however skewed the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.exact import half_up_div, scaled_to_decimal
from shelfwise.operators.cleaning import rating_load_counts, stage_rating_lines
from shelfwise.operators.merge import STORED, dealt_by_pair, rating_history
from shelfwise.schemas import FACT_KEY


def ratings_load_report(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivery: rows read, NULL drops, range drops, staged, pairs merged and fact rows after.

    Deliveries apply in ascending order to ``fact``.
    """
    counts = rating_load_counts(lines)
    staged = dealt_by_pair(stage_rating_lines(lines))
    pairs = staged.groupBy("delivery", *FACT_KEY).agg(F.lit(1).alias("_one"))
    entries = (fact.select(F.lit(STORED).alias("delivery"), *FACT_KEY)
               .unionByName(pairs.select("delivery", *FACT_KEY)))
    first_seen = dealt_by_pair(entries).groupBy(*FACT_KEY).agg(F.min("delivery").alias("delivery"))
    new_pairs = first_seen.groupBy("delivery").agg(F.count(F.lit(1)).alias("_new"))
    merged = pairs.groupBy("delivery").agg(F.count(F.lit(1)).alias("pairs_merged"))
    per_delivery = (counts.join(merged, "delivery", "left")
                    .join(new_pairs, "delivery", "full_outer"))
    running = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per delivery plus the stored fact: a tiny table, so a global window is fine.
    with_size = per_delivery.withColumn("fact_rows_after",
                                        F.sum(F.coalesce(F.col("_new"), F.lit(0))).over(running))
    return (with_size.where(F.col("rows_read").isNotNull())
            .select(F.col("delivery").cast("int").alias("delivery"), "rows_read", "dropped_nulls", "dropped_out_of_range", "rows_staged",
                    F.coalesce(F.col("pairs_merged"), F.lit(0)).cast("long").alias("pairs_merged"),
                    F.col("fact_rows_after").cast("long").alias("fact_rows_after"))
            .orderBy("delivery"))


def rating_changes_by_delivery(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored ratings each delivery changed: ``delivery, user_id, book_id, old_rating, new_rating``."""
    staged = stage_rating_lines(lines)
    # Only delivered pairs can change; the rest of the fact need not be sorted.
    touched = fact.join(staged.select(*FACT_KEY).distinct(), list(FACT_KEY), "left_semi")
    history = rating_history(touched, staged)
    by_pair = Window.partitionBy(*FACT_KEY).orderBy("delivery")
    with_prev = history.withColumn("old_rating", F.lag("rating").over(by_pair))
    return (with_prev.where((F.col("delivery") > STORED) & F.col("old_rating").isNotNull()
                            & (F.col("old_rating") != F.col("rating")))
            .select(F.col("delivery").cast("int").alias("delivery"), *FACT_KEY,
                    F.col("old_rating").cast("smallint").alias("old_rating"),
                    F.col("rating").cast("smallint").alias("new_rating")))


def source_id_changes(books: DataFrame, staged_accepted: DataFrame) -> DataFrame:
    """Known books whose ``source_book_id`` an accepted catalogue delivery changed.

    ``staged_accepted`` holds the staged lines of the accepted deliveries
    only (one line per book per delivery).  NULL counts as a value.
    """
    entries = (books.select(F.lit(STORED).alias("delivery"), "book_id", "source_book_id")
               .unionByName(staged_accepted.select("delivery", "book_id", "source_book_id")))
    by_book = Window.partitionBy("book_id").orderBy("delivery")
    with_prev = (entries
                 .withColumn("_seen_before", F.lag(F.lit(1)).over(by_book))
                 .withColumn("old_source_book_id", F.lag("source_book_id").over(by_book)))
    changed = (F.col("_seen_before").isNotNull()
               & ~F.col("old_source_book_id").eqNullSafe(F.col("source_book_id")))
    return (with_prev.where((F.col("delivery") > STORED) & changed)
            .select(F.col("delivery").cast("int").alias("delivery"), "book_id", "old_source_book_id",
                    F.col("source_book_id").alias("new_source_book_id")))


def rating_drift_by_delivery(fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivery: stored ratings it raised, lowered, and the mean change of those it changed.

    Built on ``rating_changes_by_delivery``; ``mean_change`` is exact and
    rounded half away from zero to two places.  Deliveries that changed
    nothing are absent.
    """
    changes = rating_changes_by_delivery(fact, lines)
    delta = F.col("new_rating").cast("long") - F.col("old_rating").cast("long")
    return (changes.groupBy("delivery").agg(
        F.count_if(delta > 0).alias("raised"),
        F.count_if(delta < 0).alias("lowered"),
        F.sum(delta).alias("_sum"),
        F.count(F.lit(1)).alias("_n"))
        .select("delivery", "raised", "lowered",
                scaled_to_decimal(half_up_div(F.col("_sum") * 100, F.col("_n")), 2, 4).alias("mean_change"))
        .orderBy("delivery"))
