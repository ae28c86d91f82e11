"""Approximate summaries of delivered and stored ratings.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``): each
partition builds a fixed-size sketch per group and only sketches are
shuffled, so a book rated by a third of all users costs one sketch per
partition instead of a shuffle of its (book, user) pairs.  Quantiles use
``percentile_approx`` (a Greenwald-Khanna summary merged across partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import is_valid_rating_line

# Relative standard errors of the sketches.  The global count uses 2^15
# registers (about 0.6% standard error, so a 2% bound is 3.5 standard
# errors); the per-book counts use 2^12 registers (about 1.6%), small enough
# to keep one sketch per book cheap.
GLOBAL_DISTINCT_RSD = 0.0075
# Sketches of 2^12 registers; a book with few raters has one of a few bytes.
PER_GROUP_SKETCH_BITS = 12

BOOK_MEAN_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
# percentile_approx accuracy: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10000

HEAVY_SHARE = 0.01


def approx_distinct_users(lines: DataFrame, rsd: float = GLOBAL_DISTINCT_RSD) -> DataFrame:
    """One row: estimated number of distinct non-NULL user ids."""
    return lines.agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"))


def approx_distinct_raters_per_book(lines: DataFrame, sketch_bits: int = PER_GROUP_SKETCH_BITS) -> DataFrame:
    """Per book id: estimated distinct users over lines with both ids present."""
    present = lines.where(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
    sketch = F.hll_sketch_agg("user_id", sketch_bits)
    return present.groupBy("book_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_users"))


def approx_book_mean_quantiles(fact: DataFrame, quantiles=BOOK_MEAN_QUANTILES,
                               accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of the per-book mean fact rating: ``quantile, value``."""
    means = fact.groupBy("book_id").agg(F.avg(F.col("rating").cast("double")).alias("mean"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    values = means.agg(F.percentile_approx("mean", qs, accuracy).alias("values"))
    return values.select(F.inline(F.arrays_zip(qs.alias("quantile"), F.col("values").alias("value"))))


def heavy_books(lines: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Book ids holding at least ``share`` of valid lines, with their line counts as ``est_lines``.

    Counts per book are exact (map-side combined, one row per book after the
    shuffle), so the estimate has no error; the threshold needs the total
    number of valid lines, taken as one scalar first.
    """
    valid = lines.where(is_valid_rating_line())
    total = valid.count()
    per_book = valid.groupBy("book_id").agg(F.count(F.lit(1)).alias("lines"))
    return (per_book.where(F.col("lines") >= F.lit(share * total))
            .select("book_id", F.col("lines").cast("double").alias("est_lines")))
