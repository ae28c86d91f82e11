"""Bayesian book scores whose prior mean and weight are learned from the ratings themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_work_dir


def fitted_prior(stats: DataFrame) -> tuple[float | None, float | None]:
    """Weight and mean of the prior that fits ``stats``: ``n`` ratings with mean ``x`` and squared deviations ``w`` per book.

    The weight is the variance of ratings within books divided by that of the books'
    true means (method of moments).  It is None if the books don't differ beyond chance, or there is
    too little to tell; the mean is then that of all ratings.
    """
    books, total, squares, stars, within = stats.agg(
        F.count(F.lit(1)), F.sum("n"), F.sum(F.col("n").cast("double") ** 2), F.sum(F.col("n") * F.col("x")), F.sum("w")).first()
    if not books:
        return None, None
    mean = stars / total
    if total == books or books == 1:
        return None, mean
    within /= total - books
    spread = stats.agg(F.sum(F.col("n") * (F.col("x") - F.lit(mean)) ** 2)).first()[0]
    between = (spread - (books - 1) * within) / (total - squares / total)
    if between <= 0:
        return None, mean
    weight = within / between
    share = F.col("n") / (F.col("n") + F.lit(weight))
    return weight, stats.agg(F.sum(share * F.col("x")) / F.sum(share)).first()[0]


def scores_with_fitted_prior(fact: DataFrame, books: DataFrame) -> DataFrame:
    """``book_id, ratings_count, prior_weight, prior_mean, bayesian_score`` of every catalogue book with ratings.

    Ratings reach a book through ``source_book_id``.  Without a prior weight every score is the overall mean.
    """
    n, stars, squares = F.count("rating"), F.sum(F.col("rating").cast("long")), F.sum(F.col("rating").cast("long") ** 2)
    rated = fact.groupBy("book_id").agg(n.alias("n"), (stars / n).alias("x"), (squares - stars * (stars / n)).alias("w"))
    stats = books.select("book_id", "source_book_id").join(rated.withColumnRenamed("book_id", "source_book_id"), "source_book_id")
    path = f"{new_work_dir(fact.sparkSession, 'prior')}/books"
    stats.where("n > 0").write.parquet(path)
    stats = fact.sparkSession.read.schema(stats.schema).parquet(path)
    weight, mean = fitted_prior(stats)
    c, m = F.lit(weight).cast("double"), F.lit(mean).cast("double")
    return stats.select("book_id", F.col("n").alias("ratings_count"), c.alias("prior_weight"), m.alias("prior_mean"),
                        F.coalesce((c * m + F.col("n") * F.col("x")) / (c + F.col("n")), m).alias("bayesian_score"))
