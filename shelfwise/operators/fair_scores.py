"""Book scores that allow for how harshly or generously each reader rates.

A rating is taken as the mean of all ratings plus a value of its book plus a value of
its user.  The values are those with the least squared error, where ``penalty`` times
their squares counts as error too, so that books and users with few ratings stay near 0.

With the users' values expressed through the books', one linear equation per book is
left.  Conjugate gradients solve these equations: each step sends the books' current
direction to their readers and back, which takes two joins and two sums over the fact
and never a table of all pairs of books.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.exact import mean_hundredths, scaled_to_decimal
from shelfwise.session import new_work_dir

PENALTY = 5.0
TOLERANCE = 1e-5
MOST_STEPS = 1000


def _through_readers(ratings: DataFrame, value: Column, penalty: float) -> DataFrame:
    """``book_id, back, pull``: for each book the sum over its ratings of what its users' values would be.

    A user's value is the sum of ``value`` over the user's ratings, shrunk by
    ``penalty``.  ``pull`` is the part of ``back`` that a value of 1 of the book alone
    brings, if no user rated it twice.
    """
    shrink = F.count(F.lit(1)) + F.lit(penalty)
    users = ratings.groupBy("user_id").agg((F.sum(value) / shrink).alias("back"), (1 / shrink).alias("pull"))
    return ratings.select("user_id", "book_id").join(users, "user_id").groupBy("book_id").agg(
        F.sum("back").alias("back"), F.sum("pull").alias("pull"))


def fair_scores(fact: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """``book_id, ratings_count, avg_rating, fair_score`` of every rated book; ``penalty`` must be positive.

    ``fair_score`` is the overall mean plus the book's value, at most ``tolerance`` away
    from the exact solution.  Rows with a NULL are left out; a repeated row counts each time.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    spark = fact.sparkSession
    folder = new_work_dir(spark, "fair-scores")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    ratings = fact.select("user_id", "book_id", "rating").dropna()
    mean = ratings.agg(F.sum(F.col("rating").cast("long")) / F.count(F.lit(1))).first()[0]
    above = F.col("rating") - F.lit(mean)
    books = ratings.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n"), mean_hundredths(F.col("rating")).alias("average"), F.sum(above).alias("above"))

    # solved: values so far; rest: what the equations still miss; weight: their diagonal, which sets the scale of a step.
    state = saved(books.join(_through_readers(ratings, above, penalty), "book_id").select(
        "book_id", "n", "average", (F.col("n") + penalty - F.col("pull")).alias("weight"), F.lit(0.0).alias("solved"),
        (F.col("above") - F.col("back")).alias("rest"), F.lit(0.0).alias("direction")), "start")
    scaled_rest = F.sum(F.col("rest") * F.col("rest") / F.col("weight"))
    missing, size = state.agg(F.sum(F.col("rest") ** 2), scaled_rest).first()
    turn = 0.0
    # No equation stretches a value by less than the penalty, so this bounds every book's error.
    for step in range(MOST_STEPS):
        if math.sqrt(missing or 0.0) <= tolerance * penalty:
            break
        aimed = state.withColumn("direction", F.col("rest") / F.col("weight") + F.lit(turn) * F.col("direction"))
        sent = ratings.select("user_id", "book_id").join(aimed.select("book_id", "direction"), "book_id")
        returned = _through_readers(sent, F.col("direction"), penalty).select("book_id", "back")
        moved = saved(aimed.join(returned, "book_id").withColumn(
            "change", (F.col("n") + penalty) * F.col("direction") - F.col("back")).drop("back"), f"step-{step}")
        length = size / moved.agg(F.sum(F.col("direction") * F.col("change"))).first()[0]
        state = (moved.withColumn("solved", F.col("solved") + F.lit(length) * F.col("direction"))
                 .withColumn("rest", F.col("rest") - F.lit(length) * F.col("change")).drop("change"))
        missing, new_size = state.agg(F.sum(F.col("rest") ** 2), scaled_rest).first()
        turn, size = new_size / size, new_size
    else:
        raise RuntimeError(f"book scores did not settle within {MOST_STEPS} steps")
    return state.select("book_id", F.col("n").alias("ratings_count"), scaled_to_decimal(F.col("average"), 2, 4).alias("avg_rating"),
                        (F.lit(mean) + F.col("solved")).alias("fair_score"))
