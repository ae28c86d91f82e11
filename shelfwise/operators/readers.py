"""Books that share readers, and ratings that follow a renumbered book."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.merge import dealt_by_pair, dedupe_max

# More pairs of books than this, one for each reader of both, are counted in more tasks.
PAIRS_A_TASK = 2_000_000


def similar_books(fact: DataFrame, books: DataFrame, k: int = 10) -> DataFrame:
    """For each rated catalogue book the ``k`` others that share most of its readers.

    ``similarity`` is the number of common readers divided by the readers of either
    book; ties go to the smaller id.  Pairs are formed per reader, so no reader
    gives more of them than the catalogue has pairs, and are dealt out by pair before
    they are counted and by book before they are ranked, so that a task holds no more of
    them the more ratings there are.
    """
    ids = books.select(F.col("source_book_id").alias("book_id")).distinct()
    read = dealt_by_pair(fact.join(ids, "book_id", "left_semi").select("user_id", "book_id")).distinct()
    readers = read.groupBy("book_id").agg(F.count(F.lit(1)).alias("readers"))
    ratings, n = (v or 0 for v in read.groupBy("user_id").count().agg(F.sum("count"), F.sum(F.expr("count * (count - 1) div 2"))).first())
    least = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Pairs carry their books' readers along, as joining these to the pairs would move and sort all pairs again.
    counted = read.join(readers, "book_id")
    if ratings > PAIRS_A_TASK:
        counted = counted.repartition(max(least, ratings // PAIRS_A_TASK), "user_id")
    one, other = (counted.select("user_id", F.col("book_id").alias(x), F.col("readers").alias(f"readers_{x}")) for x in "ab")
    pairs = one.join(other, "user_id").where("a < b").drop("user_id")
    if n > PAIRS_A_TASK:
        pairs = pairs.repartition(max(least, n // PAIRS_A_TASK), "a", "b")
    common = pairs.groupBy("a", "b", "readers_a", "readers_b").agg(F.count(F.lit(1)).alias("common_readers")).withColumn(
        "either", F.expr("readers_a + readers_b - common_readers"))
    sides = F.array(F.struct(F.col("a").alias("source_book_id"), F.col("b").alias("similar_source_book_id")),
                    F.struct(F.col("b").alias("source_book_id"), F.col("a").alias("similar_source_book_id")))
    both = common.select("common_readers", "either", F.inline(sides))
    if n > PAIRS_A_TASK:
        both = both.repartition(max(least, 2 * n // PAIRS_A_TASK), "source_book_id")
    order = Window.partitionBy("source_book_id").orderBy(F.desc("similarity"), "similar_source_book_id")
    return both.withColumn("similarity", F.col("common_readers") / F.col("either")).withColumn("similar_rank", F.row_number().over(order)).where(F.col("similar_rank") <= k).select(
        "source_book_id", "similar_rank", "similar_source_book_id", "common_readers", "similarity")


def renumbered_ids(lines: DataFrame) -> DataFrame:
    """``book_id, new_book_id``: file ids that a catalogue delivery replaced, and what by.

    ``lines`` holds accepted lines with ``delivery, book_id, id``.  A book's id in its
    latest delivery replaces its earlier ones; NULL ids don't count.  An old id
    that was given to several books says nothing about which one was meant, so it stays.
    """
    given = lines.where("id is not null").groupBy("book_id", "id").agg(F.max("delivery").alias("delivery"))
    latest = given.groupBy("book_id").agg(F.max_by("id", "delivery").alias("new_book_id"))
    single = given.groupBy("id").agg(F.count(F.lit(1)).alias("_books"), F.first("book_id").alias("book_id")).where("_books = 1")
    return single.join(latest, "book_id").where("id <> new_book_id").select(F.col("id").alias("book_id"), "new_book_id")


def move_ratings(fact: DataFrame, moves: DataFrame) -> DataFrame:
    """The fact with every ``book_id`` in ``moves`` replaced; of ratings that meet, the highest stays."""
    moved = fact.join(moves, "book_id", "left").select(
        "user_id", F.coalesce("new_book_id", "book_id").alias("book_id"), "rating")
    return dedupe_max(moved)
