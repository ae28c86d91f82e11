"""Physical layout of the rating fact for joins and lookups.

The fact is range-partitioned and sorted on (book_id, user_id) before it is
written, so each file holds a contiguous key range and Parquet row-group
statistics let a lookup by book skip almost every file.  Range partitioning on
the pair (not hash bucketing on book_id alone) keeps a book that holds a large
share of all ratings from landing in one oversized file: its rows are split
across several ranges by user.

That order serves lookups by book only: a user's ratings lie in nearly every file.
The interleaved layout cuts books and users into ranges alike and writes the fields of
this grid along a space-filling curve, so a file covers a small range of both, and a
lookup by either id skips most files.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.ranking import global_row_number
from shelfwise.schemas import FACT_RATINGS
from shelfwise.session import new_work_dir
from shelfwise.sources.tables import fact_ratings

LOOKUP_ORDER = ("book_id", "user_id")
CURVE_BITS = 8
ROWS_A_FILE = 10_000_000


def write_clustered(df: DataFrame, path: str, keys=LOOKUP_ORDER, files: int | None = None) -> str:
    """Write ``df`` grouped and ordered by ``keys`` (range partitions, sorted within each file)."""
    ranged = df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)
    ranged.sortWithinPartitions(*keys).write.mode("errorifexists").parquet(path)
    return path


def cluster_facts_for_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact rewritten in (book_id, user_id) order, read back from the new table."""
    path = write_clustered(fact_ratings(spark, tables_dir), f"{new_work_dir(spark, 'layout')}/fact_rating")
    return spark.read.schema(FACT_RATINGS).parquet(path)


CLUSTER_FACTS_FOR_LOOKUP_SQL = "SELECT user_id, book_id, rating FROM fact_ratings"


def write_interleaved(df: DataFrame, path: str, keys=LOOKUP_ORDER, files: int | None = None) -> str:
    """Write ``df`` so that each file covers a small range of every one of ``keys``, which are numbers.

    Each key is cut into up to ``2 ** CURVE_BITS`` ranges of about as many rows; the bits of
    the range numbers in turn give the order of the rows (a Z-order curve).
    """
    steps = 1 << CURVE_BITS
    quantiles = df.approxQuantile(list(keys), [i / steps for i in range(1, steps)], 1 / (4 * steps))
    splits = [[float("-inf"), *sorted({0.0, *q}), float("inf")] for q in quantiles]
    ranges = [f"_range_{k}" for k in keys]
    numbered = Bucketizer(splitsArray=splits, inputCols=[f"_double_{k}" for k in keys], outputCols=ranges, handleInvalid="keep").transform(
        df.select("*", *(F.col(k).cast("double").alias(f"_double_{k}") for k in keys)))
    curve = F.lit(0).cast("long")
    for bit in range(CURVE_BITS + 1):
        for i, name in enumerate(reversed(ranges)):
            own = F.shiftright(F.col(name).cast("int"), bit).bitwiseAND(1).cast("long")
            curve = curve.bitwiseOR(F.shiftleft(own, len(keys) * bit + i))
    order = [F.col("_curve"), *keys]
    placed = numbered.select(*df.columns, curve.alias("_curve"))
    ranged = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    ranged.sortWithinPartitions(*order).drop("_curve").write.mode("errorifexists").parquet(path)
    return path


def files_a_lookup(table: DataFrame, key: str) -> DataFrame:
    """One row: the number of ``files`` of a written table and how many of them the range of ``key`` doesn't rule out for an id, on average."""
    ids = global_row_number(table.select(key).where(F.col(key).isNotNull()).distinct(), [F.col(key)], "place", kind="long")
    ranges = table.groupBy(F.input_file_name().alias("file")).agg(F.min(key).alias("_low"), F.max(key).alias("_high"))
    low = ids.select(F.col(key).alias("_low"), F.col("place").alias("_from"))
    high = ids.select(F.col(key).alias("_high"), F.col("place").alias("_to"))
    covered = ranges.join(low, "_low").join(high, "_high").agg(
        F.count(F.lit(1)).alias("files"), F.sum(F.col("_to") - F.col("_from") + 1).alias("_covered"))
    return covered.select("files", (F.col("_covered") / F.lit(ids.count())).alias("files_a_lookup"))


def compare_fact_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the fact ordered by book and interleaved, and tell how many files a lookup by either id has to open."""
    folder = new_work_dir(spark, "layouts")
    fact = fact_ratings(spark, tables_dir)
    files = max(64, fact.count() // ROWS_A_FILE)
    found = None
    for name, write in (("by_book", write_clustered), ("interleaved", write_interleaved)):
        table = spark.read.schema(FACT_RATINGS).parquet(write(fact, f"{folder}/{name}", files=files))
        for key in LOOKUP_ORDER:
            row = files_a_lookup(table, key).select(F.lit(name).alias("layout"), F.lit(key).alias("lookup_by"), "files", "files_a_lookup")
            found = row if found is None else found.unionByName(row)
    return found
