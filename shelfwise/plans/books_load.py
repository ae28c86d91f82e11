"""The catalogue loads: the full delivery load and the ten-line trial load.

Full load, for every catalogue delivery not yet published, in ascending order:

1. write the delivery's lines to a new staging table in the dimension's
   shape (file id renamed, missing-value tokens as NULL);
2. reject the delivery when a ``book_id`` is NULL or on more than one line:
   the load stops there, names the delivery, and publishes nothing for it;
3. otherwise merge: new books are inserted whole, known books only take the
   line's ``source_book_id`` (a NULL overwrites), nothing is deleted;
4. write the new dimension, check it (present and unique ``book_id``) and publish it.

Trial load: the ten lines of delivery 1 with the smallest line numbers are
appended without staging and without source ids; it fails, writing nothing,
when one of their ids is NULL, repeated or already in the dimension.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import stage_catalog_lines
from shelfwise.operators.constraints import constraint_violations, enforce
from shelfwise.operators.merge import upsert_columns
from shelfwise.plans.ratings_load import pending_deliveries
from shelfwise.schemas import DIM_BOOK_COLUMNS
from shelfwise.sources.warehouse import Warehouse

REPORT_COLUMNS = ("delivery int, lines_staged long, accepted boolean, new_books long, "
                  "matched_books long, books_after long")

SAMPLE_DELIVERY = 1
SAMPLE_LINES = 10


class DeliveryRejected(RuntimeError):
    """A catalogue delivery with a NULL or repeated ``book_id``."""

    def __init__(self, delivery: int, violations: dict[str, int]):
        self.delivery = delivery
        self.violations = violations
        super().__init__(f"catalogue delivery {delivery} rejected: {violations}")


@dataclass
class BooksLoad:
    """Result of a catalogue load: the dimension, the per-delivery report and the rejection, if any."""
    dimension: DataFrame
    report: DataFrame
    rejected: DeliveryRejected | None


def _delivery_keys(staged: DataFrame, current: DataFrame) -> dict[str, int]:
    """One pass over a staged delivery's keys: lines, NULL and repeated ids, new and known books."""
    known = current.select("book_id").distinct().withColumn("_known", F.lit(True))
    per_key = staged.groupBy("book_id").agg(F.count(F.lit(1)).alias("_lines")).join(known, "book_id", "left")
    present = F.col("book_id").isNotNull()
    row = per_key.agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum(F.when(~present, F.col("_lines"))), F.lit(0)).alias("book_id_not_null"),
        F.count_if(present & (F.col("_lines") > 1)).alias("unique_book_id"),
        F.count_if(present & F.col("_known").isNull()).alias("new"),
        F.count_if(present & F.col("_known").isNotNull()).alias("matched")).first()
    return {k: int(row[k]) for k in ("lines", "book_id_not_null", "unique_book_id", "new", "matched")}


def load_books(warehouse: Warehouse, lines: DataFrame, raise_on_reject: bool = True) -> BooksLoad:
    """Load every pending catalogue delivery in ``lines`` into the book dimension."""
    spark = warehouse.spark
    warehouse.create()
    report, rejected = [], None
    for delivery in pending_deliveries(lines, warehouse.published_deliveries("books")):
        staged = warehouse.stage("books_stg", stage_catalog_lines(lines.where(F.col("delivery") == delivery)))
        current = warehouse.current("books")
        keys = _delivery_keys(staged, current)
        violations = {rule: keys[rule] for rule in ("book_id_not_null", "unique_book_id")}
        if any(violations.values()):
            report.append((delivery, keys["lines"], False, 0, 0, current.count()))
            rejected = DeliveryRejected(delivery, violations)
            break
        new, matched = keys["new"], keys["matched"]
        merged = upsert_columns(current, staged.select(*DIM_BOOK_COLUMNS))
        rows = warehouse.publish("books", merged, [delivery], key=("book_id",), not_null=("book_id",))
        report.append((delivery, keys["lines"], True, new, matched, rows))
    result = BooksLoad(dimension=warehouse.current("books"),
                       report=spark.createDataFrame(report, REPORT_COLUMNS), rejected=rejected)
    if rejected is not None and raise_on_reject:
        raise rejected
    return result


def sample_lines(lines: DataFrame, delivery: int = SAMPLE_DELIVERY, n: int = SAMPLE_LINES) -> DataFrame:
    """The ``n`` lines of a delivery with the smallest line numbers, as dimension rows without source ids."""
    first = lines.where(F.col("delivery") == delivery).orderBy(F.col("line_no").asc_nulls_last()).limit(n)
    staged = stage_catalog_lines(first, keep_origin=False)
    return staged.withColumn("source_book_id", F.lit(None).cast("long")).select(*DIM_BOOK_COLUMNS)


def load_books_sample(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append the trial lines to the dimension in a new table; return the published dimension."""
    warehouse.create()
    current = warehouse.current("books")
    trial = sample_lines(lines)
    existing = current.select("book_id").distinct().withColumn("_exists", F.lit(True))
    checked = trial.join(existing, "book_id", "left")
    enforce(constraint_violations(checked, not_null=("book_id",),
                                  checks={"book_id_is_new": F.col("_exists").isNull()},
                                  unique=("book_id",), unique_name="unique_book_id"), "books")
    warehouse.publish("books", current.unionByName(trial), [], key=("book_id",), not_null=("book_id",))
    return warehouse.current("books")
