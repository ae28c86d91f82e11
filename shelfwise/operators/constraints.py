"""Table constraints checked before a table is published.

Parquet tables enforce neither NOT NULL, CHECK nor keys, so every load
counts violations itself and refuses to publish when any count is above
zero.  All rules are counted in one pass: a single aggregation by the key
(with map-side partial aggregation), then one global aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.merge import dealt_by_pair
from shelfwise.schemas import FACT_KEY


class ConstraintViolation(RuntimeError):
    """Raised when a table about to be published breaks one of its rules."""

    def __init__(self, table: str, violations: dict[str, int]):
        self.table = table
        self.violations = violations
        broken = ", ".join(f"{rule}={n}" for rule, n in violations.items() if n)
        super().__init__(f"{table}: constraint violations: {broken}")


def constraint_violations(df: DataFrame, not_null=(), checks: dict[str, Column] | None = None,
                          unique=(), unique_name: str | None = None) -> DataFrame:
    """One row per rule: ``rule`` and ``violations``.

    * ``<col>_not_null``: rows where the column is NULL.
    * each ``checks`` entry: rows where the predicate is false (NULL passes,
      as in a SQL CHECK).
    * ``unique_name``: key values, all parts non-NULL, on more than one row.
    """
    checks = checks or {}
    unique = tuple(unique)
    partial = [F.count_if(F.col(c).isNull()).alias(f"_nn_{c}") for c in not_null]
    partial += [F.count_if(~pred).alias(f"_ck_{i}") for i, pred in enumerate(checks.values())]
    if unique:
        grouped = df.groupBy(*unique).agg(F.count(F.lit(1)).alias("_rows"), *partial)
        key_present = F.lit(True)
        for c in unique:
            key_present = key_present & F.col(c).isNotNull()
        finals = [F.sum(f"_nn_{c}").alias(f"_nn_{c}") for c in not_null]
        finals += [F.sum(f"_ck_{i}").alias(f"_ck_{i}") for i in range(len(checks))]
        finals.append(F.count_if(key_present & (F.col("_rows") > 1)).alias("_uq"))
        totals = grouped.agg(*finals)
    else:
        totals = df.agg(*partial)
    rules = [(f"{c}_not_null", f"_nn_{c}") for c in not_null]
    rules += [(name, f"_ck_{i}") for i, name in enumerate(checks)]
    if unique:
        rules.append((unique_name or "unique_" + "_".join(unique), "_uq"))
    entries = F.array(*[F.struct(F.lit(name).alias("rule"),
                                 F.coalesce(F.col(col), F.lit(0)).cast("long").alias("violations"))
                        for name, col in rules])
    return totals.select(F.inline(entries))


def fact_violations(df: DataFrame, dealt: bool = False) -> DataFrame:
    """The rating fact's rules: three NOT NULLs, rating 1..5 and a unique (user_id, book_id).

    ``dealt`` says that ``df`` is bucketed by pair, so that it is checked where it lies.
    """
    return constraint_violations(
        df if dealt else dealt_by_pair(df),
        not_null=("user_id", "book_id", "rating"),
        checks={"rating_between_1_and_5": F.col("rating").between(1, 5)},
        unique=FACT_KEY,
        unique_name="unique_user_book")


VALIDATE_FACT_CONSTRAINTS_SQL = """
SELECT 'user_id_not_null' AS rule, COUNT(*) FILTER (WHERE user_id IS NULL) AS violations FROM rating_deliveries
UNION ALL SELECT 'book_id_not_null', COUNT(*) FILTER (WHERE book_id IS NULL) FROM rating_deliveries
UNION ALL SELECT 'rating_not_null', COUNT(*) FILTER (WHERE rating IS NULL) FROM rating_deliveries
UNION ALL SELECT 'rating_between_1_and_5', COUNT(*) FILTER (WHERE rating < 1 OR rating > 5) FROM rating_deliveries
UNION ALL SELECT 'unique_user_book', COUNT(*) FROM (
  SELECT user_id, book_id FROM rating_deliveries
  WHERE user_id IS NOT NULL AND book_id IS NOT NULL
  GROUP BY user_id, book_id HAVING COUNT(*) > 1)
"""


def book_violations(df: DataFrame) -> DataFrame:
    """The dimension's rules: a present, unique ``book_id``."""
    return constraint_violations(df, not_null=("book_id",), unique=("book_id",),
                                 unique_name="unique_book_id")


def enforce(violations: DataFrame, table: str) -> dict[str, int]:
    """Raise ``ConstraintViolation`` when any rule has violations; return the counts.

    The violation table has one row per rule, so collecting it is cheap.
    """
    counts = {row["rule"]: int(row["violations"]) for row in violations.collect()}
    if any(counts.values()):
        raise ConstraintViolation(table, counts)
    return counts
