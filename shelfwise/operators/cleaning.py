"""Cleaning and staging of delivered lines.

Rating lines: a line is valid when user, book and rating are all present and
the rating lies in 1..5.  Drops are counted in order: a line with a NULL is a
NULL drop even if its rating is also out of range.

Catalogue lines: the file id becomes ``source_book_id``, the six text
columns turn missing-value tokens into NULL (exact match, no trimming) and
the mean becomes decimal(3,2).  Nothing here shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shelfwise.functions.text import CATALOG_TEXT_COLUMNS, missing_to_null
from shelfwise.schemas import DIM_BOOK_COLUMNS, RATING_DECIMAL

RATING_MIN = 1
RATING_MAX = 5
RATING_COLUMNS = ("user_id", "book_id", "rating")
NULL_REASON = "null"
RANGE_REASON = "out_of_range"


def any_null(columns) -> Column:


    """True when any of the named columns is NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def drop_reason(lo: int = RATING_MIN, hi: int = RATING_MAX) -> Column:
    """'null', 'out_of_range' or NULL (valid) for a rating line."""
    rating = F.col("rating")
    return (F.when(any_null(RATING_COLUMNS), F.lit(NULL_REASON))
            .when(~rating.between(lo, hi), F.lit(RANGE_REASON)))


def is_valid_rating_line(lo: int = RATING_MIN, hi: int = RATING_MAX) -> Column:


    """True for a rating line with user, book and rating present and the rating in range."""
    return ~any_null(RATING_COLUMNS) & F.col("rating").between(lo, hi)


def drop_null_rows(df: DataFrame, columns=RATING_COLUMNS) -> DataFrame:


    """Rows with none of ``columns`` NULL."""
    return df.dropna(how="any", subset=list(columns))


def filter_range(df: DataFrame, column: str = "rating", lo: int = RATING_MIN, hi: int = RATING_MAX) -> DataFrame:


    """Rows whose ``column`` lies in ``lo..hi`` inclusive (NULL is dropped)."""
    return df.where(F.col(column).between(lo, hi))


def cast_columns(df: DataFrame, types: dict[str, DataType | str]) -> DataFrame:
    """Cast the named columns; under ANSI mode an overflowing value fails the job."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def stage_rating_lines(lines: DataFrame) -> DataFrame:
    """Valid rating lines typed for the fact: ``delivery, user_id, book_id, rating smallint``.

    Repeated lines stay; collapsing pairs is the merge's job.
    """
    valid = filter_range(drop_null_rows(lines))
    return cast_columns(valid, {"user_id": "long", "book_id": "long", "rating": "smallint"}).select(
        "delivery", "user_id", "book_id", "rating")


def rejected_rating_lines(lines: DataFrame) -> DataFrame:
    """Dropped rating lines with their values and ``reason`` ('null' or 'out_of_range')."""
    return (lines.select("delivery", "user_id", "book_id", "rating", drop_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def rating_load_counts(lines: DataFrame, by=("delivery",)) -> DataFrame:
    """Per group: lines read, NULL drops, range drops and lines staged (read = staged + drops)."""
    reason = drop_reason()
    return lines.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(reason == NULL_REASON).alias("dropped_nulls"),
        F.count_if(reason == RANGE_REASON).alias("dropped_out_of_range"),
        F.count_if(reason.isNull()).alias("rows_staged"))


def add_missing_columns(df: DataFrame, optional: dict[str, DataType | str]) -> DataFrame:
    """Add each absent optional column as a typed NULL; keep it when present."""
    missing = {c: F.lit(None).cast(t) for c, t in optional.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns (old name to new name); names not present are ignored."""
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in df.columns})


def project_columns(df: DataFrame, columns) -> DataFrame:
    """Keep the listed columns in order; a missing one is an error."""
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise ValueError(f"missing required columns: {', '.join(absent)}")
    return df.select(*columns)


def normalize_text(df: DataFrame, columns=CATALOG_TEXT_COLUMNS) -> DataFrame:
    """Missing-value tokens become NULL; other text is kept exactly (no trimming or case change)."""
    return df.withColumns({c: missing_to_null(F.col(c)) for c in columns if c in df.columns})


def stage_catalog_lines(lines: DataFrame, keep_origin: bool = True) -> DataFrame:
    """Catalogue lines in the dimension's shape (plus ``delivery, line_no`` when kept).

    ``id`` becomes ``source_book_id``; an absent ``goodreads_book_id`` loads
    as NULL; ``average_rating`` becomes decimal(3,2), rounded half up.
    """
    df = add_missing_columns(lines, {"goodreads_book_id": "long"})
    df = rename_columns(df, {"id": "source_book_id"})
    df = normalize_text(df)
    df = df.withColumn("average_rating", F.col("average_rating").cast(RATING_DECIMAL))
    origin = [c for c in ("delivery", "line_no") if keep_origin and c in df.columns]
    return project_columns(df, origin + list(DIM_BOOK_COLUMNS))
