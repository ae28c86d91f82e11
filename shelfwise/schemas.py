"""Schemas of the warehouse tables and of the files that feed them."""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

RATING_DECIMAL = DecimalType(3, 2)


def _fields(spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


# Columns of a catalogue file line, in file order (``id`` is the file's own book number).
CATALOG_FILE_COLUMNS = (
    ("id", LongType()),
    ("book_id", LongType()),
    ("goodreads_book_id", LongType()),
    ("best_book_id", LongType()),
    ("work_id", LongType()),
    ("books_count", LongType()),
    ("isbn", StringType()),
    ("isbn13", StringType()),
    ("authors", StringType()),
    ("original_publication_year", LongType()),
    ("original_title", StringType()),
    ("title", StringType()),
    ("language_code", StringType()),
    ("average_rating", DoubleType()),
    ("ratings_count", LongType()),
    ("work_ratings_count", LongType()),
    ("work_text_reviews_count", LongType()),
)

# Catalogue columns a file may lack; they load as NULL.
OPTIONAL_CATALOG_COLUMNS = ("goodreads_book_id",)

BOOK_DELIVERIES = _fields(CATALOG_FILE_COLUMNS + (("delivery", IntegerType()), ("line_no", LongType())))

# The book dimension: the file columns with ``id`` renamed to ``source_book_id``
# and the mean stored as decimal(3,2).
DIM_BOOKS = _fields(
    (("source_book_id", LongType()),)
    + tuple((n, RATING_DECIMAL if n == "average_rating" else t)
            for n, t in CATALOG_FILE_COLUMNS if n != "id")
)
DIM_BOOK_COLUMNS = tuple(DIM_BOOKS.fieldNames())

# Staged catalogue lines: the dimension's columns plus where the line came from.
STAGED_CATALOG = _fields(
    (("delivery", IntegerType()), ("line_no", LongType()))
    + tuple((f.name, f.dataType) for f in DIM_BOOKS.fields)
)

FACT_RATINGS = _fields((("user_id", LongType()), ("book_id", LongType()), ("rating", ShortType())))
FACT_KEY = ("user_id", "book_id")

RATING_DELIVERIES = _fields((
    ("user_id", LongType()),
    ("book_id", LongType()),
    ("rating", IntegerType()),
    ("delivery", IntegerType()),
))

# Columns of a ratings file.
RATINGS_FILE_COLUMNS = (("user_id", LongType()), ("book_id", LongType()), ("rating", IntegerType()))

TABLE_SCHEMAS = {
    "book_deliveries": BOOK_DELIVERIES,
    "dim_books": DIM_BOOKS,
    "fact_ratings": FACT_RATINGS,
    "rating_deliveries": RATING_DELIVERIES,
}
