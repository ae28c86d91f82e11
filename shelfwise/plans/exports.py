"""Named jobs that write the warehouse's tables for other systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import new_work_dir
from shelfwise.sources.bulk_files import csv_record, read_bulk_files, write_bulk_files
from shelfwise.sources.tables import dim_books, fact_ratings


def write_bulk_load_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dimension and the fact as CSV files for a database's bulk loader; return the records read back from them.

    The files of each table stand in a folder of its name, ``books`` and ``fact_rating``.
    """
    folder = new_work_dir(spark, "bulk-load")
    records = []
    for name, table in (("books", dim_books(spark, tables_dir)), ("fact_rating", fact_ratings(spark, tables_dir))):
        write_bulk_files(table, f"{folder}/{name}")
        written = read_bulk_files(spark, f"{folder}/{name}", table.schema)
        records.append(written.select(F.lit(name).alias("table_name"), csv_record(table.schema).alias("record")))
    return records[0].unionByName(records[1])


WRITE_BULK_LOAD_FILES_SQL = """
SELECT 'fact_rating' AS table_name, concat(user_id, ',', book_id, ',', rating) AS record FROM fact_ratings
UNION ALL
SELECT 'books', concat(
    source_book_id, ',', book_id, ',', goodreads_book_id, ',', best_book_id, ',', work_id, ',', books_count, ',',
    '"' || replace(isbn, '"', '""') || '"', ',', '"' || replace(isbn13, '"', '""') || '"', ',',
    '"' || replace(authors, '"', '""') || '"', ',', original_publication_year, ',',
    '"' || replace(original_title, '"', '""') || '"', ',', '"' || replace(title, '"', '""') || '"', ',',
    '"' || replace(language_code, '"', '""') || '"', ',', average_rating, ',', ratings_count, ',',
    work_ratings_count, ',', work_text_reviews_count) FROM dim_books
"""
