"""Read the warehouse's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:


    """Where table ``name`` lies under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table (``<tables_dir>/<name>.parquet``) with its declared schema.

    Declaring the schema skips footer inference; filters and column choices
    made later are pushed into the Parquet scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def dim_books(spark: SparkSession, tables_dir: str) -> DataFrame:


    """The book dimension."""
    return read_table(spark, tables_dir, "dim_books")


def fact_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:


    """The rating fact."""
    return read_table(spark, tables_dir, "fact_ratings")


def rating_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:


    """Delivered rating lines."""
    return read_table(spark, tables_dir, "rating_deliveries")


def book_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:


    """Delivered catalogue lines."""
    return read_table(spark, tables_dir, "book_deliveries")
