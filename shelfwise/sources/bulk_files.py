"""CSV files that a relational database loads in bulk without losing or changing a value.

Text always stands in double quotes, so an empty text (``""``) and a NULL (nothing)
stay apart; numbers are never quoted.  Each file starts with a line of column names.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def csv_record(schema: StructType) -> Column:
    """The CSV record of a row with these columns, without the line feed that ends it."""
    fields = []
    for field in schema.fields:
        value = F.col(field.name).cast("string")
        if isinstance(field.dataType, StringType):
            value = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        fields.append(F.coalesce(value, F.lit("")))
    return F.concat_ws(",", *fields)


def write_bulk_files(table: DataFrame, path: str) -> None:
    """Write ``table``, of whole-number, decimal and text columns, as UTF-8 CSV files into the new folder ``path``."""
    names = ",".join(table.columns)
    # The lower 33 bits of the id number the rows of a partition, and each partition becomes one file.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    record = csv_record(table.schema)
    table.select(F.when(place == 0, F.concat(F.lit(names + "\n"), record)).otherwise(record).alias("value")).write.option(
        "maxRecordsPerFile", 0).option("lineSep", "\n").mode("errorifexists").text(path)


def read_bulk_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of files that ``write_bulk_files`` wrote; a value that doesn't fit ``schema`` fails the read.

    Records may hold line breaks, so one task reads each file.
    """
    # An unquoted empty field reads as this mark, which no text can equal by chance, and so as NULL.
    null = uuid.uuid4().hex
    return (spark.read.schema(schema).option("header", True).option("multiLine", True).option("lineSep", "\n")
            .option("escape", '"').option("nullValue", null).option("emptyValue", "").option("mode", "FAILFAST").csv(path))
