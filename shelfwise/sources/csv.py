"""Typed CSV readers for catalogue and ratings files.

Files are read by header name, never by position, so a file with reordered
or extra columns loads correctly; every field is read as text and then
converted with checks:

* a field equal to a missing-value token (``NA``, ``N/A``, ``null``, ``nan``,
  ``NULL``, ``#N/A``, ``None``, ``n/a`` or empty) becomes NULL;
* integer columns accept ``2008`` and ``2008.0``; a non-zero fraction or a
  non-number fails the read instead of being truncated or nulled;
* text columns are kept exactly (leading zeros of ISBNs survive).

Catalogue files may hold quoted line breaks, so they are read with
``multiLine``, which reads each file in one task; deliveries are therefore
best written as many files rather than one large one.
"""

from __future__ import annotations

import csv as pycsv
import io

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from shelfwise.functions.text import missing_to_null
from shelfwise.sources.files import child_dirs, data_files, first_file, first_line
from shelfwise.schemas import CATALOG_FILE_COLUMNS, OPTIONAL_CATALOG_COLUMNS, RATINGS_FILE_COLUMNS

_INTEGRAL = (LongType, IntegerType, ShortType)
_WIDE = DecimalType(38, 6)
# Texts that are numbers: plain ones, and those that also are whole.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_WHOLE = r"^\s*[+-]?\d+(\.0*)?\s*$"


class CsvSchemaError(ValueError):
    """A CSV file lacks a required column."""


def _parse(text: Column, name: str, dtype: DataType) -> Column:
    """Convert one text field to ``dtype``, failing the job on values that do not fit."""
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, _INTEGRAL):
        number = text.try_cast(_WIDE)
        whole = number.try_cast(dtype)
        bad = text.isNotNull() & (~text.rlike(_WHOLE) | whole.isNull())
        return F.when(bad, F.raise_error(F.concat(F.lit(f"CSV column {name}: not an integer: "), text))) \
            .otherwise(whole)
    if isinstance(dtype, (DoubleType, DecimalType)):
        number = text.try_cast(dtype)
        bad = text.isNotNull() & (~text.rlike(_NUMBER) | number.isNull())
        return F.when(bad, F.raise_error(F.concat(F.lit(f"CSV column {name}: not a number: "), text))) \
            .otherwise(number)
    return text.cast(dtype)


def _inputs(spark: SparkSession, path: str | list[str]) -> list[str]:
    """Each given path, or its sub-folders (such as ``delivery=N``) and the files beside them when it has any."""
    paths = [path] if isinstance(path, str) else list(path)
    out = []
    for p in paths:
        folders = child_dirs(spark, p)
        out.extend(folders + data_files(spark, p) if folders else [p])
    return out


def _reader(spark: SparkSession, multi_line: bool):
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
            .option("mode", "FAILFAST").option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def _header_groups(spark: SparkSession, sources: list[str]) -> dict[tuple[str, ...], list[str]]:
    """Input folders grouped by the header of their first file with content (one small read each)."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for source in sources:
        first = first_file(spark, source)
        line = first_line(spark, first) if first else None
        if line is None:
            continue
        header = tuple(next(pycsv.reader(io.StringIO(line.lstrip("\ufeff")))))
        groups.setdefault(header, []).append(source)
    return groups


def read_csv_typed(spark: SparkSession, path: str | list[str], columns, optional=(), multi_line: bool = False,
                   keep_path: bool = False) -> DataFrame:
    """Read headed CSV files into ``columns`` (name, type pairs), matching by header name.

    Inputs (each given path, and each sub-folder of it such as
    ``delivery=N``) may order their columns differently: inputs are grouped
    by header and each group is read in one pass, so the number of reads
    follows the number of distinct headers, not of folders.  Inside a group
    Spark checks every file's header against the group's (``enforceSchema``
    off), so a file with another column order fails the read instead of
    loading swapped values.  Columns in ``optional`` may be absent and load
    as NULL; any other absent column raises ``CsvSchemaError``.  Extra
    columns are dropped.  With ``keep_path`` a ``_file`` column holds each
    line's file path.
    """
    parts = []
    for header, sources in _header_groups(spark, _inputs(spark, path)).items():
        present = set(header)
        missing = [n for n, _ in columns if n not in present and n not in optional]
        if missing:
            raise CsvSchemaError(f"CSV files at {sources[0]} lack required columns: {', '.join(missing)}")
        schema = StructType([StructField(n, StringType(), True) for n in header])
        raw = _reader(spark, multi_line).schema(schema).option("enforceSchema", False).csv(sources)
        out = []
        for name, dtype in columns:
            if name in present:
                out.append(_parse(missing_to_null(F.col(f"`{name}`")), name, dtype).alias(name))
            else:
                out.append(F.lit(None).cast(dtype).alias(name))
        if keep_path:
            out.append(F.col("_metadata.file_path").alias("_file"))
        parts.append(raw.select(*out))
    if not parts:
        fields = [StructField(n, t, True) for n, t in columns]
        if keep_path:
            fields.append(StructField("_file", StringType(), True))
        return spark.createDataFrame([], StructType(fields))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


CATALOG_CSV_COLUMNS = CATALOG_FILE_COLUMNS + (("delivery", IntegerType()), ("line_no", LongType()))


def read_catalog_csv(spark: SparkSession, path: str | list[str], with_origin: bool = True) -> DataFrame:
    """Catalogue lines from CSV files: the file columns (plus ``delivery, line_no`` when present)."""
    columns = CATALOG_CSV_COLUMNS if with_origin else CATALOG_FILE_COLUMNS
    return read_csv_typed(spark, path, columns, optional=OPTIONAL_CATALOG_COLUMNS, multi_line=True)


def read_ratings_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Rating lines from CSV files, with ``delivery`` taken from where each file lies.

    The delivery number is read from the file's folder when it is named
    ``delivery=N``, otherwise from the leading digits of the file name
    (``3.csv``).  Both are short anchored matches on per-file metadata.
    """
    lines = read_csv_typed(spark, path, RATINGS_FILE_COLUMNS, keep_path=True)
    folder = F.element_at(F.split(F.col("_file"), "/"), -2)
    from_folder = F.regexp_extract(folder, r"^delivery=(\d+)$", 1)
    from_name = F.regexp_extract(F.element_at(F.split(F.col("_file"), "/"), -1), r"^(\d+)", 1)
    delivery = F.when(from_folder != "", from_folder).when(from_name != "", from_name)
    return lines.select(*[n for n, _ in RATINGS_FILE_COLUMNS], delivery.cast("int").alias("delivery"))


def read_csv_sample(spark: SparkSession, path: str, n: int = 10, columns=None, optional=None,
                    multi_line: bool = True) -> DataFrame:
    """The first ``n`` lines of one CSV file, typed by ``columns``.

    A multi-line read keeps each file in one partition in file order, so the
    limit takes the file's first lines.
    """
    if columns is None:
        columns = CATALOG_FILE_COLUMNS
        optional = OPTIONAL_CATALOG_COLUMNS if optional is None else optional
    return read_csv_typed(spark, path, columns, optional=optional or (), multi_line=multi_line).limit(n)
