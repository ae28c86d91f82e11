"""Authors of a book, one by one, from the catalogue's comma-separated text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _entry(text: Column) -> Column:
    """Name, its lower-case form and the role of one entry such as ``Ann Reed (Translator)``."""
    entry = F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))
    has_role = F.endswith(entry, F.lit(")")) & F.contains(entry, F.lit("("))
    after = F.substring_index(entry, "(", -1)
    name = F.when(has_role, F.trim(F.left(entry, F.length(entry) - F.length(after) - 1))).otherwise(entry)
    role = F.when(has_role, F.nullif(F.trim(F.left(after, F.length(after) - 1)), F.lit("")))
    return F.struct(name.alias("name"), F.lower(name).alias("author"), role.alias("role"))


def book_authors(books: DataFrame) -> DataFrame:
    """``book_id, position, author, name, role``: one row per named entry of ``authors``.

    ``position`` counts a book's named entries from 1, ``author`` is the name in lower
    case and ``name`` the spelling found.  NULL or blank authors give no rows.
    """
    entries = F.filter(F.transform(F.split("authors", ","), _entry), lambda e: e["name"] != "")
    return books.select("book_id", F.posexplode(entries).alias("_place", "_entry")).select(
        "book_id", (F.col("_place") + 1).alias("position"), "_entry.author", "_entry.name", "_entry.role")


def author_table(links: DataFrame) -> DataFrame:
    """``author, name``: every author once, with one of the spellings found."""
    return links.groupBy("author").agg(F.min("name").alias("name"))
