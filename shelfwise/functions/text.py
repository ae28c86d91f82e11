"""Text expressions: missing-value tokens, first author and chart labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that catalogue files use for a missing value.  A field equal to one of
# these (exact match: no trimming, case-sensitive) is treated as NULL.
MISSING_VALUE_TOKENS = ("NA", "N/A", "null", "nan", "NULL", "#N/A", "None", "n/a", "")

# Catalogue text columns that are normalised on staging.
CATALOG_TEXT_COLUMNS = ("isbn", "isbn13", "authors", "original_title", "title", "language_code")

LABEL_WIDTH = 45


def missing_to_null(col: Column) -> Column:
    """NULL when the text equals a missing-value token, else the text unchanged."""
    text = col.cast("string")
    return F.when(~text.isin(*MISSING_VALUE_TOKENS), text)


def first_author(authors: Column) -> Column:
    """Text before the first comma (all of it without a comma), untrimmed; NULL stays NULL."""
    return F.split_part(authors, F.lit(","), F.lit(1))


def wrap_pattern(width: int) -> str:
    """Java regex for one wrapped line of at most ``width`` characters.

    A line starts at a non-space and is the longest run of at most ``width``
    characters, without a newline, that ends before whitespace or the end of
    the text; a word longer than the width is cut into ``width``-character
    pieces.
    """
    return rf"\S[^\n]{{0,{width - 1}}}(?=\s|\z)|\S{{{width}}}"


def wrap_text(text: Column, width: int = LABEL_WIDTH) -> Column:
    """Greedy word wrap to ``width`` characters, lines joined by a newline."""
    lines = F.regexp_extract_all(text, F.lit(wrap_pattern(width)), F.lit(0))
    return F.when(text.isNotNull(), F.array_join(lines, "\n"))


def book_label(title: Column, authors: Column) -> Column:
    """'Title — First Author'; NULL when the title or the authors are NULL."""
    return F.concat(title, F.lit(" — "), first_author(authors))


def value_label(count: Column, mean: Column) -> Column:
    """Bar annotation such as '100 • 4.12': count, then the two-place mean."""
    return F.concat(count.cast("string"), F.lit(" • "),
                    mean.cast("decimal(38,2)").cast("string"))
