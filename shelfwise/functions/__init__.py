"""Column expressions shared by the operators."""

from shelfwise.functions.exact import (
    bayesian_thousandths,
    half_up_div,
    hundredths_of,
    mean_hundredths,
    scaled_to_decimal,
)
from shelfwise.functions.text import (
    MISSING_VALUE_TOKENS,
    first_author,
    missing_to_null,
    value_label,
    wrap_text,
)

__all__ = [
    "MISSING_VALUE_TOKENS",
    "bayesian_thousandths",
    "first_author",
    "half_up_div",
    "hundredths_of",
    "mean_hundredths",
    "missing_to_null",
    "scaled_to_decimal",
    "value_label",
    "wrap_text",
]
