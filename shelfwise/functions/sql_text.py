"""SQL text for the DuckDB check queries that the tests compare the jobs against.

The check queries use the same exact rounding as the Spark operators,
written with integer division over HUGEINT so that no float enters.
"""

from __future__ import annotations


def half_up_sql(num: str, den: str) -> str:
    """``num / den`` rounded half away from zero; NULL when ``den`` is 0."""
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return (f"(CASE WHEN {d} <> 0 THEN sign({n}) * sign({d}) * "
            f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END)")


def mean2_sql(value: str, scale: int = 100) -> str:
    """Mean of ``value`` in hundredths (``value`` times ``scale`` must be integral)."""
    return half_up_sql(f"SUM(CAST({value} * {scale} AS BIGINT))", f"COUNT({value})")


def dec_sql(scaled: str, places: int, precision: int) -> str:
    """A scaled integer as ``DECIMAL(precision, places)``."""
    step = "0." + "0" * (places - 1) + "1"
    return f"CAST(CAST({scaled} AS DECIMAL(20,0)) * {step} AS DECIMAL({precision},{places}))"


def bayes3_sql(n: str, r_hundredths: str, m_hundredths: int, c: int) -> str:
    """Bayesian score in thousandths from a count and a mean in hundredths."""
    return half_up_sql(f"10 * ({c} * {m_hundredths} + CAST({n} AS HUGEINT) * {r_hundredths})",
                       f"({c} + CAST({n} AS HUGEINT))")
