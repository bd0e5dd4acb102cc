"""Column expressions used across the operators.

All of them are built from ``pyspark.sql.functions`` so that they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words, the same set as Python's ``str.split()`` with no argument:
# U+0009-U+000D, U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.  U+200B (zero-width space) is not among them.
WHITESPACE_CLASS = (
    r"[\t-\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def nan_to_null(col: Column | str) -> Column:
    """The value, or null when it is NaN (a floating-point NaN is treated as missing)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def half_up_ratio(total: Column, n: Column, digits: int, unit_digits: int = 0) -> Column:
    """Exact ``total / n`` rounded half away from zero to ``digits`` decimals, as a double.

    ``total`` is an exact integer sum of values scaled by ``10**unit_digits`` (a long or a
    ``decimal(38,0)``), ``n`` a count.  The rounding is done with integer division, so it is
    exact for any number of rows; it is null when ``n`` is 0.
    """
    if unit_digits < digits:
        raise ValueError("unit_digits must be at least digits")
    per_unit = F.lit(10 ** (unit_digits - digits)).cast("long")
    denominator = F.greatest(n, F.lit(1)).cast("long") * per_unit
    doubled = F.abs(total) * F.lit(2) + denominator
    quotient = F.call_function("div", doubled, denominator * F.lit(2))
    return F.when(n > 0, F.signum(total) * quotient / F.lit(float(10 ** digits)))


def half_up_mean(col: Column | str, digits: int, unit_digits: int = 6) -> Column:
    """Aggregate: the exact mean of the non-null, non-NaN values, rounded half up.

    Floating-point values are taken at ``unit_digits`` decimals (the values of a one-decimal
    rating are exact there) and summed as ``decimal(38,0)``, so neither the sum nor the
    rounding loses precision however many rows a group has.  Integral columns are summed
    exactly as they are.
    """
    c = F.col(col) if isinstance(col, str) else col
    return half_up_ratio(F.sum(exact_units(c, unit_digits)), F.count(nan_to_null(c)), digits, unit_digits)


def exact_units(col: Column | str, unit_digits: int = 6) -> Column:
    """A floating-point value as an exact integer count of ``10**-unit_digits`` units
    (``decimal(38,0)``); NaN becomes null.  Sums of these are exact."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(nan_to_null(c) * F.lit(float(10 ** unit_digits))).cast("decimal(38,0)")


def half_up_mean_int(col: Column | str) -> Column:
    """Aggregate: the exact mean of the non-null values of an integral column, rounded half
    up to a whole number, as an int."""
    c = F.col(col) if isinstance(col, str) else col
    return half_up_ratio(F.sum(c.cast("decimal(38,0)")), F.count(c), 0, 0).cast("int")


def half_up_mean_sql(col: str, digits: int, unit_digits: int = 6) -> str:
    """The Spark SQL text of :func:`half_up_mean`, for the SQL forms of the queries."""
    units = f"CAST(round(nanvl({col}, CAST(NULL AS DOUBLE)) * {float(10 ** unit_digits)}) AS DECIMAL(38,0))"
    n = f"count(nanvl({col}, CAST(NULL AS DOUBLE)))"
    return _half_up_ratio_sql(f"sum({units})", n, digits, unit_digits)


def half_up_mean_int_sql(col: str) -> str:
    """The Spark SQL text of :func:`half_up_mean_int`."""
    ratio = _half_up_ratio_sql(f"sum(CAST({col} AS DECIMAL(38,0)))", f"count({col})", 0, 0)
    return f"CAST({ratio} AS INT)"


def _half_up_ratio_sql(total: str, n: str, digits: int, unit_digits: int) -> str:
    per_unit = 10 ** (unit_digits - digits)
    denominator = f"(CAST(greatest({n}, 1) AS BIGINT) * {per_unit}L)"
    return (
        f"CASE WHEN {n} > 0 THEN signum({total}) * "
        f"div(abs({total}) * 2 + {denominator}, {denominator} * 2) / {float(10 ** digits)}D END"
    )
