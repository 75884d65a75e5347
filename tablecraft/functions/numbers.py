"""Numeric column functions: whole numbers held as text, percentages, unit conversion.

Every function takes and returns a ``Column`` built from Spark's own expressions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions._util import as_col

# An optional minus sign followed by ASCII digits, after spaces are trimmed.
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"


def whole_number(col: Column | str, dtype: str = "bigint") -> Column:
    """Read a count held as text.

    NULL stays NULL, empty or all-space text is 0, and trimmed digits with an optional
    minus sign give their value. Any other text, or a value that does not fit ``dtype``,
    fails the job instead of being silently dropped, whatever the session's ANSI setting.
    """
    c = as_col(col)
    trimmed = F.trim(c)
    too_big = F.raise_error(F.concat(F.lit(f"count text does not fit {dtype}: '"), c, F.lit("'"))).cast(dtype)
    return (
        F.when(c.isNull(), F.lit(None).cast(dtype))
        .when(trimmed == "", F.lit(0).cast(dtype))
        .when(trimmed.rlike(WHOLE_NUMBER_PATTERN), F.coalesce(trimmed.try_cast(dtype), too_big))
        .otherwise(
            F.raise_error(F.concat(F.lit("count text is not a whole number: '"), c, F.lit("'"))).cast(dtype)
        )
    )


def is_valid_count_text(col: Column | str) -> Column:
    """True when text is NULL, blank, or a whole number that fits a 64-bit integer."""
    c = as_col(col)
    trimmed = F.trim(c)
    return (
        c.isNull()
        | (trimmed == "")
        | (trimmed.rlike(WHOLE_NUMBER_PATTERN) & trimmed.try_cast("bigint").isNotNull())
    )


def percent(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100`` as a double without rounding; NULL when either is NULL or den is 0."""
    n = as_col(num).cast("double")
    d = as_col(den).cast("double")
    return F.try_divide(n, d) * F.lit(100.0)


def celsius_to_fahrenheit(col: Column | str) -> Column:
    """Celsius to Fahrenheit, rounded to two places with halves to even (double precision)."""
    c = as_col(col).cast("double")
    return F.rint((c * F.lit(1.8) + F.lit(32.0)) * F.lit(100.0)) / F.lit(100.0)


def nan_to_null(col: Column | str) -> Column:
    """Turn a floating NaN marker into NULL; other values pass through."""
    c = as_col(col)
    return F.nanvl(c, F.lit(None).cast("double"))
