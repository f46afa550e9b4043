"""Strict number parsing for spreadsheet text.

Spark's ``try_cast`` to double accepts far more than plain decimal text
(``1d``, ``NaN``, ``Infinity``, hex floats), and ``NaN > 0`` is true in Spark,
so text is validated with a pattern first and non-finite results are nulled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional spaces or tabs, optional sign, digits with an
# optional point and fraction (or a point and digits), optional exponent.
NUMBER_PATTERN = r"\A[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(x: Column) -> Column:
    """Null out NaN and infinite doubles."""
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(x)


def parse_number(c: Column | str) -> Column:
    """Parse text as a finite double; anything else gives null."""
    col = _col(c)
    text = F.btrim(col, F.lit(" \t"))
    parsed = F.when(col.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return finite_or_null(parsed)


def fill_zero(c: Column | str) -> Column:
    """Replace a null number with 0.0."""
    return F.coalesce(_col(c), F.lit(0.0))


def truncate_to_int(c: Column | str) -> Column:
    """Parse quantity text, junk as zero, truncate toward zero.

    Values outside the signed 64-bit range also become zero. Truncation happens
    before any sign check, so ``-0.5`` gives ``0``.
    """
    as_double = fill_zero(parse_number(c))
    fits = (as_double >= F.lit(-(2.0**63))) & (as_double < F.lit(2.0**63))
    return F.when(fits, as_double.try_cast("long")).otherwise(F.lit(0).cast("long"))
