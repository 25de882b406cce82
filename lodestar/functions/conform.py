"""Column expressions that turn exported text into typed values.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and run on executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that counts as a missing value once trimmed, compared ignoring case.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NAN", "NONE")

# A calendar date as yyyy-MM-dd, optionally followed by a space and HH:mm:ss.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"

# An amount: optional minus sign, digits, optionally a point and digits.
AMOUNT_TEXT_PATTERN = r"^-?\d+(\.\d+)?\z"

# Amounts are stored as NUMERIC(12,2): the rounded value must stay below this.
AMOUNT_LIMIT = 10_000_000_000

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the value is null or a missing-value token (never null itself)."""
    c = _col(c)
    return c.isNull() | F.upper(F.trim(c)).isin(*MISSING_TOKENS)


def missing_to_null(c: str | Column) -> Column:
    """The text exactly as stored, or null when it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def strict_date(c: str | Column) -> Column:
    """A date when the text is a real yyyy-MM-dd date (optional time of day), else null."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT_PATTERN), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def is_amount_text(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal number (null for null input)."""
    return F.trim(_col(c)).rlike(AMOUNT_TEXT_PATTERN)


def amount_value(c: str | Column) -> Column:
    """The amount rounded half away from zero to cents, with no range limit.

    Null when the text is not a number or has more than twenty integer digits.
    """
    # The third decimal alone decides; rounding at a later one first could carry into it.
    thousandths = F.regexp_extract(F.trim(_col(c)), r"^-?\d+(\.\d{1,3})?", 0).try_cast(T.DecimalType(23, 3))
    return F.when(is_amount_text(c), F.round(thousandths, 2))


def amount_in_range(value: Column) -> Column:
    """True when a rounded amount fits NUMERIC(12,2)."""
    return value.isNotNull() & (F.abs(value) < F.lit(AMOUNT_LIMIT))


def to_money(c: str | Column) -> Column:
    """Conformed amount as decimal(12,2), null unless it is a valid, in-range number."""
    v = amount_value(c)
    return F.when(amount_in_range(v), v.cast(MONEY))


def date_key(d: str | Column) -> Column:
    """Integer yyyymmdd key of a date."""
    d = _col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def month_abbreviation(d: str | Column) -> Column:
    """English three-letter month name, such as Feb."""
    return F.date_format(_col(d), "MMM")
