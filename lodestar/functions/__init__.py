"""Scalar column functions for conforming exported text."""

from lodestar.functions.conform import (
    AMOUNT_LIMIT,
    MISSING_TOKENS,
    MONEY,
    MONEY_SUM,
    amount_in_range,
    amount_value,
    date_key,
    is_amount_text,
    is_missing,
    missing_to_null,
    month_abbreviation,
    strict_date,
    to_money,
)

__all__ = [
    "AMOUNT_LIMIT",
    "MISSING_TOKENS",
    "MONEY",
    "MONEY_SUM",
    "amount_in_range",
    "amount_value",
    "date_key",
    "is_amount_text",
    "is_missing",
    "missing_to_null",
    "month_abbreviation",
    "strict_date",
    "to_money",
]
