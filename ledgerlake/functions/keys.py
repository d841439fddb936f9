"""Operator-key repair.

Filers and the registry write the same operator key as ``412345``,
``0412345``, ``412345.0``, `` 412345 `` or ``4.12345e5``.  A key is valid when,
trimmed, it reads as a finite decimal number; it is then that number truncated
toward zero, written as integer text.  Anything else (``N/D``, empty, ``NaN``)
is invalid and repairs to null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

# Digits with or without decimal places, as nearly all keys are written.
PLAIN_KEY = r"^0*[0-9]{1,309}(\.[0-9]*)?$"
# Any other decimal literal: sign, digits with an optional point, optional exponent.
DECIMAL_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A larger number does not fit a double and counts as infinite.
MOST_DIGITS = 309
MOST_PLACES = 10_000


def without_leading_zeros(digits: Column) -> Column:
    return F.coalesce(F.nullif(F.ltrim(digits, F.lit("0")), F.lit("")), F.lit("0"))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` needs it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _shifted(parts: Column) -> Column:
    """The number's whole part as text: the point moves by the exponent, and what is before it stays."""
    written, whole = parts["exponent"], parts["whole"]
    too_far = F.when(written.startswith("-"), -MOST_PLACES).otherwise(MOST_PLACES)
    exponent = F.when(written == "", 0).otherwise(F.coalesce(written.try_cast("int"), too_far))
    exponent = F.greatest(F.lit(-MOST_PLACES), F.least(F.lit(MOST_PLACES), exponent))

    def digits(by: Column) -> Column:
        padded = F.concat(whole, parts["fraction"], F.repeat(F.lit("0"), F.greatest(F.lit(0), by)))
        return F.when(F.length(whole) + by > 0, F.substring(padded, F.lit(1), F.length(whole) + by)).otherwise("0")

    def signed(number: Column) -> Column:
        sign = F.when((parts["sign"] == "-") & (number != "0"), "-").otherwise("")
        return F.when(F.length(number) <= MOST_DIGITS, F.concat(sign, number))
    return _named(without_leading_zeros(_named(exponent, digits)), signed)


def repair_key(raw: Column) -> Column:
    """Canonical key text, or null when the raw key is not a finite number.

    The number is handled as text, so no digit is lost or rounded. Plain digits take a short way;
    signs and exponents are worked out only where they occur.
    """
    trimmed = F.trim(raw)
    parts = F.struct(*(F.regexp_extract(trimmed, DECIMAL_PARTS, group).alias(name)
                       for group, name in enumerate(("sign", "whole", "fraction", "exponent"), start=1)))
    return F.when(trimmed.rlike(PLAIN_KEY), without_leading_zeros(F.substring_index(trimmed, ".", 1))) \
        .when(trimmed.rlike(DECIMAL_LITERAL), _named(parts, _shifted))
