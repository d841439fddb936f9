"""Company tax-id (CNPJ) cleaning and check-digit validation, as native columns.

A tax id has 14 digits; digit 13 checks the first 12 and digit 14 the first
13.  Weights run 2, 3, ..., 9 and then repeat, starting from the rightmost
covered digit; with ``r`` the weighted sum mod 11 the check digit is 0 when
``r < 2`` and ``11 - r`` otherwise.  The sums are unrolled into plain
arithmetic so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F

TAX_ID_LENGTH = 14


def check_weights(covered: int) -> list[int]:
    """Weights for the ``covered`` leading digits, left to right."""
    from_right = [2 + (i % 8) for i in range(covered)]
    return list(reversed(from_right))


def tax_id_digits(raw: Column) -> Column:
    """Digits only; a null tax id gives the empty string."""
    return F.regexp_replace(F.coalesce(raw, F.lit("")), "[^0-9]", "")


def _digit(digits: Column, pos: int) -> Column:
    """Digit at 1-based ``pos`` from its code point; never raises on short text."""
    return F.ascii(F.substring(digits, pos, 1)) - 48


def _check_digit(digits: Column, covered: int) -> Column:
    terms = [_digit(digits, pos + 1) * weight
             for pos, weight in enumerate(check_weights(covered))]
    remainder = reduce(lambda a, b: a + b, terms) % 11
    return F.when(remainder < 2, F.lit(0)).otherwise(11 - remainder)


def tax_id_valid(raw: Column) -> Column:
    """True when the digits of ``raw`` form a tax id with both check digits right.

    Null, short, long and all-letter ids are false; it never filters.
    """
    return digits_valid(tax_id_digits(raw))


def digits_valid(digits: Column) -> Column:
    """:func:`tax_id_valid` for text that already holds only digits."""
    first = _check_digit(digits, 12) == _digit(digits, 13)
    second = _check_digit(digits, 13) == _digit(digits, 14)
    return F.coalesce((F.length(digits) == TAX_ID_LENGTH) & first & second, F.lit(False))


def with_tax_id_validity(df, source: str, target: str = "tax_id_valid"):
    """Adds ``target``; the digits are cleaned once per row in their own projection."""
    return df.withColumn("_tax_digits", tax_id_digits(F.col(source))) \
        .withColumn(target, digits_valid(F.col("_tax_digits"))).drop("_tax_digits")
