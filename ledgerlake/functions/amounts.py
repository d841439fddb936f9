"""Column functions for ledger text fields and Brazilian money amounts."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Field texts that count as missing when read from a ledger CSV: the usual
# spreadsheet and dataframe spellings of "no value", matched exactly.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

AMOUNT_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(25,2)"


def null_if_missing(field: Column) -> Column:
    """The field, or null when it is one of :data:`MISSING_TOKENS`."""
    return F.when(field.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(field)


def parse_brl_amount(text: Column) -> Column:
    """Brazilian number text to ``decimal(15,2)``.

    Every ``.`` is a thousands separator and is removed, ``,`` is the decimal
    mark; rounding is half-up.  Anything else, or a value too large for the
    type, gives null (the row itself is kept by callers).
    """
    normalised = F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return normalised.try_cast(AMOUNT_TYPE)


def has_decimal_point(text: Column, amount: Column) -> Column:
    """Whether a readable amount was written with ``.`` as its decimal mark, and so reads 10 or 100 times too large."""
    return amount.isNotNull() & F.trim(text).rlike(r"\A[+-]?[0-9]+\.[0-9]{1,2}\z")


def with_point_read(text: Column, amount: Column) -> Column:
    """The amount, with a decimal point read as one."""
    return F.when(has_decimal_point(text, amount), F.trim(text).try_cast(TOTAL_TYPE)).otherwise(amount)


def zero_if_null(amount: Column) -> Column:
    """Amount with null read as zero, as the name-and-state totals count it."""
    return F.coalesce(amount, F.lit(0).cast(AMOUNT_TYPE))
