"""Search-term and paging-parameter handling for the operator list."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

PAGE_TEXT = r"^\+?[0-9]+$"


def contains_pattern(term: Column) -> Column:
    """A ``LIKE`` pattern matching text that contains ``term``, case folded.

    ``%`` and ``_`` in the term stay wildcards; a backslash is doubled so it
    matches itself under the default ``\\`` escape character.
    """
    escaped = F.regexp_replace(F.lower(term), r"\\", r"\\\\")
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def matches_term(value: Column, pattern: Column) -> Column:
    """``value`` contains the term behind ``pattern`` (null never matches)."""
    return F.coalesce(F.like(F.lower(value), pattern), F.lit(False))


def page_param_valid(text: Column) -> Column:
    """Null (the default applies) or trimmed ASCII digits, optional ``+``, value >= 1."""
    trimmed = F.trim(text)
    has_value = F.regexp_replace(trimmed, r"^\+?0*", "") != ""
    return text.isNull() | (trimmed.rlike(PAGE_TEXT) & has_value)


def page_param_value(text: Column, default: int) -> Column:
    """The parameter as a number (default when null); 10^18 stands for anything larger."""
    digits = F.regexp_replace(F.trim(text), r"^\+?0*", "")
    number = F.when(F.length(digits) > 18, F.lit(10**18)).otherwise(digits.try_cast("bigint"))
    return F.when(text.isNull(), F.lit(default).cast("bigint")).otherwise(number)
