"""Reporting periods: from landed file names, and recent-quarter spines."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _int_or_null(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text).try_cast("int")


def file_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def period_year(name: Column) -> Column:
    """Token 0 of the name split on ``_``, as an integer, else null."""
    return _int_or_null(F.get(F.split(name, "_"), 0))


def period_quarter(name: Column) -> Column:
    """Token 1 of the name split on ``_`` without upper-case T and Q, else null."""
    token = F.get(F.split(name, "_"), 1)
    return _int_or_null(F.regexp_replace(token, "[TQ]", ""))


def quarter_label(year: Column, quarter: Column) -> Column:
    """``YYYY/Qn``."""
    return F.concat(year.cast("string"), F.lit("/Q"), quarter.cast("string"))
