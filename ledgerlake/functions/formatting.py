"""Display formatting for reports."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def brl_money(amount: Column) -> Column:
    """``R$ 1.234.567,50``; negatives as ``-R$ 0,50``; null as ``R$ 0,00``.

    ``format_number`` writes ``1,234,567.50``; swapping the two marks gives
    the Brazilian form.
    """
    value = F.coalesce(amount, F.lit(0))
    body = F.translate(F.format_number(F.abs(value), 2), ",.", ".,")
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.lit("R$ "), body)


def console_money(amount: Column) -> Column:
    """``R$ 1,234.56``, as load reports print it; a sign follows the currency, null stays null."""
    return F.concat(F.lit("R$ "), F.format_number(amount, 2))


def short_label(name: Column, width: int = 20) -> Column:
    """The first ``width`` characters of ``name`` followed by ``...``, always."""
    return F.concat(F.substring(F.coalesce(name, F.lit("")), 1, width), F.lit("..."))
