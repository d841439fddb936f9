"""Column functions against hand-worked vectors, including malformed input."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.amounts import null_if_missing, parse_brl_amount
from ledgerlake.functions.formatting import brl_money, short_label
from ledgerlake.functions.keys import repair_key
from ledgerlake.functions.search import page_param_valid, page_param_value
from ledgerlake.functions.taxid import check_weights, tax_id_digits, tax_id_valid


def column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_brazilian_amounts(spark):
    got = column(spark, ["1.234,56", "-10,5", "1234.56", "1,005", "R$ 1,00", "1,2,3", "(1,00)", "",
                         "99999999999999,00", "--"], parse_brl_amount)
    assert got == [Decimal("1234.56"), Decimal("-10.50"), Decimal("123456.00"), Decimal("1.01"),
                   None, None, None, None, None, None]


def test_missing_tokens_become_null(spark):
    got = column(spark, ["NA", "n/a", "#N/A N/A", "-1.#QNAN", "na", " NA", "x"], null_if_missing)
    assert got == [None, None, None, None, "na", " NA", "x"]


def test_key_repair(spark):
    got = column(spark, ["3456.0", "003456", "3456.9", "-7.9", "1e3", "  12  ", "4.12345e5",
                         "N/D", "NaN", "inf", "1d", "", None], repair_key)
    assert got == ["3456", "3456", "3456", "-7", "1000", "12", "412345",
                   None, None, None, None, None, None]


def test_key_repair_keeps_every_digit(spark):
    got = column(spark, ["1e30", "412345.99999999999", "123456789012345678901234567890.5", "12.345e1", "1234e-2", "5e-9", "-0.4", ".5", "0e9", "1e999999999999",
                         "0" * 400 + "7", "1" * 309, "1" * 310, "7.", "+7", "-0", "12e-1.", "1e-999999999999", "\t7", "00", "1..2"], repair_key)
    assert got == ["1" + "0" * 30, "412345", "123456789012345678901234567890", "123", "12", "0", "0", "0", "0", None,
                   "7", "1" * 309, None, "7", "7", "0", None, "0", None, "0", None]


def test_huge_page_numbers_stay_numbers(spark):
    got = column(spark, ["+007", "9" * 30, None, "x"], lambda v: page_param_value(v, 10), "string")
    assert got == [7, 10**18, 10, None]


def test_key_repair_is_idempotent(spark):
    once = column(spark, ["0412345", "412345.7", " 412345 "], repair_key)
    assert column(spark, once, repair_key) == once


def test_check_weights_follow_the_rule():
    assert check_weights(12) == [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
    assert check_weights(13) == [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]


def test_tax_id_validity(spark):
    valid = ["11.222.333/0001-81", "11222333000181", "00000000000191", "00000000000000"]
    invalid = ["11222333000171", "11222333000182", "11111111111111", "191", "11222333000181.0", "", None]
    assert column(spark, valid + invalid, tax_id_valid) == [True] * 4 + [False] * 7
    assert column(spark, [None, "ab-12"], tax_id_digits) == ["", "12"]


def test_money_text(spark):
    got = column(spark, [Decimal("1234567.50"), Decimal("-0.50"), Decimal("0.00"), None],
                 brl_money, "decimal(25,2)")
    assert got == ["R$ 1.234.567,50", "-R$ 0,50", "R$ 0,00", "R$ 0,00"]
    assert column(spark, ["ABC", "x" * 30], short_label) == ["ABC...", "x" * 20 + "..."]


def test_paging_parameters(spark):
    got = column(spark, [None, "1", " +2 ", "0", "-3", "abc", "007", "+", "1.5"], page_param_valid)
    assert got == [True, True, True, False, False, False, True, False, False]
