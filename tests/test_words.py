import decimal

import pytest
from pyspark.sql import functions as F

from ledgerframe.functions.words import check_cents, check_words, receipt_words


@pytest.mark.parametrize(
    "amount,check,receipt",
    [
        ("6228171.96", "SIX MILLION TWO HUNDRED TWENTY-EIGHT THOUSAND ONE HUNDRED SEVENTY-ONE AND 96/100",
         "Six Million Two Hundred Twenty-Eight Thousand One Hundred Seventy-One & 96/100"),
        ("5685.90", "FIVE THOUSAND SIX HUNDRED EIGHTY-FIVE AND 90/100", "Five Thousand Six Hundred Eighty-Five & 90/100"),
        ("52000.00", "FIFTY-TWO THOUSAND", "Fifty-Two Thousand"),
        ("0.00", "ZERO", "Zero"),
        ("0.05", "ZERO AND 05/100", "Zero & 05/100"),
        ("100.10", "ONE HUNDRED AND 10/100", "One Hundred & 10/100"),
        ("1000000.00", "ONE MILLION", "One Million"),
        ("2000000013.00", "TWO BILLION THIRTEEN", "Two Billion Thirteen"),
        ("999999999999.99", "NINE HUNDRED NINETY-NINE BILLION NINE HUNDRED NINETY-NINE MILLION NINE HUNDRED "
         "NINETY-NINE THOUSAND NINE HUNDRED NINETY-NINE AND 99/100", None),
        ("-15.50", "MINUS FIFTEEN AND 50/100", "Minus Fifteen & 50/100"),
        ("11.00", "ELEVEN", "Eleven"),
        ("40.00", "FORTY", "Forty"),
    ],
)
def test_amount_words(spark, amount, check, receipt):
    df = spark.createDataFrame([(decimal.Decimal(amount),)], "amount decimal(18,2)")
    row = df.select(check_words(F.col("amount")).alias("c"), receipt_words(F.col("amount")).alias("r")).first()
    assert row.c == check
    if receipt is not None:
        assert row.r == receipt


def test_cents_words(spark):
    df = spark.createDataFrame([(decimal.Decimal("12.96"),), (decimal.Decimal("12.00"),)], "amount decimal(18,2)")
    got = [r.c for r in df.select(check_cents(F.col("amount")).alias("c")).collect()]
    assert got == ["AND 96/100", None]
