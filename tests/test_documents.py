"""Check and receipt documents: every column but the words against SQL, the words against spelled examples."""

import pytest
from pyspark.sql import functions as F

from ledgerframe.functions.words import check_words, receipt_words
from ledgerframe.plans import payables, receivables
from tests.conftest import assert_same, data_root, duck

CASES = [
    (payables.ap_check_voucher, payables.CHECK_VOUCHER_AMOUNTS_SQL, ["amount_words", "cents_words"]),
    (payables.ap_check_print, payables.CHECK_PRINT_AMOUNTS_SQL, ["amount_words", "cents_words"]),
    (receivables.ar_collection_receipt, receivables.COLLECTION_RECEIPT_AMOUNTS_SQL, ["words"]),
    (receivables.ar_misc_receipt, receivables.MISC_RECEIPT_AMOUNTS_SQL, ["words"]),
]


@pytest.mark.parametrize("query,sql,words", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amounts_match_sql(spark, query, sql, words, folder):
    path = str(data_root() / folder)
    assert_same(query(spark, path).drop(*words), duck(path), sql)


FULL = [
    (payables.ap_check_voucher, payables.CHECK_VOUCHER_SQL),
    (payables.ap_check_print, payables.CHECK_PRINT_SQL),
    (receivables.ar_collection_receipt, receivables.COLLECTION_RECEIPT_SQL),
    (receivables.ar_misc_receipt, receivables.MISC_RECEIPT_SQL),
]


@pytest.mark.parametrize("query,sql", FULL, ids=[c[0].__name__ for c in FULL])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_match_sql(spark, query, sql, folder):
    path = str(data_root() / folder)
    assert_same(query(spark, path), duck(path), sql)


def test_check_voucher_words_and_totals(spark):
    df = payables.ap_check_voucher(spark, str(data_root() / "sf0.01"))
    bad = df.where(
        (F.col("amount_words") != check_words(F.col("check_amount"), with_cents=False))
        | (F.col("check_amount") != F.aggregate("invoices", F.lit(0).cast("decimal(38,2)"),
                                                  lambda acc, x: acc + x["pay_amount"]))
    )
    assert df.count() > 0 and bad.count() == 0


def test_receipt_words(spark):
    df = receivables.ar_collection_receipt(spark, str(data_root() / "sf0.01"))
    assert df.where(F.col("words") != receipt_words(F.col("amount"))).count() == 0
