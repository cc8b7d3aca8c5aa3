import pytest

from ledgerframe.plans import receivables as m
from tests.conftest import assert_same, data_root, duck

CASES = [
    (m.ar_billing_statement, m.BILLING_SQL),
    (m.ar_credit_memo, m.CREDIT_MEMO_SQL),
    (m.ar_credit_memo_discount, m.CREDIT_MEMO_DISCOUNT_SQL),
    (m.ar_debit_memo, m.DEBIT_MEMO_SQL),
    (m.ar_posting_summary, m.POSTING_SUMMARY_SQL),
    (m.ar_incomplete_invoices, m.INCOMPLETE_SQL),
    (m.ar_receipts_summary, m.RECEIPTS_SUMMARY_SQL),
    (m.ar_receipts_detail, m.RECEIPTS_DETAIL_SQL),
    (m.ar_unapplied_receipts, m.UNAPPLIED_SQL),
    (m.ar_underpayments, m.UNDERPAYMENTS_SQL),
    (m.ar_receipt_register, m.RECEIPT_REGISTER_SQL),
    (m.ar_deposit_detail, m.DEPOSIT_DETAIL_SQL),
    (m.ar_deposit_summary, m.DEPOSIT_SUMMARY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    path = str(data_root() / folder)
    assert_same(query(spark, path), duck(path), sql)
