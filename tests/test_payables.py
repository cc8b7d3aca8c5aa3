import pytest

from ledgerframe.plans import payables as m
from tests.conftest import assert_same, data_root, duck

CASES = [
    (m.ap_aging_summary, m.AGING_SUMMARY_SQL),
    (m.ap_aging_detail, m.AGING_DETAIL_SQL),
    (m.ap_open_items, m.OPEN_ITEMS_SQL),
    (m.ap_gl_control_reconciliation, m.CONTROL_RECONCILIATION_SQL),
    (m.ap_unpaid_invoices, m.UNPAID_SQL),
    (m.ap_pending_invoices, m.PENDING_SQL),
    (m.ap_invoice_register, m.REGISTER_SQL),
    (m.ap_voucher_list, m.VOUCHER_LIST_SQL),
    (m.ap_voucher, m.VOUCHER_SQL),
    (m.ap_foreign_voucher, m.FOREIGN_VOUCHER_SQL),
    (m.ap_payments, m.PAYMENTS_SQL),
    (m.ap_invoices_with_payments, m.INVOICES_WITH_PAYMENTS_SQL),
    (m.ap_disbursement_list, m.DISBURSEMENT_LIST_SQL),
    (m.ap_disbursement_invoices, m.DISBURSEMENT_INVOICES_SQL),
    (m.ap_disbursement_by_bank, m.DISBURSEMENT_BY_BANK_SQL),
    (m.ap_purchase_book, m.PURCHASE_BOOK_SQL),
    (m.ap_voucher_subledger, m.VOUCHER_FROM_SUBLEDGER_SQL),
    (m.ap_voucher_prepayment, m.PREPAYMENT_VOUCHER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    path = str(data_root() / folder)
    assert_same(query(spark, path), duck(path), sql)
