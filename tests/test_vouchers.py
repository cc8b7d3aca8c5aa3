import pytest

from ledgerframe.plans import vouchers as m
from tests.conftest import assert_same, data_root, duck

CASES = [
    (m.gl_journal_voucher, m.JOURNAL_VOUCHER_SQL),
    (m.gl_journal_voucher_payables, m.JOURNAL_VOUCHER_PAYABLES_SQL),
    (m.gl_journal_voucher_payments, m.JOURNAL_VOUCHER_PAYMENTS_SQL),
    (m.gl_journal_voucher_payment_events, m.PAYMENT_EVENTS_SQL),
    (m.gl_journal_voucher_receipts, m.RECEIPT_VOUCHER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    path = str(data_root() / folder)
    assert_same(query(spark, path), duck(path), sql)
