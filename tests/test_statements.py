import datetime as dt

import pytest

from ledgerframe.plans import statements
from tests.builders import D, ar_line, party, receipt, tables
from tests.conftest import assert_same, data_root, duck

CASES = [
    (statements.gl_income_statement, statements.INCOME_SQL),
    (statements.ar_customer_statement, statements.CUSTOMER_STATEMENT_SQL),
    (statements.ap_payment_register_by_method, statements.PAYMENT_REGISTER_SQL),
    (statements.ar_memo_posting_summary, statements.MEMO_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    path = str(data_root() / folder)
    assert_same(query(spark, path), duck(path), sql)


def test_customer_balance_runs_on_across_months(spark):
    t = tables(spark, ar_lines=[
        ar_line(1, line_amount=D("100.00"), tax_amount=D("12.00"), invoice_date=dt.date(2017, 1, 5)),
        ar_line(2, line_amount=D("50.00"), invoice_date=dt.date(2017, 2, 10)),
        ar_line(3, line_amount=D("9.00"), is_complete=False),
    ], ar_receipts=[receipt(1, "112.00", receipt_date=dt.date(2017, 2, 10)), receipt(2, "5.00", status="REV")],
        parties=[party(1, "Made-up Customer")])
    rows = statements.customer_statement(t).orderBy("pos").collect()
    assert [(r.pos, r.entry_kind, r.balance) for r in rows] == [
        (1, "INVOICE", D("112.00")), (2, "INVOICE", D("162.00")), (3, "RECEIPT", D("50.00")),
    ]
