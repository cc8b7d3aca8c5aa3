"""Aging buckets at their boundaries and balances as of a date, on made-up invoices."""

import datetime as dt

from ledgerframe.plans import payables
from tests.builders import D, account, ap_line, party, payment, tables

AS_OF = dt.date(2017, 12, 31)


def due(days):
    return AS_OF - dt.timedelta(days=days)


def build(spark):
    lines = [ap_line(i, due_date=due(days)) for i, days in enumerate([-5, 0, 1, 30, 31, 60, 61, 90, 91], start=1)]
    lines += [
        ap_line(20, due_date=None, invoice_date=due(45)),                          # no due date: invoice date
        ap_line(21, due_date=due(10), cancelled_date=dt.date(2017, 12, 1)),        # cancelled before: gone
        ap_line(22, due_date=due(10), cancelled_date=dt.date(2018, 1, 5)),         # cancelled after: open
        ap_line(23, due_date=due(10), gl_date=dt.date(2018, 1, 2)),                # posted after: not yet
        ap_line(24, due_date=due(10), doc_type="PREPAYMENT"),                      # prepayments never age
        ap_line(25, due_date=due(10), exchange_rate=D("50.123456789")),            # foreign: ledger amount
        ap_line(26, due_date=due(10)), ap_line(26, due_date=due(10)),              # repeated row counts once
        ap_line(27, due_date=due(10)), ap_line(28, due_date=due(10)), ap_line(29, due_date=due(10)),
    ]
    pays = [
        payment(1, [(27, D("100.00"), None)]),                                            # fully paid: gone
        payment(2, [(28, D("40.00"), None), (28, D("10.00"), None)]),                     # listed twice: 50 paid
        payment(3, [(29, D("100.00"), None)], check_date=dt.date(2018, 1, 3)),            # paid later: open
        payment(4, [(29, D("30.00"), None)], status="VOIDED", void_date=dt.date(2017, 12, 20)),  # void by then
        payment(5, [(1, D("25.00"), None)], status="VOIDED", void_date=dt.date(2018, 2, 1)),     # void later: counts
    ]
    return tables(spark, ap_invoice_lines=lines, ap_payments=pays, parties=[party(1, "Made-up Supplier")],
                  gl_accounts=[account(1, "21100", "LIABILITY"), account(2, "50000", "EXPENSE")])


def test_bucket_boundaries(spark):
    rows = {r.invoice_id: r for r in payables.aging_detail(build(spark)).collect()}
    expected = {1: "CURRENT", 2: "CURRENT", 3: "1-30", 4: "1-30", 5: "31-60", 6: "31-60", 7: "61-90", 8: "61-90",
                9: "OVER 90", 20: "31-60", 22: "1-30", 25: "1-30", 26: "1-30", 28: "1-30", 29: "1-30"}
    assert {k: r.bucket for k, r in rows.items()} == expected
    assert rows[1].payable_amount == D("75.00")
    assert rows[28].payable_amount == D("50.00")
    assert rows[20].days == 45 and rows[1].days == -5


def test_summary_in_ledger_currency(spark):
    (row,) = payables.aging_summary(build(spark)).collect()
    open_items = {r.invoice_id: r for r in payables.open_items(build(spark)).collect()}
    assert open_items[25].open_ledger == D("5012.35")
    assert 24 in open_items
    total = row.current + row.d1_30 + row.d31_60 + row.d61_90 + row.over_90
    assert row.total == total
    assert row.current == D("175.00")
    assert row.d1_30 == D("100.00") * 5 + D("50.00") + D("5012.35")
    assert row.row_pos == 1
