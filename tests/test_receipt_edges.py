"""Receipt applications on made-up rows: payer unlike the billed customer, reversed receipts, late applications."""

import datetime as dt

from ledgerframe.plans import payables, receivables, tax
from tests.builders import D, account, ap_line, ar_line, party, receipt, tables


def build(spark):
    lines = [
        ar_line(1, 1, line_amount=D("1000.00"), tax_amount=D("120.00"), wht_amount=D("20.00"), party_id=1),
        ar_line(1, 2, line_amount=D("500.00"), tax_amount=D("60.00"), wht_amount=D("20.00"), party_id=1),
        ar_line(2, 1, line_amount=D("300.00"), party_id=1, is_complete=False),
    ]
    receipts = [
        receipt(1, "700.00", [(1, "700.00")], party_id=2),                       # paid by another party
        receipt(2, "200.00", [(1, "200.00")], party_id=None),                    # unidentified payer
        receipt(3, "900.00", [(1, "900.00")], status="REV"),                     # reversed: ignored
        receipt(4, "50.00", [(2, "50.00")]),                                     # incomplete invoice
    ]
    receipts[0]["applications"].append((1, dt.date(2018, 2, 1), D("100.00"), None))   # applied after the date
    return tables(spark, ar_lines=lines, ar_receipts=receipts,
                  parties=[party(1, "Made-up Billed"), party(2, "Made-up Payer")])


def test_underpayments(spark):
    (r,) = receivables.underpayments(build(spark)).collect()
    assert (r.invoice_id, r.billed_name, r.payer_ids) == (1, "Made-up Billed", [2])
    assert (r.due, r.paid, r.balance, r.wht, r.net_balance) == (
        D("1680.00"), D("900.00"), D("780.00"), D("20.00"), D("760.00"))


def test_creditable_withholding(spark):
    rows = sorted(tax.creditable_withholding(build(spark)).collect(), key=lambda r: (r.receipt_id is None, r.receipt_id))
    assert [r.receipt_id for r in rows] == [1, 2]
    assert all(r.payment_amount == D("900.00") and r.balance == D("780.00") for r in rows)
    assert rows[0].days_overdue == (dt.date(2017, 12, 31) - dt.date(2017, 7, 15)).days


def test_control_reconciliation_keeps_unassigned_ledger_lines(spark):
    def gl(journal_id, line_num, party_id, dr=None, cr=None, status="P"):
        return dict(journal_id=journal_id, line_num=line_num, voucher_no="GL1", je_source="Payables",
                    je_category="Purchase Invoices", journal_name="J", status=status, currency="PHP",
                    period_name="JUN-17", effective_date=dt.date(2017, 6, 1), created_ts=dt.datetime(2017, 6, 1),
                    created_by="U1", account_id=1, accounted_dr=None if dr is None else D(dr),
                    accounted_cr=None if cr is None else D(cr), party_id=party_id)

    t = tables(
        spark,
        ap_invoice_lines=[ap_line(1, party_id=1, invoice_amount=D("100.00"))],
        ap_payments=[],
        gl_journal_lines=[gl(1, 1, 1, cr="100.00"), gl(1, 2, None, cr="40.00"), gl(1, 2, None, cr="40.00"),
                          gl(2, 1, 3, cr="5.00", status="U")],
        gl_accounts=[account(1, "21100", "LIABILITY")],
    )
    rows = {r.party_id: r for r in payables.gl_control_reconciliation(t).collect()}
    assert set(rows) == {None}
    assert (rows[None].gl_balance, rows[None].difference) == (D("40.00"), D("40.00"))
