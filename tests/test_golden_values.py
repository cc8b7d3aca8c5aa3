"""Worked figures of the printed reports, rebuilt from made-up rows that reproduce them."""

import datetime as dt

from ledgerframe.plans import assets, receivables, sales, tax
from tests.builders import D, account, ap_line, ar_line, item, party, receipt, tables


def test_billing_statement_vat_and_total(spark):
    t = tables(spark, ar_lines=[
        ar_line(1, 1, doc_type="BILLING STATEMENT", line_amount=D("10000.00")),
        ar_line(1, 2, doc_type="BILLING STATEMENT", line_amount=D("4094.50")),
    ], parties=[party(1, "Made-up Customer")])
    (r,) = receivables.billing_statement(t).collect()
    assert (r.vatable, r.vat, r.total) == (D("14094.50"), D("1691.34"), D("15785.84"))


def test_credit_memo_discount_total(spark):
    t = tables(spark, ar_lines=[
        ar_line(1, 1, doc_type="CREDIT MEMO", invoice_date=dt.date(2017, 3, 1), line_amount=D("-7269.92"),
                tax_code="VAT0-ZR"),
        ar_line(1, 2, doc_type="CREDIT MEMO", invoice_date=dt.date(2017, 3, 1), line_amount=D("1817.48"),
                adjustment_id=None, tax_code="VAT0-ZR"),
    ], parties=[party(1, "Made-up Customer")])
    (r,) = receivables.credit_memo_discount(t).collect()
    assert (r.sales, r.discount, r.total) == (D("7269.92"), D("1817.48"), D("5452.44"))


def test_debit_memo_exempt_total(spark):
    amounts = ["126730.58", "66696.27", "63731.71", "64738.99"]
    t = tables(spark, ar_lines=[
        ar_line(1, n, doc_type="DEBIT MEMO", line_amount=D(a), tax_code="VAT-EXEMPT") for n, a in enumerate(amounts, 1)
    ], parties=[party(1, "Made-up Customer")])
    (r,) = receivables.debit_memo(t).collect()
    assert r.exempt == r.total == D("321897.55")
    assert [x.n for x in r.lines] == [1, 2, 3, 4]


def test_vehicle_invoice_net_vat_total(spark):
    t = tables(spark, ar_lines=[
        ar_line(1, 1, line_amount=D("784598.21"), serial_no="SN1", item_id=5),
        ar_line(1, 2, line_amount=D("-23750.00"), adjustment_id=7),
    ], parties=[party(1, "Made-up Customer")], item_master=[item(5, "1")], stock_txns=[])
    (r,) = sales.vehicle_invoice(t).collect()
    assert (r.net, r.vat, r.total) == (D("760848.21"), D("91301.79"), D("852150.00"))


def test_unapplied_and_unidentified(spark):
    t = tables(spark, ar_receipts=[
        receipt(1, "1619589.11", [(10, "1355329.82")]),
        receipt(2, "1600.00", [], party_id=None),
        receipt(3, "500.00", [(11, "500.00")]),                                       # fully applied: gone
        receipt(4, "900.00", [(12, "900.00")], status="REV"),                         # reversed: gone
    ], parties=[party(1, "Made-up Customer")])
    rows = {r.receipt_id: r for r in receivables.unapplied_receipts(t).collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].unapplied, rows[1].applied, rows[1].unidentified) == (D("264259.29"), D("1355329.82"), D("0"))
    assert (rows[2].unidentified, rows[2].applied, rows[2].unapplied) == (D("1600.00"), D("0"), D("0"))


def test_withholding_bases(spark):
    lines = [
        ap_line(1, 1, amount=D("134737.66"), invoice_amount=D("128834.20")),
        ap_line(1, 2, line_type="AWT", wht_code="W020", third_party_id=7, amount=D("-245.66")),
        ap_line(1, 3, line_type="AWT", wht_code="W020", third_party_id=8, amount=D("-2449.09")),
        ap_line(1, 4, line_type="AWT", wht_code="W100", third_party_id=9, amount=D("-3208.71")),
    ]
    t = tables(spark, ap_invoice_lines=lines, parties=[party(i, f"Made-up {i}") for i in (1, 7, 8, 9)])
    rows = {r.supplier_id: r for r in tax.withholding_by_invoice(t).collect()}
    assert {k: r.third_party_base for k, r in rows.items()} == {7: D("12283.00"), 8: D("122454.50"), 9: D("32087.10")}
    assert all(r.wtx == D("-5903.46") for r in rows.values())
    assert rows[7].code_amount == D("2694.75")


def test_asset_life_and_book_value(spark):
    def asset(asset_id, life, cost):
        return dict(asset_id=asset_id, book="CORP", asset_no=f"A{asset_id}", description="made-up asset",
                    asset_type="CAPITALIZED", major_category="MACHINERY", cost_center="1100", asset_account_id=1,
                    reserve_account_id=1, expense_account_id=2, service_date=dt.date(2017, 3, 1), method="STL",
                    life_months=life, cost_amount=D(cost), salvage_amount=D("0.00"), depreciation=[])
    t = tables(spark, fa_assets=[asset(1, 120, "1124611.50"), asset(2, 90, "100.00")],
               gl_accounts=[account(1, "15100", "ASSET"), account(2, "65100", "DEPRECIATION")])
    rows = {r.asset_id: r for r in assets.additions(t).collect() if r.level == "ASSET"}
    assert (rows[1].life_text, rows[1].nbv) == ("10.00", D("1124611.50"))
    assert rows[2].life_text == "7.06"


def test_check_voucher_vat_withholding_and_pay(spark):
    from ledgerframe.plans import payables
    from tests.builders import payment

    t = tables(
        spark,
        ap_payments=[payment(1, [(1, D("280.00"), D("-5.00")), (2, D("1680.00"), D("-15.00"))])],
        ap_invoice_lines=[ap_line(1, vat_code="V12"), ap_line(2, vat_code="V12")],
        parties=[party(1, "Made-up Supplier")],
    )
    (r,) = payables.check_voucher(t).collect()
    assert [(x.vat, x.wht, x.pay_amount) for x in r.invoices] == [
        (D("30.00"), D("-5.00"), D("275.00")), (D("180.00"), D("-15.00"), D("1665.00"))]
    assert r.check_amount == D("1940.00")
    assert (r.amount_words, r.cents_words) == ("ONE THOUSAND NINE HUNDRED FORTY", None)
    assert [(p.left_n, p.right_n) for p in r.pairs] == [(1, 2)]


def test_prepayment_voucher_totals(spark):
    from ledgerframe.plans import payables
    from tests.builders import sl_line

    lines = [
        sl_line(1, 1, "AP_INVOICE", 5, 2, dr="3950.00", event_type="INVOICE VALIDATED", accounting_class="ITEM EXPENSE"),
        sl_line(1, 2, "AP_INVOICE", 5, 1, cr="3950.00", event_type="INVOICE VALIDATED", accounting_class="LIABILITY"),
        sl_line(2, 1, "AP_INVOICE", 5, 1, dr="3950.00", event_type="PREPAYMENT APPLIED", accounting_class="LIABILITY"),
        sl_line(2, 2, "AP_INVOICE", 5, 3, cr="3950.00", event_type="PREPAYMENT APPLIED", accounting_class="PREPAID"),
        sl_line(3, 1, "AP_INVOICE", 6, 1, cr="10.00", event_type="INVOICE VALIDATED", accounting_class="LIABILITY"),
    ]
    t = tables(spark, subledger_lines=lines, ap_invoice_lines=[ap_line(5, invoice_amount=D("3950.00")), ap_line(6)],
               parties=[party(1, "Made-up Supplier")],
               gl_accounts=[account(1, "21100"), account(2, "50000"), account(3, "11800")])
    (r,) = payables.subledger_voucher(t, prepayments_only=True).collect()
    assert r.invoice_id == 5 and r.total_debit == r.total_credit == D("7900.00")
    assert [e.accounting_class for e in r.entries][:2] == ["LIABILITY", "LIABILITY"]


def test_posting_summary_columns(spark):
    from tests.builders import sl_line

    t = tables(
        spark,
        ar_lines=[ar_line(1, 1, doc_type="BILLING STATEMENT", line_amount=D("142680.00"), tax_amount=D("17121.60"))],
        subledger_lines=[sl_line(1, 1, "AR_INVOICE", 1, 3, dr="159801.60"),
                         sl_line(1, 2, "AR_INVOICE", 1, 1, cr="142680.00"),
                         sl_line(1, 3, "AR_INVOICE", 1, 2, cr="17121.60")],
        parties=[party(1, "Made-up Customer")],
        gl_accounts=[account(1, "41600"), account(2, "63000"), account(3, "11300")],
    )
    (r,) = receivables.posting_summary(t).collect()
    assert r.gross == D("159801.60")
    assert (r.acct_41600, r.acct_63000) == (D("142680.00"), D("17121.60"))
    assert all(r[f"acct_{a}"] == 0 for a in receivables.POSTING_ACCOUNTS if a not in ("41600", "63000"))
