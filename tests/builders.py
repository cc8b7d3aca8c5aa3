"""Small made-up extract rows for edge-case tests: every column defaults to NULL."""

import datetime as dt
import decimal

from ledgerframe.sources.tables import Tables, schema_of

D = decimal.Decimal


def frame(spark, table, rows):
    schema = schema_of(table)
    names = [f.name for f in schema.fields]
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tables(spark, **rows):
    return Tables.from_frames(spark, {name: frame(spark, name, r) for name, r in rows.items()})


def ap_line(invoice_id, line_num=1, **kw):
    row = dict(
        invoice_id=invoice_id, line_num=line_num, invoice_no=f"SI-{invoice_id}", voucher_no=f"V{invoice_id}",
        doc_type="STANDARD", party_id=1, terms_days=30, invoice_date=dt.date(2017, 1, 1),
        gl_date=dt.date(2017, 1, 1), currency="PHP", invoice_amount=D("100.00"), liability_account_id=1,
        is_validated=True, is_accounted=True, created_ts=dt.datetime(2017, 1, 1), created_by="U1",
        line_type="ITEM", account_id=2, amount=D("100.00"),
    )
    row.update(kw)
    return row


def party(party_id, name, **kw):
    row = dict(party_id=party_id, party_kind="SUPPLIER", party_no=f"{party_id:06d}", name=name,
               created_ts=dt.datetime(2016, 1, 1), sites=[])
    row.update(kw)
    return row


def payment(payment_id, invoices, **kw):
    row = dict(payment_id=payment_id, voucher_no=f"CV{payment_id}", party_id=1, bank_account="BNK",
               method="CHECK", check_date=dt.date(2017, 6, 1), gl_date=dt.date(2017, 6, 1), currency="PHP",
               amount=sum((a[1] for a in invoices), D("0")), status="CLEARED",
               created_ts=dt.datetime(2017, 6, 1), created_by="U1",
               invoices=[(i, amt, wht, dt.date(2017, 6, 1)) for i, amt, wht in invoices])
    row.update(kw)
    return row


def account(account_id, account_no, name="ACCOUNT"):
    return dict(account_id=account_id, company="01", cost_center="0000", party_code="000000",
                budget_account="00000", budget_cost_center="0000", account_no=account_no, model="000",
                project="0000", future="000", account_name=name, account_type="L", is_enabled=True)


def ar_line(invoice_id, line_num=1, **kw):
    row = dict(
        invoice_id=invoice_id, line_num=line_num, invoice_no=f"40100000{invoice_id:03d}", doc_type="INVOICE",
        trx_type="VEHICLE", org_code="MNL", party_id=1, terms_days=30, invoice_date=dt.date(2017, 6, 15),
        gl_date=dt.date(2017, 6, 15), due_date=dt.date(2017, 7, 15), currency="PHP", is_complete=True,
        created_ts=dt.datetime(2017, 6, 15, 9), created_by="U1", line_type="LINE", adjustment_id=0,
        line_amount=D("0.00"), tax_amount=D("0.00"), tax_code="VAT12", account_id=2,
    )
    row.update(kw)
    return row


def receipt(receipt_id, amount, applications=(), **kw):
    row = dict(receipt_id=receipt_id, receipt_no=f"OR-{receipt_id}", voucher_no=f"RV{receipt_id}", kind="CASH",
               party_id=1, bank_account="BNK", method="CHECK", receipt_date=dt.date(2017, 6, 10),
               gl_date=dt.date(2017, 6, 10), currency="PHP", amount=D(amount), status="APP",
               created_ts=dt.datetime(2017, 6, 10), created_by="U1",
               applications=[(i, dt.date(2017, 6, 10), D(a), None) for i, a in applications])
    row.update(kw)
    return row


def item(item_id, unit_cost, org_code="MNL", **kw):
    row = dict(item_id=item_id, org_code=org_code, item_no=f"I{item_id:05d}", description=f"item {item_id}",
               item_type="FG", family="FAM", uom="EA", unit_cost=None if unit_cost is None else D(unit_cost),
               registration_date=dt.date(2016, 1, 1), is_lot_controlled=False, components=[])
    row.update(kw)
    return row


def move(txn_id, item_id, qty, ts, txn_type="PO Receipt", subinventory="FG", **kw):
    row = dict(txn_id=txn_id, item_id=item_id, org_code="MNL", txn_type=txn_type, txn_ts=ts, created_ts=ts,
               subinventory=subinventory, qty=D(qty), actual_cost=D("1"))
    row.update(kw)
    return row


def sl_line(entry_id, line_num, doc_kind, doc_id, account_id, dr=None, cr=None, **kw):
    row = dict(entry_id=entry_id, line_num=line_num, application="SL", doc_kind=doc_kind, doc_id=doc_id,
               event_type="EVENT", accounting_class="CLASS", account_id=account_id,
               accounting_date=dt.date(2017, 6, 15), currency="PHP",
               accounted_dr=None if dr is None else D(dr), accounted_cr=None if cr is None else D(cr),
               entered_dr=None if dr is None else D(dr), entered_cr=None if cr is None else D(cr),
               transfer_status="Y")
    row.update(kw)
    return row
