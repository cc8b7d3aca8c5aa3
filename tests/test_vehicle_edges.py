"""Vehicle invoice selection: series, completion, reversals and the discount cap, on made-up invoices."""

import datetime as dt

from ledgerframe.plans import sales
from tests.builders import D, ar_line, item, move, party, tables


def test_vehicle_invoiced_rules(spark):
    lines = [
        ar_line(1, 1, line_amount=D("1000.00"), tax_amount=D("120.00"), serial_no="S1", qty=D("1")),
        ar_line(1, 2, line_amount=D("-50.00"), adjustment_id=None),          # discount (NULL id) kept negative
        ar_line(2, 1, line_amount=D("900.00"), serial_no="S2"),
        ar_line(2, 2, line_amount=D("30.00"), adjustment_id=4),             # positive discount sum capped to 0
        ar_line(3, 1, line_amount=D("800.00"), serial_no="S3"),             # reversed by invoice 4
        ar_line(4, 1, line_amount=D("-800.00"), serial_no="S3", reverses_invoice_id=3),
        ar_line(5, 1, line_amount=D("700.00"), serial_no="S5", is_complete=False),
        ar_line(6, 1, line_amount=D("600.00"), serial_no="S6", invoice_no="40200000006"),   # other series
        ar_line(7, 1, line_amount=D("0.00"), serial_no="S7"),                # zero gross drops
        ar_line(8, 1, line_amount=D("500.00"), serial_no="S8"),              # no discount lines: NULL discount
        ar_line(8, 1, line_amount=D("500.00"), serial_no="S8"),              # repeated row counts once
    ]
    ts = dt.datetime(2017, 5, 1)
    moves = [move(1, 9, "1", ts, txn_type="WIP Completion", serial_no="S1", chassis_no="CH1", engine_no="EN1",
                  job_no="J1"),
             move(2, 9, "1", ts, txn_type="WIP Completion", lot_serials=["S2"], chassis_no="CH2", job_no="J2")]
    t = tables(spark, ar_lines=lines, stock_txns=moves, item_master=[item(9, "1")],
               parties=[party(1, "Made-up Dealer")])
    rows = {r.invoice_id: r for r in sales.vehicle_invoiced(t).collect()}
    assert set(rows) == {1, 2, 8}
    assert (rows[1].gross, rows[1].tax, rows[1].discount, rows[1].chassis_no) == (D("1000.00"), D("120.00"),
                                                                                  D("-50.00"), "CH1")
    assert rows[2].discount == D("0") and rows[2].chassis_no == "CH2" and rows[2].item_no == "I00009"
    assert rows[8].discount is None and rows[8].gross == D("500.00")
