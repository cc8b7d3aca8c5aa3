"""Reports on open positions, profit, duplicates and payment paths against SQL, and against small made-up cases."""

import datetime as dt

import pytest

from ledgerframe.plans import matching, positions, profitability
from tests.builders import D, ap_line, ar_line, item, move, party, payment, receipt, tables
from tests.conftest import assert_same, data_root, duck

CASES = [
    (positions.cash_forecast, positions.FORECAST_SQL),
    (positions.gl_fx_revaluation, positions.REVALUATION_SQL),
    (profitability.sales_profit_by_engine_family, profitability.PROFIT_SQL),
    (matching.ap_duplicate_invoices, matching.DUPLICATE_SQL),
    (matching.po_payment_paths, matching.PATHS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    path = str(data_root() / folder)
    assert_same(query(spark, path), duck(path), sql)


def test_forecast_of_overpaid_overdue_and_late_invoices(spark):
    """Made-up documents: one overpaid, one overdue, one due next year, a prepayment and a payment voided later."""
    t = tables(
        spark,
        ap_invoice_lines=[
            ap_line(1, due_date=dt.date(2017, 2, 1)), ap_line(2, due_date=dt.date(2018, 1, 10)), ap_line(3, doc_type="PREPAYMENT"),
            ap_line(4, due_date=dt.date(2018, 1, 12), currency="USD", exchange_rate=D("50.005")),
        ],
        ap_payments=[
            payment(1, [(1, D("130.00"), None)]),
            payment(2, [(2, D("100.00"), None)], status="VOIDED", void_date=dt.date(2017, 12, 1)),
            payment(3, [(4, D("99.99"), None)], status="VOIDED", void_date=dt.date(2018, 2, 1)),
        ],
        ar_lines=[ar_line(9, line_amount=D("70.00"), due_date=dt.date(2018, 1, 8)), ar_line(10, line_amount=D("5.00"), is_complete=False)],
        ar_receipts=[receipt(1, "20.00", [(9, "20.00")]), receipt(2, "9.00", [(9, "9.00")], status="REV")],
    )
    rows = [tuple(r) for r in positions.forecast_cash(t).orderBy("week_start").collect()]
    assert rows == [
        (dt.date(2017, 12, 25), D("0.00"), D("-30.00"), D("30.00"), D("30.00")),
        (dt.date(2018, 1, 8), D("50.00"), D("100.50"), D("-50.50"), D("-20.50")),
    ]


def test_profit_counts_a_resold_unit_once(spark):
    """Made-up sales: unit A is sold, taken back and sold again; B has no issue and comes from a lot."""
    day = lambda n: dt.datetime(2017, 6, n)
    t = tables(
        spark,
        ar_lines=[
            ar_line(1, serial_no="A", line_amount=D("90.00")), ar_line(2, serial_no="A", line_amount=D("-90.00"), reverses_invoice_id=1, is_complete=False),
            ar_line(3, serial_no="A", line_amount=D("100.00"), invoice_date=dt.date(2017, 7, 2)), ar_line(4, serial_no="B", line_amount=D("40.00")),
        ],
        stock_txns=[
            move(1, 5, "1", day(1), "WIP Completion", serial_no="A"), move(2, 5, "-1", day(2), "Sales Order Issue", serial_no="A", actual_cost=D("60")),
            move(3, 5, "-1", day(9), "Sales Order Issue", lot_serials=["A"], actual_cost=D("70")), move(4, 6, "1", day(1), "WIP Completion", lot_serials=["B", "C"]),
        ],
        item_master=[item(5, "1", engine_type="4JJ1-TC"), item(6, "1")],
    )
    rows = [tuple(r) for r in profitability.profit_by_engine_family(t).orderBy("month").collect()]
    assert rows == [
        (dt.date(2017, 6, 1), None, 1, D("40.00"), 0, D("0.00"), D("0"), D("0")),
        (dt.date(2017, 7, 1), "4JJ1", 1, D("100.00"), 1, D("100.00"), D("70"), D("30")),
    ]


def test_altered_invoice_numbers(spark):
    """Made-up numbers around SI-1234: replaced, dropped, added, swapped and twice changed characters."""
    numbers = ["SI-1234", "si 1234", "SI-1284", "SI-124", "SI-12345", "SI-1324", "SI-1432", "SI-4321", "--", "S1-1234"]
    lines = [ap_line(i + 1, invoice_no=n) for i, n in enumerate(numbers)]
    lines += [ap_line(20, invoice_no="SI-1234", party_id=2), ap_line(21, invoice_no="SI-1234", invoice_amount=D("7.00")), ap_line(22, invoice_no="SI-1235", invoice_amount=D("8.00"))]
    found = {(r.invoice_id, r.other_invoice_id, r.same_number) for r in matching.duplicate_invoices(tables(spark, ap_invoice_lines=lines)).collect()}
    assert {f for f in found if f[0] == 1} == {(1, 2, True), (1, 3, False), (1, 4, False), (1, 5, False), (1, 6, False), (1, 10, False), (1, 21, True)}
    assert not {20, 22, 9, 8} & {i for f in found for i in f[:2]}


def test_rates_on_before_and_after_the_month_end(spark):
    rate = lambda j, day, r: dict(journal_id=j, line_num=1, effective_date=day, conversion_rate=r and D(r), currency="USD", account_id=1)
    t = tables(spark, gl_journal_lines=[
        rate(1, dt.date(2016, 5, 1), "47"), rate(2, dt.date(2017, 1, 31), "49"), rate(3, dt.date(2017, 1, 31), "50"), rate(4, dt.date(2017, 1, 31), None), rate(5, dt.date(2017, 2, 1), "51"),
    ])
    ends = positions.MONTH_ENDS_2017[:3]
    assert [r.closing_rate for r in positions.closing_rates(t, [dt.date(2016, 12, 31), *ends]).orderBy("as_of").collect()] == [D("47"), D("50"), D("51"), D("51")]
