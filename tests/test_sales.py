import pytest

from ledgerframe.plans import sales as m
from tests.conftest import assert_same, data_root, duck

CASES = [
    (m.sales_book_query, m.SALES_BOOK_SQL),
    (m.sales_by_account_query, m.SALES_BY_ACCOUNT_SQL),
    (m.sales_invoice_delivery, m.INVOICE_DELIVERY_SQL),
    (m.sales_missing_wb_number, m.MISSING_WB_SQL),
    (m.sales_parts_lines, m.PARTS_LINES_SQL),
    (m.sales_parts_summary, m.PARTS_SUMMARY_SQL),
    (m.sales_register_query, m.SALES_REGISTER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    path = str(data_root() / folder)
    assert_same(query(spark, path), duck(path), sql)


@pytest.mark.parametrize("query", [m.sales_vehicle_invoiced, m.sales_vehicle_trace, m.sales_vehicle_invoice_lines,
                                   m.sales_vehicle_invoice])
def test_vehicle_reports_run(spark, query):
    df = query(spark, str(data_root() / "odd"))
    assert df.count() >= 0
