import pytest

from ledgerframe.plans import sales as m
from tests.conftest import assert_same, data_root, duck

CASES = [
    (m.sales_vehicle_invoiced, m.VEHICLE_INVOICED_SQL),
    (m.sales_vehicle_trace, m.VEHICLE_TRACE_SQL),
    (m.sales_vehicle_invoice_lines, m.VEHICLE_INVOICE_LINES_SQL),
    (m.sales_vehicle_invoice, m.VEHICLE_INVOICE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    path = str(data_root() / folder)
    assert_same(query(spark, path), duck(path), sql)
