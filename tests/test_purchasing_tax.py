import pytest

from ledgerframe.plans import purchasing as po
from ledgerframe.plans import tax
from tests.conftest import assert_same, data_root, duck

CASES = [
    (po.po_list_query, po.PO_LIST_SQL),
    (po.po_matched_invoices, po.MATCHED_SQL),
    (po.po_pending_match, po.PENDING_MATCH_SQL),
    (tax.tax_withholding_by_invoice, tax.WITHHOLDING_BY_INVOICE_SQL),
    (tax.tax_withholding_lines, tax.WITHHOLDING_LINES_SQL),
    (tax.tax_input_vat, tax.INPUT_VAT_SQL),
    (tax.tax_output_vat, tax.OUTPUT_VAT_SQL),
    (tax.tax_creditable_withholding, tax.CREDITABLE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    path = str(data_root() / folder)
    assert_same(query(spark, path), duck(path), sql)
