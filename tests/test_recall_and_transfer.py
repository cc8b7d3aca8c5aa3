"""The recall list and the subledger transfer against SQL; a repeated and a broken transfer."""

import pytest
from pyspark.sql import functions as F

from ledgerframe.plans import recall, transfer
from tests.builders import D, sl_line, tables
from tests.conftest import assert_same, data_root, duck

CASES = [(recall.mfg_component_recall, recall.RECALL_SQL), (transfer.gl_subledger_transfer, transfer.TRANSFER_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    path = str(data_root() / folder)
    assert_same(query(spark, path), duck(path), sql)


def entry(i, dr, cr, **kw):
    return [sl_line(i, 1, "AP_INVOICE", i, 1, dr=dr, transfer_status="N", **kw), sl_line(i, 2, "AP_INVOICE", i, 2, cr=cr, transfer_status="N", **kw)]


def test_no_entry_is_transferred_twice(spark, tmp_path):
    """Made-up entries: 2 is a cent off at first and corrected later, 3 comes later."""
    path = str(tmp_path / "transfer")
    totals = lambda: {r.account_id: (r.dr, r.n) for r in transfer.read_transferred_journals(spark, path).groupBy("account_id").agg(
        F.sum("accounted_dr").alias("dr"), F.sum("entries").alias("n")).collect()}
    first = tables(spark, subledger_lines=entry(1, "10.00", "10.00") + entry(2, "5.01", "5.00"))
    assert transfer.transfer_entries(first, path) == 1
    aside = spark.read.parquet(f"{path}/set_aside")
    assert {(r.entry_id, r.run) for r in aside.collect()} == {(2, 1)}
    assert totals()[1] == (D("10.00"), 1)
    transfer.transfer_entries(first, path)
    assert totals()[1] == (D("10.00"), 1)
    later = tables(spark, subledger_lines=entry(1, "10.00", "10.00") + entry(2, "5.00", "5.00") + entry(3, "1.00", "1.00"))
    transfer.transfer_entries(later, path)
    assert totals()[1] == (D("16.00"), 3)
