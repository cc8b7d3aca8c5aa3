import csv
import glob
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerframe.plans import journal_load, receivables, sales, vouchers
from ledgerframe.session import ensure_checkpoint_dir
from ledgerframe.sources import sinks
from ledgerframe.streaming import uncredited_feed
from tests.conftest import data_root, norm


def _rows(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def test_journal_vouchers_one_record_each(spark, tmp_path):
    df = vouchers.gl_journal_voucher(spark, str(data_root() / "sf0.01"))
    out = str(tmp_path / "jv")
    vouchers.write_journal_vouchers(df, out)
    back = spark.read.schema(df.schema).json(out).drop("period")
    want = {r.journal_id: norm(tuple(r)) for r in df.collect()}
    got = {r.journal_id: norm(tuple(r)) for r in back.collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == want[k], k


def test_long_month_goes_on_in_another_sheet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "SHEET_ROWS", 4)
    df = spark.range(1, 11).select("id", F.lit("2018-03-05").cast("date").alias("day"))
    sinks.write_period_sheets(df, str(tmp_path / "out"), [("id", "No.")], "day", "id")
    files = sorted(glob.glob(str(tmp_path / "out/period=2018-03/sheet=*/part-*.csv")))
    texts = [Path(f).read_text().split() for f in files]
    assert texts == [["No.", "1", "2", "3", "4"], ["No.", "5", "6", "7", "8"], ["No.", "9", "10"]]


def test_writers_refuse_a_folder_in_use(spark, tmp_path):
    df = spark.range(3)
    sinks.write_spreadsheet(df, str(tmp_path / "sheet"), [("id", "No.")], ["id"])
    with pytest.raises(AnalysisException):
        sinks.write_spreadsheet(df, str(tmp_path / "sheet"), [("id", "No.")], ["id"])


@pytest.mark.parametrize("report, name, pattern", [
    (vouchers.gl_journal_voucher, "journal-vouchers", "period=*/*.json"),
    (receivables.ar_billing_statement, "billing-statements", "file_group=*/*.json"),
    (sales.sales_vehicle_invoice, "vehicle-invoices", "file_group=*/*.json"),
    (journal_load.gl_journal_extract_load, "journal-load", "quarantine/period=*/*.parquet"),
    (uncredited_feed.sales_uncredited_feed, "uncredited-feed", "cursor/*.parquet"),
])
def test_report_leaves_its_files(spark, report, name, pattern):
    root = ensure_checkpoint_dir(spark).removeprefix("file:")
    before = set(glob.glob(f"{root}/ledgerframe-{name}-*/{pattern}"))
    report(spark, str(data_root() / "sf0.01"))
    assert set(glob.glob(f"{root}/ledgerframe-{name}-*/{pattern}")) - before


def test_documents_burst(spark, tmp_path):
    path = str(data_root() / "sf0.01")
    bills = receivables.ar_billing_statement(spark, path)
    back = receivables.write_billing_statements(bills, str(tmp_path / "bills"))
    assert back.count() == bills.count()
    units = sales.sales_vehicle_invoice(spark, path)
    back = sales.write_vehicle_invoices(units, str(tmp_path / "units"))
    assert back.select("invoice_id").distinct().count() == units.count()
    assert back.where(F.col("file_group") != "2017-06").count() == 0
