import csv
import glob

from pyspark.sql import functions as F

from ledgerframe.plans import outputs, payables, vouchers
from ledgerframe.sources.tables import Tables
from tests.conftest import data_root, norm


def test_xml_round_trip_is_exact(spark):
    path = str(data_root() / "sf0.01")
    original = vouchers.gl_journal_voucher(spark, path)
    back = outputs.write_report_xml_query(spark, path)
    assert back.schema.simpleString() == original.schema.simpleString()
    assert sorted(norm(tuple(r)) for r in back.collect()) == sorted(norm(tuple(r)) for r in original.collect())


def test_read_report_xml_skips_empty_extract(spark):
    path = str(data_root() / "sf0.01")
    assert outputs.read_report_xml_query(spark, path).count() == vouchers.gl_journal_voucher(spark, path).count()


def test_written_xml_uses_group_layout(spark, tmp_path):
    path = str(data_root() / "sf0.001")
    outputs.write_voucher_xml(spark, path, str(tmp_path / "x"))
    text = "".join(open(f).read() for f in glob.glob(str(tmp_path / "x" / "part-*")))
    assert "<LIST_G_VOUCHER>" in text and "<G_VOUCHER>" in text and "<LIST_G_LINES>" in text


def test_burst_one_record_per_invoice(spark, tmp_path):
    path = str(data_root() / "sf0.01")
    back = outputs.burst_vouchers(spark, path, path=str(tmp_path / "burst"))
    v = payables.ap_voucher(spark, path)
    assert back.count() == v.count() == back.select("invoice_id").distinct().count()
    folders = {p.split("file_group=")[1].split("/")[0] for p in glob.glob(str(tmp_path / "burst" / "file_group=*/*"))}
    assert folders == {"2017-06"}
    entry_counts = {r.invoice_id: r.n for r in v.select("invoice_id", F.size("entries").alias("n")).collect()}
    assert {r.invoice_id: r.entry_count for r in back.collect()} == entry_counts


def test_export_sheet(spark, tmp_path):
    path = str(data_root() / "sf0.01")
    sheet = outputs.onhand_sheet(Tables(spark, path))
    outputs.export_report_table(sheet, str(tmp_path / "sheet"), outputs.ONHAND_LABELS)
    files = glob.glob(str(tmp_path / "sheet" / "part-*.csv"))
    assert len(files) == 1
    with open(files[0]) as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == [label for _, label in outputs.ONHAND_LABELS]
    assert [int(r[0]) for r in rows[1:]] == list(range(1, len(rows)))
    assert rows[-1][1] == "" and rows[-1][5] != ""
