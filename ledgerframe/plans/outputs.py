"""Report outputs: XML extracts, per-document bursting and spreadsheet export.

Each job writes into a fresh folder under the session's checkpoint folder
(the shared folder a cluster names in ``spark.checkpoint.dir``), reads the
files back with Spark and returns what was read, so the returned rows prove
the round trip.  Callers that want files elsewhere use the writer functions
directly with their own paths.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.operators.numbering import number_rows
from ledgerframe.operators.shaping import conform
from ledgerframe.plans.inventory import onhand
from ledgerframe.plans.payables import voucher
from ledgerframe.plans.vouchers import journal_voucher
from ledgerframe.session import scratch_folder
from ledgerframe.sources.report_xml import read_report_xml, write_report_xml
from ledgerframe.sources.tables import Tables


# --------------------------------------------------------------------------- XML round trip

def write_voucher_xml(spark: SparkSession, source, path: str | None = None) -> tuple[str, T.StructType]:
    """Write the month's journal vouchers as nested report XML; returns the folder and row schema."""
    vouchers = journal_voucher(Tables.of(spark, source))
    path = path or scratch_folder(spark, "journal-voucher-xml")
    write_report_xml(vouchers, path, "voucher")
    return path, vouchers.schema


def write_report_xml_query(spark: SparkSession, source) -> DataFrame:
    """Journal vouchers written as report XML and read back (one row per voucher)."""
    path, schema = write_voucher_xml(spark, source)
    return read_report_xml(spark, path, "voucher", schema)


def read_report_xml_query(spark: SparkSession, source) -> DataFrame:
    """Typed rows loaded from a folder of report XML extracts, one per top-level group.

    The folder holds the journal vouchers written by ``write_voucher_xml`` plus
    an extract with no records, which contributes no rows.
    """
    path, schema = write_voucher_xml(spark, source)
    empty = spark.createDataFrame([], schema)
    write_report_xml(empty, path + "-empty", "voucher")
    return read_report_xml(spark, [path, path + "-empty"], "voucher", schema)


# --------------------------------------------------------------------------- bursting

BURST_COLUMNS = "invoice_id bigint, period date, file_group string, entry_count int"


def burst_documents(df: DataFrame, key: str, date_col: str, path: str) -> DataFrame:
    """Write one self-contained JSON record per document into a folder per month.

    Reads the records back and fails when a document is missing or repeated;
    returns the read-back records with their ``period`` and ``file_group``.
    """
    out = df.withColumn("file_group", F.date_format(F.trunc(date_col, "month"), "yyyy-MM"))
    written = Observation()
    out.observe(written, F.count(F.lit(1)).alias("n")).write.partitionBy("file_group").json(path)
    back = df.sparkSession.read.schema(out.schema).json(path)
    check = back.agg(F.count(F.lit(1)).alias("n"), F.countDistinct(key).alias("k")).first()
    if check.n != check.k or check.n != written.get["n"]:
        raise RuntimeError(f"burst of {written.get['n']} documents read back {check.n} records, {check.k} distinct")
    return back.withColumn("period", F.trunc(date_col, "month"))


def burst_vouchers(spark: SparkSession, source, start=dt.date(2017, 6, 1), end=dt.date(2017, 6, 30),
                   path: str | None = None) -> DataFrame:
    """Payables vouchers of a month burst into one record per invoice, foldered by period."""
    vouchers = voucher(Tables.of(spark, source), start, end)
    back = burst_documents(vouchers, "invoice_id", "gl_date", path or scratch_folder(spark, "voucher-burst"))
    return conform(back.withColumn("entry_count", F.size("entries")), BURST_COLUMNS)


def burst_documents_query(spark: SparkSession, source) -> DataFrame:
    return burst_vouchers(spark, source)


# --------------------------------------------------------------------------- spreadsheet export

EXPORT_COLUMNS = (
    "row_pos bigint, item_no string, description string, qty_text string, cost_text string, value_text string"
)

# Header labels of the on-hand spreadsheet, in column order.
ONHAND_LABELS = [
    ("row_pos", "No."), ("item_no", "Item"), ("description", "Description"), ("qty_text", "Quantity"),
    ("cost_text", "Unit Cost"), ("value_text", "Value"),
]


def money_text(col) -> F.Column:
    """'#,##0.00' text, rounded half-up first; '' for NULL."""
    return F.coalesce(F.format_number(F.round(col, 2), 2), F.lit(""))


def qty_text(col) -> F.Column:
    """Three decimals, no grouping; '' for NULL."""
    return F.coalesce(F.round(col, 3).cast("decimal(38,3)").cast("string"), F.lit(""))


def onhand_sheet(t: Tables, as_of=dt.date(2017, 12, 31)) -> DataFrame:
    """On-hand rows as labelled text in report order, the total row last."""
    rows = onhand(t, as_of)
    order = [F.col("is_total").asc(), F.col("org_code").asc_nulls_last(), F.col("item_no").asc_nulls_last(),
             F.col("item_id").asc_nulls_last()]
    out = number_rows(rows, order, "row_pos").select(
        "row_pos", F.coalesce("item_no", F.lit("")).alias("item_no"),
        F.coalesce("description", F.lit("")).alias("description"), qty_text(F.col("qty")).alias("qty_text"),
        money_text(F.col("unit_cost")).alias("cost_text"), money_text(F.col("value")).alias("value_text"),
    )
    return conform(out, EXPORT_COLUMNS)


def export_report_table(df: DataFrame, path: str, labels: list[tuple[str, str]], order: str = "row_pos") -> DataFrame:
    """Write one header-labelled CSV file in report order and read it back."""
    from ledgerframe.sources.sinks import write_spreadsheet

    write_spreadsheet(df, path, labels, order=[order])
    return df.sparkSession.read.option("header", True).csv(path)


def export_report_table_query(spark: SparkSession, source) -> DataFrame:
    """The on-hand sheet, exported as a single CSV file; returns the sheet rows."""
    sheet = onhand_sheet(Tables.of(spark, source))
    export_report_table(sheet, scratch_folder(spark, "onhand-sheet"), ONHAND_LABELS)
    return sheet
