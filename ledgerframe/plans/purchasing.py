"""Purchasing reports: order list, invoice matching and goods received not billed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.dates import in_range
from ledgerframe.functions.money import nz
from ledgerframe.operators.dedupe import distinct_rows
from ledgerframe.operators.shaping import conform
from ledgerframe.plans.common import ap_headers, ap_lines, party_names
from ledgerframe.sources.tables import Tables

YEAR_2017 = (dt.date(2017, 1, 1), dt.date(2017, 12, 31))
AS_OF = dt.date(2017, 12, 31)

PO_LIST_COLUMNS = (
    "po_id bigint, po_no string, party_id bigint, supplier_name string, order_value decimal(28,2), currency string, "
    "order_date date, status string, created_ts timestamp_ntz, created_by string"
)

PO_LIST_SQL = """
WITH l AS (SELECT DISTINCT * FROM po_lines WHERE order_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31')
SELECT l.po_id, max(l.po_no), max(l.party_id), max(p.name), round(sum(l.qty * l.unit_price), 2), max(l.currency),
       max(l.order_date), max(l.status), min(l.created_ts), max(l.created_by)
FROM l LEFT JOIN parties p ON p.party_id = l.party_id GROUP BY l.po_id
"""


def po_list(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Purchase orders with supplier, status and order value (sum of qty x price, rounded once)."""
    lines = distinct_rows(t.po_lines.where(in_range(F.col("order_date"), start, end)), "po_lines")
    orders = lines.groupBy("po_id").agg(
        *[F.max(c).alias(c) for c in ("po_no", "party_id", "currency", "order_date", "status", "created_by")],
        F.round(F.sum(F.col("qty") * F.col("unit_price")), 2).alias("order_value"),
        F.min("created_ts").alias("created_ts"),
    )
    out = orders.join(party_names(t, name_col="supplier_name"), "party_id", "left")
    return conform(out, PO_LIST_COLUMNS)


def po_list_query(spark: SparkSession, source) -> DataFrame:
    return po_list(Tables.of(spark, source))


MATCHED_COLUMNS = (
    "invoice_id bigint, line_num bigint, voucher_no string, invoice_no string, invoice_date date, "
    "invoice_amount decimal(18,2), line_type string, amount decimal(18,2), description string, po_line_id bigint, "
    "po_no string, po_line_num bigint"
)

MATCHED_SQL = """
WITH l AS (SELECT DISTINCT * FROM ap_invoice_lines
           WHERE po_line_id IS NOT NULL AND invoice_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'),
po AS (SELECT DISTINCT po_line_id, po_no, line_num FROM po_lines)
SELECT l.invoice_id, l.line_num, l.voucher_no, l.invoice_no, l.invoice_date, l.invoice_amount, l.line_type,
       l.amount, l.description, l.po_line_id, po.po_no, po.line_num
FROM l LEFT JOIN po ON po.po_line_id = l.po_line_id
"""


def matched_invoices(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Invoice lines that name a purchase order line, with that order's number and line."""
    lines = ap_lines(t, F.col("po_line_id").isNotNull() & in_range(F.col("invoice_date"), start, end))
    po = distinct_rows(t.po_lines, "po_lines").select("po_line_id", "po_no", F.col("line_num").alias("po_line_num"))
    return conform(lines.join(po, "po_line_id", "left"), MATCHED_COLUMNS)


def po_matched_invoices(spark: SparkSession, source) -> DataFrame:
    return matched_invoices(Tables.of(spark, source))


PENDING_MATCH_COLUMNS = (
    "receipt_id bigint, receipt_no string, receipt_date date, po_id bigint, po_no string, line_num bigint, "
    "party_id bigint, supplier_name string, order_date date, currency string, item_id bigint, "
    "item_description string, uom string, unit_price decimal(20,8), ordered_qty decimal(15,3), "
    "delivered_qty decimal(25,3), received_qty decimal(15,3), billed_qty decimal(25,3), unbilled_qty decimal(26,3), "
    "freight_amount decimal(18,2), brokerage_amount decimal(18,2), port_amount decimal(18,2), "
    "trucking_amount decimal(18,2)"
)

PENDING_MATCH_SQL = """
WITH po AS (SELECT DISTINCT * FROM po_lines),
rc AS (SELECT po.*, r FROM po, unnest(po.receipts) AS u(r) WHERE r.receipt_date <= DATE '2017-12-31'),
dl AS (SELECT po_line_id, sum(r.qty) AS delivered_qty FROM rc GROUP BY po_line_id),
h AS (SELECT invoice_id, max(gl_date) AS gl_date, max(cancelled_date) AS cancelled_date FROM ap_invoice_lines GROUP BY 1),
b AS (SELECT l.receipt_id, sum(coalesce(l.qty, 0)) AS billed_qty
      FROM (SELECT DISTINCT * FROM ap_invoice_lines) l JOIN h ON h.invoice_id = l.invoice_id
      WHERE l.line_type IN ('ITEM', 'FREIGHT') AND h.cancelled_date IS NULL AND h.gl_date <= DATE '2017-12-31'
      GROUP BY 1)
SELECT rc.r.receipt_id, rc.r.receipt_no, rc.r.receipt_date, rc.po_id, rc.po_no, rc.line_num, rc.party_id, p.name,
       rc.order_date, rc.currency, rc.item_id, rc.item_description, rc.uom, rc.unit_price, rc.qty,
       dl.delivered_qty, rc.r.qty, coalesce(b.billed_qty, 0), rc.r.qty - coalesce(b.billed_qty, 0),
       rc.r.freight_amount, rc.r.brokerage_amount, rc.r.port_amount, rc.r.trucking_amount
FROM rc JOIN dl ON dl.po_line_id = rc.po_line_id
LEFT JOIN b ON b.receipt_id = rc.r.receipt_id LEFT JOIN parties p ON p.party_id = rc.party_id
WHERE coalesce(b.billed_qty, 0) < rc.r.qty
"""


def pending_match(t: Tables, as_of=AS_OF) -> DataFrame:
    """Receipts not fully billed by uncancelled invoice lines posted on or before ``as_of``."""
    po = distinct_rows(t.po_lines, "po_lines")
    receipts = po.select("*", F.explode("receipts").alias("r")).where(F.col("r.receipt_date") <= F.lit(as_of))
    delivered = receipts.groupBy("po_line_id").agg(F.sum("r.qty").alias("delivered_qty"))
    live = ap_headers(t, F.col("gl_date") <= F.lit(as_of)).where(F.col("cancelled_date").isNull()).select("invoice_id")
    billed = (
        ap_lines(t, F.col("line_type").isin("ITEM", "FREIGHT") & F.col("receipt_id").isNotNull())
        .join(live, "invoice_id", "left_semi")
        .groupBy("receipt_id")
        .agg(F.sum(nz("qty")).alias("billed_qty"))
    )
    out = (
        receipts.select(
            "*", F.col("r.receipt_id").alias("receipt_id"), F.col("r.receipt_no").alias("receipt_no"),
            F.col("r.receipt_date").alias("receipt_date"), F.col("r.qty").alias("received_qty"),
            F.col("qty").alias("ordered_qty"), F.col("r.freight_amount").alias("freight_amount"),
            F.col("r.brokerage_amount").alias("brokerage_amount"), F.col("r.port_amount").alias("port_amount"),
            F.col("r.trucking_amount").alias("trucking_amount"),
        )
        .join(delivered, "po_line_id")
        .join(billed, "receipt_id", "left")
        .withColumn("billed_qty", nz("billed_qty"))
        .where(F.col("billed_qty") < F.col("received_qty"))
        .withColumn("unbilled_qty", F.col("received_qty") - F.col("billed_qty"))
        .join(party_names(t, name_col="supplier_name"), "party_id", "left")
    )
    return conform(out, PENDING_MATCH_COLUMNS)


def po_pending_match(spark: SparkSession, source) -> DataFrame:
    return pending_match(Tables.of(spark, source))
