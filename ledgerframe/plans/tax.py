"""Tax reports: expanded withholding, input and output VAT, creditable withholding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions.dates import in_range
from ledgerframe.functions.money import nz
from ledgerframe.operators.shaping import conform
from ledgerframe.plans.common import account_names, ap_headers, ap_lines, ar_lines, party_names
from ledgerframe.plans.payables import VAT_RATE, wht_rate
from ledgerframe.sources.tables import Tables

YEAR_2017 = (dt.date(2017, 1, 1), dt.date(2017, 12, 31))
AS_OF = dt.date(2017, 12, 31)


def _live_lines(t: Tables, start, end, cond=None) -> DataFrame:
    """Distinct invoice lines of uncancelled invoices with gl_date in range."""
    lines = ap_lines(t, in_range(F.col("gl_date"), start, end) if cond is None
                     else in_range(F.col("gl_date"), start, end) & cond)
    live = ap_headers(t, in_range(F.col("gl_date"), start, end)).where(F.col("cancelled_date").isNull())
    return lines.join(live.select("invoice_id"), "invoice_id", "left_semi")


WITHHOLDING_BY_INVOICE_COLUMNS = (
    "invoice_id bigint, wht_code string, supplier_id bigint, vendor_name string, voucher_no string, "
    "invoice_no string, invoice_amount decimal(18,2), tax decimal(28,2), net decimal(29,2), wtx decimal(28,2), "
    "gl_date date, third_party_name string, third_party_wtx decimal(28,2), third_party_base decimal(28,2), "
    "third_party_vat decimal(28,2), code_amount decimal(28,2)"
)

WITHHOLDING_BY_INVOICE_SQL = """
WITH l AS (SELECT DISTINCT * FROM ap_invoice_lines),
h AS (SELECT invoice_id, max(voucher_no) AS voucher_no, max(invoice_no) AS invoice_no, max(party_id) AS party_id,
             max(invoice_amount) AS invoice_amount, max(gl_date) AS gl_date, max(cancelled_date) AS cancelled_date,
             coalesce(sum(amount) FILTER (WHERE line_type = 'TAX'), 0) AS tax,
             sum(amount) FILTER (WHERE line_type = 'AWT') AS wtx
      FROM l GROUP BY invoice_id),
hs AS (SELECT * FROM h WHERE gl_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31' AND cancelled_date IS NULL
         AND wtx IS NOT NULL),
g AS (SELECT l.invoice_id, l.wht_code, coalesce(l.third_party_id, hs.party_id) AS supplier_id,
             sum(l.amount) AS third_party_wtx
      FROM l JOIN hs ON hs.invoice_id = l.invoice_id WHERE l.line_type = 'AWT' GROUP BY 1, 2, 3),
gb AS (SELECT g.*, -third_party_wtx * CASE wht_code WHEN 'W010' THEN 100 WHEN 'W020' THEN 50
                                                    WHEN 'W100' THEN 10 END AS base FROM g)
SELECT gb.invoice_id, gb.wht_code, gb.supplier_id, v.name, hs.voucher_no, hs.invoice_no, hs.invoice_amount, hs.tax,
       hs.invoice_amount - hs.tax, hs.wtx, hs.gl_date, s.name, gb.third_party_wtx, gb.base,
       round(gb.base * 0.12, 2), -sum(gb.third_party_wtx) OVER (PARTITION BY gb.invoice_id, gb.wht_code)
FROM gb JOIN hs ON hs.invoice_id = gb.invoice_id
LEFT JOIN parties v ON v.party_id = hs.party_id LEFT JOIN parties s ON s.party_id = gb.supplier_id
"""


def withholding_by_invoice(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Expanded withholding per invoice, tax code and third-party supplier."""
    lines = (
        t.ap_invoice_lines.where(in_range(F.col("gl_date"), start, end))
        .dropDuplicates(["invoice_id", "line_num"])
    )
    heads = lines.groupBy("invoice_id").agg(
        *[F.max(c).alias(c) for c in ("voucher_no", "invoice_no", "party_id", "invoice_amount", "gl_date",
                                      "cancelled_date")],
        F.coalesce(F.sum(F.when(F.col("line_type") == "TAX", F.col("amount"))), F.lit(0)).alias("tax"),
        F.sum(F.when(F.col("line_type") == "AWT", F.col("amount"))).alias("wtx"),
    ).where(F.col("cancelled_date").isNull() & F.col("wtx").isNotNull())
    groups = (
        lines.where(F.col("line_type") == "AWT")
        .join(heads.select("invoice_id", F.col("party_id").alias("_party")), "invoice_id")
        .groupBy("invoice_id", "wht_code", F.coalesce("third_party_id", "_party").alias("supplier_id"))
        .agg(F.sum("amount").alias("third_party_wtx"))
        .withColumn("third_party_base", F.round(-F.col("third_party_wtx") / wht_rate(F.col("wht_code")), 2))
        .withColumn("third_party_vat", F.round(F.col("third_party_base") * F.lit(VAT_RATE).cast("decimal(3,2)"), 2))
        .withColumn("code_amount", -F.sum("third_party_wtx").over(Window.partitionBy("invoice_id", "wht_code")))
    )
    out = (
        groups.join(heads, "invoice_id")
        .withColumn("net", F.col("invoice_amount") - F.col("tax"))
        .join(party_names(t, name_col="vendor_name"), "party_id", "left")
        .join(party_names(t, "supplier_id", "third_party_name"), "supplier_id", "left")
    )
    return conform(out, WITHHOLDING_BY_INVOICE_COLUMNS)


def tax_withholding_by_invoice(spark: SparkSession, source) -> DataFrame:
    return withholding_by_invoice(Tables.of(spark, source))


def rate_pct(code: Column) -> Column:
    """Withholding rate in percent (1, 2 or 10); NULL for other codes."""
    return (wht_rate(code) * 100).cast("int")


WITHHOLDING_LINES_COLUMNS = (
    "invoice_id bigint, line_num bigint, voucher_no string, invoice_date date, invoice_no string, party_id bigint, "
    "supplier_name string, supplier_tin string, wht_code string, rate_pct int, account_no string, "
    "tax_amount decimal(18,2), tax_base decimal(28,2), third_party_id bigint, merchant_name string, "
    "merchant_tax_no string, po_no string"
)

WITHHOLDING_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM ap_invoice_lines),
h AS (SELECT invoice_id, max(gl_date) AS gl_date, max(cancelled_date) AS cancelled_date FROM l GROUP BY 1),
m AS (SELECT invoice_id, arg_min(merchant_name, line_num) AS merchant_name,
             arg_min(merchant_tax_no, line_num) AS merchant_tax_no
      FROM l WHERE line_type = 'ITEM' AND merchant_name IS NOT NULL GROUP BY 1),
po AS (SELECT DISTINCT po_line_id, po_no FROM po_lines),
pl AS (SELECT invoice_id, arg_min(po_no, line_num) AS po_no FROM l JOIN po ON po.po_line_id = l.po_line_id GROUP BY 1),
w AS (SELECT l.*, CASE l.wht_code WHEN 'W010' THEN 1 WHEN 'W020' THEN 2 WHEN 'W100' THEN 10 END AS rate_pct
      FROM l JOIN h ON h.invoice_id = l.invoice_id
      WHERE l.line_type = 'AWT' AND h.cancelled_date IS NULL
        AND h.gl_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31')
SELECT w.invoice_id, w.line_num, w.voucher_no, w.invoice_date, w.invoice_no, w.party_id, p.name, p.tax_no,
       w.wht_code, w.rate_pct, a.account_no, w.amount,
       -w.amount * CASE w.rate_pct WHEN 1 THEN 100 WHEN 2 THEN 50 WHEN 10 THEN 10 END,
       w.third_party_id, m.merchant_name, m.merchant_tax_no, pl.po_no
FROM w LEFT JOIN parties p ON p.party_id = w.party_id LEFT JOIN gl_accounts a ON a.account_id = w.account_id
LEFT JOIN m ON m.invoice_id = w.invoice_id LEFT JOIN pl ON pl.invoice_id = w.invoice_id
"""


def withholding_lines(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Withholding per invoice line with rate, base, merchant and purchase order."""
    lines = (
        t.ap_invoice_lines.where(in_range(F.col("gl_date"), start, end))
        .dropDuplicates(["invoice_id", "line_num"])
    )
    live = lines.groupBy("invoice_id").agg(F.max("cancelled_date").alias("cancelled_date")).where(
        F.col("cancelled_date").isNull()
    )
    merchant = (
        lines.where((F.col("line_type") == "ITEM") & F.col("merchant_name").isNotNull())
        .groupBy("invoice_id")
        .agg(F.min_by(F.struct("merchant_name", "merchant_tax_no"), "line_num").alias("m"))
        .select("invoice_id", "m.merchant_name", "m.merchant_tax_no")
    )
    first_po = (
        lines.where(F.col("po_line_id").isNotNull())
        .select("invoice_id", "line_num", "po_line_id")
        .join(t.po_lines.select("po_line_id", "po_no").dropDuplicates(["po_line_id"]), "po_line_id")
        .groupBy("invoice_id")
        .agg(F.min_by("po_no", "line_num").alias("po_no"))
    )
    party = t.parties.select("party_id", F.col("name").alias("supplier_name"), F.col("tax_no").alias("supplier_tin"))
    out = (
        lines.where(F.col("line_type") == "AWT")
        .join(live.select("invoice_id"), "invoice_id", "left_semi")
        .withColumn("rate_pct", rate_pct(F.col("wht_code")))
        .withColumn("tax_amount", F.col("amount"))
        .withColumn("tax_base", F.round(-F.col("amount") * 100 / F.col("rate_pct"), 2))
        .drop("merchant_name", "merchant_tax_no")
        .join(merchant, "invoice_id", "left")
        .join(first_po, "invoice_id", "left")
        .join(party, "party_id", "left")
        .join(account_names(t), "account_id", "left")
    )
    return conform(out, WITHHOLDING_LINES_COLUMNS)


def tax_withholding_lines(spark: SparkSession, source) -> DataFrame:
    return withholding_lines(Tables.of(spark, source))


INPUT_VAT_COLUMNS = (
    "invoice_id bigint, line_num bigint, voucher_no string, invoice_date date, invoice_no string, party_id bigint, "
    "supplier_name string, vat_code string, account_no string, tax_base decimal(18,2), tax_amount decimal(28,2), "
    "tax_no string, merchant_name string"
)

INPUT_VAT_SQL = """
WITH l AS (SELECT DISTINCT * FROM ap_invoice_lines),
h AS (SELECT invoice_id, max(gl_date) AS gl_date, max(cancelled_date) AS cancelled_date FROM l GROUP BY 1)
SELECT l.invoice_id, l.line_num, l.voucher_no, l.invoice_date, l.invoice_no, l.party_id, p.name, l.vat_code,
       a.account_no, l.amount, CASE WHEN l.vat_code = 'V12' THEN round(l.amount * 0.12, 2) ELSE 0 END,
       CASE WHEN l.merchant_name IS NOT NULL THEN l.merchant_tax_no ELSE p.tax_no END, l.merchant_name
FROM l JOIN h ON h.invoice_id = l.invoice_id
LEFT JOIN parties p ON p.party_id = l.party_id LEFT JOIN gl_accounts a ON a.account_id = l.account_id
WHERE l.line_type IN ('ITEM', 'FREIGHT') AND h.cancelled_date IS NULL
  AND h.gl_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
"""


def input_vat(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Purchase VAT per goods or freight line; VAT is 12% of the line on code V12."""
    lines = _live_lines(t, start, end, F.col("line_type").isin("ITEM", "FREIGHT"))
    party = t.parties.select("party_id", F.col("name").alias("supplier_name"), F.col("tax_no").alias("party_tin"))
    out = (
        lines.withColumn("tax_base", F.col("amount"))
        .withColumn("tax_amount", F.when(F.col("vat_code") == "V12", F.round(F.col("amount") * 12 / 100, 2))
                    .otherwise(F.lit(0)))
        .join(party, "party_id", "left")
        .withColumn("tax_no", F.when(F.col("merchant_name").isNotNull(), F.col("merchant_tax_no"))
                    .otherwise(F.col("party_tin")))
        .join(account_names(t), "account_id", "left")
    )
    return conform(out, INPUT_VAT_COLUMNS)


def tax_input_vat(spark: SparkSession, source) -> DataFrame:
    return input_vat(Tables.of(spark, source))


OUTPUT_VAT_COLUMNS = (
    "org_code string, invoice_id bigint, order_no string, account_no string, tax_code string, invoice_no string, "
    "gl_date date, party_no string, customer_name string, line_amt decimal(28,2), tax_amt decimal(28,2)"
)

OUTPUT_VAT_SQL = """
WITH l AS (SELECT DISTINCT * FROM ar_lines
           WHERE is_complete AND gl_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31')
SELECT l.org_code, l.invoice_id, l.order_no, a.account_no, l.tax_code, max(l.invoice_no), max(l.gl_date),
       max(p.party_no), max(p.name), sum(l.line_amount), sum(l.tax_amount)
FROM l LEFT JOIN gl_accounts a ON a.account_id = l.account_id LEFT JOIN parties p ON p.party_id = l.party_id
GROUP BY l.org_code, l.invoice_id, l.order_no, a.account_no, l.tax_code
"""


def output_vat(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Sales VAT base and tax by organization, invoice, order, revenue account and tax code."""
    lines = ar_lines(t, F.col("is_complete") & in_range(F.col("gl_date"), start, end)).join(
        account_names(t), "account_id", "left"
    )
    grouped = lines.groupBy("org_code", "invoice_id", "order_no", "account_no", "tax_code").agg(
        F.max("invoice_no").alias("invoice_no"), F.max("gl_date").alias("gl_date"), F.max("party_id").alias("party_id"),
        F.sum("line_amount").alias("line_amt"), F.sum("tax_amount").alias("tax_amt"),
    )
    party = t.parties.select("party_id", "party_no", F.col("name").alias("customer_name"))
    return conform(grouped.join(party, "party_id", "left"), OUTPUT_VAT_COLUMNS)


def tax_output_vat(spark: SparkSession, source) -> DataFrame:
    return output_vat(Tables.of(spark, source))


CREDITABLE_COLUMNS = (
    "invoice_id bigint, invoice_no string, invoice_date date, party_id bigint, customer_name string, due_date date, "
    "days_overdue int, wht_amount decimal(18,2), amount_due decimal(29,2), payment_amount decimal(28,2), "
    "balance decimal(29,2), receipt_id bigint, receipt_no string, receipt_date date, check_no string"
)

CREDITABLE_SQL = """
WITH l AS (SELECT DISTINCT * FROM ar_lines),
h AS (SELECT invoice_id, max(invoice_no) AS invoice_no, max(invoice_date) AS invoice_date, max(party_id) AS party_id,
             max(due_date) AS due_date, max(wht_amount) AS wht_amount, bool_and(is_complete) AS is_complete,
             sum(line_amount + tax_amount) AS amount_due
      FROM l GROUP BY 1),
hs AS (SELECT * FROM h WHERE invoice_date <= DATE '2017-12-31' AND is_complete AND wht_amount <> 0),
apps AS (SELECT r.receipt_id, r.receipt_no, r.receipt_date, r.check_no, a.app.invoice_id AS invoice_id,
                a.app.amount_applied AS amount_applied
         FROM ar_receipts r, LATERAL (SELECT unnest(r.applications) AS app) a
         WHERE r.status <> 'REV' AND a.app.apply_date <= DATE '2017-12-31'),
pay AS (SELECT invoice_id, sum(amount_applied) AS paid FROM apps GROUP BY 1),
rcp AS (SELECT DISTINCT invoice_id, receipt_id, receipt_no, receipt_date, check_no FROM apps)
SELECT hs.invoice_id, hs.invoice_no, hs.invoice_date, hs.party_id, p.name, hs.due_date,
       greatest(0, DATE '2017-12-31' - hs.due_date), hs.wht_amount, hs.amount_due, coalesce(pay.paid, 0),
       hs.amount_due - coalesce(pay.paid, 0), rcp.receipt_id, rcp.receipt_no, rcp.receipt_date, rcp.check_no
FROM hs LEFT JOIN pay ON pay.invoice_id = hs.invoice_id LEFT JOIN rcp ON rcp.invoice_id = hs.invoice_id
LEFT JOIN parties p ON p.party_id = hs.party_id
"""


def creditable_withholding(t: Tables, as_of=AS_OF) -> DataFrame:
    """Tax withheld by customers per invoice with amount due, payments, balance and paying receipts."""
    lines = ar_lines(t, F.col("invoice_date") <= F.lit(as_of))
    heads = lines.groupBy("invoice_id").agg(
        *[F.max(c).alias(c) for c in ("invoice_no", "invoice_date", "party_id", "due_date", "wht_amount")],
        F.bool_and("is_complete").alias("is_complete"),
        F.sum(F.col("line_amount") + F.col("tax_amount")).alias("amount_due"),
    ).where(F.col("is_complete") & (F.col("wht_amount") != 0))
    apps = (
        t.ar_receipts.where(F.col("status") != "REV")
        .select("receipt_id", "receipt_no", "receipt_date", "check_no", F.explode("applications").alias("app"))
        .where(F.col("app.apply_date") <= F.lit(as_of))
        .select("receipt_id", "receipt_no", "receipt_date", "check_no", F.col("app.invoice_id").alias("invoice_id"),
                F.col("app.amount_applied").alias("amount_applied"))
        .join(heads.select("invoice_id"), "invoice_id", "left_semi")
    )
    paid = apps.groupBy("invoice_id").agg(F.sum("amount_applied").alias("payment_amount"))
    receipts = apps.select("invoice_id", "receipt_id", "receipt_no", "receipt_date", "check_no").distinct()
    out = (
        heads.join(paid, "invoice_id", "left")
        .withColumn("payment_amount", nz("payment_amount"))
        .withColumn("balance", F.col("amount_due") - F.col("payment_amount"))
        .withColumn("days_overdue", F.greatest(F.lit(0), F.datediff(F.lit(as_of), F.col("due_date"))))
        .join(receipts, "invoice_id", "left")
        .join(party_names(t, name_col="customer_name"), "party_id", "left")
    )
    return conform(out, CREDITABLE_COLUMNS)


def tax_creditable_withholding(spark: SparkSession, source) -> DataFrame:
    return creditable_withholding(Tables.of(spark, source))
