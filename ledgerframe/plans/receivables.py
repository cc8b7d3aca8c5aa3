"""Receivables and treasury reports: billing documents, receipts and deposits.

Receipt application lists are exploded on the executors and summed per
receipt or per invoice before meeting other tables.  Documents (billing
statements, memos, collection receipts) are built per document with a
bounded ``collect_list``; subtotal reports use ``groupingSets`` so every
level is computed in a single aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions.dates import in_range
from ledgerframe.functions.money import nz
from ledgerframe.functions.text import site_address
from ledgerframe.functions.words import receipt_words
from ledgerframe.operators.shaping import conform
from ledgerframe.plans.common import (
    ar_headers, ar_lines, party_names, party_sites, receipt_applications,
)
from ledgerframe.plans.payables import two_up_pairs
from ledgerframe.session import scratch_folder
from ledgerframe.sources.tables import Tables

YEAR_2017 = (dt.date(2017, 1, 1), dt.date(2017, 12, 31))
JUNE_2017 = (dt.date(2017, 6, 1), dt.date(2017, 6, 30))
AS_OF = dt.date(2017, 12, 31)

# Receivables tax codes by tax class.
VATABLE, EXEMPT, ZERO_RATED = "VAT12", "VAT-EXEMPT", "VAT0-ZR"


def _doc_lines(t: Tables, doc_type: str, start, end) -> DataFrame:
    """Distinct lines of one document type dated in range."""
    return (
        t.ar_lines.where((F.col("doc_type") == doc_type) & in_range(F.col("invoice_date"), start, end))
        .dropDuplicates(["invoice_id", "line_num"])
    )


def _class_sum(code: str, amount: Column) -> Column:
    return F.coalesce(F.sum(F.when(F.col("tax_code") == code, amount)), F.lit(0))


def _customer(t: Tables) -> DataFrame:
    return t.parties.select("party_id", F.col("name").alias("customer_name"), "tax_no", "business_style")


# --------------------------------------------------------------------------- billing statement

BILLING_COLUMNS = (
    "invoice_id bigint, invoice_no string, invoice_date date, customer_name string, tax_no string, "
    "business_style string, currency string, lines array<struct<line_num:bigint,description:string,"
    "qty:decimal(15,3),unit_price:decimal(20,8),line_amount:decimal(18,2),tax_code:string>>, "
    "vatable decimal(28,2), exempt decimal(28,2), zero_rated decimal(28,2), vat decimal(28,2), total decimal(30,2)"
)

BILLING_SQL = """
WITH l AS (SELECT DISTINCT * FROM ar_lines WHERE doc_type = 'BILLING STATEMENT'
           AND invoice_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30'),
d AS (SELECT invoice_id, max(invoice_no) AS invoice_no, max(invoice_date) AS invoice_date, max(party_id) AS party_id,
             max(currency) AS currency,
             list({'line_num': line_num, 'description': description, 'qty': qty, 'unit_price': unit_price,
                   'line_amount': line_amount, 'tax_code': tax_code} ORDER BY line_num) AS lines,
             coalesce(sum(line_amount) FILTER (WHERE tax_code = 'VAT12'), 0) AS vatable,
             coalesce(sum(line_amount) FILTER (WHERE tax_code = 'VAT-EXEMPT'), 0) AS exempt,
             coalesce(sum(line_amount) FILTER (WHERE tax_code = 'VAT0-ZR'), 0) AS zero_rated
      FROM l GROUP BY invoice_id)
SELECT d.invoice_id, d.invoice_no, d.invoice_date, p.name, p.tax_no, p.business_style, d.currency, d.lines,
       d.vatable, d.exempt, d.zero_rated, round(d.vatable * 0.12, 2),
       d.vatable + d.exempt + d.zero_rated + round(d.vatable * 0.12, 2)
FROM d LEFT JOIN parties p ON p.party_id = d.party_id
"""


def billing_statement(t: Tables, start=JUNE_2017[0], end=JUNE_2017[1]) -> DataFrame:
    """Billing document per statement: lines, sales by tax class, 12% VAT and total."""
    lines = _doc_lines(t, "BILLING STATEMENT", start, end)
    docs = lines.groupBy("invoice_id").agg(
        F.max("invoice_no").alias("invoice_no"), F.max("invoice_date").alias("invoice_date"),
        F.max("party_id").alias("party_id"), F.max("currency").alias("currency"),
        F.sort_array(F.collect_list(F.struct("line_num", "description", "qty", "unit_price", "line_amount", "tax_code")))
        .alias("lines"),
        _class_sum(VATABLE, F.col("line_amount")).alias("vatable"),
        _class_sum(EXEMPT, F.col("line_amount")).alias("exempt"),
        _class_sum(ZERO_RATED, F.col("line_amount")).alias("zero_rated"),
    )
    out = (
        docs.withColumn("vat", F.round(F.col("vatable") * 12 / 100, 2))
        .withColumn("total", F.col("vatable") + F.col("exempt") + F.col("zero_rated") + F.col("vat"))
        .join(_customer(t), "party_id", "left")
    )
    return conform(out, BILLING_COLUMNS)


def ar_billing_statement(spark: SparkSession, source) -> DataFrame:
    """The month's billing statements, written as one record each and read back."""
    out = billing_statement(Tables.of(spark, source))
    return write_billing_statements(out, scratch_folder(spark, "billing-statements")).select(out.columns)


# --------------------------------------------------------------------------- credit memos

CREDIT_MEMO_COLUMNS = (
    "invoice_id bigint, invoice_no string, invoice_date date, customer_name string, reverses_invoice_id bigint, "
    "lines array<struct<line_num:bigint,description:string,amount:decimal(18,2)>>, sales decimal(28,2), "
    "vatable decimal(28,2), exempt decimal(28,2), zero_rated decimal(28,2), vat decimal(28,2), total decimal(29,2)"
)

CREDIT_MEMO_SQL = """
WITH l AS (SELECT DISTINCT * FROM ar_lines WHERE doc_type = 'CREDIT MEMO'
           AND invoice_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'),
d AS (SELECT invoice_id, max(invoice_no) AS invoice_no, max(invoice_date) AS invoice_date, max(party_id) AS party_id,
             max(reverses_invoice_id) AS reverses_invoice_id,
             list({'line_num': line_num, 'description': description, 'amount': round(abs(line_amount), 2)}
                  ORDER BY line_num) AS lines,
             coalesce(sum(abs(line_amount)) FILTER (WHERE adjustment_id = 0), 0) AS sales,
             coalesce(sum(abs(line_amount)) FILTER (WHERE adjustment_id = 0 AND tax_code = 'VAT12'), 0) AS vatable,
             coalesce(sum(abs(line_amount)) FILTER (WHERE adjustment_id = 0 AND tax_code = 'VAT-EXEMPT'), 0) AS exempt,
             coalesce(sum(abs(line_amount)) FILTER (WHERE adjustment_id = 0 AND tax_code = 'VAT0-ZR'), 0) AS zero_rated
      FROM l GROUP BY invoice_id)
SELECT d.invoice_id, d.invoice_no, d.invoice_date, p.name, d.reverses_invoice_id, d.lines, d.sales, d.vatable,
       d.exempt, d.zero_rated, round(d.vatable * 0.12, 2), d.sales + round(d.vatable * 0.12, 2)
FROM d LEFT JOIN parties p ON p.party_id = d.party_id
"""


def credit_memo(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Credit memo document: negative lines shown positive, split by tax class, with VAT."""
    lines = _doc_lines(t, "CREDIT MEMO", start, end).withColumn("abs_amount", F.abs("line_amount"))
    base = F.col("adjustment_id") == 0
    docs = lines.groupBy("invoice_id").agg(
        F.max("invoice_no").alias("invoice_no"), F.max("invoice_date").alias("invoice_date"),
        F.max("party_id").alias("party_id"), F.max("reverses_invoice_id").alias("reverses_invoice_id"),
        F.sort_array(F.collect_list(F.struct(
            "line_num", "description", F.round("abs_amount", 2).alias("amount")))).alias("lines"),
        F.coalesce(F.sum(F.when(base, F.col("abs_amount"))), F.lit(0)).alias("sales"),
        _class_sum(VATABLE, F.when(base, F.col("abs_amount"))).alias("vatable"),
        _class_sum(EXEMPT, F.when(base, F.col("abs_amount"))).alias("exempt"),
        _class_sum(ZERO_RATED, F.when(base, F.col("abs_amount"))).alias("zero_rated"),
    )
    out = (
        docs.withColumn("vat", F.round(F.col("vatable") * 12 / 100, 2))
        .withColumn("total", F.col("sales") + F.col("vat"))
        .join(_customer(t), "party_id", "left")
    )
    return conform(out, CREDIT_MEMO_COLUMNS)


def ar_credit_memo(spark: SparkSession, source) -> DataFrame:
    return credit_memo(Tables.of(spark, source))


CREDIT_MEMO_DISCOUNT_COLUMNS = (
    "invoice_id bigint, invoice_no string, invoice_date date, customer_name string, sales decimal(28,2), "
    "discount decimal(28,2), vat decimal(28,2), total decimal(30,2)"
)

CREDIT_MEMO_DISCOUNT_SQL = """
WITH l AS (SELECT DISTINCT * FROM ar_lines WHERE doc_type = 'CREDIT MEMO'
           AND invoice_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'),
d AS (SELECT invoice_id, max(invoice_no) AS invoice_no, max(invoice_date) AS invoice_date, max(party_id) AS party_id,
             coalesce(sum(abs(line_amount)) FILTER (WHERE adjustment_id = 0), 0) AS sales,
             coalesce(sum(abs(line_amount)) FILTER (WHERE adjustment_id IS DISTINCT FROM 0), 0) AS discount,
             count(*) FILTER (WHERE adjustment_id IS DISTINCT FROM 0) AS n_discount,
             coalesce(sum(abs(tax_amount)), 0) AS vat
      FROM l GROUP BY invoice_id)
SELECT d.invoice_id, d.invoice_no, d.invoice_date, p.name, d.sales, d.discount, d.vat, d.sales - d.discount + d.vat
FROM d LEFT JOIN parties p ON p.party_id = d.party_id WHERE d.n_discount > 0
"""


def credit_memo_discount(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Credit memos with discount lines: total = sales - discount + VAT (all as magnitudes)."""
    lines = _doc_lines(t, "CREDIT MEMO", start, end)
    is_discount = ~F.col("adjustment_id").eqNullSafe(0)
    docs = lines.groupBy("invoice_id").agg(
        F.max("invoice_no").alias("invoice_no"), F.max("invoice_date").alias("invoice_date"),
        F.max("party_id").alias("party_id"),
        F.coalesce(F.sum(F.when(~is_discount, F.abs("line_amount"))), F.lit(0)).alias("sales"),
        F.coalesce(F.sum(F.when(is_discount, F.abs("line_amount"))), F.lit(0)).alias("discount"),
        F.count(F.when(is_discount, 1)).alias("n_discount"),
        F.coalesce(F.sum(F.abs("tax_amount")), F.lit(0)).alias("vat"),
    ).where(F.col("n_discount") > 0)
    out = docs.withColumn("total", F.col("sales") - F.col("discount") + F.col("vat")).join(_customer(t), "party_id", "left")
    return conform(out, CREDIT_MEMO_DISCOUNT_COLUMNS)


def ar_credit_memo_discount(spark: SparkSession, source) -> DataFrame:
    return credit_memo_discount(Tables.of(spark, source))


DEBIT_MEMO_COLUMNS = (
    "invoice_id bigint, invoice_no string, invoice_date date, customer_name string, "
    "lines array<struct<n:int,line_num:bigint,description:string,line_amount:decimal(18,2),tax_code:string>>, "
    "vatable decimal(28,2), exempt decimal(28,2), zero_rated decimal(28,2), vat decimal(28,2), total decimal(30,2)"
)

DEBIT_MEMO_SQL = """
WITH l AS (SELECT DISTINCT * FROM ar_lines WHERE doc_type = 'DEBIT MEMO'
           AND invoice_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'),
n AS (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY line_num) AS n FROM l),
d AS (SELECT invoice_id, max(invoice_no) AS invoice_no, max(invoice_date) AS invoice_date, max(party_id) AS party_id,
             list({'n': n, 'line_num': line_num, 'description': description, 'line_amount': line_amount,
                   'tax_code': tax_code} ORDER BY line_num) AS lines,
             coalesce(sum(line_amount) FILTER (WHERE tax_code = 'VAT12'), 0) AS vatable,
             coalesce(sum(line_amount) FILTER (WHERE tax_code = 'VAT-EXEMPT'), 0) AS exempt,
             coalesce(sum(line_amount) FILTER (WHERE tax_code = 'VAT0-ZR'), 0) AS zero_rated,
             coalesce(sum(tax_amount), 0) AS vat
      FROM n GROUP BY invoice_id)
SELECT d.invoice_id, d.invoice_no, d.invoice_date, p.name, d.lines, d.vatable, d.exempt, d.zero_rated, d.vat,
       d.vatable + d.exempt + d.zero_rated + d.vat
FROM d LEFT JOIN parties p ON p.party_id = d.party_id
"""


def debit_memo(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Debit memo with numbered lines and totals by tax class."""
    lines = _doc_lines(t, "DEBIT MEMO", start, end).withColumn(
        "n", F.row_number().over(Window.partitionBy("invoice_id").orderBy("line_num")).cast("int")
    )
    docs = lines.groupBy("invoice_id").agg(
        F.max("invoice_no").alias("invoice_no"), F.max("invoice_date").alias("invoice_date"),
        F.max("party_id").alias("party_id"),
        F.sort_array(F.collect_list(F.struct("n", "line_num", "description", "line_amount", "tax_code"))).alias("lines"),
        _class_sum(VATABLE, F.col("line_amount")).alias("vatable"),
        _class_sum(EXEMPT, F.col("line_amount")).alias("exempt"),
        _class_sum(ZERO_RATED, F.col("line_amount")).alias("zero_rated"),
        F.coalesce(F.sum("tax_amount"), F.lit(0)).alias("vat"),
    )
    out = docs.withColumn(
        "total", F.col("vatable") + F.col("exempt") + F.col("zero_rated") + F.col("vat")
    ).join(_customer(t), "party_id", "left")
    return conform(out, DEBIT_MEMO_COLUMNS)


def ar_debit_memo(spark: SparkSession, source) -> DataFrame:
    return debit_memo(Tables.of(spark, source))


# --------------------------------------------------------------------------- posting summary

# Natural accounts shown as columns of the monthly posting summary, in report order.
POSTING_ACCOUNTS = ["35500", "38100", "41600", "41800", "63000", "66901", "66904", "67502", "85500", "88300"]

POSTING_SUMMARY_COLUMNS = (
    "invoice_id bigint, trx_date date, currency string, invoice_no string, customer_name string, gross decimal(29,2), "
    + ", ".join(f"acct_{a} decimal(28,2)" for a in POSTING_ACCOUNTS)
)

POSTING_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM ar_lines WHERE doc_type = 'BILLING STATEMENT'
           AND gl_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30'),
d AS (SELECT invoice_id, max(invoice_date) AS trx_date, max(currency) AS currency, max(invoice_no) AS invoice_no,
             max(party_id) AS party_id, sum(line_amount + tax_amount) AS gross FROM l GROUP BY invoice_id),
s AS (SELECT DISTINCT s.* FROM subledger_lines s WHERE s.doc_kind = 'AR_INVOICE'),
p AS (SELECT d.invoice_id, a.account_no,
             sum(CASE WHEN d.gross >= 0 THEN coalesce(s.accounted_cr, 0) ELSE coalesce(s.accounted_dr, 0) END) AS amt
      FROM d JOIN s ON s.doc_id = d.invoice_id JOIN gl_accounts a ON a.account_id = s.account_id GROUP BY 1, 2)
SELECT d.invoice_id, d.trx_date, d.currency, d.invoice_no, c.name, d.gross,
""" + ",\n".join(
    f"       coalesce((SELECT amt FROM p WHERE p.invoice_id = d.invoice_id AND p.account_no = '{a}'), 0)"
    for a in POSTING_ACCOUNTS
) + """
FROM d LEFT JOIN parties c ON c.party_id = d.party_id
"""


def posting_summary(
    t: Tables, start=JUNE_2017[0], end=JUNE_2017[1], doc_type: str = "BILLING STATEMENT",
    posting_accounts=tuple(POSTING_ACCOUNTS),
) -> DataFrame:
    """Monthly document list with postings spread over fixed account columns.

    Each column takes the document's sign: credits for a positive gross,
    debits for a negative one.  The columns need not add up to gross.
    """
    lines = ar_lines(t, (F.col("doc_type") == doc_type) & in_range(F.col("gl_date"), start, end))
    docs = lines.groupBy("invoice_id").agg(
        F.max("invoice_date").alias("trx_date"), F.max("currency").alias("currency"),
        F.max("invoice_no").alias("invoice_no"), F.max("party_id").alias("party_id"),
        F.sum(F.col("line_amount") + F.col("tax_amount")).alias("gross"),
    )
    acc = t.gl_accounts.where(F.col("account_no").isin(*posting_accounts)).select("account_id", "account_no")
    postings = (
        t.subledger_lines.where(F.col("doc_kind") == "AR_INVOICE")
        .join(acc, "account_id")
        .dropDuplicates(["entry_id", "line_num"])
        .select(F.col("doc_id").alias("invoice_id"), "account_no", "accounted_dr", "accounted_cr")
        .join(docs.select("invoice_id", "gross"), "invoice_id")
        .withColumn("amt", F.when(F.col("gross") >= 0, nz("accounted_cr")).otherwise(nz("accounted_dr")))
        .groupBy("invoice_id")
        .pivot("account_no", list(posting_accounts))
        .agg(F.sum("amt"))
    )
    out = docs.join(postings, "invoice_id", "left")
    for a in posting_accounts:
        out = out.withColumn(f"acct_{a}", nz(a))
    out = out.join(party_names(t, name_col="customer_name"), "party_id", "left")
    return conform(out, POSTING_SUMMARY_COLUMNS)


def ar_posting_summary(spark: SparkSession, source) -> DataFrame:
    return posting_summary(Tables.of(spark, source))


# --------------------------------------------------------------------------- invoices never completed

INCOMPLETE_COLUMNS = (
    "invoice_id bigint, invoice_no string, doc_type string, invoice_date date, created_ts timestamp_ntz, "
    "created_by string"
)

INCOMPLETE_SQL = """
SELECT invoice_id, max(invoice_no), max(doc_type), max(invoice_date), max(created_ts), max(created_by)
FROM ar_lines GROUP BY invoice_id HAVING NOT bool_or(is_complete)
"""


def incomplete_invoices(t: Tables) -> DataFrame:
    """Receivables invoices never completed, with their creator."""
    heads = t.ar_lines.groupBy("invoice_id").agg(
        *[F.max(c).alias(c) for c in ("invoice_no", "doc_type", "invoice_date", "created_ts", "created_by")],
        F.bool_or("is_complete").alias("is_complete"),
    ).where(~F.col("is_complete"))
    return conform(heads, INCOMPLETE_COLUMNS)


def ar_incomplete_invoices(spark: SparkSession, source) -> DataFrame:
    return incomplete_invoices(Tables.of(spark, source))


# --------------------------------------------------------------------------- receipts

RECEIPTS_SUMMARY_COLUMNS = (
    "receipt_id bigint, receipt_no string, amount decimal(18,2), voucher_no string, receipt_date date, "
    "payer string, party_class string, status string, gl_date date, created_ts timestamp_ntz, created_by string"
)

RECEIPTS_SUMMARY_SQL = """
SELECT r.receipt_id, r.receipt_no, r.amount, r.voucher_no, r.receipt_date, p.name, p.party_class, r.status,
       r.gl_date, r.created_ts, r.created_by
FROM ar_receipts r LEFT JOIN parties p ON p.party_id = r.party_id
WHERE r.receipt_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
"""


def receipts_summary(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """One row per receipt with payer, customer class, status and dates."""
    party = t.parties.select("party_id", F.col("name").alias("payer"), "party_class")
    out = t.ar_receipts.where(in_range(F.col("receipt_date"), start, end)).join(party, "party_id", "left")
    return conform(out, RECEIPTS_SUMMARY_COLUMNS)


def ar_receipts_summary(spark: SparkSession, source) -> DataFrame:
    return receipts_summary(Tables.of(spark, source))


RECEIPTS_DETAIL_COLUMNS = (
    "receipt_id bigint, pos int, receipt_no string, kind string, voucher_no string, customer_name string, "
    "receipt_date date, amount decimal(18,2), invoice_id bigint, invoice_no string, amount_applied decimal(18,2), "
    "apply_date date"
)

RECEIPTS_DETAIL_SQL = """
WITH inv AS (SELECT invoice_id, max(invoice_no) AS invoice_no FROM ar_lines GROUP BY 1),
a AS (SELECT r.*, u.app, u.pos FROM ar_receipts r
      LEFT JOIN LATERAL (SELECT unnest(r.applications) AS app, generate_subscripts(r.applications, 1) AS pos) u ON true
      WHERE r.receipt_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31')
SELECT a.receipt_id, a.pos, a.receipt_no, a.kind, a.voucher_no, p.name, a.receipt_date, a.amount,
       a.app.invoice_id, inv.invoice_no, a.app.amount_applied, a.app.apply_date
FROM a LEFT JOIN inv ON inv.invoice_id = a.app.invoice_id LEFT JOIN parties p ON p.party_id = a.party_id
"""


def receipts_detail(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Receipts with each invoice application; a receipt with none keeps one row."""
    apps = receipt_applications(t.ar_receipts.where(in_range(F.col("receipt_date"), start, end))).select(
        "*", F.col("app.invoice_id").alias("invoice_id"), F.col("app.amount_applied").alias("amount_applied"),
        F.col("app.apply_date").alias("apply_date"),
    )
    out = (
        apps.join(ar_headers(t).select("invoice_id", "invoice_no"), "invoice_id", "left")
        .join(party_names(t, name_col="customer_name"), "party_id", "left")
    )
    return conform(out, RECEIPTS_DETAIL_COLUMNS)


def ar_receipts_detail(spark: SparkSession, source) -> DataFrame:
    return receipts_detail(Tables.of(spark, source))


def _applied_by_receipt(receipts: DataFrame, as_of=None) -> DataFrame:
    """receipt_id -> sum of amount_applied (applications dated on or before ``as_of``)."""
    apps = receipts.select("receipt_id", F.explode("applications").alias("app"))
    if as_of is not None:
        apps = apps.where(F.col("app.apply_date") <= F.lit(as_of))
    return apps.groupBy("receipt_id").agg(F.sum("app.amount_applied").alias("applied"))


UNAPPLIED_COLUMNS = (
    "receipt_id bigint, receipt_no string, voucher_no string, customer_name string, party_no string, "
    "location string, currency string, unidentified decimal(18,2), unapplied decimal(29,2), applied decimal(28,2), "
    "amount decimal(18,2), receipt_date date, status string"
)

UNAPPLIED_SQL = """
WITH r AS (SELECT * FROM ar_receipts WHERE kind = 'CASH' AND receipt_date <= DATE '2017-12-31' AND status <> 'REV'),
ap AS (SELECT receipt_id, sum(a.app.amount_applied) AS applied
       FROM (SELECT receipt_id, unnest(applications) AS app FROM r) a
       WHERE a.app.apply_date <= DATE '2017-12-31' GROUP BY 1),
x AS (SELECT r.*, CASE WHEN r.party_id IS NULL THEN r.amount ELSE 0 END AS unidentified,
             CASE WHEN r.party_id IS NULL THEN 0 ELSE coalesce(ap.applied, 0) END AS applied_amt,
             CASE WHEN r.party_id IS NULL THEN 0 ELSE r.amount - coalesce(ap.applied, 0) END AS unapplied
      FROM r LEFT JOIN ap ON ap.receipt_id = r.receipt_id)
SELECT x.receipt_id, x.receipt_no, x.voucher_no, p.name, p.party_no, x.location, x.currency, x.unidentified,
       x.unapplied, x.applied_amt, x.amount, x.receipt_date, x.status
FROM x LEFT JOIN parties p ON p.party_id = x.party_id
WHERE x.unapplied + x.unidentified <> 0
"""


def unapplied_receipts(t: Tables, as_of=AS_OF) -> DataFrame:
    """Cash receipts with money left over: amount = applied + unapplied + unidentified."""
    receipts = t.ar_receipts.where(
        (F.col("kind") == "CASH") & (F.col("receipt_date") <= F.lit(as_of)) & (F.col("status") != "REV")
    )
    identified = F.col("party_id").isNotNull()
    out = (
        receipts.join(_applied_by_receipt(receipts, as_of), "receipt_id", "left")
        .withColumn("unidentified", F.when(identified, F.lit(0)).otherwise(F.col("amount")))
        .withColumn("applied", F.when(identified, nz("applied")).otherwise(F.lit(0)))
        .withColumn("unapplied", F.when(identified, F.col("amount") - F.col("applied")).otherwise(F.lit(0)))
        .where(F.col("unapplied") + F.col("unidentified") != 0)
        .join(t.parties.select("party_id", F.col("name").alias("customer_name"), "party_no"), "party_id", "left")
    )
    return conform(out, UNAPPLIED_COLUMNS)


def ar_unapplied_receipts(spark: SparkSession, source) -> DataFrame:
    return unapplied_receipts(Tables.of(spark, source))


UNDERPAYMENTS_COLUMNS = (
    "invoice_id bigint, invoice_no string, invoice_date date, billed_party_id bigint, billed_name string, "
    "payer_ids array<bigint>, due decimal(29,2), paid decimal(28,2), balance decimal(30,2), wht decimal(18,2), "
    "net_balance decimal(31,2)"
)

UNDERPAYMENTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM ar_lines),
h AS (SELECT invoice_id, max(invoice_no) AS invoice_no, max(invoice_date) AS invoice_date, max(party_id) AS party_id,
             max(wht_amount) AS wht_amount, bool_and(is_complete) AS is_complete,
             sum(line_amount + tax_amount) AS due FROM l GROUP BY 1),
apps AS (SELECT r.party_id, a.app FROM ar_receipts r, LATERAL (SELECT unnest(r.applications) AS app) a
         WHERE r.status <> 'REV' AND a.app.apply_date <= DATE '2017-12-31'),
pay AS (SELECT app.invoice_id AS invoice_id, sum(app.amount_applied) AS paid,
               list(DISTINCT party_id ORDER BY party_id) FILTER (WHERE party_id IS NOT NULL) AS payer_ids
        FROM apps GROUP BY 1)
SELECT h.invoice_id, h.invoice_no, h.invoice_date, h.party_id, p.name, coalesce(pay.payer_ids, []), h.due, pay.paid,
       h.due - pay.paid, coalesce(h.wht_amount, 0), h.due - pay.paid - coalesce(h.wht_amount, 0)
FROM h JOIN pay ON pay.invoice_id = h.invoice_id LEFT JOIN parties p ON p.party_id = h.party_id
WHERE h.is_complete AND h.invoice_date <= DATE '2017-12-31' AND h.due - pay.paid > 0
"""


def underpayments(t: Tables, as_of=AS_OF) -> DataFrame:
    """Complete invoices with applications that still owe a positive balance."""
    apps = (
        t.ar_receipts.where(F.col("status") != "REV")
        .select("party_id", F.explode("applications").alias("app"))
        .where(F.col("app.apply_date") <= F.lit(as_of))
        .groupBy(F.col("app.invoice_id").alias("invoice_id"))
        .agg(F.sum("app.amount_applied").alias("paid"),
             F.sort_array(F.collect_set("party_id")).alias("payer_ids"))
    )
    lines = ar_lines(t, F.col("invoice_date") <= F.lit(as_of))
    heads = lines.groupBy("invoice_id").agg(
        *[F.max(c).alias(c) for c in ("invoice_no", "invoice_date", "party_id", "wht_amount")],
        F.bool_and("is_complete").alias("is_complete"),
        F.sum(F.col("line_amount") + F.col("tax_amount")).alias("due"),
    ).where(F.col("is_complete"))
    out = (
        heads.join(apps, "invoice_id")
        .withColumn("balance", F.col("due") - F.col("paid"))
        .where(F.col("balance") > 0)
        .withColumn("wht", nz("wht_amount"))
        .withColumn("net_balance", F.col("balance") - F.col("wht"))
        .withColumnRenamed("party_id", "billed_party_id")
        .join(party_names(t, "billed_party_id", "billed_name"), "billed_party_id", "left")
    )
    return conform(out, UNDERPAYMENTS_COLUMNS)


def ar_underpayments(spark: SparkSession, source) -> DataFrame:
    return underpayments(Tables.of(spark, source))


# --------------------------------------------------------------------------- receipt documents

COLLECTION_RECEIPT_COLUMNS = (
    "receipt_id bigint, receipt_no string, receipt_date date, customer_name string, amount decimal(18,2), "
    "words string, invoices array<struct<n:int,invoice_no:string,amount_applied:decimal(18,2),"
    "wht_amount:decimal(18,2)>>, total_paid decimal(28,2), total_wht decimal(28,2), gap decimal(29,2), "
    "gap_label string, pairs array<struct<left_n:int,right_n:int>>"
)


# What the collection receipt returns apart from the amount in words.
COLLECTION_RECEIPT_AMOUNTS_SQL = """
WITH r AS (SELECT * FROM ar_receipts WHERE kind = 'CASH'
           AND receipt_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30'),
inv AS (SELECT invoice_id, max(invoice_no) AS invoice_no FROM ar_lines GROUP BY 1),
a AS (SELECT r.receipt_id, u.pos AS n, u.app FROM r,
      LATERAL (SELECT unnest(r.applications) AS app, generate_subscripts(r.applications, 1) AS pos) u),
l AS (SELECT a.receipt_id, count(*) AS cnt, sum(a.app.amount_applied) AS total_paid,
             sum(coalesce(a.app.wht_amount, 0)) AS total_wht,
             list({'n': a.n, 'invoice_no': inv.invoice_no, 'amount_applied': a.app.amount_applied,
                   'wht_amount': a.app.wht_amount} ORDER BY a.n) AS invoices
      FROM a LEFT JOIN inv ON inv.invoice_id = a.app.invoice_id GROUP BY 1)
SELECT r.receipt_id, r.receipt_no, r.receipt_date, p.name, r.amount, coalesce(l.invoices, []),
       coalesce(l.total_paid, 0), coalesce(l.total_wht, 0), r.amount - coalesce(l.total_paid, 0),
       CASE WHEN r.amount - coalesce(l.total_paid, 0) > 0 THEN 'ADVANCE'
            WHEN r.amount - coalesce(l.total_paid, 0) < 0 THEN 'BALANCE PAYABLE' END,
       coalesce((SELECT list({'left_n': 2 * k - 1, 'right_n': CASE WHEN 2 * k <= l.cnt THEN 2 * k END} ORDER BY k)
                 FROM range(1, (l.cnt + 1) // 2 + 1) AS q(k)), [])
FROM r LEFT JOIN l ON l.receipt_id = r.receipt_id LEFT JOIN parties p ON p.party_id = r.party_id
"""


def _collection_receipt_sql() -> str:
    from ledgerframe.plans.preparation import with_words_sql

    return with_words_sql(
        COLLECTION_RECEIPT_AMOUNTS_SQL,
        ["receipt_id", "receipt_no", "receipt_date", "customer_name", "amount", "invoices", "total_paid", "total_wht",
         "gap", "gap_label", "pairs"],
        "amount",
        "receipt_id, receipt_no, receipt_date, customer_name, amount, sign || words || coalesce(' & ' || frac, ''), "
        "invoices, total_paid, total_wht, gap, gap_label, pairs",
    )


def collection_receipt(t: Tables, start=JUNE_2017[0], end=JUNE_2017[1]) -> DataFrame:
    """Collection receipt document: invoices two-up, totals, advance or balance payable, words."""
    receipts = t.ar_receipts.where(in_range(F.col("receipt_date"), start, end) & (F.col("kind") == "CASH"))
    apps = (
        receipts.select("receipt_id", F.posexplode("applications").alias("_pos", "app"))
        .select("receipt_id", (F.col("_pos") + 1).cast("int").alias("n"), F.col("app.invoice_id").alias("invoice_id"),
                F.col("app.amount_applied").alias("amount_applied"), F.col("app.wht_amount").alias("wht_amount"))
        .join(ar_headers(t).select("invoice_id", "invoice_no"), "invoice_id", "left")
        .groupBy("receipt_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("n", "invoice_no", "amount_applied", "wht_amount"))).alias("invoices"),
            F.sum("amount_applied").alias("total_paid"), F.sum(nz("wht_amount")).alias("total_wht"),
        )
    )
    gap = F.col("amount") - F.col("total_paid")
    out = (
        receipts.join(apps, "receipt_id", "left")
        .withColumn("invoices", F.coalesce("invoices", F.array().cast(
            "array<struct<n:int,invoice_no:string,amount_applied:decimal(18,2),wht_amount:decimal(18,2)>>")))
        .withColumn("total_paid", nz("total_paid"))
        .withColumn("total_wht", nz("total_wht"))
        .withColumn("gap", gap)
        .withColumn("gap_label", F.when(F.col("gap") > 0, "ADVANCE").when(F.col("gap") < 0, "BALANCE PAYABLE"))
        .withColumn("words", receipt_words(F.col("amount")))
        .withColumn("pairs", two_up_pairs(F.size("invoices")))
        .join(party_names(t, name_col="customer_name"), "party_id", "left")
    )
    return conform(out, COLLECTION_RECEIPT_COLUMNS)


def ar_collection_receipt(spark: SparkSession, source) -> DataFrame:
    return collection_receipt(Tables.of(spark, source))


MISC_RECEIPT_COLUMNS = (
    "receipt_id bigint, receipt_no string, voucher_no string, receipt_date date, payment_source string, "
    "amount decimal(18,2), currency string, applied decimal(28,2), check_bank string, comments string, words string"
)


MISC_RECEIPT_AMOUNTS_SQL = """
WITH r AS (SELECT * FROM ar_receipts WHERE kind = 'MISC'
           AND receipt_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'),
a AS (SELECT receipt_id, sum(app.amount_applied) AS applied FROM (SELECT receipt_id, unnest(applications) AS app FROM r)
      GROUP BY 1)
SELECT r.receipt_id, r.receipt_no, r.voucher_no, r.receipt_date, r.payment_source, r.amount, r.currency,
       coalesce(a.applied, 0), r.check_bank, r.comments
FROM r LEFT JOIN a ON a.receipt_id = r.receipt_id
"""


def _misc_receipt_sql() -> str:
    from ledgerframe.plans.preparation import with_words_sql

    return with_words_sql(
        MISC_RECEIPT_AMOUNTS_SQL,
        ["receipt_id", "receipt_no", "voucher_no", "receipt_date", "payment_source", "amount", "currency", "applied",
         "check_bank", "comments"],
        "amount",
        "receipt_id, receipt_no, voucher_no, receipt_date, payment_source, amount, currency, applied, check_bank, "
        "comments, sign || words || coalesce(' & ' || frac, '')",
    )


def misc_receipt(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Receipts for cash with no invoice: source, comment, amount and amount in words."""
    receipts = t.ar_receipts.where(in_range(F.col("receipt_date"), start, end) & (F.col("kind") == "MISC"))
    out = (
        receipts.join(_applied_by_receipt(receipts), "receipt_id", "left")
        .withColumn("applied", nz("applied"))
        .withColumn("words", receipt_words(F.col("amount")))
    )
    return conform(out, MISC_RECEIPT_COLUMNS)


def ar_misc_receipt(spark: SparkSession, source) -> DataFrame:
    return misc_receipt(Tables.of(spark, source))


RECEIPT_REGISTER_COLUMNS = (
    "receipt_id bigint, receipt_no string, voucher_no string, receipt_date date, payer string, tax_no string, "
    "address string, check_no string, check_bank string, method string, currency string, amount decimal(18,2)"
)

RECEIPT_REGISTER_SQL = """
WITH sites AS (SELECT p.party_id, s FROM parties p, unnest(p.sites) AS u(s))
SELECT r.receipt_id, r.receipt_no, r.voucher_no, r.receipt_date, p.name, coalesce(st.s.tax_no, p.tax_no),
       nullif(concat_ws(', ', st.s.address1, st.s.address2, st.s.address3, st.s.city), ''),
       r.check_no, r.check_bank, r.method, r.currency, r.amount
FROM ar_receipts r LEFT JOIN parties p ON p.party_id = r.party_id
LEFT JOIN sites st ON st.party_id = r.party_id AND st.s.site_id = r.site_id
WHERE r.receipt_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31' AND r.status <> 'REV'
"""


def document_sites(t: Tables) -> DataFrame:
    """(party_id, site_id) -> the site's tax number and printable address."""
    return party_sites(t).select(
        "party_id", F.col("site.site_id").alias("site_id"), F.col("site.tax_no").alias("site_tax_no"),
        site_address(F.col("site")).alias("address"),
    )


def receipt_register(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Statutory receipt register with payer, tax number, address and check reference."""
    receipts = t.ar_receipts.where(in_range(F.col("receipt_date"), start, end) & (F.col("status") != "REV"))
    party = t.parties.select("party_id", F.col("name").alias("payer"), F.col("tax_no").alias("party_tax_no"))
    out = (
        receipts.join(party, "party_id", "left")
        .join(document_sites(t), ["party_id", "site_id"], "left")
        .withColumn("tax_no", F.coalesce("site_tax_no", "party_tax_no"))
    )
    return conform(out, RECEIPT_REGISTER_COLUMNS)


def ar_receipt_register(spark: SparkSession, source) -> DataFrame:
    return receipt_register(Tables.of(spark, source))


# --------------------------------------------------------------------------- deposits

DEPOSIT_DETAIL_COLUMNS = (
    "level string, method string, bank_account string, location string, receipt_id bigint, pos int, "
    "receipt_no string, invoice_no string, amount_applied decimal(28,2), receipt_amount decimal(28,2)"
)

DEPOSIT_DETAIL_SQL = """
WITH r AS (SELECT * FROM ar_receipts WHERE receipt_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30'
           AND status <> 'REV'),
inv AS (SELECT invoice_id, max(invoice_no) AS invoice_no FROM ar_lines GROUP BY 1),
a AS (SELECT r.*, u.app, u.pos FROM r
      LEFT JOIN LATERAL (SELECT unnest(r.applications) AS app, generate_subscripts(r.applications, 1) AS pos) u ON true),
per AS (SELECT receipt_id, max(method) AS method, max(bank_account) AS bank_account, max(location) AS location,
               max(amount) AS amount, sum(app.amount_applied) AS applied FROM a GROUP BY receipt_id)
SELECT 'DETAIL', a.method, a.bank_account, a.location, a.receipt_id, a.pos, a.receipt_no, inv.invoice_no,
       a.app.amount_applied, a.amount
FROM a LEFT JOIN inv ON inv.invoice_id = a.app.invoice_id
UNION ALL
SELECT 'GROUP', method, bank_account, location, NULL, NULL, NULL, NULL, sum(applied), sum(amount)
FROM per GROUP BY method, bank_account, location
UNION ALL
SELECT 'TOTAL', NULL, NULL, NULL, NULL, NULL, NULL, NULL, sum(applied), sum(amount) FROM per HAVING count(*) > 0
"""


def deposit_detail(t: Tables, start=JUNE_2017[0], end=JUNE_2017[1]) -> DataFrame:
    """Deposits down to receipt and applied invoice, with group and report totals.

    Receipts are totalled once per receipt before the group levels, so a
    receipt with several applications is not counted several times.
    """
    receipts = t.ar_receipts.where(in_range(F.col("receipt_date"), start, end) & (F.col("status") != "REV"))
    details = (
        receipt_applications(receipts)
        .select("method", "bank_account", "location", "receipt_id", "pos", "receipt_no",
                F.col("app.invoice_id").alias("invoice_id"), F.col("app.amount_applied").alias("amount_applied"),
                F.col("amount").alias("receipt_amount"))
        .join(ar_headers(t).select("invoice_id", "invoice_no"), "invoice_id", "left")
        .withColumn("level", F.lit("DETAIL"))
    )
    per_receipt = receipts.join(_applied_by_receipt(receipts), "receipt_id", "left")
    groups = per_receipt.groupingSets(
        [["method", "bank_account", "location"], []], "method", "bank_account", "location"
    ).agg(
        F.sum("applied").alias("amount_applied"), F.sum("amount").alias("receipt_amount"),
        F.grouping_id().alias("_gid"),
    ).withColumn("level", F.when(F.col("_gid") == 0, "GROUP").otherwise("TOTAL"))
    out = conform(details, DEPOSIT_DETAIL_COLUMNS).unionByName(
        conform(groups.select("*", *[F.lit(None).alias(c) for c in ("receipt_id", "pos", "receipt_no", "invoice_no")]),
                DEPOSIT_DETAIL_COLUMNS)
    )
    return out


def ar_deposit_detail(spark: SparkSession, source) -> DataFrame:
    return deposit_detail(Tables.of(spark, source))


DEPOSIT_SUMMARY_COLUMNS = (
    "level string, bank_account string, location string, currency string, receipt_count bigint, amount decimal(28,2)"
)

DEPOSIT_SUMMARY_SQL = """
WITH r AS (SELECT * FROM ar_receipts WHERE receipt_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30'
           AND status <> 'REV')
SELECT 'DETAIL', bank_account, location, currency, count(*), sum(amount) FROM r GROUP BY bank_account, location, currency
UNION ALL
SELECT 'BANK', bank_account, NULL, currency, count(*), sum(amount) FROM r GROUP BY bank_account, currency
UNION ALL
SELECT 'TOTAL', NULL, NULL, currency, count(*), sum(amount) FROM r GROUP BY currency
"""


def deposit_summary(t: Tables, start=JUNE_2017[0], end=JUNE_2017[1]) -> DataFrame:
    """Deposits by bank account, location and currency with bank subtotals and currency totals."""
    receipts = t.ar_receipts.where(in_range(F.col("receipt_date"), start, end) & (F.col("status") != "REV"))
    out = receipts.groupingSets(
        [["bank_account", "location", "currency"], ["bank_account", "currency"], ["currency"]],
        "bank_account", "location", "currency",
    ).agg(
        F.count(F.lit(1)).alias("receipt_count"), F.sum("amount").alias("amount"),
        F.grouping_id().alias("_gid"),
    ).withColumn("level", F.when(F.col("_gid") == 0, "DETAIL").when(F.col("_gid") == 2, "BANK").otherwise("TOTAL"))
    return conform(out, DEPOSIT_SUMMARY_COLUMNS)


def ar_deposit_summary(spark: SparkSession, source) -> DataFrame:
    return deposit_summary(Tables.of(spark, source))


def write_billing_statements(df: DataFrame, path: str) -> DataFrame:
    """One self-contained JSON record per billing statement, in a folder per month; returns the records read back."""
    from ledgerframe.plans.outputs import burst_documents

    return burst_documents(df, "invoice_id", "invoice_date", path)


# What the collection and miscellaneous receipts return, amounts in words included.
COLLECTION_RECEIPT_SQL = _collection_receipt_sql()
MISC_RECEIPT_SQL = _misc_receipt_sql()
