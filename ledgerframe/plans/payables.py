"""Payables reports: aging, open items, registers, vouchers and disbursements.

Balances as of a date ignore payments dated after it and payments voided on
or before it, and never use an invoice's current status.  Payment lists are
exploded on the executors (a narrow step) and summed per invoice before they
meet the invoice headers, so a header is never multiplied by its payments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions.dates import in_range
from ledgerframe.functions.money import nz, to_ledger
from ledgerframe.functions.text import site_address
from ledgerframe.functions.words import check_cents, check_words
from ledgerframe.operators.numbering import number_rows
from ledgerframe.operators.shaping import conform
from ledgerframe.operators.subtotals import level_rollup
from ledgerframe.plans.common import (
    accounts, account_names, ap_headers, ap_lines, party_names, party_sites, payment_applications,
)
from ledgerframe.sources.tables import Tables

AS_OF = dt.date(2017, 12, 31)
YEAR_2017 = (dt.date(2017, 1, 1), dt.date(2017, 12, 31))
JUNE_2017 = (dt.date(2017, 6, 1), dt.date(2017, 6, 30))

# Withholding tax codes and their rates (fractions of the tax base).
WHT_RATES = {"W010": "0.01", "W020": "0.02", "W100": "0.10"}
# Output VAT rate on vatable purchases and sales.
VAT_RATE = "0.12"


def wht_rate(code: Column) -> Column:
    """Rate of a withholding code as a decimal fraction; NULL for unknown codes."""
    expr = None
    for k, v in WHT_RATES.items():
        expr = (F.when(code == k, F.lit(v).cast("decimal(5,4)")) if expr is None
                else expr.when(code == k, F.lit(v).cast("decimal(5,4)")))
    return expr


def suppliers(t: Tables) -> DataFrame:
    return t.parties.select("party_id", F.col("party_no").alias("supplier_no"), F.col("name").alias("supplier_name"))


def paid_as_of(t: Tables, as_of) -> DataFrame:
    """invoice_id -> amount paid by payments dated on or before ``as_of`` and not voided by then."""
    pays = t.ap_payments.where(
        (F.col("check_date") <= F.lit(as_of))
        & ((F.col("status") != "VOIDED") | (F.col("void_date") > F.lit(as_of)))
    )
    return (
        pays.select(F.explode("invoices").alias("app"))
        .groupBy(F.col("app.invoice_id").alias("invoice_id"))
        .agg(F.sum("app.invoice_amount_paid").alias("paid"))
    )


def open_invoices(t: Tables, as_of=AS_OF, include_prepayments: bool = True) -> DataFrame:
    """Invoice headers open at ``as_of`` with ``open_amount`` in document currency."""
    heads = ap_headers(t, F.col("gl_date") <= F.lit(as_of)).where(
        F.col("cancelled_date").isNull() | (F.col("cancelled_date") > F.lit(as_of))
    )
    if not include_prepayments:
        heads = heads.where(F.col("doc_type") != "PREPAYMENT")
    return (
        heads.join(paid_as_of(t, as_of), "invoice_id", "left")
        .withColumn("open_amount", F.col("invoice_amount") - nz("paid"))
        .where(F.col("open_amount") != 0)
    )


def aging_bucket(days: Column) -> Column:
    return (
        F.when(days <= 0, "CURRENT").when(days <= 30, "1-30").when(days <= 60, "31-60")
        .when(days <= 90, "61-90").otherwise("OVER 90")
    )


# SQL shared by the as-of reports: open invoices at 2017-12-31.
OPEN_AT_YEAR_END_SQL = """
heads AS (
  SELECT invoice_id, max(invoice_no) AS invoice_no, max(voucher_no) AS voucher_no, max(doc_type) AS doc_type,
         max(party_id) AS party_id, max(invoice_date) AS invoice_date, max(gl_date) AS gl_date,
         max(due_date) AS due_date, max(cancelled_date) AS cancelled_date, max(currency) AS currency,
         max(exchange_rate) AS exchange_rate, max(invoice_amount) AS invoice_amount,
         max(liability_account_id) AS liability_account_id
  FROM ap_invoice_lines GROUP BY invoice_id),
paid AS (
  SELECT a.app.invoice_id AS invoice_id, sum(a.app.invoice_amount_paid) AS paid
  FROM (SELECT unnest(invoices) AS app FROM ap_payments
        WHERE check_date <= DATE '2017-12-31' AND (status <> 'VOIDED' OR void_date > DATE '2017-12-31')) a
  GROUP BY 1),
open AS (
  SELECT h.*, h.invoice_amount - coalesce(p.paid, 0) AS open_amount
  FROM heads h LEFT JOIN paid p ON p.invoice_id = h.invoice_id
  WHERE h.gl_date <= DATE '2017-12-31' AND (h.cancelled_date IS NULL OR h.cancelled_date > DATE '2017-12-31')
    AND h.invoice_amount - coalesce(p.paid, 0) <> 0)
"""

# --------------------------------------------------------------------------- aging summary

AGING_SUMMARY_COLUMNS = (
    "party_id bigint, supplier_no string, supplier_name string, current decimal(28,2), d1_30 decimal(28,2), "
    "d31_60 decimal(28,2), d61_90 decimal(28,2), over_90 decimal(28,2), total decimal(28,2), row_pos bigint"
)

AGING_SUMMARY_SQL = "WITH " + OPEN_AT_YEAR_END_SQL + """,
aged AS (
  SELECT party_id, round(open_amount * coalesce(exchange_rate, 1), 2) AS amt,
         DATE '2017-12-31' - coalesce(due_date, invoice_date) AS days
  FROM open WHERE doc_type <> 'PREPAYMENT'),
g AS (
  SELECT party_id,
         coalesce(sum(amt) FILTER (WHERE days <= 0), 0) AS current,
         coalesce(sum(amt) FILTER (WHERE days BETWEEN 1 AND 30), 0) AS d1_30,
         coalesce(sum(amt) FILTER (WHERE days BETWEEN 31 AND 60), 0) AS d31_60,
         coalesce(sum(amt) FILTER (WHERE days BETWEEN 61 AND 90), 0) AS d61_90,
         coalesce(sum(amt) FILTER (WHERE days > 90), 0) AS over_90
  FROM aged GROUP BY party_id)
SELECT g.party_id, p.party_no, p.name, current, d1_30, d31_60, d61_90, over_90,
       current + d1_30 + d31_60 + d61_90 + over_90 AS total,
       row_number() OVER (ORDER BY p.name NULLS LAST, g.party_id) AS row_pos
FROM g LEFT JOIN parties p ON p.party_id = g.party_id
"""


def aging_summary(t: Tables, as_of=AS_OF) -> DataFrame:
    """Open balance per supplier in ledger currency, in buckets of days past due."""
    inv = open_invoices(t, as_of, include_prepayments=False)
    amt = to_ledger(F.col("open_amount"), F.col("exchange_rate"))
    days = F.datediff(F.lit(as_of), F.coalesce("due_date", "invoice_date"))
    buckets = [
        ("current", days <= 0), ("d1_30", (days >= 1) & (days <= 30)), ("d31_60", (days >= 31) & (days <= 60)),
        ("d61_90", (days >= 61) & (days <= 90)), ("over_90", days > 90),
    ]
    per_supplier = inv.groupBy("party_id").agg(
        *[F.coalesce(F.sum(F.when(cond, amt)), F.lit(0)).alias(name) for name, cond in buckets]
    )
    out = per_supplier.withColumn("total", sum((F.col(n) for n, _ in buckets), F.lit(0))).join(
        suppliers(t), "party_id", "left"
    )
    out = number_rows(out, [F.col("supplier_name").asc_nulls_last(), F.col("party_id").asc()], "row_pos")
    return conform(out, AGING_SUMMARY_COLUMNS)


def ap_aging_summary(spark: SparkSession, source) -> DataFrame:
    return aging_summary(Tables.of(spark, source))


# --------------------------------------------------------------------------- aging detail

AGING_DETAIL_COLUMNS = (
    "invoice_id bigint, supplier_no string, supplier_name string, invoice_no string, due_date date, days int, "
    "bucket string, invoice_amount decimal(18,2), payable_amount decimal(28,2), liability_account string"
)

AGING_DETAIL_SQL = "WITH " + OPEN_AT_YEAR_END_SQL + """
SELECT o.invoice_id, p.party_no, p.name, o.invoice_no, o.due_date,
       DATE '2017-12-31' - coalesce(o.due_date, o.invoice_date) AS days,
       CASE WHEN DATE '2017-12-31' - coalesce(o.due_date, o.invoice_date) <= 0 THEN 'CURRENT'
            WHEN DATE '2017-12-31' - coalesce(o.due_date, o.invoice_date) <= 30 THEN '1-30'
            WHEN DATE '2017-12-31' - coalesce(o.due_date, o.invoice_date) <= 60 THEN '31-60'
            WHEN DATE '2017-12-31' - coalesce(o.due_date, o.invoice_date) <= 90 THEN '61-90'
            ELSE 'OVER 90' END AS bucket,
       o.invoice_amount, o.open_amount, a.account_no
FROM open o LEFT JOIN parties p ON p.party_id = o.party_id
LEFT JOIN gl_accounts a ON a.account_id = o.liability_account_id
WHERE o.doc_type <> 'PREPAYMENT'
"""


def aging_detail(t: Tables, as_of=AS_OF) -> DataFrame:
    """One row per open invoice with days past due, bucket and liability account."""
    inv = open_invoices(t, as_of, include_prepayments=False)
    days = F.datediff(F.lit(as_of), F.coalesce("due_date", "invoice_date"))
    out = (
        inv.withColumn("days", days)
        .withColumn("bucket", aging_bucket(F.col("days")))
        .withColumn("payable_amount", F.col("open_amount"))
        .join(suppliers(t), "party_id", "left")
        .join(account_names(t, "liability_account_id").select("liability_account_id",
              F.col("account_no").alias("liability_account")), "liability_account_id", "left")
    )
    return conform(out, AGING_DETAIL_COLUMNS)


def ap_aging_detail(spark: SparkSession, source) -> DataFrame:
    return aging_detail(Tables.of(spark, source))


# --------------------------------------------------------------------------- open items

OPEN_ITEMS_COLUMNS = (
    "invoice_id bigint, supplier_no string, supplier_name string, voucher_no string, invoice_no string, "
    "gl_date date, invoice_date date, due_date date, currency string, exchange_rate decimal(18,9), "
    "open_amount decimal(28,2), open_ledger decimal(28,2), ap_account string"
)

OPEN_ITEMS_SQL = "WITH " + OPEN_AT_YEAR_END_SQL + """
SELECT o.invoice_id, p.party_no, p.name, o.voucher_no, o.invoice_no, o.gl_date, o.invoice_date, o.due_date,
       o.currency, o.exchange_rate, o.open_amount, round(o.open_amount * coalesce(o.exchange_rate, 1), 2),
       a.account_no
FROM open o LEFT JOIN parties p ON p.party_id = o.party_id
LEFT JOIN gl_accounts a ON a.account_id = o.liability_account_id
"""


def open_items(t: Tables, as_of=AS_OF) -> DataFrame:
    """Invoices open at a date (prepayments included) in document and ledger currency."""
    out = (
        open_invoices(t, as_of, include_prepayments=True)
        .withColumn("open_ledger", to_ledger(F.col("open_amount"), F.col("exchange_rate")))
        .join(suppliers(t), "party_id", "left")
        .join(account_names(t, "liability_account_id").select("liability_account_id",
              F.col("account_no").alias("ap_account")), "liability_account_id", "left")
    )
    return conform(out, OPEN_ITEMS_COLUMNS)


def ap_open_items(spark: SparkSession, source) -> DataFrame:
    return open_items(Tables.of(spark, source))


# --------------------------------------------------------------------------- control reconciliation

CONTROL_RECONCILIATION_COLUMNS = (
    "party_id bigint, subledger_open decimal(28,2), gl_balance decimal(29,2), difference decimal(30,2)"
)

CONTROL_RECONCILIATION_SQL = "WITH " + OPEN_AT_YEAR_END_SQL + """,
sub AS (SELECT party_id, sum(round(open_amount * coalesce(exchange_rate, 1), 2)) AS subledger_open
        FROM open GROUP BY party_id),
gl AS (SELECT l.party_id, sum(coalesce(l.accounted_cr, 0) - coalesce(l.accounted_dr, 0)) AS gl_balance
       FROM (SELECT DISTINCT * FROM gl_journal_lines
             WHERE status = 'P' AND effective_date <= DATE '2017-12-31') l
       JOIN gl_accounts a ON a.account_id = l.account_id WHERE a.account_no = '21100'
       GROUP BY l.party_id),
j AS (SELECT coalesce(s.party_id, g.party_id) AS party_id, coalesce(s.subledger_open, 0) AS subledger_open,
             coalesce(g.gl_balance, 0) AS gl_balance
      FROM sub s FULL OUTER JOIN gl g ON s.party_id IS NOT DISTINCT FROM g.party_id)
SELECT party_id, subledger_open, gl_balance, gl_balance - subledger_open AS difference
FROM j WHERE gl_balance - subledger_open <> 0
"""


def gl_control_reconciliation(t: Tables, as_of=AS_OF, control_accounts=("21100",)) -> DataFrame:
    """Payables open balance per supplier against the posted liability-account balance."""
    sub = (
        open_invoices(t, as_of, include_prepayments=True)
        .groupBy("party_id")
        .agg(F.sum(to_ledger(F.col("open_amount"), F.col("exchange_rate"))).alias("subledger_open"))
    )
    acc = t.gl_accounts.where(F.col("account_no").isin(*control_accounts)).select("account_id")
    gl = (
        t.gl_journal_lines.where((F.col("status") == "P") & (F.col("effective_date") <= F.lit(as_of)))
        .join(acc, "account_id")
        .dropDuplicates(["journal_id", "line_num"])
        .groupBy("party_id")
        .agg(F.sum(nz("accounted_cr") - nz("accounted_dr")).alias("gl_balance"))
    )
    joined = sub.join(gl, sub["party_id"].eqNullSafe(gl["party_id"]), "full_outer").select(
        F.coalesce(sub["party_id"], gl["party_id"]).alias("party_id"),
        nz(sub["subledger_open"]).alias("subledger_open"), nz(gl["gl_balance"]).alias("gl_balance"),
    )
    out = joined.withColumn("difference", F.col("gl_balance") - F.col("subledger_open")).where(F.col("difference") != 0)
    return conform(out, CONTROL_RECONCILIATION_COLUMNS)


def ap_gl_control_reconciliation(spark: SparkSession, source) -> DataFrame:
    return gl_control_reconciliation(Tables.of(spark, source))


# --------------------------------------------------------------------------- unpaid, pending, register, list

HEADS_SQL = """
heads AS (
  SELECT invoice_id, max(invoice_no) AS invoice_no, max(voucher_no) AS voucher_no, max(doc_type) AS doc_type,
         max(party_id) AS party_id, max(terms_days) AS terms_days, max(invoice_date) AS invoice_date,
         max(gl_date) AS gl_date, max(due_date) AS due_date, max(cancelled_date) AS cancelled_date,
         max(currency) AS currency, max(exchange_rate) AS exchange_rate, max(invoice_amount) AS invoice_amount,
         max(liability_account_id) AS liability_account_id, max(is_validated) AS is_validated,
         max(is_accounted) AS is_accounted, max(approval_status) AS approval_status,
         max(created_ts) AS created_ts, max(created_by) AS created_by
  FROM ap_invoice_lines GROUP BY invoice_id)
"""

UNPAID_COLUMNS = (
    "invoice_id bigint, voucher_no string, gl_date date, created_ts timestamp_ntz, party_id bigint, "
    "supplier_name string, invoice_no string, invoice_date date, invoice_amount decimal(18,2), paid decimal(28,2), "
    "balance decimal(28,2), currency string, exchange_rate decimal(18,9), terms_days bigint, due_date date, "
    "approval_status string"
)

UNPAID_SQL = "WITH " + HEADS_SQL + """,
paid AS (SELECT a.app.invoice_id AS invoice_id, sum(a.app.invoice_amount_paid) AS paid
         FROM (SELECT unnest(invoices) AS app FROM ap_payments WHERE status <> 'VOIDED') a GROUP BY 1)
SELECT h.invoice_id, h.voucher_no, h.gl_date, h.created_ts, h.party_id, p.name, h.invoice_no, h.invoice_date,
       h.invoice_amount, coalesce(pd.paid, 0), h.invoice_amount - coalesce(pd.paid, 0), h.currency,
       h.exchange_rate, h.terms_days, h.due_date, h.approval_status
FROM heads h LEFT JOIN paid pd ON pd.invoice_id = h.invoice_id LEFT JOIN parties p ON p.party_id = h.party_id
WHERE h.gl_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31' AND h.cancelled_date IS NULL
  AND h.invoice_amount - coalesce(pd.paid, 0) <> 0
"""


def unpaid_invoices(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Uncancelled invoices with total, paid (by unvoided payments) and a nonzero balance."""
    heads = ap_headers(t, in_range(F.col("gl_date"), start, end)).where(F.col("cancelled_date").isNull())
    paid = (
        t.ap_payments.where(F.col("status") != "VOIDED")
        .select(F.explode("invoices").alias("app"))
        .groupBy(F.col("app.invoice_id").alias("invoice_id"))
        .agg(F.sum("app.invoice_amount_paid").alias("paid"))
    )
    out = (
        heads.join(paid, "invoice_id", "left")
        .withColumn("paid", nz("paid"))
        .withColumn("balance", F.col("invoice_amount") - F.col("paid"))
        .where(F.col("balance") != 0)
        .join(party_names(t, name_col="supplier_name"), "party_id", "left")
    )
    return conform(out, UNPAID_COLUMNS)


def ap_unpaid_invoices(spark: SparkSession, source) -> DataFrame:
    return unpaid_invoices(Tables.of(spark, source))


PENDING_COLUMNS = (
    "invoice_id bigint, voucher_no string, gl_date date, created_ts timestamp_ntz, party_id bigint, "
    "supplier_name string, invoice_no string, invoice_date date, invoice_amount decimal(18,2), currency string, "
    "due_date date, approval_status string, pending string"
)

PENDING_SQL = "WITH " + HEADS_SQL + """
SELECT h.invoice_id, h.voucher_no, h.gl_date, h.created_ts, h.party_id, p.name, h.invoice_no, h.invoice_date,
       h.invoice_amount, h.currency, h.due_date, h.approval_status,
       CASE WHEN NOT h.is_validated THEN 'VALIDATION' ELSE 'ACCOUNTING' END
FROM heads h LEFT JOIN parties p ON p.party_id = h.party_id
WHERE h.gl_date BETWEEN DATE '2016-01-01' AND DATE '2018-12-31' AND h.cancelled_date IS NULL
  AND (NOT h.is_validated OR NOT h.is_accounted)
"""


def pending_invoices(t: Tables, start=dt.date(2016, 1, 1), end=dt.date(2018, 12, 31)) -> DataFrame:
    """Uncancelled invoices still waiting for validation or for accounting."""
    heads = ap_headers(t, in_range(F.col("gl_date"), start, end)).where(
        F.col("cancelled_date").isNull() & (~F.col("is_validated") | ~F.col("is_accounted"))
    )
    out = heads.withColumn("pending", F.when(~F.col("is_validated"), "VALIDATION").otherwise("ACCOUNTING")).join(
        party_names(t, name_col="supplier_name"), "party_id", "left"
    )
    return conform(out, PENDING_COLUMNS)


def ap_pending_invoices(spark: SparkSession, source) -> DataFrame:
    return pending_invoices(Tables.of(spark, source))


REGISTER_COLUMNS = (
    "invoice_id bigint, voucher_no string, gl_date date, created_ts timestamp_ntz, liability_account string, "
    "party_id bigint, supplier_name string, invoice_no string, invoice_date date, invoice_amount decimal(18,2), "
    "currency string, exchange_rate decimal(18,9), terms_days bigint, due_date date, is_validated boolean, "
    "is_accounted boolean, approval_status string, is_cancelled boolean, lines_total decimal(28,2)"
)

REGISTER_SQL = "WITH " + HEADS_SQL + """,
tot AS (SELECT invoice_id, sum(amount) AS lines_total FROM (SELECT DISTINCT * FROM ap_invoice_lines) GROUP BY 1)
SELECT h.invoice_id, h.voucher_no, h.gl_date, h.created_ts, a.account_no, h.party_id, p.name, h.invoice_no,
       h.invoice_date, h.invoice_amount, h.currency, h.exchange_rate, h.terms_days, h.due_date, h.is_validated,
       h.is_accounted, h.approval_status, h.cancelled_date IS NOT NULL, t.lines_total
FROM heads h JOIN tot t ON t.invoice_id = h.invoice_id LEFT JOIN parties p ON p.party_id = h.party_id
LEFT JOIN gl_accounts a ON a.account_id = h.liability_account_id
WHERE h.gl_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
"""


def invoice_register(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """All purchase invoices (cancelled included) with state flags and the lines total."""
    lines = ap_lines(t, in_range(F.col("gl_date"), start, end))
    heads = lines.groupBy("invoice_id").agg(
        *[F.max(c).alias(c) for c in (
            "voucher_no", "gl_date", "created_ts", "liability_account_id", "party_id", "invoice_no", "invoice_date",
            "invoice_amount", "currency", "exchange_rate", "terms_days", "due_date", "is_validated", "is_accounted",
            "approval_status", "cancelled_date")],
        F.sum("amount").alias("lines_total"),
    )
    out = (
        heads.withColumn("is_cancelled", F.col("cancelled_date").isNotNull())
        .join(party_names(t, name_col="supplier_name"), "party_id", "left")
        .join(account_names(t, "liability_account_id").select("liability_account_id",
              F.col("account_no").alias("liability_account")), "liability_account_id", "left")
    )
    return conform(out, REGISTER_COLUMNS)


def ap_invoice_register(spark: SparkSession, source) -> DataFrame:
    return invoice_register(Tables.of(spark, source))


VOUCHER_LIST_COLUMNS = (
    "invoice_id bigint, voucher_no string, doc_type string, party_id bigint, supplier_name string, "
    "invoice_amount decimal(18,2), invoice_date date, gl_date date, created_ts timestamp_ntz, currency string, "
    "exchange_rate decimal(18,9), created_by string"
)

VOUCHER_LIST_SQL = "WITH " + HEADS_SQL + """
SELECT h.invoice_id, h.voucher_no, h.doc_type, h.party_id, p.name, h.invoice_amount, h.invoice_date, h.gl_date,
       h.created_ts, h.currency, h.exchange_rate, h.created_by
FROM heads h LEFT JOIN parties p ON p.party_id = h.party_id
WHERE h.gl_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
"""


def voucher_list(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """One row per payables voucher (each invoice is one voucher)."""
    out = ap_headers(t, in_range(F.col("gl_date"), start, end)).join(
        party_names(t, name_col="supplier_name"), "party_id", "left"
    )
    return conform(out, VOUCHER_LIST_COLUMNS)


def ap_voucher_list(spark: SparkSession, source) -> DataFrame:
    return voucher_list(Tables.of(spark, source))


# --------------------------------------------------------------------------- payables voucher document

VOUCHER_COLUMNS = (
    "invoice_id bigint, voucher_no string, gl_date date, supplier_no string, supplier_name string, "
    "invoice_no string, currency string, exchange_rate decimal(18,9), invoice_amount decimal(18,2), "
    "entries array<struct<seq:int,account_no:string,account_name:string,cost_center:string,debit:decimal(28,2),"
    "credit:decimal(28,2)>>, total_debit decimal(28,2), total_credit decimal(28,2), "
    "third_party array<struct<third_party_id:bigint,name:string,base:decimal(28,2),vat:decimal(28,2),"
    "wht:decimal(28,2)>>"
)

VOUCHER_SQL = """
WITH l AS (SELECT DISTINCT * FROM ap_invoice_lines),
h AS (SELECT invoice_id, max(voucher_no) AS voucher_no, max(gl_date) AS gl_date, max(party_id) AS party_id,
             max(invoice_no) AS invoice_no, max(currency) AS currency, max(exchange_rate) AS exchange_rate,
             max(invoice_amount) AS invoice_amount, max(liability_account_id) AS liability_account_id,
             max(cancelled_date) AS cancelled_date, sum(amount) AS total_amount
      FROM l GROUP BY invoice_id),
hs AS (SELECT * FROM h WHERE gl_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30' AND cancelled_date IS NULL),
e AS (
  SELECT hs.invoice_id, 1 AS seq, hs.liability_account_id AS account_id, NULL::DECIMAL(28,2) AS debit,
         hs.total_amount AS credit FROM hs
  UNION ALL
  SELECT l.invoice_id, 1 + row_number() OVER (PARTITION BY l.invoice_id ORDER BY l.line_num), l.account_id,
         CASE WHEN l.amount >= 0 THEN l.amount END, CASE WHEN l.amount < 0 THEN -l.amount END
  FROM l JOIN hs ON hs.invoice_id = l.invoice_id),
el AS (SELECT e.invoice_id,
              list({'seq': e.seq, 'account_no': a.account_no, 'account_name': a.account_name,
                    'cost_center': a.cost_center, 'debit': e.debit, 'credit': e.credit} ORDER BY e.seq) AS entries,
              coalesce(sum(e.debit), 0) AS total_debit, coalesce(sum(e.credit), 0) AS total_credit
       FROM e LEFT JOIN gl_accounts a ON a.account_id = e.account_id GROUP BY e.invoice_id),
tc AS (SELECT l.invoice_id, l.third_party_id, l.wht_code, sum(l.amount) AS wht
       FROM l JOIN hs ON hs.invoice_id = l.invoice_id
       WHERE l.line_type = 'AWT' AND l.third_party_id IS NOT NULL GROUP BY 1, 2, 3),
tb AS (SELECT invoice_id, third_party_id, wht,
              -wht * CASE wht_code WHEN 'W010' THEN 100 WHEN 'W020' THEN 50 WHEN 'W100' THEN 10 END AS base
       FROM tc),
tp AS (SELECT invoice_id, third_party_id, sum(base) AS base, sum(wht) AS wht FROM tb GROUP BY 1, 2),
tl AS (SELECT tp.invoice_id, list({'third_party_id': tp.third_party_id, 'name': p.name, 'base': tp.base,
                                   'vat': round(tp.base * 0.12, 2), 'wht': tp.wht} ORDER BY tp.third_party_id) AS tpl
       FROM tp LEFT JOIN parties p ON p.party_id = tp.third_party_id GROUP BY tp.invoice_id)
SELECT hs.invoice_id, hs.voucher_no, hs.gl_date, p.party_no, p.name, hs.invoice_no, hs.currency, hs.exchange_rate,
       hs.invoice_amount, el.entries, el.total_debit, el.total_credit, coalesce(tl.tpl, [])
FROM hs JOIN el ON el.invoice_id = hs.invoice_id
LEFT JOIN tl ON tl.invoice_id = hs.invoice_id
LEFT JOIN parties p ON p.party_id = hs.party_id
"""

THIRD_PARTY_TYPE = "array<struct<third_party_id:bigint,name:string,base:decimal(28,2),vat:decimal(28,2),wht:decimal(28,2)>>"


def voucher(t: Tables, start=JUNE_2017[0], end=JUNE_2017[1]) -> DataFrame:
    """Payables voucher per invoice: liability credit first, then one entry per line.

    A third-party list gives, per third party named on withholding lines, the
    withheld amount, the base it implies at the code's rate and 12% VAT on it.
    """
    lines = (
        t.ap_invoice_lines.where(in_range(F.col("gl_date"), start, end))
        .dropDuplicates(["invoice_id", "line_num"])
    )
    heads = lines.groupBy("invoice_id").agg(
        *[F.max(c).alias(c) for c in ("voucher_no", "gl_date", "party_id", "invoice_no", "currency", "exchange_rate",
                                      "invoice_amount", "liability_account_id", "cancelled_date")],
        F.sum("amount").alias("total_amount"),
    ).where(F.col("cancelled_date").isNull())
    live = lines.join(heads.select("invoice_id"), "invoice_id", "left_semi")
    acc = accounts(t).select("account_id", "account_no", "account_name", "cost_center")
    liability = heads.select(
        "invoice_id", F.lit(1).alias("seq"), F.col("liability_account_id").alias("account_id"),
        F.lit(None).cast("decimal(28,2)").alias("debit"), F.col("total_amount").alias("credit"),
    )
    seq = F.row_number().over(Window.partitionBy("invoice_id").orderBy("line_num")) + 1
    debits = live.select(
        "invoice_id", seq.alias("seq"), "account_id",
        F.when(F.col("amount") >= 0, F.col("amount")).alias("debit"),
        F.when(F.col("amount") < 0, -F.col("amount")).alias("credit"),
    )
    entries = (
        liability.unionByName(debits)
        .join(acc, "account_id", "left")
        .groupBy("invoice_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(
                F.col("seq").cast("int").alias("seq"), "account_no", "account_name", "cost_center",
                F.col("debit").cast("decimal(28,2)").alias("debit"), F.col("credit").cast("decimal(28,2)").alias("credit"),
            ))).alias("entries"),
            F.coalesce(F.sum("debit"), F.lit(0)).alias("total_debit"),
            F.coalesce(F.sum("credit"), F.lit(0)).alias("total_credit"),
        )
    )
    third = (
        live.where((F.col("line_type") == "AWT") & F.col("third_party_id").isNotNull())
        .groupBy("invoice_id", "third_party_id", "wht_code")
        .agg(F.sum("amount").alias("wht"))
        .withColumn("base", F.round(-F.col("wht") / wht_rate(F.col("wht_code")), 2))
        .groupBy("invoice_id", "third_party_id")
        .agg(F.sum("base").alias("base"), F.sum("wht").alias("wht"))
        .join(party_names(t, "third_party_id", "name"), "third_party_id", "left")
        .groupBy("invoice_id")
        .agg(F.sort_array(F.collect_list(F.struct(
            "third_party_id", "name", F.col("base").cast("decimal(28,2)").alias("base"),
            F.round(F.col("base") * F.lit(VAT_RATE).cast("decimal(3,2)"), 2).cast("decimal(28,2)").alias("vat"),
            F.col("wht").cast("decimal(28,2)").alias("wht"),
        ))).alias("third_party"))
    )
    out = (
        heads.join(entries, "invoice_id")
        .join(third, "invoice_id", "left")
        .withColumn("third_party", F.coalesce("third_party", F.array().cast(THIRD_PARTY_TYPE)))
        .join(suppliers(t), "party_id", "left")
    )
    return conform(out, VOUCHER_COLUMNS)


def ap_voucher(spark: SparkSession, source) -> DataFrame:
    return voucher(Tables.of(spark, source))


# --------------------------------------------------------------------------- foreign-currency voucher

FOREIGN_VOUCHER_COLUMNS = (
    "invoice_id bigint, account_no string, voucher_no string, supplier_name string, invoice_no string, "
    "currency string, exchange_rate decimal(18,9), invoice_amount decimal(18,2), invoice_ledger decimal(28,2), "
    "account_name string, entered_dr decimal(28,2), entered_cr decimal(28,2), accounted_dr decimal(28,2), "
    "accounted_cr decimal(28,2), account_net decimal(29,2), sum_entered_dr decimal(28,2), "
    "sum_entered_cr decimal(28,2), sum_accounted_dr decimal(28,2), sum_accounted_cr decimal(28,2)"
)

FOREIGN_VOUCHER_SQL = "WITH " + HEADS_SQL + """,
s AS (SELECT DISTINCT s.* FROM subledger_lines s JOIN heads h ON h.invoice_id = s.doc_id
      WHERE s.doc_kind = 'AP_INVOICE' AND h.currency <> 'PHP'
        AND s.accounting_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'),
g AS (SELECT s.doc_id AS invoice_id, a.account_no, max(a.account_name) AS account_name,
             sum(coalesce(s.entered_dr, 0)) AS entered_dr, sum(coalesce(s.entered_cr, 0)) AS entered_cr,
             sum(coalesce(s.accounted_dr, 0)) AS accounted_dr, sum(coalesce(s.accounted_cr, 0)) AS accounted_cr
      FROM s LEFT JOIN gl_accounts a ON a.account_id = s.account_id GROUP BY 1, 2),
v AS (SELECT doc_id AS invoice_id, sum(coalesce(entered_dr, 0)) AS sed, sum(coalesce(entered_cr, 0)) AS sec,
             sum(coalesce(accounted_dr, 0)) AS sad, sum(coalesce(accounted_cr, 0)) AS sac FROM s GROUP BY 1)
SELECT g.invoice_id, g.account_no, h.voucher_no, p.name, h.invoice_no, h.currency, h.exchange_rate,
       h.invoice_amount, round(h.invoice_amount * coalesce(h.exchange_rate, 1), 2), g.account_name,
       g.entered_dr, g.entered_cr, g.accounted_dr, g.accounted_cr, g.accounted_dr - g.accounted_cr,
       v.sed, v.sec, v.sad, v.sac
FROM g JOIN v ON v.invoice_id = g.invoice_id JOIN heads h ON h.invoice_id = g.invoice_id
LEFT JOIN parties p ON p.party_id = h.party_id
"""


def foreign_voucher(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1], ledger_currency: str = "PHP") -> DataFrame:
    """Foreign-currency invoice vouchers from subledger lines, netted per account."""
    heads = ap_headers(t, F.col("currency") != ledger_currency)
    sl = (
        t.subledger_lines.where((F.col("doc_kind") == "AP_INVOICE") & in_range(F.col("accounting_date"), start, end))
        .select("entry_id", "line_num", F.col("doc_id").alias("invoice_id"), "account_id", "entered_dr", "entered_cr",
                "accounted_dr", "accounted_cr")
        .join(heads.select("invoice_id"), "invoice_id", "left_semi")
        .dropDuplicates(["entry_id", "line_num"])
        .join(account_names(t), "account_id", "left")
    )
    amounts = ["entered_dr", "entered_cr", "accounted_dr", "accounted_cr"]
    per_account = sl.groupBy("invoice_id", "account_no").agg(
        F.max("account_name").alias("account_name"), *[F.sum(nz(c)).alias(c) for c in amounts]
    )
    per_invoice = sl.groupBy("invoice_id").agg(*[F.sum(nz(c)).alias("sum_" + c) for c in amounts])
    out = (
        per_account.join(per_invoice, "invoice_id")
        .join(heads, "invoice_id")
        .withColumn("invoice_ledger", to_ledger(F.col("invoice_amount"), F.col("exchange_rate")))
        .withColumn("account_net", F.col("accounted_dr") - F.col("accounted_cr"))
        .join(party_names(t, name_col="supplier_name"), "party_id", "left")
    )
    return conform(out, FOREIGN_VOUCHER_COLUMNS)


def ap_foreign_voucher(spark: SparkSession, source) -> DataFrame:
    return foreign_voucher(Tables.of(spark, source))


# --------------------------------------------------------------------------- payments

PAYMENTS_COLUMNS = (
    "payment_id bigint, pos int, method string, supplier_name string, check_no bigint, voucher_no string, "
    "check_date date, amount decimal(18,2), gl_date date, status string, or_number string, released_date date, "
    "invoice_id bigint, invoice_no string, invoice_voucher_no string, invoice_amount_paid decimal(18,2), "
    "wht_amount decimal(18,2)"
)

PAYMENTS_SQL = "WITH " + HEADS_SQL + """,
apps AS (SELECT p.*, u.app, u.pos FROM ap_payments p
         LEFT JOIN LATERAL (SELECT unnest(p.invoices) AS app, generate_subscripts(p.invoices, 1) AS pos) u ON true
         WHERE p.check_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31')
SELECT a.payment_id, a.pos, a.method, s.name, a.check_no, a.voucher_no, a.check_date, a.amount, a.gl_date,
       a.status, a.or_number, a.released_date, h.invoice_id, h.invoice_no, h.voucher_no,
       a.app.invoice_amount_paid, a.app.wht_amount
FROM apps a LEFT JOIN heads h ON h.invoice_id = a.app.invoice_id LEFT JOIN parties s ON s.party_id = a.party_id
"""


def payments(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """One row per payment and invoice paid; a payment without invoices keeps one row.

    Invoice fields, the id included, come from the invoice and are NULL when
    the listed invoice does not exist.
    """
    pays = payment_applications(t.ap_payments.where(in_range(F.col("check_date"), start, end)))
    invoices = ap_headers(t).select(
        F.col("invoice_id").alias("listed_invoice_id"), "invoice_id", "invoice_no",
        F.col("voucher_no").alias("invoice_voucher_no"),
    )
    out = (
        pays.withColumn("listed_invoice_id", F.col("app.invoice_id"))
        .withColumn("invoice_amount_paid", F.col("app.invoice_amount_paid"))
        .withColumn("wht_amount", F.col("app.wht_amount"))
        .join(invoices, "listed_invoice_id", "left")
        .join(party_names(t, name_col="supplier_name"), "party_id", "left")
    )
    return conform(out, PAYMENTS_COLUMNS)


def ap_payments(spark: SparkSession, source) -> DataFrame:
    return payments(Tables.of(spark, source))


INVOICES_WITH_PAYMENTS_COLUMNS = (
    "invoice_id bigint, app_pos int, voucher_no string, invoice_no string, invoice_date date, gl_date date, "
    "supplier_name string, invoice_amount decimal(18,2), payment_id bigint, method string, check_no bigint, "
    "payment_voucher_no string, check_date date, amount_paid decimal(18,2), payment_gl_date date, "
    "payment_status string"
)

INVOICES_WITH_PAYMENTS_SQL = "WITH " + HEADS_SQL + """,
apps AS (SELECT p.payment_id, p.method, p.check_no, p.voucher_no, p.check_date, p.status, u.app, u.pos
         FROM ap_payments p, LATERAL (SELECT unnest(p.invoices) AS app, generate_subscripts(p.invoices, 1) AS pos) u)
SELECT h.invoice_id,
       CASE WHEN a.payment_id IS NOT NULL THEN
         row_number() OVER (PARTITION BY h.invoice_id ORDER BY a.payment_id, a.pos) END AS app_pos,
       h.voucher_no, h.invoice_no, h.invoice_date, h.gl_date, s.name, h.invoice_amount, a.payment_id, a.method,
       a.check_no, a.voucher_no, a.check_date, a.app.invoice_amount_paid, a.app.gl_date, a.status
FROM heads h LEFT JOIN apps a ON a.app.invoice_id = h.invoice_id LEFT JOIN parties s ON s.party_id = h.party_id
WHERE h.invoice_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
"""


def invoices_with_payments(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Invoices in a date range with each application of a payment to them."""
    heads = ap_headers(t, in_range(F.col("invoice_date"), start, end))
    apps = (
        t.ap_payments.select(
            "payment_id", "method", "check_no", F.col("voucher_no").alias("payment_voucher_no"), "check_date",
            F.col("status").alias("payment_status"), F.posexplode("invoices").alias("list_pos", "app"),
        )
        .select("*", F.col("app.invoice_id").alias("invoice_id"),
                F.col("app.invoice_amount_paid").alias("amount_paid"), F.col("app.gl_date").alias("payment_gl_date"))
        .drop("app")
    )
    app_pos = F.row_number().over(Window.partitionBy("invoice_id").orderBy("payment_id", "list_pos"))
    out = (
        heads.join(apps, "invoice_id", "left")
        .withColumn("app_pos", F.when(F.col("payment_id").isNotNull(), app_pos))
        .join(party_names(t, name_col="supplier_name"), "party_id", "left")
    )
    return conform(out, INVOICES_WITH_PAYMENTS_COLUMNS)


def ap_invoices_with_payments(spark: SparkSession, source) -> DataFrame:
    return invoices_with_payments(Tables.of(spark, source))


# --------------------------------------------------------------------------- disbursements

DISBURSEMENT_LIST_COLUMNS = (
    "payment_id bigint, party_id bigint, supplier_name string, bank_account string, check_no bigint, "
    "voucher_no string, amount decimal(18,2), check_date date, gl_date date, status string, "
    "created_ts timestamp_ntz, created_by string"
)

DISBURSEMENT_LIST_SQL = """
SELECT p.payment_id, p.party_id, s.name, p.bank_account, p.check_no, p.voucher_no, p.amount, p.check_date,
       p.gl_date, p.status, p.created_ts, p.created_by
FROM ap_payments p LEFT JOIN parties s ON s.party_id = p.party_id
WHERE p.check_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'
"""


def disbursement_list(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """One row per check or transfer in the date range, all statuses."""
    out = t.ap_payments.where(in_range(F.col("check_date"), start, end)).join(
        party_names(t, name_col="supplier_name"), "party_id", "left"
    )
    return conform(out, DISBURSEMENT_LIST_COLUMNS)


def ap_disbursement_list(spark: SparkSession, source) -> DataFrame:
    return disbursement_list(Tables.of(spark, source))


DISBURSEMENT_INVOICES_COLUMNS = (
    "payment_id bigint, pos int, voucher_no string, supplier_name string, check_no bigint, currency string, "
    "exchange_rate decimal(18,9), amount decimal(18,2), amount_ledger decimal(28,2), invoice_id bigint, "
    "invoice_no string, invoice_currency string, invoice_exchange_rate decimal(18,9), "
    "invoice_amount_paid decimal(18,2), wht_amount decimal(18,2), net_paid decimal(19,2), paid_ledger decimal(28,2)"
)

DISBURSEMENT_INVOICES_SQL = "WITH " + HEADS_SQL + """,
apps AS (SELECT p.*, u.app, u.pos FROM ap_payments p,
         LATERAL (SELECT unnest(p.invoices) AS app, generate_subscripts(p.invoices, 1) AS pos) u
         WHERE p.check_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31' AND p.status <> 'VOIDED')
SELECT a.payment_id, a.pos, a.voucher_no, s.name, a.check_no, a.currency, a.exchange_rate, a.amount,
       round(a.amount * coalesce(a.exchange_rate, 1), 2), a.app.invoice_id, h.invoice_no, h.currency,
       h.exchange_rate, a.app.invoice_amount_paid, a.app.wht_amount,
       a.app.invoice_amount_paid + coalesce(a.app.wht_amount, 0),
       round((a.app.invoice_amount_paid + coalesce(a.app.wht_amount, 0)) *
             CASE WHEN h.invoice_id IS NOT NULL THEN coalesce(h.exchange_rate, 1)
                  ELSE coalesce(a.exchange_rate, 1) END, 2)
FROM apps a LEFT JOIN heads h ON h.invoice_id = a.app.invoice_id LEFT JOIN parties s ON s.party_id = a.party_id
"""


def disbursement_invoices(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Checks with the invoices they pay, each converted at its own document's rate."""
    pays = t.ap_payments.where(in_range(F.col("check_date"), start, end) & (F.col("status") != "VOIDED")).select(
        "*", F.posexplode("invoices").alias("_pos", "app")
    )
    invoices = ap_headers(t).select(
        "invoice_id", "invoice_no", F.col("currency").alias("invoice_currency"),
        F.col("exchange_rate").alias("invoice_exchange_rate"), F.lit(True).alias("_found"),
    )
    net_paid = F.col("invoice_amount_paid") + nz("wht_amount")
    rate = F.when(F.col("_found"), F.coalesce("invoice_exchange_rate", F.lit(1))).otherwise(
        F.coalesce("exchange_rate", F.lit(1))
    )
    out = (
        pays.select(
            "*", (F.col("_pos") + 1).alias("pos"), F.col("app.invoice_id").alias("invoice_id"),
            F.col("app.invoice_amount_paid").alias("invoice_amount_paid"), F.col("app.wht_amount").alias("wht_amount"),
        )
        .join(invoices, "invoice_id", "left")
        .withColumn("amount_ledger", to_ledger(F.col("amount"), F.col("exchange_rate")))
        .withColumn("net_paid", net_paid)
        .withColumn("paid_ledger", F.round(net_paid * rate, 2))
        .join(party_names(t, name_col="supplier_name"), "party_id", "left")
    )
    return conform(out, DISBURSEMENT_INVOICES_COLUMNS)


def ap_disbursement_invoices(spark: SparkSession, source) -> DataFrame:
    return disbursement_invoices(Tables.of(spark, source))


DISBURSEMENT_BY_BANK_COLUMNS = (
    "level string, bank_account string, check_date date, payment_id bigint, check_no bigint, "
    "supplier_name string, amount decimal(28,2)"
)

DISBURSEMENT_BY_BANK_SQL = """
WITH d AS (SELECT p.bank_account, p.check_date, p.payment_id, p.check_no, s.name AS supplier_name, p.amount
           FROM ap_payments p LEFT JOIN parties s ON s.party_id = p.party_id
           WHERE p.check_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30' AND p.status <> 'VOIDED')
SELECT 'DETAIL', bank_account, check_date, payment_id, check_no, supplier_name, amount FROM d
UNION ALL
SELECT 'BANK', bank_account, NULL, NULL, NULL, NULL, sum(amount) FROM d GROUP BY bank_account
UNION ALL
SELECT 'TOTAL', NULL, NULL, NULL, NULL, NULL, sum(amount) FROM d HAVING count(*) > 0
"""


def disbursement_by_bank(t: Tables, start=JUNE_2017[0], end=JUNE_2017[1]) -> DataFrame:
    """Payments per bank account with bank subtotals and a grand total (document currency)."""
    pays = t.ap_payments.where(in_range(F.col("check_date"), start, end) & (F.col("status") != "VOIDED")).join(
        party_names(t, name_col="supplier_name"), "party_id", "left"
    )
    out = level_rollup(
        pays,
        levels=[("BANK", ["bank_account"]), ("DETAIL", ["payment_id"])],
        measures=[F.sum("amount").alias("amount")],
        carried={"check_date": "DETAIL", "check_no": "DETAIL", "supplier_name": "DETAIL"},
    )
    return conform(out, DISBURSEMENT_BY_BANK_COLUMNS)


def ap_disbursement_by_bank(spark: SparkSession, source) -> DataFrame:
    return disbursement_by_bank(Tables.of(spark, source))


# --------------------------------------------------------------------------- check documents

CHECK_VOUCHER_COLUMNS = (
    "payment_id bigint, voucher_no string, check_no bigint, check_date date, bank_account string, "
    "supplier_name string, check_amount decimal(28,2), amount_words string, cents_words string, "
    "invoices array<struct<n:int,invoice_no:string,invoice_amount:decimal(18,2),vat:decimal(18,2),"
    "wht:decimal(18,2),pay_amount:decimal(19,2)>>, pairs array<struct<left_n:int,right_n:int>>"
)


# What the check voucher and check print return apart from the amounts in words.
CHECK_VOUCHER_AMOUNTS_SQL = """
WITH p AS (SELECT * FROM ap_payments WHERE method = 'CHECK'
           AND check_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30'),
vc AS (SELECT invoice_id, max(invoice_no) AS invoice_no, max(vat_code) AS vat_code
       FROM (SELECT DISTINCT * FROM ap_invoice_lines) GROUP BY 1),
a AS (SELECT p.payment_id, u.pos AS n, u.app.invoice_id AS invoice_id, u.app.invoice_amount_paid AS amt,
             coalesce(u.app.wht_amount, 0) AS wht
      FROM p, LATERAL (SELECT unnest(p.invoices) AS app, generate_subscripts(p.invoices, 1) AS pos) u),
l AS (SELECT a.payment_id, sum(a.amt + a.wht) AS check_amount, count(*) AS cnt,
             list({'n': a.n, 'invoice_no': vc.invoice_no, 'invoice_amount': a.amt,
                   'vat': CAST(CASE WHEN vc.vat_code = 'V12' THEN round(a.amt * 12 / 112, 2) ELSE 0 END AS DECIMAL(18,2)),
                   'wht': a.wht, 'pay_amount': a.amt + a.wht} ORDER BY a.n) AS invoices
      FROM a LEFT JOIN vc ON vc.invoice_id = a.invoice_id GROUP BY 1)
SELECT p.payment_id, p.voucher_no, p.check_no, p.check_date, p.bank_account, s.name, coalesce(l.check_amount, 0),
       coalesce(l.invoices, []),
       coalesce((SELECT list({'left_n': 2 * k - 1, 'right_n': CASE WHEN 2 * k <= l.cnt THEN 2 * k END} ORDER BY k)
                 FROM range(1, (l.cnt + 1) // 2 + 1) AS r(k)), [])
FROM p LEFT JOIN l ON l.payment_id = p.payment_id LEFT JOIN parties s ON s.party_id = p.party_id
"""


def _check_voucher_sql() -> str:
    from ledgerframe.plans.preparation import with_words_sql

    return with_words_sql(
        CHECK_VOUCHER_AMOUNTS_SQL,
        ["payment_id", "voucher_no", "check_no", "check_date", "bank_account", "supplier_name", "check_amount",
         "invoices", "pairs"],
        "check_amount",
        "payment_id, voucher_no, check_no, check_date, bank_account, supplier_name, amount, upper(sign || words), "
        "'AND ' || frac, invoices, pairs",
    )


def two_up_pairs(count: Column) -> Column:
    """Pairs (1,2), (3,4), ... of item numbers 1..count; the last right_n is NULL when count is odd."""
    k = F.sequence(F.lit(1), F.greatest((count + 1) / 2, F.lit(1)).cast("int"))
    pairs = F.transform(k, lambda i: F.struct(
        (i * 2 - 1).cast("int").alias("left_n"),
        F.when(i * 2 <= count, i * 2).cast("int").alias("right_n"),
    ))
    return F.when(count > 0, pairs).otherwise(F.array().cast("array<struct<left_n:int,right_n:int>>"))


def check_voucher(t: Tables, start=JUNE_2017[0], end=JUNE_2017[1]) -> DataFrame:
    """Check disbursement voucher per check: invoices with VAT, withholding and pay amount.

    pay_amount = invoice amount + (negative) withholding; the check amount
    is their sum; invoices are numbered in list order and paired two-up.
    """
    pays = t.ap_payments.where(in_range(F.col("check_date"), start, end) & (F.col("method") == "CHECK"))
    vat_codes = ap_lines(t).groupBy("invoice_id").agg(
        F.max("invoice_no").alias("invoice_no"), F.max("vat_code").alias("vat_code")
    )
    apps = (
        pays.select("payment_id", F.posexplode("invoices").alias("_pos", "app"))
        .select("payment_id", (F.col("_pos") + 1).cast("int").alias("n"), F.col("app.invoice_id").alias("invoice_id"),
                F.col("app.invoice_amount_paid").alias("invoice_amount"), F.col("app.wht_amount").alias("wht_amount"))
        .join(vat_codes, "invoice_id", "left")
        .withColumn("vat", F.when(F.col("vat_code") == "V12",
                                  F.round(F.col("invoice_amount") * 12 / 112, 2)).otherwise(F.lit(0)))
        .withColumn("wht", nz("wht_amount"))
        .withColumn("pay_amount", F.col("invoice_amount") + F.col("wht"))
    )
    per_check = apps.groupBy("payment_id").agg(
        F.sum("pay_amount").alias("check_amount"),
        F.sort_array(F.collect_list(F.struct(
            "n", "invoice_no", "invoice_amount", F.col("vat").cast("decimal(18,2)").alias("vat"),
            F.col("wht").cast("decimal(18,2)").alias("wht"), F.col("pay_amount").cast("decimal(19,2)").alias("pay_amount"),
        ))).alias("invoices"),
    )
    out = (
        pays.drop("invoices").join(per_check, "payment_id", "left")
        .withColumn("check_amount", nz("check_amount"))
        .withColumn("invoices", F.coalesce("invoices", F.array().cast(
            "array<struct<n:int,invoice_no:string,invoice_amount:decimal(18,2),vat:decimal(18,2),wht:decimal(18,2),"
            "pay_amount:decimal(19,2)>>")))
        .withColumn("amount_words", check_words(F.col("check_amount"), with_cents=False))
        .withColumn("cents_words", check_cents(F.col("check_amount")))
        .withColumn("pairs", two_up_pairs(F.size("invoices")))
        .join(party_names(t, name_col="supplier_name"), "party_id", "left")
    )
    return conform(out, CHECK_VOUCHER_COLUMNS)


def ap_check_voucher(spark: SparkSession, source) -> DataFrame:
    return check_voucher(Tables.of(spark, source))


CHECK_PRINT_COLUMNS = (
    "payment_id bigint, check_no bigint, check_date date, payee string, amount decimal(18,2), "
    "amount_words string, cents_words string"
)


CHECK_PRINT_AMOUNTS_SQL = """
SELECT p.payment_id, p.check_no, p.check_date,
       CASE WHEN trim(p.payee_name) <> '' THEN trim(p.payee_name) ELSE s.name END, p.amount
FROM ap_payments p LEFT JOIN parties s ON s.party_id = p.party_id
WHERE p.method = 'CHECK' AND p.status <> 'VOIDED' AND p.check_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30'
"""


def _check_print_sql() -> str:
    from ledgerframe.plans.preparation import with_words_sql

    return with_words_sql(
        CHECK_PRINT_AMOUNTS_SQL, ["payment_id", "check_no", "check_date", "payee", "amount"], "amount",
        "payment_id, check_no, check_date, payee, amount, upper(sign || words), 'AND ' || frac",
    )


def check_print(t: Tables, start=JUNE_2017[0], end=JUNE_2017[1]) -> DataFrame:
    """Print feed for a check run: payee, amount, amount in words and cents."""
    pays = t.ap_payments.where(
        in_range(F.col("check_date"), start, end) & (F.col("method") == "CHECK") & (F.col("status") != "VOIDED")
    ).join(party_names(t), "party_id", "left")
    payee = F.trim(F.col("payee_name"))
    out = (
        pays.withColumn("payee", F.when(payee != "", payee).otherwise(F.col("party_name")))
        .withColumn("amount_words", check_words(F.col("amount"), with_cents=False))
        .withColumn("cents_words", check_cents(F.col("amount")))
    )
    return conform(out, CHECK_PRINT_COLUMNS)


def ap_check_print(spark: SparkSession, source) -> DataFrame:
    return check_print(Tables.of(spark, source))


# --------------------------------------------------------------------------- purchase book

PURCHASE_BOOK_COLUMNS = (
    "invoice_id bigint, voucher_date date, party_id bigint, supplier_name string, supplier_tin string, "
    "address string, invoice_no string, amount decimal(28,2), discount decimal(28,2), vat decimal(28,2), "
    "net_purchases decimal(29,2)"
)

PURCHASE_BOOK_SQL = """
WITH l AS (SELECT DISTINCT * FROM ap_invoice_lines),
h AS (SELECT invoice_id, max(gl_date) AS gl_date, max(party_id) AS party_id, max(invoice_no) AS invoice_no,
             max(cancelled_date) AS cancelled_date,
             coalesce(sum(amount) FILTER (WHERE line_type IN ('ITEM', 'FREIGHT', 'MISCELLANEOUS') AND amount >= 0), 0) AS amount,
             coalesce(abs(sum(amount) FILTER (WHERE line_type IN ('ITEM', 'FREIGHT', 'MISCELLANEOUS') AND amount < 0)), 0) AS discount,
             coalesce(sum(amount) FILTER (WHERE line_type = 'TAX'), 0) AS vat
      FROM l GROUP BY invoice_id),
sites AS (SELECT party_id, s, pos FROM (SELECT party_id, unnest(sites) AS s, generate_subscripts(sites, 1) AS pos FROM parties)),
bill AS (SELECT party_id, arg_min(s, pos) AS s FROM sites WHERE s.use_code = 'BILL_TO' AND s.status = 'A' GROUP BY party_id)
SELECT h.invoice_id, h.gl_date, h.party_id, p.name, p.tax_no,
       nullif(concat_ws(', ', b.s.address1, b.s.address2, b.s.address3, b.s.city), ''),
       h.invoice_no, h.amount, h.discount, h.vat, h.amount - h.discount
FROM h LEFT JOIN parties p ON p.party_id = h.party_id LEFT JOIN bill b ON b.party_id = h.party_id
WHERE h.gl_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31' AND h.cancelled_date IS NULL
"""


def first_bill_to_address(t: Tables) -> DataFrame:
    """party_id -> printable address of the party's first active BILL_TO site (list order)."""
    sites = party_sites(t).where((F.col("site.use_code") == "BILL_TO") & (F.col("site.status") == "A"))
    first = sites.groupBy("party_id").agg(F.min_by("site", "site_pos").alias("site"))
    return first.select("party_id", site_address(F.col("site")).alias("address"))


def purchase_book(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Statutory purchase journal: amount, discount, VAT and net purchases per invoice."""
    lines = ap_lines(t, in_range(F.col("gl_date"), start, end))
    goods = F.col("line_type").isin("ITEM", "FREIGHT", "MISCELLANEOUS")
    heads = lines.groupBy("invoice_id").agg(
        F.max("gl_date").alias("voucher_date"), F.max("party_id").alias("party_id"),
        F.max("invoice_no").alias("invoice_no"), F.max("cancelled_date").alias("cancelled_date"),
        F.coalesce(F.sum(F.when(goods & (F.col("amount") >= 0), F.col("amount"))), F.lit(0)).alias("amount"),
        F.coalesce(F.abs(F.sum(F.when(goods & (F.col("amount") < 0), F.col("amount")))), F.lit(0)).alias("discount"),
        F.coalesce(F.sum(F.when(F.col("line_type") == "TAX", F.col("amount"))), F.lit(0)).alias("vat"),
    ).where(F.col("cancelled_date").isNull())
    party = t.parties.select("party_id", F.col("name").alias("supplier_name"), F.col("tax_no").alias("supplier_tin"))
    out = (
        heads.withColumn("net_purchases", F.col("amount") - F.col("discount"))
        .join(party, "party_id", "left")
        .join(first_bill_to_address(t), "party_id", "left")
    )
    return conform(out, PURCHASE_BOOK_COLUMNS)


def ap_purchase_book(spark: SparkSession, source) -> DataFrame:
    return purchase_book(Tables.of(spark, source))


# --------------------------------------------------------------------------- vouchers from subledger entries

SUBLEDGER_VOUCHER_COLUMNS = (
    "invoice_id bigint, voucher_no string, supplier_name string, invoice_no string, invoice_amount decimal(18,2), "
    "currency string, entries array<struct<seq:int,event_type:string,accounting_class:string,account_no:string,"
    "account_name:string,cost_center:string,debit:decimal(18,2),credit:decimal(18,2)>>, "
    "total_debit decimal(28,2), total_credit decimal(28,2)"
)

SUBLEDGER_VOUCHER_SQL = """
WITH s AS (SELECT DISTINCT * FROM subledger_lines WHERE doc_kind = 'AP_INVOICE'
           AND accounting_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30'),
{filter}
n AS (SELECT s.*, row_number() OVER (PARTITION BY s.doc_id
                                     ORDER BY CASE WHEN s.accounting_class = 'LIABILITY' THEN 0 ELSE 1 END,
                                              s.entry_id, s.line_num) AS seq FROM s {where}),
v AS (SELECT n.doc_id AS invoice_id,
             list({{'seq': n.seq, 'event_type': n.event_type, 'accounting_class': n.accounting_class,
                   'account_no': a.account_no, 'account_name': a.account_name, 'cost_center': a.cost_center,
                   'debit': n.accounted_dr, 'credit': n.accounted_cr}} ORDER BY n.seq) AS entries,
             coalesce(sum(n.accounted_dr), 0) AS total_debit, coalesce(sum(n.accounted_cr), 0) AS total_credit
      FROM n LEFT JOIN gl_accounts a ON a.account_id = n.account_id GROUP BY n.doc_id),
h AS (SELECT invoice_id, max(voucher_no) AS voucher_no, max(party_id) AS party_id, max(invoice_no) AS invoice_no,
             max(invoice_amount) AS invoice_amount, max(currency) AS currency FROM ap_invoice_lines GROUP BY 1)
SELECT v.invoice_id, h.voucher_no, p.name, h.invoice_no, h.invoice_amount, h.currency, v.entries, v.total_debit,
       v.total_credit
FROM v LEFT JOIN h ON h.invoice_id = v.invoice_id LEFT JOIN parties p ON p.party_id = h.party_id
"""

VOUCHER_FROM_SUBLEDGER_SQL = SUBLEDGER_VOUCHER_SQL.format(filter="", where="")
PREPAYMENT_VOUCHER_SQL = SUBLEDGER_VOUCHER_SQL.format(
    filter="pp AS (SELECT DISTINCT doc_id FROM s WHERE event_type = 'PREPAYMENT APPLIED'),",
    where="WHERE s.doc_id IN (SELECT doc_id FROM pp)",
)


def subledger_voucher(t: Tables, start=JUNE_2017[0], end=JUNE_2017[1], prepayments_only: bool = False) -> DataFrame:
    """Payables voucher per invoice built from its subledger entries, liability lines first.

    With ``prepayments_only`` only vouchers that apply an advance are kept;
    they hold both the invoice entries and the prepayment application
    entries, so their totals exceed the invoice amount.
    """
    sl = (
        t.subledger_lines.where((F.col("doc_kind") == "AP_INVOICE") & in_range(F.col("accounting_date"), start, end))
        .select("entry_id", "line_num", F.col("doc_id").alias("invoice_id"), "event_type", "accounting_class",
                "account_id", "accounted_dr", "accounted_cr")
        .dropDuplicates(["entry_id", "line_num"])
    )
    if prepayments_only:
        applied = sl.where(F.col("event_type") == "PREPAYMENT APPLIED").select("invoice_id").distinct()
        sl = sl.join(applied, "invoice_id", "left_semi")
    order = Window.partitionBy("invoice_id").orderBy(
        F.when(F.col("accounting_class") == "LIABILITY", 0).otherwise(1), "entry_id", "line_num"
    )
    entries = (
        sl.withColumn("seq", F.row_number().over(order).cast("int"))
        .join(accounts(t).select("account_id", "account_no", "account_name", "cost_center"), "account_id", "left")
        .groupBy("invoice_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(
                "seq", "event_type", "accounting_class", "account_no", "account_name", "cost_center",
                F.col("accounted_dr").alias("debit"), F.col("accounted_cr").alias("credit"),
            ))).alias("entries"),
            F.coalesce(F.sum("accounted_dr"), F.lit(0)).alias("total_debit"),
            F.coalesce(F.sum("accounted_cr"), F.lit(0)).alias("total_credit"),
        )
    )
    heads = ap_headers(t).select("invoice_id", "voucher_no", "party_id", "invoice_no", "invoice_amount", "currency")
    out = entries.join(heads, "invoice_id", "left").join(party_names(t, name_col="supplier_name"), "party_id", "left")
    return conform(out, SUBLEDGER_VOUCHER_COLUMNS)


def ap_voucher_subledger(spark: SparkSession, source) -> DataFrame:
    return subledger_voucher(Tables.of(spark, source))


def ap_voucher_prepayment(spark: SparkSession, source) -> DataFrame:
    """Subledger vouchers of invoices that apply an advance, with invoice and application entries."""
    return subledger_voucher(Tables.of(spark, source), prepayments_only=True)


# What the check voucher and check print return, amounts in words included.
CHECK_VOUCHER_SQL = _check_voucher_sql()
CHECK_PRINT_SQL = _check_print_sql()
