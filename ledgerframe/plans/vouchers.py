"""Printable journal vouchers: one nested record per journal, payment or receipt.

Each voucher is built by grouping its own lines (a bounded group) into an
ordered array.  Repeated extract rows collapse in the map-side half of
the de-duplication, so a voucher with many copies of a line never moves
those copies whole into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.dates import in_range
from ledgerframe.functions.money import net
from ledgerframe.operators.joins import left_join_sparse
from ledgerframe.operators.shaping import conform
from ledgerframe.plans.common import accounts, account_names, ap_headers, party_names
from ledgerframe.session import scratch_folder
from ledgerframe.sources.sinks import write_partitioned
from ledgerframe.sources.tables import Tables

JUNE_2017 = (dt.date(2017, 6, 1), dt.date(2017, 6, 30))

LINE_STRUCT = (
    "array<struct<line_num:bigint,account_no:string,account_name:string,cost_center:string,employee_no:string,"
    "model:string,entered_dr:decimal(18,2),entered_cr:decimal(18,2),description:string>>"
)


def _journal_lines(t: Tables, cond) -> DataFrame:
    """Distinct ledger lines passing ``cond``, with account fields."""
    lines = t.gl_journal_lines.where(cond).dropDuplicates(["journal_id", "line_num"])
    acc = accounts(t).select("account_id", "account_no", "account_name", "cost_center", "model")
    return lines.join(acc, "account_id", "left")


def _line_array():
    return F.sort_array(
        F.collect_list(
            F.struct(
                "line_num", "account_no", "account_name", "cost_center", "employee_no", "model",
                "entered_dr", "entered_cr", "description",
            )
        )
    )


# --------------------------------------------------------------------------- journal voucher

JOURNAL_VOUCHER_COLUMNS = (
    "journal_id bigint, voucher_no string, je_source string, posted_date date, effective_date date, "
    "total_entered_dr decimal(28,2), total_entered_cr decimal(28,2), lines " + LINE_STRUCT
)

JOURNAL_VOUCHER_SQL = """
WITH l AS (SELECT DISTINCT * FROM gl_journal_lines
           WHERE status = 'P' AND effective_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30')
SELECT l.journal_id, max(l.voucher_no), max(l.je_source), max(l.posted_date), max(l.effective_date),
       coalesce(sum(l.entered_dr), 0), coalesce(sum(l.entered_cr), 0),
       list({'line_num': l.line_num, 'account_no': a.account_no, 'account_name': a.account_name,
             'cost_center': a.cost_center, 'employee_no': l.employee_no, 'model': a.model,
             'entered_dr': l.entered_dr, 'entered_cr': l.entered_cr, 'description': l.description}
            ORDER BY l.line_num)
FROM l LEFT JOIN gl_accounts a ON a.account_id = l.account_id
GROUP BY l.journal_id
"""


def journal_voucher(t: Tables, start=JUNE_2017[0], end=JUNE_2017[1]) -> DataFrame:
    """One record per posted journal: ordered lines with named accounts and totals."""
    lines = _journal_lines(t, (F.col("status") == "P") & in_range(F.col("effective_date"), start, end))
    out = lines.groupBy("journal_id").agg(
        F.max("voucher_no").alias("voucher_no"), F.max("je_source").alias("je_source"),
        F.max("posted_date").alias("posted_date"), F.max("effective_date").alias("effective_date"),
        F.coalesce(F.sum("entered_dr"), F.lit(0)).alias("total_entered_dr"),
        F.coalesce(F.sum("entered_cr"), F.lit(0)).alias("total_entered_cr"),
        _line_array().alias("lines"),
    )
    return conform(out, JOURNAL_VOUCHER_COLUMNS)


def gl_journal_voucher(spark: SparkSession, source) -> DataFrame:
    """The month's journal vouchers, written as one record each and read back."""
    out = journal_voucher(Tables.of(spark, source))
    path = scratch_folder(spark, "journal-vouchers")
    write_journal_vouchers(out, path)
    return spark.read.schema(out.schema).json(path).select(out.columns)


def write_journal_vouchers(df: DataFrame, path: str) -> None:
    """One self-contained JSON record per voucher, in a folder per period."""
    out = df.withColumn("period", F.date_format(F.trunc("effective_date", "month"), "yyyy-MM"))
    write_partitioned(out, path, ["period"], fmt="json")


# --------------------------------------------------------------------------- payables journal voucher

JOURNAL_VOUCHER_PAYABLES_COLUMNS = (
    "journal_id bigint, voucher_no string, voucher_date date, total_entered_dr decimal(28,2), "
    "total_entered_cr decimal(28,2), lines " + LINE_STRUCT + ", "
    "parties array<struct<party_id:bigint,party_name:string,amount:decimal(29,2)>>"
)

JOURNAL_VOUCHER_PAYABLES_SQL = """
WITH l AS (SELECT DISTINCT * FROM gl_journal_lines
           WHERE je_source = 'Payables' AND je_category = 'Purchase Invoices'
             AND effective_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30'),
v AS (
  SELECT l.journal_id, max(l.voucher_no) AS voucher_no, max(l.effective_date) AS voucher_date,
         coalesce(sum(l.entered_dr), 0) AS total_entered_dr, coalesce(sum(l.entered_cr), 0) AS total_entered_cr,
         list({'line_num': l.line_num, 'account_no': a.account_no, 'account_name': a.account_name,
               'cost_center': a.cost_center, 'employee_no': l.employee_no, 'model': a.model,
               'entered_dr': l.entered_dr, 'entered_cr': l.entered_cr, 'description': l.description}
              ORDER BY l.line_num) AS lines
  FROM l LEFT JOIN gl_accounts a ON a.account_id = l.account_id GROUP BY l.journal_id),
pa AS (
  SELECT journal_id, party_id, sum(coalesce(entered_dr, 0) - coalesce(entered_cr, 0)) AS amount
  FROM l WHERE party_id IS NOT NULL GROUP BY journal_id, party_id),
pl AS (
  SELECT pa.journal_id, list({'party_id': pa.party_id, 'party_name': p.name, 'amount': pa.amount}
                             ORDER BY pa.party_id) AS parties
  FROM pa LEFT JOIN parties p ON p.party_id = pa.party_id GROUP BY pa.journal_id)
SELECT v.journal_id, v.voucher_no, v.voucher_date, v.total_entered_dr, v.total_entered_cr, v.lines,
       coalesce(pl.parties, []) AS parties
FROM v LEFT JOIN pl ON pl.journal_id = v.journal_id
"""


def journal_voucher_payables(
    t: Tables, start=JUNE_2017[0], end=JUNE_2017[1], category: str = "Purchase Invoices"
) -> DataFrame:
    """Payables journal vouchers with lines and a signed amount per party (debit positive)."""
    cond = (F.col("je_source") == "Payables") & (F.col("je_category") == category) & in_range(
        F.col("effective_date"), start, end
    )
    lines = _journal_lines(t, cond)
    vouchers = lines.groupBy("journal_id").agg(
        F.max("voucher_no").alias("voucher_no"), F.max("effective_date").alias("voucher_date"),
        F.coalesce(F.sum("entered_dr"), F.lit(0)).alias("total_entered_dr"),
        F.coalesce(F.sum("entered_cr"), F.lit(0)).alias("total_entered_cr"),
        _line_array().alias("lines"),
    )
    per_party = (
        lines.where(F.col("party_id").isNotNull())
        .groupBy("journal_id", "party_id")
        .agg(F.sum(net("entered_dr", "entered_cr")).alias("amount"))
        .join(party_names(t), "party_id", "left")
        .groupBy("journal_id")
        .agg(F.sort_array(F.collect_list(F.struct("party_id", "party_name", "amount"))).alias("parties"))
    )
    out = vouchers.join(per_party, "journal_id", "left").withColumn(
        "parties", F.coalesce("parties", F.array().cast("array<struct<party_id:bigint,party_name:string,amount:decimal(29,2)>>"))
    )
    return conform(out, JOURNAL_VOUCHER_PAYABLES_COLUMNS)


def gl_journal_voucher_payables(spark: SparkSession, source) -> DataFrame:
    return journal_voucher_payables(Tables.of(spark, source))


# --------------------------------------------------------------------------- payment journal voucher (ledger)

JOURNAL_VOUCHER_PAYMENTS_COLUMNS = (
    "journal_id bigint, line_num bigint, voucher_no string, posted_date date, account_no string, "
    "account_name string, cost_center string, entered_dr decimal(18,2), entered_cr decimal(18,2), "
    "payment_id bigint, check_no bigint, check_voucher_no string, invoice_no string, total_dr decimal(28,2), "
    "total_cr decimal(28,2)"
)

JOURNAL_VOUCHER_PAYMENTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM gl_journal_lines
           WHERE status = 'P' AND je_source = 'Payables' AND je_category = 'Payments'
             AND effective_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30'),
tot AS (SELECT journal_id, coalesce(sum(entered_dr), 0) AS total_dr, coalesce(sum(entered_cr), 0) AS total_cr
        FROM l GROUP BY journal_id),
links AS (SELECT DISTINCT journal_id, journal_line_num, doc_id, applied_doc_id FROM subledger_lines
          WHERE doc_kind = 'AP_PAYMENT'),
inv AS (SELECT invoice_id, max(invoice_no) AS invoice_no FROM ap_invoice_lines GROUP BY invoice_id)
SELECT l.journal_id, l.line_num, l.voucher_no, l.posted_date, a.account_no, a.account_name, a.cost_center,
       l.entered_dr, l.entered_cr, k.doc_id AS payment_id, p.check_no, p.voucher_no AS check_voucher_no,
       i.invoice_no, t.total_dr, t.total_cr
FROM l JOIN tot t ON t.journal_id = l.journal_id
LEFT JOIN gl_accounts a ON a.account_id = l.account_id
LEFT JOIN links k ON k.journal_id = l.journal_id AND k.journal_line_num = l.line_num
LEFT JOIN ap_payments p ON p.payment_id = k.doc_id
LEFT JOIN inv i ON i.invoice_id = k.applied_doc_id
"""


def journal_voucher_payments(t: Tables, start=JUNE_2017[0], end=JUNE_2017[1]) -> DataFrame:
    """Posted payment journal lines with payment, check and invoice references and journal totals."""
    cond = (F.col("status") == "P") & (F.col("je_source") == "Payables") & (F.col("je_category") == "Payments") & in_range(
        F.col("effective_date"), start, end
    )
    lines = _journal_lines(t, cond)
    totals = lines.groupBy("journal_id").agg(
        F.coalesce(F.sum("entered_dr"), F.lit(0)).alias("total_dr"),
        F.coalesce(F.sum("entered_cr"), F.lit(0)).alias("total_cr"),
    )
    links = (
        t.subledger_lines.where((F.col("doc_kind") == "AP_PAYMENT") & F.col("journal_id").isNotNull())
        .select("journal_id", F.col("journal_line_num").alias("line_num"), F.col("doc_id").alias("payment_id"),
                F.col("applied_doc_id").alias("invoice_id"))
        .distinct()
    )
    payments = t.ap_payments.select("payment_id", "check_no", F.col("voucher_no").alias("check_voucher_no"))
    invoices = ap_headers(t).select("invoice_id", "invoice_no")
    # Most ledger lines have no link, so the links get their documents before the lines join them.
    paid = links.join(payments, "payment_id", "left")
    traced = left_join_sparse(paid, invoices, ["invoice_id"], ["journal_id", "line_num"])
    out = lines.join(totals, "journal_id").join(traced, ["journal_id", "line_num"], "left")
    return conform(out, JOURNAL_VOUCHER_PAYMENTS_COLUMNS)


def gl_journal_voucher_payments(spark: SparkSession, source) -> DataFrame:
    return journal_voucher_payments(Tables.of(spark, source))


# --------------------------------------------------------------------------- payment events (subledger)

PAYMENT_EVENTS_COLUMNS = (
    "payment_id bigint, event_type string, voucher_no string, check_no bigint, voucher_date date, "
    "total_accounted_dr decimal(28,2), total_accounted_cr decimal(28,2), fx_net decimal(29,2), "
    "lines array<struct<entry_id:bigint,line_num:bigint,account_no:string,account_name:string,cost_center:string,"
    "accounting_class:string,accounted_dr:decimal(18,2),accounted_cr:decimal(18,2)>>"
)

PAYMENT_EVENTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM subledger_lines
           WHERE doc_kind = 'AP_PAYMENT' AND accounting_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30')
SELECT s.doc_id AS payment_id, s.event_type, max(p.voucher_no), max(p.check_no), min(s.accounting_date),
       coalesce(sum(s.accounted_dr), 0), coalesce(sum(s.accounted_cr), 0),
       coalesce(sum(CASE WHEN s.accounting_class = 'EXCHANGE GAIN LOSS'
                         THEN coalesce(s.accounted_dr, 0) - coalesce(s.accounted_cr, 0) END), 0),
       list({'entry_id': s.entry_id, 'line_num': s.line_num, 'account_no': a.account_no,
             'account_name': a.account_name, 'cost_center': a.cost_center, 'accounting_class': s.accounting_class,
             'accounted_dr': s.accounted_dr, 'accounted_cr': s.accounted_cr} ORDER BY s.entry_id, s.line_num)
FROM s LEFT JOIN gl_accounts a ON a.account_id = s.account_id
LEFT JOIN ap_payments p ON p.payment_id = s.doc_id
GROUP BY s.doc_id, s.event_type
"""


def journal_voucher_payment_events(t: Tables, start=JUNE_2017[0], end=JUNE_2017[1]) -> DataFrame:
    """Payment accounting from the subledger, one voucher per payment and event type.

    Totals restart for every voucher; ``fx_net`` is the exchange gain or loss
    (accounted debit - credit on exchange lines).
    """
    sl = (
        t.subledger_lines.where((F.col("doc_kind") == "AP_PAYMENT") & in_range(F.col("accounting_date"), start, end))
        .dropDuplicates(["entry_id", "line_num"])
        .join(accounts(t).select("account_id", "account_no", "account_name", "cost_center"), "account_id", "left")
    )
    fx = F.when(F.col("accounting_class") == "EXCHANGE GAIN LOSS", net("accounted_dr", "accounted_cr"))
    vouchers = sl.groupBy(F.col("doc_id").alias("payment_id"), "event_type").agg(
        F.min("accounting_date").alias("voucher_date"),
        F.coalesce(F.sum("accounted_dr"), F.lit(0)).alias("total_accounted_dr"),
        F.coalesce(F.sum("accounted_cr"), F.lit(0)).alias("total_accounted_cr"),
        F.coalesce(F.sum(fx), F.lit(0)).alias("fx_net"),
        F.sort_array(F.collect_list(F.struct(
            "entry_id", "line_num", "account_no", "account_name", "cost_center", "accounting_class",
            "accounted_dr", "accounted_cr",
        ))).alias("lines"),
    )
    payments = t.ap_payments.select("payment_id", "voucher_no", "check_no")
    return conform(vouchers.join(payments, "payment_id", "left"), PAYMENT_EVENTS_COLUMNS)


def gl_journal_voucher_payment_events(spark: SparkSession, source) -> DataFrame:
    return journal_voucher_payment_events(Tables.of(spark, source))


# --------------------------------------------------------------------------- receipt vouchers

RECEIPT_VOUCHER_COLUMNS = (
    "receipt_id bigint, account_no string, receipt_no string, voucher_no string, accounting_date date, "
    "account_name string, accounted_dr decimal(28,2), accounted_cr decimal(28,2), voucher_dr decimal(28,2), "
    "voucher_cr decimal(28,2)"
)

RECEIPT_VOUCHER_SQL = """
WITH s AS (SELECT DISTINCT * FROM subledger_lines
           WHERE doc_kind = 'AR_RECEIPT' AND accounting_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30'),
g AS (SELECT s.doc_id AS receipt_id, a.account_no, min(s.accounting_date) AS accounting_date,
             max(a.account_name) AS account_name, coalesce(sum(s.accounted_dr), 0) AS accounted_dr,
             coalesce(sum(s.accounted_cr), 0) AS accounted_cr
      FROM s LEFT JOIN gl_accounts a ON a.account_id = s.account_id GROUP BY 1, 2),
v AS (SELECT doc_id AS receipt_id, coalesce(sum(accounted_dr), 0) AS voucher_dr,
             coalesce(sum(accounted_cr), 0) AS voucher_cr FROM s GROUP BY 1)
SELECT g.receipt_id, g.account_no, r.receipt_no, r.voucher_no, g.accounting_date, g.account_name,
       g.accounted_dr, g.accounted_cr, v.voucher_dr, v.voucher_cr
FROM g JOIN v ON v.receipt_id = g.receipt_id LEFT JOIN ar_receipts r ON r.receipt_id = g.receipt_id
"""


def journal_voucher_receipts(t: Tables, start=JUNE_2017[0], end=JUNE_2017[1]) -> DataFrame:
    """Receipt accounting per receipt and account, with the receipt's voucher totals."""
    sl = (
        t.subledger_lines.where((F.col("doc_kind") == "AR_RECEIPT") & in_range(F.col("accounting_date"), start, end))
        .select("entry_id", "line_num", F.col("doc_id").alias("receipt_id"), "account_id", "accounting_date",
                "accounted_dr", "accounted_cr")
        .dropDuplicates(["entry_id", "line_num"])
        .join(account_names(t), "account_id", "left")
    )
    per_account = sl.groupBy("receipt_id", "account_no").agg(
        F.min("accounting_date").alias("accounting_date"), F.max("account_name").alias("account_name"),
        F.coalesce(F.sum("accounted_dr"), F.lit(0)).alias("accounted_dr"),
        F.coalesce(F.sum("accounted_cr"), F.lit(0)).alias("accounted_cr"),
    )
    per_voucher = sl.groupBy("receipt_id").agg(
        F.coalesce(F.sum("accounted_dr"), F.lit(0)).alias("voucher_dr"),
        F.coalesce(F.sum("accounted_cr"), F.lit(0)).alias("voucher_cr"),
    )
    receipts = t.ar_receipts.select("receipt_id", "receipt_no", "voucher_no")
    out = per_account.join(per_voucher, "receipt_id").join(receipts, "receipt_id", "left")
    return conform(out, RECEIPT_VOUCHER_COLUMNS)


def gl_journal_voucher_receipts(spark: SparkSession, source) -> DataFrame:
    return journal_voucher_receipts(Tables.of(spark, source))
