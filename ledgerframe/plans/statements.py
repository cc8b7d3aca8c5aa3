"""Statements and registers: income per month, customer accounts, payments by method, memos with their postings.

Fact rows are summed by month before anything is windowed, so a busy account,
customer or payment method reaches a window as one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions.dates import period_start
from ledgerframe.functions.money import net, nz, to_ledger
from ledgerframe.operators.shaping import conform
from ledgerframe.plans.common import ar_lines, ledger_lines, party_names, subledger
from ledgerframe.plans.receivables import POSTING_ACCOUNTS
from ledgerframe.sources.tables import Tables

# --------------------------------------------------------------------------- income statement

INCOME_COLUMNS = (
    "level string, account_type string, account_no string, month date, amount decimal(38,2), "
    "ytd_amount decimal(38,2), prior_year_amount decimal(38,2)"
)

INCOME_SQL = """
WITH l AS (SELECT DISTINCT * FROM gl_journal_lines WHERE status = 'P'),
a AS (SELECT account_type AS ty, account_no AS no, CAST(date_trunc('month', effective_date) AS DATE) AS month,
             sum(coalesce(accounted_cr, 0) - coalesce(accounted_dr, 0)) AS net
      FROM l JOIN gl_accounts USING (account_id) WHERE account_type IN ('R', 'E') GROUP BY ALL),
g AS (SELECT 'ACCOUNT' AS level, ty, no, month, CASE WHEN ty = 'R' THEN net ELSE -net END AS x FROM a
      UNION ALL SELECT 'TYPE', ty, NULL, month, CASE WHEN ty = 'R' THEN net ELSE -net END FROM a
      UNION ALL SELECT 'NET', NULL, NULL, month, net FROM a),
k AS (SELECT * FROM (SELECT DISTINCT level, ty, no FROM g), (SELECT DISTINCT month FROM a))
SELECT k.level, k.ty, k.no, k.month, coalesce(sum(x) FILTER (WHERE g.month = k.month), 0),
       coalesce(sum(x) FILTER (WHERE g.month <= k.month AND year(g.month) = year(k.month)), 0),
       coalesce(sum(x) FILTER (WHERE g.month = k.month - INTERVAL 1 YEAR), 0)
FROM k JOIN g ON g.level = k.level AND g.ty IS NOT DISTINCT FROM k.ty AND g.no IS NOT DISTINCT FROM k.no GROUP BY ALL
"""


def income_statement(t: Tables) -> DataFrame:
    """Revenue, expense and net income per month, with year to date and the same month a year earlier.

    Accounts, account types and the net result have a row for every month that has any posting.
    """
    acc = t.gl_accounts.where(F.col("account_type").isin("R", "E")).select("account_id", "account_type", "account_no")
    monthly = (
        ledger_lines(t, F.col("status") == "P").join(acc, "account_id")
        .groupBy("account_type", "account_no", period_start(F.col("effective_date")).alias("month"))
        .agg(F.sum(net("accounted_cr", "accounted_dr")).alias("net"))
    )
    own = F.when(F.col("account_type") == "R", F.col("net")).otherwise(-F.col("net")).alias("amount")
    none = F.lit(None).cast("string")
    levels = F.array(
        F.struct(F.lit("ACCOUNT").alias("level"), "account_type", "account_no", own),
        F.struct(F.lit("TYPE").alias("level"), "account_type", none.alias("account_no"), own),
        F.struct(F.lit("NET").alias("level"), none.alias("account_type"), none.alias("account_no"), F.col("net").alias("amount")),
    )
    group = ["level", "account_type", "account_no"]
    amounts = monthly.select("month", F.inline(levels)).groupBy(*group, "month").agg(F.sum("amount").alias("amount"))
    # The months form one short list, so each group can be filled up without a join.
    months = monthly.agg(F.collect_set("month")).scalar()
    blank = amounts.select(*group).distinct().select(*group, F.explode(months).alias("month"), F.lit(0).alias("amount"))
    filled = amounts.unionByName(blank).groupBy(*group, "month").agg(F.sum("amount").alias("amount"))
    number = F.year("month") * 12 + F.month("month")
    year = Window.partitionBy(*group, F.year("month")).orderBy("month")
    earlier = Window.partitionBy(*group).orderBy(number).rangeBetween(-12, -12)
    return conform(
        filled.withColumn("ytd_amount", F.sum("amount").over(year)).withColumn("prior_year_amount", nz(F.sum("amount").over(earlier))),
        INCOME_COLUMNS,
    )


def gl_income_statement(spark: SparkSession, source) -> DataFrame:
    return income_statement(Tables.of(spark, source))


# --------------------------------------------------------------------------- customer statement

CUSTOMER_STATEMENT_COLUMNS = (
    "party_id bigint, customer_name string, currency string, pos bigint, entry_kind string, doc_id bigint, "
    "doc_no string, entry_date date, amount decimal(29,2), balance decimal(38,2)"
)

CUSTOMER_STATEMENT_SQL = """
WITH e AS (
  SELECT max(party_id) AS party_id, max(currency) AS currency, 'INVOICE' AS kind, invoice_id AS doc_id,
         max(invoice_no) AS doc_no, max(invoice_date) AS entry_date, sum(line_amount + tax_amount) AS amount
  FROM (SELECT DISTINCT * FROM ar_lines) GROUP BY invoice_id HAVING bool_and(is_complete)
  UNION ALL
  SELECT party_id, currency, 'RECEIPT', receipt_id, receipt_no, receipt_date, -amount FROM ar_receipts
  WHERE kind = 'CASH' AND party_id IS NOT NULL AND status <> 'REV')
SELECT e.party_id, p.name, currency, row_number() OVER w, kind, doc_id, doc_no, entry_date, amount, sum(amount) OVER w
FROM e LEFT JOIN parties p ON p.party_id = e.party_id
WINDOW w AS (PARTITION BY e.party_id, currency ORDER BY entry_date, kind, doc_id ROWS UNBOUNDED PRECEDING)
"""


def customer_statement(t: Tables) -> DataFrame:
    """Every complete document and cash receipt of a customer in date order, with the running balance.

    Each month is numbered and summed on its own and starts from the totals of the
    months before it, so that a customer with very many entries is spread over tasks.
    """
    documents = ar_lines(t).groupBy("invoice_id").agg(
        *[F.max(c).alias(c) for c in ("party_id", "currency", "invoice_no", "invoice_date")],
        F.bool_and("is_complete").alias("_done"), F.sum(F.col("line_amount") + F.col("tax_amount")).alias("amount"),
    ).where("_done").select(
        "party_id", "currency", F.lit("INVOICE").alias("entry_kind"), F.col("invoice_id").alias("doc_id"),
        F.col("invoice_no").alias("doc_no"), F.col("invoice_date").alias("entry_date"), "amount",
    )
    receipts = t.ar_receipts.where((F.col("kind") == "CASH") & F.col("party_id").isNotNull() & (F.col("status") != "REV")).select(
        "party_id", "currency", F.lit("RECEIPT").alias("entry_kind"), F.col("receipt_id").alias("doc_id"),
        F.col("receipt_no").alias("doc_no"), F.col("receipt_date").alias("entry_date"), (-F.col("amount")).alias("amount"),
    )
    entries = documents.unionByName(receipts).withColumn("month", period_start(F.col("entry_date")))
    before = Window.partitionBy("party_id", "currency").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    account = ["party_id", "currency", "month"]
    opening = (
        entries.groupBy(*account).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
        .select(*[F.col(c).alias("_" + c) for c in account],
                nz(F.sum("n").over(before)).alias("first_pos"), nz(F.sum("total").over(before)).alias("opening"))
    )
    month = Window.partitionBy(*account).orderBy("entry_date", "entry_kind", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = entries.withColumn("n", F.row_number().over(month)).withColumn("sum", F.sum("amount").over(month))
    same = [F.col(c).eqNullSafe(F.col("_" + c)) for c in account]
    out = (
        numbered.join(opening, same)
        .withColumn("pos", F.col("first_pos") + F.col("n"))
        .withColumn("balance", F.col("opening") + nz("sum"))
        .join(party_names(t, name_col="customer_name"), "party_id", "left")
    )
    return conform(out, CUSTOMER_STATEMENT_COLUMNS)


def ar_customer_statement(spark: SparkSession, source) -> DataFrame:
    return customer_statement(Tables.of(spark, source))


# --------------------------------------------------------------------------- payments by method

PAYMENT_REGISTER_COLUMNS = "month date, method string, status string, payment_count bigint, amount_ledger decimal(38,2)"

PAYMENT_REGISTER_SQL = """
SELECT CAST(date_trunc('month', check_date) AS DATE), method, status, count(*),
       sum(round(amount * coalesce(exchange_rate, 1), 2))
FROM ap_payments GROUP BY ALL
"""


def payment_register(t: Tables) -> DataFrame:
    """Number and ledger-currency amount of payments per month, method and status, voided ones included."""
    out = t.ap_payments.groupBy(period_start(F.col("check_date")).alias("month"), "method", "status").agg(
        F.count(F.lit(1)).alias("payment_count"), F.sum(to_ledger(F.col("amount"), F.col("exchange_rate"))).alias("amount_ledger")
    )
    return conform(out, PAYMENT_REGISTER_COLUMNS)


def ap_payment_register_by_method(spark: SparkSession, source) -> DataFrame:
    return payment_register(Tables.of(spark, source))


# --------------------------------------------------------------------------- memos with their postings

MEMO_COLUMNS = (
    "invoice_id bigint, month date, doc_type string, trx_date date, currency string, invoice_no string, gl_voucher string, "
    "customer_name string, particulars string, gross decimal(29,2), "
    + ", ".join(f"acct_{a} decimal(29,2)" for a in POSTING_ACCOUNTS)
)

MEMO_SQL = """
WITH d AS (SELECT invoice_id, max(gl_date) AS gl_date, max(doc_type) AS doc_type, max(invoice_date) AS trx_date,
                  max(currency) AS currency, max(invoice_no) AS invoice_no, max(party_id) AS party_id,
                  list_sort(list(DISTINCT trim(description)) FILTER (WHERE trim(description) <> '')) AS texts,
                  sum(line_amount + tax_amount) AS gross
           FROM (SELECT DISTINCT * FROM ar_lines WHERE doc_type IN ('CREDIT MEMO', 'MISC')) GROUP BY invoice_id),
s AS (SELECT DISTINCT * FROM subledger_lines WHERE doc_kind = 'AR_INVOICE'),
v AS (SELECT s.doc_id, arg_min(g.voucher_no, g.journal_id) AS voucher
      FROM s JOIN gl_journal_lines g ON g.journal_id = s.journal_id GROUP BY s.doc_id),
p AS (SELECT s.doc_id, a.account_no, abs(sum(coalesce(accounted_dr, 0) - coalesce(accounted_cr, 0))) AS x
      FROM s JOIN gl_accounts a ON a.account_id = s.account_id GROUP BY ALL)
SELECT d.invoice_id, CAST(date_trunc('month', gl_date) AS DATE), doc_type, trx_date, currency, invoice_no, v.voucher,
       c.name, array_to_string(texts, ', '), gross,
""" + ",\n".join(
    f"coalesce((SELECT x FROM p WHERE p.doc_id = d.invoice_id AND account_no = '{a}'), 0) * CASE WHEN gross < 0 THEN -1 ELSE 1 END"
    for a in POSTING_ACCOUNTS
) + """
FROM d LEFT JOIN v ON v.doc_id = d.invoice_id LEFT JOIN parties c ON c.party_id = d.party_id
"""


def memo_posting_summary(t: Tables, doc_types=("CREDIT MEMO", "MISC"), posting_accounts=tuple(POSTING_ACCOUNTS)) -> DataFrame:
    """Credit memos and miscellaneous invoices with voucher, particulars and postings per account column.

    A column holds the size of the account's net posting, with the sign of the document.
    """
    text = F.trim("description")
    docs = ar_lines(t, F.col("doc_type").isin(*doc_types)).groupBy("invoice_id").agg(
        *[F.max(c).alias(c) for c in ("gl_date", "doc_type", "currency", "invoice_no", "party_id")],
        F.max("invoice_date").alias("trx_date"),
        F.array_join(F.sort_array(F.collect_set(F.when(text != "", text))), ", ").alias("particulars"),
        F.sum(F.col("line_amount") + F.col("tax_amount")).alias("gross"),
    )
    entries = subledger(t, F.col("doc_kind") == "AR_INVOICE").withColumnRenamed("doc_id", "invoice_id").join(
        docs.select("invoice_id"), "invoice_id", "left_semi"
    )
    journals = t.gl_journal_lines.groupBy("journal_id").agg(F.max("voucher_no").alias("voucher_no"))
    vouchers = entries.select("invoice_id", "journal_id").distinct().join(journals, "journal_id").groupBy("invoice_id").agg(
        F.min_by("voucher_no", "journal_id").alias("gl_voucher")
    )
    acc = t.gl_accounts.where(F.col("account_no").isin(*posting_accounts)).select("account_id", "account_no")
    postings = entries.join(acc, "account_id").groupBy("invoice_id").pivot("account_no", list(posting_accounts)).agg(
        F.sum(net("accounted_dr", "accounted_cr"))
    )
    sign = F.when(F.col("gross") < 0, -1).otherwise(1)
    out = (
        docs.join(vouchers, "invoice_id", "left").join(postings, "invoice_id", "left")
        .join(party_names(t, name_col="customer_name"), "party_id", "left")
        .withColumns({f"acct_{a}": F.abs(nz(a)) * sign for a in posting_accounts})
        .withColumn("month", period_start(F.col("gl_date")))
        .withColumn("particulars", F.when(F.col("particulars") != "", F.col("particulars")))
    )
    return conform(out, MEMO_COLUMNS)


def ar_memo_posting_summary(spark: SparkSession, source) -> DataFrame:
    return memo_posting_summary(Tables.of(spark, source))
