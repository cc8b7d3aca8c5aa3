"""Open receivables and payables over time: the weekly cash forecast and the month-end currency revaluation.

What is open at several dates is read once: payments and receipts become one conditional sum per date
and invoice before they are shuffled, and an invoice gives a row for each date at which it is open.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.money import nz, sum_or_zero
from ledgerframe.operators.shaping import conform
from ledgerframe.plans.common import ap_headers, ar_lines
from ledgerframe.sources.tables import Tables

AS_OF = dt.date(2017, 12, 31)
MONTH_ENDS_2017 = [dt.date(2017, m, calendar.monthrange(2017, m)[1]) for m in range(1, 13)]
LEDGER_CURRENCY = "PHP"

POSITION = ["as_of", "side", "invoice_id", "currency", "exchange_rate", "invoice_date", "due_date", "open_amount"]


def _settled(applied: DataFrame, amount: str, dates: list[dt.date], counts_at) -> DataFrame:
    """Per invoice, what was settled at each of ``dates``."""
    sums = [sum_or_zero(F.when(counts_at(F.lit(d)), F.col(amount))).alias(f"settled_{i}") for i, d in enumerate(dates)]
    return applied.groupBy("invoice_id").agg(*sums)


def _at_dates(documents: DataFrame, settled: DataFrame, side: str, dates: list[dt.date], exists_at) -> DataFrame:
    """A row for each date at which a document exists and something of ``total`` is open."""
    states = F.array(*[
        F.struct(F.lit(d).alias("as_of"), exists_at(F.lit(d)).alias("exists"), (nz("total") - nz(f"settled_{i}")).alias("open_amount"))
        for i, d in enumerate(dates)
    ])
    rows = documents.join(settled, "invoice_id", "left").withColumn("state", F.explode(states)).where(
        F.col("state.exists") & (F.col("state.open_amount") != 0)
    )
    return rows.select(F.lit(side).alias("side"), "*", "state.as_of", "state.open_amount").select(*POSITION)


def open_payables(t: Tables, dates: list[dt.date]) -> DataFrame:
    """Supplier invoices open at ``dates``; prepayments are not debts and stay out."""
    paid = t.ap_payments.where(F.col("check_date") <= F.lit(max(dates))).select("check_date", "status", "void_date", F.inline("invoices"))
    counts = lambda d: (F.col("check_date") <= d) & ((F.col("status") != "VOIDED") | (F.col("void_date") > d))
    heads = ap_headers(t, (F.col("gl_date") <= F.lit(max(dates))) & (F.col("doc_type") != "PREPAYMENT")).withColumn("total", F.col("invoice_amount"))
    exists = lambda d: (F.col("gl_date") <= d) & (F.col("cancelled_date").isNull() | (F.col("cancelled_date") > d))
    return _at_dates(heads, _settled(paid, "invoice_amount_paid", dates, counts), "AP", dates, exists)


def open_receivables(t: Tables, dates: list[dt.date]) -> DataFrame:
    """Complete customer documents open at ``dates``, credit memos as negative amounts."""
    applied = t.ar_receipts.where(F.col("status") != "REV").select(F.inline("applications"))
    lines = ar_lines(t, F.col("is_complete") & (F.col("invoice_date") <= F.lit(max(dates))))
    header = [F.max(c).alias(c) for c in ("currency", "exchange_rate", "invoice_date", "due_date")]
    documents = lines.groupBy("invoice_id").agg(*header, F.sum(nz("line_amount") + nz("tax_amount")).alias("total"))
    settled = _settled(applied, "amount_applied", dates, lambda d: F.col("apply_date") <= d)
    return _at_dates(documents, settled, "AR", dates, lambda d: F.col("invoice_date") <= d)


def converted(amount: Column, rate: Column) -> Column:
    """``amount`` at ``rate``, to the cent; a width at which the product is exact."""
    return F.round(amount.cast("decimal(19,2)") * rate, 2)


# --------------------------------------------------------------------------- cash forecast

FORECAST_COLUMNS = (
    "week_start date, inflow decimal(38,2), outflow decimal(38,2), net decimal(38,2), cumulative decimal(38,2)"
)

FORECAST_SQL = """
WITH paid AS (SELECT app.invoice_id AS invoice_id, sum(app.invoice_amount_paid) AS x
              FROM (SELECT unnest(invoices) AS app FROM ap_payments
                    WHERE check_date <= DATE '2017-12-31' AND (status <> 'VOIDED' OR void_date > DATE '2017-12-31')) GROUP BY 1),
ap AS (SELECT invoice_id, max(invoice_date) AS invoice_date, max(due_date) AS due_date, max(exchange_rate) AS rate,
              max(invoice_amount) AS total
       FROM ap_invoice_lines WHERE gl_date <= DATE '2017-12-31' AND doc_type <> 'PREPAYMENT' GROUP BY 1
       HAVING coalesce(max(cancelled_date), DATE '9999-12-31') > DATE '2017-12-31'),
got AS (SELECT app.invoice_id AS invoice_id, sum(app.amount_applied) AS x
        FROM (SELECT unnest(applications) AS app FROM ar_receipts WHERE status <> 'REV')
        WHERE app.apply_date <= DATE '2017-12-31' GROUP BY 1),
ar AS (SELECT invoice_id, max(invoice_date) AS invoice_date, max(due_date) AS due_date, max(exchange_rate) AS rate,
              sum(line_amount + tax_amount) AS total
       FROM (SELECT DISTINCT * FROM ar_lines) WHERE is_complete AND invoice_date <= DATE '2017-12-31' GROUP BY 1),
o AS (SELECT 0 AS inflow, ap.*, coalesce(total, 0) - coalesce(x, 0) AS open FROM ap LEFT JOIN paid USING (invoice_id)
      UNION ALL SELECT 1, ar.*, total - coalesce(x, 0) FROM ar LEFT JOIN got USING (invoice_id)),
w AS (SELECT CAST(date_trunc('week', greatest(coalesce(due_date, invoice_date), DATE '2017-12-31')) AS DATE) AS week,
             inflow, round(open * coalesce(rate, 1), 2) AS amount FROM o WHERE open <> 0),
s AS (SELECT week, coalesce(sum(amount) FILTER (WHERE inflow = 1), 0) AS i, coalesce(sum(amount) FILTER (WHERE inflow = 0), 0) AS o
      FROM w GROUP BY 1)
SELECT week, i, o, i - o, sum(i - o) OVER (ORDER BY week) FROM s
"""


def forecast_cash(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    """Cash in and out per week in ledger currency, from what is open at ``as_of`` and when it falls due.

    Overdue amounts are expected at once.  Overpaid invoices count against the others of their side.
    """
    positions = open_payables(t, [as_of]).unionByName(open_receivables(t, [as_of]))
    due = F.greatest(F.coalesce("due_date", "invoice_date"), F.lit(as_of))
    amount = converted(F.col("open_amount"), nz_rate(F.col("exchange_rate")))
    weeks = positions.select(F.date_trunc("week", due).cast("date").alias("week_start"), "side", amount.alias("amount")).groupBy("week_start").agg(
        sum_or_zero(F.when(F.col("side") == "AR", F.col("amount"))).cast("decimal(38,2)").alias("inflow"),
        sum_or_zero(F.when(F.col("side") == "AP", F.col("amount"))).cast("decimal(38,2)").alias("outflow"),
    ).withColumn("net", (F.col("inflow") - F.col("outflow")).cast("decimal(38,2)"))
    # One element a week: running sums over an array that time bounds.
    listed = weeks.agg(F.sort_array(F.collect_list(F.struct("week_start", "inflow", "outflow", "net"))).alias("weeks"))
    total = lambda _, i: F.aggregate(
        F.slice("weeks", 1, i + 1), F.lit(0).cast("decimal(38,2)"), lambda sum_, w: (sum_ + w["net"]).cast("decimal(38,2)"))
    rows = listed.select(F.inline(F.arrays_zip("weeks", F.transform("weeks", total).alias("cumulative"))))
    return conform(rows.select("weeks.*", "cumulative"), FORECAST_COLUMNS)


def nz_rate(rate: Column) -> Column:
    """Ledger-currency documents carry no rate and convert at 1."""
    return F.coalesce(rate, F.lit(1).cast("decimal(18,9)"))


def cash_forecast(spark: SparkSession, source) -> DataFrame:
    return forecast_cash(Tables.of(spark, source))


# --------------------------------------------------------------------------- currency revaluation

REVALUATION_COLUMNS = (
    "month_end date, side string, invoice_id bigint, currency string, open_amount decimal(38,2), closing_rate decimal(18,9), "
    "booked decimal(38,2), revalued decimal(38,2), gain_loss decimal(38,2)"
)

REVALUATION_SQL = """
WITH ends AS (SELECT last_day(CAST(unnest(generate_series(DATE '2017-01-01', DATE '2017-12-01', INTERVAL 1 MONTH)) AS DATE)) AS d),
ap AS (SELECT invoice_id, max(currency) AS currency, max(exchange_rate) AS rate, max(invoice_amount) AS total, max(gl_date) AS gl_date,
              max(cancelled_date) AS cancelled FROM ap_invoice_lines WHERE doc_type <> 'PREPAYMENT' GROUP BY 1),
pay AS (SELECT check_date, status, void_date, unnest(invoices) AS app FROM ap_payments),
apo AS (SELECT d, 'AP' AS side, ap.invoice_id, currency, rate, coalesce(total, 0) - coalesce((
          SELECT sum(app.invoice_amount_paid) FROM pay WHERE app.invoice_id = ap.invoice_id AND check_date <= d
            AND (status <> 'VOIDED' OR void_date > d)), 0) AS open
        FROM ap JOIN ends ON gl_date <= d AND coalesce(cancelled, DATE '9999-12-31') > d WHERE currency <> 'PHP'),
ar AS (SELECT invoice_id, max(currency) AS currency, max(exchange_rate) AS rate, sum(line_amount + tax_amount) AS total,
              max(invoice_date) AS invoice_date FROM (SELECT DISTINCT * FROM ar_lines) WHERE is_complete GROUP BY 1),
rec AS (SELECT unnest(applications) AS app FROM ar_receipts WHERE status <> 'REV'),
aro AS (SELECT d, 'AR' AS side, ar.invoice_id, currency, rate, total - coalesce((
          SELECT sum(app.amount_applied) FROM rec WHERE app.invoice_id = ar.invoice_id AND app.apply_date <= d), 0) AS open
        FROM ar JOIN ends ON invoice_date <= d WHERE currency <> 'PHP'),
o AS (SELECT * FROM apo UNION ALL SELECT * FROM aro),
c AS (SELECT d, currency, arg_max(conversion_rate, (effective_date, journal_id)) AS closing
      FROM gl_journal_lines JOIN ends ON effective_date <= d WHERE conversion_rate IS NOT NULL GROUP BY 1, 2),
v AS (SELECT o.*, closing, round(open * rate, 2) AS booked, round(open * closing, 2) AS revalued
      FROM o LEFT JOIN c ON c.d = o.d AND c.currency = o.currency WHERE open <> 0)
SELECT d, side, invoice_id, currency, open, closing, booked, revalued, CASE WHEN side = 'AR' THEN revalued - booked ELSE booked - revalued END FROM v
"""


def closing_rates(t: Tables, dates: list[dt.date]) -> DataFrame:
    """(as_of, currency, closing_rate): the last rate posted up to each date.

    Ledger lines are first reduced to the last rate before each date, so only that handful of rows meets the later dates.
    """
    listed = F.array(*[F.lit(d) for d in sorted(dates)])
    first = F.get(F.filter(listed, lambda d: d >= F.col("effective_date")), F.lit(0))
    last = F.max(F.struct("effective_date", "journal_id", "conversion_rate")).alias("last")
    used = t.gl_journal_lines.where(F.col("conversion_rate").isNotNull() & (F.col("effective_date") <= F.lit(max(dates))))
    steps = used.groupBy("currency", first.alias("from_date")).agg(last)
    at = steps.select("currency", "last", F.explode(F.filter(listed, lambda d: d >= F.col("from_date"))).alias("as_of"))
    return at.groupBy("as_of", "currency").agg(F.max("last").alias("last")).select("as_of", "currency", F.col("last.conversion_rate").alias("closing_rate"))


def revalue_open_items(t: Tables, month_ends: list[dt.date] = MONTH_ENDS_2017, ledger_currency: str = LEDGER_CURRENCY) -> DataFrame:
    """Foreign-currency documents open at each month end, at their own and at the closing rate, with the unrealized gain or loss."""
    positions = open_payables(t, month_ends).unionByName(open_receivables(t, month_ends)).where(F.col("currency") != ledger_currency)
    out = positions.join(closing_rates(t, month_ends), ["as_of", "currency"], "left").withColumns({
        "booked": converted(F.col("open_amount"), F.col("exchange_rate")), "revalued": converted(F.col("open_amount"), F.col("closing_rate")),
    })
    gain = F.col("revalued") - F.col("booked")
    return conform(out.withColumn("gain_loss", F.when(F.col("side") == "AR", gain).otherwise(-gain)).withColumnRenamed("as_of", "month_end"), REVALUATION_COLUMNS)


def gl_fx_revaluation(spark: SparkSession, source) -> DataFrame:
    return revalue_open_items(Tables.of(spark, source))
