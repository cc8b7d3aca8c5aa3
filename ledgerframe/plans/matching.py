"""Documents that belong together: invoices entered twice, receipts with their bills, purchases with their payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.money import sum_or_zero
from ledgerframe.operators.components import connected_components, links_by_key
from ledgerframe.operators.shaping import conform
from ledgerframe.plans.common import ap_headers, ap_lines
from ledgerframe.plans.positions import converted, nz_rate
from ledgerframe.sources.tables import Tables

AS_OF = dt.date(2017, 12, 31)

# --------------------------------------------------------------------------- duplicate supplier invoices

DUPLICATE_COLUMNS = (
    "invoice_id bigint, other_invoice_id bigint, party_id bigint, same_number boolean, same_amount boolean, days_apart int"
)

DUPLICATE_SQL = """
WITH i AS (SELECT invoice_id, max(party_id) AS party_id, regexp_replace(upper(max(invoice_no)), '[^A-Z0-9]', '', 'g') AS no, max(currency) AS currency,
                  max(invoice_amount) AS amount, max(invoice_date) AS date
           FROM ap_invoice_lines GROUP BY 1 HAVING max(cancelled_date) IS NULL)
SELECT a.invoice_id, b.invoice_id, a.party_id, a.no = b.no, a.currency = b.currency AND a.amount = b.amount, abs(a.date - b.date)
FROM i a JOIN i b ON a.party_id = b.party_id AND a.invoice_id < b.invoice_id AND a.no <> '' AND b.no <> ''
WHERE a.no = b.no OR (a.currency = b.currency AND a.amount = b.amount AND a.amount <> 0 AND damerau_levenshtein(a.no, b.no) = 1)
"""


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether a character was added, dropped or replaced, or two neighbours were swapped."""
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    swapped = lambda i: F.concat(a.substr(F.lit(1), i - 1), a.substr(i + 1, F.lit(1)), a.substr(i, F.lit(1)), a.substr(i + 2, F.length(a))) == b
    return (F.levenshtein(a, b) == 1) | ((a != b) & (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(places, swapped))


def duplicate_invoices(t: Tables) -> DataFrame:
    """Pairs of a supplier's invoices that were probably entered twice.

    Two numbers one edit apart become equal when one character is left out of either or both.  So invoices meet under
    their number and under each such shortened form, together with supplier, currency and amount, and only those that meet are compared.
    """
    heads = ap_headers(t).where(F.col("cancelled_date").isNull()).select(
        "invoice_id", "party_id", "currency", F.col("invoice_amount").alias("amount"), F.col("invoice_date").alias("date"),
        F.regexp_replace(F.translate("invoice_no", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "[^A-Z0-9]", "").alias("number"),
    ).where("number <> ''")
    number = F.col("number")
    shorter = F.transform(F.sequence(F.lit(1), F.length(number)), lambda i: F.concat(number.substr(F.lit(1), i - 1), number.substr(i + 1, F.length(number))))
    forms = F.array_distinct(F.concat(F.array(number), shorter))

    def pairs(rows: DataFrame, keys: list[str]) -> DataFrame:
        other = rows.select(*keys, *[F.col(c).alias(f"other_{c}") for c in rows.columns if c not in keys])
        return rows.join(other, keys).where(F.col("invoice_id") < F.col("other_invoice_id"))

    same_amount = F.col("currency").eqNullSafe(F.col("other_currency")) & F.col("amount").eqNullSafe(F.col("other_amount"))
    equal = pairs(heads, ["party_id", "number"]).withColumns({"same_number": F.lit(True), "same_amount": same_amount})
    near = pairs(heads.where("amount <> 0").withColumn("form", F.explode(forms)), ["party_id", "currency", "amount", "form"]).where(
        one_edit_apart(number, F.col("other_number"))
    ).withColumns({"same_number": F.lit(False), "same_amount": F.lit(True)})
    columns = ["invoice_id", "other_invoice_id", "party_id", "same_number", "same_amount", "date", "other_date"]
    out = equal.select(columns).unionByName(near.select(columns).distinct())
    return conform(out.withColumn("days_apart", F.abs(F.datediff("date", "other_date"))), DUPLICATE_COLUMNS)


def ap_duplicate_invoices(spark: SparkSession, source) -> DataFrame:
    return duplicate_invoices(Tables.of(spark, source))


# --------------------------------------------------------------------------- accrual clearing

CLEARING_COLUMNS = (
    "receipt_id bigint, group_id bigint, received_value decimal(38,2), billed_value decimal(38,2), group_balance decimal(38,2), is_cleared boolean"
)


def clear_accruals(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    """Goods receipts with what was received and billed, in groups that should cancel out.

    An invoice often bills several receipts, and a receipt several invoices; all that hang together this way are one group,
    named by its lowest receipt.  A group with a balance is what remains of the accrual.
    """
    at = F.lit(as_of)
    rates = t.po_lines.groupBy("po_id").agg(F.max("exchange_rate").alias("rate"))
    ordered = t.po_lines.select("po_id", "unit_price", F.inline("receipts")).where(F.col("receipt_id").isNotNull() & (F.col("receipt_date") <= at))
    value = F.coalesce(F.col("qty") * F.col("unit_price"), F.lit(0))
    received = ordered.join(rates, "po_id").groupBy("receipt_id").agg(
        # Widths at which the product is exact.
        F.sum(F.round(value.cast("decimal(24,11)") * nz_rate(F.col("rate")).cast("decimal(13,9)"), 2)).alias("received_value"))
    valid = ap_headers(t, F.col("gl_date") <= at).where(F.col("cancelled_date").isNull() | (F.col("cancelled_date") > at)).select("invoice_id", "exchange_rate")
    lines = ap_lines(t, (F.col("line_type") == "ITEM") & F.col("receipt_id").isNotNull() & (F.col("gl_date") <= at)).select("invoice_id", "receipt_id", "amount")
    billings = lines.join(valid, "invoice_id")
    billed = billings.groupBy("receipt_id").agg(F.sum(converted(F.col("amount"), nz_rate(F.col("exchange_rate")))).alias("billed_value"))
    roots = connected_components(links_by_key(billings.select(F.col("receipt_id").alias("node"), F.col("invoice_id").alias("key")).distinct()))
    rows = received.join(billed, "receipt_id", "full").join(roots.withColumnRenamed("node", "receipt_id"), "receipt_id", "left").select(
        "receipt_id", F.coalesce("root", "receipt_id").alias("group_id"),
        *[F.coalesce(c, F.lit(0)).cast("decimal(38,2)").alias(c) for c in ("received_value", "billed_value")],
    )
    balance = rows.groupBy("group_id").agg((sum_or_zero(F.col("received_value")) - sum_or_zero(F.col("billed_value"))).alias("group_balance"))
    return conform(rows.join(balance, "group_id").withColumn("is_cleared", F.col("group_balance") == 0), CLEARING_COLUMNS)


def po_accrual_clearing(spark: SparkSession, source) -> DataFrame:
    return clear_accruals(Tables.of(spark, source))


# --------------------------------------------------------------------------- purchase-to-payment paths

EVENTS = ["ORDER", "RECEIPT", "INVOICE", "PAYMENT"]

PATHS_COLUMNS = "path array<string>, order_lines bigint, median_days double"

PATHS_SQL = """
WITH p AS (SELECT DISTINCT * FROM po_lines),
inv AS (SELECT invoice_id, max(invoice_date) AS date FROM ap_invoice_lines GROUP BY 1 HAVING max(cancelled_date) IS NULL),
l AS (SELECT DISTINCT po_line_id, invoice_id, date FROM ap_invoice_lines JOIN inv USING (invoice_id) WHERE po_line_id IN (SELECT po_line_id FROM p)),
pay AS (SELECT DISTINCT check_date AS date, app.invoice_id AS invoice_id
        FROM (SELECT check_date, unnest(invoices) AS app FROM ap_payments WHERE status <> 'VOIDED')),
e AS (SELECT po_line_id, order_date AS date, 1 AS k FROM p
      UNION SELECT po_line_id, r.receipt_date, 2 FROM (SELECT po_line_id, unnest(receipts) AS r FROM p)
      UNION SELECT po_line_id, date, 3 FROM l
      UNION SELECT po_line_id, pay.date, 4 FROM l JOIN pay USING (invoice_id)),
o AS (SELECT *, lag(k) OVER (PARTITION BY po_line_id ORDER BY date, k) AS before FROM e WHERE date IS NOT NULL),
s AS (SELECT po_line_id, list(['ORDER', 'RECEIPT', 'INVOICE', 'PAYMENT'][k] ORDER BY date, k) FILTER (WHERE before IS DISTINCT FROM k) AS path,
             max(date) - min(date) AS days FROM o GROUP BY 1)
SELECT path, count(*), median(days) FROM s GROUP BY 1
"""


def payment_paths(t: Tables) -> DataFrame:
    """The orders of events that purchase order lines go through, how many take each and how long they last.

    Events are gathered per order line as distinct dates and kinds, so copies and many invoices a day don't lengthen a path.
    """
    number = {name: F.lit(i) for i, name in enumerate(EVENTS)}
    valid = ap_headers(t).where(F.col("cancelled_date").isNull()).select("invoice_id", "invoice_date")
    billed = t.ap_invoice_lines.where(F.col("po_line_id").isNotNull()).select("po_line_id", "invoice_id").distinct().join(valid, "invoice_id")
    paid = t.ap_payments.where(F.col("status") != "VOIDED").select("check_date", F.inline("invoices")).select("invoice_id", "check_date").distinct()
    events = [
        t.po_lines.select("po_line_id", F.col("order_date").alias("date"), number["ORDER"].alias("kind")),
        t.po_lines.select("po_line_id", F.inline("receipts")).select("po_line_id", F.col("receipt_date").alias("date"), number["RECEIPT"].alias("kind")),
        billed.select("po_line_id", F.col("invoice_date").alias("date"), number["INVOICE"].alias("kind")),
        billed.join(paid, "invoice_id").select("po_line_id", F.col("check_date").alias("date"), number["PAYMENT"].alias("kind")),
    ]
    together = events[0].unionByName(events[1]).unionByName(events[2]).unionByName(events[3]).where(F.col("date").isNotNull())
    lines = together.groupBy("po_line_id").agg(F.sort_array(F.collect_set(F.struct("date", "kind"))).alias("events"))
    # References to order lines that don't exist name no purchase.
    lines = t.po_lines.select("po_line_id").distinct().join(lines, "po_line_id", "left")
    kinds = F.transform(F.coalesce("events", F.array().cast("array<struct<date:date,kind:int>>")), lambda e: e["kind"])
    changes = F.filter(kinds, lambda k, i: (i == 0) | (k != F.get(kinds, i - 1)))
    names = F.array(*[F.lit(e) for e in EVENTS])
    days = F.datediff(F.element_at("events", -1)["date"], F.get("events", F.lit(0))["date"])
    paths = lines.select(F.transform(changes, lambda k: F.get(names, k)).alias("path"), days.alias("days"))
    return conform(paths.groupBy("path").agg(F.count(F.lit(1)).alias("order_lines"), F.median("days").alias("median_days")), PATHS_COLUMNS)


def po_payment_paths(spark: SparkSession, source) -> DataFrame:
    return payment_paths(Tables.of(spark, source))
