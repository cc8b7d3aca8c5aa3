"""Sales reports: books and registers, parts and vehicle invoices, unit tracing.

Vehicle units are followed through stock movements by serial number; a
movement reaches a unit either directly (``serial_no``) or through its lot
(``lot_serials``).  Per-unit lookups reduce movements to one row per serial
with ``min_by``/``max_by`` aggregates instead of windows over the movement
table, so a heavily moved model only adds partial-aggregation work.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions.dates import in_range
from ledgerframe.functions.money import nz
from ledgerframe.operators.joins import left_join_sparse
from ledgerframe.operators.numbering import number_rows
from ledgerframe.operators.shaping import conform, typed_null
from ledgerframe.plans.common import (
    UNIT_MOVEMENTS_SQL, account_names, items, party_names, party_sites, unit_movements,
)
from ledgerframe.plans.receivables import document_sites
from ledgerframe.session import scratch_folder
from ledgerframe.sources.tables import Tables

YEAR_2017 = (dt.date(2017, 1, 1), dt.date(2017, 12, 31))
JUNE_2017 = (dt.date(2017, 6, 1), dt.date(2017, 6, 30))



def base_line():
    """Base lines carry adjustment id 0."""
    return F.col("adjustment_id") == 0


def discount_line():
    """Any other adjustment id, NULL included, marks a discount line."""
    return ~F.col("adjustment_id").eqNullSafe(0)


def _invoices(t: Tables, cond) -> DataFrame:
    """Distinct receivables lines passing ``cond``."""
    return t.ar_lines.where(cond).dropDuplicates(["invoice_id", "line_num"])


def _complete(lines: DataFrame) -> DataFrame:
    """Keep invoices whose every line says complete."""
    done = lines.groupBy("invoice_id").agg(F.bool_and("is_complete").alias("_done")).where("_done")
    return lines.join(done.select("invoice_id"), "invoice_id", "left_semi")


# --------------------------------------------------------------------------- sales book

SALES_BOOK_COLUMNS = (
    "invoice_id bigint, is_total boolean, invoice_no string, gl_date date, customer_name string, tax_no string, "
    "gross decimal(28,2), discount_signed decimal(28,2), discount_shown decimal(28,2), vat decimal(28,2), "
    "net decimal(29,2)"
)

SALES_BOOK_SQL = """
WITH l AS (SELECT DISTINCT * FROM ar_lines WHERE doc_type IN ('INVOICE', 'DEBIT MEMO', 'CREDIT MEMO')
           AND gl_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'),
d AS (SELECT invoice_id, max(invoice_no) AS invoice_no, max(gl_date) AS gl_date, max(party_id) AS party_id,
             coalesce(sum(line_amount) FILTER (WHERE adjustment_id = 0), 0) AS gross,
             coalesce(sum(line_amount) FILTER (WHERE adjustment_id IS DISTINCT FROM 0), 0) AS discount_signed,
             coalesce(sum(tax_amount), 0) AS vat
      FROM l GROUP BY invoice_id HAVING bool_and(is_complete)),
x AS (SELECT d.invoice_id, false AS is_total, d.invoice_no, d.gl_date, p.name, p.tax_no, d.gross, d.discount_signed,
             abs(d.discount_signed) AS discount_shown, d.vat, d.gross + d.discount_signed AS net
      FROM d LEFT JOIN parties p ON p.party_id = d.party_id)
SELECT * FROM x
UNION ALL
SELECT NULL, true, NULL, NULL, NULL, NULL, coalesce(sum(gross), 0), coalesce(sum(discount_signed), 0),
       coalesce(sum(discount_shown), 0), coalesce(sum(vat), 0), coalesce(sum(net), 0) FROM x
"""


def sales_book(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Statutory sales journal; the total row sums signed discounts, rows show them unsigned."""
    lines = _complete(_invoices(t, F.col("doc_type").isin("INVOICE", "DEBIT MEMO", "CREDIT MEMO")
                                & in_range(F.col("gl_date"), start, end)))
    docs = lines.groupBy("invoice_id").agg(
        F.max("invoice_no").alias("invoice_no"), F.max("gl_date").alias("gl_date"), F.max("party_id").alias("party_id"),
        F.coalesce(F.sum(F.when(base_line(), F.col("line_amount"))), F.lit(0)).alias("gross"),
        F.coalesce(F.sum(F.when(discount_line(), F.col("line_amount"))), F.lit(0)).alias("discount_signed"),
        F.coalesce(F.sum("tax_amount"), F.lit(0)).alias("vat"),
    )
    party = t.parties.select("party_id", F.col("name").alias("customer_name"), "tax_no")
    detail = conform(
        docs.withColumn("discount_shown", F.abs("discount_signed"))
        .withColumn("net", F.col("gross") + F.col("discount_signed"))
        .withColumn("is_total", F.lit(False))
        .join(party, "party_id", "left"),
        SALES_BOOK_COLUMNS,
    )
    measures = ["gross", "discount_signed", "discount_shown", "vat", "net"]
    total = detail.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in measures]).select(
        typed_null("bigint").alias("invoice_id"), F.lit(True).alias("is_total"),
        *[typed_null(tp).alias(c) for c, tp in [("invoice_no", "string"), ("gl_date", "date"),
                                                ("customer_name", "string"), ("tax_no", "string")]],
        *measures,
    )
    return detail.unionByName(conform(total, SALES_BOOK_COLUMNS))


def sales_book_query(spark: SparkSession, source) -> DataFrame:
    return sales_book(Tables.of(spark, source))


# --------------------------------------------------------------------------- sales by account

SALES_BY_ACCOUNT_COLUMNS = (
    "level string, account_no string, party_id bigint, customer_name string, sales decimal(28,2), cost decimal(28,2), "
    "share_pct double"
)

SALES_BY_ACCOUNT_SQL = """
WITH l AS (SELECT DISTINCT * FROM ar_lines WHERE gl_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'),
c AS (SELECT invoice_id FROM l GROUP BY 1 HAVING bool_and(is_complete)),
im AS (SELECT DISTINCT item_id, org_code, unit_cost FROM item_master),
x AS (SELECT a.account_no, l.party_id, l.line_amount, coalesce(round(l.qty * im.unit_cost, 2), 0) AS cost
      FROM l JOIN c ON c.invoice_id = l.invoice_id LEFT JOIN gl_accounts a ON a.account_id = l.account_id
      LEFT JOIN im ON im.item_id = l.item_id AND im.org_code = l.org_code),
d AS (SELECT account_no, party_id, sum(line_amount) AS sales, sum(cost) AS cost FROM x GROUP BY 1, 2),
ac AS (SELECT account_no, sum(sales) AS sales, sum(cost) AS cost FROM d GROUP BY 1)
SELECT 'DETAIL', d.account_no, d.party_id, p.name, d.sales, d.cost,
       CASE WHEN ac.sales <> 0 THEN 100.0 * CAST(d.sales AS DOUBLE) / CAST(ac.sales AS DOUBLE) END
FROM d JOIN ac ON ac.account_no IS NOT DISTINCT FROM d.account_no LEFT JOIN parties p ON p.party_id = d.party_id
UNION ALL
SELECT 'ACCOUNT', account_no, NULL, NULL, sales, cost, CASE WHEN sales <> 0 THEN 100.0 END FROM ac
UNION ALL
SELECT 'TOTAL', NULL, NULL, NULL, sum(sales), sum(cost), CASE WHEN sum(sales) <> 0 THEN 100.0 END FROM ac
HAVING count(*) > 0
"""


def sales_by_account(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Sales, cost and percentage share per customer within each revenue account."""
    lines = _complete(_invoices(t, in_range(F.col("gl_date"), start, end)))
    cost = items(t).select("item_id", "org_code", "unit_cost")
    x = (
        lines.join(account_names(t), "account_id", "left")
        .join(cost, ["item_id", "org_code"], "left")
        .withColumn("cost", nz(F.round(F.col("qty") * F.col("unit_cost"), 2)))
    )
    rolled = x.rollup("account_no", "party_id").agg(
        F.sum("line_amount").alias("sales"), F.sum("cost").alias("cost"), F.grouping_id().alias("_gid")
    ).withColumn("level", F.when(F.col("_gid") == 0, "DETAIL").when(F.col("_gid") == 1, "ACCOUNT").otherwise("TOTAL"))
    account_sales = rolled.where(F.col("_gid") == 1).select("account_no", F.col("sales").alias("_account_sales"))
    share = F.when(
        F.col("level") == "DETAIL",
        F.when(F.col("_account_sales") != 0, F.col("sales").cast("double") * 100.0 / F.col("_account_sales").cast("double")),
    ).otherwise(F.when(F.col("sales") != 0, F.lit(100.0)))
    out = (
        rolled.join(account_sales, rolled["account_no"].eqNullSafe(account_sales["account_no"]), "left")
        .drop(account_sales["account_no"])
        .withColumn("share_pct", share)
        .join(party_names(t, name_col="customer_name"), "party_id", "left")
    )
    return conform(out, SALES_BY_ACCOUNT_COLUMNS)


def sales_by_account_query(spark: SparkSession, source) -> DataFrame:
    return sales_by_account(Tables.of(spark, source))


# --------------------------------------------------------------------------- invoice lists

INVOICE_DELIVERY_COLUMNS = (
    "invoice_id bigint, invoice_no string, trx_type string, invoice_date date, customer_name string, order_no string, "
    "gross decimal(29,2), status string, delivery_date date, days_to_delivery int"
)

INVOICE_DELIVERY_SQL = """
WITH l AS (SELECT DISTINCT * FROM ar_lines WHERE doc_type = 'INVOICE'
           AND invoice_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'),
d AS (SELECT invoice_id, max(invoice_no) AS invoice_no, max(trx_type) AS trx_type, max(invoice_date) AS invoice_date,
             max(party_id) AS party_id, max(order_no) AS order_no, sum(line_amount + tax_amount) AS gross,
             bool_and(is_complete) AS is_complete, max(delivery_date) AS delivery_date
      FROM l GROUP BY 1)
SELECT d.invoice_id, d.invoice_no, d.trx_type, d.invoice_date, p.name, d.order_no, d.gross,
       CASE WHEN d.is_complete THEN 'COMPLETE' ELSE 'INCOMPLETE' END, d.delivery_date,
       d.delivery_date - d.invoice_date
FROM d LEFT JOIN parties p ON p.party_id = d.party_id
"""


def invoice_delivery(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Invoices with gross amount, completion status and days to actual delivery."""
    lines = _invoices(t, (F.col("doc_type") == "INVOICE") & in_range(F.col("invoice_date"), start, end))
    docs = lines.groupBy("invoice_id").agg(
        *[F.max(c).alias(c) for c in ("invoice_no", "trx_type", "invoice_date", "party_id", "order_no", "delivery_date")],
        F.sum(F.col("line_amount") + F.col("tax_amount")).alias("gross"),
        F.bool_and("is_complete").alias("is_complete"),
    )
    out = (
        docs.withColumn("status", F.when(F.col("is_complete"), "COMPLETE").otherwise("INCOMPLETE"))
        .withColumn("days_to_delivery", F.datediff("delivery_date", "invoice_date"))
        .join(party_names(t, name_col="customer_name"), "party_id", "left")
    )
    return conform(out, INVOICE_DELIVERY_COLUMNS)


def sales_invoice_delivery(spark: SparkSession, source) -> DataFrame:
    return invoice_delivery(Tables.of(spark, source))


MISSING_WB_COLUMNS = (
    "invoice_id bigint, invoice_no string, invoice_date date, customer_name string, order_no string, created_by string"
)

MISSING_WB_SQL = """
WITH l AS (SELECT * FROM ar_lines WHERE trx_type = 'VEHICLE'
           AND invoice_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'),
d AS (SELECT invoice_id, max(invoice_no) AS invoice_no, max(invoice_date) AS invoice_date, max(party_id) AS party_id,
             max(order_no) AS order_no, max(created_by) AS created_by
      FROM l GROUP BY 1
      HAVING bool_and(is_complete) AND count(*) FILTER (WHERE trim(coalesce(wb_number, '')) <> '') = 0)
SELECT d.invoice_id, d.invoice_no, d.invoice_date, p.name, d.order_no, d.created_by
FROM d LEFT JOIN parties p ON p.party_id = d.party_id
"""


def missing_wb_number(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1], trx_type: str = "VEHICLE") -> DataFrame:
    """Complete vehicle invoices that carry no WB reference number on any line."""
    lines = t.ar_lines.where((F.col("trx_type") == trx_type) & in_range(F.col("invoice_date"), start, end))
    has_wb = F.trim(F.coalesce("wb_number", F.lit(""))) != ""
    docs = lines.groupBy("invoice_id").agg(
        *[F.max(c).alias(c) for c in ("invoice_no", "invoice_date", "party_id", "order_no", "created_by")],
        F.bool_and("is_complete").alias("is_complete"), F.bool_or(has_wb).alias("has_wb"),
    ).where(F.col("is_complete") & ~F.col("has_wb"))
    return conform(docs.join(party_names(t, name_col="customer_name"), "party_id", "left"), MISSING_WB_COLUMNS)


def sales_missing_wb_number(spark: SparkSession, source) -> DataFrame:
    return missing_wb_number(Tables.of(spark, source))


# --------------------------------------------------------------------------- parts

PARTS_LINES_COLUMNS = (
    "invoice_id bigint, line_num bigint, invoice_no string, invoice_date date, item_id bigint, item_no string, "
    "family string, item_type string, qty decimal(15,3), unit_price decimal(20,8), sales decimal(18,2), "
    "unit_cost decimal(20,8), total_cost decimal(28,2)"
)

PARTS_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM ar_lines WHERE trx_type = 'PARTS'
           AND invoice_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'),
c AS (SELECT invoice_id FROM l GROUP BY 1 HAVING bool_and(is_complete)),
im AS (SELECT DISTINCT item_id, org_code, item_no, family, item_type, unit_cost FROM item_master)
SELECT l.invoice_id, l.line_num, l.invoice_no, l.invoice_date, l.item_id, im.item_no, im.family, im.item_type, l.qty,
       l.unit_price, l.line_amount, im.unit_cost, round(l.qty * im.unit_cost, 2)
FROM l JOIN c ON c.invoice_id = l.invoice_id
LEFT JOIN im ON im.item_id = l.item_id AND im.org_code = l.org_code
"""


def parts_lines(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Parts invoice lines with item classes, sales, unit and total cost."""
    lines = _complete(_invoices(t, (F.col("trx_type") == "PARTS") & in_range(F.col("invoice_date"), start, end)))
    item = items(t).select("item_id", "org_code", "item_no", "family", "item_type", "unit_cost")
    out = (
        lines.join(item, ["item_id", "org_code"], "left")
        .withColumn("sales", F.col("line_amount"))
        .withColumn("total_cost", F.round(F.col("qty") * F.col("unit_cost"), 2))
    )
    return conform(out, PARTS_LINES_COLUMNS)


def sales_parts_lines(spark: SparkSession, source) -> DataFrame:
    return parts_lines(Tables.of(spark, source))


PARTS_SUMMARY_COLUMNS = (
    "invoice_id bigint, invoice_no string, invoice_date date, customer_name string, gross decimal(28,2), "
    "discount decimal(28,2), tax decimal(28,2), invoice_amount decimal(30,2)"
)

PARTS_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT * FROM ar_lines WHERE trx_type = 'PARTS'
           AND invoice_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'),
d AS (SELECT invoice_id, max(invoice_no) AS invoice_no, max(invoice_date) AS invoice_date, max(party_id) AS party_id,
             coalesce(sum(line_amount) FILTER (WHERE adjustment_id = 0), 0) AS gross,
             coalesce(sum(line_amount) FILTER (WHERE adjustment_id IS DISTINCT FROM 0), 0) AS discount,
             coalesce(sum(tax_amount), 0) AS tax
      FROM l GROUP BY 1 HAVING bool_and(is_complete))
SELECT d.invoice_id, d.invoice_no, d.invoice_date, p.name, d.gross, d.discount, d.tax, d.gross + d.discount + d.tax
FROM d LEFT JOIN parties p ON p.party_id = d.party_id
"""


def parts_summary(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """One row per complete parts invoice: gross, (negative) discount, tax and amount."""
    lines = _complete(_invoices(t, (F.col("trx_type") == "PARTS") & in_range(F.col("invoice_date"), start, end)))
    docs = lines.groupBy("invoice_id").agg(
        F.max("invoice_no").alias("invoice_no"), F.max("invoice_date").alias("invoice_date"),
        F.max("party_id").alias("party_id"),
        F.coalesce(F.sum(F.when(base_line(), F.col("line_amount"))), F.lit(0)).alias("gross"),
        F.coalesce(F.sum(F.when(discount_line(), F.col("line_amount"))), F.lit(0)).alias("discount"),
        F.coalesce(F.sum("tax_amount"), F.lit(0)).alias("tax"),
    ).withColumn("invoice_amount", F.col("gross") + F.col("discount") + F.col("tax"))
    return conform(docs.join(party_names(t, name_col="customer_name"), "party_id", "left"), PARTS_SUMMARY_COLUMNS)


def sales_parts_summary(spark: SparkSession, source) -> DataFrame:
    return parts_summary(Tables.of(spark, source))


# --------------------------------------------------------------------------- sales register

SALES_REGISTER_COLUMNS = (
    "invoice_id bigint, is_total boolean, invoice_no string, invoice_date date, doc_type string, customer_name string, "
    "tax_no string, address string, currency string, amount decimal(29,2)"
)

SALES_REGISTER_SQL = """
WITH l AS (SELECT DISTINCT * FROM ar_lines WHERE invoice_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'),
d AS (SELECT invoice_id, max(invoice_no) AS invoice_no, max(invoice_date) AS invoice_date, max(doc_type) AS doc_type,
             max(party_id) AS party_id, max(site_id) AS site_id, max(currency) AS currency,
             sum(line_amount + tax_amount) AS amount
      FROM l GROUP BY 1 HAVING bool_and(is_complete)),
sites AS (SELECT p.party_id, s FROM parties p, unnest(p.sites) AS u(s)),
x AS (SELECT d.invoice_id, false AS is_total, d.invoice_no, d.invoice_date, d.doc_type, p.name AS customer_name,
             coalesce(st.s.tax_no, p.tax_no) AS tax_no,
             nullif(concat_ws(', ', st.s.address1, st.s.address2, st.s.address3, st.s.city), '') AS address,
             d.currency, d.amount
      FROM d LEFT JOIN parties p ON p.party_id = d.party_id
      LEFT JOIN sites st ON st.party_id = d.party_id AND st.s.site_id = d.site_id)
SELECT * FROM x
UNION ALL
SELECT NULL, true, NULL, NULL, NULL, NULL, NULL, NULL, currency, sum(amount) FROM x GROUP BY currency
"""


def sales_register(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Receivables invoice register with one total row per currency."""
    lines = _complete(_invoices(t, in_range(F.col("invoice_date"), start, end)))
    docs = lines.groupBy("invoice_id").agg(
        *[F.max(c).alias(c) for c in ("invoice_no", "invoice_date", "doc_type", "party_id", "site_id", "currency")],
        F.sum(F.col("line_amount") + F.col("tax_amount")).alias("amount"),
    )
    party = t.parties.select("party_id", F.col("name").alias("customer_name"), F.col("tax_no").alias("party_tax_no"))
    detail = conform(
        docs.join(party, "party_id", "left")
        .join(document_sites(t), ["party_id", "site_id"], "left")
        .withColumn("tax_no", F.coalesce("site_tax_no", "party_tax_no"))
        .withColumn("is_total", F.lit(False)),
        SALES_REGISTER_COLUMNS,
    )
    totals = detail.groupBy("currency").agg(F.sum("amount").alias("amount")).select(
        typed_null("bigint").alias("invoice_id"), F.lit(True).alias("is_total"),
        *[typed_null(tp).alias(c) for c, tp in [("invoice_no", "string"), ("invoice_date", "date"),
                                                ("doc_type", "string"), ("customer_name", "string"),
                                                ("tax_no", "string"), ("address", "string")]],
        "currency", "amount",
    )
    return detail.unionByName(conform(totals, SALES_REGISTER_COLUMNS))


def sales_register_query(spark: SparkSession, source) -> DataFrame:
    return sales_register(Tables.of(spark, source))


# --------------------------------------------------------------------------- vehicle units

def unit_completion(t: Tables) -> DataFrame:
    """serial -> its earliest 'WIP Completion' movement (item, org, job, chassis, engine, time)."""
    done = unit_movements(t, F.col("txn_type") == "WIP Completion")
    first = done.groupBy("serial").agg(
        F.min_by(F.struct("item_id", "org_code", "job_no", "chassis_no", "engine_no", "txn_ts"),
                 F.struct("txn_ts", "txn_id")).alias("c")
    )
    return first.select(
        F.col("serial").alias("serial_no"), F.col("c.item_id").alias("completion_item_id"),
        F.col("c.org_code").alias("completion_org"), F.col("c.job_no").alias("job_no"),
        F.col("c.chassis_no").alias("chassis_no"), F.col("c.engine_no").alias("engine_no"),
        F.col("c.txn_ts").alias("completion_ts"),
    )


COMPLETION_SQL = """
comp AS (SELECT serial, arg_min({'item_id': item_id, 'org_code': org_code, 'job_no': job_no,
                                 'chassis_no': chassis_no, 'engine_no': engine_no, 'ts': txn_ts},
                                (txn_ts, txn_id)) AS c
         FROM um WHERE txn_type = 'WIP Completion' GROUP BY serial)
"""

VEHICLE_INVOICED_SQL = "WITH " + UNIT_MOVEMENTS_SQL + ", " + COMPLETION_SQL + """,
l AS (SELECT DISTINCT * FROM ar_lines WHERE invoice_no LIKE '401%'
      AND invoice_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'),
h AS (SELECT invoice_id, max(invoice_no) AS invoice_no, max(invoice_date) AS invoice_date, max(party_id) AS party_id,
             max(site_id) AS site_id, max(terms_days) AS terms_days, max(order_no) AS order_no,
             max(delivery_date) AS delivery_date, max(reverses_invoice_id) AS rev, bool_and(is_complete) AS done,
             sum(line_amount) FILTER (WHERE adjustment_id IS DISTINCT FROM 0) AS disc
      FROM l GROUP BY 1),
hs AS (SELECT * FROM h WHERE done AND rev IS NULL
       AND invoice_id NOT IN (SELECT reverses_invoice_id FROM ar_lines WHERE reverses_invoice_id IS NOT NULL)),
u AS (SELECT invoice_id, serial_no, sum(line_amount) AS gross, sum(tax_amount) AS tax, max(qty) AS max_qty
      FROM l WHERE adjustment_id = 0 GROUP BY 1, 2 HAVING sum(line_amount) <> 0),
sites AS (SELECT p.party_id, s FROM parties p, unnest(p.sites) AS x(s)),
im AS (SELECT DISTINCT item_id, org_code, item_no FROM item_master)
SELECT u.invoice_id, u.serial_no, hs.invoice_no, hs.invoice_date, p.name,
       CASE WHEN st.s.status = 'A' AND st.s.use_code = 'BILL_TO'
            THEN nullif(concat_ws(', ', st.s.address1, st.s.address2, st.s.address3, st.s.city), '') END,
       hs.terms_days, hs.order_no, hs.delivery_date, im.item_no, comp.c.chassis_no, comp.c.engine_no, u.max_qty,
       u.gross, CASE WHEN hs.disc > 0 THEN 0 ELSE hs.disc END, u.tax
FROM u JOIN hs ON hs.invoice_id = u.invoice_id LEFT JOIN parties p ON p.party_id = hs.party_id
LEFT JOIN sites st ON st.party_id = hs.party_id AND st.s.site_id = hs.site_id
  AND st.s.status = 'A' AND st.s.use_code = 'BILL_TO'
LEFT JOIN comp ON comp.serial = u.serial_no
LEFT JOIN im ON im.item_id = comp.c.item_id AND im.org_code = comp.c.org_code
"""

VEHICLE_INVOICED_COLUMNS = (
    "invoice_id bigint, serial_no string, invoice_no string, invoice_date date, customer_name string, "
    "bill_to_address string, terms_days bigint, order_no string, delivery_date date, item_no string, "
    "chassis_no string, engine_no string, max_qty decimal(15,3), gross decimal(28,2), discount decimal(28,2), "
    "tax decimal(28,2)"
)


def vehicle_invoiced(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1], series: str = "401") -> DataFrame:
    """One row per vehicle invoice and unit for one invoice series.

    Complete invoices that reverse nothing and that no invoice reverses.
    Gross and tax come from base lines (adjustment id 0); the invoice's
    discount lines (any other id, NULL included) are summed and capped at 0
    from above, a NULL sum staying NULL.  Units come from the serial's
    completion movement; rows with zero gross are dropped.
    """
    reversed_ids = t.ar_lines.where(F.col("reverses_invoice_id").isNotNull()).select(
        F.col("reverses_invoice_id").alias("invoice_id")
    )
    lines = _invoices(t, F.col("invoice_no").startswith(series) & in_range(F.col("invoice_date"), start, end))
    heads = lines.groupBy("invoice_id").agg(
        *[F.max(c).alias(c) for c in ("invoice_no", "invoice_date", "party_id", "site_id", "terms_days", "order_no",
                                      "delivery_date", "reverses_invoice_id")],
        F.bool_and("is_complete").alias("is_complete"),
        F.sum(F.when(discount_line(), F.col("line_amount"))).alias("discount_sum"),
    ).where(F.col("is_complete") & F.col("reverses_invoice_id").isNull()).join(reversed_ids, "invoice_id", "left_anti")
    units = lines.where(base_line()).groupBy("invoice_id", "serial_no").agg(
        F.sum("line_amount").alias("gross"), F.sum("tax_amount").alias("tax"), F.max("qty").alias("max_qty")
    ).where(F.col("gross") != 0)
    bill_to = document_sites(t).join(
        party_sites(t).where((F.col("site.status") == "A") & (F.col("site.use_code") == "BILL_TO"))
        .select("party_id", F.col("site.site_id").alias("site_id")),
        ["party_id", "site_id"],
    ).select("party_id", "site_id", F.col("address").alias("bill_to_address"))
    completion = unit_completion(t).join(
        items(t).select(F.col("item_id").alias("completion_item_id"), F.col("org_code").alias("completion_org"),
                        "item_no"),
        ["completion_item_id", "completion_org"], "left",
    )
    billed = (
        units.join(heads, "invoice_id")
        .withColumn("discount", F.when(F.col("discount_sum") > 0, F.lit(0)).otherwise(F.col("discount_sum")))
        .join(party_names(t, name_col="customer_name"), "party_id", "left")
        .join(bill_to, ["party_id", "site_id"], "left")
    )
    out = left_join_sparse(billed, completion, ["serial_no"], ["invoice_id"])
    return conform(out, VEHICLE_INVOICED_COLUMNS)


def sales_vehicle_invoiced(spark: SparkSession, source) -> DataFrame:
    return vehicle_invoiced(Tables.of(spark, source))


def latest_unit_invoice(t: Tables, base_only: bool = True) -> DataFrame:
    """serial -> the complete invoice with a (base) line for it, latest date then highest id."""
    cond = F.col("serial_no").isNotNull()
    if base_only:
        cond = cond & base_line()
    lines = t.ar_lines.where(cond).select("invoice_id", "serial_no")
    complete = t.ar_lines.groupBy("invoice_id").agg(
        F.bool_and("is_complete").alias("_done"), F.max("invoice_date").alias("invoice_date"),
        F.max("invoice_no").alias("invoice_no"), F.max("party_id").alias("party_id"),
    ).where("_done")
    return (
        lines.distinct()
        .join(complete, "invoice_id")
        .groupBy("serial_no")
        .agg(F.max_by(F.struct("invoice_id", "invoice_no", "party_id", "invoice_date"),
                      F.struct("invoice_date", "invoice_id")).alias("inv"))
        .select("serial_no", F.col("inv.invoice_id").alias("invoice_id"), F.col("inv.invoice_no").alias("invoice_no"),
                F.col("inv.party_id").alias("invoice_party_id"), F.col("inv.invoice_date").alias("invoice_date"))
    )


LATEST_UNIT_INVOICE_SQL = """
inv AS (SELECT l.serial_no, arg_max({{'invoice_id': h.invoice_id, 'invoice_no': h.invoice_no, 'party_id': h.party_id,
                                     'invoice_date': h.invoice_date}}, (h.invoice_date, h.invoice_id)) AS x
        FROM (SELECT DISTINCT invoice_id, serial_no FROM ar_lines
              WHERE serial_no IS NOT NULL {base}) l
        JOIN (SELECT invoice_id, max(invoice_no) AS invoice_no, max(invoice_date) AS invoice_date,
                     max(party_id) AS party_id FROM ar_lines GROUP BY 1 HAVING bool_and(is_complete)) h
          ON h.invoice_id = l.invoice_id
        GROUP BY l.serial_no)
"""

VEHICLE_TRACE_SQL = "WITH " + UNIT_MOVEMENTS_SQL + ", " + LATEST_UNIT_INVOICE_SQL.format(base="AND adjustment_id = 0") + """,
per AS (SELECT serial,
               arg_min({'item_id': item_id, 'org_code': org_code}, (txn_ts, txn_id)) AS f,
               arg_min({'job_no': job_no, 'ts': txn_ts}, (txn_ts, txn_id))
                 FILTER (WHERE txn_type = 'WIP Completion') AS d,
               arg_max({'ts': txn_ts, 'order_no': order_no}, (txn_ts, txn_id))
                 FILTER (WHERE txn_type = 'Sales Order Issue') AS i
        FROM um GROUP BY serial),
im AS (SELECT DISTINCT item_id, org_code, item_no FROM item_master)
SELECT per.serial, per.f.item_id, im.item_no, per.d.job_no, per.d.ts, per.i.ts, per.i.order_no, inv.x.invoice_id,
       inv.x.invoice_no, p.name
FROM per LEFT JOIN im ON im.item_id = per.f.item_id AND im.org_code = per.f.org_code
LEFT JOIN inv ON inv.serial_no = per.serial LEFT JOIN parties p ON p.party_id = inv.x.party_id
"""

VEHICLE_TRACE_COLUMNS = (
    "serial_no string, item_id bigint, item_no string, job_no string, completion_ts timestamp_ntz, "
    "last_issue_ts timestamp_ntz, order_no string, invoice_id bigint, invoice_no string, customer_name string"
)


def vehicle_trace(t: Tables) -> DataFrame:
    """Every serialized unit through item, job, last sales issue, order and invoice; unsold units stay."""
    moves = unit_movements(t)
    per_unit = moves.groupBy(F.col("serial").alias("serial_no")).agg(
        F.min_by(F.struct("item_id", "org_code"), F.struct("txn_ts", "txn_id")).alias("first"),
        F.min_by(F.struct("job_no", "txn_ts"), F.when(F.col("txn_type") == "WIP Completion", F.struct("txn_ts", "txn_id")))
        .alias("done"),
        F.max_by(F.struct("txn_ts", "order_no"), F.when(F.col("txn_type") == "Sales Order Issue",
                                                        F.struct("txn_ts", "txn_id"))).alias("issue"),
    )
    item_no = items(t).select("item_id", "org_code", "item_no")
    out = (
        per_unit.select(
            "serial_no", F.col("first.item_id").alias("item_id"), F.col("first.org_code").alias("org_code"),
            F.col("done.job_no").alias("job_no"), F.col("done.txn_ts").alias("completion_ts"),
            F.col("issue.txn_ts").alias("last_issue_ts"), F.col("issue.order_no").alias("order_no"),
        )
        .join(item_no, ["item_id", "org_code"], "left")
        .join(latest_unit_invoice(t), "serial_no", "left")
        .join(party_names(t, "invoice_party_id", "customer_name"), "invoice_party_id", "left")
    )
    return conform(out, VEHICLE_TRACE_COLUMNS)


def sales_vehicle_trace(spark: SparkSession, source) -> DataFrame:
    return vehicle_trace(Tables.of(spark, source))


VEHICLE_INVOICE_LINES_SQL = "WITH " + UNIT_MOVEMENTS_SQL + """,
l AS (SELECT DISTINCT * FROM ar_lines WHERE trx_type = 'VEHICLE'
      AND invoice_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'),
c AS (SELECT invoice_id FROM l GROUP BY 1 HAVING bool_and(is_complete)),
b AS (SELECT l.* FROM l JOIN c ON c.invoice_id = l.invoice_id WHERE l.adjustment_id = 0),
iss AS (SELECT order_no, item_id, count(DISTINCT serial) AS n, max(serial) AS s FROM um
        WHERE txn_type = 'Sales Order Issue' AND order_no IS NOT NULL GROUP BY 1, 2)
SELECT b.invoice_id, b.line_num, b.invoice_no, b.invoice_date, b.order_no, b.item_id, b.qty, b.line_amount,
       b.tax_amount, coalesce(b.serial_no, CASE WHEN iss.n = 1 THEN iss.s END), p.name,
       CASE WHEN p.party_class = 'EMPLOYEE' THEN p.name END,
       CASE WHEN p.party_class IS DISTINCT FROM 'EMPLOYEE' THEN p.name END,
       row_number() OVER (ORDER BY b.invoice_no, b.line_num, b.invoice_id)
FROM b LEFT JOIN iss ON iss.order_no = b.order_no AND iss.item_id = b.item_id
LEFT JOIN parties p ON p.party_id = b.party_id
"""

VEHICLE_INVOICE_LINES_COLUMNS = (
    "invoice_id bigint, line_num bigint, invoice_no string, invoice_date date, order_no string, item_id bigint, "
    "qty decimal(15,3), line_amount decimal(18,2), tax_amount decimal(18,2), serial_no string, customer_name string, "
    "employee_name string, dealer_name string, sort_pos bigint"
)


def vehicle_invoice_lines(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1], trx_type: str = "VEHICLE") -> DataFrame:
    """Base lines of complete vehicle invoices with the unit serial and the customer split.

    A line without a serial takes the single serial issued by 'Sales Order
    Issue' movements of the same order and item (directly or through the
    lot); none or several give NULL.  Employees and dealers go to separate
    name columns.
    """
    lines = _complete(_invoices(t, (F.col("trx_type") == trx_type) & in_range(F.col("invoice_date"), start, end)))
    base = lines.where(base_line())
    issued = (
        unit_movements(t, (F.col("txn_type") == "Sales Order Issue") & F.col("order_no").isNotNull())
        .select("order_no", "item_id", "serial").distinct()
        .groupBy("order_no", "item_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("serial").alias("_serial"))
        .select("order_no", "item_id", F.when(F.col("_n") == 1, F.col("_serial")).alias("issued_serial"))
    )
    party = t.parties.select("party_id", F.col("name").alias("customer_name"), "party_class")
    out = (
        base.join(issued, ["order_no", "item_id"], "left")
        .withColumn("serial_no", F.coalesce("serial_no", "issued_serial"))
        .join(party, "party_id", "left")
        .withColumn("employee_name", F.when(F.col("party_class") == "EMPLOYEE", F.col("customer_name")))
        .withColumn("dealer_name", F.when(~F.col("party_class").eqNullSafe("EMPLOYEE"), F.col("customer_name")))
    )
    out = number_rows(out, [F.col("invoice_no").asc_nulls_last(), F.col("line_num").asc(), F.col("invoice_id").asc()],
                      "sort_pos")
    return conform(out, VEHICLE_INVOICE_LINES_COLUMNS)


def sales_vehicle_invoice_lines(spark: SparkSession, source) -> DataFrame:
    return vehicle_invoice_lines(Tables.of(spark, source))


VEHICLE_INVOICE_SQL = "WITH " + UNIT_MOVEMENTS_SQL + ", " + COMPLETION_SQL + """,
l AS (SELECT DISTINCT * FROM ar_lines WHERE trx_type = 'VEHICLE'
      AND invoice_date BETWEEN DATE '2017-06-01' AND DATE '2017-06-30'),
n AS (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY line_num) AS n FROM l WHERE adjustment_id = 0),
im AS (SELECT DISTINCT item_id, org_code, item_no, description, engine_type, color FROM item_master),
un AS (SELECT n.invoice_id,
              list({'n': n.n, 'serial_no': n.serial_no, 'item_no': im.item_no, 'description': im.description,
                    'engine_type': im.engine_type, 'color': im.color, 'chassis_no': comp.c.chassis_no,
                    'engine_no': comp.c.engine_no, 'unit_price': n.unit_price} ORDER BY n.n) AS units
       FROM n LEFT JOIN im ON im.item_id = n.item_id AND im.org_code = n.org_code
       LEFT JOIN comp ON comp.serial = n.serial_no GROUP BY n.invoice_id),
d AS (SELECT invoice_id, max(invoice_no) AS invoice_no, max(invoice_date) AS invoice_date, max(party_id) AS party_id,
             coalesce(sum(line_amount) FILTER (WHERE adjustment_id = 0), 0) AS sales,
             coalesce(sum(line_amount) FILTER (WHERE adjustment_id IS DISTINCT FROM 0), 0) AS discount
      FROM l GROUP BY 1)
SELECT d.invoice_id, d.invoice_no, d.invoice_date, p.name, coalesce(un.units, []), d.sales, d.discount,
       d.sales + d.discount, round((d.sales + d.discount) * 0.12, 2),
       d.sales + d.discount + round((d.sales + d.discount) * 0.12, 2)
FROM d LEFT JOIN un ON un.invoice_id = d.invoice_id LEFT JOIN parties p ON p.party_id = d.party_id
"""

VEHICLE_INVOICE_COLUMNS = (
    "invoice_id bigint, invoice_no string, invoice_date date, customer_name string, "
    "units array<struct<n:int,serial_no:string,item_no:string,description:string,engine_type:string,color:string,"
    "chassis_no:string,engine_no:string,unit_price:decimal(20,8)>>, sales decimal(28,2), discount decimal(28,2), "
    "net decimal(29,2), vat decimal(28,2), total decimal(30,2)"
)


def vehicle_invoice(t: Tables, start=JUNE_2017[0], end=JUNE_2017[1], trx_type: str = "VEHICLE") -> DataFrame:
    """Vehicle invoice document: numbered units with specifications and totals.

    net = sales + (negative) discount; VAT is 12% of net; total = net + VAT.
    """
    lines = _invoices(t, (F.col("trx_type") == trx_type) & in_range(F.col("invoice_date"), start, end))
    docs = lines.groupBy("invoice_id").agg(
        F.max("invoice_no").alias("invoice_no"), F.max("invoice_date").alias("invoice_date"),
        F.max("party_id").alias("party_id"),
        F.coalesce(F.sum(F.when(base_line(), F.col("line_amount"))), F.lit(0)).alias("sales"),
        F.coalesce(F.sum(F.when(discount_line(), F.col("line_amount"))), F.lit(0)).alias("discount"),
    )
    spec = items(t).select("item_id", "org_code", "item_no", "description", "engine_type", "color")
    completion = unit_completion(t).select("serial_no", "chassis_no", "engine_no")
    units = (
        lines.where(base_line())
        .drop("description")
        .withColumn("n", F.row_number().over(Window.partitionBy("invoice_id").orderBy("line_num")).cast("int"))
        .join(spec, ["item_id", "org_code"], "left")
        .join(completion, "serial_no", "left")
        .groupBy("invoice_id")
        .agg(F.sort_array(F.collect_list(F.struct(
            "n", "serial_no", "item_no", "description", "engine_type", "color", "chassis_no", "engine_no", "unit_price",
        ))).alias("units"))
    )
    out = (
        docs.join(units, "invoice_id", "left")
        .withColumn("units", F.coalesce("units", F.array().cast(
            "array<struct<n:int,serial_no:string,item_no:string,description:string,engine_type:string,color:string,"
            "chassis_no:string,engine_no:string,unit_price:decimal(20,8)>>")))
        .withColumn("net", F.col("sales") + F.col("discount"))
        .withColumn("vat", F.round(F.col("net") * 12 / 100, 2))
        .withColumn("total", F.col("net") + F.col("vat"))
        .join(party_names(t, name_col="customer_name"), "party_id", "left")
    )
    return conform(out, VEHICLE_INVOICE_COLUMNS)


def sales_vehicle_invoice(spark: SparkSession, source) -> DataFrame:
    """The month's vehicle invoices, written as one record each and read back."""
    out = vehicle_invoice(Tables.of(spark, source))
    return write_vehicle_invoices(out, scratch_folder(spark, "vehicle-invoices")).select(out.columns)


def write_vehicle_invoices(df: DataFrame, path: str) -> DataFrame:
    """One self-contained JSON record per vehicle invoice, in a folder per month; returns the records read back."""
    from ledgerframe.plans.outputs import burst_documents

    return burst_documents(df, "invoice_id", "invoice_date", path)
