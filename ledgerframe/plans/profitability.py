"""Profit on vehicle units per month and engine family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.money import sum_or_zero, to_ledger
from ledgerframe.operators.shaping import conform
from ledgerframe.plans.common import UNIT_MOVEMENTS_SQL, ar_lines, items, unit_movements
from ledgerframe.sources.tables import Tables

# An engine type starts with its family's code, as in '4JJ1-TC'.
FAMILY_CODE_LENGTH = 4

PROFIT_COLUMNS = (
    "month date, engine_family string, units bigint, sales decimal(38,2), costed_units bigint, costed_sales decimal(38,2), "
    "cost decimal(30,8), profit decimal(38,8)"
)

PROFIT_SQL = "WITH " + UNIT_MOVEMENTS_SQL + """,
l AS (SELECT DISTINCT * FROM ar_lines WHERE adjustment_id = 0 AND serial_no IS NOT NULL AND is_complete AND trx_type = 'VEHICLE'
      AND invoice_id NOT IN (SELECT reverses_invoice_id FROM ar_lines WHERE reverses_invoice_id IS NOT NULL)),
s AS (SELECT serial_no AS serial, invoice_date, invoice_id, sum(round(line_amount * coalesce(exchange_rate, 1), 2)) AS sales
      FROM l GROUP BY serial_no, invoice_date, invoice_id QUALIFY row_number() OVER (PARTITION BY serial_no ORDER BY invoice_date DESC, invoice_id DESC) = 1),
c AS (SELECT serial, arg_max(actual_cost, (txn_ts, txn_id)) AS cost FROM um WHERE txn_type = 'Sales Order Issue' GROUP BY 1),
w AS (SELECT serial, arg_max({'i': item_id, 'o': org_code}, (txn_ts, txn_id)) AS made FROM um WHERE txn_type = 'WIP Completion' GROUP BY 1),
f AS (SELECT DISTINCT item_id, org_code, engine_type FROM item_master)
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, substr(engine_type, 1, 4) AS family, count(*), sum(sales), count(cost),
       coalesce(sum(sales) FILTER (WHERE cost IS NOT NULL), 0), coalesce(sum(cost), 0),
       coalesce(sum(sales - cost) FILTER (WHERE cost IS NOT NULL), 0)
FROM s LEFT JOIN c USING (serial) LEFT JOIN w USING (serial) LEFT JOIN f ON f.item_id = made.i AND f.org_code = made.o
GROUP BY 1, 2
"""


def _latest(t: Tables, txn_type: str, *columns: str) -> DataFrame:
    """Columns of each unit's latest movement of a type."""
    order = F.struct("txn_ts", "txn_id")
    moves = unit_movements(t, F.col("txn_type") == txn_type)
    return moves.groupBy("serial").agg(*[F.max_by(c, order).alias(c) for c in columns])


def profit_by_engine_family(t: Tables) -> DataFrame:
    """Units sold, their sales, cost and profit before discount per month and engine family.

    A unit that was sold again counts once, with its latest invoice that has not been reversed.  Units
    without a recorded issue have no cost: they count as sold but stay out of the profit.
    """
    reversed_ids = t.ar_lines.where(F.col("reverses_invoice_id").isNotNull()).select(F.col("reverses_invoice_id").alias("invoice_id"))
    lines = ar_lines(t, (F.col("adjustment_id") == 0) & F.col("serial_no").isNotNull() & F.col("is_complete") & (F.col("trx_type") == "VEHICLE"))
    sold = lines.join(reversed_ids, "invoice_id", "left_anti").groupBy(F.col("serial_no").alias("serial"), "invoice_date", "invoice_id").agg(
        F.sum(to_ledger(F.col("line_amount"), F.col("exchange_rate"))).alias("sales")
    )
    last = sold.groupBy("serial").agg(F.max(F.struct("invoice_date", "invoice_id", "sales")).alias("sale")).select("serial", "sale.*")
    cost = _latest(t, "Sales Order Issue", "actual_cost")
    made = _latest(t, "WIP Completion", "item_id", "org_code")
    families = items(t).select("item_id", "org_code", F.substring("engine_type", 1, FAMILY_CODE_LENGTH).alias("engine_family"))
    units = last.join(cost, "serial", "left").join(made, "serial", "left").join(families, ["item_id", "org_code"], "left")
    costed = F.col("actual_cost").isNotNull()
    out = units.groupBy(F.trunc("invoice_date", "month").alias("month"), "engine_family").agg(
        F.count(F.lit(1)).alias("units"), F.sum("sales").alias("sales"), F.count("actual_cost").alias("costed_units"),
        sum_or_zero(F.when(costed, F.col("sales"))).alias("costed_sales"), sum_or_zero(F.col("actual_cost")).alias("cost"),
    )
    profit = F.col("costed_sales").cast("decimal(28,2)") - F.col("cost").cast("decimal(30,8)")
    return conform(out.withColumn("profit", profit), PROFIT_COLUMNS)


def sales_profit_by_engine_family(spark: SparkSession, source) -> DataFrame:
    return profit_by_engine_family(Tables.of(spark, source))
