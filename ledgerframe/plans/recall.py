"""Recall list: which vehicles contain a component lot, and who bought them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.shaping import conform
from ledgerframe.plans.common import UNIT_MOVEMENTS_SQL, party_names, stock, unit_movements
from ledgerframe.sources.tables import Tables

RECALL_COLUMNS = (
    "item_id bigint, lot_no string, serial_no string, issued_qty decimal(25,3), invoice_id bigint, invoice_date date, party_id bigint, "
    "customer_name string"
)

RECALL_SQL = "WITH " + UNIT_MOVEMENTS_SQL + """,
u AS (SELECT DISTINCT job_no, serial FROM um WHERE txn_type = 'WIP Completion' AND job_no IS NOT NULL),
c AS (SELECT item_id, lot_no, serial, -sum(qty) AS qty FROM mv JOIN u USING (job_no) WHERE txn_type = 'WIP Issue' GROUP BY ALL),
s AS (SELECT serial_no AS serial, arg_max({'i': invoice_id, 'd': invoice_date, 'p': party_id}, (invoice_date, invoice_id)) AS sale FROM ar_lines
      WHERE is_complete AND serial_no IS NOT NULL
        AND invoice_id NOT IN (SELECT invoice_id FROM ar_lines WHERE reverses_invoice_id IS NOT NULL
                               UNION ALL SELECT reverses_invoice_id FROM ar_lines WHERE reverses_invoice_id IS NOT NULL) GROUP BY 1)
SELECT item_id, lot_no, serial, qty, sale.i, sale.d, sale.p, name FROM c LEFT JOIN s USING (serial) LEFT JOIN parties ON party_id = sale.p
"""


def component_recall(t: Tables) -> DataFrame:
    """For every component lot issued to production, the units of the jobs it went to and their latest standing sale.

    Issues are added up per lot and job before they meet the job's units.
    """
    issues = stock(t, (F.col("txn_type") == "WIP Issue") & F.col("job_no").isNotNull()).groupBy("item_id", "lot_no", "job_no").agg(F.sum("qty").alias("qty"))
    units = unit_movements(t, (F.col("txn_type") == "WIP Completion") & F.col("job_no").isNotNull()).select("job_no", F.col("serial").alias("serial_no")).distinct()
    contained = issues.join(units, "job_no").groupBy("item_id", "lot_no", "serial_no").agg((-F.sum("qty")).alias("issued_qty"))
    links = t.ar_lines.where(F.col("reverses_invoice_id").isNotNull())
    undone = links.select("invoice_id").unionByName(links.select(F.col("reverses_invoice_id").alias("invoice_id"))).distinct()
    sold = t.ar_lines.where(F.col("is_complete") & F.col("serial_no").isNotNull()).join(undone, "invoice_id", "left_anti")
    last = sold.groupBy("serial_no").agg(F.max(F.struct("invoice_date", "invoice_id", "party_id")).alias("sale")).select("serial_no", "sale.*")
    out = contained.join(last, "serial_no", "left").join(party_names(t, name_col="customer_name"), "party_id", "left")
    return conform(out, RECALL_COLUMNS)


def mfg_component_recall(spark: SparkSession, source) -> DataFrame:
    return component_recall(Tables.of(spark, source))
