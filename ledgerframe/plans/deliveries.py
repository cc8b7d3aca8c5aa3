"""Delivery notes of invoiced vehicles, as they are printed for the buyer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.dates import date_label, in_range
from ledgerframe.functions.text import squeeze
from ledgerframe.operators.joins import lookup_one
from ledgerframe.operators.shaping import conform
from ledgerframe.plans.common import ar_lines
from ledgerframe.sources.tables import Tables

YEAR_2017 = (dt.date(2017, 1, 1), dt.date(2017, 12, 31))

NOTE_COLUMNS = (
    "invoice_id bigint, line_num bigint, invoice_no string, serial_no string, buyer string, vehicle string, invoiced_on string, "
    "delivered_on string, days_after_invoice int"
)

NOTES_SQL = r"""
WITH l AS (SELECT DISTINCT * FROM ar_lines WHERE trx_type = 'VEHICLE' AND adjustment_id = 0 AND is_complete AND serial_no IS NOT NULL
           AND delivery_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'),
p AS (SELECT party_id, list_aggregate(list_transform(string_split(lower(regexp_replace(trim(name), '\s+', ' ', 'g')), ' '),
                                                     lambda w: upper(w[1]) || w[2:]), 'string_agg', ' ') AS buyer FROM parties),
i AS (SELECT DISTINCT item_id, org_code, regexp_replace(trim(description), '\s+', ' ', 'g') AS vehicle FROM item_master)
SELECT invoice_id, line_num, invoice_no, serial_no, buyer, vehicle, strftime(invoice_date, '%B %d, %Y'), strftime(delivery_date, '%B %d, %Y'),
       date_diff('day', invoice_date, delivery_date)
FROM l LEFT JOIN p USING (party_id) LEFT JOIN i USING (item_id, org_code)
"""


def delivery_notes(t: Tables, start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """One note per vehicle delivered in the period: buyer, vehicle and the dates in words.

    Buyer and vehicle must be unambiguous.  A master record that names two fails the run, so that no note is
    printed twice or with the wrong name.
    """
    sold = (F.col("trx_type") == "VEHICLE") & (F.col("adjustment_id") == 0) & F.col("is_complete") & F.col("serial_no").isNotNull()
    lines = ar_lines(t, sold & in_range(F.col("delivery_date"), start, end))
    named = lookup_one(lines, t.parties, ["party_id"], "name")
    described = lookup_one(named.drop("description"), t.item_master, ["item_id", "org_code"], "description")
    out = described.select(
        "*", F.initcap(squeeze(F.col("name"))).alias("buyer"), squeeze(F.col("description")).alias("vehicle"),
        date_label(F.col("invoice_date"), "long").alias("invoiced_on"), date_label(F.col("delivery_date"), "long").alias("delivered_on"),
        F.date_diff("delivery_date", "invoice_date").alias("days_after_invoice"),
    )
    return conform(out, NOTE_COLUMNS)


def sales_delivery_notes(spark: SparkSession, source) -> DataFrame:
    return delivery_notes(Tables.of(spark, source))
