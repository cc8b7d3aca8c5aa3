"""Incremental feed of vehicle invoices created after a cursor.

The feed lists, per invoice and item, the amount with tax, the tax and the
invoice's discount (capped at 0 from above) of complete vehicle invoices for
units issued from the staging area, leaving out reversals and reversed
invoices.  ``feed_rows`` is the batch form.  ``run_feed_stream`` runs it as a
Structured Streaming query over a landing folder of receivables line
extracts: each micro-batch names the new invoices, which are checked and
valued against the extract tables, appended to the feed table under their
batch id (a replayed batch overwrites its own folder, so a restart never
duplicates rows) and the highest ``created_ts`` delivered is committed as the
new cursor.  Streaming checkpoints guarantee that every extract file is
processed once; the persisted cursor makes a later run resume after it.

The feed table is only ever appended to.  Where a later file reverses an invoice that has been
delivered, its rows are delivered again as 'REVERSED', and ``read_feed`` leaves both out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.dates import ntz
from ledgerframe.operators.shaping import conform
from ledgerframe.plans.common import unit_movements
from ledgerframe.schemas import TABLE_SCHEMAS
from ledgerframe.session import scratch_folder
from ledgerframe.sources.sinks import path_exists
from ledgerframe.sources.tables import Tables

CURSOR = dt.datetime(2017, 6, 30, 23, 59, 59)

FEED_COLUMNS = (
    "invoice_id bigint, item_id bigint, invoice_no string, created_ts timestamp_ntz, "
    "amount_with_tax decimal(29,2), tax decimal(28,2), discount decimal(28,2)"
)

FEED_SQL = """
WITH l AS (SELECT DISTINCT * FROM ar_lines),
h AS (SELECT invoice_id, max(invoice_no) AS invoice_no, max(created_ts) AS created_ts,
             bool_and(is_complete) AS is_complete, max(reverses_invoice_id) AS reverses_invoice_id,
             sum(line_amount) FILTER (WHERE adjustment_id IS DISTINCT FROM 0) AS discount_sum
      FROM l GROUP BY 1),
mv AS (SELECT DISTINCT * FROM stock_txns WHERE txn_type = 'Sales Order Issue' AND subinventory = 'STAGING'),
staged AS (SELECT serial_no AS serial FROM mv WHERE serial_no IS NOT NULL
           UNION SELECT unnest(lot_serials) FROM mv),
ok AS (SELECT h.* FROM h
       WHERE h.created_ts > TIMESTAMP '2017-06-30 23:59:59' AND h.is_complete AND h.reverses_invoice_id IS NULL
         AND h.invoice_id NOT IN (SELECT reverses_invoice_id FROM l WHERE reverses_invoice_id IS NOT NULL)
         AND EXISTS (SELECT 1 FROM l JOIN staged s ON s.serial = l.serial_no
                     WHERE l.invoice_id = h.invoice_id AND l.adjustment_id = 0))
SELECT ok.invoice_id, l.item_id, max(ok.invoice_no), max(ok.created_ts), sum(l.line_amount + l.tax_amount),
       sum(l.tax_amount), CASE WHEN max(ok.discount_sum) > 0 THEN 0 ELSE max(ok.discount_sum) END
FROM ok JOIN l ON l.invoice_id = ok.invoice_id AND l.adjustment_id = 0
GROUP BY ok.invoice_id, l.item_id
"""


# What the feed table holds besides the feed's columns: whether a row is delivered or taken back, and by which batch.
CHANGE_COLUMNS = "change string, batch_id bigint"


def feed_rows(t: Tables, cursor=CURSOR, candidates: DataFrame | None = None, created: tuple | None = None) -> DataFrame:
    """Feed rows for invoices created after ``cursor``.

    ``candidates`` (invoice_id) limits the invoices considered, as a
    micro-batch does, and ``created`` (first, last) their created_ts, which all lines of an invoice share, so that
    only the extract files of that time are read.
    """
    recent = t.ar_lines.where(F.col("created_ts") > ntz(cursor))
    if created is not None:
        recent = recent.where(F.col("created_ts").between(ntz(created[0]), ntz(created[1])))
    lines = recent.dropDuplicates(["invoice_id", "line_num"])
    base = F.col("adjustment_id") == 0
    heads = lines.groupBy("invoice_id").agg(
        F.max("invoice_no").alias("invoice_no"), F.max("created_ts").alias("created_ts"),
        F.bool_and("is_complete").alias("is_complete"), F.max("reverses_invoice_id").alias("reverses_invoice_id"),
        F.sum(F.when(~F.col("adjustment_id").eqNullSafe(0), F.col("line_amount"))).alias("discount_sum"),
    ).where(F.col("is_complete") & F.col("reverses_invoice_id").isNull())
    if candidates is not None:
        heads = heads.join(candidates.select("invoice_id").distinct(), "invoice_id", "left_semi")
    reversed_ids = t.ar_lines.where(F.col("reverses_invoice_id").isNotNull()).select(
        F.col("reverses_invoice_id").alias("invoice_id"))
    staged = unit_movements(t, (F.col("txn_type") == "Sales Order Issue") & (F.col("subinventory") == "STAGING")).select(
        F.col("serial").alias("serial_no")).distinct()
    issued = lines.where(base).join(staged, "serial_no", "left_semi").select("invoice_id").distinct()
    eligible = heads.join(reversed_ids, "invoice_id", "left_anti").join(issued, "invoice_id", "left_semi")
    out = (
        lines.where(base)
        .join(eligible.select("invoice_id", "discount_sum"), "invoice_id")
        .groupBy("invoice_id", "item_id")
        .agg(
            F.max("invoice_no").alias("invoice_no"), F.max("created_ts").alias("created_ts"),
            F.sum(F.col("line_amount") + F.col("tax_amount")).alias("amount_with_tax"),
            F.sum("tax_amount").alias("tax"), F.max("discount_sum").alias("discount_sum"),
        )
        .withColumn("discount", F.when(F.col("discount_sum") > 0, F.lit(0)).otherwise(F.col("discount_sum")))
    )
    return conform(out, FEED_COLUMNS)


def sales_uncredited_feed(spark: SparkSession, source) -> DataFrame:
    """The feed as a stream delivers it from the receivables extract, from an empty feed table on."""
    t = Tables.of(spark, source)
    folder = scratch_folder(spark, "uncredited-feed")
    # A pattern, since a stream takes no path of a single file.
    landing = t.path("ar_lines").removesuffix("t") + "[t]"
    run_feed_stream(spark, t, landing, f"{folder}/feed", f"{folder}/stream", f"{folder}/cursor", files_per_batch=1000)
    return read_feed(spark, f"{folder}/feed")


def read_cursor(spark: SparkSession, cursor_path: str, default=CURSOR):
    """The last committed cursor, or ``default`` when none has been committed."""
    if not path_exists(spark, cursor_path):
        return default
    row = spark.read.parquet(cursor_path).agg(F.max("cursor").alias("c")).first()
    return row.c if row and row.c is not None else default


def run_feed_stream(
    spark: SparkSession, source, landing: str, feed_path: str, checkpoint: str, cursor_path: str,
    start_cursor=CURSOR, files_per_batch: int = 1, every: str | None = None,
):
    """Process the extract files arriving in ``landing``.

    The stream's checkpoint decides which files are new, and invoices that
    earlier batches have delivered are left out.  So an invoice that comes
    late, or shares its timestamp with one delivered before, is neither lost nor repeated.  Feed rows
    land in ``feed_path/batch_id=N``; the cursor table at ``cursor_path`` holds
    the highest ``created_ts`` delivered so far.  Without ``every`` the files
    waiting now are processed and the call returns when done; with ``every``
    (e.g. '5 minutes') the query keeps running on that schedule and is
    returned to the caller.
    """

    def deliver(batch: DataFrame, batch_id: int) -> None:
        # Opened anew for each batch: a folder may have grown since.
        t = Tables.of(spark, source)
        cursor = read_cursor(spark, cursor_path, start_cursor)
        first, last = batch.agg(F.min("created_ts"), F.max("created_ts")).first()
        if first is None:
            return
        rows = feed_rows(t, start_cursor, batch, (first, last)).withColumn("change", F.lit("NEW"))
        if path_exists(spark, f"{feed_path}/batch_id=*"):
            earlier = _changes(spark, feed_path).where(F.col("batch_id") != batch_id)
            rows = rows.join(earlier, "invoice_id", "left_anti").select(rows.columns)
            reversed_now = batch.select(F.col("reverses_invoice_id").alias("invoice_id")).where(F.col("invoice_id").isNotNull()).distinct()
            rows = rows.unionByName(
                _standing(earlier).join(reversed_now, "invoice_id", "left_semi").withColumn("change", F.lit("REVERSED")).select(rows.columns)
            )
        rows = rows.persist()
        (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(feed_path))
        newest = rows.where(F.col("change") == "NEW").agg(F.max("created_ts")).first()[0]
        if newest is not None and newest > cursor:
            spark.createDataFrame([(newest,)], "cursor timestamp_ntz").write.mode("append").parquet(cursor_path)
        rows.unpersist()

    query = (
        spark.readStream.schema(TABLE_SCHEMAS["ar_lines"]).option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
        .writeStream.foreachBatch(deliver)
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    if every:
        return query
    query.awaitTermination()
    return None


def _changes(spark: SparkSession, feed_path: str) -> DataFrame:
    return spark.read.schema(f"{FEED_COLUMNS}, {CHANGE_COLUMNS}").parquet(feed_path)


def _standing(changes: DataFrame) -> DataFrame:
    """Delivered rows that have not been taken back."""
    taken_back = changes.where(F.col("change") == "REVERSED").select("invoice_id").distinct()
    return changes.where(F.col("change") == "NEW").join(taken_back, "invoice_id", "left_anti")


def read_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    """Everything delivered so far and not taken back, without the bookkeeping columns."""
    return conform(_standing(_changes(spark, feed_path)), FEED_COLUMNS)
