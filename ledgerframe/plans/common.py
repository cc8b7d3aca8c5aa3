"""Lookups and document views shared by the reports.

Lookup tables carry no join hints: Spark broadcasts a side only when its
estimated or, under adaptive execution, measured size is under the broadcast
threshold, and otherwise shuffles both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.operators.dedupe import distinct_rows
from ledgerframe.sources.tables import Tables

AP_HEADER = [
    "invoice_id", "invoice_no", "voucher_no", "doc_type", "party_id", "terms_days", "invoice_date", "gl_date",
    "due_date", "cancelled_date", "currency", "exchange_rate", "invoice_amount", "liability_account_id",
    "is_validated", "is_accounted", "approval_status", "created_ts", "created_by",
]
AR_HEADER = [
    "invoice_id", "invoice_no", "doc_type", "trx_type", "org_code", "party_id", "site_id", "terms_days",
    "invoice_date", "gl_date", "due_date", "currency", "exchange_rate", "is_complete", "reverses_invoice_id",
    "order_no", "order_type", "order_date", "delivery_date", "wb_number", "customer_po", "wht_amount",
    "created_ts", "created_by",
]


def accounts(t: Tables, prefix: str = "") -> DataFrame:
    """The chart of accounts (a fixed reference table)."""
    acc = t.gl_accounts
    if prefix:
        acc = acc.select(*[F.col(c).alias(prefix + c) for c in acc.columns])
    return acc


def account_names(t: Tables, id_col: str = "account_id") -> DataFrame:
    return t.gl_accounts.select(F.col("account_id").alias(id_col), "account_no", "account_name")


def items(t: Tables) -> DataFrame:
    """Item master, one row per (item_id, org_code); a fixed reference table."""
    return distinct_rows(t.item_master, "item_master")


def party_names(t: Tables, id_col: str = "party_id", name_col: str = "party_name") -> DataFrame:
    return t.parties.select(F.col("party_id").alias(id_col), F.col("name").alias(name_col))


def ledger_lines(t: Tables, cond=None) -> DataFrame:
    """Distinct ledger lines passing ``cond``; the filter runs before de-duplication."""
    lines = t.gl_journal_lines
    if cond is not None:
        lines = lines.where(cond)
    return distinct_rows(lines, "gl_journal_lines")


def subledger(t: Tables, cond=None) -> DataFrame:
    lines = t.subledger_lines
    if cond is not None:
        lines = lines.where(cond)
    return distinct_rows(lines, "subledger_lines")


def _headers(lines: DataFrame, key: str, columns: list[str], cond) -> DataFrame:
    """One row per document; each header field is the document's non-blank value.

    Extracts repeat the header on every line, sometimes with a field left
    blank on a line, so each field is aggregated (``max`` skips NULLs)
    rather than taken from an arbitrary line.  ``cond`` must only test
    fields that are never blank; it runs before the aggregation so it
    reaches the Parquet scan.
    """
    if cond is not None:
        lines = lines.where(cond)
    return lines.groupBy(key).agg(*[F.max(c).alias(c) for c in columns if c != key])


def ap_headers(t: Tables, cond=None) -> DataFrame:
    """One row per payables invoice with its header fields."""
    return _headers(t.ap_invoice_lines, "invoice_id", AP_HEADER, cond)


def ap_lines(t: Tables, cond=None) -> DataFrame:
    df = t.ap_invoice_lines
    if cond is not None:
        df = df.where(cond)
    return distinct_rows(df, "ap_invoice_lines")


def ar_headers(t: Tables, cond=None) -> DataFrame:
    """One row per receivables invoice with its header fields."""
    return _headers(t.ar_lines, "invoice_id", AR_HEADER, cond)


def ar_lines(t: Tables, cond=None) -> DataFrame:
    df = t.ar_lines
    if cond is not None:
        df = df.where(cond)
    return distinct_rows(df, "ar_lines")


def stock(t: Tables, cond=None) -> DataFrame:
    df = t.stock_txns
    if cond is not None:
        df = df.where(cond)
    return distinct_rows(df, "stock_txns")


def payment_applications(payments: DataFrame) -> DataFrame:
    """One row per element of each payment's invoice list, ``pos`` from 1."""
    return payments.select(
        "*", F.posexplode_outer("invoices").alias("_pos", "app")
    ).withColumn("pos", (F.col("_pos") + 1).cast("int")).drop("_pos")


def receipt_applications(receipts: DataFrame) -> DataFrame:
    """One row per element of each receipt's applications, ``pos`` from 1."""
    return receipts.select(
        "*", F.posexplode_outer("applications").alias("_pos", "app")
    ).withColumn("pos", (F.col("_pos") + 1).cast("int")).drop("_pos")


def party_sites(t: Tables) -> DataFrame:
    """One row per party site: party_id, pos (1.. in list order) and the site struct."""
    return t.parties.select("party_id", F.posexplode("sites").alias("site_pos", "site")).withColumn(
        "site_pos", F.col("site_pos") + 1
    )


def unit_movements(t: Tables, cond=None) -> DataFrame:
    """One row per (serial, movement): a movement belongs to the serial in its
    ``serial_no`` and to every serial listed in its ``lot_serials``.

    ``via`` tells which: 'SERIAL' or 'LOT' (a movement naming a serial both
    ways gives a row for each).  The explode is a narrow step; the result is
    keyed by serial for the per-unit reports.
    """
    def units(serials: Column, via: str) -> Column:
        return F.transform(F.filter(serials, lambda s: s.isNotNull()), lambda s: F.struct(s.alias("serial"), F.lit(via).alias("via")))

    listed = F.array_distinct(F.coalesce("lot_serials", F.array().cast("array<string>")))
    both = F.concat(units(F.array("serial_no"), "SERIAL"), units(listed, "LOT"))
    moves = stock(t, cond)
    return moves.select("*", F.explode(both).alias("_unit")).select(*moves.columns, "_unit.serial", "_unit.via")


# DuckDB statements that describe the serial-to-movement bridge, shared by the
# SQL that states what the per-unit reports return.
UNIT_MOVEMENTS_SQL = """
mv AS (SELECT DISTINCT * FROM stock_txns),
um AS (SELECT serial_no AS serial, 'SERIAL' AS via, mv.* FROM mv WHERE serial_no IS NOT NULL
       UNION ALL
       SELECT DISTINCT u.s AS serial, 'LOT' AS via, mv.* FROM mv, unnest(mv.lot_serials) AS u(s) WHERE u.s IS NOT NULL)
"""
