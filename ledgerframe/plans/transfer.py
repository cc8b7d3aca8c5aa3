"""Transfer of waiting subledger entries to the ledger, as summarized and balanced journals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.money import nz
from ledgerframe.operators.shaping import conform
from ledgerframe.plans.common import subledger
from ledgerframe.session import scratch_folder
from ledgerframe.sources.sinks import path_exists, write_partitioned
from ledgerframe.sources.tables import Tables

TRANSFER_COLUMNS = (
    "application string, currency string, accounting_date date, account_id bigint, entered_dr decimal(38,2), entered_cr decimal(38,2), "
    "accounted_dr decimal(38,2), accounted_cr decimal(38,2), entries bigint"
)
AMOUNTS = ["entered_dr", "entered_cr", "accounted_dr", "accounted_cr"]
JOURNAL = ["application", "currency", "accounting_date"]

TRANSFER_SQL = """
WITH n AS (SELECT DISTINCT * FROM subledger_lines WHERE transfer_status = 'N'),
ok AS (SELECT entry_id FROM n GROUP BY 1 HAVING sum(coalesce(accounted_dr, 0)) = sum(coalesce(accounted_cr, 0)))
SELECT application, currency, accounting_date, account_id, coalesce(sum(entered_dr), 0), coalesce(sum(entered_cr), 0), coalesce(sum(accounted_dr), 0),
       coalesce(sum(accounted_cr), 0), count(DISTINCT entry_id)
FROM n JOIN ok USING (entry_id) GROUP BY 1, 2, 3, 4
"""


def _last_run(spark: SparkSession, path: str) -> int:
    """Number of the last completed run; its transferred entries are written last."""
    if not path_exists(spark, f"{path}/transferred/run=*"):
        return 0
    return spark.read.parquet(f"{path}/transferred").agg(F.max("run")).first()[0] or 0


def transfer_entries(t: Tables, path: str) -> int:
    """Transfer the waiting entries that balance, set the others aside, and return the run's number.

    Under ``path``, ``journals`` gains the run's journal lines, ``set_aside`` holds the lines of entries that don't balance as of each run, and
    ``transferred`` the ids of all entries in journals.  Entries found there are never taken again.  A run that broke off
    has no ids there; the next one takes its number and replaces what it wrote.
    """
    spark = t.spark
    last = _last_run(spark, path)
    run = F.lit(last + 1).alias("run")
    lines = subledger(t, F.col("transfer_status") == "N")
    if last:
        lines = lines.join(spark.read.parquet(f"{path}/transferred").where(F.col("run") <= last), "entry_id", "left_anti")
    balances = lines.groupBy("entry_id").agg((F.sum(nz("accounted_dr")) == F.sum(nz("accounted_cr"))).alias("balanced"))
    checked = lines.join(balances, "entry_id").select(*lines.columns, "balanced")
    # One row per journal, account and entry first, so that a busy account is counted in parts.
    per_entry = checked.where("balanced").groupBy(*JOURNAL, "account_id", "entry_id").agg(*[F.sum(nz(c)).alias(c) for c in AMOUNTS])
    journals = per_entry.groupBy(*JOURNAL, "account_id").agg(*[F.sum(c).alias(c) for c in AMOUNTS], F.count(F.lit(1)).alias("entries"))
    write_partitioned(conform(journals, TRANSFER_COLUMNS).select("*", run), f"{path}/journals", ["run"])
    write_partitioned(checked.where("NOT balanced").select(*lines.columns, run), f"{path}/set_aside", ["run"])
    write_partitioned(balances.where("balanced").select("entry_id", run), f"{path}/transferred", ["run"])
    return last + 1


def read_transferred_journals(spark: SparkSession, path: str) -> DataFrame:
    """The journal lines of all completed runs."""
    rows = spark.read.schema(f"{TRANSFER_COLUMNS}, run int").parquet(f"{path}/journals")
    return conform(rows.where(F.col("run") <= _last_run(spark, path)), TRANSFER_COLUMNS)


def gl_subledger_transfer(spark: SparkSession, source) -> DataFrame:
    """The journals that a first transfer writes."""
    path = scratch_folder(spark, "subledger-transfer")
    transfer_entries(Tables.of(spark, source), path)
    return read_transferred_journals(spark, path)
