"""Load the raw ledger line extract into a clean, period-partitioned table.

The extract is read with its declared schema (a mismatch fails the read),
repeated rows are dropped, and every journal is checked as a whole:
debits must equal credits in entered amounts, each line must carry exactly
one side, and every account must exist.  Journals that fail go whole to a
quarantine table with the reasons.  Repeated rows collapse map-side during
de-duplication and the journal checks are partial aggregations, so neither a
heavily copied line nor a very long journal lands whole in one task.

Both tables are written with dynamic partition overwrite on the period
(``yyyy-MM`` of the effective date): a rerun replaces the periods that the
extract covers, also those it has no more lines for, and never duplicates rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.money import nz
from ledgerframe.operators.shaping import conform
from ledgerframe.schemas import TABLE_SCHEMAS
from ledgerframe.session import ensure_checkpoint_dir, scratch_folder
from ledgerframe.sources.sinks import replace_periods
from ledgerframe.sources.tables import Tables

EXTRACT_COLUMNS = TABLE_SCHEMAS["gl_journal_lines"]

ACCEPTED_SQL = """
WITH l AS (SELECT DISTINCT * FROM gl_journal_lines),
j AS (SELECT l.journal_id,
             sum(coalesce(l.entered_dr, 0)) <> sum(coalesce(l.entered_cr, 0)) AS unbalanced,
             bool_or((l.entered_dr IS NULL) = (l.entered_cr IS NULL)) AS bad_side,
             bool_or(a.account_id IS NULL) AS bad_account
      FROM l LEFT JOIN gl_accounts a ON a.account_id = l.account_id GROUP BY l.journal_id)
SELECT l.* FROM l JOIN j ON j.journal_id = l.journal_id
WHERE NOT (j.unbalanced OR j.bad_side OR j.bad_account)
"""


def checked_lines(t: Tables) -> DataFrame:
    """Distinct extract lines with their journal's rejection reason (NULL when accepted)."""
    t.validate_all(["gl_journal_lines", "gl_accounts"])
    lines = t.gl_journal_lines.dropDuplicates(["journal_id", "line_num"])
    known = t.gl_accounts.select("account_id", F.lit(True).alias("_known"))
    flagged = lines.join(known, "account_id", "left")
    one_side = flagged.entered_dr.isNull() != flagged.entered_cr.isNull()
    journals = flagged.groupBy("journal_id").agg(
        (F.sum(nz("entered_dr")) != F.sum(nz("entered_cr"))).alias("_unbalanced"),
        F.bool_or(~one_side).alias("_bad_side"),
        F.bool_or(F.col("_known").isNull()).alias("_bad_account"),
    )
    reason = F.concat_ws(
        "; ",
        F.when(F.col("_unbalanced"), F.lit("entered debits and credits differ")),
        F.when(F.col("_bad_side"), F.lit("line with both or neither side")),
        F.when(F.col("_bad_account"), F.lit("unknown account")),
    )
    return lines.join(journals, "journal_id").withColumn("reason", F.when(reason != "", reason))


def accepted_lines(t: Tables) -> DataFrame:
    """Lines of journals that pass every check, with exactly the extract columns."""
    return conform(checked_lines(t).where(F.col("reason").isNull()), EXTRACT_COLUMNS)


def gl_journal_extract_load(spark: SparkSession, source) -> DataFrame:
    """Load the extract into new tables; returns the accepted lines as stored."""
    folder = scratch_folder(spark, "journal-load")
    load_journal_extract(spark, source, f"{folder}/lines", f"{folder}/quarantine")
    return conform(spark.read.schema(f"{EXTRACT_COLUMNS}, period string").parquet(f"{folder}/lines"), EXTRACT_COLUMNS)


def load_journal_extract(spark: SparkSession, source, table_path: str, quarantine_path: str,
                         periods: list[str] | None = None) -> dict[str, int]:
    """Write accepted lines and quarantined journals, each partitioned by period.

    ``periods`` names the months ('yyyy-MM') that the extract covers; without it
    they are those of its lines.  Both tables hold for these months what this
    extract says and nothing older.  Returns the number of lines written to each table.
    The checked lines are checkpointed once so both writes and the counts read the same result.
    """
    ensure_checkpoint_dir(spark)
    checked = checked_lines(Tables.of(spark, source)).withColumn(
        "period", F.date_format("effective_date", "yyyy-MM")
    ).checkpoint(eager=True)
    columns = conform(checked, EXTRACT_COLUMNS).columns
    accepted = checked.where(F.col("reason").isNull()).select(*columns, "period")
    rejected = checked.where(F.col("reason").isNotNull()).select(*columns, "reason", "period")
    own = [row.period for row in checked.select("period").distinct().collect() if row.period]
    covered = sorted({*own, *(periods or [])})
    replace_periods(accepted, table_path, covered)
    replace_periods(rejected, quarantine_path, covered)
    counts = checked.agg(F.count_if(F.col("reason").isNull()).alias("accepted"), F.count_if(F.col("reason").isNotNull()).alias("rejected")).first()
    return counts.asDict()
