"""Running totals and last known values in groups that may be far too long for one task.

A plain window sorts a whole group in one task.  Here rows are numbered over all groups first and cut into chunks of equal length;
windows run inside chunks, and over one row per chunk to carry on from those before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.operators.numbering import number_rows

CHUNK_ROWS = 10_000


def _chunked(df: DataFrame, group: list[str], order: list[Column], chunk_rows: int) -> DataFrame:
    numbered = number_rows(df, [*[F.col(g) for g in group], *order], "_pos")
    return numbered.withColumn("_chunk", F.floor(F.col("_pos") / chunk_rows))


def running_total(df: DataFrame, group: list[str], order: list[Column], amount: str, name: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``name``: the sum of ``amount`` up to and including each row.  ``order`` must be total within a group, whose columns are never NULL."""
    rows = _chunked(df, group, order, chunk_rows)
    dtype = dict(df.dtypes)[amount]
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*group, "_chunk").agg(F.sum(amount).alias("_sum"))
    sums = sums.select(*group, "_chunk", F.coalesce(F.sum("_sum").over(before), F.lit(0).cast(dtype)).alias("_before"))
    inside = Window.partitionBy(*group, "_chunk").orderBy("_pos")
    return rows.withColumn("_inside", F.sum(amount).over(inside)).join(sums, [*group, "_chunk"]).withColumn(
        name, F.col("_before") + F.col("_inside")
    ).drop("_pos", "_chunk", "_inside", "_before")


def last_known(df: DataFrame, group: list[str], order: list[Column], columns: list[str], ahead: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Fill NULLs in ``columns`` with the last value before them, and add ``next_<ahead>``, that column's value in the next row of the group."""
    rows = _chunked(df, group, order, chunk_rows)
    chunks = Window.partitionBy(*group).orderBy("_chunk")
    before = chunks.rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(*group, "_chunk").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_pos"))).alias(c) for c in columns], F.min_by(ahead, "_pos").alias("_first")
    )
    ends = ends.select(
        *group, "_chunk", *[F.last(c, ignorenulls=True).over(before).alias(f"_old_{c}") for c in columns], F.lead("_first").over(chunks).alias("_next")
    )
    inside = Window.partitionBy(*group, "_chunk").orderBy("_pos")
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({
        **{f"_new_{c}": F.last(c, ignorenulls=True).over(upto) for c in columns}, "_lead": F.lead(ahead).over(inside),
    }).join(ends, [*group, "_chunk"])
    filled = {c: F.coalesce(f"_new_{c}", f"_old_{c}") for c in columns}
    return rows.withColumns({**filled, f"next_{ahead}": F.coalesce("_lead", "_next")}).select(*df.columns, f"next_{ahead}")
