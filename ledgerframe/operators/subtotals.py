"""Detail rows, subtotals per group level and a grand total in one pass.

``level_rollup`` is a single ``rollup`` (Spark expands each row once per
level and aggregates them together), with ``grouping_id`` turned into a
level name.  Fields carried from the detail rows are NULL on subtotal rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def level_rollup(
    df: DataFrame,
    levels: list[tuple[str, list[str]]],
    measures: list[Column],
    carried: dict[str, str] | None = None,
    total: str = "TOTAL",
    keep_empty_total: bool = False,
) -> DataFrame:
    """Rows for every level of ``levels`` (outermost first) plus a total row.

    ``levels`` is ``[(name, key_columns), ...]``; the innermost level is the
    most detailed.  ``carried`` maps a column to the level name whose rows
    keep it (taken with ``max`` within that group).  The total row is left
    out when the input is empty unless ``keep_empty_total``.
    """
    keys = [c for _, cols in levels for c in cols]
    rolled = df.rollup(*keys).agg(
        *measures,
        F.grouping_id(*keys).alias("_gid"),
        F.count(F.lit(1)).alias("_rows"),
        *[F.max(c).alias(c) for c in (carried or {})],
    )
    # grouping_id has bit (n-1-i) set when key i is aggregated away.
    n = len(keys)
    level_expr = F.lit(total)
    names = []
    depth = 0
    for name, cols in levels:
        depth += len(cols)
        # keys[0:depth] grouped, rest aggregated.
        gid = (1 << (n - depth)) - 1
        names.append((gid, name))
    level_expr = None
    for gid, name in names:
        level_expr = F.when(F.col("_gid") == gid, F.lit(name)) if level_expr is None else level_expr.when(
            F.col("_gid") == gid, F.lit(name)
        )
    level_expr = level_expr.when(F.col("_gid") == (1 << n) - 1, F.lit(total))
    out = rolled.withColumn("level", level_expr).where(F.col("level").isNotNull())
    if not keep_empty_total:
        out = out.where(F.col("_rows") > 0)
    for col, level in (carried or {}).items():
        out = out.withColumn(col, F.when(F.col("level") == level, F.col(col)))
    return out.drop("_gid", "_rows")
