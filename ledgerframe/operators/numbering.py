"""Number the rows of a sorted report without funnelling it through one task.

A global ``row_number()`` window moves every row into a single partition.
Here the rows are range-partitioned on the sort key and each partition
records its own position for every row.  That tagged result is checkpointed
to the session's checkpoint folder, so the per-partition counts and the
numbering read the same materialized partitions (re-running the range
shuffle could sample different boundaries).  The counts table has one row
per partition; the offsets come from a running sum over that small array and
are broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: list[Column], name: str = "row_pos", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1.. following ``order``, which must be a total order.

    ``order`` needs a unique tie-break for the numbering to be repeatable.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One element per partition: running sums over a bounded array.
    offsets = (
        counts.agg(F.sort_array(F.collect_list(F.struct("_part", "_rows"))).alias("_c"))
        .select(
            F.explode(
                F.transform(
                    "_c",
                    lambda x, i: F.struct(
                        x["_part"].alias("_part"),
                        F.aggregate(F.slice("_c", 1, i), F.lit(0).cast("bigint"), lambda acc, y: acc + y["_rows"]).alias(
                            "_offset"
                        ),
                    ),
                )
            ).alias("o")
        )
        .select("o._part", "o._offset")
    )
    local = F.col("_seq") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_part", "_seq", "_offset")
    )
