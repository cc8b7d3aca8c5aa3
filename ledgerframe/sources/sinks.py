"""Report sinks: partitioned Parquet, spreadsheet-ready CSV and JSON records.

Tables partitioned by period are replaced period by period.  Everything else
goes to a new folder: a writer fails where something exists already.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows of one sheet; spreadsheets hold 1,048,576 with the header.
SHEET_ROWS = 1_000_000


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is there that matches ``path``, which may hold wildcards."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(jvm_path))


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df`` (safe to rerun).

    Rows of a partition are brought together first, else every task would add a
    small file to each.  Adaptive execution splits a large partition over several tasks.
    """
    (
        df.hint("rebalance", *[F.col(c) for c in partition_cols])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
        .save(path)
    )


def replace_periods(df: DataFrame, path: str, periods: list[str]) -> None:
    """Replace the given periods of a Parquet table partitioned by ``period``.

    A period that the table holds but ``df`` has no rows for is left empty, so
    that lines which moved or were withdrawn don't linger there.
    """
    write_partitioned(df, path, ["period"])
    filled = {row.period for row in df.select("period").distinct().collect()}
    for period in sorted(set(periods) - filled):
        folder = f"{path}/period={period}"
        if path_exists(df.sparkSession, folder):
            df.drop("period").limit(0).write.mode("overwrite").parquet(folder)


def _labelled(df: DataFrame, labels: list[tuple[str, str]], *more: str) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(label) for c, label in labels], *more)


def write_spreadsheet(df: DataFrame, path: str, labels: list[tuple[str, str]], order: list[str]) -> None:
    """One header-labelled CSV file with the columns in report order, for reports of a sheet's length."""
    rows = df.repartition(1).sortWithinPartitions(*order)
    _labelled(rows, labels).write.option("header", True).csv(path)


def write_period_sheets(df: DataFrame, path: str, labels: list[tuple[str, str]], date: str, position: str) -> None:
    """One header-labelled CSV file per month of ``date``, in folders named by period and sheet.

    ``position`` numbers the rows from 1 in report order.  A month that runs over
    a multiple of ``SHEET_ROWS`` goes on in another sheet, so no task writes more than fits in one.
    """
    folders = ["period", "sheet"]
    placed = df.withColumn("period", F.date_format(date, "yyyy-MM")).withColumn(
        "sheet", F.floor((F.col(position) - 1) / SHEET_ROWS)
    )
    rows = placed.repartition(*folders).sortWithinPartitions(*folders, position)
    _labelled(rows, labels, *folders).write.partitionBy(*folders).option("header", True).csv(path)
