"""Remove the repeated rows that the extracts carry.

Rows that agree on a table's row key are exact copies (``ROW_KEYS``), so
de-duplicating on the key gives the same rows as ``distinct()`` while only
hashing the key and letting Catalyst prune every column the report does not
read.  Filters are applied before this step by the callers: a copy passes or
fails a filter exactly like its original, and the filter then reaches the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerframe.schemas import ROW_KEYS


def distinct_rows(df: DataFrame, table: str) -> DataFrame:
    return df.dropDuplicates(list(ROW_KEYS[table]))


def one_per(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key, for header fields repeated on every document line."""
    return df.dropDuplicates(list(keys))
