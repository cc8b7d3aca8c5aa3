"""Give a report its declared output columns, in order and with exact types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_columns(columns: str) -> list[tuple[str, str]]:
    """Split ``"a bigint, b decimal(18,2), c array<struct<x:int,y:int>>"`` into pairs.

    Commas inside parentheses or angle brackets belong to the type.
    """
    pairs, depth, start = [], 0, 0
    text = columns.strip()
    for i, ch in enumerate(text + ","):
        if ch in "(<":
            depth += 1
        elif ch in ")>":
            depth -= 1
        elif ch == "," and depth == 0:
            item = text[start:i].strip()
            if item:
                name, dtype = item.split(None, 1)
                pairs.append((name, dtype.strip()))
            start = i + 1
    return pairs


def conform(df: DataFrame, columns: str) -> DataFrame:
    """Select the declared columns in order, each cast to its declared type.

    Casting is a no-op where the computed type already matches; under ANSI
    mode a value that does not fit raises instead of turning into NULL.
    """
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in split_columns(columns)])


def typed_null(dtype: str) -> Column:
    return F.lit(None).cast(dtype)
