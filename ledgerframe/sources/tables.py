"""Typed access to the ERP extract tables.

``Tables`` reads each extract with its declared schema (``ledgerframe.schemas``)
and checks the stored schema against it before the first read, so a report
never runs on a drifted extract.  Reports take either a folder path or a
``Tables`` instance; tests and callers with DataFrames already in hand use
``Tables.from_frames``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerframe.schemas import ROW_KEYS, TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """An extract's stored schema differs from the declared one."""


def _plain(dtype: T.DataType) -> str:
    """Type text without nullability, for comparing stored and declared types.

    Zone-less Parquet timestamps are inferred as ``timestamp`` when a session
    turns off NTZ inference; they still read as declared (``timestamp_ntz``),
    and a zoned column would fail that read, so both spellings compare equal.
    """
    return dtype.simpleString().replace("timestamp_ntz", "timestamp")


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` naming every missing or retyped column."""
    have = {f.name: _plain(f.dataType) for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"{field.name} missing")
        elif have[field.name] != _plain(field.dataType):
            problems.append(f"{field.name} is {have[field.name]}, expected {_plain(field.dataType)}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


# (application id, path) of extracts whose stored schema was already checked in
# this Spark application, so reports run back to back check each file once.
_CHECKED: set[tuple[str, str]] = set()


class Tables:
    """The extract tables of one ERP snapshot, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str | None = None, validate: bool = True):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.validate = validate
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Tables") -> "Tables":
        return source if isinstance(source, Tables) else cls(spark, source)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        """Wrap DataFrames that already hold the extracts; they are checked too."""
        tables = cls(spark, None)
        for name, df in frames.items():
            declared = schema_of(name)
            check_schema(name, df.schema, declared)
            tables._frames[name] = df.select(*[f.name for f in declared.fields])
        return tables

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name} was not supplied")
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in self._frames:
            declared = schema_of(name)
            path = self.path(name)
            key = (self.spark.sparkContext.applicationId, path)
            if self.validate and key not in _CHECKED:
                check_schema(name, self.spark.read.parquet(path).schema, declared)
                _CHECKED.add(key)
            self._frames[name] = self.spark.read.schema(declared).parquet(path)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.read(name)
        raise AttributeError(name)

    def validate_all(self, names: list[str]) -> None:
        """Check the named extracts up front, before any job is planned."""
        for name in names:
            self.read(name)


def schema_of(name: str) -> T.StructType:
    return T.StructType.fromDDL(TABLE_SCHEMAS[name])


def row_key(name: str) -> tuple[str, ...]:
    return ROW_KEYS[name]
