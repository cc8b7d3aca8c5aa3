"""Nested report extracts as XML, in the publisher's group layout.

A report is a list of top-level groups (``LIST_G_<NAME>`` holding repeated
``G_<NAME>`` records); a detail list inside a group is written the same way,
one level down.  Writing uses Spark's XML data source on the executors;
reading takes a declared schema (no inference pass), treats empty elements as
NULL and accepts Windows-1252 as well as UTF-8 files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _group_field(name: str) -> tuple[str, str]:
    tag = name.upper()
    return f"LIST_G_{tag}", f"G_{tag}"


def _to_groups(col: Column, dtype: T.DataType) -> Column:
    """Upper-case element names; wrap each array of structs as LIST_G_x / G_x."""
    if isinstance(dtype, T.StructType):
        fields = []
        for f in dtype.fields:
            child = _to_groups(col[f.name], f.dataType)
            if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
                list_tag, row_tag = _group_field(f.name)
                fields.append(F.struct(child.alias(row_tag)).alias(list_tag))
            else:
                fields.append(child.alias(f.name.upper()))
        return F.struct(*fields)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StructType):
        return F.transform(col, lambda x: _to_groups(x, dtype.elementType))
    return col


def to_report_groups(df: DataFrame) -> DataFrame:
    """Rename and wrap columns into the report's nested group layout."""
    row = _to_groups(F.struct(*[F.col(c) for c in df.columns]), df.schema)
    return df.select(row.alias("_r")).select("_r.*")


def write_report_xml(df: DataFrame, path: str, group: str) -> None:
    """Write rows as ``<LIST_G_GROUP><G_GROUP>...</G_GROUP>...</LIST_G_GROUP>`` files."""
    list_tag, row_tag = _group_field(group)
    (
        to_report_groups(df).write.format("xml")
        .option("rootTag", list_tag).option("rowTag", row_tag).option("nullValue", "")
        .save(path)
    )


def report_schema(schema: T.StructType) -> T.StructType:
    """The XML-side schema of a flat-named schema (upper case, LIST_G_/G_ wrappers)."""

    def conv(dtype: T.DataType) -> T.DataType:
        if isinstance(dtype, T.StructType):
            out = []
            for f in dtype.fields:
                if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
                    list_tag, row_tag = _group_field(f.name)
                    out.append(T.StructField(list_tag, T.StructType(
                        [T.StructField(row_tag, T.ArrayType(conv(f.dataType.elementType)))])))
                else:
                    out.append(T.StructField(f.name.upper(), conv(f.dataType)))
            return T.StructType(out)
        return dtype

    return conv(schema)


def _from_groups(col: Column, dtype: T.DataType, xml_type: T.DataType) -> Column:
    if isinstance(dtype, T.StructType):
        fields = []
        for f in dtype.fields:
            if isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.StructType):
                list_tag, row_tag = _group_field(f.name)
                inner = col[list_tag][row_tag]
                elem = f.dataType.elementType
                xml_elem = report_schema(T.StructType([T.StructField("x", elem)]))["X"].dataType
                arr = F.transform(F.coalesce(inner, F.array()), lambda x: _from_groups(x, elem, xml_elem))
                fields.append(arr.alias(f.name))
            else:
                fields.append(col[f.name.upper()].cast(f.dataType).alias(f.name))
        return F.struct(*fields)
    return col.cast(dtype)


def read_report_xml(
    spark: SparkSession, path: str, group: str, schema: T.StructType | str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read report XML into typed rows with the flat names of ``schema``.

    One row per top-level group record; a report with no records gives no
    rows.  Empty elements read as NULL and missing detail lists as empty
    arrays.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    _, row_tag = _group_field(group)
    xml_schema = report_schema(schema)
    raw = (
        spark.read.format("xml").option("rowTag", row_tag).option("encoding", encoding)
        .option("nullValue", "").option("ignoreSurroundingSpaces", False).option("mode", "FAILFAST")
        .schema(xml_schema).load(path)
    )
    row = _from_groups(F.struct(*[F.col(f.name) for f in xml_schema.fields]), schema, xml_schema)
    return raw.select(row.alias("r")).select("r.*")
