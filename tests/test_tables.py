import pytest
from pyspark.sql import functions as F

from ledgerframe.sources.tables import SchemaMismatch, Tables, check_schema, schema_of
from tests.conftest import data_root


def test_declared_schema_matches_extracts(spark):
    t = Tables(spark, str(data_root() / "sf0.001"))
    for name in ("gl_accounts", "parties", "gl_journal_lines", "subledger_lines", "ap_invoice_lines", "ap_payments",
                 "ar_lines", "ar_receipts", "po_lines", "stock_txns", "item_master", "fa_assets"):
        assert t.read(name).schema.simpleString() == schema_of(name).simpleString()


def test_mismatch_names_every_problem(spark):
    declared = schema_of("gl_accounts")
    stored = spark.read.parquet(str(data_root() / "sf0.001" / "gl_accounts.parquet")).drop("model").withColumn(
        "account_id", F.col("account_id").cast("string")).schema
    with pytest.raises(SchemaMismatch) as err:
        check_schema("gl_accounts", stored, declared)
    assert "model missing" in str(err.value) and "account_id is string" in str(err.value)


def test_from_frames_checks_and_orders_columns(spark):
    df = spark.read.parquet(str(data_root() / "sf0.001" / "gl_accounts.parquet"))
    t = Tables.from_frames(spark, {"gl_accounts": df.select(*reversed(df.columns))})
    assert t.gl_accounts.columns == df.columns
    with pytest.raises(SchemaMismatch):
        Tables.from_frames(spark, {"gl_accounts": df.drop("account_no")})
    with pytest.raises(KeyError):
        t.read("parties")
