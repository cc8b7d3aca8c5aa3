import datetime as dt
import decimal
import os
from pathlib import Path

import duckdb
import pytest

from ledgerframe.session import build_session

TABLES = [
    "gl_accounts", "parties", "gl_journal_lines", "subledger_lines", "ap_invoice_lines", "ap_payments",
    "ar_lines", "ar_receipts", "po_lines", "stock_txns", "item_master", "fa_assets",
]


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        master="local[4]",
        shuffle_partitions=4,
        conf={"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    )
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return str(data_root() / "odd")


def duck(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(value):
    """Canonical form of a value so Spark and DuckDB results compare exactly."""
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return ("D", str(value.normalize()) if value != 0 else "0")
    if isinstance(value, float):
        return ("F", round(value, 6))
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return ("D", str(decimal.Decimal(value).normalize()) if value != 0 else "0")
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, (dt.datetime, dt.date, str)):
        return value
    return value


def rows_of(df):
    return sorted((norm(tuple(r)) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((norm(tuple(r)) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(spark_df, con, sql):
    got = rows_of(spark_df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\nspark:  {g}\nduckdb: {w}"
