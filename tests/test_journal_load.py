import pytest
from pyspark.sql import functions as F

from ledgerframe.plans import journal_load as m
from ledgerframe.sources.tables import SchemaMismatch, Tables
from tests.conftest import assert_same, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accepted_lines_match_sql(spark, folder):
    path = str(data_root() / folder)
    assert_same(m.gl_journal_extract_load(spark, path), duck(path), m.ACCEPTED_SQL)


def test_load_writes_partitions_and_reruns_cleanly(spark, tmp_path):
    path = str(data_root() / "odd")
    table, quarantine = str(tmp_path / "lines"), str(tmp_path / "quarantine")
    first = m.load_journal_extract(spark, path, table, quarantine)
    second = m.load_journal_extract(spark, path, table, quarantine)
    assert first == second
    stored = spark.read.parquet(table)
    assert stored.count() == first["accepted"]
    assert stored.select("journal_id", "line_num").distinct().count() == first["accepted"]
    rejected = spark.read.parquet(quarantine)
    assert rejected.count() == first["rejected"] > 0
    assert rejected.where(F.col("reason").isNull()).count() == 0
    # a journal is either accepted whole or rejected whole
    assert stored.select("journal_id").intersect(rejected.select("journal_id")).count() == 0


def test_corrected_extract_leaves_no_stale_period(spark, tmp_path):
    path = str(data_root() / "sf0.001")
    t = Tables(spark, path)
    table, quarantine = str(tmp_path / "lines"), str(tmp_path / "quarantine")
    month = F.date_format("effective_date", "yyyy-MM")
    two = t.gl_journal_lines.where(month.isin("2017-05", "2017-06"))
    before = m.load_journal_extract(spark, Tables.from_frames(spark, {"gl_journal_lines": two, "gl_accounts": t.gl_accounts}), table, quarantine)
    assert before["accepted"] > 0
    # Made up for the test: every May line loses its account, and June has no lines any more.
    bad = two.where(month == "2017-05").withColumn("account_id", F.lit(-1).cast("long"))
    frames = Tables.from_frames(spark, {"gl_journal_lines": bad, "gl_accounts": t.gl_accounts})
    after = m.load_journal_extract(spark, frames, table, quarantine, periods=["2017-05", "2017-06"])
    assert after["accepted"] == 0 == spark.read.parquet(table).count()
    assert spark.read.parquet(quarantine).count() == after["rejected"] > 0


def test_schema_mismatch_fails(spark, tmp_path):
    bad = str(tmp_path / "bad")
    lines = spark.read.parquet(str(data_root() / "sf0.001" / "gl_journal_lines.parquet"))
    lines.withColumn("line_num", F.col("line_num").cast("string")).write.parquet(f"{bad}/gl_journal_lines.parquet")
    spark.read.parquet(str(data_root() / "sf0.001" / "gl_accounts.parquet")).write.parquet(f"{bad}/gl_accounts.parquet")
    with pytest.raises(SchemaMismatch):
        m.accepted_lines(Tables(spark, bad))
