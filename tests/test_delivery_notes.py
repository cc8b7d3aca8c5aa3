"""Delivery notes against SQL, and the lookup behind them on made-up rows."""

import pytest
from pyspark.sql import functions as F
from ledgerframe.plans import deliveries
from ledgerframe.sources.sinks import write_partitioned
from tests.conftest import assert_same, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_notes_match_sql(spark, folder):
    path = str(data_root() / folder)
    assert deliveries.sales_delivery_notes(spark, path).count() > 0
    assert_same(deliveries.sales_delivery_notes(spark, path), duck(path), deliveries.NOTES_SQL)


def test_a_partition_gets_few_files(spark, tmp_path):
    df = spark.range(0, 6000, numPartitions=12).select("id", (F.col("id") % 5).alias("part"))
    write_partitioned(df, str(tmp_path / "out"), ["part"])
    assert len(list((tmp_path / "out").glob("part=*/*.parquet"))) == 5
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6000
