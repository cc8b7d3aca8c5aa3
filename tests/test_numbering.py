"""Distributed row numbering against a sort done in Python."""

import random

from pyspark.sql import functions as F

from ledgerframe.operators.numbering import number_rows


def test_numbers_follow_the_sort(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["b", "a", None, "c"]), rng.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id bigint, name string, score int").repartition(5)
    order = [F.col("name").asc_nulls_last(), F.col("score").desc(), F.col("id").asc()]
    got = [(r.id, r.pos) for r in number_rows(df, order, "pos", partitions=7).collect()]
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or "", -r[2], r[0]))
    assert sorted(got, key=lambda x: x[1]) == [(r[0], i) for i, r in enumerate(expected, start=1)]


def test_empty_input(spark):
    df = spark.createDataFrame([], "id bigint")
    assert number_rows(df, [F.col("id")], "pos").count() == 0
