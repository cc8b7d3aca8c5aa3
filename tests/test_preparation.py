import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerframe.functions.dates import parse_mixed_date
from tests.conftest import assert_same, duck


@pytest.mark.parametrize(
    "text,expected",
    [
        ("09-JAN-16", dt.date(2016, 1, 9)), ("9-jan-99", dt.date(1999, 1, 9)), ("01-JAN-49", dt.date(2049, 1, 1)),
        ("01-Jan-50", dt.date(1950, 1, 1)), ("17-FEB-2016", dt.date(2016, 2, 17)),
        (" 2016/01/14 13:24:00 ", dt.date(2016, 1, 14)), ("2016/1/4", dt.date(2016, 1, 4)),
        ("03/22/2016", dt.date(2016, 3, 22)), ("31-FEB-17", None), ("13/01/2016", None), ("TBA", None), ("", None),
        ("2016-01-14", None),
    ],
)
def test_parse_mixed_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_mixed_date(F.col("t")).alias("d")).first().d == expected


@pytest.mark.parametrize(
    "style,padded,expected",
    [("us", False, "06/30/2017"), ("iso", False, "2017-06-30"), ("long", False, "June 30, 2017"),
     ("long", True, "June      30, 2017")],
)
def test_date_label(spark, style, padded, expected):
    from ledgerframe.functions.dates import date_label

    df = spark.createDataFrame([(dt.date(2017, 6, 30),)], "d date")
    assert df.select(date_label(F.col("d"), style, padded).alias("x")).first().x == expected
