"""Cases on made-up rows that sample data seldom shows."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from ledgerframe.functions.words import whole_words
from ledgerframe.plans.tax import withholding_lines
from ledgerframe.streaming import uncredited_feed as feed
from tests.builders import ap_line, ar_line, frame, move, party, tables

D = decimal.Decimal


def test_the_largest_amount_has_words(spark):
    words = spark.sql("SELECT CAST('9876543210123456.78' AS decimal(18,2)) a").select(whole_words(F.col("a"))).first()[0]
    assert words.startswith("Nine Quadrillion Eight Hundred Seventy-Six Trillion Five Hundred Forty-Three Billion")


def test_a_dangling_purchase_order_reference_is_passed_over(spark):
    t = tables(spark, gl_accounts=[], parties=[party(1, "A")], ap_invoice_lines=[
        ap_line(1, 1, po_line_id=99), ap_line(1, 2, po_line_id=5), ap_line(1, 3, line_type="AWT", wht_code="W010", amount=D("-1")),
    ], po_lines=[dict(po_line_id=5, po_id=1, po_no="PO5", line_num=1, receipts=[])])
    assert [r.po_no for r in withholding_lines(t).collect()] == ["PO5"]


def test_the_feed_delivers_equal_timestamps_and_late_files_once(spark, tmp_path):
    made = [ar_line(i, serial_no=f"S{i}", item_id=7, adjustment_id=0, created_ts=ts)
            for i, ts in ((1, dt.datetime(2018, 5, 2)), (2, dt.datetime(2018, 5, 2)), (3, dt.datetime(2018, 5, 1)))]
    t = tables(spark, ar_lines=made, stock_txns=[
        move(i, 7, D("-1"), dt.datetime(2018, 4, 1), "Sales Order Issue", "STAGING", serial_no=f"S{i}") for i in (1, 2, 3)])
    places = [str(tmp_path / p) for p in ("landing", "feed", "checkpoint", "cursor")]
    for rows in ([made[0]], [made[1], made[0]], [made[2]]):
        frame(spark, "ar_lines", rows).coalesce(1).write.mode("append").parquet(places[0])
        feed.run_feed_stream(spark, t, *places, start_cursor=dt.datetime(2018, 1, 1))
    assert sorted(r.invoice_id for r in feed.read_feed(spark, places[1]).collect()) == [1, 2, 3]
