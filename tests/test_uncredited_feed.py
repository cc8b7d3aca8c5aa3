import pytest
from pyspark.sql import functions as F

from ledgerframe.sources.tables import Tables
from ledgerframe.streaming import uncredited_feed as m
from tests.conftest import assert_same, data_root, duck, rows_of


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_matches_sql(spark, folder):
    path = str(data_root() / folder)
    assert_same(m.sales_uncredited_feed(spark, path), duck(path), m.FEED_SQL)


def _land(lines, landing, lo, hi, name):
    """Drop one extract file holding the lines created in [lo, hi) into the landing folder."""
    import datetime as dt
    import os

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    lo, hi = dt.datetime.fromisoformat(lo), dt.datetime.fromisoformat(hi)
    ts = lines["created_ts"]
    part = lines.filter(pc.and_(pc.greater_equal(ts, lo), pc.less(ts, hi)))
    os.makedirs(landing, exist_ok=True)
    pq.write_table(part, f"{landing}/{name}.parquet")


def test_stream_in_created_order_equals_batch(spark, tmp_path):
    path = str(data_root() / "sf0.01")
    import pyarrow.parquet as pq

    lines = pq.read_table(f"{path}/ar_lines.parquet")
    landing = str(tmp_path / "landing")
    bounds = ["2015-01-01", "2017-03-01", "2017-09-01", "2018-03-01", "2030-01-01"]
    out = dict(feed=str(tmp_path / "feed"), checkpoint=str(tmp_path / "ckpt"), cursor=str(tmp_path / "cursor"))
    # first two extracts, then a restart with the rest: nothing repeated, nothing lost
    for i in range(2):
        _land(lines, landing, bounds[i], bounds[i + 1], f"part{i}")
    m.run_feed_stream(spark, path, landing, out["feed"], out["checkpoint"], out["cursor"])
    for i in range(2, 4):
        _land(lines, landing, bounds[i], bounds[i + 1], f"part{i}")
    m.run_feed_stream(spark, path, landing, out["feed"], out["checkpoint"], out["cursor"])
    m.run_feed_stream(spark, path, landing, out["feed"], out["checkpoint"], out["cursor"])
    streamed = m.read_feed(spark, out["feed"])
    assert rows_of(streamed) == rows_of(m.feed_rows(Tables(spark, path)))
    assert m.read_cursor(spark, out["cursor"]) == streamed.agg(F.max("created_ts")).first()[0]


def test_reversal_in_a_later_file_takes_the_invoice_back(spark, tmp_path):
    """Made-up invoices 1 to 4; a later file reverses 1, another one 3, and 4 arrives after its reversal."""
    import datetime as dt

    from tests.builders import D, ar_line, frame, move

    def invoice(i, day, **kw):
        return ar_line(i, serial_no=f"S{i}", item_id=i, line_amount=D("10.00"), created_ts=dt.datetime(2017, 8, day), **kw)

    folder = str(tmp_path / "extracts")
    moves = [move(i, i, "-1", dt.datetime(2017, 7, 1), "Sales Order Issue", "STAGING", serial_no=f"S{i}") for i in range(1, 9)]
    frame(spark, "stock_txns", moves).write.parquet(f"{folder}/stock_txns.parquet")
    out = [str(tmp_path / n) for n in ("feed", "ckpt", "cursor")]
    files = [
        [invoice(1, 1), invoice(2, 1), invoice(3, 1)], [invoice(5, 2, reverses_invoice_id=1), invoice(6, 2, reverses_invoice_id=4)],
        [invoice(4, 3), invoice(7, 3)], [invoice(8, 4, reverses_invoice_id=3), invoice(8, 4, reverses_invoice_id=3)],
    ]
    standing = []
    for lines in files:
        frame(spark, "ar_lines", lines).coalesce(1).write.mode("append").parquet(f"{folder}/ar_lines.parquet")
        m.run_feed_stream(spark, folder, f"{folder}/ar_lines.parquet", *out)
        feed = m.read_feed(spark, out[0])
        assert rows_of(feed) == rows_of(m.feed_rows(Tables(spark, folder)))
        standing.append(sorted(r.invoice_id for r in feed.collect()))
    assert standing == [[1, 2, 3], [2, 3], [2, 3, 7], [2, 7]]
