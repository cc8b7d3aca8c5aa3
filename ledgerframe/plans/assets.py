"""Fixed asset reports: additions by cost center and the asset register."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.dates import in_range
from ledgerframe.functions.money import nz
from ledgerframe.operators.dedupe import distinct_rows
from ledgerframe.operators.shaping import conform
from ledgerframe.sources.tables import Tables

YEAR_2017 = (dt.date(2017, 1, 1), dt.date(2017, 12, 31))


def life_text(months) -> F.Column:
    """Useful life as years.months: 120 months is '10.00', 90 is '7.06'."""
    return F.format_string("%d.%02d", F.floor(months / 12).cast("int"), (months % 12).cast("int"))


def _depreciation_to(assets: DataFrame, year_start, as_of) -> DataFrame:
    """Per asset row: depreciation up to ``as_of`` and within ``as_of``'s year (0 when none)."""
    deprn = assets.select("asset_id", "book", F.explode("depreciation").alias("d"))
    date = F.col("d.period_date")
    return deprn.groupBy("asset_id", "book").agg(
        F.sum(F.when(date <= F.lit(as_of), F.col("d.amount"))).alias("to_date"),
        F.sum(F.when((date >= F.lit(year_start)) & (date <= F.lit(as_of)), F.col("d.amount"))).alias("in_year"),
    )


ADDITIONS_COLUMNS = (
    "level string, asset_type string, cost_center string, asset_account string, expense_account string, "
    "asset_id bigint, asset_no string, service_date date, method string, life_text string, cost decimal(28,2), "
    "ytd_deprn decimal(28,2), reserve decimal(28,2), nbv decimal(29,2)"
)

ADDITIONS_SQL = """
WITH fa AS (SELECT DISTINCT * FROM fa_assets WHERE book = 'CORP'
            AND service_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'),
dp AS (SELECT asset_id, sum(d.amount) FILTER (WHERE d.period_date <= DATE '2017-12-31') AS reserve,
              sum(d.amount) FILTER (WHERE d.period_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31') AS ytd
       FROM (SELECT asset_id, unnest(depreciation) AS d FROM fa) GROUP BY 1),
x AS (SELECT fa.asset_type, fa.cost_center, aa.account_no AS asset_account, ea.account_no AS expense_account,
             fa.asset_id, fa.asset_no, fa.service_date, fa.method,
             printf('%d.%02d', fa.life_months // 12, fa.life_months % 12) AS life_text, fa.cost_amount AS cost,
             coalesce(dp.ytd, 0) AS ytd_deprn, coalesce(dp.reserve, 0) AS reserve
      FROM fa LEFT JOIN dp ON dp.asset_id = fa.asset_id
      LEFT JOIN gl_accounts aa ON aa.account_id = fa.asset_account_id
      LEFT JOIN gl_accounts ea ON ea.account_id = fa.expense_account_id),
r AS (SELECT asset_type, cost_center, asset_account, expense_account, asset_id, max(asset_no) AS asset_no,
             max(service_date) AS service_date, max(method) AS method, max(life_text) AS life_text,
             sum(cost) AS cost, sum(ytd_deprn) AS ytd_deprn, sum(reserve) AS reserve,
             grouping(asset_type, cost_center, asset_account, expense_account, asset_id) AS g
      FROM x GROUP BY ROLLUP (asset_type, cost_center, asset_account, expense_account, asset_id))
SELECT CASE g WHEN 0 THEN 'ASSET' WHEN 1 THEN 'EXPENSE_ACCOUNT' WHEN 3 THEN 'ASSET_ACCOUNT'
              WHEN 7 THEN 'COST_CENTER' WHEN 15 THEN 'ASSET_TYPE' ELSE 'TOTAL' END,
       asset_type, cost_center, asset_account, expense_account, asset_id,
       CASE WHEN g = 0 THEN asset_no END, CASE WHEN g = 0 THEN service_date END, CASE WHEN g = 0 THEN method END,
       CASE WHEN g = 0 THEN life_text END, cost, ytd_deprn, reserve, cost - reserve
FROM r WHERE EXISTS (SELECT 1 FROM x)
"""


def additions(t: Tables, book: str = "CORP", start=YEAR_2017[0], end=YEAR_2017[1]) -> DataFrame:
    """Assets placed in service in a period, with totals by type, cost center and accounts.

    Net book value is cost less the depreciation reserve at the period end.
    """
    assets = distinct_rows(
        t.fa_assets.where((F.col("book") == book) & in_range(F.col("service_date"), start, end)), "fa_assets"
    )
    acc = t.gl_accounts.select("account_id", "account_no")
    detail = (
        assets.join(_depreciation_to(assets, start, end), ["asset_id", "book"], "left")
        .join((acc.select(F.col("account_id").alias("asset_account_id"),
                                     F.col("account_no").alias("asset_account"))), "asset_account_id", "left")
        .join((acc.select(F.col("account_id").alias("expense_account_id"),
                                     F.col("account_no").alias("expense_account"))), "expense_account_id", "left")
        .withColumn("life_text", life_text(F.col("life_months")))
        .withColumn("cost", F.col("cost_amount"))
        .withColumn("ytd_deprn", nz("in_year"))
        .withColumn("reserve", nz("to_date"))
    )
    keys = ["asset_type", "cost_center", "asset_account", "expense_account", "asset_id"]
    names = {0: "ASSET", 1: "EXPENSE_ACCOUNT", 3: "ASSET_ACCOUNT", 7: "COST_CENTER", 15: "ASSET_TYPE", 31: "TOTAL"}
    rolled = detail.rollup(*keys).agg(
        *[F.max(c).alias(c) for c in ("asset_no", "service_date", "method", "life_text")],
        *[F.sum(c).alias(c) for c in ("cost", "ytd_deprn", "reserve")],
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("_rows"),
    ).where(F.col("_rows") > 0)
    level = None
    for gid, name in names.items():
        level = F.when(F.col("_gid") == gid, name) if level is None else level.when(F.col("_gid") == gid, name)
    out = rolled.withColumn("level", level).withColumn("nbv", F.col("cost") - F.col("reserve"))
    for c in ("asset_no", "service_date", "method", "life_text"):
        out = out.withColumn(c, F.when(F.col("_gid") == 0, F.col(c)))
    return conform(out, ADDITIONS_COLUMNS)


def fa_additions(spark: SparkSession, source) -> DataFrame:
    return additions(Tables.of(spark, source))


LEDGER_COLUMNS = (
    "asset_id bigint, book string, asset_no string, description string, major_category string, asset_type string, "
    "custodian string, cost_amount decimal(18,2), salvage_amount decimal(18,2), recoverable decimal(19,2), "
    "accumulated decimal(28,2), ytd decimal(28,2), nbv decimal(29,2), retired_date date, "
    "proceeds_amount decimal(18,2), gain_loss decimal(30,2)"
)

LEDGER_SQL = """
WITH fa AS (SELECT DISTINCT * FROM fa_assets WHERE service_date <= DATE '2017-12-31'),
dp AS (SELECT asset_id, book, sum(d.amount) FILTER (WHERE d.period_date <= DATE '2017-12-31') AS acc,
              sum(d.amount) FILTER (WHERE d.period_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31') AS ytd
       FROM (SELECT asset_id, book, unnest(depreciation) AS d FROM fa) GROUP BY 1, 2)
SELECT fa.asset_id, fa.book, fa.asset_no, fa.description, fa.major_category, fa.asset_type, fa.custodian,
       fa.cost_amount, fa.salvage_amount, fa.cost_amount - fa.salvage_amount, coalesce(dp.acc, 0),
       coalesce(dp.ytd, 0), fa.cost_amount - coalesce(dp.acc, 0), fa.retired_date, fa.proceeds_amount,
       CASE WHEN fa.retired_date <= DATE '2017-12-31'
            THEN coalesce(fa.proceeds_amount, 0) - (fa.cost_amount - coalesce(dp.acc, 0)) END
FROM fa LEFT JOIN dp ON dp.asset_id = fa.asset_id AND dp.book = fa.book
"""


def asset_ledger(t: Tables, as_of=YEAR_2017[1]) -> DataFrame:
    """Asset register per book: cost, depreciation, net book value and retirement gain or loss."""
    assets = distinct_rows(t.fa_assets.where(F.col("service_date") <= F.lit(as_of)), "fa_assets")
    year_start = dt.date(as_of.year, 1, 1)
    out = (
        assets.join(_depreciation_to(assets, year_start, as_of), ["asset_id", "book"], "left")
        .withColumn("recoverable", F.col("cost_amount") - F.col("salvage_amount"))
        .withColumn("accumulated", nz("to_date"))
        .withColumn("ytd", nz("in_year"))
        .withColumn("nbv", F.col("cost_amount") - F.col("accumulated"))
        .withColumn("gain_loss", F.when(F.col("retired_date") <= F.lit(as_of), nz("proceeds_amount") - F.col("nbv")))
    )
    return conform(out, LEDGER_COLUMNS)


def fa_ledger(spark: SparkSession, source) -> DataFrame:
    return asset_ledger(Tables.of(spark, source))
