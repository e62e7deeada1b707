"""Holdings, exposure and order tables for the live cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as ft
from tessera.operators import orders as oo
from tessera.operators.bars import clean_bars, latest_bars
from tessera.sources.tables import Tables


def latest_positions(spark: SparkSession, root: str) -> DataFrame:
    """Current holdings per account and ticker."""
    return oo.latest_positions(Tables(spark, root).positions)


def account_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Market value of current holdings against buying power."""
    t = Tables(spark, root)
    prices = oo.last_prices(latest_bars(t.bars.select("ticker", "date", "close", "received_at")))
    return oo.account_exposure(t.accounts, oo.latest_positions(t.positions), prices)


def atr_snapshot(bars: DataFrame, period: int = 14) -> DataFrame:
    """Clean bars on the global latest date with their Wilder ATR, computed
    over each ticker's full history."""
    feats = ft.with_atr(clean_bars(bars), period)
    last = feats.agg(F.max("date").alias("date"))
    return feats.join(F.broadcast(last), "date", "left_semi").select("ticker", "date", "close", "atr")


def risk_sized_orders(spark: SparkSession, root: str, mult: float = 2.0, risk: float = 0.02) -> DataFrame:
    """What-if orders for every account and snapshot ticker."""
    t = Tables(spark, root)
    return oo.risk_sized_orders(atr_snapshot(t.bars), t.accounts, oo.latest_positions(t.positions), mult, risk)


# Expected-result SQL (DuckDB dialect) used by the test-suite.

LATEST_POSITIONS_CTE = """
pd AS (SELECT *, CAST(as_of AT TIME ZONE 'UTC' AS DATE) AS day FROM positions),
cur AS (SELECT p.* FROM pd p JOIN (SELECT account_id, max(day) AS day FROM pd GROUP BY 1) m USING (account_id, day)),
lp AS (
  SELECT account_id, ticker, qty, avg_entry_price, as_of FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, ticker ORDER BY as_of DESC) AS rn FROM cur)
  WHERE rn = 1),
holdings AS (SELECT * FROM lp WHERE qty IS NOT NULL AND qty <> 0)
"""

LATEST_POSITIONS_SQL = "WITH " + LATEST_POSITIONS_CTE + """
SELECT account_id, ticker, qty, avg_entry_price, as_of FROM holdings
"""

ACCOUNT_EXPOSURE_SQL = "WITH " + LATEST_POSITIONS_CTE + """,
lb AS (SELECT ticker, date, close FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC) AS rn FROM bars) WHERE rn = 1),
px AS (SELECT ticker, arg_max(close, date) AS price FROM lb
       WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0 GROUP BY 1),
per AS (SELECT h.account_id, count(*) AS holdings, sum(h.qty * px.price) AS mv,
          count(*) FILTER (WHERE px.price IS NULL) AS unpriced
        FROM holdings h LEFT JOIN px USING (ticker) GROUP BY 1)
SELECT a.account_id, coalesce(per.holdings, 0) AS holdings, coalesce(per.mv, 0.0) AS market_value,
  coalesce(per.unpriced, 0) AS unpriced, a.buying_power
FROM accounts a LEFT JOIN per USING (account_id)
"""


def _risk_sql():
    from tessera.plans.bar_features import TRUE_RANGE_CTE
    return "WITH RECURSIVE " + TRUE_RANGE_CTE + "," + LATEST_POSITIONS_CTE + """,
snap AS (SELECT ticker, date, close, atr FROM atrs WHERE date = (SELECT max(date) FROM atrs)),
acc AS (SELECT account_id, buying_power AS c FROM accounts WHERE buying_power IS NOT NULL),
pairs AS (
  SELECT a.account_id, s.ticker, s.date, s.close, s.atr, a.c,
    floor(least(a.c * 0.02 / (2 * s.atr), a.c / s.close)) AS raw
  FROM snap s CROSS JOIN acc a),
v AS (
  SELECT *, CASE WHEN atr IS NULL OR 2 * atr <= 0 THEN 'INVALID_VOLATILITY'
                 WHEN raw < 1 THEN 'INSUFFICIENT_CAPITAL' END AS veto_reason FROM pairs),
w AS (
  SELECT v.*, CASE WHEN veto_reason IS NULL THEN raw ELSE 0 END::BIGINT AS size,
    coalesce(h.qty, 0.0) AS held
  FROM v LEFT JOIN holdings h USING (account_id, ticker))
SELECT account_id, ticker, date, size, held,
  CASE WHEN veto_reason IS NULL AND size - held > 0 THEN size - held ELSE 0.0 END AS order_qty,
  CASE WHEN veto_reason IS NULL AND size - held > 0 THEN round(close + 0.1 * atr, 2) END AS limit_price,
  veto_reason
FROM w
"""


RISK_SIZED_ORDERS_SQL = _risk_sql()
