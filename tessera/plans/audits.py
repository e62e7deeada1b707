"""Checks of the live and simulated trading: hindsight in a backtest, what logged orders
earned, what accounts risk, and whether their holdings follow the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import accounts as oa
from tessera.operators import hindsight as oh
from tessera.operators import news as on
from tessera.operators.bars import clean_bars, latest_bars
from tessera.operators.features import with_returns
from tessera.operators.ledger import executed_orders
from tessera.operators.orders import latest_positions
from tessera.plans.bar_features import CLEAN_BARS_CTE
from tessera.operators.universe import load_universe
from tessera.plans.news import DAILY_SENTIMENT_SQL, STORIES_CTE
from tessera.plans.universe import UNIVERSE_CTE
from tessera.sources.tables import Tables


def lookahead_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per year, how restated bars and late headlines flatter a backtest."""
    t = Tables(spark, root)
    return oh.lookahead_audit(t.bars, t.news)


def news_event_study(spark: SparkSession, root: str) -> DataFrame:
    """Abnormal returns around good, bad and neutral headlines."""
    t = Tables(spark, root)
    bars = latest_bars(t.bars.select("ticker", "date", "received_at"))
    return oh.news_event_study(t.bars, on.daily_sentiment(bars, t.news, t.scorer_replies))


def ledger_profit(spark: SparkSession, root: str) -> DataFrame:
    """What each account's logged buys have earned, day by day."""
    t = Tables(spark, root)
    clean = clean_bars(t.bars)
    return oa.daily_profit(oa.order_fills(executed_orders(t.ledger), clean), clean)


def account_value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """One-day loss that each account risks on its current holdings."""
    t = Tables(spark, root)
    return oa.value_at_risk(latest_positions(t.positions), with_returns(clean_bars(t.bars)))


def reconcile_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Changes in holdings that the logged buys do not explain, and the reverse."""
    t = Tables(spark, root)
    return oa.reconcile_holdings(t.positions, executed_orders(t.ledger))


def order_funding(spark: SparkSession, root: str) -> DataFrame:
    """Which logged buys their accounts could pay for, one after the other."""
    t = Tables(spark, root)
    return oa.fund_orders(executed_orders(t.ledger), t.accounts)


def survivorship_bias(spark: SparkSession, root: str) -> DataFrame:
    """How far today's index list flatters a backtest, month by month."""
    t = Tables(spark, root)
    returns = with_returns(clean_bars(t.bars)).where("ret_raw is not null")
    return oh.survivorship_bias(returns, load_universe(t.constituents), t.membership)


# Expected-result SQL (DuckDB dialect) used by the test-suite.

ORDER_FUNDING_SQL = """
WITH RECURSIVE orders AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, date ORDER BY decided_at, decision_id) AS k FROM (
    SELECT DISTINCT decision_id, account_id, date, decided_at, round(qty * limit_price * 100)::BIGINT AS cost, round(buying_power * 100)::BIGINT AS power
    FROM ledger JOIN accounts USING (account_id)
    WHERE signal = 'BUY' AND qty > 0 AND NOT isnan(limit_price) AND NOT isnan(buying_power))),
paid AS (
  SELECT decision_id, account_id, date, k, cost, power AS available FROM orders WHERE k = 1
  UNION ALL
  SELECT o.decision_id, o.account_id, o.date, o.k, o.cost, p.available - CASE WHEN p.cost <= p.available THEN p.cost ELSE 0 END
  FROM paid p JOIN orders o ON o.account_id = p.account_id AND o.date = p.date AND o.k = p.k + 1)
SELECT decision_id, account_id, date, cost / 100, available / 100, cost <= available AS funded FROM paid
"""

SURVIVORSHIP_BIAS_SQL = "WITH " + CLEAN_BARS_CTE + "," + UNIVERSE_CTE + """,
r AS (
  SELECT date, ticker, close / pc - 1 AS ret, ticker IN (SELECT ticker FROM universe) AS listed,
    EXISTS (SELECT 1 FROM membership m WHERE m.ticker = n.ticker AND m.valid_from <= n.date AND (m.valid_to IS NULL OR m.valid_to > n.date)) AS member
  FROM numbered n WHERE pc IS NOT NULL),
d AS (SELECT date, avg(ret) FILTER (WHERE listed) AS l, avg(ret) FILTER (WHERE member) AS m FROM r WHERE listed OR member GROUP BY 1),
months AS (SELECT date_trunc('month', date)::DATE AS month, product(1 + l) - 1 AS l, product(1 + m) - 1 AS m FROM d GROUP BY 1),
held AS (SELECT date_trunc('month', date)::DATE AS month, count(DISTINCT ticker) FILTER (WHERE listed) AS listed, count(DISTINCT ticker) FILTER (WHERE member) AS members FROM r GROUP BY 1)
SELECT month, listed, members, l AS listed_return, m AS member_return, l - m AS bias FROM months JOIN held USING (month)
"""

LOOKAHEAD_AUDIT_SQL = "WITH " + CLEAN_BARS_CTE + "," + STORIES_CTE + """,
versions AS (
  SELECT *, lead(received_at) OVER (PARTITION BY ticker, date ORDER BY received_at) AS until,
         min(received_at) OVER (PARTITION BY ticker, date) AS k,
         coalesce(high > 0 AND NOT isnan(high) AND low > 0 AND NOT isnan(low) AND close > 0 AND NOT isnan(close), false) AS good
  FROM (SELECT DISTINCT ticker, date, high, low, close, received_at FROM bars)),
before AS (
  SELECT q.ticker, q.date, arg_max(v.close, v.date) AS pc
  FROM versions q JOIN versions v ON v.ticker = q.ticker AND v.date < q.date AND v.received_at <= q.k AND (v.until IS NULL OR v.until > q.k) AND v.good
  WHERE q.received_at = q.k GROUP BY ALL),
judged AS (
  SELECT n.ticker, n.date, v.k, coalesce(n.close > n.pc, false) AS up, coalesce(v.good AND v.close > b.pc, false) AS known_up,
         lead(n.close) OVER (PARTITION BY n.ticker ORDER BY n.date) / n.close - 1 AS next_ret
  FROM numbered n JOIN versions v ON v.ticker = n.ticker AND v.date = n.date AND v.received_at = v.k
  LEFT JOIN before b ON b.ticker = n.ticker AND b.date = n.date),
late AS (
  SELECT year(s.date) AS year, count(*) AS n FROM stories s JOIN judged j ON j.ticker = s.ticker AND j.date = s.date
  WHERE trim(s.headline) <> '' AND s.received_at > j.k GROUP BY 1)
SELECT year(date) AS year, count(*) AS bars, count(*) FILTER (WHERE up <> known_up) AS flipped,
  avg(next_ret) FILTER (WHERE up) AS final_return, avg(next_ret) FILTER (WHERE known_up) AS known_return,
  coalesce(any_value(late.n), 0) AS late_headlines
FROM judged LEFT JOIN late ON late.year = year(judged.date) GROUP BY 1
"""

NEWS_EVENT_STUDY_SQL = "WITH " + CLEAN_BARS_CTE + ", sentiment AS (" + DAILY_SENTIMENT_SQL + """),
r AS (SELECT ticker, date, n, close / pc - 1 AS ret FROM numbered),
ab AS (SELECT ticker, date, n, ret - avg(ret) OVER (PARTITION BY date) AS abnormal FROM r),
e AS (
  SELECT ab.ticker, ab.n, CASE WHEN abs(sentiment_score) <= 1e-9 THEN 'neutral' WHEN sentiment_score > 0 THEN 'positive' ELSE 'negative' END AS tone
  FROM ab JOIN sentiment USING (ticker, date) WHERE scored > 0),
o AS (
  SELECT tone, (ab.n - e.n)::INT AS "offset", count(*) AS events, avg(abnormal) AS m, CASE WHEN count(*) > 1 THEN stddev_samp(abnormal) END AS s
  FROM e JOIN ab ON ab.ticker = e.ticker AND ab.n BETWEEN e.n - 5 AND e.n + 5 WHERE abnormal IS NOT NULL GROUP BY ALL)
SELECT tone, "offset", events, m AS mean_abnormal, CASE WHEN s > 0 THEN m / (s / sqrt(events)) END AS t_stat,
  sum(m) OVER (PARTITION BY tone ORDER BY "offset") AS cumulative FROM o
"""

LEDGER_PROFIT_SQL = "WITH " + CLEAN_BARS_CTE + """,
market AS (SELECT DISTINCT date FROM clean),
orders AS (
  SELECT DISTINCT decision_id, account_id, ticker, qty, limit_price, (SELECT min(m.date) FROM market m WHERE m.date > ledger.date) AS date
  FROM ledger WHERE signal = 'BUY' AND qty > 0 AND limit_price IS NOT NULL AND NOT isnan(limit_price)),
fills AS (
  SELECT o.account_id, o.ticker, o.date, o.qty, CASE WHEN c.open > 0 AND NOT isnan(c.open) THEN least(c.open, o.limit_price) ELSE o.limit_price END AS price
  FROM orders o JOIN clean c USING (ticker, date) WHERE c.low <= o.limit_price),
days AS (SELECT account_id, m.date FROM (SELECT account_id, min(date) AS since FROM fills GROUP BY 1) JOIN market m ON m.date >= since),
held AS (
  SELECT d.account_id, d.date, f.ticker, count(*) AS fills, sum(f.qty) AS qty, sum(f.qty * f.price) AS invested
  FROM days d JOIN fills f ON f.account_id = d.account_id AND f.date <= d.date GROUP BY ALL)
SELECT h.account_id, h.date, sum(h.fills)::BIGINT AS fills, sum(h.invested) AS invested, sum(h.qty * c.close) AS market_value,
  sum(h.qty * c.close) - sum(h.invested) AS profit
FROM held h ASOF JOIN clean c ON c.ticker = h.ticker AND c.date <= h.date GROUP BY 1, 2
"""

LATEST_HOLDINGS_CTE = """
holdings AS (
  SELECT account_id, ticker, arg_max(coalesce(qty, 0), as_of) AS qty FROM (
    SELECT *, CAST(as_of AT TIME ZONE 'UTC' AS DATE) AS day, max(CAST(as_of AT TIME ZONE 'UTC' AS DATE)) OVER (PARTITION BY account_id) AS last_day FROM positions)
  WHERE day = last_day GROUP BY 1, 2)
"""

ACCOUNT_VALUE_AT_RISK_SQL = "WITH " + CLEAN_BARS_CTE + "," + LATEST_HOLDINGS_CTE + """,
valued AS (SELECT h.account_id, h.ticker, h.qty * c.close AS value FROM holdings h
  JOIN (SELECT ticker, arg_max(close, date) AS close FROM clean GROUP BY 1) c USING (ticker) WHERE h.qty <> 0),
scenarios AS (SELECT DISTINCT date FROM clean ORDER BY date DESC LIMIT 252),
profits AS (
  SELECT v.account_id, s.date, sum(v.value * coalesce(n.close / n.pc - 1, 0)) AS profit
  FROM valued v CROSS JOIN scenarios s LEFT JOIN numbered n ON n.ticker = v.ticker AND n.date = s.date GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY profit) AS k, count(*) OVER (PARTITION BY account_id) AS n FROM profits)
SELECT account_id, (SELECT sum(value) FROM valued v WHERE v.account_id = r.account_id) AS market_value, count(*) AS scenarios,
  -quantile_cont(profit, 0.05) AS var95, -avg(profit) FILTER (WHERE k <= ceil(n / 20.0)) AS expected_shortfall
FROM ranked r GROUP BY account_id
"""

RECONCILE_HOLDINGS_SQL = """
WITH held AS (
  SELECT account_id, ticker, CAST(as_of AT TIME ZONE 'UTC' AS DATE) AS day, coalesce(arg_max(struct_pack(q := qty), as_of).q, 0) AS qty
  FROM positions GROUP BY ALL),
days AS (SELECT account_id, day, lag(day) OVER (PARTITION BY account_id ORDER BY day) AS before FROM (SELECT DISTINCT account_id, day FROM held)),
orders AS (SELECT DISTINCT decision_id, account_id, ticker, date, qty FROM ledger WHERE signal = 'BUY'),
tickers AS (SELECT account_id, ticker FROM held UNION SELECT account_id, ticker FROM orders),
pairs AS (
  SELECT d.account_id, t.ticker, d.day, coalesce(a.qty, 0) - coalesce(b.qty, 0) AS change,
    coalesce((SELECT sum(o.qty) FROM orders o WHERE o.account_id = d.account_id AND o.ticker = t.ticker AND o.date >= d.before AND o.date < d.day), 0) AS bought
  FROM days d JOIN tickers t USING (account_id)
  LEFT JOIN held a ON a.account_id = d.account_id AND a.ticker = t.ticker AND a.day = d.day
  LEFT JOIN held b ON b.account_id = d.account_id AND b.ticker = t.ticker AND b.day = d.before
  WHERE d.before IS NOT NULL),
small AS (SELECT account_id, ticker, day, CASE WHEN abs(change) < 1e-6 THEN 0 ELSE change END AS change, CASE WHEN abs(bought) < 1e-6 THEN 0 ELSE bought END AS bought FROM pairs)
SELECT account_id, ticker, day, change, bought, CASE WHEN abs(change - bought) < 1e-6 THEN 0 ELSE change - bought END AS difference,
  CASE WHEN abs(change - bought) < 1e-6 THEN 'matched' WHEN bought = 0 THEN 'unlogged' WHEN change = 0 THEN 'missing' ELSE 'partial' END AS status
FROM small WHERE change <> 0 OR bought <> 0
"""
