"""Decision-ledger monitoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import ledger as ol
from tessera.operators.trials import best_trial, daily_trial_returns
from tessera.plans.bar_features import BARRIER_LABELS_SQL, barrier_labels
from tessera.plans.trials import BEST_TRIAL_SQL
from tessera.sources.tables import Tables


def ledger_summary(spark: SparkSession, root: str) -> DataFrame:
    """Decisions evaluated, average sentiment and decisions vetoed."""
    return ol.ledger_summary(Tables(spark, root).ledger)


def executed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Buy decisions that became orders."""
    return ol.executed_orders(Tables(spark, root).ledger)


def vetoed_orders(spark: SparkSession, root: str) -> DataFrame:
    """Signals blocked by risk checks."""
    return ol.vetoed_orders(Tables(spark, root).ledger)


def ledger_daily_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Decisions and notional per date and signal."""
    return ol.daily_outcomes(Tables(spark, root).ledger)


def ledger_dedup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rewrite the ledger with each decision once, partitioned by date, and
    return it as read back."""
    from tessera.sources.ledger import read_ledger, rewrite_ledger_unique
    from tessera.session import run_path
    out = out or run_path(spark, "ledger")
    rewrite_ledger_unique(Tables(spark, root).ledger, out)
    return read_ledger(spark, out).select(*ol.LEDGER_COLUMNS)


def ledger_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Shares and dollars bought per account and trading date, against the
    account's buying power."""
    t = Tables(spark, root)
    return ol.account_turnover(t.ledger, t.accounts)


def decision_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of BUY decisions per month whose next bar closed higher, with
    the mean next-bar return: whether the live signals pay."""
    t = Tables(spark, root)
    return ol.decision_hit_rate(t.ledger, t.bars)


def model_calibration(spark: SparkSession, root: str) -> DataFrame:
    """How often each level of the live model's probability reached its label."""
    return ol.calibration(Tables(spark, root).ledger, barrier_labels(spark, root))


def live_backtest_parity(spark: SparkSession, root: str) -> DataFrame:
    """Whether live trading buys what each sector's winning trial held."""
    t = Tables(spark, root)
    best = best_trial(daily_trial_returns(t.trial_returns)).select("sector", "trial_id")
    return ol.backtest_parity(t.ledger, t.trial_returns.join(best, ["sector", "trial_id"], "left_semi"))


# Expected-result SQL (DuckDB dialect) used by the test-suite.

UNIQUE_LEDGER_CTE = """
u AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY decision_id) AS rn FROM ledger) WHERE rn = 1)
"""

LEDGER_SUMMARY_SQL = "WITH " + UNIQUE_LEDGER_CTE + """
SELECT count(*) AS evaluations, avg(sentiment) AS avg_sentiment,
  count(*) FILTER (WHERE signal = 'VETO') AS vetoes FROM u
"""

EXECUTED_ORDERS_SQL = "WITH " + UNIQUE_LEDGER_CTE + """
SELECT decision_id, batch_id, account_id, decided_at, date, ticker, signal, probability, sentiment,
  qty, limit_price, veto_reason FROM u WHERE signal = 'BUY'
"""

VETOED_ORDERS_SQL = "WITH " + UNIQUE_LEDGER_CTE + """
SELECT decision_id, decided_at, ticker, probability, veto_reason FROM u WHERE signal = 'VETO'
"""

LEDGER_DEDUP_SQL = "WITH " + UNIQUE_LEDGER_CTE + """
SELECT decision_id, batch_id, account_id, decided_at, date, ticker, signal, probability, sentiment,
  qty, limit_price, veto_reason FROM u
"""

LEDGER_DAILY_OUTCOMES_SQL = "WITH " + UNIQUE_LEDGER_CTE + """
SELECT date, signal, count(*) AS decisions,
  coalesce(sum(qty * limit_price) FILTER (WHERE qty IS NOT NULL AND limit_price IS NOT NULL), 0.0) AS notional
FROM u GROUP BY 1, 2
"""

LEDGER_TURNOVER_SQL = "WITH " + UNIQUE_LEDGER_CTE + """,
b AS (
  SELECT account_id, date, count(*) AS buys, coalesce(sum(qty), 0.0) AS shares,
    coalesce(sum(qty * limit_price) FILTER (WHERE qty IS NOT NULL AND limit_price IS NOT NULL), 0.0) AS notional
  FROM u WHERE signal = 'BUY' GROUP BY 1, 2)
SELECT b.account_id, b.date, b.buys, b.shares, b.notional, a.buying_power,
  CASE WHEN a.buying_power <> 0 THEN b.notional / a.buying_power END AS buying_power_used
FROM b LEFT JOIN accounts a USING (account_id)
"""

DECISION_HIT_RATE_SQL = "WITH " + UNIQUE_LEDGER_CTE + """,
latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC) AS rn FROM bars)
  WHERE rn = 1),
c AS (SELECT ticker, date, close FROM latest WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0),
r AS (SELECT ticker, date, lead(close) OVER (PARTITION BY ticker ORDER BY date) / close - 1 AS next_ret FROM c),
b AS (SELECT u.date, r.next_ret FROM u LEFT JOIN r USING (ticker, date) WHERE u.signal = 'BUY')
SELECT date_trunc('month', date)::DATE AS month, count(*) AS buys, count(next_ret) AS scored,
  count(*) FILTER (WHERE next_ret > 0) AS hits,
  CASE WHEN count(next_ret) > 0 THEN (count(*) FILTER (WHERE next_ret > 0)) / count(next_ret) END AS hit_rate,
  avg(next_ret) AS mean_next_ret
FROM b GROUP BY 1
"""

MODEL_CALIBRATION_SQL = "WITH " + UNIQUE_LEDGER_CTE + ", labels AS (" + BARRIER_LABELS_SQL + """),
d AS (
  SELECT len(list_filter([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[], lambda x: x <= probability))::INTEGER AS bucket, probability AS p, target_label AS y
  FROM u JOIN labels USING (ticker, date) WHERE probability BETWEEN 0 AND 1 AND target_label IS NOT NULL)
SELECT bucket, count(*) AS decisions, avg(p) AS mean_probability, avg(y) AS hit_rate,
  avg(CASE WHEN y = 0 AND p > 0.5 THEN 5 WHEN y = 1 AND p <= 0.5 THEN 1 ELSE 0 END) AS cost
FROM d GROUP BY 1
"""

LIVE_BACKTEST_PARITY_SQL = "WITH best AS (" + BEST_TRIAL_SQL + """),
held AS (
  SELECT sector, ticker, date, avg(CASE WHEN ret <> 0 THEN 1 ELSE 0 END) AS held, avg(ret) AS ret
  FROM trial_returns t SEMI JOIN best b ON b.sector = t.sector AND b.trial_id = t.trial_id GROUP BY ALL),
live AS (SELECT DISTINCT ticker, date, EXISTS (SELECT 1 FROM ledger o WHERE o.ticker = l.ticker AND o.date = l.date AND o.signal = 'BUY') AS bought FROM ledger l)
SELECT sector, date_trunc('month', date)::DATE AS month, count(*) FILTER (WHERE bought) AS bought, count(*) FILTER (WHERE NOT bought) AS passed,
  avg(held) FILTER (WHERE bought) AS bought_held, avg(held) FILTER (WHERE NOT bought) AS passed_held,
  avg(ret) FILTER (WHERE bought) AS bought_ret, avg(ret) FILTER (WHERE NOT bought) AS passed_ret
FROM held JOIN live USING (ticker, date) GROUP BY 1, 2
"""
