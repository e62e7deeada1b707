"""Per-ticker feature series: one row per clean bar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as ft
from tessera.operators.backtest import up_day_signal, with_signal_returns, with_stop_loss_returns
from tessera.operators.bars import clean_bars
from tessera.sources.tables import Tables


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_bars(Tables(spark, root).bars)


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Close-to-close return per ticker and date; 0 on a ticker's first bar."""
    df = ft.with_returns(_clean(spark, root))
    return df.select("ticker", "date", "close", "ret")


def average_true_range(spark: SparkSession, root: str, period: int = 14) -> DataFrame:
    """Wilder's ATR with the true range it is built from."""
    df = ft.with_atr(_clean(spark, root), period)
    return df.select("ticker", "date", "tr", "atr")


def average_volume(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Twenty-bar mean share volume."""
    df = ft.with_average_volume(_clean(spark, root), n)
    return df.select("ticker", "date", "adv_20")


def roll_spread(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Roll's implied bid-ask spread."""
    df = ft.with_roll_spread(_clean(spark, root), n)
    return df.select("ticker", "date", "roll_spread")


def amihud_illiquidity(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Amihud price impact per dollar traded."""
    df = ft.with_amihud(_clean(spark, root), n)
    return df.select("ticker", "date", "amihud_illiq")


def crash_risk(spark: SparkSession, root: str, n: int = 60) -> DataFrame:
    """Negative skewness and down-to-up volatility of returns."""
    df = ft.with_crash_risk(_clean(spark, root), n)
    return df.select("ticker", "date", "ncskew", "duvol")


def barrier_labels(spark: SparkSession, root: str, mult: float = 2.0, horizon: int = 20) -> DataFrame:
    """Friction-adjusted triple-barrier label and the date its horizon ends."""
    df = _clean(spark, root)
    df = ft.with_atr(df)
    df = ft.with_average_volume(df)
    df = ft.with_roll_spread(df)
    df = ft.with_barrier_label(df, mult, horizon)
    return df.select("ticker", "date", "target_label", "label_end_date")


def option_labels(spark: SparkSession, root: str, horizon: int = 21) -> DataFrame:
    """Option-mode label over the next 21 closes."""
    df = ft.with_option_label(ft.with_atr(_clean(spark, root)), horizon)
    return df.select("ticker", "date", "option_target_label")


def stop_loss_returns(spark: SparkSession, root: str, mult: float = 2.0, risk: float = 0.02) -> DataFrame:
    """Risk-sized, ATR-stopped next-bar return of the up-day signal."""
    df = ft.with_atr(_clean(spark, root)).withColumn("signal", up_day_signal())
    df = with_stop_loss_returns(df, mult, risk)
    return df.select("ticker", "date", "signal", "strategy_ret", "stopped")


def signal_returns(spark: SparkSession, root: str, lead: int = 1) -> DataFrame:
    """Up-day signal times the next bar's return."""
    df = ft.with_returns(_clean(spark, root)).withColumn("signal", up_day_signal())
    df = with_signal_returns(df, lead)
    return df.select("ticker", "date", F.col("signal").cast("int"), "strategy_ret")


def label_balance(spark: SparkSession, root: str, mult: float = 2.0, horizon: int = 20) -> DataFrame:
    """Class balance of the barrier label per universe sector and calendar
    year: labelled bars, positives and their share. The tournament weighs
    label 0 five times label 1, so a sector whose positive share drifts far
    from the rest trains a very different model."""
    from tessera.operators.universe import attach_sector, load_universe
    labels = barrier_labels(spark, root, mult, horizon).where(F.col("target_label").isNotNull())
    tagged = attach_sector(labels, load_universe(Tables(spark, root).constituents))
    return (tagged.groupBy("sector", F.year("date").alias("year"))
            .agg(F.count("*").alias("labelled"), F.sum("target_label").alias("positives"))
            .withColumn("positive_share", F.col("positives") / F.col("labelled")))


# Expected-result SQL (DuckDB dialect) for the feature queries, over views named
# after the input tables. Used by the test-suite to check the Spark jobs.

CLEAN_BARS_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC) AS rn FROM bars)
  WHERE rn = 1),
clean AS (
  SELECT ticker, date, open, high, low, close, volume FROM latest
  WHERE high IS NOT NULL AND NOT isnan(high) AND high > 0
    AND low IS NOT NULL AND NOT isnan(low) AND low > 0
    AND close IS NOT NULL AND NOT isnan(close) AND close > 0),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n,
         lag(close) OVER (PARTITION BY ticker ORDER BY date) AS pc
  FROM clean)
"""

TRUE_RANGE_CTE = CLEAN_BARS_CTE + """,
trs AS (
  SELECT *, CASE WHEN pc IS NOT NULL THEN greatest(high - low, abs(high - pc), abs(low - pc)) END AS tr
  FROM numbered),
seed AS (
  SELECT ticker, 15 AS n, avg(tr) FILTER (WHERE n BETWEEN 2 AND 15) AS atr
  FROM trs GROUP BY ticker HAVING max(n) >= 15),
wilder(ticker, n, atr) AS (
  SELECT ticker, n, atr FROM seed
  UNION ALL
  SELECT t.ticker, t.n, (13 * w.atr + t.tr) / 14 FROM wilder w JOIN trs t ON t.ticker = w.ticker AND t.n = w.n + 1),
atrs AS (SELECT trs.*, wilder.atr FROM trs LEFT JOIN wilder USING (ticker, n))
"""

DAILY_RETURNS_SQL = "WITH " + CLEAN_BARS_CTE + """
SELECT ticker, date, close, coalesce(close / pc - 1, 0.0) AS ret FROM numbered
"""

AVERAGE_TRUE_RANGE_SQL = "WITH RECURSIVE " + TRUE_RANGE_CTE + """
SELECT ticker, date, tr, atr FROM atrs
"""

AVERAGE_VOLUME_SQL = "WITH " + CLEAN_BARS_CTE + """
SELECT ticker, date,
  CASE WHEN count(volume) OVER w = 20 THEN avg(volume) OVER w END AS adv_20
FROM numbered WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

ROLL_SPREAD_SQL = "WITH " + CLEAN_BARS_CTE + """,
d AS (SELECT *, close - pc AS dp FROM numbered),
p AS (SELECT *, lag(dp) OVER (PARTITION BY ticker ORDER BY date) AS dp1 FROM d)
SELECT ticker, date,
  CASE WHEN count(dp * dp1) OVER w = 20 THEN 2 * sqrt(greatest(0, -covar_samp(dp, dp1) OVER w)) END AS roll_spread
FROM p WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

AMIHUD_ILLIQUIDITY_SQL = "WITH " + CLEAN_BARS_CTE + """,
t AS (SELECT *, CASE WHEN volume > 0 AND pc IS NOT NULL THEN abs(close / pc - 1) / (close * volume) END AS x
      FROM numbered)
SELECT ticker, date, CASE WHEN n >= 21 THEN avg(x) OVER w END AS amihud_illiq
FROM t WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

CRASH_RISK_SQL = "WITH " + CLEAN_BARS_CTE + """,
r AS (SELECT ticker, date, n, close / pc - 1 AS ret FROM numbered),
pairs AS (
  SELECT a.ticker, a.date, a.n, b.ret FROM r a JOIN r b
    ON a.ticker = b.ticker AND b.n BETWEEN a.n - 59 AND a.n
  WHERE a.n >= 61),
m AS (SELECT ticker, date, avg(ret) AS mu FROM pairs GROUP BY ALL),
s AS (
  SELECT p.ticker, p.date,
    avg((ret - mu) ^ 2) AS m2, avg((ret - mu) ^ 3) AS m3,
    count(*) FILTER (WHERE ret > mu) AS n_up, count(*) FILTER (WHERE ret <= mu) AS n_dn,
    coalesce(sum((ret - mu) ^ 2) FILTER (WHERE ret > mu), 0) AS ss_up,
    coalesce(sum((ret - mu) ^ 2) FILTER (WHERE ret <= mu), 0) AS ss_dn
  FROM pairs p JOIN m USING (ticker, date) GROUP BY ALL)
SELECT r.ticker, r.date,
  CASE WHEN s.m2 > 0 THEN -(s.m3 / s.m2 ^ 1.5) * sqrt(60 * 59) / 58 END AS ncskew,
  CASE WHEN s.n_up >= 2 AND s.n_dn >= 2 AND s.ss_up > 0 AND s.ss_dn > 0
       THEN ln((s.n_up - 1) * s.ss_dn / ((s.n_dn - 1) * s.ss_up)) END AS duvol
FROM r LEFT JOIN s USING (ticker, date)
"""

BARRIER_LABELS_SQL = "WITH RECURSIVE " + TRUE_RANGE_CTE + """,
f AS (
  SELECT *,
    CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS adv,
    close - pc AS dp
  FROM atrs WINDOW w20 AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
g AS (SELECT *, lag(dp) OVER (PARTITION BY ticker ORDER BY date) AS dp1 FROM f),
h AS (
  SELECT *,
    CASE WHEN count(dp * dp1) OVER w = 20 THEN 2 * sqrt(greatest(0, -covar_samp(dp, dp1) OVER w)) END AS rs
  FROM g WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
b AS (
  SELECT *, CASE WHEN volume > 0 THEN rs * sqrt(adv / volume) END AS cost FROM h),
lim AS (SELECT *, close + 2 * atr + cost AS upper, close - 2 * atr AS lower FROM b),
hits AS (
  SELECT a.ticker, a.date, count(*) AS ahead, max(x.date) AS end_date,
    min(x.n - a.n) FILTER (WHERE x.high >= a.upper) AS up_j,
    min(x.n - a.n) FILTER (WHERE x.low <= a.lower) AS dn_j
  FROM lim a JOIN lim x ON x.ticker = a.ticker AND x.n BETWEEN a.n + 1 AND a.n + 20
  GROUP BY ALL)
SELECT l.ticker, l.date,
  CASE WHEN l.atr IS NOT NULL AND l.cost IS NOT NULL AND hits.ahead = 20
       THEN CASE WHEN up_j IS NOT NULL AND (dn_j IS NULL OR up_j < dn_j) THEN 1 ELSE 0 END END::INTEGER
    AS target_label,
  CASE WHEN l.atr IS NOT NULL AND l.cost IS NOT NULL AND hits.ahead = 20 THEN end_date END AS label_end_date
FROM lim l LEFT JOIN hits USING (ticker, date)
"""

OPTION_LABELS_SQL = "WITH RECURSIVE " + TRUE_RANGE_CTE + """
SELECT ticker, date,
  CASE WHEN atr IS NOT NULL AND count(close) OVER w = 21
       THEN CASE WHEN max(close) OVER w - close >= 1.5 * 0.4 * atr * sqrt(21) THEN 1 ELSE 0 END END::INTEGER
    AS option_target_label
FROM atrs WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 21 FOLLOWING)
"""

STOP_LOSS_RETURNS_SQL = "WITH RECURSIVE " + TRUE_RANGE_CTE + """,
x AS (
  SELECT ticker, date, close, atr,
    CASE WHEN close / pc - 1 > 0 THEN 1 ELSE 0 END AS signal,
    lead(low) OVER w AS nlow, lead(close) OVER w AS nclose,
    close - 2 * atr AS stop, (close - (close - 2 * atr)) / close AS d
  FROM atrs WINDOW w AS (PARTITION BY ticker ORDER BY date)),
y AS (SELECT *, CASE WHEN d > 0 THEN least(0.02 / d, 1.0) ELSE 0.0 END AS size,
        signal = 1 AND atr > 0 AND nclose IS NOT NULL AS active FROM x)
SELECT ticker, date, signal::INTEGER AS signal,
  CASE WHEN active THEN CASE WHEN nlow <= stop THEN -d * size ELSE (nclose / close - 1) * size END
       ELSE 0.0 END AS strategy_ret,
  CASE WHEN active THEN coalesce(nlow <= stop, false) ELSE false END AS stopped
FROM y
"""

SIGNAL_RETURNS_SQL = "WITH " + CLEAN_BARS_CTE + """,
r AS (SELECT ticker, date, coalesce(close / pc - 1, 0.0) AS ret FROM numbered)
SELECT ticker, date, CASE WHEN ret > 0 THEN 1 ELSE 0 END::INTEGER AS signal,
  CASE WHEN ret > 0 THEN coalesce(lead(ret) OVER (PARTITION BY ticker ORDER BY date), 0.0) ELSE 0.0 END
    AS strategy_ret
FROM r
"""

LABEL_BALANCE_SQL = """
WITH universe AS (
  SELECT replace(symbol, '.', '-') AS ticker, arg_max(gics_sector, row_no) AS sector
  FROM constituents WHERE symbol IS NOT NULL AND gics_sector IS NOT NULL GROUP BY 1),
lab AS (""" + BARRIER_LABELS_SQL + """)
SELECT u.sector, year(l.date) AS year, count(*) AS labelled, sum(l.target_label) AS positives,
  sum(l.target_label) / count(*) AS positive_share
FROM lab l JOIN universe u USING (ticker)
WHERE l.target_label IS NOT NULL
GROUP BY 1, 2
"""
