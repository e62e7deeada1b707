"""Jobs over the tournament's out-of-sample trial returns: splits, Sharpe
ratios, winners, overfitting statistics and performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import evaluation as ev
from tessera.operators import features as ft
from tessera.operators import reports as rp
from tessera.operators import trials as tr
from tessera.operators import validation as va
from tessera.operators.bars import latest_bars
from tessera.functions.columns import valid_price
from tessera.sources.tables import Tables


def _trials(spark, root) -> DataFrame:
    return Tables(spark, root).trial_returns


def _daily(spark, root) -> DataFrame:
    return tr.daily_trial_returns(_trials(spark, root))


def close_returns(bars: DataFrame) -> DataFrame:
    """(ticker, date, ret_raw) over bars whose latest version has a valid close."""
    clean = latest_bars(bars.select("ticker", "date", "close", "received_at")).where(valid_price("close"))
    return ft.with_returns(clean).select("ticker", "date", "ret_raw")


def time_groups(spark: SparkSession, root: str, n_groups: int = 6) -> DataFrame:
    """Six contiguous date blocks per sector."""
    return va.time_groups(_trials(spark, root), n_groups)


def cpcv_splits(spark: SparkSession, root: str, purge: int = 2, embargo: int = 5) -> DataFrame:
    """Fifteen purged combinatorial splits per sector."""
    groups = va.time_groups(_trials(spark, root))
    return va.cpcv_splits(groups, purge=purge, embargo=embargo)


def holdout_split(spark: SparkSession, root: str, fraction: float = 0.8) -> DataFrame:
    """Chronological 80/20 selection split per sector."""
    return va.holdout_split(_trials(spark, root), fraction)


def oos_paths(spark: SparkSession, root: str) -> DataFrame:
    """Backtest path numbering of every tested block."""
    return va.oos_paths(_trials(spark, root))


def returns_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Daily trial returns, one column per trial."""
    return tr.returns_matrix(_daily(spark, root))


def trial_sharpes(spark: SparkSession, root: str) -> DataFrame:
    """Population and sample Sharpe of every trial."""
    return tr.trial_sharpes(_daily(spark, root))


def best_trial(spark: SparkSession, root: str) -> DataFrame:
    """Winning trial per sector."""
    return tr.best_trial(_daily(spark, root))


def champion_series(spark: SparkSession, root: str) -> DataFrame:
    """Champion daily return beside the equal-weight benchmark."""
    t = Tables(spark, root)
    return tr.champion_series(t.trial_returns, close_returns(t.bars))


def trial_sectors(spark: SparkSession, root: str) -> DataFrame:
    """Sectors with complete trial results."""
    return tr.trial_sectors(_trials(spark, root))


def business_dates(spark: SparkSession, root: str, end: str = "2024-12-31") -> DataFrame:
    """Each trial's daily series re-dated onto consecutive weekdays ending at ``end``."""
    daily = _daily(spark, root)
    w = Window.partitionBy("sector", "trial_id").orderBy("date")
    series = daily.withColumn("k", F.row_number().over(w).cast("long")).select("sector", "trial_id", "k", "ret")
    return tr.business_dates(series, end)


def return_moments(spark: SparkSession, root: str) -> DataFrame:
    """Observations, skewness and excess kurtosis of each trial."""
    return ev.return_moments(_daily(spark, root))


def expected_max_sharpe(spark: SparkSession, root: str) -> DataFrame:
    """Best Sharpe expected by luck per sector."""
    return ev.expected_max_sharpe(_daily(spark, root))


def deflated_sharpe(spark: SparkSession, root: str, kurtosis: str = "raw") -> DataFrame:
    """Deflated Sharpe ratio of each sector champion."""
    return ev.deflated_sharpe(_daily(spark, root), kurtosis)


def overfit_probability(spark: SparkSession, root: str) -> DataFrame:
    """Probability of backtest overfitting per sector."""
    return ev.overfit_probability(_daily(spark, root))


def performance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Tearsheet figures of each sector champion."""
    champ = tr.champion_daily(_daily(spark, root)).select("sector", "date", "ret")
    return rp.performance_summary(champ)


def period_returns(spark: SparkSession, root: str) -> DataFrame:
    """Compounded monthly return of every trial."""
    return rp.period_returns(_daily(spark, root))


def yearly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Compounded calendar-year return of each sector champion, the yearly
    table of the performance report."""
    champ = tr.champion_daily(_daily(spark, root))
    return rp.period_returns(champ, "year")


def equity_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Equity curve and drawdown of every trial."""
    return rp.equity_drawdown(_daily(spark, root))


def drawdown_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Every drawdown of each sector champion: start, trough, recovery,
    depth and time under water, the worst-drawdowns table of the report."""
    return rp.drawdown_episodes(tr.champion_daily(_daily(spark, root)))


def rolling_performance(spark: SparkSession, root: str, n: int = 63) -> DataFrame:
    """Trailing volatility, Sharpe and beta of each champion."""
    return rp.rolling_performance(champion_series(spark, root), n)


def benchmark_relative(spark: SparkSession, root: str) -> DataFrame:
    """Alpha, beta, correlation and information ratio of each champion."""
    return rp.benchmark_relative(champion_series(spark, root))


# Expected-result SQL (DuckDB dialect) used by the test-suite.

DAILY_CTE = """
daily AS (SELECT sector, trial_id, date, avg(ret) AS ret FROM trial_returns GROUP BY 1, 2, 3),
sharpes AS (
  SELECT sector, trial_id, count(*) AS days, avg(ret) AS mean_ret,
    CASE WHEN coalesce(stddev_pop(ret), 0) = 0 THEN 0.0 ELSE avg(ret) / stddev_pop(ret) END AS sharpe_pop,
    CASE WHEN coalesce(stddev_samp(ret), 0) = 0 THEN 0.0 ELSE avg(ret) / stddev_samp(ret) END AS sharpe_samp
  FROM daily GROUP BY 1, 2),
best AS (
  SELECT sector, arg_max(trial_id, (sharpe_pop, -trial_id)) AS trial_id, max(sharpe_pop) AS sharpe
  FROM sharpes GROUP BY 1),
champ AS (SELECT d.sector, d.date, d.ret FROM daily d JOIN best b USING (sector, trial_id))
"""

GROUPS_CTE = """
dates AS (SELECT DISTINCT sector, date FROM trial_returns),
groups AS (SELECT sector, date, (ntile(6) OVER (PARTITION BY sector ORDER BY date) - 1)::INTEGER AS group_id
           FROM dates)
"""

TIME_GROUPS_SQL = "WITH " + GROUPS_CTE + "SELECT sector, date, group_id FROM groups"

CPCV_SPLITS_SQL = "WITH " + GROUPS_CTE + """,
combos AS (
  SELECT (row_number() OVER (ORDER BY i, j) - 1)::INTEGER AS split_id, i, j
  FROM range(6) a(i), range(6) b(j) WHERE i < j),
bounds AS (SELECT sector, group_id, min(date) AS lo, max(date) AS hi FROM groups GROUP BY 1, 2),
x AS (
  SELECT g.sector, c.split_id, g.date, g.group_id, c.i, c.j FROM groups g CROSS JOIN combos c),
y AS (
  SELECT x.*,
    x.date BETWEEN bi.lo - 2 AND bi.hi + 7 OR x.date BETWEEN bj.lo - 2 AND bj.hi + 7 AS purged
  FROM x JOIN bounds bi ON bi.sector = x.sector AND bi.group_id = x.i
         JOIN bounds bj ON bj.sector = x.sector AND bj.group_id = x.j)
SELECT sector, split_id, date, group_id,
  CASE WHEN group_id IN (i, j) THEN 'test' ELSE 'train' END AS role
FROM y WHERE group_id IN (i, j) OR NOT purged
"""

HOLDOUT_SPLIT_SQL = """
WITH dates AS (SELECT DISTINCT sector, date FROM trial_returns),
r AS (SELECT *, row_number() OVER (PARTITION BY sector ORDER BY date) AS rn,
        count(*) OVER (PARTITION BY sector) AS n FROM dates)
SELECT sector, date, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS role FROM r
"""

OOS_PATHS_SQL = """
WITH combos AS (
  SELECT (row_number() OVER (ORDER BY i, j) - 1)::INTEGER AS split_id, i, j
  FROM range(6) a(i), range(6) b(j) WHERE i < j),
s AS (SELECT DISTINCT sector FROM trial_returns),
t AS (SELECT split_id, i AS group_id FROM combos UNION ALL SELECT split_id, j FROM combos)
SELECT s.sector, t.split_id, t.group_id::INTEGER AS group_id,
  (row_number() OVER (PARTITION BY s.sector, t.group_id ORDER BY t.split_id) - 1)::INTEGER AS path_id
FROM s CROSS JOIN t
"""

RETURNS_MATRIX_SQL = "WITH " + DAILY_CTE + """
SELECT sector, date,
  max(ret) FILTER (WHERE trial_id = 0) AS trial_0, max(ret) FILTER (WHERE trial_id = 1) AS trial_1,
  max(ret) FILTER (WHERE trial_id = 2) AS trial_2, max(ret) FILTER (WHERE trial_id = 3) AS trial_3
FROM daily GROUP BY 1, 2
"""

TRIAL_SHARPES_SQL = "WITH " + DAILY_CTE + "SELECT * FROM sharpes"

BEST_TRIAL_SQL = "WITH " + DAILY_CTE + "SELECT sector, trial_id, sharpe FROM best"

BENCHMARK_CTE = """
lb AS (SELECT ticker, date, close FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC) AS rn FROM bars) WHERE rn = 1),
cb AS (SELECT * FROM lb WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0),
rets AS (SELECT ticker, date, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS r FROM cb),
members AS (SELECT DISTINCT sector, ticker FROM trial_returns),
bench AS (SELECT m.sector, rets.date, avg(rets.r) AS benchmark FROM members m JOIN rets USING (ticker)
          GROUP BY 1, 2),
series AS (SELECT c.sector, c.date, c.ret AS champion, b.benchmark
           FROM champ c LEFT JOIN bench b USING (sector, date))
"""

CHAMPION_SERIES_SQL = "WITH " + DAILY_CTE + "," + BENCHMARK_CTE + "SELECT * FROM series"

TRIAL_SECTORS_SQL = """
SELECT sector, count(DISTINCT trial_id) AS trials, count(DISTINCT split_id) AS splits,
  count(DISTINCT path_id) AS paths, count(DISTINCT ticker) AS tickers, count(DISTINCT date) AS days,
  count(DISTINCT trial_id) >= 2 AND count(DISTINCT split_id) = 15 AS ready
FROM trial_returns GROUP BY 1
"""

BUSINESS_DATES_SQL = "WITH " + DAILY_CTE + """,
k AS (SELECT sector, trial_id, row_number() OVER (PARTITION BY sector, trial_id ORDER BY date) AS k,
        count(*) OVER (PARTITION BY sector, trial_id) AS n, ret FROM daily),
cal AS (
  SELECT d::DATE AS date, row_number() OVER (ORDER BY d DESC) - 1 AS back
  FROM range(DATE '2024-12-31' - INTERVAL 20000 DAY, DATE '2024-12-31' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
  WHERE dayofweek(d) BETWEEN 1 AND 5)
SELECT k.sector, k.trial_id, k.k, cal.date, k.ret FROM k JOIN cal ON cal.back = k.n - k.k
"""

RETURN_MOMENTS_SQL = "WITH " + DAILY_CTE + """,
m AS (SELECT sector, trial_id, avg(ret) AS mu FROM daily GROUP BY 1, 2),
c AS (SELECT d.sector, d.trial_id, count(*) AS n, avg((ret - mu) ^ 2) AS m2, avg((ret - mu) ^ 3) AS m3,
        avg((ret - mu) ^ 4) AS m4 FROM daily d JOIN m USING (sector, trial_id) GROUP BY 1, 2)
SELECT sector, trial_id, n, CASE WHEN m2 > 0 THEN m3 / m2 ^ 1.5 END AS skew,
  CASE WHEN m2 > 0 THEN m4 / m2 ^ 2 - 3 END AS kurt_excess FROM c
"""

OVERFIT_PROBABILITY_SQL = "WITH " + DAILY_CTE + "," + GROUPS_CTE + """,
combos AS (
  SELECT row_number() OVER () AS combo, [a, b, c] AS ins
  FROM range(6) x(a), range(6) y(b), range(6) z(c) WHERE a < b AND b < c),
e AS (SELECT d.sector, d.trial_id, d.ret, g.group_id, c.combo, list_contains(c.ins, g.group_id) AS ins
      FROM daily d JOIN groups g USING (sector, date) CROSS JOIN combos c),
s AS (
  SELECT sector, combo, trial_id,
    CASE WHEN coalesce(stddev_pop(ret) FILTER (WHERE ins), 0) = 0 THEN 0.0
         ELSE avg(ret) FILTER (WHERE ins) / stddev_pop(ret) FILTER (WHERE ins) END AS is_sr,
    CASE WHEN coalesce(stddev_pop(ret) FILTER (WHERE NOT ins), 0) = 0 THEN 0.0
         ELSE avg(ret) FILTER (WHERE NOT ins) / stddev_pop(ret) FILTER (WHERE NOT ins) END AS oos_sr
  FROM e GROUP BY 1, 2, 3),
b AS (SELECT sector, combo, arg_max(oos_sr, (is_sr, -trial_id)) AS best_oos, count(*) AS n FROM s GROUP BY 1, 2),
k AS (SELECT b.sector, b.combo, b.n, 1 + count(*) FILTER (WHERE s.oos_sr < b.best_oos) AS k
      FROM b JOIN s USING (sector, combo) GROUP BY 1, 2, 3)
SELECT sector, count(*) AS combinations, avg(CASE WHEN k / (n + 1) <= 0.5 THEN 1.0 ELSE 0.0 END) AS pbo
FROM k GROUP BY 1
"""

PERFORMANCE_SUMMARY_SQL = "WITH " + DAILY_CTE + """,
eq AS (SELECT sector, date, ret, product(1 + ret) OVER w AS equity FROM champ
       WINDOW w AS (PARTITION BY sector ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
dd AS (SELECT sector, min(equity / greatest(1.0, pk) - 1) AS max_drawdown FROM (
         SELECT *, max(equity) OVER (PARTITION BY sector ORDER BY date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pk FROM eq)
       GROUP BY 1),
st AS (SELECT sector, count(*) AS n, product(1 + ret) - 1 AS total_return, avg(ret) AS m,
         stddev_samp(ret) AS s, sqrt(avg(least(ret, 0.0) ^ 2)) AS down,
         count(*) FILTER (WHERE ret > 0) AS wins, count(*) FILTER (WHERE ret <> 0) AS trades,
         quantile_cont(ret, 0.05) AS var95
       FROM champ GROUP BY 1),
f AS (SELECT st.*, dd.max_drawdown, (1 + total_return) ^ (252.0 / n) - 1 AS cagr FROM st JOIN dd USING (sector))
SELECT sector, total_return, cagr, s * sqrt(252) AS volatility,
  CASE WHEN s <> 0 THEN m / s * sqrt(252) END AS sharpe,
  CASE WHEN down <> 0 THEN m / down * sqrt(252) END AS sortino,
  max_drawdown, CASE WHEN max_drawdown <> 0 THEN cagr / abs(max_drawdown) END AS calmar,
  CASE WHEN trades > 0 THEN wins / trades END AS win_rate, var95
FROM f
"""

PERIOD_RETURNS_SQL = "WITH " + DAILY_CTE + """
SELECT sector, trial_id, date_trunc('month', date)::DATE AS month, product(1 + ret) - 1 AS ret, count(*) AS days
FROM daily GROUP BY 1, 2, 3
"""

EQUITY_DRAWDOWN_SQL = "WITH " + DAILY_CTE + """,
eq AS (SELECT sector, trial_id, date, product(1 + ret) OVER w AS equity FROM daily
       WINDOW w AS (PARTITION BY sector, trial_id ORDER BY date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT sector, trial_id, date, equity,
  equity / greatest(1.0, max(equity) OVER (PARTITION BY sector, trial_id ORDER BY date
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS drawdown
FROM eq
"""

ROLLING_PERFORMANCE_SQL = "WITH " + DAILY_CTE + "," + BENCHMARK_CTE + """,
p AS (SELECT *, CASE WHEN champion IS NOT NULL AND benchmark IS NOT NULL THEN champion END AS c,
        CASE WHEN champion IS NOT NULL AND benchmark IS NOT NULL THEN benchmark END AS b FROM series),
w AS (SELECT sector, date, count(c * b) OVER w AS pairs, stddev_samp(c) OVER w AS sd, avg(c) OVER w AS m,
        covar_samp(c, b) OVER w AS cov, var_samp(b) OVER w AS vb
      FROM p WINDOW w AS (PARTITION BY sector ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW))
SELECT sector, date,
  CASE WHEN pairs = 63 THEN sd * sqrt(252) END AS vol,
  CASE WHEN pairs = 63 AND sd <> 0 THEN m / sd * sqrt(252) END AS sharpe,
  CASE WHEN pairs = 63 AND vb <> 0 THEN cov / vb END AS beta
FROM w
"""

BENCHMARK_RELATIVE_SQL = "WITH " + DAILY_CTE + "," + BENCHMARK_CTE + """,
p AS (SELECT sector, CASE WHEN benchmark IS NOT NULL THEN champion END AS champion,
        CASE WHEN champion IS NOT NULL THEN benchmark END AS benchmark FROM series),
s AS (SELECT sector, count(champion) AS n, avg(champion) AS mc, avg(benchmark) AS mb,
        covar_samp(champion, benchmark) AS cov, var_samp(benchmark) AS vb, stddev_samp(champion) AS sc,
        stddev_samp(benchmark) AS sb, avg(champion - benchmark) AS ma, stddev_samp(champion - benchmark) AS sa
      FROM p GROUP BY 1),
t AS (SELECT *, CASE WHEN n >= 2 AND vb <> 0 THEN cov / vb END AS beta FROM s)
SELECT sector, n, (mc - beta * mb) * 252 AS alpha, beta,
  CASE WHEN n >= 2 AND sc * sb <> 0 THEN cov / (sc * sb) END AS corr,
  CASE WHEN n >= 2 AND sa <> 0 THEN ma / sa * sqrt(252) END AS info_ratio
FROM t
"""

YEARLY_RETURNS_SQL = "WITH " + DAILY_CTE + """
SELECT c.sector, b.trial_id, date_trunc('year', c.date)::DATE AS year, product(1 + c.ret) - 1 AS ret,
  count(*) AS days
FROM champ c JOIN best b USING (sector) GROUP BY 1, 2, 3
"""

DRAWDOWN_EPISODES_SQL = "WITH " + DAILY_CTE + """,
cd AS (SELECT d.sector, d.trial_id, d.date, d.ret FROM daily d JOIN best b USING (sector, trial_id)),
eq AS (SELECT *, product(1 + ret) OVER (PARTITION BY sector, trial_id ORDER BY date
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity FROM cd),
dd AS (SELECT *, equity / greatest(1.0, max(equity) OVER (PARTITION BY sector, trial_id ORDER BY date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 AS drawdown FROM eq),
tagged AS (
  SELECT *, sum(CASE WHEN drawdown < -1e-12 THEN 0 ELSE 1 END) OVER (PARTITION BY sector, trial_id ORDER BY date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peaks,
    lead(date) OVER (PARTITION BY sector, trial_id ORDER BY date) AS next_date
  FROM dd),
ep AS (
  SELECT sector, trial_id, peaks, min(date) AS start_date, arg_min(date, (drawdown, date)) AS trough_date,
    arg_max_null(next_date, date) AS recovery_date, min(drawdown) AS depth, count(*) AS days_under
  FROM tagged WHERE drawdown < -1e-12 GROUP BY 1, 2, 3)
SELECT sector, trial_id, row_number() OVER (PARTITION BY sector, trial_id ORDER BY start_date) AS episode,
  start_date, trough_date, recovery_date, depth, days_under, recovery_date IS NOT NULL AS recovered
FROM ep
"""
