"""Research questions answered straight from bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import valid_number, valid_price
from tessera.operators import features as ft
from tessera.operators.backtest import sharpe, up_day_signal, with_stop_loss_returns
from tessera.operators.bars import clean_bars, latest_bars
from tessera.operators.regimes import regime_performance as performance_by_regime
from tessera.operators.universe import attach_sector, load_universe
from tessera.plans.bar_features import AMIHUD_ILLIQUIDITY_SQL, AVERAGE_TRUE_RANGE_SQL, CLEAN_BARS_CTE, ROLL_SPREAD_SQL, STOP_LOSS_RETURNS_SQL
from tessera.plans.universe import UNIVERSE_CTE
from tessera.sources.tables import Tables

#: Dollars traded per signal in :func:`strategy_capacity`.
CAPITALS = [10_000, 100_000, 1_000_000, 10_000_000, 100_000_000]


def sector_stop_sharpe(spark: SparkSession, root: str, mult: float = 2.0, risk: float = 0.02,
                       warmup: int = 20) -> DataFrame:
    """Which sector pays best for risk when buying after an up day with an ATR
    stop and fixed-fraction risk sizing?

    Per ticker: returns, Wilder ATR, the up-day signal and the stopped next-bar
    return; bars before the ``warmup``-th are dropped (the twenty-bar volume
    window is not yet full). Per sector: rows, signals, stops hit and the
    population Sharpe ratio of the returns.
    """
    t = Tables(spark, root)
    usable = valid_number("high") & valid_number("low") & valid_price("close")
    bars = attach_sector(latest_bars(t.bars).where(usable), load_universe(t.constituents))
    df = ft.with_atr(ft.with_bar_number(bars)).withColumn("signal", up_day_signal())
    df = with_stop_loss_returns(df, mult, risk).where(F.col("bar_no") >= warmup)
    return (df.groupBy("sector")
            .agg(F.count("*").alias("rows"),
                 F.count_if(F.col("signal") == 1).alias("signals"),
                 F.count_if("stopped").alias("stops"),
                 F.avg("strategy_ret").alias("_m"),
                 F.stddev_pop("strategy_ret").alias("_s"))
            .select("sector", "rows", "signals", "stops", sharpe("_m", "_s").alias("sharpe")))


def approx_return_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1/5/50/95/99% one-bar return quantiles per sector."""
    from tessera.operators.reports import approx_return_quantiles as quantiles
    t = Tables(spark, root)
    bars = t.bars.select("ticker", "date", "close", "received_at")
    clean = latest_bars(bars).where(valid_price("close"))
    rets = attach_sector(ft.with_returns(clean), load_universe(t.constituents))
    return quantiles(rets, accuracy=accuracy)


def regime_performance(spark: SparkSession, root: str, mult: float = 2.0, risk: float = 0.02) -> DataFrame:
    """What the stop-loss strategy earns in each of a sector's three hidden regimes."""
    t = Tables(spark, root)
    df = ft.with_atr(clean_bars(t.bars)).withColumn("signal", up_day_signal())
    bars = attach_sector(with_stop_loss_returns(df, mult, risk), load_universe(t.constituents)).where("ret_raw is not null")
    return performance_by_regime(bars.groupBy("sector", "date").agg(F.avg("ret").alias("ret"), F.avg("strategy_ret").alias("strategy_ret")))


# Expected-result SQL (DuckDB dialect) used by the test-suite.

UNIVERSE_CTE = """
universe AS (
  SELECT replace(symbol, '.', '-') AS ticker, arg_max(gics_sector, row_no) AS sector
  FROM constituents WHERE symbol IS NOT NULL AND gics_sector IS NOT NULL GROUP BY 1)
"""


def _feature_sql():
    from tessera.plans.bar_features import TRUE_RANGE_CTE
    return TRUE_RANGE_CTE


SECTOR_STOP_SHARPE_SQL = "WITH RECURSIVE " + _feature_sql() + "," + UNIVERSE_CTE + """,
x AS (
  SELECT u.sector, a.n, a.close, a.atr,
    CASE WHEN a.close / a.pc - 1 > 0 THEN 1 ELSE 0 END AS signal,
    lead(a.low) OVER w AS nlow, lead(a.close) OVER w AS nclose,
    a.close - 2 * a.atr AS stop, (a.close - (a.close - 2 * a.atr)) / a.close AS d
  FROM atrs a JOIN universe u USING (ticker) WINDOW w AS (PARTITION BY a.ticker ORDER BY a.date)),
y AS (SELECT *, CASE WHEN d > 0 THEN least(0.02 / d, 1.0) ELSE 0.0 END AS size,
        signal = 1 AND atr > 0 AND nclose IS NOT NULL AS active FROM x WHERE n >= 20),
z AS (SELECT sector, signal,
        CASE WHEN active THEN CASE WHEN nlow <= stop THEN -d * size ELSE (nclose / close - 1) * size END
             ELSE 0.0 END AS r,
        active AND nlow <= stop AS stopped FROM y)
SELECT sector, count(*) AS rows, count(*) FILTER (WHERE signal = 1) AS signals,
  count(*) FILTER (WHERE stopped) AS stops,
  CASE WHEN coalesce(stddev_pop(r), 0) = 0 THEN 0.0 ELSE avg(r) / stddev_pop(r) END AS sharpe
FROM z GROUP BY sector
"""


def strategy_capacity(spark: SparkSession, root: str, mult: float = 2.0, risk: float = 0.02) -> DataFrame:
    """What spread and price impact leave of each sector's stop-loss return as the traded
    capital grows. Buying and selling each cost half the spread and move the price by the
    ticker's illiquidity; the impact grows with the capital, so each trade is read once."""
    t = Tables(spark, root)
    bars = attach_sector(clean_bars(t.bars), load_universe(t.constituents))
    df = ft.with_amihud(ft.with_roll_spread(ft.with_atr(bars))).withColumn("signal", up_day_signal())
    df = with_stop_loss_returns(df, mult, risk).withColumn("has_next", F.lead("close").over(ft.by_ticker()).isNotNull())
    trades = df.where("signal = 1 and atr > 0 and has_next and roll_spread is not null and amihud_illiq is not null")
    size = F.least(risk * F.col("close") / (mult * F.col("atr")), F.lit(1.0))
    sectors = trades.groupBy("sector").agg(F.count("*").alias("trades"), F.avg("strategy_ret").alias("gross_return"), F.avg(size * F.col("roll_spread") / F.col("close")).alias("spread"),
                                           F.avg(2 * F.col("amihud_illiq") * size * size).alias("impact"))
    each = sectors.withColumn("capital", F.explode(F.lit(CAPITALS).cast("array<long>"))).withColumn("cost", F.col("spread") + F.col("impact") * F.col("capital"))
    return each.select("sector", "capital", "trades", "gross_return", "cost", (F.col("gross_return") - F.col("cost")).alias("net_return"))


STRATEGY_CAPACITY_SQL = "WITH " + CLEAN_BARS_CTE + "," + UNIVERSE_CTE + f""",
returns AS ({STOP_LOSS_RETURNS_SQL}), ranges AS ({AVERAGE_TRUE_RANGE_SQL}), spreads AS ({ROLL_SPREAD_SQL}), impacts AS ({AMIHUD_ILLIQUIDITY_SQL}),
lasts AS (SELECT ticker, max(date) AS last FROM clean GROUP BY 1),
trades AS (
  SELECT sector, strategy_ret, roll_spread / close AS spread, amihud_illiq, least(0.02 * close / (2 * atr), 1) AS size
  FROM clean JOIN universe USING (ticker) JOIN returns USING (ticker, date) JOIN ranges USING (ticker, date)
  JOIN spreads USING (ticker, date) JOIN impacts USING (ticker, date) JOIN lasts USING (ticker)
  WHERE signal = 1 AND atr > 0 AND date < last AND roll_spread IS NOT NULL AND amihud_illiq IS NOT NULL)
SELECT sector, capital, count(*) AS trades, avg(strategy_ret) AS gross_return, avg(size * (spread + 2 * amihud_illiq * size * capital)) AS cost,
  avg(strategy_ret) - avg(size * (spread + 2 * amihud_illiq * size * capital)) AS net_return
FROM trades CROSS JOIN (SELECT unnest({CAPITALS}) AS capital) GROUP BY 1, 2
"""
