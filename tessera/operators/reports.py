"""Performance report data: tearsheet figures, period returns, equity and
drawdown curves, rolling statistics and benchmark-relative measures.

Windows here run over one (sector, trial) daily series each, so their size is
bounded by the trading calendar, not by the number of tickers or rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import ratio_or_null, valid_number


def equity_drawdown(daily: DataFrame, keys=("sector", "trial_id")) -> DataFrame:
    """Growth of one unit and its distance below the running peak (which
    starts at 1), per series and date."""
    w = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    equity = F.product(1 + F.col("ret")).over(w)
    df = daily.withColumn("equity", equity)
    peak = F.greatest(F.lit(1.0), F.max("equity").over(w))
    return df.withColumn("drawdown", F.col("equity") / peak - 1).select(*keys, "date", "equity", "drawdown")


def drawdown_episodes(daily: DataFrame, keys=("sector", "trial_id"), tolerance: float = 1e-12) -> DataFrame:
    """Every drawdown of each series, the worst-drawdowns table of a tearsheet.

    An episode runs from the first date below the running peak to the last
    date before equity is back at a peak; ``recovery_date`` is that next peak
    date (null while still under water). Per episode: ``start_date``,
    ``trough_date`` (deepest date, earliest on ties), ``depth`` (the most
    negative drawdown), ``days_under`` (dates below the peak) and
    ``recovered``. Episodes are numbered from 1 in date order. A drawdown
    within ``tolerance`` of zero counts as at the peak, so rounding in the
    running product does not split or invent episodes.

    Each series is one window partition ordered by date, sharing the sort of
    the equity curve; the episodes are then one hash aggregation.
    """
    dd = equity_drawdown(daily, keys)
    w = Window.partitionBy(*keys).orderBy("date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    under = F.col("drawdown") < -tolerance
    tagged = (dd.withColumn("_peaks", F.sum(F.when(under, 0).otherwise(1)).over(running))
              .withColumn("_next", F.lead("date").over(w)))
    episodes = (tagged.where(under).groupBy(*keys, "_peaks")
                .agg(F.min("date").alias("start_date"),
                     F.min_by("date", F.struct("drawdown", "date")).alias("trough_date"),
                     F.max_by("_next", "date").alias("recovery_date"),
                     F.min("drawdown").alias("depth"),
                     F.count("*").alias("days_under")))
    number = F.row_number().over(Window.partitionBy(*keys).orderBy("start_date"))
    return episodes.select(*keys, number.alias("episode"), "start_date", "trough_date", "recovery_date",
                           "depth", "days_under", F.col("recovery_date").isNotNull().alias("recovered"))


def period_returns(daily: DataFrame, period: str = "month", keys=("sector", "trial_id")) -> DataFrame:
    """Compounded return and number of dates per calendar month or year."""
    return (daily.withColumn(period, F.trunc("date", period))
            .groupBy(*keys, period)
            .agg((F.product(1 + F.col("ret")) - 1).alias("ret"), F.count("*").alias("days"))
            .select(*keys, period, "ret", "days"))


def performance_summary(daily: DataFrame, periods: int = 252, key: str = "sector") -> DataFrame:
    """Tearsheet figures of one daily series per ``key``: total return, CAGR,
    annualised volatility, Sharpe and Sortino, maximum drawdown, Calmar, win
    rate and the 5% historical value at risk (linear interpolation)."""
    dd = equity_drawdown(daily.select(key, "date", "ret"), keys=(key,))
    mdd = dd.groupBy(key).agg(F.min("drawdown").alias("max_drawdown"))
    root = math.sqrt(periods)
    stats = (daily.groupBy(key)
             .agg(F.count("*").alias("_n"),
                  (F.product(1 + F.col("ret")) - 1).alias("total_return"),
                  F.avg("ret").alias("_m"), F.stddev_samp("ret").alias("_s"),
                  F.sqrt(F.avg(F.pow(F.least(F.col("ret"), F.lit(0.0)), 2))).alias("_down"),
                  F.count_if(F.col("ret") > 0).alias("_wins"),
                  F.count_if(F.col("ret") != 0).alias("_trades"),
                  F.percentile("ret", 0.05).alias("var95")))
    cagr = F.pow(1 + F.col("total_return"), F.lit(float(periods)) / F.col("_n")) - 1
    return (stats.join(mdd, key)
            .withColumn("cagr", cagr)
            .select(key, "total_return", "cagr",
                    (F.col("_s") * root).alias("volatility"),
                    (ratio_or_null("_m", "_s") * root).alias("sharpe"),
                    (ratio_or_null("_m", "_down") * root).alias("sortino"),
                    "max_drawdown",
                    ratio_or_null("cagr", F.abs(F.col("max_drawdown"))).alias("calmar"),
                    ratio_or_null("_wins", "_trades").alias("win_rate"),
                    "var95"))


def rolling_performance(series: DataFrame, n: int = 63, periods: int = 252) -> DataFrame:
    """Trailing ``n``-row volatility, Sharpe and beta of ``champion`` against
    ``benchmark`` per sector; null until the window holds n complete pairs."""
    w = Window.partitionBy("sector").orderBy("date").rowsBetween(-(n - 1), Window.currentRow)
    both = F.col("champion").isNotNull() & F.col("benchmark").isNotNull()
    c = F.when(both, F.col("champion"))
    b = F.when(both, F.col("benchmark"))
    df = (series.withColumn("_pairs", F.count(F.when(both, 1)).over(w))
          .withColumn("_sd", F.stddev_samp(c).over(w))
          .withColumn("_m", F.avg(c).over(w))
          .withColumn("_cov", F.covar_samp(c, b).over(w))
          .withColumn("_vb", F.var_samp(b).over(w)))
    full = F.col("_pairs") == n
    root = math.sqrt(periods)
    return df.select("sector", "date",
                     F.when(full, F.col("_sd") * root).alias("vol"),
                     F.when(full, ratio_or_null("_m", "_sd") * root).alias("sharpe"),
                     F.when(full, ratio_or_null("_cov", "_vb")).alias("beta"))


def benchmark_relative(series: DataFrame, periods: int = 252) -> DataFrame:
    """Alpha, beta, Pearson correlation and information ratio of ``champion``
    against ``benchmark`` per sector, over the ``n`` dates where both exist; a
    sector without such a date keeps its row, with nulls."""
    both = F.col("champion").isNotNull() & F.col("benchmark").isNotNull()
    pairs = series.select("sector", F.when(both, F.col("champion")).alias("champion"),
                          F.when(both, F.col("benchmark")).alias("benchmark"))
    stats = (pairs.groupBy("sector")
             .agg(F.count("champion").alias("n"), F.avg("champion").alias("_mc"), F.avg("benchmark").alias("_mb"),
                  F.covar_samp("champion", "benchmark").alias("_cov"),
                  F.var_samp("benchmark").alias("_vb"), F.stddev_samp("champion").alias("_sc"),
                  F.stddev_samp("benchmark").alias("_sb"),
                  F.avg(F.col("champion") - F.col("benchmark")).alias("_ma"),
                  F.stddev_samp(F.col("champion") - F.col("benchmark")).alias("_sa")))
    beta = ratio_or_null("_cov", "_vb")
    stats = stats.withColumn("beta", F.when(F.col("n") >= 2, beta))
    return stats.select("sector", "n",
                        ((F.col("_mc") - F.col("beta") * F.col("_mb")) * periods).alias("alpha"),
                        "beta",
                        F.when(F.col("n") >= 2, ratio_or_null("_cov", F.col("_sc") * F.col("_sb"))).alias("corr"),
                        F.when(F.col("n") >= 2, ratio_or_null("_ma", "_sa") * math.sqrt(periods)).alias("info_ratio"))


def approx_return_quantiles(returns: DataFrame, probs=(0.01, 0.05, 0.5, 0.95, 0.99),
                            accuracy: int = 10_000, key: str = "sector") -> DataFrame:
    """Approximate quantiles of ``ret_raw`` per group with Greenwald-Khanna
    sketches that merge map-side; rank error at most ``n / accuracy``."""
    q = F.percentile_approx("ret_raw", list(probs), accuracy)
    names = [f"q{int(round(p * 100)):02d}" for p in probs]
    df = returns.where(F.col("ret_raw").isNotNull()).groupBy(key).agg(F.count("*").alias("n"), q.alias("_q"))
    return df.select(key, "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def spearman_by(df: DataFrame, keys, x: str, y: str, min_pairs: int = 3) -> DataFrame:
    """Spearman rank correlation of ``x`` and ``y`` per group: the Pearson
    correlation of their ranks, tied values sharing the mean of their
    positions. Null below ``min_pairs`` pairs or when a side is constant.

    The ranks are windows partitioned by the group keys, so they reuse the
    one shuffle on those keys; only (group, value) sorts are added.
    """
    keys = list(keys)
    pairs = df.where(valid_number(x) & valid_number(y))

    def mean_rank(c):
        first = F.rank().over(Window.partitionBy(*keys).orderBy(c))
        ties = F.count("*").over(Window.partitionBy(*keys, c))
        return first + (ties - 1) / 2

    ranked = pairs.withColumn("_rx", mean_rank(x)).withColumn("_ry", mean_rank(y))
    stats = (ranked.groupBy(*keys)
             .agg(F.count("*").alias("pairs"), F.covar_samp("_rx", "_ry").alias("_cov"),
                  F.stddev_samp("_rx").alias("_sx"), F.stddev_samp("_ry").alias("_sy")))
    rho = F.when(F.col("pairs") >= min_pairs, ratio_or_null("_cov", F.col("_sx") * F.col("_sy")))
    return stats.select(*keys, "pairs", rho.alias("ic"))
