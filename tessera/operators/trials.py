"""Out-of-sample trial returns: daily series, Sharpe ratios, the winning trial
and its benchmark.

A trial's rows cover every ticker and every cross-validation path of its
sector, so each (trial, ticker, date) occurs five times. All statistics are
taken on the daily series: the mean return over a (sector, trial, date)'s
rows, one row per date. That reduction is an aggregation with map-side
combining; everything after it works on (sector, trial, date) rows, whose
count is bounded by sectors x trials x trading days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import ratio_or_zero


def daily_trial_returns(trials: DataFrame) -> DataFrame:
    """Mean return per (sector, trial_id, date)."""
    return trials.groupBy("sector", "trial_id", "date").agg(F.avg("ret").alias("ret"))


def trial_sharpes(daily: DataFrame) -> DataFrame:
    """Per (sector, trial): days, mean return, population and sample Sharpe."""
    return (daily.groupBy("sector", "trial_id")
            .agg(F.count("*").alias("days"), F.avg("ret").alias("mean_ret"),
                 F.stddev_pop("ret").alias("_sp"), F.stddev_samp("ret").alias("_ss"))
            .select("sector", "trial_id", "days", "mean_ret",
                    ratio_or_zero("mean_ret", "_sp").alias("sharpe_pop"),
                    ratio_or_zero("mean_ret", "_ss").alias("sharpe_samp")))


def best_trial(daily: DataFrame) -> DataFrame:
    """Highest population Sharpe per sector; the lowest trial id wins a tie."""
    s = trial_sharpes(daily).select("sector", "trial_id", F.col("sharpe_pop").alias("sharpe"))
    w = Window.partitionBy("sector").orderBy(F.desc("sharpe"), "trial_id")
    return s.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").drop("_rk")


def champion_daily(daily: DataFrame) -> DataFrame:
    """The winning trial's daily returns: (sector, trial_id, date, ret)."""
    return daily.join(best_trial(daily).select("sector", "trial_id"), ["sector", "trial_id"], "left_semi")


def sector_benchmark(trials: DataFrame, returns: DataFrame) -> DataFrame:
    """Equal-weight benchmark per (sector, date): mean one-bar return of the
    sector's tickers in the trial table that have a return that day.

    ``returns`` holds (ticker, date, ret_raw) over clean bars. The ticker list
    per sector is small and distinct, so the join multiplies nothing.
    """
    members = trials.select("sector", "ticker").distinct()
    r = returns.select("ticker", "date", "ret_raw")
    return (members.join(r, "ticker", "inner").groupBy("sector", "date")
            .agg(F.avg("ret_raw").alias("benchmark")))


def champion_series(trials: DataFrame, returns: DataFrame) -> DataFrame:
    """Champion daily return beside the sector's equal-weight benchmark."""
    champ = champion_daily(daily_trial_returns(trials)).select("sector", "date", F.col("ret").alias("champion"))
    return (champ.join(sector_benchmark(trials, returns), ["sector", "date"], "left")
            .select("sector", "date", "champion", "benchmark"))


def returns_matrix(daily: DataFrame, trial_ids=(0, 1, 2, 3)) -> DataFrame:
    """One row per (sector, date), one ``trial_<i>`` column per trial."""
    wide = daily.groupBy("sector", "date").pivot("trial_id", list(trial_ids)).agg(F.first("ret"))
    return wide.select("sector", "date", *[F.col(str(i)).alias(f"trial_{i}") for i in trial_ids])


def unpivot_matrix(wide: DataFrame, trial_ids=(0, 1, 2, 3)) -> DataFrame:
    """Back from the wide matrix to (sector, date, trial_id, ret)."""
    cols = [f"trial_{i}" for i in trial_ids]
    long = wide.unpivot(["sector", "date"], cols, "trial", "ret").where(F.col("ret").isNotNull())
    return long.select("sector", "date", F.regexp_extract("trial", r"(\d+)$", 1).cast("int").alias("trial_id"), "ret")


def trial_sectors(trials: DataFrame) -> DataFrame:
    """Sectors ready for evaluation: complete split coverage and at least two trials."""
    return (trials.groupBy("sector")
            .agg(F.count_distinct("trial_id").alias("trials"),
                 F.count_distinct("split_id").alias("splits"),
                 F.count_distinct("path_id").alias("paths"),
                 F.count_distinct("ticker").alias("tickers"),
                 F.count_distinct("date").alias("days"))
            .withColumn("ready", (F.col("trials") >= 2) & (F.col("splits") == 15)))


def business_dates(series: DataFrame, end, keys=("sector", "trial_id")) -> DataFrame:
    """Give an undated series (``keys``, ``k`` = 1..n, ``ret``) consecutive
    Monday-to-Friday dates ending on the last weekday on or before ``end``.

    Row k is ``n - k`` weekdays before that anchor; the date comes from
    weekday arithmetic, not from walking a calendar. Holidays are ignored.
    """
    end = F.lit(end).cast("date")
    dow = F.dayofweek(end)  # 1 = Sunday .. 7 = Saturday
    anchor = F.when(dow == 1, F.date_sub(end, 2)).when(dow == 7, F.date_sub(end, 1)).otherwise(end)
    n = F.max("k").over(Window.partitionBy(*keys))
    back = n - F.col("k")
    a = F.weekday(anchor)  # Monday = 0 .. Friday = 4
    # Going back past the anchor week's Monday crosses one weekend per 5 weekdays.
    weekends = F.when(back > a, F.floor((back - a - 1) / 5) + 1).otherwise(F.lit(0))
    shift = (back + 2 * weekends).cast("int")
    return series.withColumn("date", F.date_sub(anchor, shift)).select(*keys, "k", "date", "ret")
