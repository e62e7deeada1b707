"""Overfitting statistics: return moments, the expected maximum Sharpe of N
trials, the deflated Sharpe ratio and the probability of backtest overfitting.

References: Bailey and Lopez de Prado (2014), "The Deflated Sharpe Ratio";
Bailey, Borwein, Lopez de Prado and Zhu (2017), "The Probability of Backtest
Overfitting". All inputs are per (sector, trial, date) daily returns.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import ratio_or_zero
from tessera.functions.normal import norm_cdf, norm_ppf
from tessera.operators.trials import best_trial
from tessera.operators.validation import time_groups

EULER_GAMMA = 0.5772156649


def return_moments(daily: DataFrame) -> DataFrame:
    """Per (sector, trial): observations, population skewness and population
    excess kurtosis (both null for a flat series)."""
    return (daily.groupBy("sector", "trial_id")
            .agg(F.count("*").alias("n"), F.skewness("ret").alias("skew"),
                 F.kurtosis("ret").alias("kurt_excess"))
            .select("sector", "trial_id", "n",
                    F.when(~F.isnan("skew"), F.col("skew")).alias("skew"),
                    F.when(~F.isnan("kurt_excess"), F.col("kurt_excess")).alias("kurt_excess")))


def expected_max_sharpe(daily: DataFrame) -> DataFrame:
    """Best Sharpe expected by luck from N trials:
    ``sr0 = s * ((1-g) * ppf(1 - 1/N) + g * ppf(1 - 1/(N*e)))`` with s the
    standard deviation of the trials' sample Sharpes (1e-9 when 0); 0 when N = 1."""
    sharpes = (daily.groupBy("sector", "trial_id")
               .agg(F.avg("ret").alias("_m"), F.stddev_samp("ret").alias("_s"))
               .withColumn("sr", ratio_or_zero("_m", "_s")))
    per = (sharpes.groupBy("sector")
           .agg(F.count("*").alias("trials"), F.var_pop("sr").alias("var_sharpe")))
    s = F.when(F.col("var_sharpe") > 0, F.sqrt("var_sharpe")).otherwise(F.lit(1e-9))
    n = F.col("trials")
    z = ((1 - EULER_GAMMA) * norm_ppf(1 - 1 / n)
         + EULER_GAMMA * norm_ppf(1 - 1 / (n * math.e)))
    sr0 = F.when(n <= 1, F.lit(0.0)).otherwise(s * z)
    return per.withColumn("sr0", sr0).select("sector", "trials", "var_sharpe", "sr0")


def deflated_sharpe(daily: DataFrame, kurtosis: str = "raw") -> DataFrame:
    """Probability that each sector champion's Sharpe beats the expected
    maximum of its trials:
    ``cdf((SR - sr0) * sqrt(T-1) / sqrt(1 - skew*SR + (kurt-1)/4 * SR^2))``.

    The champion is the trial with the highest population Sharpe; SR uses the
    sample deviation. ``kurtosis="raw"`` (default) feeds raw kurtosis into the
    formula as published; ``"excess"`` feeds excess kurtosis instead. Null
    when the root's argument is not positive or T < 2.
    """
    champ = best_trial(daily).select("sector", "trial_id")
    stats = (daily.join(champ, ["sector", "trial_id"], "left_semi")
             .groupBy("sector", "trial_id")
             .agg(F.count("*").alias("T"), F.avg("ret").alias("_m"),
                  F.stddev_samp("ret").alias("_s"), F.skewness("ret").alias("_skew"),
                  F.kurtosis("ret").alias("_kex")))
    kurt = F.col("_kex") + 3 if kurtosis == "raw" else F.col("_kex")
    sr = ratio_or_zero("_m", "_s")
    stats = stats.withColumn("sharpe", sr).join(expected_max_sharpe(daily).select("sector", "sr0"), "sector")
    root = 1 - F.col("_skew") * F.col("sharpe") + (kurt - 1) / 4 * F.col("sharpe") * F.col("sharpe")
    z = (F.col("sharpe") - F.col("sr0")) * F.sqrt(F.col("T") - 1) / F.sqrt(root)
    dsr = F.when((root > 0) & (F.col("T") >= 2), norm_cdf(z))
    return stats.select("sector", "trial_id", "sharpe", "sr0", dsr.alias("dsr"))


def overfit_probability(daily: DataFrame, n_groups: int = 6) -> DataFrame:
    """Probability of backtest overfitting by combinatorially symmetric
    cross-validation.

    The sector's dates are cut into ``n_groups`` blocks. For every choice of
    half the blocks as in-sample, the trial with the best in-sample population
    Sharpe (lowest id on ties) gets ``k = 1 + #trials with a strictly lower
    out-of-sample Sharpe``; pbo is the share of choices with ``k/(N+1) <= 0.5``.
    Each daily row is exploded once per choice, tagged in- or out-of-sample.
    """
    combos = list(combinations(range(n_groups), n_groups // 2))
    groups = time_groups(daily.select("sector", "date"), n_groups)
    combo_arr = F.array(*[F.array(*[F.lit(g) for g in c]) for c in combos])
    rows = (daily.join(groups, ["sector", "date"])
            .select("sector", "trial_id", "ret", "group_id",
                    F.posexplode(combo_arr).alias("combo", "_is"))
            .withColumn("in_sample", F.array_contains("_is", F.col("group_id"))))
    sh = (rows.groupBy("sector", "combo", "trial_id")
          .agg(F.avg(F.when(F.col("in_sample"), F.col("ret"))).alias("_mi"),
               F.stddev_pop(F.when(F.col("in_sample"), F.col("ret"))).alias("_si"),
               F.avg(F.when(~F.col("in_sample"), F.col("ret"))).alias("_mo"),
               F.stddev_pop(F.when(~F.col("in_sample"), F.col("ret"))).alias("_so"))
          .select("sector", "combo", "trial_id", ratio_or_zero("_mi", "_si").alias("is_sr"),
                  ratio_or_zero("_mo", "_so").alias("oos_sr")))
    w = Window.partitionBy("sector", "combo").orderBy(F.desc("is_sr"), "trial_id")
    ranked = (sh.withColumn("_rk", F.row_number().over(w))
              .withColumn("_best_oos", F.first(F.when(F.col("_rk") == 1, F.col("oos_sr")), ignorenulls=True)
                          .over(Window.partitionBy("sector", "combo"))))
    per_combo = (ranked.groupBy("sector", "combo")
                 .agg(F.count("*").alias("_n"),
                      F.count_if(F.col("oos_sr") < F.col("_best_oos")).alias("_lower"))
                 .withColumn("_k", F.col("_lower") + 1))
    return (per_combo.groupBy("sector")
            .agg(F.count("*").alias("combinations"),
                 F.avg(F.when(F.col("_k") / (F.col("_n") + 1) <= 0.5, 1.0).otherwise(0.0)).alias("pbo")))
