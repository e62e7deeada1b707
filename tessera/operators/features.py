"""Per-ticker time-series features and labels over clean bars.

Every function takes clean bars (one row per ticker and date, see
:mod:`tessera.operators.bars`) and adds columns computed over the ticker's
history in date order. All windows share ``partitionBy("ticker")
.orderBy("date")``, so Spark evaluates them after one shuffle and one sort;
trailing and forward frames, lags and leads all run inside the JVM.

Warm-up convention: a window is null until it is full. Bar 1 has no previous
close, so its return is 0 in ``ret`` and null in ``ret_raw``; windows over
returns never count it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

def by_ticker():
    """The per-ticker window in date order shared by all bar features."""
    return Window.partitionBy("ticker").orderBy("date")


def _trailing(n: int):
    return by_ticker().rowsBetween(-(n - 1), Window.currentRow)


def _forward(n: int):
    return by_ticker().rowsBetween(1, n)


def with_bar_number(df: DataFrame) -> DataFrame:
    """``bar_no``: 1-based position of the bar in its ticker's history."""
    if "bar_no" in df.columns:
        return df
    return df.withColumn("bar_no", F.row_number().over(by_ticker()))


def with_returns(df: DataFrame) -> DataFrame:
    """``prev_close``, ``ret_raw`` (null on bar 1) and ``ret`` (0 on bar 1):
    one-bar close-to-close return; the previous bar is the previous row."""
    if "ret" in df.columns:
        return df
    prev = F.lag("close").over(by_ticker())
    return (df.withColumn("prev_close", prev)
            .withColumn("ret_raw", F.col("close") / F.col("prev_close") - 1)
            .withColumn("ret", F.coalesce(F.col("ret_raw"), F.lit(0.0))))


def with_true_range(df: DataFrame) -> DataFrame:
    """``tr = max(high - low, |high - prev close|, |low - prev close|)``, null on bar 1."""
    df = with_returns(df)
    if "tr" in df.columns:
        return df
    h, low, pc = F.col("high"), F.col("low"), F.col("prev_close")
    tr = F.when(pc.isNotNull(), F.greatest(h - low, F.abs(h - pc), F.abs(low - pc)))
    return df.withColumn("tr", tr)


def wilder_epoch(period: int) -> int:
    """Length of the rescaling epochs used by :func:`with_atr`.

    Chosen so that ``q ** -epoch`` stays near 1e100 (far from overflow) while
    ``q ** epoch`` is near 1e-100, far below double precision.
    """
    q = (period - 1) / period
    return max(1, int(230.0 / -math.log(q)))


def with_atr(df: DataFrame, period: int = 14, column: str = "atr") -> DataFrame:
    """Wilder's average true range.

    ATR is null on bars 1..period; on bar period+1 it is the mean of the TRs
    of bars 2..period+1; afterwards ``atr = ((period-1) * previous + tr) / period``.

    The recursion is a geometric running sum: with ``q = (period-1)/period``,
    ``atr[i] = sum_j q^(i-j) x[j]`` where ``x`` is the seed on bar period+1 and
    ``tr / period`` afterwards. It is evaluated as ``q^o * running_sum(x[j] *
    q^-o_j)`` inside epochs of :func:`wilder_epoch` bars, so the scale factors
    never overflow. Each epoch adds ``q^(o+1)`` times the value at the end of
    the previous epoch; contributions from two epochs back are below 1e-100 of
    the result and vanish in double precision. Everything stays in window
    aggregates: no per-row Python, no per-ticker loop.
    """
    if period < 2:
        raise ValueError("ATR period must be at least 2")
    df = with_bar_number(with_true_range(df))
    seed = F.avg("tr").over(_trailing(period))
    return with_recursive_average(df, "tr", F.col("bar_no") - (period + 1), seed, period, column)


def with_recursive_average(df: DataFrame, value: str, k: Column, seed: Column, period: int, column: str) -> DataFrame:
    """``seed`` on the bar with ``k`` = 0, then ``((period-1) * previous + value) /
    period`` on the bars with ``k`` = 1, 2, ... in date order; null before."""
    q = (period - 1) / period
    epoch_len = wilder_epoch(period)
    x = F.when(k == 0, seed).when(k > 0, F.col(value) / period)
    df = (df.withColumn("_atr_x", x)
          .withColumn("_atr_epoch", F.when(k >= 0, F.floor(k / epoch_len)))
          .withColumn("_atr_off", F.when(k >= 0, k % epoch_len)))
    in_epoch = Window.partitionBy("ticker", "_atr_epoch").orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    scaled = F.col("_atr_x") * F.pow(F.lit(q), -F.col("_atr_off"))
    df = df.withColumn("_atr_local", F.pow(F.lit(q), F.col("_atr_off")) * F.sum(scaled).over(in_epoch))
    prior = by_ticker().rowsBetween(Window.unboundedPreceding, -1)
    carry = F.last(F.when(F.col("_atr_off") == epoch_len - 1, F.col("_atr_local")), ignorenulls=True).over(prior)
    average = F.when(k >= 0, F.col("_atr_local")
                     + F.coalesce(F.pow(F.lit(q), F.col("_atr_off") + 1) * carry, F.lit(0.0)))
    return df.withColumn(column, average).drop("_atr_x", "_atr_epoch", "_atr_off", "_atr_local")


def with_average_volume(df: DataFrame, n: int = 20, column: str = "adv_20") -> DataFrame:
    """Mean share volume of the bar and the n-1 before it; null unless all n
    bars exist and have a volume (zero counts as 0)."""
    w = _trailing(n)
    return df.withColumn(column, F.when(F.count("volume").over(w) == n, F.avg("volume").over(w)))


def with_roll_spread(df: DataFrame, n: int = 20, column: str = "roll_spread") -> DataFrame:
    """Roll (1984) implied spread ``2 * sqrt(max(0, -cov(dp[t], dp[t-1])))``
    over the n most recent change pairs, in price units; null until n complete
    pairs exist (bar n+2)."""
    dp = F.col("close") - F.lag("close", 1).over(by_ticker())
    dp_prev = F.lag("close", 1).over(by_ticker()) - F.lag("close", 2).over(by_ticker())
    df = df.withColumn("_dp", dp).withColumn("_dp_prev", dp_prev)
    w = _trailing(n)
    pairs = F.count(F.when(F.col("_dp").isNotNull() & F.col("_dp_prev").isNotNull(), 1)).over(w)
    cov = F.covar_samp("_dp", "_dp_prev").over(w)
    spread = F.when(pairs == n, 2 * F.sqrt(F.greatest(F.lit(0.0), -cov)))
    return df.withColumn(column, spread).drop("_dp", "_dp_prev")


def with_amihud(df: DataFrame, n: int = 20, column: str = "amihud_illiq") -> DataFrame:
    """Amihud (2002) illiquidity: mean of ``|ret| / (close * volume)`` over the
    bar and the n-1 before it, skipping null or zero volume. Needs n bars with
    a return (from bar n+1); null when no bar qualifies. Unscaled."""
    df = with_bar_number(with_returns(df))
    term = F.when((F.col("volume") > 0) & F.col("ret_raw").isNotNull(),
                  F.abs(F.col("ret_raw")) / (F.col("close") * F.col("volume")))
    value = F.when(F.col("bar_no") >= n + 1, F.avg(term).over(_trailing(n)))
    return df.withColumn(column, value)


def with_crash_risk(df: DataFrame, n: int = 60) -> DataFrame:
    """Crash-risk measures of Chen, Hong and Stein (2001) over the bar and the
    n-1 before it, all with a return (from bar n+1). Windows added after these
    columns shuffle and sort the rows again, so add them last.

    ``ncskew = -g * sqrt(n(n-1)) / (n-2)`` with g the population skewness, null
    for a flat window. ``duvol = ln((n_up-1) * SS_down / ((n_down-1) * SS_up))``
    with up/down meaning above / at-or-below the window mean and SS the summed
    squared deviations from it; null when a side has fewer than 2 values or
    SS_up is 0.
    """
    df = with_bar_number(with_returns(df))
    # A column of its own: written twice into one expression, the list is gathered twice.
    df = df.withColumn("_returns", F.collect_list("ret_raw").over(_trailing(n)))
    full = (F.col("bar_no") >= n + 1) & (F.size("_returns") == n)
    df = df.withColumn("_cr", _crash_measures(F.when(full, F.col("_returns"))))
    return df.withColumns({"ncskew": F.col("_cr")["ncskew"], "duvol": F.log(F.col("_cr")["ratio"])}).drop("_cr", "_returns")


@F.arrow_udf(StructType([StructField("ncskew", DoubleType()), StructField("ratio", DoubleType())]))
def _crash_measures(windows: pa.Array) -> pa.Array:
    """``ncskew`` and the ratio whose logarithm is ``duvol``, of equally long lists of
    returns, many lists at once. Sums run in date order."""
    known = windows.is_valid().to_numpy(zero_copy_only=False)
    measures = np.full((2, len(windows)), np.nan)
    if known.any():
        x = np.ascontiguousarray(windows.flatten().to_numpy(zero_copy_only=False).reshape(known.sum(), -1).T)
        n, mean, m2, m3, total = len(x), 0.0, 0.0, 0.0, 0.0
        for i, value in enumerate(x, start=1):  # running moments: a flat window's are exactly 0
            delta = value - mean
            part = delta / i
            mean, m2 = mean + part, m2 + delta * (delta - part)
            m3 = m3 - 3 * part * m2 + delta * (delta * delta - part * part)
            total = total + value
        n_up, ss_up, ss_down = 0, 0.0, 0.0
        for value in x:
            off = value - total / n
            up, square = off > 0, off * off
            n_up, ss_up, ss_down = n_up + up, ss_up + np.where(up, square, 0), ss_down + np.where(up, 0, square)
        with np.errstate(divide="ignore", invalid="ignore"):
            skewness = math.sqrt(n) * m3 / np.sqrt(m2 * m2 * m2)
            ratio = ((n_up - 1) * ss_down) / ((n - n_up - 1) * ss_up)
            both = (n_up >= 2) & (n - n_up >= 2) & (ss_up > 0) & (ratio > 0)
            measures[:, known] = -skewness * math.sqrt(n * (n - 1)) / (n - 2), np.where(both, ratio, np.nan)
    return pa.StructArray.from_arrays([pa.array(m, mask=np.isnan(m)) for m in measures], ["ncskew", "ratio"])


def with_barrier_label(df: DataFrame, mult: float = 2.0, horizon: int = 20,
                       column: str = "target_label") -> DataFrame:
    """Friction-adjusted triple-barrier label (Lopez de Prado 2018, ch. 3).

    ``cost = roll_spread * sqrt(adv_20 / volume)``, ``upper = close + mult*atr
    + cost``, ``lower = close - mult*atr``. Over the next ``horizon`` bars the
    label is 1 when a high reaches ``upper`` on an earlier bar than every low
    that reaches ``lower`` (a bar touching both counts as lower first), else 0.
    ``label_end_date`` is the date of the last bar of the horizon. Both are
    null without atr, cost, a positive volume or ``horizon`` future bars.
    Expects ``atr``, ``roll_spread`` and ``adv_20`` columns.
    """
    fw = _forward(horizon)
    cost = F.col("roll_spread") * F.sqrt(F.col("adv_20") / F.col("volume"))
    df = (df.withColumn("_cost", F.when(F.col("volume") > 0, cost))
          .withColumn("_upper", F.col("close") + mult * F.col("atr") + F.col("_cost"))
          .withColumn("_lower", F.col("close") - mult * F.col("atr"))
          .withColumn("_highs", F.collect_list("high").over(fw))
          .withColumn("_lows", F.collect_list("low").over(fw))
          .withColumn("_end", F.lead("date", horizon).over(by_ticker())))
    up, lo = F.col("_upper"), F.col("_lower")
    first_up = F.array_min(F.transform("_highs", lambda h, i: F.when(h >= up, i)))
    first_dn = F.array_min(F.transform("_lows", lambda x, i: F.when(x <= lo, i)))
    valid = (F.col("atr").isNotNull() & F.col("_cost").isNotNull()
             & (F.size("_highs") == horizon) & (F.size("_lows") == horizon))
    hit = first_up.isNotNull() & (first_dn.isNull() | (first_up < first_dn))
    label = F.when(valid, F.when(hit, 1).otherwise(0)).cast("int")
    return (df.withColumn(column, label)
            .withColumn("label_end_date", F.when(valid, F.col("_end")))
            .drop("_cost", "_upper", "_lower", "_highs", "_lows", "_end"))


def with_option_label(df: DataFrame, horizon: int = 21, premium_factor: float = 0.4,
                      gain: float = 1.5, column: str = "option_target_label") -> DataFrame:
    """Option-mode label: 1 when the highest close of the next ``horizon`` bars
    exceeds today's close by at least ``gain`` premiums, with ``premium =
    premium_factor * atr * sqrt(horizon)`` (after Brenner and Subrahmanyam
    1988); null without atr or ``horizon`` future bars. Expects ``atr``."""
    fw = _forward(horizon)
    best = F.max("close").over(fw)
    ahead = F.count("close").over(fw)
    premium = premium_factor * F.col("atr") * math.sqrt(horizon)
    label = F.when(F.col("atr").isNotNull() & (ahead == horizon),
                   F.when(best - F.col("close") >= gain * premium, 1).otherwise(0)).cast("int")
    return df.withColumn(column, label)


def with_all_features(df: DataFrame, settings=None) -> DataFrame:
    """Returns, ATR, average volume, Roll spread, Amihud, crash risk and both
    labels on clean bars. Unused columns are pruned by the optimizer, so a
    query selecting a few of them pays only for those windows."""
    from tessera.settings import DEFAULT
    s = settings or DEFAULT
    df = with_returns(with_bar_number(df))
    df = with_atr(df, s.atr_period)
    df = with_average_volume(df, s.volume_window)
    df = with_roll_spread(df, s.spread_window)
    df = with_amihud(df, s.volume_window)
    df = with_barrier_label(df, s.barrier_multiplier, s.barrier_horizon)
    df = with_option_label(df, s.option_horizon, s.option_premium_factor, s.option_gain)
    return with_crash_risk(df, s.crash_window)


def with_up_share(df: DataFrame, n: int = 20, column: str = "up_share") -> DataFrame:
    """Share of up days among the last ``n`` returns, null until n returns
    exist. A transparent stand-in score in [0, 1] when no model is in use."""
    df = with_bar_number(with_returns(df))
    value = F.when(F.col("bar_no") >= n + 1, F.avg((F.col("ret_raw") > 0).cast("double")).over(_trailing(n)))
    return df.withColumn(column, value)
