"""Backtest returns of simple long signals and the Sharpe ratio."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import ratio_or_zero
from tessera.operators.features import by_ticker


def up_day_signal(ret_col: str = "ret"):
    """Stand-in rule used when no model is involved: buy after an up day."""
    return (F.col(ret_col) > 0).cast("int")


def to_signal(probability, threshold: float):
    """1 when the probability is strictly above the threshold; long only."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return F.when(p > threshold, 1).otherwise(0)


def with_stop_loss_returns(df: DataFrame, mult: float = 2.0, risk: float = 0.02,
                           signal: str = "signal") -> DataFrame:
    """Next-bar return of a risk-sized long position with an ATR stop, booked
    on the signal bar.

    With ``stop = close - mult*atr``, ``d = (close - stop)/close`` and ``size =
    min(risk/d, 1)`` (0 when d <= 0): ``strategy_ret = -d*size`` when the next
    low reaches the stop (a gap down still fills at the stop), else ``(next
    close/close - 1) * size``. Zero without a signal, a positive atr or a next
    bar. Expects ``close``, ``atr`` and the signal column; positions last one
    bar and carry no state, so leads over the ticker window are enough.
    """
    next_low = F.lead("low").over(by_ticker())
    next_close = F.lead("close").over(by_ticker())
    df = df.withColumn("_nlow", next_low).withColumn("_nclose", next_close)
    stop = F.col("close") - mult * F.col("atr")
    d = (F.col("close") - stop) / F.col("close")
    size = F.when(d > 0, F.least(F.lit(risk) / d, F.lit(1.0))).otherwise(F.lit(0.0))
    active = (F.col(signal) == 1) & (F.col("atr") > 0) & F.col("_nclose").isNotNull()
    stopped = F.col("_nlow") <= stop
    ret = F.when(stopped, -d * size).otherwise((F.col("_nclose") / F.col("close") - 1) * size)
    return (df.withColumn("strategy_ret", F.when(active, ret).otherwise(F.lit(0.0)))
            .withColumn("stopped", F.when(active, F.coalesce(stopped, F.lit(False))).otherwise(F.lit(False)))
            .drop("_nlow", "_nclose"))


def with_signal_returns(df: DataFrame, lead: int = 1, signal: str = "signal") -> DataFrame:
    """``strategy_ret = signal * ret`` of the bar ``lead`` rows ahead (0 when
    there is none). ``lead=0`` multiplies by the same bar's return, which a
    model trained on that bar has already seen."""
    future = F.col("ret") if lead == 0 else F.lead("ret", lead).over(by_ticker())
    ret = F.when(F.col(signal) == 1, F.coalesce(future, F.lit(0.0))).otherwise(F.lit(0.0))
    return df.withColumn("strategy_ret", ret.cast("double"))


def sharpe(mean_col, std_col):
    """mean / std, 0 when the deviation is 0 or undefined; not annualised."""
    return ratio_or_zero(mean_col, std_col)


def sharpe_by(df: DataFrame, keys, value: str, ddof: int = 0, name: str = "sharpe") -> DataFrame:
    """Sharpe ratio of ``value`` per group: population (ddof 0) or sample (1)."""
    std = F.stddev_pop(value) if ddof == 0 else F.stddev_samp(value)
    return (df.groupBy(*keys).agg(F.avg(value).alias("_m"), std.alias("_s"))
            .withColumn(name, sharpe("_m", "_s")).drop("_m", "_s"))
