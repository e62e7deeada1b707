"""The feature table: one row per ticker and date with every model input and
the training label, written by sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import valid_number
from tessera.operators import features as ft
from tessera.operators.bars import clean_bars
from tessera.operators.universe import attach_sector
from tessera.settings import DEFAULT, Settings

# Columns that describe a row rather than predict its label.
METADATA_COLUMNS = ["ticker", "sector", "date", "open", "high", "low", "close", "volume",
                    "next_ret", "target_label", "option_target_label", "label_end_date"]

# Model inputs, in order.
FEATURE_COLUMNS = ["ret", "atr", "adv_20", "roll_spread", "amihud_illiq", "ncskew", "duvol",
                   "sentiment_score"]


def label_column(settings: Settings = DEFAULT) -> str:
    return "target_label" if settings.label_mode == "STANDARD" else "option_target_label"


def compile_features(bars: DataFrame, universe: DataFrame, sentiment: DataFrame | None = None,
                     settings: Settings = DEFAULT) -> DataFrame:
    """Whole feature table.

    Clean bars of universe tickers with at least ``min_bars`` bars; returns,
    ATR, average volume, Roll spread, Amihud, crash risk and the label chosen
    by ``label_mode``, all windowed over the ticker's full history; then rows
    with a missing bar value, return, ATR or average volume are dropped (the
    warm-up bars). ``sentiment`` (ticker, date, sentiment_score) is joined by
    key, 0.0 where absent. Rows whose label is still unknown (the last bars)
    are kept: the live cycle scores them; training skips them.
    """
    s = settings
    df = attach_sector(clean_bars(bars), universe)
    df = df.withColumn("_bars", F.count("*").over(Window.partitionBy("ticker")))
    df = df.where(F.col("_bars") >= s.min_bars).drop("_bars")
    df = ft.with_returns(ft.with_bar_number(df))
    df = ft.with_atr(df, s.atr_period)
    df = ft.with_average_volume(df, s.volume_window)
    df = ft.with_roll_spread(df, s.spread_window)
    df = ft.with_amihud(df, s.volume_window)
    if s.label_mode == "STANDARD":
        df = ft.with_barrier_label(df, s.barrier_multiplier, s.barrier_horizon)
        df = df.withColumn("option_target_label", F.lit(None).cast("int"))
    else:
        df = ft.with_option_label(df, s.option_horizon, s.option_premium_factor, s.option_gain)
        df = (df.withColumn("target_label", F.lit(None).cast("int"))
              .withColumn("label_end_date", F.when(F.col("option_target_label").isNotNull(),
                                                   F.lead("date", s.option_horizon).over(ft.by_ticker()))))
    # The realised next-bar return, taken before any row is dropped so that it
    # is always the ticker's following bar; backtests use it, models never do.
    df = df.withColumn("next_ret", F.lead("ret").over(ft.by_ticker()))
    df = ft.with_crash_risk(df, s.crash_window)
    complete = F.lit(True)
    for c in ["open", "high", "low", "close", "volume", "ret", "atr", "adv_20"]:
        complete = complete & valid_number(c)
    df = df.where(complete)
    if sentiment is not None:
        sent = sentiment.select("ticker", "date", "sentiment_score")
        df = df.join(sent, ["ticker", "date"], "left")
        df = df.withColumn("sentiment_score", F.coalesce("sentiment_score", F.lit(0.0)))
    else:
        df = df.withColumn("sentiment_score", F.lit(0.0))
    labels = ("target_label", "option_target_label", "label_end_date")
    return df.select(*[c for c in METADATA_COLUMNS if c not in labels], *FEATURE_COLUMNS, *labels)


def feature_drift(feats: DataFrame, features=FEATURE_COLUMNS) -> DataFrame:
    """Monthly distribution of every model input per sector, against the
    sector's whole history: a month whose mean sits many standard deviations
    from the sector's long-run mean is a regime the models were not trained
    on.

    One row per (sector, month, feature): ``rows`` (non-null, non-NaN values),
    ``mean``, ``stddev`` (sample), the sector's ``sector_mean`` and
    ``sector_stddev`` over all months, and ``shift_sd = (mean - sector_mean) /
    sector_stddev`` (null when the sector's spread is 0 or unknown).

    The table is read once: a single hash aggregation by (sector, month)
    (partial aggregation before the shuffle, so a heavy sector costs no more
    than its row count) yields count, mean and stddev per feature; the sector
    figures then combine those monthly partials exactly (pooled variance) over
    the small result.
    """
    aggs = []
    for c in features:
        x = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean"),
                 F.stddev_samp(x).alias(f"{c}__sd")]
    monthly = feats.groupBy("sector", F.trunc("date", "month").alias("month")).agg(*aggs)
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").alias("rows"),
                               F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"))
                      for c in features])
    long = monthly.select("sector", "month", F.inline(cells))
    sector = Window.partitionBy("sector", "feature")
    n_total = F.sum("rows").over(sector)
    mean_all = F.sum(F.col("rows") * F.col("mean")).over(sector) / n_total
    long = long.withColumn("sector_mean", mean_all)
    # Pooled sum of squared deviations: within-month plus between-month terms.
    within = F.coalesce(F.col("stddev") * F.col("stddev") * (F.col("rows") - 1), F.lit(0.0))
    between = F.col("rows") * (F.col("mean") - F.col("sector_mean")) * (F.col("mean") - F.col("sector_mean"))
    m2 = F.sum(F.when(F.col("rows") > 0, within + between)).over(sector)
    sd_all = F.when(n_total > 1, F.sqrt(m2 / (n_total - 1)))
    long = long.withColumn("sector_stddev", sd_all)
    shift = F.when(F.col("sector_stddev") > 0,
                   (F.col("mean") - F.col("sector_mean")) / F.col("sector_stddev"))
    return long.withColumn("shift_sd", shift).select(
        "sector", "month", "feature", "rows", "mean", "stddev", "sector_mean", "sector_stddev", "shift_sd")
