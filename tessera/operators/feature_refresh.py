"""Upkeep of stored bar features: which rows a delivery changes, and their new values.

A new, restated or withdrawn bar changes features from its date on and labels up to
its date. Windows forget it after their length. The recursive average never does, but
after ``forgotten_after`` bars its share is far below double precision. So a delivery
touches stretches of each ticker's history, and a stretch can be computed from the bars
around it and the stored average before it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import features as ft
from tessera.operators.bars import BAR_COLUMNS, is_clean, latest_bars
from tessera.settings import DEFAULT, Settings

FEATURES = ["ret", "atr", "adv_20", "roll_spread", "amihud_illiq", "ncskew", "duvol", "target_label", "label_end_date"]


def forgotten_after(period: int) -> int:
    """Bars after which a value's weight in the recursive average is below 1e-30."""
    return math.ceil(30 * math.log(10) / math.log(period / (period - 1)))


def changed_bars(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """(ticker, date, clean) of the delivered bars that change features: newer than the
    stored version, with other values, and usable before or now."""
    values = F.struct(*[c for c in BAR_COLUMNS if c not in ("ticker", "date")])
    usable = F.coalesce(is_clean(), F.lit(False))
    old = stored.select("ticker", "date", values.alias("was"), usable.alias("was_clean"), F.col("received_at").alias("was_received_at"))
    new = latest_bars(delivery).select("ticker", "date", values.alias("now"), usable.alias("clean"), "received_at")
    newer = F.col("was_received_at").isNull() | (F.col("received_at") > F.col("was_received_at"))
    matters = (F.col("clean") | F.coalesce("was_clean", F.lit(False))) & ~F.col("now").eqNullSafe(F.col("was"))
    return new.join(old, ["ticker", "date"], "left").where(newer & matters).select("ticker", "date", "clean")


def touched_stretches(bars: DataFrame, changed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The bars that a recomputation reads, with ``bar_no`` and the first and last number
    (``lo``, ``hi``) of the stretch that it writes. ``bars`` holds the latest versions
    for all tickers in ``changed``; a bar near two stretches appears once for each."""
    marked = bars.join(changed.select("ticker", "date", F.lit(True).alias("changed")), ["ticker", "date"], "left")
    so_far = ft.by_ticker().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A withdrawn bar is no longer counted; its number is that of the bar before it.
    marked = marked.withColumn("clean", F.coalesce(is_clean(), F.lit(False)))
    marked = marked.withColumn("bar_no", F.sum(F.col("clean").cast("int")).over(so_far))
    lo, hi = F.col("bar_no") - settings.barrier_horizon, F.col("bar_no") + forgotten_after(settings.atr_period)
    spans = marked.where("changed").select("ticker", lo.alias("lo"), hi.alias("hi"))
    order = Window.partitionBy("ticker").orderBy("lo")
    spans = spans.withColumn("first", F.coalesce((F.col("lo") > F.lag("hi").over(order) + 1).cast("int"), F.lit(1)))
    spans = spans.withColumn("stretch", F.sum("first").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    spans = spans.groupBy("ticker", "stretch").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("stretch")
    before = max(settings.crash_window, settings.spread_window, settings.volume_window, settings.atr_period) + 2
    near = F.col("bar_no").between(F.col("lo") - before, F.col("hi") + settings.barrier_horizon)
    return marked.where("clean").drop("clean", "changed").join(spans, "ticker").where(near)


def stretch_features(rows: DataFrame, stored: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(ticker, date, FEATURES) of every bar within the stretches of
    ``touched_stretches``. ``stored`` (ticker, date, atr) gives the average on the bar
    before a stretch, where the recursion goes on."""
    s = settings
    first = s.atr_period + 1
    known = stored.select("ticker", "date", F.col("atr").alias("known"))
    anchor = F.greatest(F.col("lo") - 1, F.lit(first))
    anchors = rows.where(F.col("bar_no") == F.col("lo") - 1).select("ticker", "date", "lo").join(known, ["ticker", "date"])
    rows = rows.join(anchors, ["ticker", "date", "lo"], "left")
    # The windows go by ticker; here each stretch is a history of its own.
    rows = rows.withColumn("ticker", F.struct("ticker", "lo"))
    rows = ft.with_true_range(rows)
    seed = F.when(F.col("lo") - 1 > first, F.col("known")).otherwise(
        F.avg("tr").over(ft.by_ticker().rowsBetween(-(s.atr_period - 1), Window.currentRow)))
    rows = ft.with_recursive_average(rows, "tr", F.col("bar_no") - anchor, seed, s.atr_period, "atr")
    rows = ft.with_roll_spread(ft.with_average_volume(rows, s.volume_window), s.spread_window)
    rows = ft.with_barrier_label(ft.with_amihud(rows, s.volume_window), s.barrier_multiplier, s.barrier_horizon)
    rows = ft.with_crash_risk(rows, s.crash_window)
    return rows.where(F.col("bar_no").between(F.col("lo"), F.col("hi"))).select("ticker.ticker", "date", *FEATURES)
