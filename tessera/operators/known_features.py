"""Features as they stood when each bar first arrived.

A bar restated later was still unrestated for every row scored before. Such rows lie
between a bar's date and the arrival of its new version, mostly a few days. All others
equal the features of today's bars, so only the stretches in between are computed anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.bars import BAR_COLUMNS, is_clean, latest_bars
from tessera.operators.feature_refresh import stretch_features
from tessera.operators.features import by_ticker
from tessera.settings import DEFAULT, Settings

KNOWN_FEATURES = ["ret", "atr", "adv_20", "roll_spread", "amihud_illiq", "ncskew", "duvol"]


def late_arrivals(bars: DataFrame) -> DataFrame:
    """(ticker, date, known_at, late_versions, since, until) of the dates whose past looks
    different today from when they were first delivered. ``since`` is the earliest date
    delivered after that, ``until`` the first such delivery."""
    versions = bars.select("ticker", "date", "received_at").distinct()
    first = versions.groupBy("ticker", "date").agg(F.min("received_at").alias("known_at"))
    # Only a version that comes after a later date, or after its own first, is late for any row.
    before = Window.partitionBy("ticker").orderBy(F.unix_micros("received_at")).rangeBetween(-(1 << 62), -1)
    late = versions.withColumn("newest", F.max("date").over(before)).where("date <= newest").select(
        F.col("ticker").alias("late_ticker"), F.col("date").alias("late_date"), "received_at")
    follows = (F.col("ticker") == F.col("late_ticker")) & (F.col("late_date") <= F.col("date")) & (F.col("received_at") > F.col("known_at"))
    return first.join(late, follows).groupBy("ticker", "date", "known_at").agg(
        F.count("*").alias("late_versions"), F.min("late_date").alias("since"), F.min("received_at").alias("until"))


def restored_features(bars: DataFrame, today: DataFrame, late: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(ticker, date, KNOWN_FEATURES) of the rows of ``late``, from the versions they knew.
    ``today`` has the clean bars of today with ``bar_no`` and ``atr``.

    Rows with one ``until`` knew the same past: whatever arrived before it. Each such view
    is a history of its own, from the windows' length before its first late date on."""
    views = late.groupBy("ticker", "until").agg(F.min("since").alias("since"), F.max("date").alias("last"))
    counted = today.select("ticker", "bar_no", F.col("date").alias("day"))
    earlier = (views.join(counted, "ticker").where("day < since").groupBy("ticker", "until").agg(F.max("bar_no").alias("bars_before")))
    views = views.join(earlier, ["ticker", "until"], "left").fillna(0, ["bars_before"])
    longest = max(settings.crash_window, settings.spread_window, settings.volume_window, settings.atr_period) + 2
    view = F.struct("ticker", "until").alias("view")
    old = today.join(views, "ticker").where(F.col("bar_no").between(F.col("bars_before") - longest, F.col("bars_before")))
    old = old.select(view, *[c for c in BAR_COLUMNS if c != "ticker"], "bars_before", "bar_no", "atr")
    seen = bars.join(views, "ticker").where("date between since and last and received_at < until")
    seen = latest_bars(seen.select(F.struct("ticker", "until", "bars_before").alias("ticker"), *BAR_COLUMNS[1:], "received_at")).where(is_clean())
    numbered = seen.withColumn("bar_no", F.row_number().over(by_ticker()) + F.col("ticker.bars_before"))
    seen = numbered.select(F.struct("ticker.ticker", "ticker.until").alias("view"), *BAR_COLUMNS[1:], F.col("ticker.bars_before").alias("bars_before"), "bar_no")
    rows = old.drop("atr").unionByName(seen).withColumnRenamed("view", "ticker")
    rows = rows.withColumn("lo", F.col("bars_before") + 1).withColumn("hi", F.lit(1 << 40)).drop("bars_before")
    found = stretch_features(rows, old.select(F.col("view").alias("ticker"), "date", "atr"), settings)
    found = found.select("ticker.*", "date", *KNOWN_FEATURES)
    return late.select("ticker", "until", "date").join(found, ["ticker", "until", "date"]).drop("until")


def point_in_time_features(bars: DataFrame, today: DataFrame, late: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """(ticker, date, KNOWN_FEATURES, late_versions): each date's features from the bar
    versions delivered by the time of its own first. Dates without a usable bar then have
    no row. ``today`` has the features of today's bars, ``late`` is from ``late_arrivals``."""
    same = today.select("ticker", "date", *KNOWN_FEATURES).join(late, ["ticker", "date"], "left_anti").withColumn("late_versions", F.lit(0).cast("long"))
    other = restored_features(bars, today, late, settings).join(late.select("ticker", "date", "late_versions"), ["ticker", "date"])
    return same.unionByName(other)
