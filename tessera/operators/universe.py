"""The investable universe: ticker -> sector maps, point-in-time membership and
minimum-history gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.tickers import normalize_ticker


def load_universe(constituents: DataFrame) -> DataFrame:
    """Ticker -> sector from the scraped constituents list.

    Rows with a null symbol or sector are ignored; symbols are normalised to
    the quote feed's dash form; when a ticker occurs more than once the row
    with the highest ``row_no`` (the newest) gives its sector. A grouped
    ``max_by`` combines map-side, so repeated symbols never meet in one task.
    """
    rows = (constituents.where(F.col("symbol").isNotNull() & F.col("gics_sector").isNotNull())
            .select(normalize_ticker("symbol").alias("ticker"), "gics_sector", "row_no"))
    return rows.groupBy("ticker").agg(F.max_by("gics_sector", "row_no").alias("sector"))


def attach_sector(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Keep universe tickers (exact, case-sensitive) and tag each bar with its
    sector. The universe is a dimension of listed names; adaptive execution
    broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffle join otherwise."""
    return bars.join(universe, "ticker", "inner")


def point_in_time(bars: DataFrame, membership: DataFrame) -> DataFrame:
    """Keep a bar only on days its ticker was an index member
    (``valid_from <= date < valid_to``, open-ended when ``valid_to`` is null).

    Membership spells are joined on ticker with the date range as a join
    condition, so each ticker's bars meet only that ticker's few spells.
    Overlapping spells cannot duplicate a bar: the matches are reduced to one
    per (ticker, date), taking the sector of the latest ``valid_from``.
    """
    m = membership.select("ticker", F.col("sector").alias("_m_sector"), "valid_from", "valid_to")
    cond = ((bars["ticker"] == m["ticker"]) & (m["valid_from"] <= bars["date"])
            & (m["valid_to"].isNull() | (bars["date"] < m["valid_to"])))
    joined = bars.join(m, cond, "inner").drop(m["ticker"])
    value_cols = [c for c in bars.columns if c not in ("ticker", "date")]
    best = F.max_by(F.struct(*value_cols, "_m_sector"), "valid_from")
    return (joined.groupBy("ticker", "date").agg(best.alias("_v"))
            .select("ticker", "date", F.col("_v._m_sector").alias("sector"),
                    *[F.col("_v")[c].alias(c) for c in value_cols]))


def history_gates(bars_dedup: DataFrame, universe: DataFrame, min_bars: int = 252,
                  min_sector_rows: int = 1000) -> DataFrame:
    """Per universe ticker with bars: its number of distinct dates, whether it
    passes ``min_bars``, and whether the passing tickers of its sector hold at
    least ``min_sector_rows`` bars together. Expects one row per (ticker, date)."""
    counts = bars_dedup.groupBy("ticker").agg(F.count("*").alias("bars"))
    t = (universe.join(counts, "ticker", "inner")
         .withColumn("ticker_ok", F.col("bars") >= min_bars))
    sector_rows = (t.where("ticker_ok").groupBy("sector")
                   .agg(F.sum("bars").alias("_sector_bars")))
    return (t.join(sector_rows, "sector", "left")
            .withColumn("sector_ok", F.coalesce(F.col("_sector_bars") >= min_sector_rows, F.lit(False)))
            .select("ticker", "sector", "bars", "ticker_ok", "sector_ok"))


def ingest_summary(bars_dedup: DataFrame, universe: DataFrame, min_bars: int = 252) -> DataFrame:
    """Per sector of the universe: tickers requested, found in the feed and
    accepted (at least ``min_bars`` distinct dates)."""
    counts = bars_dedup.groupBy("ticker").agg(F.count("*").alias("bars"))
    return (universe.join(counts, "ticker", "left").groupBy("sector")
            .agg(F.count("*").alias("requested"),
                 F.count("bars").alias("found"),
                 F.count_if(F.col("bars") >= min_bars).alias("accepted")))


def stale_tickers(bars: DataFrame) -> DataFrame:
    """Per ticker whose last bar is before the latest date in ``bars``: its
    last date, the latest date, and the number of distinct dates in ``bars``
    after its last one.

    Dates are numbered on the distinct trading calendar (one row per day,
    bounded by the calendar rather than by the data), so the count is a
    difference of two numbers instead of a range join.
    """
    last = bars.groupBy("ticker").agg(F.max("date").alias("last_date"))
    whole = Window.partitionBy()
    calendar = (bars.select("date").distinct()
                .withColumn("_rk", F.row_number().over(Window.orderBy("date")))
                .withColumn("latest_date", F.max("date").over(whole))
                .withColumn("_top", F.max("_rk").over(whole)))
    return (last.join(calendar, last["last_date"] == calendar["date"])
            .where(F.col("last_date") < F.col("latest_date"))
            .select("ticker", "last_date", "latest_date", (F.col("_top") - F.col("_rk")).alias("missed_dates")))
