"""Universe, membership, history gates, bar-store scans and bar validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import bars as ob
from tessera.operators import universe as ou
from tessera.sources.schemas import BARS
from tessera.sources.tables import Tables
from tessera.session import run_path


def load_universe(spark: SparkSession, root: str) -> DataFrame:
    """Ticker -> sector map in the quote feed's dash form."""
    return ou.load_universe(Tables(spark, root).constituents)


def point_in_time_universe(spark: SparkSession, root: str) -> DataFrame:
    """Bars restricted to the days their ticker was an index member."""
    t = Tables(spark, root)
    out = ou.point_in_time(ob.latest_bars(t.bars), t.membership)
    return out.select("ticker", "date", "sector", "open", "high", "low", "close", "volume")


def require_min_history(spark: SparkSession, root: str, min_bars: int = 252,
                        min_sector_rows: int = 1000) -> DataFrame:
    """Ticker and sector history gates."""
    t = Tables(spark, root)
    universe = ou.load_universe(t.constituents)
    bars = ob.latest_bars(t.bars.join(universe.select("ticker"), "ticker", "left_semi"))
    return ou.history_gates(bars, universe, min_bars, min_sector_rows)


def ingest_summary(spark: SparkSession, root: str, min_bars: int = 252) -> DataFrame:
    """Universe tickers requested, found and accepted per sector."""
    t = Tables(spark, root)
    universe = ou.load_universe(t.constituents)
    bars = ob.latest_bars(t.bars.select("ticker", "date", "received_at")
                                 .join(universe.select("ticker"), "ticker", "left_semi"))
    return ou.ingest_summary(bars, universe, min_bars)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """All bars on the single latest date of the store."""
    bars = Tables(spark, root).bars.where(F.col("close").isNotNull() & ~F.isnan("close"))
    snap = ob.latest_snapshot(ob.latest_bars(bars))
    return snap.select(*ob.BAR_COLUMNS)


def sector_history(spark: SparkSession, root: str, sector: str = "Technology") -> DataFrame:
    """One sector's bars in date order with only the columns the tournament
    reads. The sector's tickers are a small list applied as a semi-join, so
    the scan reads four columns and the sort covers only that sector."""
    t = Tables(spark, root)
    symbols = t.constituents.where(F.col("symbol").isNotNull())
    latest = (symbols.groupBy(F.translate("symbol", ".", "-").alias("ticker"))
              .agg(F.max_by("gics_sector", "row_no").alias("sector")))
    members = latest.where(F.col("sector") == sector).select("ticker")
    bars = t.bars.select("ticker", "date", "close", "volume", "received_at").join(members, "ticker", "left_semi")
    return ob.latest_bars(bars).select("date", "ticker", "close", "volume").orderBy("date", "ticker")


def read_bars_range(spark: SparkSession, root: str, start: str = "2020-01-01",
                    end: str = "2021-01-01") -> DataFrame:
    """Latest version of each bar with ``start <= date < end``; the date
    bounds are pushed into the Parquet scan."""
    bars = ob.date_range(Tables(spark, root).bars, start, end)
    return ob.latest_bars(bars).select(*ob.BAR_COLUMNS)


def validate_bars(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check the latest version of each bar, write clean bars to the store and
    failing bars (with their reason) to a quarantine table, and return the
    check result of every bar as read back from both tables."""
    out = out or run_path(spark, "validated-bars")
    checked = ob.validate_bars(Tables(spark, root).bars)
    clean_path, bad_path = f"{out}/clean", f"{out}/quarantine"
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(bad_path)
    clean = spark.read.schema(BARS).parquet(clean_path).withColumn("reason", F.lit(None).cast("string"))
    bad = spark.read.parquet(bad_path)
    return (clean.select("ticker", "date", "received_at", "reason")
            .unionByName(bad.select("ticker", "date", "received_at", "reason")))


def ingest_raw_store(spark: SparkSession, root: str, out: str | None = None,
                     min_bars: int = 252) -> DataFrame:
    """Build the raw bar store by sector and return it as read back."""
    from tessera.sources.store import build_raw_store, read_store
    t = Tables(spark, root)
    out = out or run_path(spark, "raw-store")
    build_raw_store(t.bars, ou.load_universe(t.constituents), out, min_bars)
    return read_store(spark, out).select("ticker", "sector", "date", "open", "high", "low", "close", "volume")


def merge_restated_bars(spark: SparkSession, root: str, out: str | None = None,
                        deliveries: int = 3) -> DataFrame:
    """Apply the feed to an empty store in ``deliveries`` consecutive
    delivery windows of ``received_at`` and then the last delivery a second
    time; the store keeps each (ticker, date)'s newest version throughout."""
    from tessera.sources.store import merge_bars, read_bar_store
    bars = Tables(spark, root).bars
    out = out or run_path(spark, "bar-store")
    span = bars.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    lo, hi = span["lo"], span["hi"]
    if lo is None:
        return bars.limit(0).select(*ob.BAR_COLUMNS, "received_at")
    step = (hi - lo) / deliveries
    cuts = [lo + step * k for k in range(1, deliveries)]
    bounds = [None, *cuts, None]
    windows = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if a is not None:
            cond = cond & (F.col("received_at") >= F.lit(a))
        if b is not None:
            cond = cond & (F.col("received_at") < F.lit(b))
        windows.append(bars.where(cond))
    for delivery in windows + windows[-1:]:
        merge_bars(spark, delivery, out)
    return read_bar_store(spark, out).select(*ob.BAR_COLUMNS, "received_at")



def stale_bars(spark: SparkSession, root: str) -> DataFrame:
    """Tickers whose latest usable bar is older than the store's latest date,
    with how many trading dates they missed: the delisting and feed-gap
    screen before a live cycle, which only sees the latest date."""
    return ou.stale_tickers(ob.clean_bars(Tables(spark, root).bars))


# Expected-result SQL (DuckDB dialect) used by the test-suite.

LATEST_BARS_CTE = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC) AS rn FROM bars)
  WHERE rn = 1)
"""

UNIVERSE_CTE = """
universe AS (
  SELECT replace(symbol, '.', '-') AS ticker, arg_max(gics_sector, row_no) AS sector
  FROM constituents WHERE symbol IS NOT NULL AND gics_sector IS NOT NULL GROUP BY 1)
"""

LOAD_UNIVERSE_SQL = "WITH " + UNIVERSE_CTE + "SELECT ticker, sector FROM universe"

POINT_IN_TIME_UNIVERSE_SQL = "WITH " + LATEST_BARS_CTE + """,
m AS (
  SELECT l.ticker, l.date, arg_max(m.sector, m.valid_from) AS sector
  FROM latest l JOIN membership m
    ON m.ticker = l.ticker AND m.valid_from <= l.date AND (m.valid_to IS NULL OR l.date < m.valid_to)
  GROUP BY 1, 2)
SELECT l.ticker, l.date, m.sector, l.open, l.high, l.low, l.close, l.volume
FROM latest l JOIN m USING (ticker, date)
"""

REQUIRE_MIN_HISTORY_SQL = "WITH " + UNIVERSE_CTE + """,
c AS (SELECT ticker, count(DISTINCT date) AS bars FROM bars WHERE ticker IN (SELECT ticker FROM universe)
      GROUP BY 1),
t AS (SELECT u.ticker, u.sector, c.bars, c.bars >= 252 AS ticker_ok FROM universe u JOIN c USING (ticker)),
s AS (SELECT sector, sum(bars) AS sb FROM t WHERE ticker_ok GROUP BY 1)
SELECT t.ticker, t.sector, t.bars, t.ticker_ok, coalesce(s.sb >= 1000, false) AS sector_ok
FROM t LEFT JOIN s USING (sector)
"""

INGEST_SUMMARY_SQL = "WITH " + UNIVERSE_CTE + """,
c AS (SELECT ticker, count(DISTINCT date) AS bars FROM bars GROUP BY 1)
SELECT u.sector, count(*) AS requested, count(c.bars) AS found,
  count(*) FILTER (WHERE c.bars >= 252) AS accepted
FROM universe u LEFT JOIN c USING (ticker) GROUP BY 1
"""

LATEST_SNAPSHOT_SQL = """
WITH v AS (SELECT * FROM bars WHERE close IS NOT NULL AND NOT isnan(close)),
l AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC) AS rn FROM v) WHERE rn = 1)
SELECT ticker, date, open, high, low, close, volume FROM l WHERE date = (SELECT max(date) FROM l)
"""

SECTOR_HISTORY_SQL = "WITH " + LATEST_BARS_CTE + """,
u AS (SELECT replace(symbol, '.', '-') AS ticker, arg_max(gics_sector, row_no) AS sector
      FROM constituents WHERE symbol IS NOT NULL GROUP BY 1)
SELECT date, ticker, close, volume FROM latest
WHERE ticker IN (SELECT ticker FROM u WHERE sector = 'Technology')
ORDER BY date, ticker
"""

READ_BARS_RANGE_SQL = "WITH " + LATEST_BARS_CTE + """
SELECT ticker, date, open, high, low, close, volume FROM latest
WHERE date >= DATE '2020-01-01' AND date < DATE '2021-01-01'
"""

VALIDATE_BARS_SQL = "WITH " + LATEST_BARS_CTE + """
SELECT ticker, date, received_at,
  CASE
    WHEN open IS NULL OR isnan(open) OR high IS NULL OR isnan(high) OR low IS NULL OR isnan(low)
      OR close IS NULL OR isnan(close) THEN 'missing_price'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
    WHEN high < low OR close < low OR close > high OR open < low OR open > high THEN 'inverted_range'
    WHEN volume IS NULL OR volume < 0 THEN 'bad_volume'
  END AS reason
FROM latest
"""

INGEST_RAW_STORE_SQL = "WITH " + LATEST_BARS_CTE + "," + UNIVERSE_CTE + """,
ok AS (SELECT ticker FROM latest WHERE ticker IN (SELECT ticker FROM universe)
       GROUP BY 1 HAVING count(*) >= 252)
SELECT l.ticker, u.sector, l.date, l.open, l.high, l.low, l.close, l.volume
FROM latest l JOIN universe u USING (ticker) WHERE l.ticker IN (SELECT ticker FROM ok)
"""

MERGE_RESTATED_BARS_SQL = "WITH " + LATEST_BARS_CTE + """
SELECT ticker, date, open, high, low, close, volume, received_at FROM latest
"""

STALE_BARS_SQL = "WITH " + LATEST_BARS_CTE + """,
clean AS (
  SELECT ticker, date FROM latest
  WHERE high IS NOT NULL AND NOT isnan(high) AND high > 0
    AND low IS NOT NULL AND NOT isnan(low) AND low > 0
    AND close IS NOT NULL AND NOT isnan(close) AND close > 0),
cal AS (SELECT date, row_number() OVER (ORDER BY date) AS rk FROM (SELECT DISTINCT date FROM clean)),
last AS (SELECT ticker, max(date) AS last_date FROM clean GROUP BY 1)
SELECT l.ticker, l.last_date, (SELECT max(date) FROM cal) AS latest_date,
  (SELECT max(rk) FROM cal) - c.rk AS missed_dates
FROM last l JOIN cal c ON c.date = l.last_date
WHERE l.last_date < (SELECT max(date) FROM cal)
"""
