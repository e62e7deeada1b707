"""Delivered bars: keep the latest version of each (ticker, date), validate,
and select clean bars.

The quote feed restates some bars later and repeats others. Every operator
downstream works on one version per (ticker, date): the row with the greatest
``received_at``. The deduplication is a hash aggregation that combines repeats
before the shuffle; the feature windows then share one shuffle by ticker and
one sort of the deduplicated rows. A ticker's history is bounded by the
trading calendar, so no window partition grows with the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import valid_number, valid_price

BAR_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]



def latest_bars(bars: DataFrame) -> DataFrame:
    """One row per (ticker, date): the most recently delivered version.

    An aggregation by (ticker, date), so repeated deliveries are combined
    map-side before any shuffle: however many copies one bar has, at most one
    row per input partition crosses the network. Each value column is taken
    with its own ``max_by(value, received_at)`` (nulls of the latest row are
    kept), so the buffers are fixed-width and Spark uses a hash aggregate
    instead of sorting the whole table. Rows of one (ticker, date) that share
    a ``received_at`` are copies, so the columns always come from one row.
    """
    values = [c for c in bars.columns if c not in ("ticker", "date", "received_at")]
    picks = [F.max_by(c, "received_at").alias(c) for c in values]
    return (bars.groupBy("ticker", "date").agg(*picks, F.max("received_at").alias("received_at"))
            .select("ticker", "date", *[c for c in bars.columns if c not in ("ticker", "date")]))


def is_clean(require=("high", "low", "close")):
    """Predicate of a usable bar: the named prices are valid and positive."""
    cond = F.lit(True)
    for c in require:
        cond = cond & valid_price(c)
    return cond


def clean_bars(bars: DataFrame, require=("high", "low", "close")) -> DataFrame:
    """Latest version per (ticker, date), then drop bars whose required prices
    are null, NaN or not positive. An unusable latest version drops the bar;
    it does not fall back to an older delivery."""
    return latest_bars(bars).where(is_clean(require))


def bar_reason() -> F.Column:
    """First failing check of a bar, or null for a clean bar."""
    prices = ["open", "high", "low", "close"]
    missing = F.lit(False)
    for c in prices:
        missing = missing | ~valid_number(c)
    non_positive = F.lit(False)
    for c in prices:
        non_positive = non_positive | (F.col(c) <= 0)
    h, low = F.col("high"), F.col("low")
    inverted = ((h < low) | (F.col("close") < low) | (F.col("close") > h)
                | (F.col("open") < low) | (F.col("open") > h))
    bad_volume = F.col("volume").isNull() | (F.col("volume") < 0)
    return (F.when(missing, "missing_price")
            .when(non_positive, "non_positive_price")
            .when(inverted, "inverted_range")
            .when(bad_volume, "bad_volume"))


def validate_bars(bars: DataFrame) -> DataFrame:
    """Latest version per (ticker, date) with the reason it fails validation
    (null when clean). Older versions and exact repeats are not checked."""
    return latest_bars(bars).withColumn("reason", bar_reason())


def date_range(bars: DataFrame, start, end) -> DataFrame:
    """Bars with ``start <= date < end``; literal bounds reach the Parquet scan."""
    return bars.where((F.col("date") >= F.lit(start).cast("date")) & (F.col("date") < F.lit(end).cast("date")))


def latest_snapshot(bars: DataFrame) -> DataFrame:
    """All bars on the single latest date of the whole store (not each ticker's
    latest). The latest date is a one-row aggregate, joined back by value."""
    last = bars.agg(F.max("date").alias("date"))
    return bars.join(F.broadcast(last), "date", "left_semi")
