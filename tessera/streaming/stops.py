"""Stop alerts from arriving bars: when did the price of a bought ticker fall to the
stop that the backtest assumes?

All orders of a ticker and date share one stop, so the stream watches entry dates, not
orders. The state of a ticker is its bars and entry dates, both bounded by the trading
calendar. A new or restated bar can move the average true range and with it every later
stop, so each change works out the ticker's alerts anew and reports those that differ
from the last report; a withdrawn alert is reported without a date.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.settings import DEFAULT, Settings
from tessera.sources.schemas import BARS
from tessera.sources.tables import read_if_written
from tessera.streaming.common import file_stream, run_to_completion

ENTRIES = "ticker string, date date"
ALERTS = "ticker string, date date, stop double, alert_date date, low double"
STATE = "bars binary, entries binary, alerts binary"
#: Dates are days and times microseconds since 1970; -1 is no alert.
BAR = np.dtype([("date", "i4"), ("received", "i8"), ("high", "f8"), ("low", "f8"), ("close", "f8")])
ALERT = np.dtype([("date", "i4"), ("stop", "f8"), ("alert", "i4"), ("low", "f8")])


def find_alerts(bars: np.ndarray, entries: np.ndarray, period: int, mult: float) -> np.ndarray:
    """An ``ALERT`` for each entry date whose stop is reached later. ``bars`` holds one
    version of each bar in date order; only usable ones count."""
    prices = np.stack([bars["high"], bars["low"], bars["close"]])
    bars = bars[(np.nan_to_num(prices, nan=0.0) > 0).all(axis=0)]
    found = []
    if len(bars) > period:
        high, low, before = bars["high"][1:], bars["low"][1:], bars["close"][:-1]
        ranges = np.maximum(high - low, np.maximum(abs(high - before), abs(low - before)))
        atr = np.full(len(bars), np.nan)
        atr[period] = ranges[:period].mean()
        for i in range(period + 1, len(bars)):
            atr[i] = ((period - 1) * atr[i - 1] + ranges[i - 1]) / period
        for i in np.flatnonzero(np.isin(bars["date"], entries) & (atr > 0)):
            stop = bars["close"][i] - mult * atr[i]
            reached = np.flatnonzero(bars["low"][i + 1:] <= stop)
            if len(reached):
                at = i + 1 + reached[0]
                found.append((bars["date"][i], stop, bars["date"][at], bars["low"][at]))
    return np.array(found, ALERT)


def _watch(period: int, mult: float):
    def watch(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        bars, entries, alerts = (np.frombuffer(b, kind) for b, kind in zip(state.get if state.exists else (b"", b"", b""), (BAR, "i4", ALERT), strict=True))
        for frame in frames:
            is_entry = frame["received"].isna()
            entries = np.union1d(entries, frame.loc[is_entry, "day"].to_numpy("i4"))
            rows = frame[~is_entry]
            new = np.zeros(len(rows), BAR)
            for name, column in zip(BAR.names, ("day", "received", "high", "low", "close"), strict=True):
                new[name] = rows[column].to_numpy(BAR[name])
            bars = np.concatenate([bars, new])
            bars = bars[np.lexsort((bars["received"], bars["date"]))]
            bars = bars[np.append(bars["date"][1:] != bars["date"][:-1], True)[:len(bars)]]
        now = find_alerts(bars, entries, period, mult)
        state.update((bars.tobytes(), entries.astype("i4").tobytes(), now.tobytes()))
        changed = now[~np.isin(now, alerts)]
        gone = alerts[~np.isin(alerts["date"], now["date"])].copy()
        gone["alert"] = -1
        out = np.concatenate([changed, gone])
        day = lambda d: pd.Series(pd.to_datetime(d, unit="D")).dt.date
        yield pd.DataFrame({"ticker": key[0], "date": day(out["date"]), "stop": out["stop"],
                            "alert_date": day(out["alert"]).where(out["alert"] >= 0, None), "low": out["low"]})
    return watch


def add_entries(spark: SparkSession, orders: DataFrame, path: str) -> None:
    """Append the tickers and dates of ``orders`` that the feed of entries at ``path`` lacks."""
    entries = orders.select("ticker", "date").distinct()
    known = read_if_written(spark, path, ENTRIES)
    entries = entries if known is None else entries.join(known, ["ticker", "date"], "left_anti")
    entries.write.mode("append").parquet(path)


def start_stop_alerts(spark: SparkSession, source: str, entries: str, out: str, checkpoint: str, settings: Settings = DEFAULT,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Watch the bars in ``source`` for the entry dates in ``entries``; each micro-batch
    writes its changed alerts to a folder of its own below ``out``, so a batch that is
    replayed after a failure replaces what it wrote before. A batch works out the alerts
    of all its tickers anew, so it takes all waiting files unless told otherwise."""
    bars = file_stream(spark, source, BARS, max_files_per_trigger=max_files_per_trigger)
    bars = bars.select("ticker", F.unix_date("date").alias("day"), F.unix_micros("received_at").alias("received"), "high", "low", "close")
    none = F.lit(None)
    bought = file_stream(spark, entries, ENTRIES).select(
        "ticker", F.unix_date("date").alias("day"), none.cast("long").alias("received"), *[none.cast("double").alias(c) for c in ("high", "low", "close")])
    alerts = bars.unionByName(bought).groupBy("ticker").applyInPandasWithState(
        _watch(settings.atr_period, settings.atr_stop_multiplier), ALERTS, STATE, "update", GroupStateTimeout.NoTimeout)

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return (alerts.writeStream.outputMode("update").foreachBatch(keep).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def stop_alerts(spark: SparkSession, source: str, orders: DataFrame, folder: str, settings: Settings = DEFAULT,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """(decision_id, account_id, ticker, stop, alert_date, low): the alerts of ``orders``
    after all bars in ``source`` so far. ``folder`` keeps the progress for the next run."""
    add_entries(spark, orders, f"{folder}/entries")
    run_to_completion(start_stop_alerts(spark, source, f"{folder}/entries", f"{folder}/alerts", f"{folder}/checkpoint", settings, max_files_per_trigger))
    reports = read_if_written(spark, f"{folder}/alerts", ALERTS + ", batch long")
    reports = spark.createDataFrame([], ALERTS + ", batch long") if reports is None else reports
    last = reports.groupBy("ticker", "date").agg(F.max_by(F.struct("stop", "alert_date", "low"), "batch").alias("r"))
    last = last.where("r.alert_date is not null").select("ticker", "date", "r.*")
    return orders.join(last, ["ticker", "date"]).select("decision_id", "account_id", "ticker", "stop", "alert_date", "low")
