"""A stored table of bar features that follows its feed: each delivery recomputes only
the rows that it changes.

Below the store's folder, ``bars`` holds the latest version of every bar and ``features``
a row for every bar, both by month. Features are written first: a run that is lost in
between finds the delivery's bars still unmerged and does the same work again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import utc_month
from tessera.operators import feature_refresh as fr
from tessera.operators.bars import BAR_COLUMNS, clean_bars, latest_bars
from tessera.operators.features import with_all_features
from tessera.operators.known_features import KNOWN_FEATURES, late_arrivals, point_in_time_features as features_as_known
from tessera.session import run_path
from tessera.settings import DEFAULT, Settings
from tessera.sources.schemas import BARS
from tessera.sources.store import merge_bars, write_table
from tessera.sources.tables import Tables, read_if_written

#: ``clean`` is false for a bar that was withdrawn; such rows are not part of the table.
STORED = ("ticker string, date date, ret double, atr double, adv_20 double, roll_spread double, amihud_illiq double, "
          "ncskew double, duvol double, target_label int, label_end_date date, clean boolean, month date")


def _staged(df: DataFrame, name: str) -> DataFrame:
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The stored features, one row per clean bar."""
    stored = read_if_written(spark, f"{path}/features", STORED)
    stored = spark.createDataFrame([], STORED) if stored is None else stored
    return stored.where("clean").select("ticker", "date", *fr.FEATURES)


def refresh_features(spark: SparkSession, delivery: DataFrame, path: str, settings: Settings = DEFAULT) -> None:
    """Bring the store at ``path`` up to date with delivered bars; the first delivery
    makes the store. Deliveries can come in any order and more than once: the store
    ends equal to a computation over all bars delivered so far."""
    month = F.trunc("date", "month")
    delivery = _staged(latest_bars(delivery.select(*BARS.fieldNames())), "delivery")
    # The calendar bounds the months; as literals they prune the stores' folders.
    months_of = lambda df: [r[0] for r in df.select(month).distinct().collect()]
    bars = read_if_written(spark, f"{path}/bars")
    bars = delivery.limit(0).withColumn("month", month) if bars is None else bars
    same_months = bars.where(F.col("month").isin(months_of(delivery)))
    changed = _staged(fr.changed_bars(same_months, delivery), "changed")

    tickers = changed.select("ticker").distinct()
    history = bars.select(*BARS.fieldNames()).unionByName(delivery).join(tickers, "ticker", "left_semi")
    rows = fr.touched_stretches(latest_bars(history), changed, settings)
    fresh = fr.stretch_features(rows, read_features(spark, path), settings).withColumn("clean", F.lit(True))
    fresh = _staged(fresh.unionByName(changed.where("not clean"), allowMissingColumns=True), "fresh")

    months = months_of(fresh)
    if months:
        stored = read_if_written(spark, f"{path}/features", STORED)
        new = fresh.withColumn("month", month)
        if stored is not None:
            kept = stored.where(F.col("month").isin(months)).join(fresh.select("ticker", "date"), ["ticker", "date"], "left_anti")
            new = new.unionByName(kept)
        write_table(new, f"{path}/features", "month", dynamic=True)
    merge_bars(spark, delivery, f"{path}/bars")


def refresh_feature_store(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Builds the store from the bars received before the month of the latest bar, brings
    it up to date with the rest as one delivery, and returns it."""
    bars = Tables(spark, root).bars
    path = path or run_path(spark, "feature-history")
    latest = bars.agg(F.trunc(F.max("date"), "month")).first()[0]
    early = utc_month("received_at") < F.lit(latest)
    refresh_features(spark, bars.where(early), path)
    refresh_features(spark, bars.where(~early), path)
    return read_features(spark, path)


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Every bar's features as live scoring would have had them when it first arrived."""
    bars = Tables(spark, root).bars
    today = with_all_features(clean_bars(bars)).select(*BAR_COLUMNS, "bar_no", *KNOWN_FEATURES)
    return features_as_known(bars, _staged(today, "features-today"), _staged(late_arrivals(bars), "late-arrivals"))
