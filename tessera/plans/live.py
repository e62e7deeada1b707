"""The live cycle: decide on the latest snapshot and record every decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as ft
from tessera.operators import models as om
from tessera.operators.bars import clean_bars
from tessera.functions.columns import utc_date
from tessera.operators.decisions import decide, to_ledger
from tessera.operators.feature_store import compile_features
from tessera.operators.news import unique_stories, usable_headlines
from tessera.operators.orders import classify_decisions as classify
from tessera.operators.orders import decision_signal, latest_positions, risk_sized_orders
from tessera.operators.universe import load_universe
from tessera.session import run_path
from tessera.settings import DEFAULT, Settings
from tessera.sources import registry as reg
from tessera.sources.ledger import append_ledger, commits_path, is_committed, read_ledger, record_commit
from tessera.sources.tables import Tables


def momentum_snapshot(bars: DataFrame, period: int = 14, n: int = 20) -> DataFrame:
    """Clean bars with ATR and the up-day share as a stand-in probability,
    for every date (a stream of daily snapshots) or, after
    :func:`on_latest_date`, the live snapshot."""
    df = ft.with_up_share(ft.with_atr(clean_bars(bars), period), n)
    return df.select("ticker", "date", "close", "atr", F.col("up_share").alias("probability"),
                     F.lit(None).cast("double").alias("sentiment"))


def on_latest_date(df: DataFrame) -> DataFrame:
    last = df.agg(F.max("date").alias("date"))
    return df.join(F.broadcast(last), "date", "left_semi")


def record_cycle(spark: SparkSession, decisions: DataFrame, ledger_path: str, batch_id: int) -> DataFrame:
    """Append a cycle's decisions to the ledger unless the commit table beside
    it already records that batch (a retried cycle writes nothing twice, and
    the check reads a table of batch ids, not the ledger); return the batch's
    rows. A cycle that failed between its append and its commit is appended
    again with the same decision ids, which ledger readers count once."""
    commits = commits_path(ledger_path)
    if not is_committed(spark, commits, batch_id):
        append_ledger(to_ledger(decisions, batch_id), ledger_path)
        record_commit(spark, commits, batch_id)
    return read_ledger(spark, ledger_path).where(F.col("batch_id") == batch_id)


def classify_decisions(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Every (account, ticker) on the latest date labelled NO_SIGNAL, VETO,
    HOLD or BUY, scored by the up-day share stand-in."""
    t = Tables(spark, root)
    snap = on_latest_date(momentum_snapshot(t.bars, settings.atr_period))
    return decide(snap, t.accounts, latest_positions(t.positions), settings.confidence_threshold,
                  settings.atr_stop_multiplier, settings.max_risk_per_trade)


def live_decision_cycle(spark: SparkSession, root: str, registry: str | None = None,
                        ledger_path: str | None = None, batch_id: int | None = None,
                        settings: Settings = DEFAULT) -> DataFrame:
    """Score the latest snapshot with each sector's champion, size and net
    orders against accounts and holdings, and append every decision to the
    ledger. The batch is the snapshot's date unless given, as a number like
    20240131: every day is recorded, and a day's rerun adds nothing. Without a registry, one is built from the feature table: each
    sector's model is fitted and registered as a candidate, and a sector
    with no champion is scored by its candidate."""
    from tessera.plans.models import feature_table, materialize, train_candidates
    t = Tables(spark, root)
    feats = feature_table(spark, root, settings=settings)
    if registry is None:
        registry = run_path(spark, "registry")
        train_candidates(spark, feats, registry, settings)
    models = reg.load_models(spark, registry, reg.CANDIDATE)
    models.update(reg.load_models(spark, registry, reg.CHAMPION))
    if batch_id is None:
        batch_id = int(feats.agg(F.coalesce(F.date_format(F.max("date"), "yyyyMMdd"), F.lit("0"))).first()[0])
    # Every sector's model reads the snapshot, so it is picked out of the history once.
    snap = om.score_by_sector(materialize(on_latest_date(feats), "snapshot"), models)
    decisions = decide(snap, t.accounts, latest_positions(t.positions), settings.confidence_threshold,
                       settings.atr_stop_multiplier, settings.max_risk_per_trade)
    return record_cycle(spark, decisions, ledger_path or run_path(spark, "ledger"), batch_id)


def with_and_without_news(features: DataFrame, models: dict) -> DataFrame:
    """Complete feature rows with ``probability`` and ``neutral_probability``: their sector's
    model scores each row twice, the second time with a sentiment of 0."""
    sentiment = "sentiment_score"
    parts = []
    for sector, (model, names) in sorted(models.items()):
        real = om.score(features.where(F.col("sector") == sector), model, names)
        real = real.withColumnsRenamed({"probability": "real_probability", sentiment: "sentiment"}).withColumn(sentiment, F.lit(0.0))
        parts.append(om.score(real, model, names).drop(sentiment).withColumnsRenamed(
            {"probability": "neutral_probability", "real_probability": "probability"}))
    if not parts:
        none = F.lit(None).cast("double")
        return (features.limit(0).withColumnRenamed(sentiment, "sentiment")
                .withColumn("probability", none).withColumn("neutral_probability", none))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def news_decision_effect(spark: SparkSession, root: str, registry: str | None = None, ledger_path: str | None = None,
                         days: int = 2, settings: Settings = DEFAULT) -> DataFrame:
    """Which of the latest decisions the day's news changes: every account and ticker with
    its probability and signal, and both again with the sentiment switched off.

    The decisions go to the ledger with their sentiment, one batch a trading day. Of the
    last ``days`` days, those that the ledger lacks are made up for, from the holdings
    known by then; a recorded day adds nothing. An empty registry is filled first."""
    from tessera.plans.models import materialize, train_candidates
    from tessera.plans.news import complete_sentiment
    t = Tables(spark, root)
    stories = usable_headlines(unique_stories(t.news)).select("headline_id", "ticker", "date")
    by_day = materialize(stories.join(complete_sentiment(spark, root).select("headline_id", "score"), "headline_id").groupBy("ticker", "date").agg(
        F.count("*").alias("headlines"), F.avg("score").alias("sentiment_score")), "news-scores")
    features = materialize(compile_features(t.bars, load_universe(t.constituents), by_day.drop("headlines"), settings), "features")
    registry = registry or run_path(spark, "registry")
    models = reg.load_models(spark, registry, reg.CANDIDATE) | reg.load_models(spark, registry, reg.CHAMPION)
    if not models:
        train_candidates(spark, features, registry, settings)
        models = reg.load_models(spark, registry, reg.CANDIDATE)
    latest = [r[0] for r in t.bars.select("date").distinct().orderBy(F.desc("date")).limit(days).collect()]
    recent = materialize(features.where(F.col("date").isin(latest)), "recent-features")
    scored = materialize(with_and_without_news(recent, models), "scored-twice")
    ledger_path = ledger_path or run_path(spark, "ledger")
    decided = None
    for day in reversed(latest):
        rows = scored.where(F.col("date") == day)
        held = latest_positions(t.positions.where(utc_date("as_of") <= F.lit(day)) if day != latest[0] else t.positions)
        sized = risk_sized_orders(rows.select("ticker", "date", "close", "atr"), t.accounts, held, settings.atr_stop_multiplier, settings.max_risk_per_trade)
        decided = sized.join(rows.select("ticker", "sentiment", "probability", "neutral_probability"), "ticker")
        record_cycle(spark, classify(decided, settings.confidence_threshold), ledger_path, int(f"{day:%Y%m%d}"))
    if decided is None:
        raise ValueError("no bars to decide on")
    signals = {s: decision_signal(p, settings.confidence_threshold) for s, p in (("signal", "probability"), ("neutral_signal", "neutral_probability"))}
    return (decided.withColumns(signals).join(by_day.select("ticker", "date", "headlines"), ["ticker", "date"], "left")
            .select("account_id", "ticker", "date", F.coalesce("headlines", F.lit(0)).cast("long").alias("headlines"), "sentiment",
                    "probability", "neutral_probability", "signal", "neutral_signal"))
