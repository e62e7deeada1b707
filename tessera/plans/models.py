"""Model jobs: the feature table, per-sector training under purged
combinatorial cross-validation, feature selection, registration, scoring and
the gates before promotion.

The fits of all sectors, splits and trials share their jobs: one or two a
boosting round, however many fits there are. Jobs of single sectors are
submitted from a small thread pool so that they share the cluster.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.lexicon import lexicon_scorer
from tessera.operators import boosting
from tessera.operators import feature_store as ofs
from tessera.operators import models as om
from tessera.operators import news as on
from tessera.operators import trials as otr
from tessera.operators import validation as va
from tessera.operators.bars import latest_bars
from tessera.operators.boosting import Trees
from tessera.operators.evaluation import deflated_sharpe
from tessera.operators.feature_store import FEATURE_COLUMNS, compile_features, label_column
from tessera.operators.joint_boosting import Fit, as_model, fit_together, score_together
from tessera.operators.rank_correlation import rank_correlations
from tessera.operators.universe import load_universe
from tessera.session import run_path
from tessera.settings import DEFAULT, Settings
from tessera.sources import registry as reg
from tessera.sources.store import write_by_sector, write_table
from tessera.sources.tables import Tables

# Hyperparameter grid of the tournament: (tree depth, learning rate) per trial id.
GRID = [(1, 0.01), (1, 0.05), (2, 0.01), (2, 0.05)]
RETURNS = "sector string, trial_id int, split_id int, path_id int, ticker string, date date, ret double"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back, cutting
    the lineage before it is reused by many jobs."""
    spark = df.sparkSession
    path = run_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def by_sector(features: DataFrame) -> DataFrame:
    """``features`` in an order in which each written file holds a sector's rows side by
    side: a sector's fit then reads its own pages and skips the others."""
    return features.sortWithinPartitions("sector")


def feature_table(spark: SparkSession, root: str, scorer=lexicon_scorer, settings: Settings = DEFAULT,
                  universe: DataFrame | None = None) -> DataFrame:
    """Feature rows of universe tickers, with headline sentiment from
    ``scorer`` (None: no sentiment), materialised for reuse."""
    t = Tables(spark, root)
    universe = universe if universe is not None else load_universe(t.constituents)
    # Per-day scores join the feature rows by key (0.0 where a bar has none),
    # so no second pass over the bars is needed to attach them.
    sentiment = None if scorer is None else on.scores_by_day(on.score_headlines(t.news, scorer))
    return materialize(by_sector(compile_features(t.bars, universe, sentiment, settings)), "features")


def trial_universe(spark: SparkSession, root: str) -> DataFrame:
    """Ticker -> sector as recorded in the tournament's trial returns."""
    return Tables(spark, root).trial_returns.select("ticker", "sector").distinct()


def _sectors(features: DataFrame, label: str, min_rows: int) -> list[str]:
    counts = (features.where(F.col(label).isNotNull()).groupBy("sector").count()
              .where(F.col("count") >= min_rows).orderBy("sector").collect())
    return [r["sector"] for r in counts]


def _run(tasks, parallelism: int):
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda f: f(), tasks))


def _n_splits(settings: Settings) -> int:
    return len(va.block_pairs(settings.n_groups, settings.test_groups))


def sector_splits(features: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Purged combinatorial splits over each sector's feature dates; a
    training date is also purged when its label's horizon reaches a test block."""
    dates = features.select("sector", "date")
    groups = va.time_groups(dates, settings.n_groups)
    label_end = features.groupBy("sector", "date").agg(F.max("label_end_date").alias("label_end_date"))
    return va.cpcv_splits(groups, settings.n_groups, settings.test_groups,
                          settings.tournament_purge_days, settings.embargo_days, label_end=label_end)


def split_rows(features: DataFrame, splits: DataFrame) -> DataFrame:
    """Complete feature rows with ``roles``, a map from split to (role, block) of the
    row's date, and ``splits``, the splits that train on it."""
    trained = F.array_join(F.array_sort(F.collect_list(F.when(F.col("role") == "train", F.col("split_id").cast("string")))), ",")
    roles = splits.groupBy("sector", "date").agg(F.map_from_entries(F.collect_list(
        F.struct("split_id", F.struct("role", "group_id")))).alias("roles"), trained.alias("splits"))
    return materialize(om.complete_rows(features, FEATURE_COLUMNS).join(roles, ["sector", "date"]), "fold-rows")


def tested_rows(rows: DataFrame) -> DataFrame:
    """A row for every split that tests it, with its ``split_id`` and ``group_id``."""
    tests = F.map_entries(F.map_filter("roles", lambda _, role: role["role"] == "test"))
    return (rows.withColumn("_t", F.explode(tests)).withColumn("split_id", F.col("_t.key"))
            .withColumn("group_id", F.col("_t.value.group_id")).drop("_t", "roles"))


def trial_returns(rows: DataFrame, trees: dict[tuple[str, int], list[tuple[int, Trees]]], ret: str, threshold: float,
                  settings: Settings = DEFAULT) -> DataFrame:
    """(``RETURNS``): each trial's return for every row that a split tests, ``ret`` where
    its model buys and 0 elsewhere. ``trees`` has the trials of every sector and split,
    at most some 60 small ones a sector, which go to every task."""
    paths = [va.path_numbers(k, settings.n_groups, settings.test_groups) for k in range(_n_splits(settings))]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, part in batch.groupby(["sector", "split_id"]):
                x, gained = part[FEATURE_COLUMNS].to_numpy(float), part[ret].fillna(0.0)
                path = part["group_id"].map(paths[key[1]])
                for trial_id, model in trees.get(key, []):
                    bought = boosting.probability(model, x) > threshold
                    yield part[["sector", "split_id", "ticker", "date"]].assign(
                        trial_id=trial_id, path_id=path, ret=np.where(bought, gained, 0.0))[
                            ["sector", "trial_id", "split_id", "path_id", "ticker", "date", "ret"]]

    return tested_rows(rows).select("sector", "ticker", "date", ret, *FEATURE_COLUMNS, "split_id", "group_id").mapInPandas(score, RETURNS)


def cluster_losses(features: DataFrame, trials: dict[str, int], label: str, settings: Settings = DEFAULT,
                   seed: int = 7, parallelism: int = 8) -> dict[str, tuple[float, list]]:
    """Selection step for the sectors of ``trials``, each with a trial's parameters: fit
    on the holdout's training dates, cluster features by rank correlation, and measure the
    Sharpe lost on the test dates when each cluster is shuffled. Returns sector ->
    (base Sharpe, [(cluster, features, shuffled Sharpe, loss)])."""
    rows = features.where(F.col("sector").isin(sorted(trials)))
    roles = va.holdout_split(rows.select("sector", "date"), settings.holdout_fraction)
    rows = materialize(by_sector(om.complete_rows(rows, FEATURE_COLUMNS).join(roles, ["sector", "date"])), "holdout-rows")
    train, test = (rows.where(F.col("role") == role).drop("role") for role in ("train", "test"))
    fits = [Fit(s, 0, *GRID[trials[s]], settings.selection_rounds) for s in sorted(trials)]
    trees = {fit.sector: found for fit, found in zip(fits, fit_together(train.withColumn("splits", F.lit("0")), fits, FEATURE_COLUMNS, label), strict=True) if found}

    found = {}
    for sector, correlation in rank_correlations(train.where(F.col("sector").isin(sorted(trees))), FEATURE_COLUMNS).items():
        labels = om.ward_clusters(correlation, 0.5)
        found[sector] = {cid: [f for f, c in zip(FEATURE_COLUMNS, labels, strict=True) if c == cid] for cid in sorted(set(labels))}

    test = materialize(om.with_positions(test.select("sector", "ticker", "date", "next_ret", *FEATURE_COLUMNS)), "test-rows")

    def sharpes(rows: DataFrame) -> dict[str, float]:
        scored = score_together(rows, trees, FEATURE_COLUMNS)
        return {r["sector"]: r["sharpe"] for r in om.strategy_sharpe(scored, settings.confidence_threshold).collect()}

    def shuffled(cid: int) -> dict[str, float]:
        columns = {s: of[cid] for s, of in found.items() if cid in of}
        return sharpes(om.shuffle_columns(test.where(F.col("sector").isin(sorted(columns))), columns, seed=seed + cid))

    ids = sorted({cid for of in found.values() for cid in of})
    base, *after = _run([lambda: sharpes(test), *[lambda c=c: shuffled(c) for c in ids]], parallelism)
    after = dict(zip(ids, after, strict=True))
    return {s: (base.get(s, 0.0), [(cid, cols, after[cid].get(s, 0.0), base.get(s, 0.0) - after[cid].get(s, 0.0)) for cid, cols in of.items()])
            for s, of in found.items()}


def select_features(losses, min_drop: float = 0.02) -> list[str]:
    """Features of clusters whose shuffle loss exceeds ``min_drop``; all
    features when no cluster does. Order follows the feature table."""
    keep = {f for _, cols, _, loss in losses if loss > min_drop for f in cols}
    return [f for f in FEATURE_COLUMNS if f in keep] or list(FEATURE_COLUMNS)


def run_tournament(spark: SparkSession, features: DataFrame, registry: str, trials_out: str,
                   settings: Settings = DEFAULT, parallelism: int = 8) -> DataFrame:
    """Per sector: grid x purged combinatorial splits -> out-of-sample trial
    returns; best trial by population Sharpe of daily returns; feature
    selection on a chronological holdout; final fit on all labelled rows
    with the selected features, registered as a candidate."""
    label = label_column(settings)
    sectors = _sectors(features, label, settings.min_sector_rows)
    if not sectors:
        return spark.createDataFrame([], "sector string, best_trial int, best_sharpe double, "
                                         "features array<string>, version long, model_path string")
    features = features.where(F.col("sector").isin(sectors))
    rows = split_rows(features, sector_splits(features, settings))
    tried = [(s, k, t) for s in sectors for k in range(_n_splits(settings)) for t in range(len(GRID))]
    trees = defaultdict(list)
    for (s, k, t), found in zip(tried, fit_together(rows, [Fit(s, k, *GRID[t], settings.fold_rounds) for s, k, t in tried], FEATURE_COLUMNS, label), strict=True):
        if found:
            trees[s, k].append((t, found))
    write_by_sector(trial_returns(rows, dict(trees), "next_ret", settings.confidence_threshold, settings), trials_out)
    trials = spark.read.parquet(trials_out)
    best = {r["sector"]: r for r in otr.best_trial(otr.daily_trial_returns(trials)).collect()}
    winners = {s: best[s]["trial_id"] if s in best else 0 for s in sectors}
    losses = cluster_losses(features, winners, label, settings, parallelism=parallelism)
    chosen = defaultdict(list)
    for s in sectors:
        chosen[tuple(select_features(losses[s][1] if s in losses else []))].append(s)

    def finish(columns):
        fits = [Fit(s, 0, *GRID[winners[s]], settings.final_rounds) for s in chosen[columns]]
        found = fit_together(features.withColumn("splits", F.lit("0")), fits, columns, label)
        return {fit.sector: (list(columns), as_model(trees, columns)) for fit, trees in zip(fits, found, strict=True) if trees}

    models = {s: found for part in _run([lambda c=c: finish(c) for c in chosen], parallelism) for s, found in part.items()}
    summary = []
    for sector, (columns, model) in sorted(models.items()):
        row = reg.register_model(spark, registry, sector, model, columns, FEATURE_COLUMNS)
        summary.append((sector, winners[sector], float(best[sector]["sharpe"]) if sector in best else 0.0, columns, row["version"], row["model_path"]))
    return spark.createDataFrame(summary, "sector string, best_trial int, best_sharpe double, "
                                          "features array<string>, version long, model_path string")


def write_feature_store(features: DataFrame, path: str) -> DataFrame:
    """Write the feature table by sector, refusing to replace it with nothing. The
    features are computed once, into a staging folder."""
    staged = materialize(features.hint("rebalance", "sector"), "features-stage")
    if staged.isEmpty():
        raise ValueError("empty feature table: refusing to overwrite the feature store")
    write_table(staged, path, "sector", rebalance=False)
    return features.sparkSession.read.parquet(path)


def evaluate(spark: SparkSession, trials: DataFrame, features: DataFrame, returns: DataFrame,
             registry: str, settings: Settings = DEFAULT, kurtosis: str = "raw") -> DataFrame:
    """For every sector with trial returns: deflated Sharpe of the champion
    trial, bootstrap Sharpe of the current candidate, promotion decision."""
    daily = otr.daily_trial_returns(trials)
    dsr = {r["sector"]: r for r in deflated_sharpe(daily, kurtosis).collect()}
    bench = materialize(otr.sector_benchmark(trials, returns), "benchmark")
    cands = reg.current_versions(spark, registry, reg.CANDIDATE).collect()
    cands = [c for c in cands if c["sector"] in dsr]

    def bootstrap(c):
        of = F.col("sector") == c["sector"]
        row = om.bootstrap_sharpe(features.where(of), bench.where(of), PipelineModel.load(c["model_path"]), list(c["features"]),
                                  seed=settings.bootstrap_seed, threshold=settings.confidence_threshold).first()
        return row["bootstrap_sharpe"] if row else 0.0

    decisions, out = [], []
    for c, bs in zip(cands, _run([lambda c=c: bootstrap(c) for c in cands], 8), strict=True):
        sector = c["sector"]
        d = dsr[sector]["dsr"]
        ok = d is not None and d >= settings.min_dsr and bs > 0
        if ok:
            decisions.append({"sector": sector, "version": c["version"], "model_path": c["model_path"],
                              "features": list(c["features"]), "trial_features": list(c["trial_features"]),
                              "dsr": d, "bootstrap_sharpe": bs})
        out.append((sector, c["version"], d, bs, ok))
    reg.promote(spark, registry, decisions)
    return spark.createDataFrame(out, "sector string, version long, dsr double, bootstrap_sharpe double, "
                                      "promoted boolean")



def train_candidates(spark: SparkSession, features: DataFrame, registry: str, settings: Settings = DEFAULT,
                     winners: dict[str, int] | None = None) -> list[dict]:
    """Fit one class-weighted model per sector on all labelled rows and
    register each as a candidate; fits share their jobs. ``winners`` names a
    sector's winning trial, whose parameters its model takes; else the last of ``GRID``."""
    label = label_column(settings)
    fits = [Fit(s, 0, *GRID[(winners or {}).get(s, len(GRID) - 1)], settings.final_rounds) for s in _sectors(features, label, 1)]
    found = fit_together(features.withColumn("splits", F.lit("0")), fits, FEATURE_COLUMNS, label)
    return [reg.register_model(spark, registry, fit.sector, as_model(trees, FEATURE_COLUMNS), FEATURE_COLUMNS)
            for fit, trees in zip(fits, found, strict=True) if trees]


# ---- named jobs over the input tables ---------------------------------------


def compile_feature_store(spark: SparkSession, root: str, out: str | None = None,
                          settings: Settings = DEFAULT) -> DataFrame:
    """Feature table with sentiment parsed from the scorer's replies, written
    by sector and returned as read back."""
    t = Tables(spark, root)
    sentiment = on.reply_scores_by_day(t.news, t.scorer_replies)
    feats = compile_features(t.bars, load_universe(t.constituents), sentiment, settings)
    return write_feature_store(feats, out or run_path(spark, "feature-store"))


def feature_drift(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Monthly mean and spread of every model input per sector beside the
    sector's long-run figures, over the same feature rows the store holds
    (sentiment from the scorer's replies)."""
    t = Tables(spark, root)
    sentiment = on.reply_scores_by_day(t.news, t.scorer_replies)
    feats = compile_features(t.bars, load_universe(t.constituents), sentiment, settings)
    return ofs.feature_drift(feats)


def score_headline_sentiment(spark: SparkSession, root: str, scorer=lexicon_scorer) -> DataFrame:
    """Score each distinct anonymised headline once with ``scorer`` and
    attach the mean score of each bar's headlines (0.0 without news)."""
    t = Tables(spark, root)
    bars = latest_bars(t.bars.select("ticker", "date", "received_at"))
    return on.sentiment_by_bar(bars, on.score_headlines(t.news, scorer))


def sector_tournament(spark: SparkSession, root: str, registry: str | None = None,
                      settings: Settings = DEFAULT) -> DataFrame:
    """Full tournament from raw tables: features with headline sentiment,
    grid x purged splits, winner, feature pruning and a registered candidate."""
    feats = feature_table(spark, root, lexicon_scorer, settings)
    return run_tournament(spark, feats, registry or run_path(spark, "registry"),
                          run_path(spark, "trial-returns"), settings)


def train_sector_model(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """One class-weighted boosted-tree model per sector: training rows,
    positives, total weight, number of trees and feature importances."""
    feats = feature_table(spark, root, None, settings)
    label = label_column(settings)
    depth, rate = GRID[3]

    def fit(sector):
        rows = om.training_frame(feats.where(F.col("sector") == sector), FEATURE_COLUMNS, label)
        stats = rows.agg(F.count("*").alias("n"), F.sum("label").alias("pos"), F.sum("weight").alias("w")).first()
        model = om.weighted_gbt(FEATURE_COLUMNS, depth, rate, settings.final_rounds).fit(rows)
        gbt = model.stages[-1]
        return (sector, int(stats["n"]), int(stats["pos"] or 0), float(stats["w"] or 0.0),
                int(gbt.getNumTrees), list(FEATURE_COLUMNS), [float(x) for x in gbt.featureImportances.toArray()])

    out = _run([lambda s=s: fit(s) for s in _sectors(feats, label, 1)], 4)
    return spark.createDataFrame(out, "sector string, rows long, positives long, weight double, trees int, "
                                      "features array<string>, importances array<double>")


def score_features(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Probability per feature row from its sector's registered model."""
    feats = feature_table(spark, root, None, settings)
    registry = run_path(spark, "registry")
    train_candidates(spark, feats, registry, settings)
    models = reg.load_models(spark, registry, reg.CANDIDATE)
    if not models:
        return spark.createDataFrame([], "ticker string, sector string, date date, probability double")
    parts = [om.score(feats.where(F.col("sector") == s), m, f).select("ticker", "sector", "date", "probability")
             for s, (m, f) in sorted(models.items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def error_rate(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Unweighted out-of-sample error rate per sector and purged split."""
    feats = feature_table(spark, root, None, settings)
    label = label_column(settings)
    sectors = _sectors(feats, label, settings.min_sector_rows)
    feats = feats.where(F.col("sector").isin(sectors))
    rows = split_rows(feats, sector_splits(feats, settings))
    fits = [Fit(s, k, *GRID[3], settings.fold_rounds) for s in sectors for k in range(_n_splits(settings))]
    trees = {f"{fit.split_id}/{fit.sector}": found for fit, found in zip(fits, fit_together(rows, fits, FEATURE_COLUMNS, label), strict=True) if found}
    tested = tested_rows(rows).withColumn("model", F.concat_ws("/", "split_id", "sector"))
    rates = om.error_rate(score_together(tested, trees, FEATURE_COLUMNS, "model"), ["sector", "split_id"], label, settings.confidence_threshold)
    found = {(r["sector"], r["split_id"]): r for r in rates.collect()}
    out = [(f.sector, f.split_id, found[f[:2]]["rows"], found[f[:2]]["error_rate"]) if f[:2] in found else (f.sector, f.split_id, 0, None) for f in fits]
    return spark.createDataFrame(out, "sector string, split_id int, rows long, error_rate double")


def _labelled_correlations(spark: SparkSession, root: str, settings: Settings) -> list[tuple[str, np.ndarray]]:
    """Rank correlations of the features, for every sector with a labelled row."""
    feats = feature_table(spark, root, None, settings)
    sectors = _sectors(feats, label_column(settings), 1)
    return sorted(rank_correlations(feats.where(F.col("sector").isin(sectors)), FEATURE_COLUMNS).items())


def feature_rank_correlation(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Spearman correlation of every feature pair, per sector."""
    out = [(sector, a, b, float(m[i, j])) for sector, m in _labelled_correlations(spark, root, settings)
           for i, a in enumerate(FEATURE_COLUMNS) for j, b in enumerate(FEATURE_COLUMNS)]
    return spark.createDataFrame(out, "sector string, feature_a string, feature_b string, rho double")


def feature_clusters(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Ward clusters of features by rank-correlation distance, cut at 0.5."""
    out = [(sector, f, int(c)) for sector, m in _labelled_correlations(spark, root, settings)
           for f, c in zip(FEATURE_COLUMNS, om.ward_clusters(m, 0.5), strict=True)]
    return spark.createDataFrame(out, "sector string, feature string, cluster int")


def _holdout_losses(spark, root, settings):
    feats, label = feature_table(spark, root, None, settings), label_column(settings)
    return cluster_losses(feats, dict.fromkeys(_sectors(feats, label, 1), 3), label, settings)


def cluster_importance(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Sharpe lost on holdout test dates when each feature cluster is shuffled."""
    out = [(sector, cid, cols, float(base), float(s), float(loss))
           for sector, (base, losses) in sorted(_holdout_losses(spark, root, settings).items()) for cid, cols, s, loss in losses]
    return spark.createDataFrame(out, "sector string, cluster int, features array<string>, "
                                      "base_sharpe double, shuffled_sharpe double, loss double")


def select_features_job(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Final feature list per sector: clusters losing more than 0.02 Sharpe
    when shuffled, or every feature when none does."""
    out = []
    for sector, (_, losses) in sorted(_holdout_losses(spark, root, settings).items()):
        kept = [cid for cid, _, _, loss in losses if loss > 0.02]
        out.append((sector, select_features(losses), kept, not kept))
    return spark.createDataFrame(out, "sector string, features array<string>, kept_clusters array<int>, kept_all boolean")


def winning_trials(trials: DataFrame) -> dict[str, int]:
    """sector -> the trial that won its tournament."""
    return {r["sector"]: r["trial_id"] for r in otr.best_trial(otr.daily_trial_returns(trials)).collect()}


def _trial_features(spark, root, settings):
    from tessera.plans.trials import close_returns
    t = Tables(spark, root)
    feats = feature_table(spark, root, None, settings, universe=trial_universe(spark, root))
    return t, feats, close_returns(t.bars)


def bootstrap_sharpe(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Seeded bootstrap Sharpe of each sector's candidate on resampled rows
    paired with resampled equal-weight benchmark returns."""
    t, feats, rets = _trial_features(spark, root, settings)
    registry = run_path(spark, "registry")
    train_candidates(spark, feats, registry, settings, winning_trials(t.trial_returns))
    bench = materialize(otr.sector_benchmark(t.trial_returns, rets), "benchmark")
    models = sorted(reg.load_models(spark, registry, reg.CANDIDATE).items())

    def one(sector, model, cols):
        of = F.col("sector") == sector
        r = om.bootstrap_sharpe(feats.where(of), bench.where(of), model, cols, seed=settings.bootstrap_seed,
                                threshold=settings.confidence_threshold).first()
        return sector, float(r["bootstrap_sharpe"]) if r else 0.0

    out = _run([lambda s=s, m=m, c=c: one(s, m, c) for s, (m, c) in models], 8)
    return spark.createDataFrame(out, "sector string, bootstrap_sharpe double")


def promote_candidates(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Register a candidate per sector, gate it on deflated and bootstrap
    Sharpe, promote the passers, and return the registry afterwards."""
    t, feats, rets = _trial_features(spark, root, settings)
    registry = run_path(spark, "registry")
    train_candidates(spark, feats, registry, settings, winning_trials(t.trial_returns))
    evaluate(spark, t.trial_returns, feats, rets, registry, settings)
    return reg.read_registry(spark, registry).select("sector", "version", "stage", "features", "dsr",
                                                      "bootstrap_sharpe")


def register_candidate(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Fit and register one candidate per sector; the registry rows."""
    feats = feature_table(spark, root, None, settings)
    registry = run_path(spark, "registry")
    train_candidates(spark, feats, registry, settings)
    return reg.read_registry(spark, registry).select("sector", "version", "stage", "model_path", "features")


def load_models(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Current champion and candidate per universe sector after registering
    candidates; a sector without a model in a stage shows nulls."""
    t = Tables(spark, root)
    feats = feature_table(spark, root, None, settings)
    registry = run_path(spark, "registry")
    train_candidates(spark, feats, registry, settings)
    sectors = load_universe(t.constituents).select("sector").distinct()
    out = None
    for stage in (reg.CHAMPION, reg.CANDIDATE):
        cur = reg.current_versions(spark, registry, stage).select("sector", "version", "model_path", "features")
        part = (sectors.join(cur, "sector", "left")
                .select("sector", F.lit(stage).alias("stage"), "version", "model_path", "features"))
        out = part if out is None else out.unionByName(part)
    return out


def evaluate_candidates(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """For each sector with trial returns: deflated and bootstrap Sharpe of
    its candidate, the promotion decision, and the champion trial's
    performance report."""
    from tessera.operators.reports import performance_summary
    t, feats, rets = _trial_features(spark, root, settings)
    registry = run_path(spark, "registry")
    train_candidates(spark, feats, registry, settings, winning_trials(t.trial_returns))
    decided = evaluate(spark, t.trial_returns, feats, rets, registry, settings)
    champ = otr.champion_daily(otr.daily_trial_returns(t.trial_returns)).select("sector", "date", "ret")
    return decided.join(performance_summary(champ, settings.periods_per_year), "sector", "left")
