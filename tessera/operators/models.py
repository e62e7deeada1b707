"""Model operators: class-weighted boosted trees per sector, scoring, error
rates, feature clustering, permutation importance and the bootstrap gate.

Training and scoring use MLlib: every fit is a distributed job over the
sector's rows. Only the model objects and the features x features
correlation matrix (bounded by the number of features) reach the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import ratio_or_zero

FALSE_POSITIVE_WEIGHT = 5.0
FALSE_NEGATIVE_WEIGHT = 1.0


def feature_list(df: DataFrame, metadata) -> list[str]:
    """Model inputs: every column that is not metadata, in table order."""
    meta = set(metadata)
    return [c for c in df.columns if c not in meta]


def complete_rows(df: DataFrame, features) -> DataFrame:
    """Rows whose features are all present (not null, not NaN)."""
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return df.where(cond)


def class_weight(label: str = "label", fp: float = FALSE_POSITIVE_WEIGHT, fn: float = FALSE_NEGATIVE_WEIGHT):
    """Asymmetric loss as sample weights: a wrong buy (label 0) costs ``fp``,
    a missed one ``fn``. Weighted log loss has gradient ``k(p - y)`` and
    hessian ``k p (1 - p)``, which is what the boosted trees minimise."""
    return F.when(F.col(label) == 0, F.lit(fp)).otherwise(F.lit(fn))


def training_frame(df: DataFrame, features, label: str) -> DataFrame:
    """Complete rows with a known label, the label as double and its weight."""
    rows = complete_rows(df.where(F.col(label).isNotNull()), features)
    return rows.withColumn("label", F.col(label).cast("double")).withColumn("weight", class_weight("label"))


def weighted_gbt(features, max_depth: int = 2, step_size: float = 0.05, rounds: int = 20,
                 seed: int = 42) -> Pipeline:
    """Assembler plus class-weighted gradient-boosted trees."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight", maxDepth=max_depth,
                        stepSize=step_size, maxIter=rounds, seed=seed, maxBins=32)
    return Pipeline(stages=[assembler, gbt])


def train_model(df: DataFrame, features, label: str = "target_label", max_depth: int = 2,
                step_size: float = 0.05, rounds: int = 20, seed: int = 42) -> PipelineModel:
    """Fit the weighted boosted-tree model on rows with a label."""
    return weighted_gbt(features, max_depth, step_size, rounds, seed).fit(training_frame(df, features, label))


def score(df: DataFrame, model: PipelineModel, features) -> DataFrame:
    """Add ``probability`` (of label 1) to complete rows."""
    out = model.transform(complete_rows(df, features))
    keep = [c for c in df.columns]
    return out.select(*keep, vector_to_array("probability")[1].alias("probability"))


def error_rate(scored: DataFrame, keys, label: str = "target_label", threshold: float = 0.5) -> DataFrame:
    """Unweighted share of rows where ``probability > threshold`` disagrees
    with the label."""
    wrong = ((F.col("probability") > threshold).cast("int") != F.col(label)).cast("double")
    return (scored.where(F.col(label).isNotNull()).groupBy(*keys)
            .agg(F.count("*").alias("rows"), F.avg(wrong).alias("error_rate")))


def correlation_table(spark, sector: str, features, m: np.ndarray) -> DataFrame:
    rows = [(sector, a, b, float(m[i, j])) for i, a in enumerate(features) for j, b in enumerate(features)]
    return spark.createDataFrame(rows, "sector string, feature_a string, feature_b string, rho double")


def ward_clusters(corr: np.ndarray, cut: float = 0.5) -> list[int]:
    """Ward agglomerative clustering of features with distance
    ``sqrt(clip((1 - rho) / 2, 0, 1))``, cut where merge heights exceed ``cut``.

    Runs on the driver over a features x features matrix. Merges follow the
    Lance-Williams update for Ward's method; cluster labels are 1-based in
    order of first appearance.
    """
    n = corr.shape[0]
    if n == 0:
        return []
    d = np.sqrt(np.clip((1.0 - corr) / 2.0, 0.0, 1.0))
    np.fill_diagonal(d, 0.0)
    members = {i: [i] for i in range(n)}
    size = {i: 1 for i in range(n)}
    dist = {(i, j): d[i, j] for i in range(n) for j in range(i + 1, n)}
    nxt = n
    while len(members) > 1:
        (a, b), h = min(dist.items(), key=lambda kv: (kv[1], kv[0]))
        if h > cut:
            break
        new = nxt
        nxt += 1
        for c in list(members):
            if c in (a, b):
                continue
            dac = dist[(min(a, c), max(a, c))]
            dbc = dist[(min(b, c), max(b, c))]
            t = size[a] + size[b] + size[c]
            val = ((size[a] + size[c]) * dac ** 2 + (size[b] + size[c]) * dbc ** 2 - size[c] * h ** 2) / t
            dist[(c, new)] = math.sqrt(max(val, 0.0))
        members[new] = members.pop(a) + members.pop(b)
        size[new] = size.pop(a) + size.pop(b)
        dist = {k: v for k, v in dist.items() if a not in k and b not in k}
    labels = [0] * n
    order = sorted(members.values(), key=min)
    for cid, group in enumerate(order, start=1):
        for i in group:
            labels[i] = cid
    return labels


def dense_index(df: DataFrame, part: str, order_cols, rows_per_bucket: int = 200_000,
                seed: int = 42, name: str = "_idx") -> DataFrame:
    """A 0-based row index within each ``part`` value without one window over
    the whole group: rows are hashed into buckets, numbered within their
    bucket, and offset by the sizes of the earlier buckets."""
    counts = df.groupBy(part).count().collect()
    n_buckets = max(1, max((r["count"] for r in counts), default=0) // rows_per_bucket + 1)
    b = F.pmod(F.xxhash64(F.lit(seed), *order_cols), F.lit(n_buckets))
    x = df.withColumn("_bucket", b)
    x = x.withColumn("_rn", F.row_number().over(Window.partitionBy(part, "_bucket").orderBy(*order_cols)))
    sizes = x.groupBy(part, "_bucket").agg(F.count("*").alias("_sz"))
    wo = Window.partitionBy(part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_sz").over(wo), F.lit(0)))
    return (x.join(offsets.select(part, "_bucket", "_off"), [part, "_bucket"])
            .withColumn(name, F.col("_off") + F.col("_rn") - 1)
            .drop("_bucket", "_rn", "_off"))


def with_positions(df: DataFrame, part: str = "sector", keys=("ticker", "date")) -> DataFrame:
    """``df`` with ``_pos``, the rows' positions for :func:`shuffle_columns`, which many
    shuffles of the same rows can share."""
    return dense_index(df, part, [F.col(k) for k in keys], name="_pos")


def shuffle_columns(df: DataFrame, columns, part: str = "sector", keys=("ticker", "date"),
                    seed: int = 7) -> DataFrame:
    """Permute ``columns`` together across the rows of each ``part``: row i
    takes the values of the row at the same position in a seeded hash order.
    Other columns stay in place. A dict names each part's own columns. Rows that
    :func:`with_positions` has numbered are not numbered again."""
    own = columns if isinstance(columns, dict) else None
    moved = [c for c in df.columns if c in ({x for of in own.values() for x in of} if own is not None else columns)]
    natural = df if "_pos" in df.columns else with_positions(df, part, keys)
    hashed = dense_index(df.select(part, *keys, *moved), part,
                         [F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])], name="_pos")
    donor = hashed.select(part, "_pos", *[F.col(c).alias(f"_s_{c}") for c in moved])

    def value(c):
        if own is None:
            return F.col(f"_s_{c}").alias(c)
        return F.when(F.col(part).isin([p for p, of in own.items() if c in of]), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)

    return natural.join(donor, [part, "_pos"]).select(*[value(c) if c in moved else c for c in df.columns])


def strategy_sharpe(scored: DataFrame, threshold: float = 0.5, key: str = "sector") -> DataFrame:
    """Population Sharpe of ``signal * next_ret`` per ``key`` (next_ret is
    the ticker's following one-bar return, precomputed on the feature rows)."""
    r = F.when(F.col("probability") > threshold, F.col("next_ret")).otherwise(F.lit(0.0))
    return (scored.groupBy(key).agg(F.avg(r).alias("_m"), F.stddev_pop(r).alias("_s"))
            .select(key, ratio_or_zero("_m", "_s").alias("sharpe")))


def bootstrap_sharpe(features: DataFrame, benchmark: DataFrame, model: PipelineModel | None, feature_cols,
                     draws: int | None = None, seed: int = 42, threshold: float = 0.5,
                     key: str = "sector") -> DataFrame:
    """Seeded bootstrap gate: draw T feature rows and T benchmark returns
    with replacement (T = number of benchmark dates unless given), score the
    rows, and take the Sharpe of ``signal * return`` over the pairs; 0 without
    a model. Row draws are hashes of (seed, draw number) into dense row
    indexes, so the resample is reproducible and needs no collect."""
    if model is None:
        return features.select(key).distinct().withColumn("bootstrap_sharpe", F.lit(0.0))
    f = dense_index(complete_rows(features, feature_cols), key, [F.col("ticker"), F.col("date")], name="_row")
    b = dense_index(benchmark.where(F.col("benchmark").isNotNull()), key, [F.col("date")], name="_brow")
    nf = f.groupBy(key).agg(F.count("*").alias("_nf"))
    nb = b.groupBy(key).agg(F.count("*").alias("_nb"))
    sizes = nf.join(nb, key)
    t = sizes.withColumn("_t", F.lit(draws).cast("long") if draws else F.col("_nb"))
    d = (t.withColumn("_draw", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_t") - 1)))
         .withColumn("_row", F.pmod(F.xxhash64(F.lit(seed), F.lit("row"), F.col("_draw")), F.col("_nf")))
         .withColumn("_brow", F.pmod(F.xxhash64(F.lit(seed), F.lit("ret"), F.col("_draw")), F.col("_nb"))))
    drawn = (d.join(f, [key, "_row"]).join(b.select(key, "_brow", "benchmark"), [key, "_brow"]))
    scored = score(drawn, model, feature_cols)
    r = F.when(F.col("probability") > threshold, F.col("benchmark")).otherwise(F.lit(0.0))
    return (scored.groupBy(key).agg(F.avg(r).alias("_m"), F.stddev_pop(r).alias("_s"))
            .select(key, ratio_or_zero("_m", "_s").alias("bootstrap_sharpe")))


def score_by_sector(rows: DataFrame, models: dict) -> DataFrame:
    """Feature rows as (ticker, date, close, atr, sentiment, probability),
    each scored by its sector's model; sectors without a model keep a null
    probability. One scoring job per sector model, unioned."""
    parts = []
    for sector, (model, cols) in sorted(models.items()):
        parts.append(score(rows.where(F.col("sector") == sector), model, cols)
                     .select("ticker", "date", "probability"))
    base = rows.select("ticker", "date", "close", "atr", F.col("sentiment_score").alias("sentiment"))
    if not parts:
        return base.withColumn("probability", F.lit(None).cast("double"))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return base.join(scored, ["ticker", "date"], "left")
