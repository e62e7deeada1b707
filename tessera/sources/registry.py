"""Model registry: saved fitted models plus an append-only table of versions.

Layout below the registry folder: ``models/<sector>/v<version>`` holds a saved
``PipelineModel``; ``versions`` is a Parquet table with one row per
registration or promotion (sector, version, stage, model path, ordered
feature lists, gate statistics, time).
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.schemas import REGISTRY
from tessera.sources.tables import read_if_written

CANDIDATE = "candidate"
CHAMPION = "champion"


def _versions_path(registry: str) -> str:
    return f"{registry.rstrip('/')}/versions"


def read_registry(spark: SparkSession, registry: str) -> DataFrame:
    """All registry rows; an empty typed table when nothing is registered."""
    found = read_if_written(spark, _versions_path(registry), REGISTRY)
    return spark.createDataFrame([], REGISTRY) if found is None else found


def _safe(sector: str) -> str:
    return re.sub(r"[^A-Za-z0-9_-]+", "_", sector)


def register_model(spark: SparkSession, registry: str, sector: str, model: PipelineModel, features,
                   trial_features=None) -> dict:
    """Save a fitted model as the sector's next version, stage candidate."""
    current = read_registry(spark, registry).where(F.col("sector") == sector).agg(F.max("version")).first()[0]
    version = (current or 0) + 1
    path = f"{registry.rstrip('/')}/models/{_safe(sector)}/v{version}"
    model.write().overwrite().save(path)
    row = {"sector": sector, "version": version, "stage": CANDIDATE, "model_path": path,
           "features": list(features), "trial_features": list(trial_features or features),
           "dsr": None, "bootstrap_sharpe": None,
           "registered_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)}
    append_registry(spark, registry, [row])
    return row


def append_registry(spark: SparkSession, registry: str, rows) -> None:
    if not rows:
        return
    spark.createDataFrame([tuple(r[f] for f in REGISTRY.fieldNames()) for r in rows], REGISTRY) \
        .write.mode("append").parquet(_versions_path(registry))


def current_versions(spark: SparkSession, registry: str, stage: str = CHAMPION) -> DataFrame:
    """Latest registry row per sector with the given stage."""
    reg = read_registry(spark, registry).where(F.col("stage") == stage)
    latest = F.max_by(F.struct(*[c for c in REGISTRY.fieldNames() if c != "sector"]), "version")
    return reg.groupBy("sector").agg(latest.alias("_r")).select("sector", "_r.*")


def load_models(spark: SparkSession, registry: str, stage: str = CHAMPION) -> dict:
    """sector -> (PipelineModel, features) for the current version of
    ``stage``; sectors without one are absent."""
    out = {}
    for r in current_versions(spark, registry, stage).collect():
        out[r["sector"]] = (PipelineModel.load(r["model_path"]), list(r["features"]))
    return out


def promote(spark: SparkSession, registry: str, decisions) -> None:
    """Append champion rows for promoted candidates. ``decisions`` holds
    dicts with sector, version, model_path, features, trial_features, dsr and
    bootstrap_sharpe."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [dict(d, stage=CHAMPION, registered_at=now) for d in decisions]
    append_registry(spark, registry, rows)
