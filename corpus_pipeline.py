"""From raw documents to training tokens in five stages.

Each stage is a function of (spark, docs, data folder) that returns the documents
it keeps, with the columns it was given; the last one returns token ids. ``run``
writes every stage's result to the shared work folder and reads it for the next,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, mixing, quality, similar_sets, surrogates
from tessera.session import run_path

#: Documents that score below this go.
LEAST_QUALITY = 0.3
#: Key of the surrogates; set your own, and keep it secret, for real data.
SURROGATE_KEY = "documents"


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score_quality(docs, model, score_col="_score").filter(F.col("_score") >= LEAST_QUALITY).drop("_score")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each class of near duplicates."""
    return similar_sets.without_near_duplicates(spark, docs)


def pseudonymous_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by surrogates; n_chars follows the new text."""
    out = surrogates.replace_entities(spark, docs, SURROGATE_KEY)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that the sources meet their weights."""
    return mixing.mixed_documents(spark, docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    spec = bpe.read_tokenizer(bpe.default_tokenizer())
    return bpe.encode(docs.select("doc_id", "source", "text"), spec, keep_text=False)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("personal data", pseudonymous_documents),
    ("source mix", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = run_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
