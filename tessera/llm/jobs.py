"""Jobs over the tables of a data folder, each a function of (spark, root)
returning one row per document, page, query or capture. ``root`` holds
``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import adaptive_rules, bpe, mixing, order_minhash, quality, repeated_passages, similar_sets, surrogates, topk, warc
from tessera.session import run_path


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at 150% of
    all words and weights 3, 1, 2 in the order of the sources' names."""
    mixed = mixing.mix(spark, _read(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def encoded_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to,
    for comparing tokenised corpora without storing them."""
    spec = bpe.read_tokenizer(tokenizer or bpe.default_tokenizer())
    ids = bpe.encode(_read(spark, root, "documents").select("doc_id", "text"), spec, keep_text=False)
    return bpe.decode(ids, spec).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, root: str, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes all pages as web archives, repeated pages as revisits of the one
    with the smallest id, and lists what the archives hold when read back.
    ``captured`` dates the records, as pages carry no fetch time."""
    pages = _read(spark, root, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").alias("payload"), F.lit(captured).alias("date"))
    path = run_path(spark, "archives")
    warc.write_archives(warc.mark_revisits(pages), path)
    records = warc.read_archives(spark, path, payloads=False).filter("kind = 'record'")
    number = lambda c: F.regexp_extract(c, r"^<urn:record:(-?\d+)>$", 1).try_cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          number("refers_to").alias("refers_to"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 vectors with the highest inner product for every hundredth vector."""
    path = run_path(spark, "vectors")
    topk.whole_vectors(_read(spark, root, "embeddings")).write.parquet(path)
    vectors = spark.read.parquet(path)
    return topk.top_k(vectors, vectors.filter("vec_id % 100 = 0"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from a classifier fitted on the labelled
    documents outside the held-out fifth, so that the held-out rows measure it."""
    documents = _read(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality.fit_quality(documents, _read(spark, root, "labels").filter(~held_out))
    scored = quality.score_quality(documents, model).drop("text")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def pseudonymous_documents(spark: SparkSession, root: str, key: str = "documents") -> DataFrame:
    """Every document with its personal data replaced by surrogates under
    ``key``, and how many entities were replaced."""
    return surrogates.replace_entities(spark, _read(spark, root, "documents").select("doc_id", "text"), key, count_col="n_replaced")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates of every document: texts linked by sharing
    75% of their five-word shingles, named by the smallest doc_id."""
    return similar_sets.near_duplicates(spark, _read(spark, root, "documents"))


def fingerprinted_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy whose last quarter
    comes from the next document, and how alike the fingerprints are: a check
    that likeness follows edits."""
    texts = _read(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    own = order_minhash.with_fingerprint(texts, F.col("text"), "print")
    rows = order_minhash.with_next(spark, own, "doc_id", ["text", "print"]).withColumn("n_chars", F.length("text").cast("long"))
    replaced = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - replaced).cast("int")), F.substring("next_text", F.lit(1), replaced))
    rows = order_minhash.with_fingerprint(rows.withColumn("edited", edited), F.col("edited"), "edited_print")
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                       order_minhash.written(F.col("print")).alias("fingerprint"),
                       order_minhash.written(F.col("edited_print")).alias("edited_fingerprint"),
                       order_minhash.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                       order_minhash.likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur
    more than once, as counts and a digest."""
    left = repeated_passages.without_repeated(spark, _read(spark, root, "documents"), keep_first=False)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """What the quality rules count in every document, and whether it is kept under
    the limits of its language and source."""
    judged = adaptive_rules.judge_documents(spark, _read(spark, root, "documents").select("doc_id", "lang", "source", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
