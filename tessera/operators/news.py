"""Headline feed: landing, anonymisation, scoring requests and replies, and
attaching news and sentiment to bars.

The feed is heavily skewed (one name can carry a tenth of all stories), so
per-ticker work is written as aggregations that combine map-side before the
shuffle, and per-story work is keyed by ``headline_id``, which spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import strip, utc_date, utc_month
from tessera.functions.sentiment import reply_score, scoring_prompt, scoring_request
from tessera.functions.tickers import anonymize


def unique_stories(news: DataFrame) -> DataFrame:
    """One row per ``headline_id``, with ``date``, the UTC calendar date of
    publication.

    Repeats of an id are exact copies, so whole-row ``distinct`` keeps one
    row per id. It runs as a hash aggregate that drops copies map-side;
    ``dropDuplicates`` on the id would carry the text in its aggregation
    buffer and fall back to sorting the feed, the largest table."""
    return news.distinct().withColumn("date", utc_date("published_at"))


def usable_headlines(stories: DataFrame) -> DataFrame:
    """Stories with a headline that is not null and not blank after trimming."""
    return stories.where(F.col("headline").isNotNull() & (strip("headline") != ""))


def anonymize_headlines(news: DataFrame) -> DataFrame:
    """Each story's headline with its own ticker replaced by a neutral phrase."""
    stories = unique_stories(news).where(F.col("headline").isNotNull())
    return stories.select("headline_id", "ticker", anonymize("headline", "ticker").alias("anonymized"))


def sentiment_requests(news: DataFrame, model: str, system_prompt: str) -> DataFrame:
    """One scoring request per distinct anonymised, trimmed text, so each text
    is sent once however many stories share it; ``headlines`` counts them."""
    texts = (anonymize_headlines(news)
             .select("headline_id", strip("anonymized").alias("text"))
             .where(F.col("text").isNotNull() & (F.col("text") != "")))
    return (texts.groupBy("text").agg(F.count("*").alias("headlines"))
            .withColumn("prompt", scoring_prompt("text", system_prompt))
            .withColumn("request", scoring_request("prompt", model))
            .select("text", "prompt", "request", "headlines"))


def latest_replies(replies: DataFrame) -> DataFrame:
    """(headline_id, requested_at, score) of each headline's latest reply; the
    score is null on any failure."""
    latest = (replies.groupBy("headline_id")
              .agg(F.max_by(F.struct("status", "body"), "requested_at").alias("_r"), F.max("requested_at").alias("requested_at")))
    return latest.select("headline_id", "requested_at", reply_score(F.col("_r.body"), F.col("_r.status")).alias("score"))


def parse_replies(replies: DataFrame) -> DataFrame:
    """One score per headline from its latest reply; every failure scores a
    neutral 0.0 with ``ok = false``."""
    return latest_replies(replies).select("headline_id", F.coalesce("score", F.lit(0.0)).alias("score"),
                                          F.col("score").isNotNull().alias("ok"))


def reply_scores_by_day(news: DataFrame, replies: DataFrame) -> DataFrame:
    """Per (ticker, UTC publication date) with at least one scored story:
    ``scored`` stories and their mean parsed score as ``sentiment_score``.
    Aggregated before any join, so a heavily covered name adds one row per
    day."""
    scored = (usable_headlines(unique_stories(news)).select("headline_id", "ticker", "date")
              .join(parse_replies(replies), "headline_id", "inner"))
    return scores_by_day(scored)


def daily_sentiment(bars_dedup: DataFrame, news: DataFrame, replies: DataFrame) -> DataFrame:
    """Mean parsed score of each bar's scored headlines (same ticker, UTC
    publication date); 0.0 and ``scored = 0`` when the bar has none."""
    return on_bars(bars_dedup, reply_scores_by_day(news, replies))


def scores_by_day(scored_stories: DataFrame) -> DataFrame:
    """(ticker, date, scored, sentiment_score) from per-story scores."""
    return scored_stories.groupBy("ticker", "date").agg(F.count("*").alias("scored"),
                                                        F.avg("score").alias("sentiment_score"))


def on_bars(bars_dedup: DataFrame, per_day: DataFrame) -> DataFrame:
    """Every bar with its day's sentiment; 0.0 and ``scored = 0`` without news."""
    return (bars_dedup.select("ticker", "date").join(per_day, ["ticker", "date"], "left")
            .select("ticker", "date", F.coalesce("scored", F.lit(0)).cast("long").alias("scored"),
                    F.coalesce("sentiment_score", F.lit(0.0)).alias("sentiment_score")))


def attach_news(bars_dedup: DataFrame, news: DataFrame) -> DataFrame:
    """Left-join each bar with its day's usable headlines: their count and
    their texts ordered by publication time, then id.

    Headlines are first collapsed to one row per (ticker, date); the bar side
    then joins one row per key.
    """
    stories = usable_headlines(unique_stories(news))
    per_day = (stories.groupBy("ticker", "date")
               .agg(F.count("*").alias("headlines"),
                    F.sort_array(F.collect_list(F.struct("published_at", "headline_id", "headline")))
                    .alias("_items")))
    return (bars_dedup.select("ticker", "date", "close").join(per_day, ["ticker", "date"], "left")
            .select("ticker", "date", "close",
                    F.coalesce("headlines", F.lit(0)).cast("long").alias("headlines"),
                    F.coalesce(F.transform("_items", lambda s: s["headline"]),
                               F.array().cast("array<string>")).alias("texts")))


def normalized_text(c="headline"):
    """Trimmed, lower-cased headline; null when blank."""
    t = F.lower(strip(c))
    return F.when(t != "", t)


def news_daily_coverage(news: DataFrame, late_hours: int = 24) -> DataFrame:
    """Per ticker and UTC month of publication: stories, distinct normalised
    texts, distinct sources and stories received more than ``late_hours``
    after publication."""
    stories = unique_stories(news)
    late = (F.col("received_at").cast("long") - F.col("published_at").cast("long")) > late_hours * 3600
    return (stories.withColumn("month", utc_month("published_at"))
            .groupBy("ticker", "month")
            .agg(F.count("*").alias("stories"),
                 F.count_distinct(normalized_text()).alias("texts"),
                 F.count_distinct("source").alias("sources"),
                 F.count_if(late).alias("late")))


def approx_news_distinct(news: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per ticker: exact row count and HyperLogLog++ estimates of distinct
    stories and distinct normalised texts. The sketches merge map-side, so a
    hot ticker costs no more shuffle than a quiet one."""
    return (news.groupBy("ticker")
            .agg(F.count("*").alias("rows"),
                 F.approx_count_distinct("headline_id", rsd).alias("stories"),
                 F.approx_count_distinct(normalized_text(), rsd).alias("texts")))


def ask_scorer(requests: DataFrame, scorer, batch_rows: int = 512, in_flight: int = 20) -> DataFrame:
    """``requests`` (text and more) with the ``score`` that a caller-supplied batch
    scorer gives each text.

    ``scorer`` maps a pandas Series of texts to a Series of floats (an HTTP
    client to a scoring service, a local model, or the offline lexicon). It
    runs inside ``mapInPandas`` on at most ``batch_rows`` texts a call, with up
    to ``in_flight`` calls at once per task, so it has to be thread-safe. A call
    that fails is repeated on each half of its texts: only the text at fault,
    or one with a score that is no finite number, gets null.
    """
    from concurrent.futures import ThreadPoolExecutor

    import numpy as np
    import pandas as pd

    def scored(texts):
        try:
            found = pd.to_numeric(pd.Series(scorer(texts), index=texts.index), errors="coerce").astype("float64")
            return found.where(np.isfinite(found))
        except Exception:
            if len(texts) == 1:
                return pd.Series(np.nan, index=texts.index)
            half = len(texts) // 2
            return pd.concat([scored(texts.iloc[:half]), scored(texts.iloc[half:])])

    def run(batches):
        with ThreadPoolExecutor(in_flight) as pool:
            for pdf in batches:
                parts = [pdf["text"].iloc[i:i + batch_rows] for i in range(0, len(pdf), batch_rows)]
                if parts:
                    yield pdf.assign(score=pd.concat(list(pool.map(scored, parts))))

    schema = T.StructType([*requests.schema.fields, T.StructField("score", T.DoubleType())])
    return requests.mapInPandas(run, schema).withColumn("score", F.nanvl("score", F.lit(None).cast("double")))


def score_texts(requests: DataFrame, scorer, batch_rows: int = 512, in_flight: int = 20) -> DataFrame:
    """(text, score) from ``ask_scorer``; a text without a score is neutral (0.0)."""
    return ask_scorer(requests.select("text"), scorer, batch_rows, in_flight).withColumn("score", F.coalesce("score", F.lit(0.0)))


def headline_origins(news: DataFrame, replies: DataFrame) -> DataFrame:
    """(headline_id, origin, reply_score, text_key, text) for every story: where its
    sentiment comes from.

    ``blank``: no headline. ``reply``: its latest reply holds a score. ``copy``: another
    story with the same anonymised text has such a reply; the latest one counts, then the
    smallest id. ``scorer``: all others, the only ones with ``text``. Texts are matched by
    their digest, so long ones don't travel."""
    text = F.when(strip("headline") != "", strip(anonymize("headline", "ticker")))
    stories = unique_stories(news).select("headline_id", text.alias("text")).withColumn("text_key", F.md5("text"))
    own = latest_replies(replies).where("score is not null")
    stories = stories.join(own, "headline_id", "left")
    newest = F.struct("requested_at", -F.col("headline_id"))
    shared = (stories.where("score is not null and text is not null").groupBy("text_key")
              .agg(F.max_by("score", newest).alias("copied")))
    origin = (F.when(F.col("text").isNull(), "blank").when(F.col("score").isNotNull(), "reply")
              .when(F.col("copied").isNotNull(), "copy").otherwise("scorer"))
    found = stories.join(shared, "text_key", "left").withColumn("origin", origin)
    return found.select("headline_id", "origin", F.when(F.col("origin") != "blank", F.coalesce("score", "copied")).alias("reply_score"),
                        "text_key", F.when(F.col("origin") == "scorer", F.col("text")).alias("text"))


def score_headlines(news: DataFrame, scorer) -> DataFrame:
    """A score per usable story: anonymise, trim, score each distinct text
    once, and join the score back to every story with that text."""
    stories = (usable_headlines(unique_stories(news))
               .select("headline_id", "ticker", "date", strip(anonymize("headline", "ticker")).alias("text"))
               .where(F.col("text") != ""))
    distinct = stories.select("text").distinct()
    scored = score_texts(distinct, scorer)
    return stories.join(scored, "text", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))


def sentiment_by_bar(bars_dedup: DataFrame, scored_stories: DataFrame) -> DataFrame:
    """Mean story score per bar (ticker and UTC publication date); 0.0 and
    ``scored = 0`` when the bar has no story."""
    return on_bars(bars_dedup, scores_by_day(scored_stories))
