"""Sentiment scoring requests and replies as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.columns import col


def scoring_prompt(text, system_prompt: str) -> Column:
    """``<system prompt>\\n\\nHeadline: <text>``."""
    return F.concat(F.lit(system_prompt), F.lit("\n\nHeadline: "), col(text))


def scoring_request(prompt, model: str) -> Column:
    """The JSON request body sent to a text-generation scorer."""
    return F.to_json(F.struct(F.lit(model).alias("model"), col(prompt).alias("prompt"),
                              F.lit(False).alias("stream"), F.lit("json").alias("format")))


#: How JSON writes a number.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def reply_score(body, status=None) -> Column:
    """Sentiment score held in a scorer reply, null on any failure.

    The reply body is JSON whose ``response`` field holds, as a string,
    another JSON document with ``sentiment_score``. A quoted number counts;
    values are not clamped. A failed status, a null or non-JSON body, a
    missing or non-JSON response, or a missing, non-numeric or infinite score
    all give null.
    """
    response = F.get_json_object(col(body), "$.response")
    raw = F.get_json_object(response, "$.sentiment_score")
    score = F.when(raw.rlike(JSON_NUMBER), raw.try_cast("double"))
    score = F.when(F.abs(score) < float("inf"), score)
    if status is not None:
        score = F.when(col(status) == 200, score)
    return score
