"""Ticker normalisation and headline anonymisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.columns import col

NEUTRAL_NAME = "the company"


def normalize_ticker(symbol) -> Column:
    """Scraped share-class symbols use dots (``ABCD.B``); the quote feed uses
    dashes (``ABCD-B``). Every dot becomes a dash, nothing else changes."""
    return F.translate(col(symbol), ".", "-")


def ticker_word_pattern(ticker) -> Column:
    """Regex matching the ticker as a whole word, literally and in any case.

    Word boundaries are explicit look-arounds over Unicode letters, digits and
    underscore, so ``VQX`` inside ``VQXX`` is left alone. ``\\Q...\\E`` quotes
    the ticker; a literal ``\\E`` inside it is split out of the quoted run.
    """
    quoted = F.concat(F.lit("\\Q"), F.replace(col(ticker), F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
    return F.concat(F.lit("(?iu)(?<![\\p{L}\\p{N}_])"), quoted, F.lit("(?![\\p{L}\\p{N}_])"))


def anonymize(headline, ticker, replacement: str = NEUTRAL_NAME) -> Column:
    """Replace whole-word occurrences of the row's own ticker by a neutral
    phrase, so a sentiment scorer cannot key on the symbol."""
    return F.regexp_replace(col(headline), ticker_word_pattern(ticker), F.lit(replacement))
