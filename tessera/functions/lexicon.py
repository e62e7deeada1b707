"""Offline headline scorer: a small finance word list.

Used when no scoring service is supplied. Score = (positive - negative) /
(positive + negative) word hits, 0.0 when there is none; always in [-1, 1].
"""

from __future__ import annotations

import re

import pandas as pd

# Words that signal good news for the company in a headline.
POSITIVE_WORDS = frozenset({
    "approval", "beat", "beats", "buyback", "expands", "gain", "gains", "growth", "raises", "record",
    "secures", "strong", "surge", "surges", "upgrade", "wins",
})

# Words that signal bad news for the company in a headline.
NEGATIVE_WORDS = frozenset({
    "cut", "cuts", "delay", "delays", "downgrade", "falls", "lawsuit", "loss", "misses", "probe",
    "recall", "slump", "warns", "weak",
})

_WORD = re.compile(r"[a-z]+")


def lexicon_score(text) -> float:
    if not isinstance(text, str):
        return 0.0
    words = _WORD.findall(text.lower())
    pos = sum(w in POSITIVE_WORDS for w in words)
    neg = sum(w in NEGATIVE_WORDS for w in words)
    return 0.0 if pos + neg == 0 else (pos - neg) / (pos + neg)


def lexicon_scorer(texts: pd.Series) -> pd.Series:
    """Batch scorer with the signature every scorer follows: texts -> scores."""
    return texts.map(lexicon_score).astype("float64")
