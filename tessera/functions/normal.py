"""Standard normal distribution and quantile as vectorised Column functions.

Spark SQL has no ``erf``. These Arrow-batched UDFs wrap the standard
library's ``NormalDist`` (accurate to about 1e-15). They are applied only to
per-sector summary rows, never to the bar-level data.
"""

from __future__ import annotations

from statistics import NormalDist

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

_STD = NormalDist()


def _cdf(x):
    if x is None or x != x:
        return None
    return _STD.cdf(float(x))


def _ppf(p):
    if p is None or p != p or p <= 0.0 or p >= 1.0:
        return None
    return _STD.inv_cdf(float(p))


@pandas_udf(DoubleType())
def norm_cdf(x: pd.Series) -> pd.Series:
    """P(Z <= x) for a standard normal Z; null for null input."""
    return x.map(_cdf).astype("float64")


@pandas_udf(DoubleType())
def norm_ppf(p: pd.Series) -> pd.Series:
    """Standard normal quantile; null outside (0, 1)."""
    return p.map(_ppf).astype("float64")
