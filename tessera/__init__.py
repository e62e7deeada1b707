"""tessera: a Spark-native research engine for daily equity data.

Turns daily price bars, headlines and scorer replies into volatility, liquidity,
crash-risk and sentiment features and labels; cross-validates models per
sector under purged combinatorial splits; tests the winners for overfitting;
and produces performance reports, risk-sized order tables and a decision
ledger, in batch or as a stream. Everything is DataFrame, MLlib or Structured
Streaming code that runs unchanged on a cluster.
"""

from tessera.settings import Settings

__all__ = ["Settings"]
