"""Declared schemas of every input and stored table.

Reading with a declared schema skips inference and fixes the column types the
operators rely on, whatever the files happen to contain.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


CONSTITUENTS = _s(("row_no", LongType()), ("symbol", StringType()),
                  ("gics_sector", StringType()), ("security", StringType()))

MEMBERSHIP = _s(("ticker", StringType()), ("sector", StringType()),
                ("valid_from", DateType()), ("valid_to", DateType()))

BAR_VALUES = [("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
              ("close", DoubleType()), ("volume", LongType())]

BARS = _s(("ticker", StringType()), ("date", DateType()), *BAR_VALUES,
          ("received_at", TimestampType()))

NEWS = _s(("headline_id", LongType()), ("ticker", StringType()),
          ("published_at", TimestampType()), ("received_at", TimestampType()),
          ("source", StringType()), ("headline", StringType()))

SCORER_REPLIES = _s(("headline_id", LongType()), ("requested_at", TimestampType()),
                    ("status", IntegerType()), ("body", StringType()))

ACCOUNTS = _s(("account_id", LongType()), ("buying_power", DoubleType()),
              ("status", StringType()), ("currency", StringType()),
              ("updated_at", TimestampType()))

POSITIONS = _s(("account_id", LongType()), ("ticker", StringType()), ("qty", DoubleType()),
               ("avg_entry_price", DoubleType()), ("as_of", TimestampType()))

LEDGER = _s(("decision_id", LongType()), ("batch_id", LongType()), ("account_id", LongType()),
            ("decided_at", TimestampType()), ("date", DateType()), ("ticker", StringType()),
            ("signal", StringType()), ("probability", DoubleType()), ("sentiment", DoubleType()),
            ("qty", DoubleType()), ("limit_price", DoubleType()), ("veto_reason", StringType()))

TRIAL_RETURNS = _s(("sector", StringType()), ("trial_id", IntegerType()),
                   ("split_id", IntegerType()), ("path_id", IntegerType()),
                   ("ticker", StringType()), ("date", DateType()), ("ret", DoubleType()))

REGISTRY = _s(("sector", StringType()), ("version", LongType()), ("stage", StringType()),
              ("model_path", StringType()), ("features", ArrayType(StringType())),
              ("trial_features", ArrayType(StringType())), ("dsr", DoubleType()),
              ("bootstrap_sharpe", DoubleType()), ("registered_at", TimestampType()))

TABLES = {
    "constituents": CONSTITUENTS,
    "membership": MEMBERSHIP,
    "bars": BARS,
    "news": NEWS,
    "scorer_replies": SCORER_REPLIES,
    "accounts": ACCOUNTS,
    "positions": POSITIONS,
    "ledger": LEDGER,
    "trial_returns": TRIAL_RETURNS,
}

