"""The decision step on rows built here, against a plain-Python statement of
the rules: every account meets every snapshot ticker, and each pair gets
exactly one of NO_SIGNAL, VETO, HOLD or BUY."""

from __future__ import annotations

import datetime as dt
import math


def _expected(snapshot, accounts, holdings, threshold=0.5, mult=2.0, risk=0.02):
    held = {(a, t): q for a, t, q in holdings}
    out = {}
    for acc, bp in accounts:
        if bp is None:
            continue
        for ticker, date, close, atr, prob, _ in snapshot:
            reason, size = None, 0
            rps = None if atr is None else mult * atr
            if rps is None or rps <= 0:
                reason = "INVALID_VOLATILITY"
            else:
                size = math.floor(min(bp * risk / rps, bp / close))
                if size < 1:
                    reason, size = "INSUFFICIENT_CAPITAL", 0
            h = held.get((acc, ticker), 0.0)
            delta = size - h
            order = delta if reason is None and delta > 0 else 0.0
            if prob is None or prob <= threshold:
                signal = "NO_SIGNAL"
            elif reason is not None:
                signal = "VETO"
            elif order <= 0:
                signal = "HOLD"
            else:
                signal = "BUY"
            out[(acc, ticker)] = (signal, order if signal == "BUY" else 0.0,
                                  reason if signal == "VETO" else None)
    return out


def test_decision_hit_rate_hand_built(spark):
    from tessera.operators.ledger import decision_hit_rate
    d = dt.date
    at = dt.datetime(2024, 3, 1, 12)
    ledger_schema = ("decision_id long, batch_id long, account_id long, decided_at timestamp, date date, "
                     "ticker string, signal string, probability double, sentiment double, qty double, "
                     "limit_price double, veto_reason string")

    def row(i, ticker, day, signal):
        return (i, 1, 7, at, day, ticker, signal, 0.9, None, 1.0, 10.0, None)

    ledger = spark.createDataFrame([
        row(1, "A", d(2024, 3, 1), "BUY"), row(1, "A", d(2024, 3, 1), "BUY"),  # a replayed row
        row(2, "A", d(2024, 3, 4), "BUY"),   # next close lower
        row(3, "A", d(2024, 3, 5), "BUY"),   # last bar: no next close
        row(4, "B", d(2024, 3, 1), "buy"),   # not an exact BUY
        row(5, "Z", d(2024, 4, 1), "BUY"),   # no bars at all
        row(6, "A", d(2024, 3, 1), "HOLD"),
    ], ledger_schema)
    bars = spark.createDataFrame([
        ("A", d(2024, 3, 1), 10.0, dt.datetime(2024, 3, 1, 22)),
        ("A", d(2024, 3, 4), 12.0, dt.datetime(2024, 3, 4, 22)),
        ("A", d(2024, 3, 4), 11.0, dt.datetime(2024, 3, 5, 9)),   # restated later: 11 counts
        ("A", d(2024, 3, 5), 10.5, dt.datetime(2024, 3, 5, 22)),
        ("B", d(2024, 3, 1), 5.0, dt.datetime(2024, 3, 1, 22)),
    ], "ticker string, date date, close double, received_at timestamp")
    got = {r["month"]: r.asDict() for r in decision_hit_rate(ledger, bars).collect()}
    march = got[d(2024, 3, 1)]
    assert (march["buys"], march["scored"], march["hits"]) == (3, 2, 1)
    assert march["hit_rate"] == 0.5
    assert abs(march["mean_next_ret"] - ((11 / 10 - 1) + (10.5 / 11 - 1)) / 2) < 1e-12
    april = got[d(2024, 4, 1)]
    assert (april["buys"], april["scored"], april["hits"]) == (1, 0, 0)
    assert april["hit_rate"] is None and april["mean_next_ret"] is None
