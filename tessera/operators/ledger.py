"""Decision-ledger views for monitoring.

Writers may replay a batch, so the same ``decision_id`` can appear more than
once; replays are identical and count once everywhere. Signals are compared
exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import valid_price
from tessera.operators.bars import latest_bars

LEDGER_COLUMNS = ["decision_id", "batch_id", "account_id", "decided_at", "date", "ticker",
                  "signal", "probability", "sentiment", "qty", "limit_price", "veto_reason"]


def unique_decisions(ledger: DataFrame) -> DataFrame:
    """One row per ``decision_id``. Replayed rows are exact copies, so
    whole-row ``distinct`` keeps one per id as a hash aggregate that drops
    copies map-side, without sorting the ledger."""
    return ledger.distinct()


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Decisions evaluated, mean sentiment of decisions that have one, and
    decisions vetoed; one row."""
    d = unique_decisions(ledger)
    return d.agg(F.count("*").alias("evaluations"),
                 F.avg("sentiment").alias("avg_sentiment"),
                 F.count_if(F.col("signal") == "VETO").alias("vetoes"))


def executed_orders(ledger: DataFrame) -> DataFrame:
    """Buy decisions that became orders."""
    return unique_decisions(ledger.where(F.col("signal") == "BUY")).select(*LEDGER_COLUMNS)


def vetoed_orders(ledger: DataFrame) -> DataFrame:
    """Signals blocked by a risk check: when, which ticker, probability, why."""
    return (unique_decisions(ledger.where(F.col("signal") == "VETO"))
            .select("decision_id", "decided_at", "ticker", "probability", "veto_reason"))


def daily_outcomes(ledger: DataFrame) -> DataFrame:
    """Decisions and bought notional per trading date and signal."""
    notional = F.when(F.col("qty").isNotNull() & F.col("limit_price").isNotNull(),
                      F.col("qty") * F.col("limit_price"))
    return (unique_decisions(ledger).groupBy("date", "signal")
            .agg(F.count("*").alias("decisions"),
                 F.coalesce(F.sum(notional), F.lit(0.0)).alias("notional")))


def account_turnover(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account and trading date with at least one buy: buys, shares and
    dollars bought (at the limit price), and that notional as a share of the
    account's buying power (null when the buying power is unknown or 0).

    Buys are reduced to one row per (account, date) before the account table
    joins, so the join adds one small row per key.
    """
    buys = executed_orders(ledger)
    notional = F.when(F.col("qty").isNotNull() & F.col("limit_price").isNotNull(),
                      F.col("qty") * F.col("limit_price"))
    per_day = (buys.groupBy("account_id", "date")
               .agg(F.count("*").alias("buys"),
                    F.coalesce(F.sum("qty"), F.lit(0.0)).alias("shares"),
                    F.coalesce(F.sum(notional), F.lit(0.0)).alias("notional")))
    bp = accounts.select("account_id", "buying_power")
    share = F.when(F.col("buying_power") != 0, F.col("notional") / F.col("buying_power"))
    return (per_day.join(bp, "account_id", "left")
            .select("account_id", "date", "buys", "shares", "notional", "buying_power",
                    share.alias("buying_power_used")))


def decision_hit_rate(ledger: DataFrame, bars: DataFrame) -> DataFrame:
    """Did the buys pay? Per calendar month of the decision date: ``buys``
    (unique BUY decisions), ``scored`` (those whose bar has a next bar),
    ``hits`` (next close above the decision bar's close), ``hit_rate`` and
    ``mean_next_ret`` (mean next-bar close-to-close return per scored buy).

    Bars are the latest version per (ticker, date) with a valid close. Buys
    are first counted per (ticker, date) by a hash aggregation, so a heavily
    traded ticker collapses map-side and the join with the bar returns meets
    one row per key on each side.
    """
    buys = (unique_decisions(ledger.select("decision_id", "ticker", "date", "signal"))
            .where(F.col("signal") == "BUY").groupBy("ticker", "date").agg(F.count("*").alias("n")))
    clean = latest_bars(bars.select("ticker", "date", "close", "received_at")).where(valid_price("close"))
    nxt = F.lead("close").over(Window.partitionBy("ticker").orderBy("date")) / F.col("close") - 1
    rets = clean.select("ticker", "date", nxt.alias("next_ret"))
    joined = buys.join(rets, ["ticker", "date"], "left")
    scored = F.when(F.col("next_ret").isNotNull(), F.col("n")).otherwise(0)
    out = (joined.groupBy(F.trunc("date", "month").alias("month"))
           .agg(F.sum("n").alias("buys"), F.sum(scored).alias("scored"),
                F.sum(F.when(F.col("next_ret") > 0, F.col("n")).otherwise(0)).alias("hits"),
                F.sum(F.col("n") * F.col("next_ret")).alias("_ret_sum")))
    return out.select("month", "buys", "scored", "hits",
                      F.when(F.col("scored") > 0, F.col("hits") / F.col("scored")).alias("hit_rate"),
                      F.when(F.col("scored") > 0, F.col("_ret_sum") / F.col("scored")).alias("mean_next_ret"))


def calibration(ledger: DataFrame, labels: DataFrame) -> DataFrame:
    """(bucket, decisions, mean_probability, hit_rate, cost): how often each tenth of the
    model's probabilities was followed by label 1, and the mean penalty of a decision
    with the class weights of the training: 5 for a false alarm, 1 for a miss.

    ``labels`` is (ticker, date, target_label). Decisions are summed per bar before they
    meet the labels, however many accounts made them."""
    p = F.col("probability")
    bucket = sum(((p >= b / 10).cast("int") for b in range(1, 10)), F.lit(0))
    decisions = unique_decisions(ledger.select("decision_id", "ticker", "date", "probability")).where(p.between(0, 1))
    bars = (decisions.groupBy("ticker", "date", bucket.alias("bucket"), (p > 0.5).alias("alarm"))
            .agg(F.count("*").alias("n"), F.sum(p).alias("total")))
    known = bars.join(labels.where("target_label is not null"), ["ticker", "date"])
    hit = F.col("target_label") == 1
    penalty = F.when(~hit & F.col("alarm"), 5).when(hit & ~F.col("alarm"), 1).otherwise(0)
    out = known.groupBy("bucket").agg(F.sum("n").alias("decisions"), F.sum("total").alias("total"),
                                      F.sum(F.col("n") * hit.cast("int")).alias("hits"), F.sum(F.col("n") * penalty).alias("penalty"))
    return out.select("bucket", "decisions", *((F.col(c) / F.col("decisions")).alias(name) for c, name in
                                               (("total", "mean_probability"), ("hits", "hit_rate"), ("penalty", "cost"))))


def backtest_parity(ledger: DataFrame, trials: DataFrame) -> DataFrame:
    """(sector, month, bought, passed, bought_held, passed_held, bought_ret, passed_ret):
    how often the backtest held what live trading bought and what it passed, and what
    the backtest earned on either. ``trials`` holds the returns of one trial per sector;
    a return of 0 means no position. Each ticker and date counts once."""
    live = ledger.groupBy("ticker", "date").agg(F.max(F.coalesce(F.col("signal") == "BUY", F.lit(False))).alias("bought"))
    tested = trials.groupBy("sector", "ticker", "date").agg(F.avg((F.col("ret") != 0).cast("double")).alias("held"), F.avg("ret").alias("ret"))
    sides = {"bought": F.col("bought"), "passed": ~F.col("bought")}
    return (tested.join(live, ["ticker", "date"]).groupBy("sector", F.trunc("date", "month").alias("month"))
            .agg(*(F.count_if(on).alias(side) for side, on in sides.items()),
                 *(F.avg(F.when(on, F.col(c))).alias(f"{side}_{c}") for c in ("held", "ret") for side, on in sides.items())))
