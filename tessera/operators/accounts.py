"""What accounts hold, owe their orders and stand to lose.

The trading calendar bounds the dates of an account or ticker, so windows over them stay
small. Quantities meet prices only for tickers that an account holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import utc_date, valid_number, valid_price
from tessera.operators.features import by_ticker

#: Smaller amounts of shares count as none.
LEAST_SHARES = 1e-6


def with_next_day(df: DataFrame, calendar: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``df`` with ``name``: the first date of ``calendar`` (``keys``, day) after the row's
    ``date``, null for none. Only distinct dates are sorted."""
    dates = df.select(*keys, "date", F.lit(None).cast("date").alias("day")).unionByName(calendar.select(*keys, F.col("day").alias("date"), "day")).distinct()
    later = Window.partitionBy(*(keys or [F.lit(0)])).orderBy(F.unix_date("date")).rangeBetween(1, Window.unboundedFollowing)
    found = dates.withColumn(name, F.min("day").over(later)).where("day is null").drop("day")
    return df.join(found, [*keys, "date"], "left")


def order_fills(orders: DataFrame, clean: DataFrame) -> DataFrame:
    """(account_id, ticker, date, qty, price) of the limit orders that filled. An order
    works on the first market date after its own: it fills when the low reaches the limit,
    at the better of open and limit."""
    orders = orders.where((F.col("qty") > 0) & valid_number("limit_price")).select("account_id", "ticker", "date", "qty", "limit_price")
    market = clean.select(F.col("date").alias("day")).distinct()
    works = with_next_day(orders, market, [], "fill_date").drop("date").withColumnRenamed("fill_date", "date")
    price = F.when(valid_price("open"), F.least("open", "limit_price")).otherwise(F.col("limit_price"))
    return (works.join(clean.select("ticker", "date", "open", "low"), ["ticker", "date"]).where(F.col("low") <= F.col("limit_price"))
            .select("account_id", "ticker", "date", "qty", price.alias("price")))


def daily_profit(fills: DataFrame, clean: DataFrame) -> DataFrame:
    """(account_id, date, fills, invested, market_value, profit) for every market date
    from an account's first fill on.

    A holding's value changes only on dates when its ticker has a bar, so those changes are
    summed by account and date and then run up; no price is filled forward."""
    bought = fills.groupBy("account_id", "ticker", "date").agg(F.sum("qty").alias("qty"), F.count("*").alias("fills"), F.sum(F.col("qty") * F.col("price")).alias("invested"))
    held = bought.groupBy("account_id", "ticker").agg(F.min("date").alias("since"))
    priced = held.join(clean.select("ticker", "date", "close"), "ticker").where("date >= since").drop("since")
    in_order = Window.partitionBy("account_id", "ticker").orderBy("date")
    value = F.sum(F.coalesce("qty", F.lit(0.0))).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) * F.col("close")
    valued = priced.join(bought, ["account_id", "ticker", "date"], "left").withColumn("value", value)
    valued = valued.withColumn("change", F.col("value") - F.coalesce(F.lag("value").over(in_order), F.lit(0.0)))
    changes = valued.groupBy("account_id", "date").agg(F.sum("fills").alias("fills"), F.sum("invested").alias("invested"), F.sum("change").alias("market_value"))

    first = bought.groupBy("account_id").agg(F.min("date").alias("since"))
    market = clean.agg(F.sort_array(F.collect_set("date")).alias("dates"))  # one row
    days = first.join(F.broadcast(market)).select("account_id", F.explode(F.filter("dates", lambda d: d >= F.col("since"))).alias("date"))
    so_far = Window.partitionBy("account_id").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda c: F.sum(F.coalesce(F.col(c), F.lit(0))).over(so_far).alias(c)
    out = days.join(changes, ["account_id", "date"], "left").select("account_id", "date", total("fills"), total("invested"), total("market_value"))
    return out.withColumn("profit", F.col("market_value") - F.col("invested"))


def value_at_risk(holdings: DataFrame, returns: DataFrame, scenarios: int = 252, tail: float = 0.05) -> DataFrame:
    """(account_id, market_value, scenarios, var95, expected_shortfall): what an account's
    holdings (account_id, ticker, qty) would have lost on the worst of the latest dates.
    ``returns`` has ticker, date, close and ret of clean bars.

    Holdings meet the returns of their own tickers only; the list of dates adds the
    scenarios on which none of them moved."""
    last = returns.groupBy("ticker").agg(F.max_by("close", "date").alias("close"))
    valued = holdings.join(last, "ticker").select("account_id", "ticker", (F.col("qty") * F.col("close")).alias("value"))
    dates = returns.select("date").distinct().orderBy(F.desc("date")).limit(scenarios)
    moves = returns.join(F.broadcast(dates), "date").select("ticker", "date", "ret")  # at most ``scenarios`` dates
    profits = valued.join(moves, "ticker").groupBy("account_id", "date").agg(F.sum(F.col("value") * F.col("ret")).alias("profit"))
    accounts = valued.groupBy("account_id").agg(F.sum("value").alias("market_value"))
    every = accounts.join(F.broadcast(dates)).join(profits, ["account_id", "date"], "left")
    sorted_profits = F.sort_array(F.collect_list(F.coalesce("profit", F.lit(0.0))))
    per = every.groupBy("account_id").agg(F.first("market_value").alias("market_value"), sorted_profits.alias("p"))
    per = per.withColumn("scenarios", F.size("p").cast("long")).withColumn("at", tail * (F.col("scenarios") - 1))
    low, high = F.get("p", F.floor("at").cast("int")), F.get("p", F.ceil("at").cast("int"))
    worst = F.ceil(F.col("scenarios") * tail - 1e-9).cast("int")
    return per.select("account_id", "market_value", "scenarios", (-(low + (F.col("at") - F.floor("at")) * (high - low))).alias("var95"),
                      (-F.aggregate(F.slice("p", F.lit(1), worst), F.lit(0.0), lambda a, x: a + x) / worst).alias("expected_shortfall"))


def _shares(c: str) -> Column:
    return F.when(F.abs(c) < LEAST_SHARES, 0.0).otherwise(F.col(c))


def reconcile_holdings(positions: DataFrame, orders: DataFrame) -> DataFrame:
    """(account_id, ticker, day, change, bought, difference, status): each change between
    an account's consecutive snapshots beside the buys logged in between.

    A holding counts for its own day and against the next snapshot, and a buy for the
    first snapshot after it, so one aggregation compares all snapshots."""
    held = (positions.withColumn("date", utc_date("as_of")).groupBy("account_id", "ticker", "date")
            .agg(F.coalesce(F.max_by("qty", "as_of"), F.lit(0.0)).alias("qty")))
    days = positions.select("account_id", utc_date("as_of").alias("day")).distinct()
    first = days.groupBy("account_id").agg(F.min("day").alias("first"))
    held = with_next_day(held, days, ["account_id"], "next").join(first, "account_id")
    none = F.lit(0.0)
    entry = lambda df, day, change, bought: df.select("account_id", "ticker", F.col(day).alias("day"), change.alias("change"), bought.alias("bought"))
    logged = with_next_day(orders.select("account_id", "ticker", "date", "qty"), days, ["account_id"], "next").join(first, "account_id").where("date >= first")
    rows = (entry(held.where("date > first"), "date", F.col("qty"), none)
            .unionByName(entry(held, "next", -F.col("qty"), none)).unionByName(entry(logged, "next", none, F.col("qty"))))
    out = rows.where("day is not null").groupBy("account_id", "ticker", "day").agg(F.sum("change").alias("change"), F.sum("bought").alias("bought"))
    out = out.withColumns({"change": _shares("change"), "bought": _shares("bought")}).where("change != 0 or bought != 0")
    out = out.withColumn("difference", F.col("change") - F.col("bought")).withColumn("difference", _shares("difference"))
    status = (F.when(F.col("difference") == 0, "matched").when(F.col("bought") == 0, "unlogged")
              .when(F.col("change") == 0, "missing").otherwise("partial"))
    return out.withColumn("status", status)


def next_returns(clean: DataFrame) -> DataFrame:
    """(ticker, date, close, up, next_ret) of clean bars: did the close rise, and what came next?"""
    rose = F.coalesce(F.col("close") > F.lag("close").over(by_ticker()), F.lit(False))
    return clean.select("ticker", "date", "close", rose.alias("up"), (F.lead("close").over(by_ticker()) / F.col("close") - 1).alias("next_ret"))


def fund_orders(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """(decision_id, account_id, date, cost, available, funded): which buy orders an
    account can pay for. Every date starts with the account's whole buying power. Orders
    follow each other by ``decided_at`` and ``decision_id``; one that costs more than is
    left is refused whole, and a cheaper one after it can still be paid. Amounts are
    reckoned in whole cents. Orders without a limit price and accounts without a known
    buying power are left out.

    What is left depends on every decision before, so the orders of an account's date pass
    one task in their order, but only the last balance is kept, however many they are."""
    cents = lambda c: F.round(F.round(c, 2) * 100).cast("long")
    power = accounts.where(valid_number("buying_power")).select("account_id", cents(F.col("buying_power")).alias("available"))
    orders = orders.where((F.col("qty") > 0) & valid_number("limit_price"))
    orders = orders.select("decision_id", "account_id", "date", "decided_at", cents(F.col("qty") * F.col("limit_price")).alias("cost"))
    in_order = orders.join(power, "account_id").repartition("account_id", "date").sortWithinPartitions("account_id", "date", "decided_at", "decision_id")

    def pay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        day, left = None, 0
        for batch in batches:
            before, funded = [], []
            for account, date, cost, whole in zip(*(batch[c].to_pylist() for c in ("account_id", "date", "cost", "available")), strict=True):
                if (account, date) != day:
                    day, left = (account, date), whole
                before.append(left)
                funded.append(cost <= left)
                left -= cost if funded[-1] else 0
            yield pa.RecordBatch.from_arrays([batch["decision_id"], batch["account_id"], batch["date"], batch["cost"], pa.array(before, pa.int64()), pa.array(funded, pa.bool_())],
                                             ["decision_id", "account_id", "date", "cost", "available", "funded"])

    paid = in_order.select("decision_id", "account_id", "date", "cost", "available").mapInArrow(
        pay, "decision_id long, account_id long, date date, cost long, available long, funded boolean")
    return paid.withColumns({c: F.col(c) / 100 for c in ("cost", "available")})
