"""What a backtest knows that the day did not: prices restated and headlines received
after a bar first arrived, and what prices did around the news."""

from __future__ import annotations

from bisect import bisect_left
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.accounts import next_returns
from tessera.operators.bars import clean_bars, is_clean
from tessera.operators.features import by_ticker, with_bar_number, with_returns
from tessera.operators.news import unique_stories, usable_headlines

#: Bars before and after an event.
AROUND = 5


def known_rises(bars: DataFrame) -> DataFrame:
    """(ticker, date, known_at, known_up): when each bar was first delivered, and whether
    it was then above the last usable bar before it, as far as delivered by then.

    Bars are ordered by date and known by arrival. A task replays a ticker's deliveries in
    order of arrival; the trading calendar bounds them, and repeats are dropped before."""
    versions = bars.select("ticker", F.unix_date("date").alias("day"), "close", F.coalesce(is_clean(), F.lit(False)).alias("clean"),
                           F.unix_micros("received_at").alias("received")).distinct()

    def replay(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["received", "day"])
        arrived = [rows[c].tolist() for c in ("received", "day", "close", "clean")]
        closes, days, seen, found = {}, [], set(), []
        for received, delivered in groupby(zip(*arrived, strict=True), key=itemgetter(0)):
            new = []
            for _, day, close, clean in delivered:
                at = bisect_left(days, day)
                stands = at < len(days) and days[at] == day
                if clean:
                    closes[day] = close
                    if not stands:
                        days.insert(at, day)
                elif stands:
                    days.pop(at)
                if day not in seen:
                    seen.add(day)
                    new.append(day)
            for day in new:
                at = bisect_left(days, day)
                usable = at < len(days) and days[at] == day
                found.append((day, received, usable and at > 0 and closes[day] > closes[days[at - 1]]))
        return pd.DataFrame(found, columns=["day", "received", "known_up"]).assign(ticker=rows["ticker"].iloc[0])

    found = versions.groupBy("ticker").applyInPandas(replay, "ticker string, day int, received long, known_up boolean")
    return found.select("ticker", F.date_from_unix_date("day").alias("date"), F.timestamp_micros("received").alias("known_at"), "known_up")


def lookahead_audit(bars: DataFrame, news: DataFrame) -> DataFrame:
    """(year, bars, flipped, final_return, known_return, late_headlines): how often today's
    bars signal a rise that their first delivery did not, or the reverse, what either
    signal earned, and how many headlines came after the bar they belong to."""
    judged = next_returns(clean_bars(bars)).join(known_rises(bars), ["ticker", "date"])
    stories = usable_headlines(unique_stories(news)).select("ticker", "date", "received_at")
    # First arrivals as a plain minimum, so that deliveries are replayed only once.
    arrivals = bars.groupBy("ticker", "date").agg(F.min("received_at").alias("known_at")).join(clean_bars(bars), ["ticker", "date"], "left_semi")
    late = (stories.join(arrivals, ["ticker", "date"]).where("received_at > known_at")
            .groupBy(F.year("date").alias("year")).agg(F.count("*").alias("late_headlines")))
    years = judged.groupBy(F.year("date").alias("year")).agg(
        F.count("*").alias("bars"), F.count_if(F.col("up") != F.col("known_up")).alias("flipped"),
        F.avg(F.when(F.col("up"), F.col("next_ret"))).alias("final_return"), F.avg(F.when(F.col("known_up"), F.col("next_ret"))).alias("known_return"))
    return years.join(late, "year", "left").withColumn("late_headlines", F.coalesce("late_headlines", F.lit(0)).cast("long"))


def news_event_study(bars: DataFrame, sentiment: DataFrame) -> DataFrame:
    """(tone, offset, events, mean_abnormal, t_stat, cumulative): returns net of the day's
    mean in the bars around scored headlines. ``sentiment`` is (ticker, date, scored,
    sentiment_score). Windows may overlap; offsets count a ticker's own bars."""
    rets = with_returns(with_bar_number(clean_bars(bars))).select("ticker", "date", F.when(F.col("bar_no") > 1, F.col("ret")).alias("ret"))
    market = rets.groupBy("date").agg(F.avg("ret").alias("market"))
    rets = rets.join(market, "date").withColumn("abnormal", F.col("ret") - F.col("market"))
    steps = range(-AROUND, AROUND + 1)
    near = F.array(*[F.struct(F.lit(k).alias("offset"), F.lead("abnormal", k).over(by_ticker()).alias("abnormal")) for k in steps])
    score = F.col("sentiment_score")
    tone = F.when(F.abs(score) <= 1e-9, "neutral").when(score > 0, "positive").otherwise("negative")
    events = rets.select("ticker", "date", near.alias("near")).join(sentiment.where("scored > 0"), ["ticker", "date"])
    events = events.select(tone.alias("tone"), F.inline("near")).where("abnormal is not null")
    out = events.groupBy("tone", "offset").agg(F.count("*").alias("events"), F.avg("abnormal").alias("mean_abnormal"), F.stddev_samp("abnormal").alias("spread"))
    so_far = Window.partitionBy("tone").orderBy("offset")
    return out.select("tone", "offset", "events", "mean_abnormal",
                      F.when((F.col("events") > 1) & (F.col("spread") > 0), F.col("mean_abnormal") / (F.col("spread") / F.sqrt("events"))).alias("t_stat"),
                      F.sum("mean_abnormal").over(so_far).alias("cumulative"))


def survivorship_bias(returns: DataFrame, universe: DataFrame, membership: DataFrame) -> DataFrame:
    """(month, listed, members, listed_return, member_return, bias): what an equal-weight
    portfolio of today's index list earned in each month, beside one of the members at the
    time. ``returns`` has ticker, date and ret; ``universe`` has the tickers listed today."""
    returns = returns.select("ticker", "date", "ret")
    spells = membership.select(F.col("ticker").alias("member"), "valid_from", "valid_to")
    within = (F.col("ticker") == F.col("member")) & (F.col("valid_from") <= F.col("date")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("date")))
    held = (returns.join(universe.select("ticker").distinct(), "ticker", "left_semi").withColumn("held_by", F.lit("listed"))
            .unionByName(returns.join(spells, within, "left_semi").withColumn("held_by", F.lit("member"))))
    month = F.trunc("date", "month").alias("month")
    daily = held.groupBy("held_by", "date").agg(F.avg("ret").alias("ret"))
    monthly = daily.groupBy(month).agg(*(
        (F.product(F.when(F.col("held_by") == u, 1 + F.col("ret"))) - 1).alias(f"{u}_return") for u in ("listed", "member")))
    tickers = held.select("held_by", month, "ticker").distinct().groupBy("month").agg(
        F.count_if(F.col("held_by") == "listed").alias("listed"), F.count_if(F.col("held_by") == "member").alias("members"))
    return tickers.join(monthly, "month").select(
        "month", "listed", "members", "listed_return", "member_return", (F.col("listed_return") - F.col("member_return")).alias("bias"))
