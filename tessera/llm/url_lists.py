"""Filtering captures by block lists as they stood when a page was fetched.

Lists arrive as dated changes: an entry is added to a list or removed from it.
Changes become validity intervals, and an as-of join compares every capture with
the entries that were active on the day it was fetched. An entry is a domain,
which covers its subdomains, or a host with the start of a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(list, entry, valid_from, valid_to) from (list, entry, action, date).

    ``action`` is ``add`` or ``remove``; an entry is active from the day it is
    added up to, not including, the day it is removed (null: still active). Of
    changes on one day an addition wins. Repeated additions and removals, other
    actions and rows with a null change nothing. Repeats combine before the
    window, so that it sees at most a row per day of an entry."""
    days = (changes.filter("action in ('add', 'remove') and list is not null and entry is not null and date is not null")
            .groupBy("list", F.lower("entry").alias("entry"), "date").agg(F.max(F.col("action") == "add").alias("on")))
    of_entry = Window.partitionBy("list", "entry").orderBy("date")
    turns = (days.withColumn("_was", F.coalesce(F.lag("on").over(of_entry), F.lit(False))).filter("on != _was")
             .withColumn("valid_to", F.lead("date").over(of_entry)))
    return turns.filter("on").select("list", "entry", F.col("date").alias("valid_from"), "valid_to")


def url_entries(url: Column) -> Column:
    """Every entry that would cover a url: its host, each parent domain, and the
    host with each start of its path. Null urls and urls without a host: none."""
    rest = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#@]*@)?|[?#].*$", "")
    host = F.regexp_replace(F.regexp_extract(rest, r"^([^/]*)", 1), r":\d*$|\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_replace(rest, r"^[^/]*", ""), "/"), lambda s: s != "")
    paths = F.when(F.size(steps) > 0, F.transform(
        F.sequence(F.lit(1), F.size(steps)), lambda i: F.concat_ws("/", host, F.array_join(F.slice(steps, 1, i), "/"))))
    return F.when(host != "", F.array_union(domains, F.coalesce(paths, F.array().cast("array<string>"))))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Adds ``blocked`` and ``blocked_by`` (the sorted names of the lists with
    an active entry) to captures with url and fetched_at.

    One row per capture, repeated rows and other columns included; columns that
    have the new names are replaced. A capture without url or fetch time is not
    blocked. Each (url, day) is judged once, so a popular page costs one lookup."""
    intervals = (validity_intervals(changes).groupBy("entry")
                 .agg(F.collect_list(F.struct("list", "valid_from", "valid_to")).alias("intervals")))
    day = F.to_date("fetched_at")
    asked = captures.select(F.col("url").alias("_url"), day.alias("_day")).filter("_url is not null and _day is not null").distinct()
    matched = (asked.withColumn("entry", F.explode(url_entries(F.col("_url")))).join(intervals, "entry")
               .withColumn("_lists", F.transform(F.filter("intervals", lambda i: (i["valid_from"] <= F.col("_day")) & (
                   i["valid_to"].isNull() | (F.col("_day") < i["valid_to"]))), lambda i: i["list"]))
               .filter(F.size("_lists") > 0))
    verdicts = matched.groupBy("_url", "_day").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_lists")))).alias("blocked_by"))
    kept = captures.drop("blocked", "blocked_by")
    return (kept.join(verdicts, (F.col("url") == F.col("_url")) & (day == F.col("_day")), "left").drop("_url", "_day")
            .withColumn("blocked", F.col("blocked_by").isNotNull())
            .withColumn("blocked_by", F.coalesce("blocked_by", F.array().cast("array<string>"))))
