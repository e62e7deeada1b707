"""Validity intervals and as-of verdicts on hand-built lists."""

from __future__ import annotations

import datetime as dt

from tessera.llm import url_lists

DAY = lambda n: dt.date(2024, 1, n)


def changes(spark, rows):
    return spark.createDataFrame([(a, b, c, DAY(d) if d else None) for a, b, c, d in rows],
                                 "list string, entry string, action string, date date")


LISTS = [("ads", "Shop.example.com", "add", 5), ("ads", "shop.example.com", "add", 6), ("ads", "shop.example.com", "remove", 10),
         ("ads", "shop.example.com", "add", 20), ("spam", "example.com/bad", "add", 1), ("spam", "net", "add", 3),
         ("spam", "net", "remove", 3), ("x", None, "add", 1), ("x", "org", "drop", 1), ("x", "org", "add", None)]


def test_intervals(spark):
    found = {tuple(r) for r in url_lists.validity_intervals(changes(spark, LISTS)).collect()}
    assert found == {("ads", "shop.example.com", DAY(5), DAY(10)), ("ads", "shop.example.com", DAY(20), None),
                     ("spam", "example.com/bad", DAY(1), None), ("spam", "net", DAY(3), None)}


def test_captures_are_judged_by_the_entries_of_their_day(spark):
    cases = [("http://shop.example.com/a?x=1", 4, []), ("http://shop.example.com/a?x=1", 5, ["ads"]),
             ("https://u:p@cdn.SHOP.example.com:443", 9, ["ads"]), ("http://shop.example.com/", 10, []),
             ("http://example.com/bad/page#top", 2, ["spam"]), ("http://example.com/badly", 2, []),
             ("http://a.net", 3, ["spam"]), ("http://myshop.example.com/", 5, []), (None, 5, []), ("", 5, []),
             ("http://a.net", None, []), ("http://a.net", 3, ["spam"]), ("http://a.net/" + "d/" * 500, 9, ["spam"])]
    captures = spark.createDataFrame([(u, DAY(d) if d else None, "old", i) for i, (u, d, _) in enumerate(cases)],
                                     "url string, fetched_at date, blocked string, list int")
    out = {r.list: r for r in url_lists.filter_captures(captures, changes(spark, LISTS)).collect()}
    assert len(out) == len(cases)
    for i, (_, _, lists) in enumerate(cases):
        assert out[i].blocked_by == lists and out[i].blocked == bool(lists), cases[i]
    assert url_lists.filter_captures(captures.limit(0), changes(spark, [])).count() == 0
    assert url_lists.filter_captures(captures, changes(spark, [])).filter("blocked").count() == 0
