"""What was known of a bar when it first arrived."""

from __future__ import annotations

import datetime as dt

from tessera.operators.hindsight import known_rises, lookahead_audit
from tessera.sources.schemas import BARS, NEWS

DAYS = [dt.date(2020, 1, d) for d in (1, 2, 3, 6)]


def bar(day: int, close: float | None, arrived: int) -> tuple:
    return "A", DAYS[day], 10.0, 20.0, 5.0, close, 100, dt.datetime(2020, 1, arrived, 22)


# Made up for the test: the second bar is restated, the third withdrawn, and the last comes before the third.
FEED = [bar(0, 10.0, 1), bar(1, 11.0, 2), bar(1, 9.0, 8), bar(3, 10.5, 6), bar(2, 12.0, 7), bar(2, None, 9), bar(0, 10.0, 1)]


def test_rises_follow_the_order_of_arrival(spark):
    found = {r.date: (r.known_at.day, r.known_up) for r in known_rises(spark.createDataFrame(FEED, BARS)).collect()}
    assert found == {DAYS[0]: (1, False), DAYS[1]: (2, True), DAYS[3]: (6, False), DAYS[2]: (7, True)}


def test_audit_replays_deliveries_once(spark, capsys):
    story = (1, "A", dt.datetime(2020, 1, 2, 12), dt.datetime(2020, 1, 3, 12), "wire", "A headline made up for the test")
    audit = lookahead_audit(spark.createDataFrame(FEED, BARS), spark.createDataFrame([story], NEWS))
    audit.explain()
    assert capsys.readouterr().out.count("FlatMapGroupsInPandas") == 1
    row = audit.first()
    assert (row.year, row.bars, row.flipped, row.late_headlines) == (2020, 3, 2, 1)
