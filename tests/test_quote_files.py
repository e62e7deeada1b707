"""Text files of different forms become one table; broken lines are kept apart."""

from __future__ import annotations

import datetime as dt

from tessera.sources.quote_files import import_quote_files
from tests.compare import assert_same_rows


def test_forms_repeats_and_broken_lines(spark, tmp_path):
    files = tmp_path / "feed files"
    files.mkdir()
    # made-up quotes
    (files / "a.csv").write_text("ticker,date,open,high,low,close,volume,received_at\n"
                                 "A,2020-01-02,1.5,2.5,1.25,0.1,100,2020-01-02 22:00:00.000001\n"
                                 "A,2020-01-02,1.5,2.5,1.25,0.1,100,2020-01-02 22:00:00.000001\n"
                                 "A,closed on this day,1,1,1,1,1,2020-01-03 22:00:00\n"
                                 "A,2020-01-03,,NaN,1,1,NaN,2020-01-03 22:00:00\n")
    (files / "b.csv").write_text("Received_At,CLOSE,extra,Date,High,Low,Open,Volume,Ticker\n"
                                 "2020-01-05 22:00:00.123456,7,x,2020-01-04 00:00:00,NaN,,3,9,B-C\n"
                                 ",7,x,2020-01-04,1,1,3,9,B-C\n")
    (files / "c.csv").write_text("date,ticker,open,high,low,close,volume,received_at\n")
    expected = [("A", dt.date(2020, 1, 2), 1.5, 2.5, 1.25, 0.1, 100, dt.datetime(2020, 1, 2, 22, 0, 0, 1)),
                ("A", dt.date(2020, 1, 3), None, None, 1.0, 1.0, None, dt.datetime(2020, 1, 3, 22)),
                ("B-C", dt.date(2020, 1, 4), 3.0, None, None, 7.0, 9, dt.datetime(2020, 1, 5, 22, 0, 0, 123456))]
    bars, broken = str(tmp_path / "bars"), str(tmp_path / "broken")
    for _ in range(2):
        assert_same_rows(import_quote_files(spark, str(files), bars, broken), expected, keys=["ticker", "date"])
        kept = spark.read.parquet(broken).orderBy("file").collect()
        assert [r.file for r in kept] == ["a.csv", "b.csv"]
        assert kept[0].line.startswith("A,closed on this day")
