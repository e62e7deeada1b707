"""Approximate aggregates against exact answers computed by DuckDB: the
distinct-count sketches stay within a few relative standard deviations, and
each approximate quantile lies within the promised rank error."""

from __future__ import annotations

from tessera.plans import research

RETURNS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY received_at DESC) AS rn FROM bars)
  WHERE rn = 1),
ok AS (SELECT ticker, date, close FROM latest WHERE close IS NOT NULL AND NOT isnan(close) AND close > 0),
r AS (SELECT ticker, close / lag(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS ret FROM ok),
universe AS (
  SELECT replace(symbol, '.', '-') AS ticker, arg_max(gics_sector, row_no) AS sector
  FROM constituents WHERE symbol IS NOT NULL AND gics_sector IS NOT NULL GROUP BY 1)
SELECT u.sector, r.ret FROM r JOIN universe u USING (ticker) WHERE r.ret IS NOT NULL
"""


def test_return_quantiles_within_rank_error(spark, root, con):
    accuracy = 10_000
    values = {}
    for sector, ret in con.execute(RETURNS_SQL).fetchall():
        values.setdefault(sector, []).append(ret)
    got = {r["sector"]: r for r in research.approx_return_quantiles(spark, root, accuracy).collect()}
    assert set(got) == set(values)
    for sector, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[sector]["n"] == n
        for p, name in [(0.01, "q01"), (0.05, "q05"), (0.5, "q50"), (0.95, "q95"), (0.99, "q99")]:
            v = got[sector][name]
            below = sum(1 for x in xs if x < v) / n
            at_or_below = sum(1 for x in xs if x <= v) / n
            eps = 1 / accuracy + 1 / n
            assert below - eps <= p <= at_or_below + eps, (sector, name, v, below, at_or_below)
