"""Every query with an exact definition, against its expected-result SQL."""

from __future__ import annotations

import pytest

from tessera.plans import ledger, universe
from tests.compare import assert_same_rows


def test_sector_history_is_ordered(spark, root, con):
    df = universe.sector_history(spark, root)
    expected = con.execute(universe.SECTOR_HISTORY_SQL).fetchall()
    assert_same_rows(df, expected, ordered=True)
