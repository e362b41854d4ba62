"""Market jobs against their SQL statements."""

from __future__ import annotations

import numpy as np

from baldosa.plans import market
from tests.helpers import assert_same_rows, duck


def test_market_inventory_matches_sql(spark, medium):
    got = market.market_inventory(spark, medium)
    assert_same_rows(got, duck(medium), market.MARKET_INVENTORY_SQL)
    rows = {(r["l3"], r["month"]): r for r in got.collect()}
    for (name, month), row in rows.items():
        after = rows.get((name, month.replace(year=month.year + month.month // 12, month=month.month % 12 + 1)))
        if after:
            assert after["active"] == row["active"] - row["ended"] + after["started"]
