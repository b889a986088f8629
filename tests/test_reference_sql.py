"""Every query with reference SQL returns the same rows as DuckDB over the same tables.

Run on the small table copy with NULLs, repeated rows and repeated keys, and
on the 0.001 scale. Ordered reports are also compared in order.
"""

from __future__ import annotations

import os

import pytest

from ledgerloom.plans import runs
from ledgerloom.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows

ORDERED = {
    "country_values_sorted": ["cntry"],
    "gender_source_comparison": ["cst_gndr", "gen"],
}
NAMES = [n for n in available() if hasattr(runs, n)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, written, name, folder):
    data_dir = os.path.join(data_root, folder)
    df = getattr(runs, name)(spark, data_dir)
    assert_same_rows(df, data_dir, reference_sql(name), order_by=ORDERED.get(name), written=written[folder])


def test_every_reference_statement_has_a_query():
    assert set(available()) - set(NAMES) == set()
