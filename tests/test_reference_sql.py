"""Each job with a reference SQL statement returns the same bag of rows as DuckDB running it."""

from __future__ import annotations

import pytest
from helpers import bag, duck_rows

from tablemend.plans import ( registry,
                             )
from tablemend.plans import sql as refsql
APPROXIMATE = {"approx_distinct_targets_per_model"}


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
def test_distinct_target_estimates_within_bounds(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = registry.approx_distinct_targets_per_model(spark, folder).collect()
    _, exact = duck_rows(folder, refsql.reference_sql("approx_distinct_targets_per_model"))
    exact = {m: (d, r) for m, d, r in exact}
    assert {r["model"] for r in rows} == set(exact)
    for r in rows:
        distinct, records = exact[r["model"]]
        assert r["records"] == records
        bound = 2 if distinct < 40 else 0.05 * distinct
        assert abs(r["distinct_targets"] - distinct) <= bound
