"""Order and race reports against their reference SQL, on the smallest and the odd tables."""

from __future__ import annotations

import pytest
from quarry.plans import racing
from tests.conftest import assert_same_bag, duck


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_race_results(spark, request, folder):
    path = request.getfixturevalue(folder)
    results = racing.race_results(spark, path)
    assert results.select("created_date").distinct().count() == 1
    assert_same_bag(results.drop("created_date"), duck(path).execute(racing.RACE_RESULTS_SQL).fetchall())
