"""Reports against their reference SQL, on the smallest and the odd tables."""

from __future__ import annotations

import pytest

from quarry.plans import reports
from tests.conftest import assert_same_bag, duck


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("report, sql", [
    (reports.customer_lifetime_value, reports.CUSTOMER_LIFETIME_VALUE_SQL),
    (reports.address_change_frequency, reports.ADDRESS_CHANGE_FREQUENCY_SQL),
    (reports.race_lap_pace, reports.RACE_LAP_PACE_SQL)])
def test_report(spark, request, folder, report, sql):
    path = request.getfixturevalue(folder)
    assert_same_bag(report(spark, path), duck(path).execute(sql).fetchall())
