"""Plant register jobs against their result SQL, plus model-quality checks."""

import pytest

from wattlake.plans import plants as pl
from tests.oracle import assert_same

CASES = [
    (pl.plant_register_load, pl.PLANT_REGISTER_LOAD_SQL),
    (pl.surviving_capacity, pl.SURVIVING_CAPACITY_SQL),
    (pl.plant_region_assignment, pl.PLANT_REGION_ASSIGNMENT_SQL),
    (pl.overlapping_regions, pl.OVERLAPPING_REGIONS_SQL),
    (pl.fleet_capacity_by_region, pl.FLEET_CAPACITY_BY_REGION_SQL),
    (pl.category_profile, pl.CATEGORY_PROFILE_SQL),
    (pl.unlocated_plants, pl.UNLOCATED_PLANTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, sf001, odd, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)
    assert_same(fn(spark, odd), odd, sql)


def test_efficiency_model_beats_fuel_baseline(spark, sf001):
    plants = pl.plant_register_load(spark, sf001)
    preds, report = pl.efficiency_model(plants)
    r = report.collect()[0]
    assert r["model_mae"] <= 0.9 * r["baseline_mae"]
    rows = preds.collect()
    assert len(rows) == plants.filter("efficiency is null").count()
    assert all(0.05 <= x["efficiency_pred"] <= 1 for x in rows)
