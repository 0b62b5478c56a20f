"""Site imports keep the register's totals, and parks find the nearest profile."""

import pytest
from pyspark.sql import functions as F

from wattlake.plans import sectors, sites


def total(df, **where):
    for column, value in where.items():
        df = df.filter((F.array_join("byname", "__") if column == "name" else F.col(column)) == value)
    return df.agg(F.sum("num")).first()[0]


def test_totals_equal_the_register(spark, sf001):
    register = spark.read.parquet(f"{sf001}/energy_sites.parquet")
    amount = lambda kind, column: register.filter(F.col("kind") == kind).agg(F.sum(column)).first()[0]
    hydro, gas, heat = sectors.hydro(spark, sf001), sectors.gas_assets(spark, sf001), sectors.heat_assets(spark, sf001)
    assert total(hydro, name="hydro-turbine", parameter="capacity") == pytest.approx(amount("reservoir", "discharge_mw"))
    assert total(hydro, name="reservoir", parameter="storage_capacity") == pytest.approx(amount("reservoir", "storage_mwh"))
    assert total(hydro, name="PH-charge", parameter="capacity") == pytest.approx(amount("pumped", "charge_mw"))
    assert total(gas.filter("cls = 'unit'"), parameter="existing") == pytest.approx(amount("production", "supply_gwh_day") * 1000 / 24)
    assert total(gas, cls="storage", parameter="existing") == pytest.approx(amount("storage", "volume_gwh") * 1000)
    assert total(heat, parameter="existing", period="y2040") == pytest.approx(amount("heating", "stock_2040_mw"))
    parks = sites.renewable_parks(spark, sf001)
    assert total(parks, parameter="existing", period="y2050") == pytest.approx(amount("renewable", "existing_2050_gw") * 1000)


def test_states_and_profiles_are_shares(spark, sf001, odd):
    for base in (sf001, odd):
        rows = sectors.hydro(spark, base).filter("parameter IN ('initial_state', 'minimum_state', 'profile')")
        low, high = rows.agg(F.min("num"), F.max("num")).first()
        assert 0 <= low <= high <= 1


def test_parks_take_the_nearest_profile_of_the_best_kind(spark):
    parks = spark.createDataFrame([("wind-off", "BEOFF1"), ("wind-off-floating", "FROFF1"), ("solar-pv", "BE111"), ("solar-pv", "AT111")],
                                  "technology string, region string")
    profiles = spark.createDataFrame([("wind-on", "BE111"), ("wind-on", "BE221"), ("wind-on", "FR111"), ("wind-off", "FROFF2"), ("pv", "BE112"),
                                      ("pv", "BE221")], "kind string, area string")
    areas = spark.createDataFrame([("BEOFF1", "BE22", None), ("FROFF1", "FR11", None), ("BE111", None, "BE11")],
                                  "area_id string, onshore_id string, parent_id string")
    got = {(r.technology, r.region): r.profile for r in sites.stand_in_profiles(parks, profiles, areas).collect()}
    assert got == {("wind-off", "BEOFF1"): "wind-on:BE221", ("wind-off-floating", "FROFF1"): "wind-off:FROFF2",
                   ("solar-pv", "BE111"): "pv:BE112", ("solar-pv", "AT111"): None}
