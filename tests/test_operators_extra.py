"""Value edits, default and fixed value rules, series operators, units and file sources."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from wattlake.functions.units import convert, fuel_to_kwh
from wattlake.operators import model as m
from wattlake.operators.series import blend_profiles, demand_shares, scale_series
from wattlake.sources.files import read_csv, read_keyed_files


def _values(spark, rows):
    return spark.createDataFrame(rows, m.VALUE_SCHEMA)


def _v(cls, byname, parameter, num=None, txt=None, alternative="Base", kind="float", period=None):
    return (cls, byname, parameter, alternative, kind, period, None, None, num, txt)


def test_select_and_upsert(spark):
    vals = _values(spark, [_v("unit", ["a"], "p", 1.0), _v("unit", ["b"], "p", 2.0),
                           _v("unit", ["a"], "q", None, "x", kind="str"),
                           _v("unit", ["a"], "m", 5.0, kind="period_map", period="y2030"),
                           _v("unit", ["a"], "m", 6.0, kind="period_map", period="y2040")])
    assert m.select_values(vals, byname=["a"], parameter="p").count() == 1
    keys = spark.createDataFrame([("unit", "q")], "cls string, parameter string")
    assert [r.txt for r in m.select_values(vals, keys=keys).collect()] == ["x"]
    updates = _values(spark, [_v("unit", ["a"], "m", 9.0, kind="period_map", period="y2050"),
                              _v("unit", ["c"], "p", 3.0)])
    out = m.upsert_values(vals, updates)
    got = sorted((r.byname[0], r.parameter, r.period, r.num) for r in out.filter("parameter <> 'q'").collect())
    assert got == [("a", "m", "y2050", 9.0), ("a", "p", None, 1.0), ("b", "p", None, 2.0), ("c", "p", None, 3.0)]


def test_remove_entities_cascades(spark):
    ents = spark.createDataFrame([("node", ["steam"]), ("node", ["elec"]), ("unit", ["boiler"]),
                                  ("node__to_unit", ["steam", "boiler"]), ("node__to_unit", ["elec", "boiler"])],
                                 m.ENTITY_SCHEMA)
    vals = _values(spark, [_v("node__to_unit", ["steam", "boiler"], "flow", 1.0),
                           _v("node__to_unit", ["elec", "boiler"], "flow", 2.0)])
    out = m.remove_entities(m.Model(ents, vals), spark.createDataFrame([("steam",)], "name string"))
    assert sorted(tuple(r.byname) for r in out.entities.collect()) == [("boiler",), ("elec",), ("elec", "boiler")]
    assert [tuple(r.byname) for r in out.values.collect()] == [("elec", "boiler")]


def test_default_values_respect_conditions(spark):
    ents = spark.createDataFrame([("unit", ["a"]), ("unit", ["b"]), ("unit", ["c"])], m.ENTITY_SCHEMA)
    vals = _values(spark, [_v("unit", ["a"], "method", txt="cumulative", kind="str"),
                           _v("unit", ["b"], "method", txt="none", kind="str")])
    rules = spark.createDataFrame(
        [("unit", "efficiency", 1.0, None, None, None), ("unit", "limit", 5.0, None, "method", "cumulative"),
         ("unit", "flag", None, "on", "method", None)],
        "cls string, parameter string, num double, txt string, when_param string, when_value string")
    got = sorted((r.byname[0], r.parameter) for r in m.map_default_values(ents, rules, vals).collect())
    assert got == [("a", "efficiency"), ("a", "flag"), ("a", "limit"), ("b", "efficiency"), ("b", "flag"),
                   ("c", "efficiency")]


def test_fixed_values_rename_scale_and_copy(spark):
    vals = _values(spark, [_v("tech", ["CCGT"], "capex", 2.0, alternative="high"),
                           _v("tech", ["CCGT"], "label", txt="gas", kind="str")])
    rules = spark.createDataFrame([("tech", "capex", "unit", "investment_cost", 1000.0),
                                   ("tech", "label", "unit", "name", None)],
                                  "src_cls string, src_param string, dst_cls string, dst_param string, multiplier double")
    regions = spark.createDataFrame([("BE",), ("NL",)], "region string")
    got = sorted((tuple(r.byname), r.parameter, r.alternative, r.num, r.txt)
                 for r in m.map_fixed_values(vals, rules, regions).collect())
    assert got == [(("CCGT_BE",), "investment_cost", "high", 2000.0, None), (("CCGT_BE",), "name", "Base", None, "gas"),
                   (("CCGT_NL",), "investment_cost", "high", 2000.0, None), (("CCGT_NL",), "name", "Base", None, "gas")]


def test_companion_values(spark):
    vals = _values(spark, [_v("node", ["H2_store"], "storage_state_fix", 0.5),
                           _v("node", ["steel_BE"], "flow_profile", -3.0),
                           _v("link", ["BE", "elec", "NL"], "potential", 100.0)])
    links = spark.createDataFrame([("link", ["BE", "elec", "NL"]), ("link", ["BE", "elec", "DE"])], m.ENTITY_SCHEMA)
    got = sorted((tuple(r.byname), r.parameter, r.txt) for r in m.companion_values(vals, links).collect())
    assert got == [(("BE", "elec", "DE"), "investment_method", "not_allowed"),
                   (("H2_store",), "storage_state_fix_method", "fix_start"),
                   (("steel_BE",), "flow_scaling_method", "use_profile_directly")]


def test_model_frame(spark):
    frame = m.add_model_frame(spark, [("y2030", "2030-01-01T00:00:00", 10), ("y2040", "2040-01-01T00:00:00", 10)],
                              {"y2030": 1000.0}, co2_store_annual=5000.0, energy_unit="GW")
    vals = {(r.cls, r.parameter, r.period, r.pos): (r.num, r.txt) for r in frame.values.collect()}
    assert vals[("set", "co2_max_cumulative", "y2030", None)] == (1.0, None)
    assert vals[("node", "storage_capacity", None, None)] == (5.0, None)
    assert vals[("solve_pattern", "periods", None, 1)] == (None, "y2040")


def test_series_operators(spark):
    series = spark.createDataFrame([("BE", 1.0), ("NL", 2.0), ("DE", 3.0)], "country string, value double")
    factors = spark.createDataFrame([("BE", 2.0), ("NL", None)], "country string, factor double")
    got = sorted((r.country, r.value) for r in scale_series(series, factors, "country").collect())
    assert got == [("BE", 2.0), ("NL", None)]
    scen = spark.createDataFrame([("BE", 3.0, 1.0), ("BE", 0.0, 0.0)], "country string, space double, water double")
    r = demand_shares(scen, ["country"], "space", "water").collect()[0]
    assert (r.space_share, r.water_share) == pytest.approx((0.375, 0.125))
    prof = spark.createDataFrame([("BE", "space", 1, 3.0), ("BE", "water", 1, 2.0)],
                                 "country string, profile string, t int, value double")
    shares = spark.createDataFrame([("BE", "space", 0.75), ("BE", "water", 0.25)],
                                   "country string, profile string, share double")
    assert blend_profiles(prof, shares, ["country"]).collect()[0].value == pytest.approx(2.75)


def test_units(spark):
    df = spark.createDataFrame([(24.0, "H2"), (1.0, "petrol")], "x double, fuel string")
    r = df.select(convert(F.col("x"), "GWh/day", "MW").alias("mw"), convert(F.col("x"), "MW", "GWh/day").alias("back"),
                  fuel_to_kwh(F.col("x"), F.col("fuel")).alias("kwh")).collect()
    assert r[0].mw == pytest.approx(1000.0) and r[0].back == pytest.approx(24 * 24 / 1000)
    assert r[0].kwh == pytest.approx(24 * 33.3) and r[1].kwh is None
    with pytest.raises(ValueError):
        convert(F.col("x"), "GW", "kt")


def test_keyed_files_and_csv(spark):
    folder = tempfile.mkdtemp(prefix="keyed-")
    # made-up series files for the test; names carry region and year keys
    for region, year, rows in (("BE", "2030", "1,2\n2,3\n"), ("NL", "2040", "1,5\n")):
        with open(os.path.join(folder, f"{region}_{year}.csv"), "w") as fh:
            fh.write("﻿hour,value\n" + rows)
    with open(os.path.join(folder, "notes.csv"), "w") as fh:
        fh.write("hour,value\n9,9\n")
    schema = "hour int, value double"
    from pyspark.sql.types import _parse_datatype_string
    st = _parse_datatype_string(schema)
    got = sorted(tuple(r) for r in read_keyed_files(spark, folder, st, r"([A-Z]{2})_([0-9]{4})\.csv",
                                                     ["region", "year"]).collect())
    assert got == [(1, 2.0, "BE", "2030"), (1, 5.0, "NL", "2040"), (2, 3.0, "BE", "2030")]
    assert read_keyed_files(spark, os.path.join(folder, "absent"), st, r"(.*)", ["k"]).count() == 0
    assert read_csv(spark, os.path.join(folder, "BE_2030.csv"), st).count() == 2
