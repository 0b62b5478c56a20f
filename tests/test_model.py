"""Model operators on small hand-built inputs, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattlake.operators import model as m


def _values(spark, rows):
    """rows: (cls, byname list, parameter, alternative, kind, period, t, pos, num, txt)."""
    return spark.createDataFrame(rows, m.VALUE_SCHEMA)


def _sorted(df):
    return sorted(tuple(r) for r in df.select(*m.VALUE_COLUMNS).collect())


def test_encode_decode_round_trip(spark):
    t0 = dt.datetime(2008, 1, 1, 0)
    rows = [
        ("unit", ["CCGT"], "lifetime", "Base", "float", None, None, None, 25.0, None),
        ("unit", ["CCGT"], "method", "Base", "str", None, None, None, None, 'say "no", or \\ maybe'),
        ("unit", ["CCGT"], "cost", "Base", "period_map", "y2030", None, None, 1.5, None),
        ("unit", ["CCGT"], "cost", "Base", "period_map", "y2040", None, None, 1e-9, None),
        ("unit", ["CCGT"], "cost", "high", "period_map", "y2030", None, None, -0.0, None),
        ("node", ["elec", "BE"], "demand", "Base", "time_map", None, t0, None, -500.25, None),
        ("node", ["elec", "BE"], "demand", "Base", "time_map", None, t0 + dt.timedelta(hours=1), None, 1.0 / 3, None),
        ("set", ["s"], "members", "Base", "array", None, None, 0, 3.0, None),
        ("set", ["s"], "members", "Base", "array", None, None, 1, 7.0, None),
        ("set", ["n"], "names", "Base", "array", None, None, 0, None, "a"),
        ("set", ["n"], "names", "Base", "array", None, None, 1, None, "b"),
    ]
    values = _values(spark, rows)
    back = m.decode_values(m.encode_values(values))
    assert _sorted(back) == _sorted(values)


def test_merge_rejects_repeated_values_and_skips_repeated_entities(spark):
    a = _values(spark, [("unit", ["x"], "p", "Base", "float", None, None, None, 1.0, None),
                        ("unit", ["y"], "p", "Base", "float", None, None, None, 2.0, None)])
    b = _values(spark, [("unit", ["x"], "p", "Base", "float", None, None, None, 3.0, None),
                        ("unit", ["z"], "p", "Base", "float", None, None, None, 4.0, None)])
    def ents(v):
        return v.select("cls", "byname").distinct()
    merged, rejected = m.merge_models([m.Model(ents(a), a), m.Model(ents(b), b)])
    assert sorted((r.byname[0], r.num) for r in merged.values.collect()) == [("x", 1.0), ("y", 2.0), ("z", 4.0)]
    assert [(r.byname[0], r.num, r.copy) for r in rejected.collect()] == [("x", 3.0, 2)]
    assert merged.entities.count() == 3


def test_integrity_reports_each_kind_of_violation(spark):
    values = _values(spark, [
        ("unit", ["x"], "p", "Base", "float", None, None, None, 1.0, None),
        ("unit", ["x"], "p", "Base", "float", None, None, None, 1.0, None),
        ("unit", ["ghost"], "p", "Base", "float", None, None, None, 1.0, None),
        ("unit", ["x"], "q", "alt9", "float", None, None, None, 1.0, None),
        ("unit", ["x"], "r", "Base", "float", None, None, None, 1.0, None),
        ("unit", ["x"], "r", "Base", "period_map", "y2030", None, None, 1.0, None),
    ])
    entities = spark.createDataFrame([("unit", ["x"])], m.ENTITY_SCHEMA)
    defs = spark.createDataFrame([("unit", "p"), ("unit", "r")], "cls string, parameter string")
    alts = spark.createDataFrame([("Base",)], "alternative string")
    found = {(r.check, r.name, r.parameter) for r in
             m.integrity_violations(m.Model(entities, values), defs, alts).collect()}
    assert ("duplicate_key", "x", "p") in found
    assert ("unknown_entity", "ghost", "p") in found
    assert ("undefined_parameter", "x", "q") in found
    assert ("unknown_alternative", "x", "q") in found
    assert ("inconsistent_index", "x", "r") in found


def test_regionalize_keeps_disabled_commodity_global(spark):
    ents = spark.createDataFrame([("node__to_unit", ["coal", "plant"]), ("node__to_unit", ["oil", "plant"])],
                                 m.ENTITY_SCHEMA)
    regions = spark.createDataFrame([("BE",)], "region string")
    switches = spark.createDataFrame([("coal", False, True), ("oil", False, False)],
                                     "name string, enabled boolean, is_commodity boolean")
    out = [tuple(r.byname) for r in m.regionalize(ents, regions, switches).collect()]
    assert out == [("coal", "plant_BE")]


def test_name_patterns(spark):
    ents = spark.createDataFrame([("a__b", ["a", "b"])], m.ENTITY_SCHEMA)
    rules = spark.createDataFrame([("a__b", "t", [[2], [1, 2]], "__", None, None)],
                                  "src_cls string, dst_cls string, pattern array<array<int>>, sep string, "
                                  "when_param string, when_value string")
    assert [tuple(r.byname) for r in m.map_entities(ents, rules).collect()] == [("b", "a__b")]


def _crosswalk(spark, rows):
    return spark.createDataFrame(rows, "source string, target string, weight_name string, w_raw double")


def test_regrid_mean_and_sum_conserve_the_right_quantity(spark):
    cw = _crosswalk(spark, [("s1", "T", "area_km2", 1.0), ("s2", "T", "area_km2", 3.0),
                            ("s3", "T", "area_km2", None), ("s3", "U", "area_km2", None)])
    rules = spark.createDataFrame([("unit", "avail", "area_km2", "mean"), ("unit", "cap", "area_km2", "sum")],
                                  "cls string, parameter string, weight string, mode string")
    vals = _values(spark, [
        ("unit", ["pv"], "avail", "Base", "float", None, None, None, 10.0, None),
        ("unit", ["pv"], "avail", "Base", "float", None, None, None, 30.0, None),
        ("unit", ["pv"], "cap", "Base", "float", None, None, None, 5.0, None),
        ("unit", ["pv"], "cap", "Base", "float", None, None, None, 7.0, None),
        ("unit", ["pv"], "cap", "Base", "float", None, None, None, 8.0, None),
    ])
    vals = vals.withColumn("region", F.when((F.col("parameter") == "avail") & (F.col("num") == 10), "s1")
                           .when(F.col("parameter") == "avail", "s2")
                           .when(F.col("num") == 5, "s1").when(F.col("num") == 7, "s2").otherwise("s3"))
    out = {(r.parameter, r.region): r.num for r in m.regrid_values(vals, cw, rules).collect()}
    assert out[("avail", "T")] == pytest.approx(25.0)
    assert out[("cap", "T")] + out[("cap", "U")] == pytest.approx(20.0)
    assert out[("cap", "U")] == pytest.approx(4.0)


def test_regridding_does_not_sort_values(spark):
    cw = _crosswalk(spark, [("s1", "T", "area_km2", 1.0)])
    rules = spark.createDataFrame([("unit", "cap", "area_km2", "sum")], "cls string, parameter string, weight string, mode string")
    vals = _values(spark, [("unit", ["pv"], "cap", "Base", "float", None, None, None, 5.0, None)]).withColumn("region", F.lit("s1"))
    moved = m.regrid_values(vals, cw, rules)
    assert [r.num for r in moved.collect()] == [5.0]
    assert "SortAggregate" not in moved._jdf.queryExecution().executedPlan().toString()


def test_rescale_profile_with_and_without_annual_flow(spark):
    vals = _values(spark, [
        ("unit", ["a"], "flow_profile", "Base", "float", None, None, None, -500.0, None),
        ("unit", ["a"], "flow_annual", "Base", "float", None, None, None, 2000.0, None),
        ("unit", ["b"], "flow_profile", "Base", "float", None, None, None, -500.0, None),
    ])
    out = {(r.byname[0], r.parameter): r.num for r in m.rescale(vals, "GW", "Meuro").collect()}
    assert out == {("a", "flow_profile"): -500.0, ("a", "flow_annual"): 2.0, ("b", "flow_profile"): -0.5}
    with pytest.raises(ValueError):
        m.rescale(vals, "GW", "euro")


def test_screened_assets_have_a_reason_or_stay(spark, sf001):
    from wattlake.plans import assembly
    rows = assembly.asset_screening(spark, sf001).collect()
    assert rows and all(r.kept == (r.reason is None) and r.region is not None for r in rows)


def test_only_values_that_share_a_key_are_brought_together(spark):
    rows = [("unit", ["a"], "existing", "Base", "float", None, None, None, 1.0, None),
            ("unit", ["a"], "existing", "Base", "float", None, None, None, 2.0, None),
            ("unit", ["b"], "existing", "Base", "float", None, None, None, 3.0, None)]
    single, several = m.split_repeats(spark.createDataFrame(rows, m.VALUE_SCHEMA))
    assert [r.num for r in single.collect()] == [3.0]
    assert sorted(r.num for r in several.collect()) == [1.0, 2.0]
