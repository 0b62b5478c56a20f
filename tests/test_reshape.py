"""Reshape and table operators on small hand-built inputs with missing and repeated rows."""

import pytest
from pyspark.sql import functions as F

from wattlake.operators import reshape as r
from wattlake.operators.model import ENTITY_SCHEMA


def test_unpivot_and_years_to_periods(spark):
    wide = spark.createDataFrame([("t0", 1.0, None), ("t1", 2.0, 3.0)], "ts string, BE double, NL double")
    rows = sorted(tuple(x) for x in r.unpivot_matrix(wide, ["ts"], "country").collect())
    assert rows == [("t0", "BE", 1.0), ("t0", "NL", None), ("t1", "BE", 2.0), ("t1", "NL", 3.0)]
    costs = spark.createDataFrame([("pv", 10.0, 8.0, None)], "tech string, capex_2030 double, capex_2040 double, capex_2050 double")
    got = sorted(tuple(x) for x in r.years_to_periods(costs, ["tech"], ["capex"]).collect())
    assert got == [("pv", "capex", "y2030", 10.0), ("pv", "capex", "y2040", 8.0), ("pv", "capex", "y2050", None)]


def test_clean_missing(spark):
    df = spark.createDataFrame([(" Not Found ", "1,0", float("nan")), ("Gas", " 2.5 ", 3.0), (None, "x", None)],
                               "fuel string, cap string, eff double")
    got = [tuple(x) for x in r.clean_missing(df, ["fuel"], ["cap", "eff"]).collect()]
    assert got == [(None, None, None), ("Gas", 2.5, 3.0), (None, None, None)]
    filled = [x.eff for x in r.clean_missing(df, [], ["eff"], fill=0.0).collect()]
    assert filled == [0.0, 3.0, 0.0]


def test_pick_one_first_and_last(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 5, "z")], "k string, ord int, v string")
    assert sorted((x.k, x.v) for x in r.pick_one(df, ["k"], "ord").collect()) == [("a", "x"), ("b", "z")]
    assert sorted((x.k, x.v) for x in r.pick_one(df, ["k"], "ord", last=True).collect()) == [("a", "y"), ("b", "z")]


def test_endpoints_and_union(spark):
    edges = spark.createDataFrame([("BE", "NL"), ("NL", "BE"), ("NL", "DE")], "from_node string, to_node string")
    assert sorted(x.node for x in r.endpoint_set(edges).collect()) == ["BE", "DE", "NL"]
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(1, "q")], "x int, y string")
    got = sorted(((x.x, x.y, x.source) for x in r.union_sources({"a": a, "b": b}).collect()), key=lambda t: t[2])
    assert got == [(1, None, "a"), (1, "q", "b")]


def test_normalize_assumptions(spark):
    sheet = spark.createDataFrame([("CCGT", "1,000", "25 "), ("OCGT", "n/a", "30")],
                                  "technology string, `capex [EUR/kW]` string, `lifetime (years)` string")
    got = sorted(tuple(x) for x in r.normalize_assumptions(sheet, "technology", ("capex",), F.lit(2.0)).collect())
    assert got == [("CCGT", "capex", None), ("CCGT", "lifetime", 25.0), ("OCGT", "capex", None), ("OCGT", "lifetime", 30.0)]


def test_ratios_rates_and_activity(spark):
    res = spark.createDataFrame([("NO", 10.0, 4.0, 1.0), ("SE", 0.0, 1.0, None)],
                                "country string, max_cap double, initial double, minimum double")
    got = {x.country: (x.initial_ratio, x.minimum_ratio) for x in r.fill_ratios(res, "max_cap", ["initial", "minimum"]).collect()}
    assert got == {"NO": (0.4, 0.1), "SE": (None, None)}
    rates = spark.createDataFrame([("steel", 2.0), ("steel", 4.0), ("steel", None)], "route string, value double")
    x = r.mean_over_periods(rates, ["route"], invert=True).collect()[0]
    assert (x.rate, x.n_periods) == (pytest.approx(0.375), 2)
    stock = spark.createDataFrame([("a", "y2030", 0.0), ("a", "y2040", 0.0), ("b", "y2030", 1.0), ("b", "y2040", 0.0)],
                                  "k string, period string, value double")
    assert {x.k for x in r.keep_active(stock, ["k"]).collect()} == {"b"}
    assert {x.k for x in r.keep_active(stock, ["k"], rule="all_nonzero").collect()} == set()
    with pytest.raises(ValueError):
        r.keep_active(stock, ["k"], rule="sometimes")


def test_screen_routes_and_user_values(spark):
    routes = spark.createDataFrame([("bf", "coal", "steel"), ("dri", "H2", "steel"), ("elec", "elec", "H2"),
                                    ("ccs", "CO2", "CO2"), ("x", "elec", "glass")],
                                   "route string, input string, product string")
    demand = spark.createDataFrame([("steel", 5.0), ("glass", 0.0)], "commodity string, demand double")
    balance = spark.createDataFrame([("H2",)], "commodity string")
    assert sorted(x.route for x in r.screen_routes(routes, demand, balance).collect()) == ["bf", "dri", "elec"]
    ents = spark.createDataFrame([("unit", ["CCGT"]), ("unit", ["OCGT"])], ENTITY_SCHEMA)
    rules = spark.createDataFrame([("invest", "unit", "investment_method")], "setting string, cls string, parameter string")
    switches = spark.createDataFrame([("CCGT", "invest", "cumulative_limits")], "name string, setting string, txt string")
    got = [(tuple(x.byname), x.parameter, x.txt) for x in r.map_user_values(ents, rules, switches).collect()]
    assert got == [(("CCGT",), "investment_method", "cumulative_limits")]


def test_fleet_scenarios_and_route_costs(spark):
    from wattlake.operators.transport import fleet_scenarios, route_costs
    fleet = spark.createDataFrame([("BE", "car", 2030, "GA", 2000.0, 0.5)],
                                  "region string, vehicle string, year int, scenario string, fleet double, fuel_share double")
    prof = spark.createDataFrame([("BE", "car", 2030, 0, 2.0, 7.0)],
                                 "region string, vehicle string, year int, h int, demand double, peak double")
    got = {x.flex: (x.fixed_demand, x.flexible_demand, x.flexible_power)
           for x in fleet_scenarios(fleet, prof).collect()}
    assert got[0.0] == (2.0, 0.0, 0.0)
    assert got[0.1] == pytest.approx((1.8, 0.2, 0.7))
    routes = spark.createDataFrame([(1, "port", "BE", 10.0, True), (2, "port", "NL", 5.0, False)],
                                   "route_id int, from_node string, to_node string, distance double, is_road boolean")
    tariffs = spark.createDataFrame([("H2", "road", 1.0), ("H2", "road", 2.0), ("H2", "maritime", 0.4)],
                                    "commodity string, mode string, tariff double")
    got = sorted((x.route_id, x.cost) for x in route_costs(routes, tariffs).collect())
    assert got == [(1, 15.0), (2, 2.0)]
