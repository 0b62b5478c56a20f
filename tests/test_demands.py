"""Heat, industry and transport imports keep totals and references."""

import pytest

from wattlake.plans import demands


def test_shapes_of_nonroad_transport_sum_to_one_year(spark, sf001):
    rows = demands.nonroad_transport_import(spark, sf001).cache()
    year = rows.filter("parameter = 'flow_profile'").selectExpr("byname", "region", "year(t) AS year", "num")
    sums = year.groupBy("byname", "region", "year").agg({"num": "sum", "*": "count"}).collect()
    assert len(sums) == rows.filter("parameter = 'flow_annual'").count() > 0
    assert all(r["sum(num)"] == pytest.approx(-1) and r["count(1)"] == 8760 for r in sums)


def test_charging_splits_without_loss(spark, sf001):
    rows = demands.road_transport_import(spark, sf001).filter("parameter IN ('flow_profile', 'flexible_profile')")
    totals = rows.selectExpr("region", "byname", "year(t) AS year", "split(alternative, '_')[0] AS scenario", "alternative", "num") \
        .groupBy("region", "byname", "year", "scenario", "alternative").sum("num").collect()
    by = {}
    for r in totals:
        by.setdefault((r.region, r.byname[0], r.year, r.scenario), []).append(r["sum(num)"])
    assert by and all(len(v) == 3 and v == pytest.approx([v[0]] * 3) for v in by.values())


def test_industry_keeps_routes_with_demand(spark, sf001):
    rows = demands.industry_import(spark, sf001)
    wanted = {r.byname[0] for r in rows.filter("cls = 'node'").collect()}
    made = {r.to_node for r in spark.read.parquet(f"{sf001}/industry_routes.parquet").filter("measure = 'use'").join(
        rows.filter("cls = 'unit' AND parameter = 'investment_cost'").selectExpr("byname[0] AS industry").distinct(), "industry").collect()}
    assert wanted & made


def test_heat_pumps_and_freight_have_plausible_values(spark, sf001, odd):
    for base in (sf001, odd):
        heat = demands.heat_demand_import(spark, base)
        low, high = heat.filter("parameter = 'efficiency'").selectExpr("min(num)", "max(num)").first()
        assert 0.5 < low <= high < 15
        assert demands.cargo_import(spark, base).filter("num < 0 OR num IS NULL").count() == 0


def table(spark, base, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")


FIGURES = "topic string, region string, item string, measure string, scenario string, year int, week_no int, value double"


def test_heat_pumps_follow_the_demand_they_serve(spark, tmp_path):
    base = str(tmp_path)
    table(spark, base, "sector_figures", [("heat", "BE", "res", "heating", "steady", 2030, -1, 30.0),
                                          ("heat", "BE", "res", "DHW", "steady", 2030, -1, 10.0)], FIGURES)
    table(spark, base, "country_series", [("COP_A2WHP-radiators", 1995, 0, "BE", 4.0), ("COP_A2WHP-DHW", 1995, 0, "BE", 2.0),
                                          ("COP_A2WHP-DHW", 1995, 1, "BE", 2.0), ("heating_res", 1995, 0, "BE", 0.5)],
          "series string, weather_year int, hour_no int, country string, value double")
    rows = {(r.byname[0], r.parameter, r.num) for r in demands.heat_demand_import(spark, base).collect()}
    assert rows == {("heat-pump-air", "efficiency", 3.5), ("heat-pump-air-existing", "efficiency", 3.5),
                    ("heating_res", "flow_profile", -0.5), ("heating_res", "flow_annual", 30_000.0), ("DHW_res", "flow_annual", 10_000.0)}


def test_charging_and_shipping_keep_their_weekdays(spark, tmp_path):
    base = str(tmp_path)
    fleet = [("fleet", "BE", "car", m, "GA", 2030, -1, v) for m, v in (("fleet", 1000.0), ("electricity_share", 1.0))]
    weeks = [("nonroad", "BE", "-", "aviation_pj", "-", 2030, w, 2.0 if w == 0 else 1.0) for w in range(53)]
    table(spark, base, "sector_figures", fleet + weeks, FIGURES)
    table(spark, base, "ev_profiles", [("BE", "car", 2030, h, 7.0 if h // 24 % 7 == 6 else 1.0, 0.0) for h in range(8760)],
          "region string, vehicle string, year int, hour_no int, reference_charge_kwh double, charge_power_kw double")
    days = demands.road_transport_import(spark, base).filter("parameter = 'flow_profile' AND alternative = 'GA_flex0'") \
        .selectExpr("weekday(t) AS day", "num").distinct().collect()
    assert sorted((r.day, r.num) for r in days) == [*((d, -1.0) for d in range(6)), (6, -7.0)]
    high = demands.nonroad_transport_import(spark, base).filter("parameter = 'flow_profile'").orderBy("num").limit(168).collect()
    assert {r.t.weekday() for r in high} == set(range(7)) and high[0].num == pytest.approx(2 * high[-1].num / 2)


def test_industry_is_in_tonnes_an_hour(spark, tmp_path):
    base = str(tmp_path)
    table(spark, base, "industry_routes", [("kiln", "use", "CH4", "cement", 1.0, 1.0, 1.0)],
          "industry string, measure string, from_node string, to_node string, v2030 double, v2040 double, v2050 double")
    table(spark, base, "energy_sites", [(1, "works", "BE", "kiln", "cement", "kt", 8.76, None, None),
                                        (2, "market", "BE", "-", "cement", "kt", None, 8.76, 26.28)],
          "site_id long, kind string, region string, technology string, carrier string, unit string, out_2018 double, out_2030 double, out_2050 double")
    rows = {(r.byname[0], r.parameter, r.period, round(r.num, 9)) for r in demands.industry_import(spark, base).filter("region = 'BE'").collect()}
    assert rows == {("kiln", "existing", None, 1.0), ("cement", "demand", "y2030", -1.0), ("cement", "demand", "y2040", -2.0),
                    ("cement", "demand", "y2050", -3.0)}
