"""Final energy, delivered gas and supply shortfalls against SQL, plain Python and small made-up inputs."""

import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from wattlake.plans import balances


def test_final_energy_demand(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same(balances.final_energy_demand(spark, base), base, balances.FINAL_ENERGY_DEMAND_SQL)


def test_delivered_gas_cost(spark, sf001, odd):
    for base in (sf001, odd):
        got = {(r.carrier, r.node): r.cost_eur_mwh for r in balances.delivered_gas_cost(spark, base).collect()}
        want = {(c, n): x for c, n, x, _ in duck(base).execute(balances.DELIVERED_GAS_COST_SQL).fetchall()}
        assert got == pytest.approx(want) and got


def test_long_chains_beat_dear_short_ones(spark):
    sources = spark.createDataFrame([("H2", "A", 10.0), ("H2", "D", 90.0), ("CH4", "B", 1.0)], "carrier string, node string, cost double")
    pipes = spark.createDataFrame([("H2", "A", "B", 2.0), ("H2", "B", "C", 3.0), ("H2", "A", "C", 6.0), ("H2", "C", "A", 0.0),
                                   ("H2", "C", "D", 0.0), ("H2", "E", "A", 1.0)],
                                  "carrier string, from_node string, to_node string, tariff double")
    got = {tuple(r) for r in balances.cheapest_deliveries(spark, sources, pipes).select("carrier", "node", "cost", "source").collect()}
    assert got == {("H2", "A", 10.0, "A"), ("H2", "B", 12.0, "A"), ("H2", "C", 15.0, "A"), ("H2", "D", 15.0, "A"), ("CH4", "B", 1.0, "B")}


def test_short_hours_and_their_runs(spark):
    at = lambda text: dt.datetime.fromisoformat(text)
    # A leap year: 1 March follows 28 February. Hour 02 is missing, hour 04 has enough.
    hours = ["2008-02-28T23", "2008-03-01T00", "2008-03-01T01", "2008-03-01T03", "2008-03-01T04", "2008-03-01T05"]
    need = [100.0, 110.0, 120.0, 130.0, 50.0, 101.0]
    demand = spark.createDataFrame([("BE", 2008, at(h), d) for h, d in zip(hours, need)] + [("NL", 2008, at(hours[0]), 7.0)],
                                   "country string, weather_year int, t timestamp_ntz, demand double")
    columns = "y2030 double, y2040 double, y2050 double"
    firm = spark.createDataFrame([("BE", 60.0, 500.0, None)], f"country string, {columns}")
    hourly = spark.createDataFrame([("BE", 2008, at(hours[0]), 30.0, 0.0, 100.0), ("BE", 2008, at("2008-03-01T02"), 9.0, 9.0, 9.0)],
                                   f"country string, weather_year int, t timestamp_ntz, {columns}")
    got = {(r.country, r.period): tuple(r)[3:] for r in balances.shortfalls(demand, firm, hourly).collect()}
    assert got == {("BE", "y2030"): (5, 10 + 50 + 60 + 70 + 41, 70, 3), ("BE", "y2040"): (0, 0, 0, 0),
                   ("BE", "y2050"): (5, 110 + 120 + 130 + 50 + 101, 130, 3), **{("NL", p): (1, 7, 7, 1) for p in balances.PERIODS}}
    assert balances.shortfalls(demand.limit(0), firm, hourly).count() == 0


def test_shortfalls_of_the_fleet(spark, sf001, odd):
    for base in (sf001, odd):
        rows = balances.supply_shortfalls(spark, base).collect()
        loads = duck(base).execute("SELECT count(DISTINCT (area, file_name)) FROM profile_points WHERE file_name LIKE 'load%'").fetchone()[0]
        assert len(rows) == 3 * loads and len({tuple(r)[:3] for r in rows}) == len(rows)
        for r in rows:
            assert 0 <= r.longest_hours <= r.n_hours <= 8760 and r.energy_mwh <= r.n_hours * r.peak_mw + 1e-6
            assert (r.n_hours == 0) == (r.peak_mw == 0)
        assert any(r.n_hours for r in rows)
