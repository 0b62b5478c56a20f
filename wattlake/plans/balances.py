"""Balances and delivery costs over all sectors, to check the model's inputs against."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.functions.units import FUEL_KWH_PER_UNIT, FUEL_OF_DRIVE
from wattlake.operators.calendar import is_leap
from wattlake.plans import profiles, sectors, sites
from wattlake.session import work_dir
from wattlake.sources.tables import Tables

MWH_PER_PJ = 277777.78
FUEL_CARRIERS = {"gasoline": "HC", "diesel": "HC", "lpg": "HC", "hydrogen": "H2", "cng": "CH4", "lng": "CH4"}
COLUMNS = ["region", "sector", "carrier", "scenario", "year"]
PERIODS = ("y2030", "y2040", "y2050")
# Technologies of the plant register whose output is counted from parks, rivers and reservoirs instead.
COUNTED_BY_SITE = ("hydro-turbine", "pumped-storage", "solar-pv", "wind-on", "wind-off")


def final_energy_demand(spark: SparkSession, base: str) -> DataFrame:
    """Yearly final energy of buildings and transport per country, carrier and scenario, in MWh."""
    t = Tables(spark, base)
    figures = t.sector_figures.dropDuplicates(["topic", "region", "item", "measure", "scenario", "year", "week_no"])
    heat = figures.filter("topic = 'heat'").select(
        "region", F.lit("heat").alias("sector"), F.expr("if(measure = 'cooling', 'cool', 'heat')").alias("carrier"),
        "scenario", "year", (F.col("value") * 1000).alias("mwh"))
    nonroad = figures.filter("topic = 'nonroad'").select(
        "region", F.lit("nonroad").alias("sector"), F.expr("if(measure = 'rail_electric_pj', 'elec', 'HC')").alias("carrier"),
        F.lit("-").alias("scenario"), "year", (F.col("value") * MWH_PER_PJ).alias("mwh"))

    # kWh a vehicle uses in a year, by drive.
    drives = spark.createDataFrame([(d, FUEL_KWH_PER_UNIT[FUEL_OF_DRIVE[d]], c) for d, c in FUEL_CARRIERS.items()],
                                   "drive string, kwh double, carrier string")
    fuel = (figures.filter("topic = 'fuel'").withColumn("drive", F.regexp_replace("measure", "_(l|kg)$", ""))
            .join(F.broadcast(drives), "drive").groupBy("region", "item", "year", "drive", "carrier")
            .agg(F.sum(F.col("value") * F.col("kwh")).alias("use")))
    power = (t.ev_profiles.dropDuplicates(["region", "vehicle", "year", "hour_no"])
             .groupBy("region", F.col("vehicle").alias("item"), "year").agg(F.sum("reference_charge_kwh").alias("use"))
             .select("region", "item", "year", F.lit("electricity").alias("drive"), F.lit("elec").alias("carrier"), "use"))
    fleet = figures.filter("topic = 'fleet'")
    vehicles = fleet.filter("measure = 'fleet'").select("region", "item", "year", "scenario", F.col("value").alias("vehicles"))
    shares = fleet.filter("measure != 'fleet'").select(
        "region", "item", "year", "scenario", F.regexp_replace("measure", "_share$", "").alias("drive"), F.col("value").alias("share"))
    road = (vehicles.join(shares, ["region", "item", "year", "scenario"])
            .join(fuel.unionByName(power), ["region", "item", "year", "drive"])
            .select("region", F.lit("road").alias("sector"), "carrier", "scenario", "year",
                    F.expr("vehicles * share * use / 1000").alias("mwh")).filter("mwh IS NOT NULL"))
    return heat.unionByName(nonroad).unionByName(road).groupBy(*COLUMNS).agg(F.sum("mwh").alias("energy_mwh"))


def cheapest_deliveries(spark: SparkSession, sources: DataFrame, pipes: DataFrame) -> DataFrame:
    """Least cost to reach each node from any source: carrier, node, cost, source.

    ``sources(carrier, node, cost)``; ``pipes(carrier, from_node, to_node,
    tariff)`` with tariffs of 0 or more. All nodes are served at once: in each
    round every node reached more cheaply passes that on to its neighbours. The
    rounds end when no cost falls, at the latest after as many as there are nodes.
    """
    work_dir(spark)
    least = F.min(F.struct("cost", "source")).alias("best")
    best = (sources.withColumn("source", F.col("node")).groupBy("carrier", "node").agg(least)
            .select("carrier", "node", "best.*").checkpoint())
    pipes = pipes.groupBy("carrier", "from_node", "to_node").agg(F.min("tariff").alias("tariff")).checkpoint()
    news = best
    while not news.isEmpty():
        passed = (news.withColumnRenamed("node", "from_node").join(pipes, ["carrier", "from_node"])
                  .select("carrier", F.col("to_node").alias("node"), (F.col("cost") + F.col("tariff")).alias("cost"), "source"))
        both = (best.withColumn("new", F.lit(False)).unionByName(passed.withColumn("new", F.lit(True)))
                .groupBy("carrier", "node").agg(F.min(F.struct("cost", "new", "source")).alias("best"))
                .select("carrier", "node", "best.*").checkpoint())
        best, news = both.drop("new"), both.filter("new").drop("new")
    return best


def delivered_gas_cost(spark: SparkSession, base: str) -> DataFrame:
    """Cheapest methane and hydrogen at every node of the pipeline networks, and where it comes from."""
    t = Tables(spark, base)
    sources = t.energy_sites.filter("kind = 'production' AND supply_gwh_day > 0 AND cost_eur_mwh > 0").select(
        "carrier", F.col("region").alias("node"), F.col("cost_eur_mwh").alias("cost"))
    tariffs = t.transport_costs.filter("kind = 'pipeline' AND tariff >= 0").select(F.col("link_id").alias("line_id"), "tariff")
    pipes = t.grid_lines.filter("capacity_mw > 0").join(tariffs, "line_id").select("carrier", "from_node", "to_node", "tariff")
    return cheapest_deliveries(spark, sources, pipes).select(
        "carrier", "node", F.col("cost").alias("cost_eur_mwh"), "source")


def shortfalls(demand: DataFrame, firm: DataFrame, hourly: DataFrame) -> DataFrame:
    """Hours in which supply falls short of demand, per country, weather year and period.

    ``demand(country, weather_year, t, demand)`` sets the hours that count;
    ``firm(country, <periods>)`` is supply at any time, and ``hourly(country,
    weather_year, t, <periods>)`` adds to it, each with one column per period in
    MW. Missing supply counts as 0. A missing hour ends a run of short hours; 1
    March follows 28 February.
    """
    hour = ["country", "weather_year", "t"]
    none = [F.lit(None).cast("double").alias(p) for p in PERIODS]
    hours = (demand.select(*hour, "demand", *none)
             .unionByName(hourly.select(*hour, F.lit(None).cast("double").alias("demand"), *PERIODS))
             .groupBy(*hour).agg(*[F.sum(c).alias(c) for c in ("demand", *PERIODS)]).filter("demand IS NOT NULL"))
    always = firm.groupBy("country").agg(*[F.sum(p).alias(f"firm_{p}") for p in PERIODS])
    supply = lambda p: F.coalesce(p, F.lit(0.0)) + F.coalesce(f"firm_{p}", F.lit(0.0))
    lacks = F.inline(F.array(*[F.struct(F.lit(p).alias("period"), F.greatest(F.col("demand") - supply(p), F.lit(0.0)).alias("mw"))
                               for p in PERIODS]))
    after_february = is_leap(F.year("t")) & (F.month("t") > 2)
    lacking = hours.join(always, "country", "left").select(
        "country", "weather_year", F.when(after_february, F.col("t") - F.expr("INTERVAL 1 DAY")).otherwise(F.col("t")).alias("at"), lacks)

    case = ["country", "weather_year", "period"]
    in_order = Window.partitionBy(*case).orderBy("at")
    goes_on = (F.lag("mw").over(in_order) > 0) & (F.lag("at").over(in_order) == F.col("at") - F.expr("INTERVAL 1 HOUR"))
    starts = F.when(goes_on & (F.col("mw") > 0), 0).otherwise(1)
    runs = (lacking.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order))
            .groupBy(*case, "run").agg(F.count_if(F.col("mw") > 0).alias("n"), F.sum("mw").alias("mwh"), F.max("mw").alias("peak")))
    return runs.groupBy(*case).agg(F.sum("n").alias("n_hours"), F.sum("mwh").alias("energy_mwh"), F.max("peak").alias("peak_mw"),
                                   F.max("n").alias("longest_hours"))


def by_country(spark: SparkSession, base: str, values: DataFrame) -> DataFrame:
    """Regional values with the ``country`` of their region, from the area register or, for other regions, their code."""
    areas = Tables(spark, base).areas.select(F.col("area_id").alias("region"), F.col("country").alias("listed"))
    return values.join(areas, "region", "left").withColumn("country", F.coalesce("listed", F.substring("region", 1, 2))).drop("listed")


def in_periods(values: DataFrame, *keys: str) -> DataFrame:
    """Total of ``num`` per key, one column per period; a value without a period holds in all."""
    holds = lambda p: F.coalesce(F.col("period") == p, F.lit(True))
    return values.groupBy(*keys).agg(*[F.sum(F.when(holds(p), F.col("num"))).alias(p) for p in PERIODS])


def supply_shortfalls(spark: SparkSession, base: str) -> DataFrame:
    """Hours in which the existing power fleet cannot meet demand, with missing energy, peak and longest spell.

    Thermal plants, turbines and pumped storage count with their whole capacity,
    wind and solar parks with the profile that stands for them, and river power
    with its output.
    """
    demand = profiles.residual_demand_import(spark, base).withColumn("demand", -F.col("demand"))
    plants = sectors.power_existing(spark, base).filter(
        (F.col("parameter") == "existing") & ~F.regexp_replace(F.col("byname")[0], "-existing$", "").isin(*COUNTED_BY_SITE))
    hydro = sectors.hydro(spark, base).filter(F.col("cls") == "unit")
    turbines = hydro.filter((F.col("parameter") == "capacity") & F.col("byname")[0].isin("hydro-turbine", "PH-discharge"))
    firm = in_periods(by_country(spark, base, plants.unionByName(turbines)), "country")

    parks = by_country(spark, base, sites.renewable_parks(spark, base))
    sources = parks.filter("parameter = 'profile_source'").select("byname", "region", F.split("txt", ":").alias("source"))
    # Parks that share a profile count as one before they meet its hours.
    capacity = in_periods(parks.filter("parameter = 'existing'").join(sources, ["byname", "region"])
                          .withColumns({"kind": F.col("source")[0], "area": F.col("source")[1]}), "country", "kind", "area")
    kinds = tuple({kind for choices in sites.STAND_INS.values() for kind in choices})
    shares = profiles.aligned(profiles.ingested(spark, base), kinds).filter("value IS NOT NULL").select(
        "kind", "area", "weather_year", "t", "value")
    weather = shares.join(capacity, ["kind", "area"]).select(
        "country", "weather_year", "t", *[(F.col(p) * F.col("value")).alias(p) for p in PERIODS])
    peak = hydro.filter("parameter = 'capacity' AND byname[0] = 'RoR'").select("region", F.col("num").alias("peak"))
    river = hydro.filter("parameter = 'profile' AND byname[0] = 'RoR'").join(peak, "region").select(
        F.col("region").alias("country"), F.substring("alternative", 3, 4).cast("int").alias("weather_year"), "t",
        *[(F.col("num") * F.col("peak")).alias(p) for p in PERIODS])
    return shortfalls(demand, firm, weather.unionByName(river))


FINAL_ENERGY_DEMAND_SQL = r"""
WITH f AS (SELECT DISTINCT * FROM sector_figures),
unit(drive, measure, kwh, carrier) AS (VALUES ('gasoline', 'gasoline_l', 9.5, 'HC'), ('diesel', 'diesel_l', 10, 'HC'),
  ('lpg', 'lpg_l', 7.08, 'HC'), ('hydrogen', 'hydrogen_kg', 33.3, 'H2'), ('cng', 'cng_kg', 13.1, 'CH4'), ('lng', 'lng_kg', 13.9, 'CH4')),
used AS (
  SELECT region, item, year, drive, carrier, sum(value * kwh) AS kwh FROM f JOIN unit USING (measure) WHERE topic = 'fuel' GROUP BY ALL
  UNION ALL
  SELECT region, vehicle, year, 'electricity', 'elec', sum(reference_charge_kwh) FROM (SELECT DISTINCT * FROM ev_profiles) GROUP BY ALL),
parts AS (
  SELECT region, 'heat' AS sector, CASE measure WHEN 'cooling' THEN 'cool' ELSE 'heat' END AS carrier, scenario, year, value * 1000 AS mwh
  FROM f WHERE topic = 'heat'
  UNION ALL
  SELECT region, 'nonroad', CASE measure WHEN 'rail_electric_pj' THEN 'elec' ELSE 'HC' END, '-', year, value * 277777.78
  FROM f WHERE topic = 'nonroad'
  UNION ALL
  SELECT n.region, 'road', u.carrier, n.scenario, n.year, n.value * s.value * u.kwh / 1000
  FROM f n JOIN f s ON s.topic = 'fleet' AND (s.region, s.item, s.year, s.scenario) = (n.region, n.item, n.year, n.scenario)
  JOIN used u ON (u.region, u.item, u.year) = (n.region, n.item, n.year) AND s.measure = u.drive || '_share'
  WHERE n.topic = 'fleet' AND n.measure = 'fleet')
SELECT region, sector, carrier, scenario, year, sum(mwh) AS energy_mwh FROM parts GROUP BY ALL"""

# Each step keeps the cheapest way of that length to every node; no way needs more steps than there are nodes.
DELIVERED_GAS_COST_SQL = r"""
WITH RECURSIVE pipe AS (
  SELECT g.carrier, from_node, to_node, min(tariff) AS tariff FROM grid_lines g JOIN transport_costs c ON link_id = line_id
  WHERE c.kind = 'pipeline' AND tariff >= 0 AND capacity_mw > 0 GROUP BY ALL),
source AS (
  SELECT carrier, region AS node, min(cost_eur_mwh) AS cost FROM energy_sites
  WHERE kind = 'production' AND supply_gwh_day > 0 AND cost_eur_mwh > 0 GROUP BY ALL),
reached(carrier, node, cost, source, step) AS (
  SELECT carrier, node, cost, node, 0 FROM source
  UNION ALL
  (SELECT DISTINCT ON (p.carrier, p.to_node) p.carrier, p.to_node, r.cost + p.tariff, r.source, r.step + 1
   FROM reached r JOIN pipe p ON p.carrier = r.carrier AND p.from_node = r.node WHERE r.step < 60
   ORDER BY p.carrier, p.to_node, r.cost + p.tariff, r.source))
SELECT carrier, node, min(cost) AS cost_eur_mwh, arg_min(source, cost) AS source FROM reached GROUP BY ALL"""
