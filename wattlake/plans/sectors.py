"""Sector imports: raw tables to regional entity-parameter values.

Each import returns *regional values*: value rows (see
:mod:`wattlake.operators.model`) plus a ``region`` column holding the source
region code (null for values that apply everywhere). Names stay data until
the model build appends region codes, so regridding and screening can join on
plain columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators.model import VALUE_COLUMNS, union_all, value_rows
from wattlake.plans import biomass, grid
from wattlake.plans import catalogue as cat
from wattlake.plans import plants as pl
from wattlake.plans import prices
from wattlake.plans import profiles as pr
from wattlake.plans import sites
from wattlake.sources.tables import Tables

REGIONAL_COLUMNS = VALUE_COLUMNS + ["region"]
PERIOD_LABELS = {2030: "y2030", 2040: "y2040", 2050: "y2050"}

# Power-plant register categories (fuel, technology, set) to the model's
# (commodity, technology, class). None is a key part of its own and matches
# only a missing value. Rows not listed map to 'unknown'.
PLANT_TAXONOMY = [
    ("Natural Gas", "CCGT", "PP", "CH4", "CCGT", "PP"),
    ("Natural Gas", "Steam Turbine", "CHP", "CH4", "OCGT", "CHP"),
    ("Natural Gas", None, "PP", "CH4", "OCGT", "PP"),
    ("Natural Gas", None, "CHP", "CH4", "OCGT", "CHP"),
    ("Hard Coal", "Steam Turbine", "PP", "coal", "coal-ST", "PP"),
    ("Lignite", "Steam Turbine", "PP", "lignite", "lignite-ST", "PP"),
    ("Lignite", None, "PP", "lignite", "lignite-ST", "PP"),
    ("Nuclear", "Steam Turbine", "PP", "uranium", "nuclear", "PP"),
    ("Oil", "Combustion Engine", "PP", "oil", "oil-eng", "PP"),
    ("Bioenergy", "Steam Turbine", "CHP", "bio", "bio-ST", "CHP"),
    ("Bioenergy", None, "CHP", "bio", "bio-ST", "CHP"),
    ("Waste", "Steam Turbine", "CHP", "waste", "waste-ST", "CHP"),
    ("Hydro", "Reservoir", "Store", "water", "hydro-turbine", "Store"),
    ("Hydro", "Pumped Storage", "Store", "elec", "pumped-storage", "Store"),
    ("Hydro", "Run-Of-River", "PP", "water", "hydro-turbine", "PP"),
    ("Solar", "Pv", "PP", "sun", "solar-pv", "PP"),
    ("Wind", "Onshore", "PP", "wind", "wind-on", "PP"),
    ("Wind", "Offshore", "PP", "wind", "wind-off", "PP"),
    ("Geothermal", None, "PP", "heat", "geothermal", "PP"),
]
# What units take in and give out, by technology; others turn their taxonomy commodity into electricity.
FLOWS = {
    "SMR": ("CH4", "H2"), "SMR+CC": ("CH4", "H2"), "methanation": ("H2", "CH4"), "electrolyser": ("elec", "H2"),
    "bio-diges-up": ("bio", "CH4"), "e-boiler": ("elec", "heat"), "gas-boiler": ("CH4", "heat"),
    "heat-pump-air": ("elec", "heat"), "heat-pump-ground": ("elec", "heat"), "battery-storage": ("elec", "elec"),
    "CH4-storage": ("CH4", "CH4"), "H2-storage": ("H2", "H2"), "solar-pv-tracking": ("sun", "elec"),
    "wind-off-floating": ("wind", "elec"), "OCGT": ("CH4", "elec"),
    "PH-discharge": ("water", "elec"), "PH-charge": ("elec", "water"), "RoR": ("water", "elec"),
    "gas-field": ("fossil-CH4", "CH4"), "lng-terminal": ("fossil-CH4", "CH4"), "h2-import": ("global-H2", "H2"),
}
RENEWABLE_TECHS = ("solar-pv", "wind-on", "wind-off")
PROFILE_OF_TECH = {"pv": "solar-pv", "wind-on": "wind-on"}
GAS_TECHS = ("SMR", "SMR+CC", "methanation", "electrolyser", "bio-diges-up", "CH4-storage", "H2-storage")
STORAGE_TECHS = ("battery-storage", "pumped-storage", "CH4-storage", "H2-storage")
HEAT_TECHS = ("e-boiler", "gas-boiler", "heat-pump-air", "heat-pump-ground")
H2_PIPE_LIFETIME = 40


def regional(values: DataFrame, region) -> DataFrame:
    return values.withColumn("region", region if region is not None else F.lit(None).cast("string"))


def _taxonomy(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        PLANT_TAXONOMY, "m_fuel string, m_tech string, m_set string, commodity string, "
                        "model_technology string, unit_class string")


def map_taxonomy(plants: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Recode (fueltype, technology, set_type) with null-safe keys; unmatched -> 'unknown'."""
    cond = (F.col("fueltype").eqNullSafe(F.col("m_fuel")) & F.col("technology").eqNullSafe(F.col("m_tech"))
            & F.col("set_type").eqNullSafe(F.col("m_set")))
    out = plants.join(F.broadcast(taxonomy), cond, "left")
    return out.select(*plants.columns,
                      *[F.coalesce(F.col(c), F.lit("unknown")).alias(c)
                        for c in ("commodity", "model_technology", "unit_class")])


def plant_taxonomy_mapping(spark: SparkSession, base: str) -> DataFrame:
    plants = pl.plant_register_load(spark, base)
    return map_taxonomy(plants, _taxonomy(spark)).select(
        "plant_id", "fueltype", "technology", "set_type", "commodity", "model_technology",
        "unit_class")


def _inflated_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Typed catalogue with costs in 2025 money, per MW or MWh where given per kW or kWh."""
    t = Tables(spark, base)
    catalogue = cat.catalogue_load(spark, base)
    factors = prices.price_factors(catalogue.select("currency_year").filter(
        F.col("currency_year").isNotNull()).distinct(), t.price_index)
    is_cost = F.col("parameter").isin("investment_cost", "variable_cost", "storage_investment_cost")
    return (catalogue.join(F.broadcast(factors), "currency_year", "left")
            .withColumn("value", F.when(is_cost, F.col("value") * F.col("factor")).otherwise(F.col("value"))
                        * F.when(F.col("unit").startswith("EUR/kW"), 1000.0).otherwise(1.0)).drop("factor"))


def _period_values(resolved: DataFrame, cls: str, parameter: str, scale: float = 1.0,
                   element=None) -> DataFrame:
    element = element if element is not None else F.col("technology")
    period = F.concat(F.lit("y"), F.col("period").cast("string"))
    return value_rows(resolved, cls, [element], parameter, num=F.col("value") * scale, period=period)


COST_PARAMETERS = ("investment_cost", "fixed_cost_pct", "variable_cost", "lifetime", "efficiency")


def technology_costs(catalogue: DataFrame, techs: DataFrame, suffix: str = "") -> DataFrame:
    """Per-period investment (EUR/MW), fixed (EUR/MW/year) and variable costs, lifetime, efficiency.

    The five parameters are resolved together in one aggregation; the fixed
    cost is the investment times the percentage share.
    """
    element = F.concat(F.col("technology"), F.lit(suffix))
    resolved = cat.resolve_parameters(catalogue, dict.fromkeys(COST_PARAMETERS, 1.0)).join(techs, "technology", "left_semi")
    wide = resolved.groupBy("technology", "period").agg(
        *[F.max(F.when(F.col("parameter") == p, F.col("value"))).alias(p) for p in COST_PARAMETERS])
    wide = wide.withColumn("fixed_cost", F.col("investment_cost") * F.col("fixed_cost_pct") / 100)
    period = F.concat(F.lit("y"), F.col("period").cast("string"))
    points = F.array(*[_point("unit", F.array(element), p, "period_map", period=period, num=F.col(p))
                       for p in ("investment_cost", "fixed_cost", "variable_cost", "lifetime", "efficiency")])
    return regional(wide.select(F.inline(points)).filter("num IS NOT NULL"), None)


# ------------------------------------------------------------ power

def existing_fleet(spark: SparkSession, base: str) -> DataFrame:
    """Mapped, located, surviving fleet per (commodity, technology, NUTS2 region, period).

    Plants without an entry in the taxonomy stay in the fleet as ``unknown``.
    """
    t = Tables(spark, base)
    plants = map_taxonomy(pl.clean_plants(t.plants, t.areas), _taxonomy(spark))
    regions = pl.assign_regions(spark, base, "NUTS2")
    survival = pl.retire(plants)
    rows = (plants.select("plant_id", "commodity", "model_technology", "efficiency")
            .join(regions, "plant_id").join(survival.select("plant_id", "period", "capacity_mw"),
                                            "plant_id"))
    agg = rows.groupBy("commodity", "model_technology", "area_id", "period").agg(
        F.sum("capacity_mw").alias("capacity_mw"), F.avg("efficiency").alias("efficiency"))
    active = agg.groupBy("commodity", "model_technology", "area_id").agg(
        F.sum("capacity_mw").alias("_tot")).filter(F.col("_tot") > 0).drop("_tot")
    return agg.join(active, ["commodity", "model_technology", "area_id"], "left_semi")


def _point(cls, byname, parameter, kind, period=None, num=None, txt=None):
    """One value point as a struct in the value-row layout (null fields where not given)."""
    return F.struct(F.lit(cls).alias("cls"), byname.alias("byname"), F.lit(parameter).alias("parameter"),
                    F.lit("Base").alias("alternative"), F.lit(kind).alias("kind"),
                    (period if period is not None else F.lit(None)).cast("string").alias("period"),
                    F.lit(None).cast("timestamp_ntz").alias("t"), F.lit(None).cast("int").alias("pos"),
                    (num if num is not None else F.lit(None)).cast("double").alias("num"),
                    (txt if txt is not None else F.lit(None)).cast("string").alias("txt"))


def power_existing(spark: SparkSession, base: str) -> DataFrame:
    """Existing units per NUTS2 region, emitted in one pass over the located fleet.

    Every plant appears in every period, so a group's mean efficiency is the
    same in each period and is taken from the first one; the inflow relation
    is emitted once per group likewise.
    """
    fleet = existing_fleet(spark, base)
    unit = F.array(F.concat(F.col("model_technology"), F.lit("-existing")))
    first = F.col("period") == pl.PLANT_PERIODS[0]
    points = F.array(
        _point("unit", unit, "existing", "period_map",
               period=F.concat(F.lit("y"), F.col("period").cast("string")), num=F.col("capacity_mw")),
        F.when(first & F.col("efficiency").isNotNull(),
               _point("unit", unit, "efficiency", "float", num=F.col("efficiency"))),
        F.when(first, _point("node__to_unit", F.array(F.col("commodity"), unit[0]), "flow_fixed",
                             "float", num=F.lit(0.0))))
    fleet_values = fleet.select(F.col("area_id").alias("region"),
                                F.inline(F.filter(points, lambda x: x.isNotNull()))) \
        .filter(F.col("num").isNotNull())
    techs = spark.createDataFrame(sorted({(row[4],) for row in PLANT_TAXONOMY}), "technology string")
    cost = (_inflated_catalogue(spark, base)
            .filter((F.col("source") == "catalogue") & (F.col("cat_year") == 2020)
                    & F.col("parameter").isin("investment_cost", "variable_cost"))
            .join(F.broadcast(techs), "technology", "left_semi"))
    costs = cost.filter(F.col("value").isNotNull()).select(
        F.lit(None).cast("string").alias("region"),
        F.inline(F.array(F.struct(F.lit("unit").alias("cls"),
                                  F.array(F.concat(F.col("technology"), F.lit("-existing"))).alias("byname"),
                                  F.col("parameter"), F.lit("Base").alias("alternative"),
                                  F.lit("float").alias("kind"), F.lit(None).cast("string").alias("period"),
                                  F.lit(None).cast("timestamp_ntz").alias("t"),
                                  F.lit(None).cast("int").alias("pos"),
                                  F.col("value").alias("num"),
                                  F.lit(None).cast("string").alias("txt")))))
    return fleet_values.unionByName(costs).select(*REGIONAL_COLUMNS)


def power_existing_import(spark: SparkSession, base: str) -> DataFrame:
    """Existing plants per NUTS2 region: capacity per period, efficiency, 2020 costs."""
    return power_existing(spark, base)


def power_candidates(spark: SparkSession, base: str) -> DataFrame:
    catalogue = _inflated_catalogue(spark, base)
    cands = cat.candidate_expansion(spark, base)
    techs = cands.select("technology").distinct()
    costs = technology_costs(catalogue, techs)
    capture = cat.resolve_parameter(catalogue, "capture_rate", 1.0) \
        .filter(F.col("technology").contains("+CC"))
    cap_rows = regional(_period_values(capture, "unit", "capture_rate"), None)
    allowed = value_rows(cands, "unit", ["technology"], "investment_method",
                                  txt=F.lit("cumulative_limits"), region=F.col("area_id"))
    return union_all([costs, cap_rows, allowed]).select(*REGIONAL_COLUMNS)


def power_candidate_import(spark: SparkSession, base: str) -> DataFrame:
    """Candidate plants and storage per country with per-period costs from the catalogue."""
    return power_candidates(spark, base)


# ------------------------------------------------------------ renewables and hydro

def renewables(spark: SparkSession, base: str, hourly: bool = True) -> DataFrame:
    """Without ``hourly``, one availability row per region says that there is a profile."""
    t = Tables(spark, base)
    catalogue = _inflated_catalogue(spark, base)
    techs = spark.createDataFrame([(x,) for x in RENEWABLE_TECHS], "technology string")
    costs = technology_costs(catalogue, techs)
    # Installable potential is read at one level per technology: onshore
    # NUTS2 areas for solar and onshore wind, offshore areas for offshore wind.
    links = t.area_links.filter(F.col("potential") > 0) \
        .select("from_level", "source", "potential").distinct()
    potential = links.groupBy("from_level", "source").agg(F.max("potential").alias("p"))
    pot_rows = union_all([
        value_rows(potential.filter(F.col("from_level") == level), "unit", [F.lit(tech)], "potential",
                   num=F.col("p"), region=F.col("source"))
        for tech, level in (("solar-pv", "NUTS2"), ("wind-on", "NUTS2"), ("wind-off", "OFF2"))])
    avail = pr.renewable_availability(spark, base)
    profile_tech = F.when(F.col("kind") == "pv", "solar-pv").otherwise("wind-on")
    if not hourly:
        avail = avail.groupBy("kind", "area").agg(F.first("weather_year").alias("weather_year"), F.min("t").alias("t"),
                                                  F.max("availability").alias("availability"))
    profiles = value_rows(avail, "unit", [profile_tech], "availability",
                                   num=F.col("availability"), t=F.col("t"),
                                   alternative=F.concat(F.lit("wy"), F.col("weather_year").cast("string")), region=F.col("area"))
    return union_all([costs, pot_rows, profiles, sites.renewable_parks(spark, base)]).select(*REGIONAL_COLUMNS)


def renewables_import(spark: SparkSession, base: str) -> DataFrame:
    """Wind and solar costs, potential and existing parks per region, and hourly availability per weather year."""
    return renewables(spark, base)


def hydro(spark: SparkSession, base: str) -> DataFrame:
    return union_all([sites.reservoirs(spark, base), sites.pumped_storage(spark, base),
                      sites.run_of_river(spark, base)]).select(*REGIONAL_COLUMNS)


def hydro_import(spark: SparkSession, base: str) -> DataFrame:
    """Reservoirs with inflow, turbines and ramps, pumped storage and run-of-river output per country.

    Turbine and pumped-storage costs come with the catalogue candidates.
    """
    return hydro(spark, base)


# ------------------------------------------------------------ networks

def transmission(spark: SparkSession, base: str) -> DataFrame:
    lines = grid.transmission_import(spark, base)
    link = [F.col("from_node"), F.lit("elec"), F.col("to_node")]
    frames = [value_rows(lines, "link", link, "existing", num=F.col("existing_mw")),
              value_rows(lines, "link", link, "potential", num=F.col("limit_mw")),
              value_rows(lines, "link", link, "investment_cost", num=F.col("capex_eur_mw")),
              value_rows(lines, "link", link, "lifetime", num=F.col("lifetime"))]
    no_invest = lines.filter(F.col("limit_mw").isNull())
    frames.append(value_rows(no_invest, "link", link, "investment_method", txt=F.lit("not_allowed")))
    return regional(union_all(frames), None).select(*REGIONAL_COLUMNS)


def gas_network(spark: SparkSession, base: str) -> DataFrame:
    lines = Tables(spark, base).grid_lines.filter(F.col("carrier").isin("CH4", "H2"))
    link = [F.col("from_node"), F.col("carrier"), F.col("to_node")]
    capex = F.col("capex_meur_mw_km") * F.col("length_km") * 1e6
    frames = [value_rows(lines, "link", link, "existing", num=F.col("capacity_mw")),
              value_rows(lines.filter(F.col("carrier") == "H2"), "link", link, "investment_cost",
                         num=capex),
              value_rows(lines.filter(F.col("carrier") == "H2"), "link", link, "lifetime",
                         num=F.lit(float(H2_PIPE_LIFETIME)))]
    limits = grid.cumulative_h2_potential(spark, base)
    frames.append(value_rows(limits, "link", [F.col("from_node"), F.lit("H2"), F.col("to_node")],
                             "potential", num=F.col("limit_mw"), period=F.col("period")))
    tariffs = Tables(spark, base).transport_costs.filter("kind = 'pipeline' AND tariff >= 0").select(
        F.col("link_id").alias("line_id"), "tariff")
    tolls = lines.join(tariffs, "line_id").groupBy("from_node", "carrier", "to_node").agg(F.avg("tariff").alias("tariff"))
    frames.append(value_rows(tolls, "link", link, "variable_cost", num=F.col("tariff")))
    return regional(union_all(frames), None).select(*REGIONAL_COLUMNS)


def gas_network_import(spark: SparkSession, base: str) -> DataFrame:
    """Methane and hydrogen pipelines in MW with tariffs; hydrogen limits per period, cost and lifetime."""
    return gas_network(spark, base)


# ------------------------------------------------------------ gas, storage, heat

def gas_assets(spark: SparkSession, base: str) -> DataFrame:
    catalogue = _inflated_catalogue(spark, base)
    techs = spark.createDataFrame([(x,) for x in GAS_TECHS], "technology string")
    rates = cat.period_mean_rates(spark, base).join(techs, "technology", "left_semi")
    rate_rows = regional(value_rows(rates, "unit", ["technology"], "conversion_rate",
                                    num=F.col("rate")), None)
    capture = cat.resolve_parameter(catalogue, "capture_rate", 1.0) \
        .join(techs, "technology", "left_semi").filter(F.col("technology").contains("+CC"))
    cap_rows = regional(_period_values(capture, "unit", "capture_rate"), None)
    return union_all([technology_costs(catalogue, techs), rate_rows, cap_rows, sites.gas_sites(spark, base)]) \
        .select(*REGIONAL_COLUMNS)


def gas_assets_import(spark: SparkSession, base: str) -> DataFrame:
    """Methane and hydrogen assets: conversion rates, inflated costs and capture, production and storage per country."""
    return gas_assets(spark, base)


def storage_cost_table(spark: SparkSession, base: str) -> DataFrame:
    """Per storage technology and period: power and energy investment, fixed and split variable cost."""
    catalogue = _inflated_catalogue(spark, base)
    techs = spark.createDataFrame([(x,) for x in STORAGE_TECHS], "technology string")

    names = {"investment_cost": "power_investment", "storage_investment_cost": "energy_investment",
             "fixed_cost_pct": "pct", "variable_cost": "vc", "lifetime": "lifetime"}
    resolved = cat.resolve_parameters(catalogue, dict.fromkeys(names, 1.0)).join(techs, "technology", "left_semi")
    table = resolved.groupBy("technology", "period").agg(
        *[F.max(F.when(F.col("parameter") == p, F.col("value"))).alias(n) for p, n in names.items()])
    return table.select(
        "technology", "period", "power_investment", "energy_investment",
        (F.col("power_investment") * F.col("pct") / 100).alias("fixed_cost"),
        (F.col("vc") / 2).alias("variable_cost_charge"),
        (F.col("vc") / 2).alias("variable_cost_discharge"), "lifetime")


def storage_costs(spark: SparkSession, base: str) -> DataFrame:
    return storage_cost_table(spark, base)


def heat_assets(spark: SparkSession, base: str) -> DataFrame:
    catalogue = _inflated_catalogue(spark, base)
    techs = spark.createDataFrame([(x,) for x in HEAT_TECHS], "technology string")
    new = technology_costs(catalogue, techs)
    existing_cat = catalogue.filter((F.col("source") == "catalogue") & (F.col("cat_year") == 2020)) \
        .join(techs, "technology", "left_semi")
    eff = existing_cat.filter(F.col("parameter") == "efficiency")
    existing = regional(value_rows(eff, "unit", [F.concat(F.col("technology"), F.lit("-existing"))],
                                   "conversion_rate", num=F.col("value")), None)
    # Of the plants that also give heat, those of class CHP, some capture their CO2.
    combined = {row[4] + "+CC" for row in PLANT_TAXONOMY if row[5] == "CHP"}
    captured = cat.captured_co2(spark, base).filter(F.col("technology").isin(*combined))
    co2 = regional(value_rows(captured, "unit", ["technology"], "captured_co2", num=F.col("captured"),
                              period=F.concat(F.lit("y"), F.col("period").cast("string"))), None)
    return union_all([new, existing, co2, sites.heaters(spark, base)]).select(*REGIONAL_COLUMNS)


def heat_assets_import(spark: SparkSession, base: str) -> DataFrame:
    """New heating technologies with costs and captured CO2 per period; existing ones with 2020 rates and stock per region."""
    return heat_assets(spark, base)


def commodities(spark: SparkSession, base: str) -> DataFrame:
    rows = prices.commodity_price_import(spark, base)
    price = value_rows(rows, "node", ["commodity"], "price", num=F.col("price"), period=F.col("period"))
    co2 = value_rows(rows.select("commodity", "co2_content").distinct(), "node", ["commodity"],
                     "co2_content", num=F.col("co2_content"))
    node_type = value_rows(rows.select("commodity").distinct(), "node", ["commodity"], "node_type",
                           txt=F.lit("commodity"))
    return regional(union_all([price, co2, node_type]), None).select(*REGIONAL_COLUMNS)


def demand(spark: SparkSession, base: str) -> DataFrame:
    """Hourly residual electricity load per country as a negative flow of its node."""
    rows = pr.residual_demand_import(spark, base)
    return value_rows(rows, "node", [F.lit("elec")], "flow_profile", num=F.col("demand"), t=F.col("t"),
                      alternative=F.concat(F.lit("wy"), F.col("weather_year").cast("string")),
                      region=F.col("country")).select(*REGIONAL_COLUMNS)


def biomass_supply(spark: SparkSession, base: str) -> DataFrame:
    """Yearly biomass production and its delivered cost per country and scenario."""
    rows = biomass.biomass_supply_by_country(spark, base)
    frames = [value_rows(rows, "node", [F.lit("bio")], parameter, num=F.col(column),
                         alternative=F.col("alternative"), region=F.col("region"))
              for parameter, column in (("flow_annual", "production_mwh"), ("price", "cost_eur_mwh"))]
    return union_all(frames).select(*REGIONAL_COLUMNS)


def unit_flows(spark: SparkSession, units: DataFrame) -> DataFrame:
    """What every unit (byname, region) takes in and gives out, as values of its two relations."""
    known = {tech: (commodity, "elec") for _, _, _, commodity, tech, _ in PLANT_TAXONOMY} | FLOWS
    table = spark.createDataFrame([(t, *f) for t, f in sorted(known.items())], "technology string, input string, output string")
    name = F.col("byname")[0]
    technology = F.regexp_replace(name, r"-existing$", "")
    plain = F.regexp_replace(technology, r"\+CC$", "")
    rows = (units.select("byname", "region", F.when(technology.isin(*FLOWS), technology).otherwise(plain).alias("technology"))
            .join(F.broadcast(table), "technology", "left")
            .withColumns({"input": F.coalesce("input", F.lit("unknown")), "output": F.coalesce("output", F.lit("elec"))}))
    points = F.array(_point("node__to_unit", F.array(F.col("input"), name), "flow_type", "str", txt=F.lit("input")),
                     _point("unit__to_node", F.array(name, F.col("output")), "flow_type", "str", txt=F.lit("output")))
    return rows.select("region", F.inline(points)).select(*REGIONAL_COLUMNS)
