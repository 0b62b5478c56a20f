"""Heat, industry and transport imports: figures and hourly series to regional model values.

Repeated rows of the raw tables count once. Demand leaves its node, so hourly
profiles and industry's needs are negative, and the yearly amounts that scale
profiles are positive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.units import FUEL_KWH_PER_UNIT, FUEL_OF_DRIVE
from wattlake.operators.calendar import WEEKS_HOURS, monday_calendar
from wattlake.operators.model import union_all, value_rows
from wattlake.operators.reshape import screen_routes
from wattlake.operators.series import blend_profiles, demand_shares
from wattlake.operators.transport import FLEX_LEVELS, fleet_scenarios, route_costs
from wattlake.plans.sectors import REGIONAL_COLUMNS, regional
from wattlake.sources.tables import Tables

MWH_PER_PJ = 1e9 / 3600
# Efficiency series of each heat pump, by what it serves.
HEAT_PUMPS = [("heat-pump-air", "COP_A2WHP-radiators", "heating"), ("heat-pump-air", "COP_A2WHP-DHW", "DHW"),
              ("heat-pump-ground", "COP_G2WHP-radiators", "heating"), ("heat-pump-ground", "COP_G2WHP-DHW", "DHW"),
              ("heat-pump-air-cooling", "COP_A2AHP-cooling", "cooling")]


def period(year: Column) -> Column:
    return F.concat(F.lit("y"), year.cast("string"))


def heat_demand_import(spark: SparkSession, base: str) -> DataFrame:
    """Hourly heat and cold demand per GWh of a year, the years' totals per scenario, and heat-pump efficiency.

    Six end uses: heating, hot water (DHW) and cooling of residential and other
    buildings. Hours follow the weather year's own calendar. A heat pump serves
    space heat and hot water in the proportion of a country's demand for them,
    averaged over its scenarios, years and buildings.
    """
    t = Tables(spark, base)
    series = t.country_series.filter("value IS NOT NULL").distinct().select(
        "series", "weather_year", "country", "value",
        F.expr("timestampadd(HOUR, hour_no, make_timestamp_ntz(weather_year, 1, 1, 0, 0, 0))").alias("t"))
    wy = F.concat(F.lit("wy"), F.col("weather_year").cast("string"))
    uses = series.filter(F.col("series").rlike("^(heating|DHW|cooling)_(res|nonres)$"))
    shapes = value_rows(uses, "node", ["series"], "flow_profile", num=-F.col("value"), t=F.col("t"), alternative=wy,
                        region=F.col("country"))
    totals = t.sector_figures.filter("topic = 'heat' AND value > 0").distinct()
    scales = value_rows(totals, "node", [F.concat_ws("_", "measure", "item")], "flow_annual", num=F.col("value") * 1000,
                        period=period(F.col("year")), alternative=F.col("scenario"), region=F.col("region"))
    wide = totals.groupBy("region", "item", "scenario", "year").agg(
        *[F.coalesce(F.max(F.when(F.col("measure") == m, F.col("value"))), F.lit(0.0)).alias(m) for m in ("heating", "DHW")])
    split = demand_shares(wide, ["region"], "heating", "DHW")
    pumps = spark.createDataFrame(HEAT_PUMPS, "unit string, profile string, use string")
    shares = split.select(F.col("region").alias("country"), F.explode(F.expr(
        "map('heating', heating_share, 'DHW', DHW_share, 'cooling', 1D)")).alias("use", "share")).join(F.broadcast(pumps), "use")
    named = series.withColumnRenamed("series", "profile").join(F.broadcast(pumps.select("unit", "profile")), "profile")
    # An hour counts if all its parts are known.
    parts = ["country", "unit", "weather_year", "t"]
    whole = named.groupBy(*parts).agg(F.count("*").alias("n")).filter("n = if(unit = 'heat-pump-air-cooling', 1, 2)")
    blended = blend_profiles(named.join(whole, parts, "left_semi"), shares.drop("use"), ["country", "unit"], by=["weather_year"])
    built = F.explode(F.array(F.col("unit"), F.concat("unit", F.lit("-existing"))))
    efficiency = value_rows(blended.withColumn("built", built), "unit", ["built"], "efficiency",
                            num=F.col("value"), t=F.col("t"), alternative=wy, region=F.col("country"))
    return union_all([shapes, scales, efficiency]).select(*REGIONAL_COLUMNS)


def industry_import(spark: SparkSession, base: str) -> DataFrame:
    """Production routes with inputs, costs and capture, today's output as capacity and future output as demand.

    Amounts are in tonnes an hour. Demand in 2040 lies halfway between 2030 and 2050.
    """
    t = Tables(spark, base)
    routes = t.industry_routes.distinct()
    market = t.energy_sites.filter("kind = 'market'").distinct()
    wanted = market.select(F.col("carrier").alias("commodity"), F.expr("coalesce(out_2030, 0) + coalesce(out_2050, 0)").alias("demand"))
    uses = routes.filter("measure = 'use'").select(F.col("industry").alias("route"), F.col("from_node").alias("input"),
                                                   F.col("to_node").alias("product"))
    needed = screen_routes(uses, wanted, uses.select(F.col("input").alias("commodity")).distinct())
    kept = routes.join(needed.select(F.col("route").alias("industry")).distinct(), "industry", "left_semi")
    points = kept.select("*", F.explode(F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"v{y}").alias("value"))
                                                  for y in (2030, 2040, 2050)])).alias("p")).select("*", "p.*").filter("value != 0")
    names = {"capex": "investment_cost", "fom": "fixed_cost", "lifetime": "lifetime", "co2_capture": "capture_rate"}
    frames = [regional(value_rows(points.filter(F.col("measure") == m), "unit", ["industry"], parameter,
                                  num=F.col("value"), period=period(F.col("year"))), None) for m, parameter in names.items()]
    frames.append(regional(value_rows(points.filter("measure = 'use'"), "node__to_unit", ["from_node", "industry"],
                                      "conversion_rate", num=F.col("value"), period=period(F.col("year"))), None))
    hourly = F.when(F.col("unit") == "kt", 1000.0).otherwise(1.0) / 8760
    works = t.energy_sites.filter("kind = 'works' AND out_2018 > 0").distinct().groupBy("technology", "region").agg(
        F.sum(F.col("out_2018") * hourly).alias("output"))
    frames.append(value_rows(works, "unit", ["technology"], "existing", num=F.col("output"), region=F.col("region")))
    needs = market.groupBy("carrier", "region").agg(
        *[F.coalesce(F.sum(F.col(f"out_{y}") * hourly), F.lit(0.0)).alias(f"need_{y}") for y in (2030, 2050)]) \
        .filter("need_2030 + need_2050 > 0").withColumn("need_2040", F.expr("(need_2030 + need_2050) / 2"))
    for year in (2030, 2040, 2050):
        frames.append(value_rows(needs, "node", ["carrier"], "demand", num=-F.col(f"need_{year}"), period=period(F.lit(year)),
                                 region=F.col("region")))
    return union_all(frames).select(*REGIONAL_COLUMNS)


def fleets(spark: SparkSession, base: str) -> DataFrame:
    """Vehicles per region, type, year and scenario with the share of every drive."""
    rows = Tables(spark, base).sector_figures.filter("topic = 'fleet'").distinct()
    drives = ("electricity", "gasoline", "diesel", "lpg", "hydrogen", "cng", "lng")
    return rows.groupBy("region", F.col("item").alias("vehicle"), "year", "scenario").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in ("fleet", *(f"{d}_share" for d in drives))])


def charging_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Charging of one vehicle by hour of each planning year: region, vehicle, year, h, t, demand (kWh), peak (kW).

    The profile starts on a Monday and is laid on each year so that weekdays line up.
    """
    hours = monday_calendar(spark, (2030, 2040, 2050))
    return (Tables(spark, base).ev_profiles.distinct()
            .select("region", "vehicle", "year", F.col("hour_no").alias("s"), F.col("reference_charge_kwh").alias("demand"),
                    F.col("charge_power_kw").alias("peak")).join(F.broadcast(hours), ["year", "s"]).drop("s"))


def road_fuels(spark: SparkSession, base: str) -> DataFrame:
    """Yearly use of the six road fuels in MWh."""
    fleet, frames = fleets(spark, base), []
    weekly = Tables(spark, base).sector_figures.filter("topic = 'fuel'").distinct().groupBy(
        "region", F.col("item").alias("vehicle"), "year", "measure").agg(F.sum("value").alias("used"))
    for drive, fuel in FUEL_OF_DRIVE.items():
        mwh = F.col("fleet") * F.col(f"{drive}_share") * F.col("used") * FUEL_KWH_PER_UNIT[fuel] / 1000
        burnt = fleet.join(weekly.filter(F.col("measure").startswith(f"{drive}_")), ["region", "vehicle", "year"]).groupBy(
            "region", "year", "scenario").agg(F.sum(mwh).alias("mwh"))
        frames.append(value_rows(burnt, "node", [F.lit(f"road-{drive}")], "flow_annual", num=F.col("mwh"),
                                 period=period(F.col("year")), alternative=F.col("scenario"), region=F.col("region")))
    return union_all(frames)


def road_transport_import(spark: SparkSession, base: str) -> DataFrame:
    """Fixed and flexible charging of electric vehicles by hour, and yearly use of six road fuels."""
    fleet = fleets(spark, base).withColumn("fuel_share", F.col("electricity_share"))
    profiles = charging_profiles(spark, base)
    charging = fleet_scenarios(fleet, profiles.drop("t")).join(
        F.broadcast(monday_calendar(spark, (2030, 2040, 2050)).select("year", "h", "t")), ["year", "h"])
    name = F.concat_ws("_", F.col("scenario"), F.concat(F.lit("flex"), (F.col("flex") * 100).cast("int").cast("string")))
    frames = [value_rows(charging, "node", [F.concat(F.lit("EV-"), F.col("vehicle"))], parameter, num=sign * F.col(column), t=F.col("t"),
                         alternative=name, region=F.col("region"))
              for parameter, column, sign in (("flow_profile", "fixed_demand", -1), ("flexible_profile", "flexible_demand", -1),
                                              ("flexible_capacity", "flexible_power", 1))]
    return union_all([*frames, road_fuels(spark, base)]).select(*REGIONAL_COLUMNS)


def road_factors(spark: SparkSession, base: str) -> DataFrame:
    """Road transport as the model stores it: each vehicle's hours once, with factors per scenario and flexibility level.

    Profiles are in MW per thousand vehicles; ``flow_scale`` counts thousands of
    electric vehicles, and ``flexible_share`` is the part of their charging that may move.
    """
    profiles = charging_profiles(spark, base)
    node = [F.concat(F.lit("EV-"), F.col("vehicle"))]
    electric = fleets(spark, base).withColumn("electric", F.col("fleet") * F.col("electricity_share") / 1000)
    levels = electric.select("region", "vehicle", F.explode(F.array(*map(F.lit, FLEX_LEVELS))).alias("flex")).distinct()
    return union_all([
        value_rows(profiles, "node", node, "flow_profile", num=-F.col("demand"), t=F.col("t"), region=F.col("region")),
        value_rows(profiles, "node", node, "flexible_capacity", num=F.col("peak"), t=F.col("t"), region=F.col("region")),
        value_rows(electric, "node", node, "flow_scale", num=F.col("electric"), period=period(F.col("year")),
                   alternative=F.col("scenario"), region=F.col("region")),
        value_rows(levels, "node", node, "flexible_share", num=F.col("flex"), region=F.col("region"),
                   alternative=F.concat(F.lit("flex"), (F.col("flex") * 100).cast("int").cast("string"))),
        road_fuels(spark, base)]).select(*REGIONAL_COLUMNS)


def nonroad_transport_import(spark: SparkSession, base: str) -> DataFrame:
    """Yearly energy of aviation, shipping and rail in MWh, and its hourly shape (share of the year)."""
    rows = Tables(spark, base).sector_figures.filter("topic = 'nonroad' AND week_no >= 0").distinct().withColumn(
        "use", F.regexp_replace("measure", "_pj$", ""))
    totals = rows.groupBy("region", "use", "year").agg((F.sum("value") * MWH_PER_PJ).alias("total")).filter("total > 0")
    scales = value_rows(totals, "node", ["use"], "flow_annual", num=F.col("total"), period=period(F.col("year")), region=F.col("region"))
    # Whole weeks, from Mondays, laid on each year; the hours of a year then share its total.
    weeks = rows.filter(F.col("week_no") * 168 < WEEKS_HOURS).select("region", "use", "year", "week_no", "value")
    calendar = monday_calendar(spark, (2030, 2040, 2050)).withColumn("week_no", F.expr("s div 168"))
    laid = weeks.join(F.broadcast(calendar.groupBy("year", "week_no").agg(F.count("*").alias("n"))), ["year", "week_no"])
    sums = laid.groupBy("region", "use", "year").agg(F.sum(F.col("value") * F.col("n")).alias("laid")).filter("laid > 0")
    hours = weeks.join(sums, ["region", "use", "year"]).join(F.broadcast(calendar), ["year", "week_no"])
    shapes = value_rows(hours, "node", ["use"], "flow_profile", num=-F.col("value") / F.col("laid"), t=F.col("t"), region=F.col("region"))
    return union_all([scales, shapes]).select(*REGIONAL_COLUMNS)


def cargo_import(spark: SparkSession, base: str) -> DataFrame:
    """Freight links per commodity with their cost per MWh: mean quote of the mode times distance."""
    rows = Tables(spark, base).transport_costs.distinct()
    routes = rows.filter("kind = 'route' AND distance_km IS NOT NULL").select(
        F.col("link_id").alias("route_id"), F.col("from_region").alias("from_node"), F.col("to_region").alias("to_node"),
        F.col("distance_km").alias("distance"), (F.col("mode") == "road").alias("is_road"))
    costs = route_costs(routes, rows.filter("kind = 'quote'").select("commodity", "mode", "tariff"))
    return regional(value_rows(costs, "link", ["from_node", "commodity", "to_node"], "variable_cost", num=F.col("cost")),
                    None).select(*REGIONAL_COLUMNS)
