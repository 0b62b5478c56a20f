"""Storage, production and stock of single sites, added up per region as model values.

The site register lists reservoirs, pumped storage, gas sites, heaters, and wind
and solar parks. Several sites of one kind in a region count as one: amounts are
added, and prices and rates are means weighted by the amount they hold for.
Sites without the amount leave those means unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.units import convert
from wattlake.operators.calendar import MODEL_HOURS, calendar_time
from wattlake.operators.model import union_all, value_rows
from wattlake.operators.reshape import fill_ratios, keep_active
from wattlake.operators.series import scale_series
from wattlake.plans import profiles as pr
from wattlake.sources.tables import Tables

# Profiles that may stand for a technology's availability, best first.
STAND_INS = {"solar-pv": ("pv",), "wind-on": ("wind-on",), "wind-off": ("wind-off", "wind-on"),
             "wind-off-floating": ("wind-off-floating", "wind-off", "wind-on")}
RENEWABLE_YEARS, HEATER_YEARS = (2030, 2040, 2050), (2030, 2040, 2050)


def weighted(value: str, weight: str) -> Column:
    """Mean of ``value`` by ``weight`` over rows that have both; null if there are none."""
    counts = F.expr(f"{value} IS NOT NULL AND {weight} > 0")
    return F.try_divide(F.sum(F.when(counts, F.col(value) * F.col(weight))), F.sum(F.when(counts, F.col(weight))))


def of_kind(spark: SparkSession, base: str, kind: str) -> DataFrame:
    return Tables(spark, base).energy_sites.filter(F.col("kind") == kind).dropDuplicates(["site_id"])


def wy(year: Column) -> Column:
    return F.concat(F.lit("wy"), year.cast("string"))


def level(column: str) -> Column:
    """Total of a storage level over sites of known size; a level above its site's size counts as full."""
    return F.sum(F.expr(f"if(storage_mwh > 0, least({column}, storage_mwh), NULL)")).alias(column)


def by_period(rows: DataFrame, cls: str, name: list, parameter: str, columns: dict[int, Column]) -> DataFrame:
    """One value per period from a column per year."""
    points = F.explode(F.array(*[F.struct(F.lit(f"y{y}").alias("period"), c.cast("double").alias("num"))
                                 for y, c in columns.items()]))
    return value_rows(rows.withColumn("point", points), cls, name, parameter, num=F.col("point.num"),
                      period=F.col("point.period"), region=F.col("region"))


def reservoirs(spark: SparkSession, base: str) -> DataFrame:
    """Reservoirs with their states, inflow and turbines per country.

    States are shares of the full reservoir. The country's inflow is corrected
    by its sites' factors, weighted by the size of their reservoirs.
    """
    sites = of_kind(spark, base, "reservoir").groupBy("region").agg(
        *[F.sum(c).alias(c) for c in ("storage_mwh", "discharge_mw", "ramp_1h_mw", "ramp_3h_mw")], level("initial_mwh"), level("minimum_mwh"),
        weighted("inflow_factor", "storage_mwh").alias("factor"))
    sites = fill_ratios(sites, "storage_mwh", ["initial_mwh", "minimum_mwh"])
    value = lambda cls, name, parameter, column: value_rows(sites, cls, [F.lit(n) for n in name], parameter, num=F.col(column),
                                                            region=F.col("region"))
    inflow = pr.ingested(spark, base).filter((F.col("kind") == "inflow") & F.col("value").isNotNull())
    corrected = scale_series(inflow, sites.select(F.col("region").alias("area"), "factor"), "area")
    return union_all([
        value("storage", ["reservoir"], "storage_capacity", "storage_mwh"),
        value("storage", ["reservoir"], "initial_state", "initial_mwh_ratio"),
        value("storage", ["reservoir"], "minimum_state", "minimum_mwh_ratio"),
        value("unit", ["hydro-turbine"], "capacity", "discharge_mw"),
        value("unit", ["hydro-turbine"], "ramp_1h", "ramp_1h_mw"),
        value("unit", ["hydro-turbine"], "ramp_3h", "ramp_3h_mw"),
        value_rows(sites, "storage__to_unit", [F.lit("reservoir"), F.lit("hydro-turbine")], "efficiency", num=F.lit(1.0),
                   region=F.col("region")),
        value_rows(corrected, "storage", [F.lit("reservoir")], "inflow", num=F.col("value"), t=F.col("t"),
                   alternative=wy(F.col("weather_year")), region=F.col("area"))])


def pumped_storage(spark: SparkSession, base: str) -> DataFrame:
    """Pumped storage per country: state, turbine, pump and the pump's efficiency."""
    sites = of_kind(spark, base, "pumped").groupBy("region").agg(
        *[F.sum(c).alias(c) for c in ("storage_mwh", "discharge_mw", "charge_mw")], level("initial_mwh"),
        weighted("efficiency", "charge_mw").alias("rate"))
    sites = fill_ratios(sites, "storage_mwh", ["initial_mwh"])
    value = lambda cls, name, parameter, num: value_rows(sites, cls, [F.lit(n) for n in name], parameter, num=num, region=F.col("region"))
    return union_all([
        value("storage", ["PH-reservoir"], "storage_capacity", F.col("storage_mwh")),
        value("storage", ["PH-reservoir"], "initial_state", F.col("initial_mwh_ratio")),
        value("unit", ["PH-discharge"], "capacity", F.col("discharge_mw")),
        value("unit", ["PH-charge"], "capacity", F.col("charge_mw")),
        value("storage__to_unit", ["PH-reservoir", "PH-discharge"], "efficiency", F.lit(1.0)),
        value("unit__to_storage", ["PH-charge", "PH-reservoir"], "efficiency", F.col("rate"))])


def run_of_river(spark: SparkSession, base: str) -> DataFrame:
    """River power per country: the highest output as capacity, and the hourly output as a share of it."""
    rows = (Tables(spark, base).country_series.filter(f"series = 'river' AND value IS NOT NULL AND hour_no < {MODEL_HOURS}")
            .dropDuplicates(["country", "weather_year", "hour_no"]))
    peaks = rows.groupBy("country").agg(F.max("value").alias("peak")).filter("peak > 0")
    shares = rows.join(F.broadcast(peaks), "country")  # one row per country
    return union_all([
        value_rows(peaks, "unit", [F.lit("RoR")], "capacity", num=F.col("peak"), region=F.col("country")),
        value_rows(shares, "unit", [F.lit("RoR")], "profile", num=F.round(F.col("value") / F.col("peak"), 3),
                   t=calendar_time(F.col("weather_year"), F.col("hour_no")), alternative=wy(F.col("weather_year")),
                   region=F.col("country"))])


def gas_sites(spark: SparkSession, base: str) -> DataFrame:
    """Gas production and storage per country: MW from daily rates, MWh of volume, and costs per MWh.

    A cost of zero means that none is known.
    """
    mw = lambda column: convert(F.col(column), "GWh/day", "MW")
    priced = lambda kind: of_kind(spark, base, kind).withColumn("cost_eur_mwh", F.expr("nullif(cost_eur_mwh, 0)"))
    supply = priced("production").groupBy("technology", "region").agg(
        F.sum("supply_gwh_day").alias("supply"), weighted("cost_eur_mwh", "supply_gwh_day").alias("cost")).filter("supply > 0")
    store = priced("storage").groupBy("technology", "carrier", "region").agg(
        F.sum("volume_gwh").alias("volume"), F.sum("inject_gwh_day").alias("inject"), F.sum("withdraw_gwh_day").alias("withdraw"),
        weighted("cost_eur_mwh", "volume_gwh").alias("cost")).filter("volume > 0")
    frames = [by_period(supply, "unit", ["technology"], "existing", {2030: mw("supply")}),
              value_rows(supply, "unit", ["technology"], "supply_cost", num=F.col("cost"), region=F.col("region")),
              by_period(store, "storage", ["technology"], "existing", {2030: F.col("volume") * 1000})]
    for cls, ends, rate in (("node__to_storage", ["carrier", "technology"], "inject"),
                            ("storage__to_node", ["technology", "carrier"], "withdraw")):
        frames += [by_period(store, cls, ends, "existing", {2030: mw(rate)}),
                   value_rows(store, cls, ends, "variable_cost", num=F.col("cost"), region=F.col("region"))]
    return union_all(frames)


def heaters(spark: SparkSession, base: str) -> DataFrame:
    """Installed heaters per region and period, for technologies with any left."""
    stock = of_kind(spark, base, "heating").groupBy("technology", "region").agg(
        *[F.coalesce(F.sum(f"stock_{y}_mw"), F.lit(0.0)).alias(f"s{y}") for y in HEATER_YEARS])
    return by_period(stock.filter("s2030 + s2040 + s2050 > 0"), "unit", [F.concat(F.col("technology"), F.lit("-existing"))],
                     "existing", {y: F.col(f"s{y}") for y in HEATER_YEARS})


def stand_in_profiles(parks: DataFrame, profiles: DataFrame, areas: DataFrame) -> DataFrame:
    """The profile that stands for each park's availability: adds profile, ``<kind>:<area>``.

    ``parks`` has technology and region, ``profiles(kind, area)`` lists those at
    hand. A technology's own kind comes before its stand-ins; within a kind the
    park's own area, then one in the NUTS2 area it lies in or connects to, then
    one of its country; ties go to the first area by code. Without any, profile
    is null.
    """
    kinds = parks.sparkSession.createDataFrame(
        [(tech, i, kind) for tech, kinds in STAND_INS.items() for i, kind in enumerate(kinds)], "technology string, choice int, kind string")
    place = areas.select(F.col("area_id").alias("region"), F.expr("coalesce(onshore_id, parent_id)").alias("near"))
    own = parks.select("technology", "region").distinct().join(place, "region", "left")
    distance = F.expr("CASE WHEN area = region THEN 0 WHEN startswith(area, near) AND length(near) > 2 THEN 1 ELSE 2 END")
    # Per country, kind and technology; a country has few areas with profiles.
    near = (own.join(F.broadcast(kinds), "technology").withColumn("country", F.substring("region", 1, 2))
            .join(profiles.withColumn("country", F.substring("area", 1, 2)), ["country", "kind"])
            .groupBy("technology", "region").agg(F.min(F.struct("choice", distance.alias("distance"), "area", "kind")).alias("best")))
    return parks.join(near.select("technology", "region", F.concat_ws(":", "best.kind", "best.area").alias("profile")),
                      ["technology", "region"], "left")


def renewable_parks(spark: SparkSession, base: str) -> DataFrame:
    """Existing wind and solar capacity per region and period, with the profile that stands for its availability."""
    t = Tables(spark, base)
    years = {y: f"existing_{y}_gw" for y in RENEWABLE_YEARS}
    parks = of_kind(spark, base, "renewable").groupBy("technology", "region").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in years.values()]).withColumn("total", sum(F.col(c) for c in years.values()))
    parks = keep_active(parks, ["technology", "region"], "total")
    profiles = t.profile_points.filter("file_name LIKE 'pv%' OR file_name LIKE 'wind%'").select(
        F.regexp_extract("file_name", r"^(.+)_\d{4}\.csv$", 1).alias("kind"), "area").distinct()
    parks = stand_in_profiles(parks, profiles, t.areas)
    name = [F.concat(F.col("technology"), F.lit("-existing"))]
    return union_all([by_period(parks, "unit", name, "existing", {y: convert(F.col(c), "GW", "MW") for y, c in years.items()}),
                      value_rows(parks, "unit", name, "profile_source", txt=F.col("profile"), region=F.col("region"))])
