"""Transport operators: fleet flexibility scenarios and freight route costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.numbers import round_to

FLEX_LEVELS = (0.0, 0.1, 0.2)


def fleet_scenarios(fleet: DataFrame, profiles: DataFrame, flex_levels=FLEX_LEVELS) -> DataFrame:
    """Charging demand per scenario and flexibility level.

    ``fleet(region, vehicle, year, scenario, fleet, fuel_share)`` and
    ``profiles(region, vehicle, year, h, demand, peak)`` (per-vehicle hourly
    demand and peak power). Demand = fleet x fuel share / 1000 x profile,
    split (1 - f) fixed and f flexible; the flexible power also scales the
    per-vehicle peak. Joined on (region, vehicle, year); flexibility levels
    are a short literal list exploded per row.
    """
    joined = fleet.join(profiles, ["region", "vehicle", "year"])
    scaled = joined.withColumn("_n", F.col("fleet") * F.col("fuel_share") / 1000)
    out = scaled.select("*", F.explode(F.array(*[F.lit(float(f)) for f in flex_levels])).alias("flex"))
    return out.select(
        "region", "vehicle", "year", "scenario", "flex", "h",
        (F.col("_n") * F.col("demand") * (1 - F.col("flex"))).alias("fixed_demand"),
        (F.col("_n") * F.col("demand") * F.col("flex")).alias("flexible_demand"),
        (F.col("_n") * F.col("peak") * F.col("flex")).alias("flexible_power"))


def route_costs(routes: DataFrame, tariffs: DataFrame, digits: int = 1) -> DataFrame:
    """Freight cost per route and commodity: mean tariff of the route's mode x distance.

    ``routes(route_id, from_node, to_node, distance, is_road)`` and
    ``tariffs(commodity, mode, tariff)`` with mode 'road' or 'maritime'. The
    tariff table is small: it is averaged per (commodity, mode) and joined on
    the mode.
    """
    mean = tariffs.groupBy("commodity", "mode").agg(F.avg("tariff").alias("tariff"))
    mode = F.when(F.col("is_road"), F.lit("road")).otherwise(F.lit("maritime"))
    return (routes.withColumn("mode", mode).join(F.broadcast(mean), "mode")
            .select("route_id", "from_node", "to_node", "commodity", "mode",
                    round_to(F.col("tariff") * F.col("distance"), digits).alias("cost")))
