"""Model assembly: sector values to one scenario-aware node / unit / link model.

Steps of :func:`build`: sector imports (regional values), written once -> regional
values moved to the model level -> assets screened -> flows of the units left
-> values of a technology copied to the regions that have it -> names, factors
and defaults from rules -> names with region codes -> nodes finalised from the
ends of flows and links -> resolutions coupled, with hubs -> periods and CO2
limits added -> units rescaled -> what lives on a dropped commodity removed. Every step is a join or an
aggregation over the long value table; sectors are independent branches of one
union.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators.cascade import lost_with, remove_with_dependents
from wattlake.operators.graph import connected_components
from wattlake.operators.model import (ENTITY_SCHEMA, VALUE_COLUMNS, VALUE_KEY, VALUE_SCHEMA, Model, add_model_frame, decode_values,
                                      empty_model, encode_values, flat, integrity_violations, map_entities, merge_models,
                                      regrid_values, rescale, tag_repeats, union_all, value_rows)
from wattlake.operators.rules import RULE_SCHEMA, apply_rules
from wattlake.operators.transport import FLEX_LEVELS
from wattlake.plans import demands, grid, sectors
from wattlake.plans.profiles import DEFAULT_YEARS
from wattlake.session import stored, work_dir
from wattlake.sources.tables import Tables

# Name, start and years represented of each planning period.
PERIODS = [("y2030", "2030-01-01T00:00:00", 10.0), ("y2040", "2040-01-01T00:00:00", 10.0),
           ("y2050", "2050-01-01T00:00:00", 10.0)]
# What may be emitted in each period, and stored in a year, in tonnes of CO2.
CO2_BUDGET = {"y2030": 2.0e9, "y2040": 6.0e8, "y2050": 0.0}
CO2_STORE = 3.0e8
# Sectors whose values describe supply; the others are demand.
SUPPLY = ("commodities", "transmission", "power_existing", "power_candidates", "renewables", "hydro", "gas_network", "gas_assets",
          "heat_assets", "demand", "biomass")
# Commodities modelled as one global node rather than one node per region.
GLOBAL_COMMODITIES = ("coal", "lignite", "oil", "uranium", "waste", "HC", "global-H2", "NH3", "methanol", "fossil-CH4")
# How a parameter moves between levels: the crosswalk weight and the mode
# ('sum' splits extensive quantities, 'mean' averages intensive ones, 'copy'
# repeats the value). Parameters not listed take the area-weighted mean.
REGRID_RULES = [
    ("unit", "existing", "area_km2", "sum"),
    ("unit", "potential", "potential", "sum"),
    ("unit", "capacity", "area_km2", "sum"),
    ("node", "demand", "area_km2", "sum"),
    ("unit", "efficiency", "capacity", "mean"),
    ("unit", "availability", "area_km2", "mean"),
]
# Names, factors and defaults of model values (columns of RULE_SCHEMA).
VALUE_RULES = [
    ("unit", "investment_method", "contains", "-existing", None, None, None, "not_allowed", None),
    ("unit", "investment_method", "exact", "solar-pv", None, None, None, "cumulative_limits", None),
    ("unit", "investment_method", "contains", "wind-", None, None, None, "cumulative_limits", None),
    ("unit", "investment_method", "default", None, None, None, None, "no_limits", None),
    ("unit", "efficiency", "exact", "RoR", None, None, 1.0, None, None),
    ("link", "investment_method", "default", None, None, None, None, "not_allowed", "potential"),
]
# Parameters the model defines for each class.
DEFINITIONS = {
    "unit": ("investment_cost", "fixed_cost", "variable_cost", "lifetime", "efficiency", "capture_rate", "existing",
             "investment_method", "potential", "availability", "capacity", "conversion_rate", "ramp_1h", "ramp_3h", "profile",
             "profile_source", "supply_cost", "captured_co2"),
    "node": ("node_type", "price", "co2_content", "flow_profile", "flow_annual", "demand", "flow_scale", "flexible_share", "flexible_capacity",
             "storage_capacity"),
    "node__to_unit": ("flow_type", "flow_fixed", "conversion_rate"), "unit__to_node": ("flow_type",),
    "storage": ("storage_capacity", "initial_state", "minimum_state", "inflow", "existing"),
    "storage__to_unit": ("efficiency",), "unit__to_storage": ("efficiency",),
    "node__to_storage": ("existing", "variable_cost"), "storage__to_node": ("existing", "variable_cost"),
    "link": ("existing", "potential", "investment_cost", "lifetime", "investment_method", "efficiency", "variable_cost"),
    "period": ("start_time", "years_represented"), "solve_pattern": ("periods",), "set": ("co2_max_cumulative",),
    "set__node": ("co2_factor",),
}
STORAGE_CLASSES = ("storage", "storage__to_unit", "unit__to_storage", "node__to_storage", "storage__to_node")
ALTERNATIVES = ("Base", *(f"wy{y}" for y in DEFAULT_YEARS), "low_bio", "medium_bio", "high_bio")


def _regrid_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(REGRID_RULES, "cls string, parameter string, weight string, "
                                               "mode string")


def crosswalk(spark: SparkSession, base: str, from_level: str, to_level: str) -> DataFrame:
    """Long crosswalk (source, target, weight_name, w_raw) between two levels, repeated rows once."""
    links = Tables(spark, base).area_links.filter(
        (F.col("from_level") == from_level) & (F.col("to_level") == to_level)).distinct()
    weights = F.array(*[F.struct(F.lit(c).alias("weight_name"), F.col(c).alias("w_raw"))
                        for c in ("area_km2", "population", "potential", "capacity")],
                      F.struct(F.lit("count").alias("weight_name"), F.lit(None).cast("double").alias("w_raw")))
    return links.select("source", "target", F.inline(weights))


def sector_values(spark: SparkSession, base: str, enabled: tuple[str, ...] | None = None) -> dict:
    """Regional values of all sectors, or of those enabled, by sector name."""
    builders = {
        "commodities": sectors.commodities, "transmission": sectors.transmission,
        "power_existing": sectors.power_existing, "power_candidates": sectors.power_candidates,
        "renewables": sectors.renewables, "hydro": sectors.hydro,
        "gas_network": sectors.gas_network, "gas_assets": sectors.gas_assets,
        "heat_assets": sectors.heat_assets, "demand": sectors.demand, "biomass": sectors.biomass_supply,
        "heat_demand": demands.heat_demand_import, "industry": demands.industry_import, "road": demands.road_factors,
        "nonroad": demands.nonroad_transport_import, "cargo": demands.cargo_import,
    }
    return {k: f(spark, base) for k, f in builders.items() if enabled is None or k in enabled}


def to_level(spark: SparkSession, base: str, values: DataFrame, level: str = "PECD1") -> DataFrame:
    """Regrid regional values to ``level``: NUTS3 and NUTS2 sources move, others pass."""
    rules = _regrid_rules(spark)
    region = F.col("region")
    moved = []
    for src_level, n_chars in (("NUTS3", 5), ("NUTS2", 4)):
        part = values.filter(region.isNotNull() & (F.length(region) == n_chars)
                             & ~region.contains("OFF"))
        cw = crosswalk(spark, base, src_level, level)
        moved.append(regrid_values(part.filter(F.col("num").isNotNull()), cw, rules)
                     .select(*VALUE_COLUMNS, "region"))
    keep = values.filter(region.isNull() | (F.length(region) == 2) | region.contains("OFF"))
    return union_all([keep.select(*VALUE_COLUMNS, "region")] + moved)


def regrid_model(spark: SparkSession, base: str) -> DataFrame:
    """Every regional parameter of the power and renewables sectors at country level."""
    vals = union_all([sectors.power_existing(spark, base), sectors.renewables(spark, base)])
    return to_level(spark, base, vals, "PECD1")


def spread_values(values: DataFrame, global_commodities: tuple[str, ...] = GLOBAL_COMMODITIES) -> DataFrame:
    """Copy values without a region to the regions they hold for.

    Unit values, such as costs, go to every region that has the unit, and
    prices of commodities that are not global to every country. Where several
    sectors give one technology the same value, it counts once.
    """
    cls, name, region = F.col("cls"), F.col("byname"), F.col("region")
    scope = F.when(cls == "unit", F.to_json(name)).when((cls == "node") & ~name[0].isin(*global_commodities), "node")
    everywhere = region.isNull() & scope.isNotNull()
    places = values.filter(region.isNotNull()).select("cls", "byname", "region").distinct().select(
        F.explode(F.array(F.struct(F.when(cls == "unit", F.to_json(name)).alias("scope"), "region"),
                          F.struct(F.lit("node").alias("scope"), F.substring("region", 1, 2).alias("region")))).alias("p")) \
        .select("p.*").distinct()
    copies = (values.filter(everywhere).drop("region").dropDuplicates(VALUE_KEY).withColumn("scope", scope)
              .join(places, "scope").select(*values.columns))
    return values.filter(~everywhere).unionByName(copies)


def localize(values: DataFrame, countries: tuple[str, ...] | None = None,
             global_commodities: tuple[str, ...] = GLOBAL_COMMODITIES) -> DataFrame:
    """Keep the modelled countries (all by default) and put regions into the names.

    Elements of regional values get ``_<region>``, but for global commodities.
    The ends of a link, which are countries, become the nodes of its commodity,
    ``<commodity>_<country>``; links that touch no modelled country go.
    """
    is_link = F.col("cls") == "link"
    region, name = F.col("region"), F.col("byname")
    if countries is not None:
        touches = name[0].isin(*countries) | name[2].isin(*countries)
        values = values.filter(F.when(is_link, touches).otherwise(region.isNull() | F.substring("region", 1, 2).isin(*countries)))
    node = lambda place: F.concat(name[1], F.lit("_"), place)
    suffixed = F.transform(name, lambda e: F.when(e.isin(*global_commodities) | region.isNull(), e)
                           .otherwise(F.concat(e, F.lit("_"), region)))
    return values.withColumn("byname", F.when(is_link, F.array(node(name[0]), name[1], node(name[2]))).otherwise(suffixed))


def regionalize_entities(spark: SparkSession, base: str) -> DataFrame:
    """Candidate and existing power units in every modelled region, names suffixed."""
    values = union_all([sectors.power_candidates(spark, base), sectors.power_existing(spark, base)])
    scope = grid.area_scope(spark, base).filter(F.col("level") == "PECD1").select(F.col("area_id").alias("region"))
    level = to_level(spark, base, values.filter("region IS NOT NULL"), "PECD1").join(scope, "region", "left_semi")
    return localize(level.select("cls", "byname", "region").distinct()).select(
        "cls", F.array_join("byname", "__").alias("name"), "region").distinct()


ENTITY_RULES = [
    ("unit", "unit", [[1]], "__"),
    ("unit__to_node", "unit__to_node", [[1], [2]], "__"),
    ("node__to_unit", "node__to_unit", [[1], [2]], "__"),
    ("link", "node__link__node", [[1], [2], [3]], "_"),
]


def entity_mapping(spark: SparkSession, base: str) -> DataFrame:
    """Map units, with the nodes they take from and give to, and links to the model's classes by name patterns."""
    power = sectors.power_existing(spark, base).filter("region IS NOT NULL")
    flows = sectors.unit_flows(spark, power.filter("cls = 'unit'").select("byname", "region").distinct())
    ents = localize(union_all([power, flows, sectors.transmission(spark, base)])).select("cls", "byname").distinct()
    rules = spark.createDataFrame(
        [(s, d, p, sep, None, None) for s, d, p, sep in ENTITY_RULES],
        "src_cls string, dst_cls string, pattern array<array<int>>, sep string, "
        "when_param string, when_value string")
    mapped = map_entities(ents, rules)
    return mapped.select("cls", F.array_join("byname", "|").alias("name"))


def screen(values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kept and dropped units (see :func:`screen_decisions`)."""
    judged = screen_decisions(values)
    return judged.filter(F.col("reason").isNull()), judged.filter(F.col("reason").isNotNull())


def screen_decisions(values: DataFrame) -> DataFrame:
    """Every unit with the reason it is dropped (null when kept).

    Dropped: units that may not invest and have no stock; renewables without
    a potential or a profile; hydro without capacity.
    """
    units = values.filter(F.col("cls") == "unit")
    per_unit = units.groupBy("byname", "region").agg(
        F.max(F.when(F.col("parameter") == "investment_method", F.col("txt"))).alias("method"),
        F.sum(F.when(F.col("parameter") == "existing", F.col("num"))).alias("stock"),
        F.max(F.when(F.col("parameter") == "potential", F.col("num"))).alias("potential"),
        F.count(F.when(F.col("parameter") == "availability", 1)).alias("profile_points"),
        F.max(F.when(F.col("parameter") == "capacity", F.col("num"))).alias("capacity"))
    name = F.element_at("byname", 1)
    renewable = name.isin(*sectors.RENEWABLE_TECHS)
    is_hydro = name.isin("hydro-turbine", "PH-discharge", "PH-charge", "RoR")
    existing = name.endswith("-existing")
    invest = F.col("method").isNotNull() & (F.col("method") != "not_allowed")
    stock = F.coalesce(F.col("stock"), F.lit(0.0)) > 0
    reason = (F.when(~existing & ~invest & ~stock & ~renewable & ~is_hydro, "no_investment_no_stock")
              .when(existing & ~stock, "no_stock")
              .when(renewable & F.col("region").isNotNull()
                    & ((F.coalesce(F.col("potential"), F.lit(0.0)) <= 0) | (F.col("profile_points") == 0)),
                    "no_potential_or_profile")
              .when(is_hydro & F.col("region").isNotNull()
                    & (F.coalesce(F.col("capacity"), F.lit(0.0)) == 0), "no_capacity"))
    return per_unit.withColumn("reason", reason)


def asset_screening(spark: SparkSession, base: str) -> DataFrame:
    """Units and the screening decision, at the model level."""
    parts = [sectors.power_existing(spark, base), sectors.power_candidates(spark, base),
             sectors.renewables(spark, base, hourly=False), sectors.hydro(spark, base)]
    judged_by = ("investment_method", "existing", "potential", "availability", "capacity")
    vals = to_level(spark, base, union_all(parts).filter(F.col("region").isNotNull() & F.col("parameter").isin(*judged_by)))
    judged = screen_decisions(vals)
    return judged.select(F.array_join("byname", "__").alias("unit"), "region",
                         F.col("reason").isNull().alias("kept"), "reason")


def node_names(values: DataFrame) -> DataFrame:
    """Distinct nodes at the ends of flows and links: node."""
    cls, name = F.col("cls"), F.col("byname")
    ends = (F.when(cls == "node__to_unit", F.array(name[0])).when(cls == "unit__to_node", F.array(name[1]))
            .when(cls == "link", F.array(name[0], name[2])).when(cls == "node__to_storage", F.array(name[0]))
            .when(cls == "storage__to_node", F.array(name[1])))
    return values.select("cls", "byname").distinct().select(F.explode(ends).alias("node")).distinct()


def demand_nodes(values: DataFrame) -> DataFrame:
    """Nodes with demand of their own: byname."""
    of_demand = F.col("parameter").isin("flow_profile", "flow_annual", "flow_scale", "demand")
    return values.filter((F.col("cls") == "node") & of_demand).select("byname").distinct()


def finalize_nodes(values: DataFrame, demanded: DataFrame | None = None) -> DataFrame:
    """``values`` with a type for every node: commodity nodes keep theirs, others balance their flows.

    Demand, of ``values`` or of the nodes ``demanded`` (byname), is a flow too.
    Values of nodes that no flow or link touches go.
    """
    is_node = F.col("cls") == "node"
    used = node_names(values).select(F.array("node").alias("byname")).union(demand_nodes(values) if demanded is None else demanded).distinct()
    own = values.filter(is_node).join(used, "byname", "left_semi").select(*values.columns)
    untyped = used.join(own.filter(F.col("parameter") == "node_type"), "byname", "left_anti")
    types = value_rows(untyped, "node", [F.col("byname")[0]], "node_type", txt=F.lit("balance"))
    return union_all([values.filter(~is_node), own, types])


def node_finalization(spark: SparkSession, base: str) -> DataFrame:
    """Nodes of all countries with their type, and the price and CO2 content of commodities."""
    work_dir(spark)
    # Each step reads its input several times, so it is written first.
    parts = union_all(list(sector_values(spark, base, ("commodities", "power_existing", "transmission", "gas_network")).values())).checkpoint()
    units = parts.filter("cls = 'unit' AND region IS NOT NULL").select("byname", "region").distinct()
    final = finalize_nodes(localize(spread_values(parts.unionByName(sectors.unit_flows(spark, units)))).select(*VALUE_COLUMNS).checkpoint())
    pick = lambda parameter, column: F.max(F.when(F.col("parameter") == parameter, F.col(column)))
    prices = F.filter(F.collect_list(F.when(F.col("parameter") == "price", F.struct("period", "num"))), lambda x: x.isNotNull())
    return final.filter("cls = 'node'").groupBy(F.col("byname")[0].alias("node")).agg(
        pick("node_type", "txt").alias("node_type"),
        F.to_json(F.map_from_entries(F.array_sort(prices))).alias("price"), pick("co2_content", "num").alias("co2_content")) \
        .withColumn("price", F.when(F.col("price") != "{}", F.col("price")))


def couple(nodes: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Links both ways between nodes of one commodity whose regions overlap, with efficiency 1.

    ``nodes(node)`` are named ``<commodity>_<region>``; ``crosswalk(source,
    target)`` lists overlapping regions of two levels. Both ends of every link
    are among the nodes.
    """
    parts = nodes.select("node", F.regexp_extract("node", "^(.*)_([^_]+)$", 1).alias("commodity"),
                         F.regexp_extract("node", "^(.*)_([^_]+)$", 2).alias("region"))
    side = lambda place, name: parts.select("commodity", F.col("region").alias(place), F.col("node").alias(name))
    up = (crosswalk.select("source", "target").filter("source != target").distinct()
          .join(side("source", "from_node"), "source").join(side("target", "to_node"), ["commodity", "target"])
          .select("from_node", "to_node", "commodity"))
    down = up.select(F.col("to_node").alias("from_node"), F.col("from_node").alias("to_node"), "commodity")
    return up.union(down).distinct().withColumn("efficiency", F.lit(1.0))


def couple_with_hubs(spark: SparkSession, nodes: DataFrame, network: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Links of :func:`couple`, and a hub for what they leave cut off from its network.

    ``network(byname)`` lists the links between countries, by (node, commodity,
    node). Where nodes of a networked commodity reach no end of these links, over
    any number of couplings, a hub ``<commodity>_<country>`` joins those of a
    country, both ways; column ``hub`` says so.
    """
    pairs = couple(nodes, crosswalk).withColumn("hub", F.lit(False)).checkpoint()
    linked = network.select(F.col("byname")[1].alias("commodity"), F.explode(F.array(F.col("byname")[0], F.col("byname")[2])).alias("node")).distinct()
    own = nodes.select("node", F.regexp_extract("node", "^(.*)_([^_]+)$", 1).alias("commodity"),
                       F.regexp_extract("node", "^(.*)_([^_]+)$", 2).alias("region")).join(linked, "commodity", "left_semi")
    groups = connected_components(spark, own.select(F.col("node").alias("src"), F.col("node").alias("dst")).union(pairs.select("from_node", "to_node")))
    reached = groups.join(groups.join(linked, "node", "left_semi").select("component").distinct(), "component", "left_semi")
    hub = F.concat_ws("_", "commodity", F.substring("region", 1, 2))
    cut_off = own.join(reached, "node", "left_anti").select("node", "commodity", hub.alias("center")).filter("node != center")
    ends = lambda a, b: F.struct(F.col(a).alias("from_node"), F.col(b).alias("to_node"))
    spokes = (cut_off.select(F.explode(F.array(ends("node", "center"), ends("center", "node"))).alias("link"), "commodity")
              .select("link.*", "commodity", F.lit(1.0).alias("efficiency"), F.lit(True).alias("hub")))
    return pairs.join(spokes, ["from_node", "to_node"], "left_anti").select(*spokes.columns).union(spokes)


def resolution_coupling(spark: SparkSession, base: str) -> DataFrame:
    """Couple the electricity nodes of existing plants (NUTS2) with those of the country network, or with a hub without one."""
    work_dir(spark)
    power = sectors.power_existing(spark, base).filter("cls = 'unit' AND region IS NOT NULL")
    flows = sectors.unit_flows(spark, power.select("byname", "region").distinct())
    named = localize(flows.unionByName(sectors.transmission(spark, base)).select("cls", "byname", "region").distinct()).checkpoint()
    return couple_with_hubs(spark, node_names(named), named.filter("cls = 'link'"),
                            Tables(spark, base).area_links.filter("from_level = 'NUTS2' AND to_level = 'PECD1'"))


def without_parks(power: DataFrame, renewables: DataFrame) -> DataFrame:
    """Existing plants but for wind and solar of countries whose parks are listed on their own, so none counts twice."""
    key = ["byname", F.substring("region", 1, 2).alias("country")]
    parks = renewables.filter("parameter = 'existing'").select(*key).distinct()
    return (power.withColumn("country", F.substring("region", 1, 2)).join(parks, ["byname", "country"], "left_anti")
            .select(*power.columns))


def sum_global(values: DataFrame, global_commodities: tuple[str, ...] = GLOBAL_COMMODITIES) -> DataFrame:
    """Regional demand for a global commodity becomes one demand of its single node."""
    shared = F.coalesce((F.col("parameter") == "demand") & F.col("byname")[0].isin(*global_commodities) & F.col("region").isNotNull(),
                        F.lit(False))
    keys = [c for c in VALUE_COLUMNS if c != "num"]
    total = values.filter(shared).groupBy(*keys).agg(F.sum("num").alias("num")).withColumn("region", F.lit(None).cast("string"))
    return values.filter(~shared).unionByName(total.select(*values.columns))


def build(spark: SparkSession, base: str, countries: tuple[str, ...] | None = None,
          level: str = "PECD1", energy_unit: str = "GW", money_unit: str = "Meuro",
          co2_budget: dict[str, float] | None = None, co2_store: float = CO2_STORE,
          rules: list[tuple] = VALUE_RULES, without: tuple[str, ...] = ()) -> Model:
    """The whole assembly over all sectors, for all countries of the area register or those given.

    ``rules`` (see :mod:`wattlake.operators.rules`) name, scale and complete the
    values. Commodities in ``without`` are dropped, with all that lives on them.

    Sector values, values at model level and final values are checkpointed into
    the shared checkpoint folder: later steps read them several times, and the
    cut keeps their plans small.
    """
    work_dir(spark)
    if countries is None:
        countries = tuple(r[0] for r in Tables(spark, base).areas.filter("level = 'PECD1'").select("area_id").distinct().collect())
    inside = F.col("region").isNull() | F.substring("region", 1, 2).isin(*countries)
    parts = sector_values(spark, base)
    parts["power_existing"] = without_parks(parts["power_existing"], parts["renewables"])
    parts = union_all(list(parts.values())).filter(inside)
    # Hourly series of countries' nodes, most of all rows, only need their names; they join the rest at the end.
    is_series = F.coalesce((F.col("cls") == "node") & F.col("t").isNotNull() & (F.length("region") == 2), F.lit(False))
    series = localize(parts.filter(is_series), countries).select(*VALUE_COLUMNS)
    parts = parts.filter(~is_series).checkpoint()
    vals = to_level(spark, base, parts, level).checkpoint()
    kept, _ = screen(vals.filter("region IS NOT NULL"))
    is_unit = F.col("cls") == "unit"
    units = vals.filter(is_unit & F.col("region").isNotNull()).join(kept.select("byname", "region"), ["byname", "region"], "left_semi")
    flows = sectors.unit_flows(spark, kept.select("byname", "region").distinct())
    rest = vals.filter((~is_unit | F.col("region").isNull()) & ((F.col("cls") != "node__to_unit") | F.col("region").isNull()))
    spread = spread_values(union_all([units.select(*vals.columns), flows, sum_global(rest)])).checkpoint()
    local = localize(apply_rules(spread, spark.createDataFrame(rules, RULE_SCHEMA)), countries).select(*VALUE_COLUMNS).checkpoint()
    demanded = demand_nodes(local).union(demand_nodes(series)).distinct().checkpoint()
    final = finalize_nodes(local, demanded)
    own_nodes = node_names(local).union(demanded.select(F.col("byname")[0])).distinct()
    links = couple_with_hubs(spark, own_nodes, local.filter("cls = 'link'").select("byname").distinct(), Tables(spark, base).area_links).checkpoint()
    hubs = links.filter("hub").select(F.col("to_node").alias("node")).join(own_nodes, "node", "left_anti").distinct()
    final = final.unionByName(value_rows(hubs, "node", ["node"], "node_type", txt=F.lit("balance")))
    joined = value_rows(links, "link", ["from_node", "commodity", "to_node"], "efficiency", num=F.col("efficiency"))
    frame = add_model_frame(spark, PERIODS, CO2_BUDGET if co2_budget is None else co2_budget, co2_store, energy_unit)
    members = co2_members(final, frame.values)
    scaled = union_all([rescale(union_all([final, series, joined]), energy_unit, money_unit), frame.values, members]).checkpoint()

    # Entities come from what was screened and connected, not from the values they are checked against.
    unit_names = localize(kept.select(F.lit("unit").alias("cls"), "byname", "region"), countries).select("cls", "byname")
    related = local.filter(F.col("cls").isin("node__to_unit", "unit__to_node", "link", *STORAGE_CLASSES)).select("cls", "byname")
    nodes = node_names(local).select(F.array("node").alias("byname")).union(demanded).select(F.lit("node").alias("cls"), "byname")
    coupled = joined.select("cls", "byname").union(hubs.select(F.lit("node"), F.array("node")))
    model = Model(union_all([unit_names, related, nodes, coupled, members.select("cls", "byname"), frame.entities]).distinct(), scaled)
    if not without:
        return model
    model.entities = model.entities.checkpoint()
    return remove_with_dependents(spark, model, nodes_of(model.entities, without))


def co2_members(values: DataFrame, frame: DataFrame) -> DataFrame:
    """Members of the CO2 budget: what a unit of flow from each node adds to it, in tonnes, and what the store takes off."""
    budget = F.lit("co2_budget")
    emits = values.filter("cls = 'node' AND parameter = 'co2_content' AND num != 0").select("byname", "num").distinct()
    store = frame.filter("cls = 'node' AND parameter = 'storage_capacity'").select("byname").distinct()
    return value_rows(emits, "set__node", [budget, F.col("byname")[0]], "co2_factor", num=F.col("num")).unionByName(
        value_rows(store, "set__node", [budget, F.col("byname")[0]], "co2_factor", num=F.lit(-1.0)))


def nodes_of(entities: DataFrame, commodities: tuple[str, ...]) -> DataFrame:
    """Nodes of some commodities, global or of any region: cls, name."""
    name = F.col("byname")[0]
    return entities.filter((F.col("cls") == "node") & (name.isin(*commodities) | F.regexp_replace(name, "_[^_]+$", "").isin(*commodities))) \
        .select("cls", name.alias("name"))


def phase_out_losses(spark: SparkSession, base: str, commodities: tuple[str, ...] = ("coal", "lignite", "oil", "fossil-CH4", "CH4")) -> DataFrame:
    """Nodes, units and links that the existing system of all countries loses when it gives up fossil fuels.

    ``step`` counts how far a loss lies from the fuels themselves.
    """
    work_dir(spark)
    columns = ["cls", "byname", "region"]
    parts = union_all([f(spark, base).select(*columns).distinct() for f in (
        sectors.power_existing, sectors.gas_assets, sectors.heat_assets, sectors.transmission, sectors.gas_network)]).distinct().checkpoint()
    units = parts.filter("cls = 'unit' AND region IS NOT NULL")
    # Flows of the imports themselves only say that existing plants take part in one.
    named = localize(parts.filter("cls != 'node__to_unit' AND (cls = 'link' OR region IS NOT NULL)").unionByName(
        sectors.unit_flows(spark, units.select("byname", "region")).select(*columns))).select("cls", "byname").distinct().checkpoint()
    entities = named.union(node_names(named).select(F.lit("node"), F.array("node"))).distinct()
    lost = lost_with(spark, entities, nodes_of(entities, commodities))
    return lost.select("cls", F.array_join("byname", "__").alias("name"), "step")


def model_build(spark: SparkSession, base: str) -> DataFrame:
    """The assembled model of all countries and sectors at country level in GW and Meuro (flat values)."""
    return flat(build(spark, base).values)


def local_models(spark: SparkSession, base: str, enabled: tuple[str, ...] = SUPPLY) -> list[Model]:
    """Sector models of all countries, with costs copied to the regions and regions in the names."""
    work_dir(spark)
    parts = [localize(spread_values(stored(v))).select(*VALUE_COLUMNS) for v in sector_values(spark, base, enabled).values()]
    return [Model(v.select("cls", "byname").distinct(), v) for v in parts]


def model_rescaling(spark: SparkSession, base: str) -> DataFrame:
    """Power and transmission values rescaled from MW / euro to GW / Meuro."""
    models = local_models(spark, base, ("power_candidates", "transmission"))
    return flat(rescale(union_all([m.values for m in models]), "GW", "Meuro"))


def alternatives(spark: SparkSession, base: str) -> DataFrame:
    """All alternatives a model may use: fixed ones, flexibility levels of charging, and demand scenarios."""
    scenarios = Tables(spark, base).sector_figures.select(F.col("scenario").alias("alternative")).distinct()
    fixed = [*ALTERNATIVES, *(f"flex{round(100 * f)}" for f in FLEX_LEVELS)]
    return spark.createDataFrame([(a,) for a in fixed], "alternative string").union(scenarios).distinct()


def model_integrity(spark: SparkSession, base: str) -> DataFrame:
    """Violations in the assembled model (empty when it is consistent)."""
    defined = spark.createDataFrame([(c, p) for c, names in DEFINITIONS.items() for p in names], "cls string, parameter string")
    return integrity_violations(build(spark, base), defined, alternatives(spark, base))


def merge_models_query(spark: SparkSession, base: str) -> DataFrame:
    """Union of all sector models; repeated values are listed with a flag, the first of each is kept."""
    return tag_repeats(local_models(spark, base)).select(
        "cls", F.array_join("byname", "__").alias("name"),
        *[c for c in VALUE_COLUMNS if c not in ("cls", "byname")], (F.col("copy") > 1).alias("rejected"))


def value_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Typed value documents of all sector models."""
    merged, _ = merge_models(local_models(spark, base))
    return encode_values(merged.values).withColumn("name", F.array_join("byname", "__")).drop("byname")


def round_trip(values: DataFrame) -> DataFrame:
    """decode(encode(values)); equal to ``values`` for a consistent model."""
    return decode_values(encode_values(values))


def write_snapshot(values: DataFrame, path: str, version: str, sector: str, entities: DataFrame | None = None) -> None:
    """Replace one sector's stored entities and values, tagged with the data version.

    A build is written to a folder of its own. A pointer to it, written last,
    makes its entities and values current together: readers see the old build
    whole or the new one whole, also if a run fails between. An empty build
    replaces the old one too. Without ``entities``, those of the values are stored.
    """
    build_id = uuid.uuid4().hex
    spark = values.sparkSession
    values.select(*VALUE_COLUMNS).write.parquet(f"{path}/builds/{build_id}/values")
    if entities is None:
        entities = spark.read.schema(VALUE_SCHEMA).parquet(f"{path}/builds/{build_id}/values")
    entities.select("cls", "byname").distinct().write.parquet(f"{path}/builds/{build_id}/entities")
    pointer = spark.range(1).select(F.lit(version).alias("version"), F.lit(sector).alias("sector"), F.lit(build_id).alias("build"),
                                    F.current_timestamp().alias("written_at"))
    pointer.write.mode("append").parquet(f"{path}/current")


def read_snapshot(spark: SparkSession, path: str, version: str, sector: str) -> Model:
    """The current build of a sector in a data version; an empty model if there is none."""
    current = (spark.read.parquet(f"{path}/current").filter((F.col("version") == version) & (F.col("sector") == sector))
               .agg(F.max_by("build", F.struct("written_at", "build"))).first()[0])
    if current is None:
        return empty_model(spark)
    read = lambda part, schema: spark.read.schema(schema).parquet(f"{path}/builds/{current}/{part}")
    return Model(read("entities", ENTITY_SCHEMA), read("values", VALUE_SCHEMA))


def sector_snapshot_write(spark: SparkSession, base: str, version: str = "v_1") -> DataFrame:
    """Write the transmission sector into the shared work folder, with nodes that have no values, and read it back."""
    path = os.path.join(work_dir(spark), "snapshots", "model")
    values = sectors.transmission(spark, base).select(*VALUE_COLUMNS)
    nodes = grid.network_nodes(spark, base).filter("carrier = 'elec'").select(F.lit("node"), F.array("node"))
    write_snapshot(values, path, version, "transmission", values.select("cls", "byname").union(nodes))
    stored = read_snapshot(spark, path, version, "transmission")
    return stored.entities.join(stored.values, ["cls", "byname"], "left").withColumns(
        {"version": F.lit(version), "sector": F.lit("transmission")})
