"""The model layer on hand-made values and on the built model."""

import tempfile

from pyspark.sql import types as T

from wattlake.operators import model as m
from wattlake.plans import assembly, sectors

REGIONAL = T.StructType([*m.VALUE_SCHEMA.fields, T.StructField("region", T.StringType())])


def values(spark, rows):
    """Rows of (cls, byname, parameter, number or text, region) as regional values."""
    return spark.createDataFrame(
        [(c, n, p, "Base", "str" if isinstance(v, str) else "float", None, None, None,
          None if isinstance(v, str) else v, v if isinstance(v, str) else None, r) for c, n, p, v, r in rows], REGIONAL)


def found(df, *columns):
    return sorted(tuple("__".join(r[c]) if c == "byname" else r[c] for c in columns) for r in df.collect())


def test_costs_go_to_regions_with_the_unit_and_prices_to_countries(spark):
    rows = [("unit", ["gas"], "cost", 5.0, None), ("unit", ["gas"], "existing", 1.0, "BE"), ("unit", ["gas"], "existing", 2.0, "NL"),
            ("unit", ["idle"], "cost", 7.0, None), ("node", ["CH4"], "price", 3.0, None), ("node", ["coal"], "price", 4.0, None)]
    spread = assembly.spread_values(values(spark, rows))
    got = {("__".join(r.byname), r.num, r.region) for r in spread.filter("parameter != 'existing'").collect()}
    assert got == {("gas", 5.0, "BE"), ("gas", 5.0, "NL"), ("CH4", 3.0, "BE"), ("CH4", 3.0, "NL"), ("coal", 4.0, None)}


def test_names_get_regions_and_links_join_nodes_of_their_commodity(spark):
    rows = [("node__to_unit", ["coal", "plant"], "p", 1.0, "BE"), ("link", ["BE", "elec", "FR"], "p", 1.0, None),
            ("link", ["AT", "elec", "DE"], "p", 1.0, None), ("unit", ["plant"], "p", 1.0, "DE")]
    assert found(assembly.localize(values(spark, rows), ("BE",)), "byname") == [("coal__plant_BE",), ("elec_BE__elec__elec_FR",)]


def test_nodes_come_from_the_ends_of_flows_and_links(spark):
    rows = [("node", ["coal"], "node_type", "commodity", None), ("node", ["unused"], "node_type", "commodity", None),
            ("node__to_unit", ["coal", "plant_BE"], "p", 1.0, None), ("unit__to_node", ["plant_BE", "elec_BE"], "p", 1.0, None),
            ("link", ["elec_BE", "elec", "elec_FR"], "p", 1.0, None)]
    final = assembly.finalize_nodes(values(spark, rows).select(*m.VALUE_COLUMNS))
    assert found(final.filter("cls = 'node'"), "byname", "txt") == [
        ("coal", "commodity"), ("elec_BE", "balance"), ("elec_FR", "balance")]


def test_coupling_links_existing_nodes_only(spark):
    nodes = spark.createDataFrame([("elec_BE01",), ("elec_BE",), ("H2_BE01",), ("elec_BE02",)], "node string")
    overlaps = spark.createDataFrame([("BE01", "BE"), ("BE03", "BE"), ("BE", "BE")], "source string, target string")
    assert found(assembly.couple(nodes, overlaps), "from_node", "to_node") == [("elec_BE", "elec_BE01"), ("elec_BE01", "elec_BE")]


def test_first_of_repeated_values_is_kept(spark):
    models = [m.Model(v.select("cls", "byname"), v.select(*m.VALUE_COLUMNS)) for v in (
        values(spark, [("unit", ["a"], "p", x, None), ("unit", [name], "p", 9.0, None)]) for x, name in ((2.0, "b"), (1.0, "c")))]
    merged, rejected = m.merge_models(models)
    assert found(merged.values, "byname", "num") == [("a", 2.0), ("b", 9.0), ("c", 9.0)]
    assert found(rejected, "byname", "num") == [("a", 1.0)] and merged.entities.count() == 3


def test_regridded_means_stay_between_their_sources(spark, sf001):
    moved = assembly.regrid_model(spark, sf001).filter("parameter = 'efficiency' AND length(region) = 2 AND kind = 'float'")
    own = sectors.power_existing(spark, sf001).filter("parameter = 'efficiency'").selectExpr(
        "byname", "substring(region, 1, 2) AS region", "num AS source").groupBy("byname", "region").agg({"source": "min", "*": "count"})
    highest = sectors.power_existing(spark, sf001).filter("parameter = 'efficiency'").selectExpr(
        "byname", "substring(region, 1, 2) AS region", "num").groupBy("byname", "region").max("num")
    both = moved.join(own, ["byname", "region"]).join(highest, ["byname", "region"])
    assert both.count() > 0
    assert both.filter("num < `min(source)` - 1e-9 OR num > `max(num)` + 1e-9").count() == 0


def test_catalogue_and_fallback_costs_share_a_unit(spark, sf001):
    costs = sectors.power_candidates(spark, sf001).filter("parameter = 'investment_cost'").groupBy("byname").avg("num").collect()
    assert len(costs) > 5 and max(r[1] for r in costs) < 100 * min(r[1] for r in costs)


def test_built_model_is_whole_and_consistent(spark, sf001):
    model = assembly.build(spark, sf001)
    defined = spark.createDataFrame([(c, p) for c, names in assembly.DEFINITIONS.items() for p in names], "cls string, parameter string")
    known = assembly.alternatives(spark, sf001)
    assert m.integrity_violations(model, defined, known).count() == 0
    assert m.integrity_violations(model, defined.filter("parameter != 'investment_cost'"), known).count() > 0
    have = {(r.cls, "__".join(r.byname), r.parameter) for r in model.values.select("cls", "byname", "parameter").distinct().collect()}
    assert {("unit", "CCGT_BE", "investment_cost"), ("unit", "CCGT_BE", "efficiency"), ("unit__to_node", "CCGT_BE__elec_BE", "flow_type"),
            ("node", "elec_BE", "node_type"), ("period", "y2030", "start_time"),
            ("unit", "CCGT_FR", "investment_cost"), ("storage", "reservoir_CH", "inflow"), ("node", "heating_res_CH", "flow_profile"),
            ("node", "EV-car_CH", "flow_profile"), ("set", "co2_budget", "co2_max_cumulative"), ("node", "CO2_store", "storage_capacity"),
            ("unit", "wind-off-existing_BEOFF1", "existing"), ("unit", "wind-off-existing_BEOFF1", "investment_method"),
            ("set__node", "co2_budget__CO2_store", "co2_factor"), ("set__node", "co2_budget__coal", "co2_factor")} <= have
    nodes = {n for c, n, _ in have if c == "node"}
    assert all({n.split("__")[0], n.split("__")[2]} <= nodes for c, n, _ in have if c == "link")


def test_hubs_join_what_reaches_no_network(spark):
    # FR has lines; XX has none, and two of its regions need a hub. YY has one node for the whole country, its own hub.
    nodes = spark.createDataFrame([(n,) for n in ("elec_FR", "elec_FR01", "elec_FROFF1", "elec_XX01", "elec_XX02", "elec_YY", "heat_XX01", "coal")], "node string")
    network = spark.createDataFrame([(["elec_FR", "elec", "elec_DE"],)], "byname array<string>")
    overlaps = spark.createDataFrame([("FR01", "FR"), ("FROFF1", "FR01"), ("XX01", "XX"), ("XX01", "XX01")], "source string, target string")
    links = {(r.from_node, r.to_node): r.hub for r in assembly.couple_with_hubs(spark, nodes, network, overlaps).collect()}
    both = lambda a, b, hub: {(a, b): hub, (b, a): hub}
    assert links == {**both("elec_FR01", "elec_FR", False), **both("elec_FROFF1", "elec_FR01", False),
                     **both("elec_XX01", "elec_XX", True), **both("elec_XX02", "elec_XX", True)}


def test_dropped_commodities_name_their_nodes(spark):
    entities = spark.createDataFrame([("node", [n]) for n in ("H2", "H2_BE", "global-H2", "CH4_BE")] + [("unit", ["H2_BE"])], m.ENTITY_SCHEMA)
    assert found(assembly.nodes_of(entities, ("H2",)), "cls", "name") == [("node", "H2"), ("node", "H2_BE")]


def test_snapshots_switch_as_a_whole(spark):
    path = tempfile.mkdtemp(prefix="snapshots-")
    first = values(spark, [("unit", ["a"], "p", 1.0, None), ("unit", ["b"], "p", 2.0, None)])
    bare = spark.createDataFrame([("unit", ["a"]), ("node", ["no values"])], m.ENTITY_SCHEMA)
    assembly.write_snapshot(first, path, "v1", "power", bare)
    assembly.write_snapshot(first, path, "v1", "heat")
    stored = assembly.read_snapshot(spark, path, "v1", "power")
    assert found(stored.entities, "byname") == [("a",), ("no values",)] and stored.values.count() == 2
    # An unfinished build has no pointer, so nobody sees it.
    first.select(*m.VALUE_COLUMNS).write.parquet(f"{path}/builds/unfinished/values")
    assert assembly.read_snapshot(spark, path, "v1", "power").values.count() == 2
    assembly.write_snapshot(first.limit(0), path, "v1", "power")
    emptied = assembly.read_snapshot(spark, path, "v1", "power")
    assert emptied.values.count() == emptied.entities.count() == 0
    assert assembly.read_snapshot(spark, path, "v1", "heat").entities.count() == 2
    assert assembly.read_snapshot(spark, path, "v2", "heat").values.count() == 0
