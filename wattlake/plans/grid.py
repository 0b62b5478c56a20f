"""Transmission lines and pipelines, region scope and region shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators.graph import connected_components
from wattlake.sources.tables import Tables

MW_PER_GWH_DAY = 1000.0 / 24.0


def network_nodes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct nodes per carrier, from both ends of every line."""
    lines = Tables(spark, base).grid_lines
    return (lines.select("carrier", F.explode(F.array("from_node", "to_node")).alias("node"))
            .distinct())


def build_network(lines: DataFrame, scope: DataFrame, carrier: str = "elec",
                  allow_outside: bool = False) -> DataFrame:
    """Lines of one carrier within scope (optionally reaching outside), ends typed."""
    nodes = scope.select(F.col("node")).distinct()
    chosen = lines.filter(F.col("carrier") == carrier)
    marked = (chosen
              .join(nodes.select(F.col("node").alias("from_node"),
                                 F.lit(True).alias("from_in")), "from_node", "left")
              .join(nodes.select(F.col("node").alias("to_node"),
                                 F.lit(True).alias("to_in")), "to_node", "left"))
    f_in = F.coalesce(F.col("from_in"), F.lit(False))
    t_in = F.coalesce(F.col("to_in"), F.lit(False))
    keep = (f_in & t_in) | ((f_in != t_in) if allow_outside else F.lit(False))
    def kind(inside):
        return F.when(inside, "balance").otherwise("commodity")

    return marked.filter(keep).select("line_id", "from_node", "to_node",
                                      kind(f_in).alias("from_type"), kind(t_in).alias("to_type"))


def network_build(spark: SparkSession, base: str, carrier: str = "elec",
                  scope: list[str] | None = None, allow_outside: bool = False) -> DataFrame:
    t = Tables(spark, base)
    if scope is None:
        scope_df = t.areas.filter(F.col("level") == "PECD1").select(F.col("area_id").alias("node"))
    else:
        scope_df = spark.createDataFrame([(s,) for s in scope], "node string")
    return build_network(t.grid_lines, scope_df, carrier, allow_outside)


def network_islands(spark: SparkSession, base: str, carrier: str = "elec") -> DataFrame:
    """Connected islands of a carrier's network of lines with capacity or potential."""
    lines = Tables(spark, base).grid_lines.filter(
        (F.col("carrier") == carrier) & ((F.col("capacity_mw") > 0) | (F.col("potential_mw") > 0)))
    edges = lines.select(F.col("from_node").alias("src"), F.col("to_node").alias("dst"))
    labels = connected_components(spark, edges)
    sizes = labels.groupBy("component").agg(F.count("*").alias("island_size"))
    return labels.join(sizes, "component").select(
        "node", F.col("component").alias("island"), "island_size")


def transmission_import(spark: SparkSession, base: str) -> DataFrame:
    """High-voltage links with existing capacity and investment data."""
    lines = Tables(spark, base).grid_lines.filter(
        (F.col("carrier") == "elec") & ((F.col("capacity_mw") > 0) | (F.col("potential_mw") > 0)))
    capex = F.col("capex_meur_mw_km") * F.col("length_km") * 1e6
    invest = (F.col("potential_mw") > 0) | (capex > 0)
    return lines.select(
        "line_id", "from_node", "to_node", "line_type", F.col("capacity_mw").alias("existing_mw"),
        F.when(invest, F.col("potential_mw")).alias("limit_mw"),
        F.when(invest, capex).alias("capex_eur_mw"),
        F.when(invest, F.col("lifetime")).alias("lifetime"))


def cumulative_h2_potential(spark: SparkSession, base: str) -> DataFrame:
    """Hydrogen pipeline expansion limit per period: existing plus additions so far."""
    lines = Tables(spark, base).grid_lines.filter(
        (F.col("carrier") == "H2") & ((F.col("added_2030") > 0) | (F.col("added_2040") > 0)))
    cap = F.coalesce(F.col("capacity_mw"), F.lit(0.0))
    l30 = cap + F.coalesce(F.col("added_2030"), F.lit(0.0)) * MW_PER_GWH_DAY
    l40 = l30 + F.coalesce(F.col("added_2040"), F.lit(0.0)) * MW_PER_GWH_DAY
    points = F.array(F.struct(F.lit("y2030").alias("period"), l30.alias("limit_mw")),
                     F.struct(F.lit("y2040").alias("period"), l40.alias("limit_mw")),
                     F.struct(F.lit("y2050").alias("period"), l40.alias("limit_mw")))
    return lines.select("line_id", "from_node", "to_node", F.inline(points))


def area_scope(spark: SparkSession, base: str, countries: list[str] | str = ("BE", "NL"),
               level: str = "PECD1") -> DataFrame:
    """Regions of the chosen countries at the model level, plus their offshore areas."""
    areas = Tables(spark, base).areas
    if countries == "Europe" or countries == ["Europe"]:
        chosen = F.lit(True)
    else:
        chosen = F.col("country").isin(*list(countries))
    picked = areas.filter(chosen & ((F.col("level") == level) | (F.col("level") == "OFF2")))
    return picked.select("area_id", "level", "country",
                         F.when(F.col("level") == "OFF2", F.col("onshore_id")).alias("onshore_id"))


def shape_vertices(areas: DataFrame, level: str = "NUTS2") -> DataFrame:
    """One row per vertex of each ring of the shapes of one level."""
    shaped = areas.filter((F.col("level") == level) & F.col("shape").isNotNull())
    rings = shaped.select("area_id", "shape_order", F.posexplode("shape").alias("ring", "pts"))
    return rings.select("area_id", "shape_order", "ring",
                        F.posexplode("pts").alias("pos", "pt")) \
        .select("area_id", "shape_order", "ring", "pos", F.col("pt.x").alias("x"),
                F.col("pt.y").alias("y"))


def area_shape_vertices(spark: SparkSession, base: str, level: str = "NUTS2") -> DataFrame:
    return shape_vertices(Tables(spark, base).areas, level)


# ------------------------------------------------------------ result SQL

NETWORK_NODES_SQL = r"""
SELECT DISTINCT carrier, from_node AS node FROM grid_lines
UNION SELECT DISTINCT carrier, to_node FROM grid_lines"""

NETWORK_BUILD_SQL = r"""
WITH scope AS (SELECT DISTINCT area_id AS node FROM areas WHERE level = 'PECD1'),
l AS (SELECT line_id, from_node, to_node,
        from_node IN (SELECT node FROM scope) AS fi, to_node IN (SELECT node FROM scope) AS ti
      FROM grid_lines WHERE carrier = 'elec')
SELECT line_id, from_node, to_node, 'balance' AS from_type, 'balance' AS to_type FROM l WHERE fi AND ti"""

NETWORK_ISLANDS_SQL = r"""
WITH RECURSIVE e AS (
  SELECT from_node AS a, to_node AS b FROM grid_lines
  WHERE carrier = 'elec' AND (capacity_mw > 0 OR potential_mw > 0)
  UNION SELECT to_node, from_node FROM grid_lines
  WHERE carrier = 'elec' AND (capacity_mw > 0 OR potential_mw > 0)
),
reach(node, other) AS (
  SELECT a, a FROM e
  UNION
  SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other
),
comp AS (SELECT node, min(other) AS island FROM reach GROUP BY 1)
SELECT node, island, count(*) OVER (PARTITION BY island) AS island_size FROM comp"""

TRANSMISSION_IMPORT_SQL = r"""
SELECT line_id, from_node, to_node, line_type, capacity_mw AS existing_mw,
  CASE WHEN potential_mw > 0 OR capex_meur_mw_km * length_km * 1e6 > 0 THEN potential_mw END AS limit_mw,
  CASE WHEN potential_mw > 0 OR capex_meur_mw_km * length_km * 1e6 > 0
       THEN capex_meur_mw_km * length_km * 1e6 END AS capex_eur_mw,
  CASE WHEN potential_mw > 0 OR capex_meur_mw_km * length_km * 1e6 > 0 THEN lifetime END AS lifetime
FROM grid_lines WHERE carrier = 'elec' AND (capacity_mw > 0 OR potential_mw > 0)"""

CUMULATIVE_H2_POTENTIAL_SQL = r"""
WITH l AS (
  SELECT line_id, from_node, to_node,
    coalesce(capacity_mw, 0) + coalesce(added_2030, 0) * 1000 / 24 AS l30,
    coalesce(capacity_mw, 0) + coalesce(added_2030, 0) * 1000 / 24 + coalesce(added_2040, 0) * 1000 / 24 AS l40
  FROM grid_lines WHERE carrier = 'H2' AND (added_2030 > 0 OR added_2040 > 0))
SELECT line_id, from_node, to_node, 'y2030' AS period, l30 AS limit_mw FROM l
UNION ALL SELECT line_id, from_node, to_node, 'y2040', l40 FROM l
UNION ALL SELECT line_id, from_node, to_node, 'y2050', l40 FROM l"""

AREA_SCOPE_SQL = r"""
SELECT area_id, level, country, CASE WHEN level = 'OFF2' THEN onshore_id END AS onshore_id
FROM areas WHERE country IN ('BE', 'NL') AND level IN ('PECD1', 'OFF2')"""

AREA_SHAPE_VERTICES_SQL = r"""
WITH rings AS (
  SELECT area_id, shape_order, unnest(range(0, len(shape))) AS ring, shape FROM areas
  WHERE level = 'NUTS2' AND shape IS NOT NULL),
pts AS (SELECT area_id, shape_order, CAST(ring AS INTEGER) AS ring, shape[ring + 1] AS r FROM rings)
SELECT area_id, shape_order, ring, CAST(pos AS INTEGER) AS pos, r[pos + 1].x AS x, r[pos + 1].y AS y
FROM (SELECT *, unnest(range(0, len(r))) AS pos FROM pts)"""
