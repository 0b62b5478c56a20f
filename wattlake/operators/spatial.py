"""Point-in-polygon assignment as equi-joins on grid cells and latitude bands.

Shapes are ``ARRAY<ARRAY<STRUCT<x, y>>>``: the outer ring first, then holes.
A point is inside when the even-odd rule puts it inside the outer ring and
outside every hole, and it lies on no edge or vertex of any ring.

Plan: (1) points meet the bounding boxes of shapes through a coarse grid-cell
equi-join; (2) candidate (point, shape) pairs meet the shape's edges through an
equi-join on (shape, latitude band), so each point only sees the few edges that
can cross its horizontal ray; (3) crossings are counted per ring and combined
per shape. No point x shape or point x edge cross product is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shape_edges(shapes: DataFrame, key: str = "area_id") -> DataFrame:
    """One row per ring edge: (key, ring, x1, y1, x2, y2)."""
    rings = shapes.select(key, F.posexplode("shape").alias("ring", "pts"))
    n = F.size("pts")
    edges = rings.select(
        key, "ring", "pts",
        F.explode(F.sequence(F.lit(0), n - 1)).alias("i")).filter(n > 0)
    nxt = F.element_at("pts", ((F.col("i") + 1) % n) + 1)
    cur = F.element_at("pts", F.col("i") + 1)
    return edges.select(key, "ring", cur["x"].alias("x1"), cur["y"].alias("y1"),
                        nxt["x"].alias("x2"), nxt["y"].alias("y2"))


def point_shape_relations(points: DataFrame, shapes: DataFrame, point_key: str = "point_id",
                          shape_key: str = "area_id", cell_deg: float = 1.0,
                          band_deg: float = 0.1) -> DataFrame:
    """(point, shape, inside, on_edge) for every point within a shape's bounding box.

    ``points`` has (point_key, x, y); ``shapes`` has (shape_key, shape).
    ``inside`` is strict: inside the outer ring, outside every hole, on no edge.
    """
    edges = shape_edges(shapes, shape_key)
    outer = edges.filter(F.col("ring") == 0)
    boxes = outer.groupBy(shape_key).agg(
        F.least(F.min("x1"), F.min("x2")).alias("bx0"), F.greatest(F.max("x1"), F.max("x2")).alias("bx1"),
        F.least(F.min("y1"), F.min("y2")).alias("by0"), F.greatest(F.max("y1"), F.max("y2")).alias("by1"))
    cells = boxes.select(
        shape_key, "bx0", "bx1", "by0", "by1",
        F.explode(F.sequence(F.floor(F.col("bx0") / cell_deg), F.floor(F.col("bx1") / cell_deg)))
        .alias("cx")).select(
        "*", F.explode(F.sequence(F.floor(F.col("by0") / cell_deg),
                                  F.floor(F.col("by1") / cell_deg))).alias("cy"))
    pts = points.filter(F.col("x").isNotNull() & F.col("y").isNotNull()
                        & ~F.isnan("x") & ~F.isnan("y")).select(
        point_key, "x", "y", F.floor(F.col("x") / cell_deg).alias("cx"),
        F.floor(F.col("y") / cell_deg).alias("cy"))
    candidates = (pts.join(cells, ["cx", "cy"])
                  .filter((F.col("x") >= F.col("bx0")) & (F.col("x") <= F.col("bx1"))
                          & (F.col("y") >= F.col("by0")) & (F.col("y") <= F.col("by1")))
                  .select(point_key, shape_key, "x", "y",
                          F.floor(F.col("y") / band_deg).alias("band")))

    banded = edges.withColumns({"ey0": F.least("y1", "y2"), "ey1": F.greatest("y1", "y2")}) \
        .select("*", F.explode(F.sequence(F.floor(F.col("ey0") / band_deg),
                                          F.floor(F.col("ey1") / band_deg))).alias("band"))
    hits = candidates.join(banded, [shape_key, "band"]).filter(
        (F.col("y") >= F.col("ey0")) & (F.col("y") <= F.col("ey1")))
    x, y = F.col("x"), F.col("y")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    on_edge = ((cross == 0) & (x >= F.least(x1, x2)) & (x <= F.greatest(x1, x2)))
    straddles = (y1 > y) != (y2 > y)
    crosses = straddles & (x < x1 + (y - y1) * (x2 - x1) / (y2 - y1))
    per_ring = hits.groupBy(point_key, shape_key, "ring").agg(
        (F.sum(F.when(crosses, 1).otherwise(0)) % 2 == 1).alias("odd"),
        F.max(on_edge).alias("edge"))
    per_shape = per_ring.groupBy(point_key, shape_key).agg(
        F.max(F.when(F.col("ring") == 0, F.col("odd"))).alias("in_outer"),
        F.max(F.when(F.col("ring") > 0, F.col("odd"))).alias("in_hole"),
        F.max("edge").alias("on_edge"))
    inside = (F.coalesce(F.col("in_outer"), F.lit(False))
              & ~F.coalesce(F.col("in_hole"), F.lit(False)) & ~F.col("on_edge"))
    return per_shape.select(point_key, shape_key, inside.alias("inside"), "on_edge")


def points_in_shapes(points: DataFrame, shapes: DataFrame, point_key: str = "point_id",
                     shape_key: str = "area_id", cell_deg: float = 1.0,
                     band_deg: float = 0.1) -> DataFrame:
    """All (point, shape) pairs where the point is strictly inside the shape."""
    rel = point_shape_relations(points, shapes, point_key, shape_key, cell_deg, band_deg)
    return rel.filter(F.col("inside")).select(point_key, shape_key)
