"""Power-plant register: cleaning, location, retirement and fleet aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import nan_to_null
from wattlake.operators.spatial import point_shape_relations, points_in_shapes
from wattlake.sources.tables import Tables

MISSING_MARKERS = ("unknown", "not found")
PLANT_PERIODS = (2030, 2040, 2050)
PLANT_LIFETIME = 40
PLANT_COLUMNS = ["plant_id", "name", "fueltype", "technology", "set_type", "country",
                 "capacity_mw", "efficiency", "date_in", "date_out", "lat", "lon"]


def _strip(col):
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def _category(col):
    s = _strip(col)
    return F.when((s == "") | F.lower(s).isin(*MISSING_MARKERS), F.lit(None)).otherwise(s)


def clean_plants(plants: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per plant_id, missing markers as null, country codes as names."""
    names = (areas.filter(F.col("level") == "PECD1")
             .groupBy(F.col("area_id").alias("country")).agg(F.first("area_name").alias("_name")))
    one = plants.dropDuplicates(["plant_id"])
    doubles = ["capacity_mw", "efficiency", "date_in", "date_out", "lat", "lon"]
    cleaned = one.select(
        "plant_id", _strip(F.col("name")).alias("name"),
        _category(F.col("fueltype")).alias("fueltype"),
        _category(F.col("technology")).alias("technology"), "set_type", "country",
        *[nan_to_null(F.col(c)).alias(c) for c in doubles])
    joined = cleaned.join(F.broadcast(names), "country", "left")
    return joined.withColumn("country", F.coalesce(F.col("_name"), F.col("country"))) \
        .select(*PLANT_COLUMNS)


def plant_register_load(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return clean_plants(t.plants, t.areas)


def retire(plants: DataFrame, periods=PLANT_PERIODS, lifetime: int = PLANT_LIFETIME) -> DataFrame:
    """Capacity in service per planning period from each plant's retirement year.

    Retirement is the date out, else the date in plus the lifetime, else a
    milestone drawn stably from the plant id.
    """
    retirement = F.coalesce(F.col("date_out").cast("int"),
                            (F.col("date_in") + lifetime).cast("int"),
                            (F.lit(2030) + 10 * F.pmod(F.col("plant_id"), F.lit(3))).cast("int"))
    dated = F.col("date_out").isNotNull() | F.col("date_in").isNotNull()
    out = plants.select("plant_id", "capacity_mw", retirement.alias("retirement"),
                        dated.alias("dated"),
                        F.explode(F.array(*[F.lit(p) for p in periods])).alias("period"))
    cap = F.when(F.col("period") < F.col("retirement"), F.col("capacity_mw")) \
        .otherwise(F.when(F.col("capacity_mw").isNotNull(), F.lit(0.0)))
    return out.select("plant_id", "period", cap.alias("capacity_mw"), "retirement", "dated")


def surviving_capacity(spark: SparkSession, base: str) -> DataFrame:
    return retire(plant_register_load(spark, base))


def _containing(spark: SparkSession, base: str, level: str) -> DataFrame:
    t = Tables(spark, base)
    plants = clean_plants(t.plants, t.areas).select(
        "plant_id", F.col("lon").alias("x"), F.col("lat").alias("y"))
    shapes = t.areas.filter((F.col("level") == level) & F.col("shape").isNotNull()) \
        .select("area_id", "shape_order", "shape")
    pairs = points_in_shapes(plants, shapes.select("area_id", "shape"), "plant_id", "area_id")
    return pairs.join(shapes.select("area_id", "shape_order"), "area_id")


def _file_order():
    """Shapes in file order; a shape without a position comes after all others."""
    return F.struct(F.col("shape_order").isNull().alias("_unordered"), "shape_order", "area_id")


def assign_regions(spark: SparkSession, base: str, level: str = "NUTS2") -> DataFrame:
    inside = _containing(spark, base, level)
    return inside.groupBy("plant_id").agg(F.min_by("area_id", _file_order()).alias("area_id"))


def plant_region_assignment(spark: SparkSession, base: str, level: str = "NUTS2") -> DataFrame:
    """Region of each plant: the first shape in file order that contains it."""
    return assign_regions(spark, base, level)


def overlapping_regions(spark: SparkSession, base: str, level: str = "NUTS2") -> DataFrame:
    """Plants inside two or more shapes, with the winning shape and the others."""
    inside = _containing(spark, base, level)
    grouped = inside.groupBy("plant_id").agg(
        F.array_sort(F.collect_list(_file_order())).alias("hits"))
    multi = grouped.filter(F.size("hits") > 1)
    return multi.select("plant_id", F.col("hits")[0]["area_id"].alias("winner"),
                        F.transform(F.slice("hits", F.lit(2), F.greatest(F.size("hits") - 1, F.lit(0))), lambda h: h["area_id"])
                        .alias("losers"),
                        F.size("hits").alias("n_areas"))


def unlocated_plants(spark: SparkSession, base: str, level: str = "NUTS2") -> DataFrame:
    """Plants that get no region, with the reason, to fix coordinates or shapes.

    reason: 'no_coordinates' (lat or lon missing), 'on_edge' (on an edge or
    vertex of a shape and inside none), else 'outside' (in no shape: in a
    gap, a hole or off the map).
    """
    t = Tables(spark, base)
    plants = clean_plants(t.plants, t.areas).select("plant_id", "lon", "lat")
    shapes = t.areas.filter((F.col("level") == level) & F.col("shape").isNotNull()) \
        .select("area_id", "shape")
    rel = point_shape_relations(plants.select("plant_id", F.col("lon").alias("x"), F.col("lat").alias("y")),
                                shapes, "plant_id", "area_id")
    per_plant = rel.groupBy("plant_id").agg(F.max("inside").alias("inside"),
                                            F.max("on_edge").alias("on_edge"))
    out = plants.join(per_plant, "plant_id", "left").filter(~F.coalesce(F.col("inside"), F.lit(False)))
    reason = (F.when(F.col("lat").isNull() | F.col("lon").isNull(), "no_coordinates")
              .when(F.coalesce(F.col("on_edge"), F.lit(False)), "on_edge").otherwise("outside"))
    return out.select("plant_id", "lon", "lat", reason.alias("reason"))


def fleet_by_region(plants: DataFrame, regions: DataFrame, survival: DataFrame) -> DataFrame:
    """Surviving capacity, mean efficiency and plant count per fuel, technology, region, period."""
    rows = (plants.select("plant_id", "fueltype", "technology", "efficiency")
            .join(regions, "plant_id")
            .join(survival.select("plant_id", "period", "capacity_mw"), "plant_id"))
    groups = ["fueltype", "technology", "area_id"]
    agg = rows.groupBy(*groups, "period").agg(
        F.sum("capacity_mw").alias("capacity_mw"), F.avg("efficiency").alias("efficiency"),
        F.count_distinct("plant_id").alias("n_plants"))
    active = (agg.groupBy(*groups).agg(F.sum("capacity_mw").alias("_total"))
              .filter(F.col("_total") > 0).drop("_total"))
    keys = [F.col(f"a.{g}").eqNullSafe(F.col(f"b.{g}")) for g in groups]
    return agg.alias("a").join(active.alias("b"), keys, "left_semi")


def fleet_capacity_by_region(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    plants = clean_plants(t.plants, t.areas)
    regions = assign_regions(spark, base, "NUTS2")
    return fleet_by_region(plants, regions, retire(plants)).select(
        "fueltype", "technology", "area_id", "period", "capacity_mw", "efficiency", "n_plants")


def category_profile(spark: SparkSession, base: str) -> DataFrame:
    """Plant counts per cleaned fueltype, technology, set_type and their combination."""
    plants = plant_register_load(spark, base)
    cols = ["fueltype", "technology", "set_type"]
    grouped = plants.groupingSets([["fueltype"], ["technology"], ["set_type"], cols], *cols).agg(
        F.count_distinct("plant_id").alias("n_plants"), F.grouping_id().alias("_gid"))
    label = (F.when(F.col("_gid") == 3, "fueltype").when(F.col("_gid") == 5, "technology")
             .when(F.col("_gid") == 6, "set_type").when(F.col("_gid") == 0, "all"))
    return grouped.select(label.alias("grouping"), *cols, "n_plants")


# ------------------------------------------------------------ efficiency model

def _fit_group_means(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    both = train.groupBy(F.col("fueltype").alias("_f"), F.col("technology").alias("_t")) \
        .agg(F.avg("efficiency").alias("m_ft"))
    fuel = train.groupBy(F.col("fueltype").alias("_f")).agg(F.avg("efficiency").alias("m_f"))
    overall = train.agg(F.avg("efficiency").alias("m_all"))
    return both, fuel, overall


def _predict(plants: DataFrame, model) -> DataFrame:
    """Attach the learned means; the model tables hold one row per fuel group."""
    both, fuel, overall = model
    out = (plants
           .join(F.broadcast(both), F.col("fueltype").eqNullSafe(F.col("_f"))
                 & F.col("technology").eqNullSafe(F.col("_t")), "left").drop("_f", "_t")
           .join(F.broadcast(fuel), F.col("fueltype").eqNullSafe(F.col("_f")), "left").drop("_f")
           .join(F.broadcast(overall), how="cross"))
    pred = F.coalesce("m_ft", "m_f", "m_all")
    return out.withColumn("efficiency_pred", F.least(F.lit(1.0), F.greatest(F.lit(0.05), pred)))


def efficiency_model(plants: DataFrame):
    """Hierarchical mean model: (fuel, technology) mean, else fuel mean, else overall.

    Returns (predictions for plants without efficiency, held-out report). The
    report holds the mean absolute error of the model and of the fuel-mean
    baseline on labelled plants with plant_id mod 5 = 0.
    """
    labelled = plants.filter((F.col("efficiency") > 0) & (F.col("efficiency") <= 1))
    hold = F.pmod(F.col("plant_id"), F.lit(5)) == 0
    train, test = labelled.filter(~hold), labelled.filter(hold)
    model = _fit_group_means(train)
    scored = _predict(test, model)
    baseline = F.coalesce("m_f", "m_all")
    report = scored.agg(
        F.avg(F.abs(F.col("efficiency_pred") - F.col("efficiency"))).alias("model_mae"),
        F.avg(F.abs(baseline - F.col("efficiency"))).alias("baseline_mae"),
        F.count("*").alias("n_held_out"))
    unlabelled = plants.filter(F.col("efficiency").isNull())
    preds = _predict(unlabelled, model).select("plant_id", "efficiency_pred")
    return preds, report


def plant_efficiency_imputation(spark: SparkSession, base: str) -> DataFrame:
    return efficiency_model(plant_register_load(spark, base))[0]


# ------------------------------------------------------------ result SQL

_CLEAN_PLANTS_SQL = r"""
names AS (SELECT area_id, first(area_name) AS area_name FROM areas WHERE level = 'PECD1' GROUP BY 1),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY plant_id) AS rn FROM plants) WHERE rn = 1),
clean AS (
  SELECT plant_id, regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
    CASE WHEN regexp_replace(fueltype, '^\s+|\s+$', '', 'g') = ''
           OR lower(regexp_replace(fueltype, '^\s+|\s+$', '', 'g')) IN ('unknown', 'not found') THEN NULL
         ELSE regexp_replace(fueltype, '^\s+|\s+$', '', 'g') END AS fueltype,
    CASE WHEN regexp_replace(technology, '^\s+|\s+$', '', 'g') = ''
           OR lower(regexp_replace(technology, '^\s+|\s+$', '', 'g')) IN ('unknown', 'not found') THEN NULL
         ELSE regexp_replace(technology, '^\s+|\s+$', '', 'g') END AS technology,
    set_type, coalesce(n.area_name, one.country) AS country,
    CASE WHEN NOT isnan(capacity_mw) THEN capacity_mw END AS capacity_mw,
    CASE WHEN NOT isnan(efficiency) THEN efficiency END AS efficiency,
    CASE WHEN NOT isnan(date_in) THEN date_in END AS date_in,
    CASE WHEN NOT isnan(date_out) THEN date_out END AS date_out,
    CASE WHEN NOT isnan(lat) THEN lat END AS lat,
    CASE WHEN NOT isnan(lon) THEN lon END AS lon
  FROM one LEFT JOIN names n ON n.area_id = one.country
)"""

PLANT_REGISTER_LOAD_SQL = "WITH " + _CLEAN_PLANTS_SQL + "\nSELECT * FROM clean"

_SURVIVAL_SQL = r"""
survival AS (
  SELECT plant_id, period,
    CASE WHEN period < retirement THEN capacity_mw WHEN capacity_mw IS NOT NULL THEN 0.0 END AS capacity_mw,
    retirement, dated
  FROM (SELECT plant_id, capacity_mw,
          CAST(coalesce(trunc(date_out), trunc(date_in + 40), 2030 + 10 * (plant_id % 3)) AS INTEGER) AS retirement,
          date_out IS NOT NULL OR date_in IS NOT NULL AS dated
        FROM clean), (VALUES (2030), (2040), (2050)) v(period)
)"""

SURVIVING_CAPACITY_SQL = "WITH " + _CLEAN_PLANTS_SQL + "," + _SURVIVAL_SQL + "\nSELECT * FROM survival"

_INSIDE_SQL = r"""
shp AS (SELECT area_id, shape_order, shape FROM areas WHERE level = 'NUTS2' AND shape IS NOT NULL),
rings AS (SELECT area_id, shape_order, unnest(range(0, len(shape))) AS ring, shape FROM shp),
rp AS (SELECT area_id, shape_order, ring, shape[ring + 1] AS pts FROM rings),
edges AS (
  SELECT area_id, shape_order, ring, pts[i + 1].x AS x1, pts[i + 1].y AS y1,
    pts[((i + 1) % len(pts)) + 1].x AS x2, pts[((i + 1) % len(pts)) + 1].y AS y2
  FROM (SELECT *, unnest(range(0, len(pts))) AS i FROM rp)
),
box AS (SELECT area_id, min(least(x1, x2)) bx0, max(greatest(x1, x2)) bx1,
               min(least(y1, y2)) by0, max(greatest(y1, y2)) by1 FROM edges WHERE ring = 0 GROUP BY 1),
pt AS (SELECT plant_id, lon AS x, lat AS y FROM clean WHERE lat IS NOT NULL AND lon IS NOT NULL),
cand AS (SELECT p.plant_id, p.x, p.y, b.area_id FROM pt p JOIN box b
         ON p.x BETWEEN b.bx0 AND b.bx1 AND p.y BETWEEN b.by0 AND b.by1),
hits AS (
  SELECT c.plant_id, c.area_id, e.shape_order, e.ring,
    (e.y1 > c.y) <> (e.y2 > c.y) AND c.x < e.x1 + (c.y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) AS crosses,
    (e.x2 - e.x1) * (c.y - e.y1) - (e.y2 - e.y1) * (c.x - e.x1) = 0
      AND c.x BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
      AND c.y BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2) AS on_edge
  FROM cand c JOIN edges e ON e.area_id = c.area_id
),
per_ring AS (SELECT plant_id, area_id, shape_order, ring, sum(crosses::INT) % 2 = 1 AS odd, bool_or(on_edge) AS edge
             FROM hits GROUP BY ALL),
inside AS (
  SELECT plant_id, area_id, shape_order FROM per_ring GROUP BY ALL
  HAVING bool_or(ring = 0 AND odd) AND NOT bool_or(ring > 0 AND odd) AND NOT bool_or(edge)
)"""

PLANT_REGION_ASSIGNMENT_SQL = "WITH " + _CLEAN_PLANTS_SQL + "," + _INSIDE_SQL + r"""
SELECT plant_id, (list(area_id ORDER BY shape_order NULLS LAST, area_id))[1] AS area_id FROM inside GROUP BY 1"""

OVERLAPPING_REGIONS_SQL = "WITH " + _CLEAN_PLANTS_SQL + "," + _INSIDE_SQL + r"""
SELECT plant_id, (list(area_id ORDER BY shape_order NULLS LAST, area_id))[1] AS winner,
  (list(area_id ORDER BY shape_order NULLS LAST, area_id))[2:] AS losers, CAST(count(*) AS INTEGER) AS n_areas
FROM inside GROUP BY 1 HAVING count(*) > 1"""

FLEET_CAPACITY_BY_REGION_SQL = ("WITH " + _CLEAN_PLANTS_SQL + "," + _SURVIVAL_SQL + ","
                                + _INSIDE_SQL + r""",
region AS (SELECT plant_id, (list(area_id ORDER BY shape_order NULLS LAST, area_id))[1] AS area_id FROM inside GROUP BY 1),
agg AS (
  SELECT c.fueltype, c.technology, r.area_id, s.period, sum(s.capacity_mw) AS capacity_mw,
    avg(c.efficiency) AS efficiency, count(DISTINCT c.plant_id) AS n_plants
  FROM clean c JOIN region r USING (plant_id) JOIN survival s USING (plant_id) GROUP BY ALL
)
SELECT * FROM agg a WHERE (SELECT sum(b.capacity_mw) FROM agg b
  WHERE b.fueltype IS NOT DISTINCT FROM a.fueltype AND b.technology IS NOT DISTINCT FROM a.technology
    AND b.area_id = a.area_id) > 0""")

UNLOCATED_PLANTS_SQL = "WITH " + _CLEAN_PLANTS_SQL + "," + _INSIDE_SQL + r""",
edge AS (SELECT plant_id, bool_or(edge) AS e FROM per_ring GROUP BY 1)
SELECT c.plant_id, c.lon, c.lat,
  CASE WHEN c.lat IS NULL OR c.lon IS NULL THEN 'no_coordinates'
       WHEN coalesce(e.e, false) THEN 'on_edge' ELSE 'outside' END AS reason
FROM clean c LEFT JOIN edge e USING (plant_id)
WHERE c.plant_id NOT IN (SELECT plant_id FROM inside)"""

CATEGORY_PROFILE_SQL = "WITH " + _CLEAN_PLANTS_SQL + r"""
SELECT 'fueltype' AS grouping, fueltype, NULL AS technology, NULL AS set_type, count(DISTINCT plant_id) AS n_plants FROM clean GROUP BY 2
UNION ALL SELECT 'technology', NULL, technology, NULL, count(DISTINCT plant_id) FROM clean GROUP BY 3
UNION ALL SELECT 'set_type', NULL, NULL, set_type, count(DISTINCT plant_id) FROM clean GROUP BY 4
UNION ALL SELECT 'all', fueltype, technology, set_type, count(DISTINCT plant_id) FROM clean GROUP BY 2, 3, 4"""
