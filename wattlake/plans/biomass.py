"""Biomass supply: workbook cells to harmonised mass and energy facts.

Supply workbooks hold kilotonnes per NUTS3 region and biomass type, in sheets
``dm_<SCEN>_<year>_kt``; ``rs_cost_2020_euro`` holds roadside cost in EUR/t;
``costs_regional.xlsx`` holds EUR/GJ costs per NUTS2 region
(``NUTS2_<year>_<label>``) or country (``NUTS0_<year>_<label>``).

The jobs here parse those cells, resolve type codes, convert mass to energy with
the scenario's heating value, attach costs with a NUTS2 -> country fallback and
roll the facts up for the planning model, maps and dashboards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.functions.numbers import parse_decimal, round_to
from wattlake.functions.regions import el_to_gr, greek_to_el, repair_code, nuts_level, \
    workbook_country, COUNTRY_ONLY
from wattlake.operators.lookup import nearest_code
from wattlake.sources.tables import Tables

# Source scenario labels of the supply sheets and the scenario each stands for.
SCENARIO_OF_LABEL = {"TECH": "high", "BASE": "medium", "UD01": "low"}
# Heating-value column of biomass_types used for each scenario.
NCV_OF_SCENARIO = {"high": "ncv_max", "medium": "ncv_typical", "low": "ncv_min"}
ROADSIDE_SHEET = "rs_cost_2020_euro"
# Conversions used by the planning-model export.
MWH_PER_PJ = 277777.77
MWH_PER_GJ = 0.277778
COST_MARKUP = 1.32
COST_ADDER_EUR_MWH = 7.0


# --------------------------------------------------------------------------- cells

def split_sheet(cells: DataFrame) -> DataFrame:
    """Add kind, label, year and unit taken from the sheet name."""
    sheet = F.col("sheet")
    dm = r"^dm_([^_]+)_([0-9]+)_(.+)$"
    rs = r"^rs_cost_([0-9]+)_(.+)$"
    reg = r"^NUTS[02]_([0-9]+)_(.+)$"
    kind = (F.when(sheet.rlike(dm), "supply").when(sheet.rlike(rs), "roadside_cost")
            .when(sheet.rlike(reg), "regional_cost"))
    label = (F.when(sheet.rlike(dm), F.regexp_extract(sheet, dm, 1))
             .when(sheet.rlike(reg), F.regexp_extract(sheet, reg, 2)))
    year = (F.when(sheet.rlike(dm), F.regexp_extract(sheet, dm, 2))
            .when(sheet.rlike(rs), F.regexp_extract(sheet, rs, 1))
            .when(sheet.rlike(reg), F.regexp_extract(sheet, reg, 1))).cast("int")
    unit = (F.when(sheet.rlike(dm), F.regexp_extract(sheet, dm, 3))
            .when(sheet.rlike(rs), F.regexp_extract(sheet, rs, 2))
            .when(sheet.rlike(reg), F.lit("EUR/GJ")))
    return cells.withColumns({"kind": kind, "label": label, "year": year, "unit": unit})


CELL_COLUMNS = ["workbook", "sheet", "kind", "label", "year", "unit", "region_code",
                "type_code", "value"]


def parse_cells(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed cell rows and the quarantined cells that hold no number."""
    typed = split_sheet(cells).withColumn("value", parse_decimal(F.col("cell")))
    good = typed.filter(F.col("value").isNotNull()).select(*CELL_COLUMNS).distinct()
    bad = typed.filter(F.col("value").isNull()).select(
        "workbook", "sheet", "region_code", "type_code", "cell")
    return good, bad


def biomass_cell_parse(spark: SparkSession, base: str) -> DataFrame:
    """Typed workbook cells; cells without a number are quarantined (see jobs)."""
    return parse_cells(Tables(spark, base).biomass_cells)[0]


# --------------------------------------------------------------------- region codes

def region_code_repair(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct (workbook, region_code) with its standard code, country and level."""
    cells = Tables(spark, base).biomass_cells.select("workbook", "region_code").distinct()
    code = F.col("region_code")
    fixed = repair_code(code)
    return cells.select(
        "workbook", "region_code", fixed.alias("nuts_code"),
        F.when(code == COUNTRY_ONLY, workbook_country(F.col("workbook")))
         .otherwise(F.substring(fixed, 1, 2)).alias("country"),
        F.when(code == COUNTRY_ONLY, F.lit("NUTS0")).otherwise(nuts_level(fixed)).alias("level"))


def nuts_parents(spark: SparkSession, base: str) -> DataFrame:
    """NUTS2, NUTS1 and country parents of every five-character region code."""
    codes = (Tables(spark, base).biomass_cells
             .filter(F.length("region_code") == 5)
             .select(greek_to_el(F.col("region_code")).alias("nuts3")).distinct())
    return codes.select("nuts3", F.substring("nuts3", 1, 4).alias("nuts2"),
                        F.substring("nuts3", 1, 3).alias("nuts1"),
                        F.substring("nuts3", 1, 2).alias("nuts0"))


# ------------------------------------------------------------------------ type codes

def type_target(code):
    """Catalogue id a code stands for: categories x100, subcategories x10."""
    return F.when(code < 100, code * 100).when(code < 1000, code * 10).otherwise(code)


def type_lookup(cells: DataFrame, types: DataFrame) -> DataFrame:
    """type_code -> nearest catalogue type and its category columns."""
    codes = cells.select("type_code").distinct()
    out = nearest_code(codes, type_target(F.col("type_code")), types, "type_id",
                       ["cat_id", "subcat_id", "cat_aggreg"])
    return out.withColumn("exact", F.col("type_id") == F.col("type_code"))


def nearest_type_lookup(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return type_lookup(t.biomass_cells, t.biomass_types)


# --------------------------------------------------------------------------- facts

def _scenario_of(label):
    expr = None
    for source_label, scenario in SCENARIO_OF_LABEL.items():
        expr = (F.when(label == source_label, scenario) if expr is None
                else expr.when(label == source_label, scenario))
    return expr


def _located(df: DataFrame) -> DataFrame:
    """nuts3 / nuts0 of a workbook row: Greek codes as EL, '-' as country only."""
    code = F.col("region_code")
    return df.withColumns({
        "nuts3": F.when(code == COUNTRY_ONLY, F.lit(None).cast("string"))
                  .otherwise(greek_to_el(code)),
        "nuts0": F.when(code == COUNTRY_ONLY, workbook_country(F.col("workbook")))
                  .otherwise(F.substring(greek_to_el(code), 1, 2)),
    })


FACT_KEY = ["nuts3", "nuts0", "type_code", "scenario", "year"]


def energy_facts(parsed: DataFrame, types: DataFrame) -> DataFrame:
    """Supply facts in kt and PJ, with roadside cost per GJ.

    One row per (nuts3, nuts0, type_code, scenario, year). The heating value
    depends on the scenario; a null heating value gives null energy and cost.
    """
    supply = (_located(parsed.filter((F.col("kind") == "supply") & (F.col("unit") == "kt")))
              .withColumn("scenario", _scenario_of(F.col("label")))
              .filter(F.col("scenario").isNotNull()))
    mass = supply.groupBy(*FACT_KEY).agg(F.sum("value").alias("quantity_kt"))

    roadside = (_located(parsed.filter(F.col("sheet") == ROADSIDE_SHEET))
                .select("nuts3", "nuts0", "type_code", "value").distinct()
                .groupBy(F.col("nuts3").alias("r_nuts3"), F.col("nuts0").alias("r_nuts0"),
                         F.col("type_code").alias("r_type_code"))
                .agg(F.avg("value").alias("cost_eur_t")))

    lookup = type_lookup(parsed, types).select("type_code", "type_id")
    ncv = types.select("type_id", *[F.col(c) for c in NCV_OF_SCENARIO.values()])
    ncv_expr = None
    for scenario, col in NCV_OF_SCENARIO.items():
        ncv_expr = (F.when(F.col("scenario") == scenario, F.col(col)) if ncv_expr is None
                    else ncv_expr.when(F.col("scenario") == scenario, F.col(col)))

    joined = (mass.join(F.broadcast(lookup), "type_code", "left")
              .join(F.broadcast(ncv), "type_id", "left")
              .join(roadside, F.col("nuts3").eqNullSafe(F.col("r_nuts3"))
                    & F.col("nuts0").eqNullSafe(F.col("r_nuts0"))
                    & (F.col("type_code") == F.col("r_type_code")), "left"))
    return joined.select(
        "nuts3", "nuts0", "type_code", "type_id", "scenario", "year",
        "quantity_kt", ncv_expr.alias("ncv"),
        (F.col("quantity_kt") * ncv_expr / 1000).alias("quantity_pj"),
        (F.col("cost_eur_t") / ncv_expr).alias("cost_eur_gj"))


def mass_to_energy(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    parsed, _ = parse_cells(t.biomass_cells)
    return energy_facts(parsed, t.biomass_types)


# ------------------------------------------------------------------ cost fallback

def cost_fallback(parsed: DataFrame) -> DataFrame:
    """Regional cost per (nuts3, type_code, year, label): NUTS2 sheet, else country.

    Zero counts as no cost; of several values for one cell the largest wins.
    Keeps the number of NUTS2 and country cells found, for the unresolved report.
    """
    supply = parsed.filter(F.col("kind") == "supply") \
        .withColumn("nuts3", greek_to_el(F.col("region_code"))) \
        .filter(F.length("nuts3") == 5)
    keys = supply.select("nuts3", "type_code", "year").distinct()
    regional = parsed.filter(F.col("kind") == "regional_cost")
    labels = regional.select("label").distinct()

    def level_cost(prefix: str, name: str) -> DataFrame:
        return (regional.filter(F.col("sheet").startswith(prefix + "_"))
                .groupBy(F.col("region_code").alias(f"{name}_region"), "type_code", "year",
                         "label")
                .agg(F.max("value").alias(f"{name}_max"), F.count("*").alias(f"{name}_cells")))

    n2 = level_cost("NUTS2", "n2")
    n0 = level_cost("NUTS0", "n0")
    grid = keys.join(F.broadcast(labels), how="cross") \
        .withColumn("n2_region", F.substring("nuts3", 1, 4)) \
        .withColumn("n0_region", F.substring("nuts3", 1, 2))
    joined = (grid.join(n2, ["n2_region", "type_code", "year", "label"], "left")
              .join(n0, ["n0_region", "type_code", "year", "label"], "left"))
    n2_cost = F.when(F.col("n2_max") != 0, F.col("n2_max"))
    n0_cost = F.when(F.col("n0_max") != 0, F.col("n0_max"))
    return joined.select(
        "nuts3", "type_code", "year", "label",
        F.coalesce(n2_cost, n0_cost).alias("cost_eur_gj"),
        F.when(n2_cost.isNotNull(), "nuts2").when(n0_cost.isNotNull(), "nuts0")
         .otherwise("none").alias("source"),
        (F.coalesce(F.col("n2_cells"), F.lit(0)) + F.coalesce(F.col("n0_cells"), F.lit(0)))
        .alias("n_cells"))


def biomass_cost_fallback(spark: SparkSession, base: str) -> DataFrame:
    parsed, _ = parse_cells(Tables(spark, base).biomass_cells)
    return cost_fallback(parsed).drop("n_cells")


def unresolved(fallback: DataFrame) -> DataFrame:
    return fallback.filter(F.col("source") == "none").select(
        "nuts3", "type_code", "year", "label",
        F.when(F.col("n_cells") > 0, "zero").otherwise("absent").alias("reason"))


def unresolved_costs(spark: SparkSession, base: str) -> DataFrame:
    """Supply keys whose regional cost could not be resolved, and why."""
    parsed, _ = parse_cells(Tables(spark, base).biomass_cells)
    return unresolved(cost_fallback(parsed))


# ------------------------------------------------------------------ fact table

FACT_COLUMNS = ["nuts3", "nuts2", "nuts1", "nuts0", "type_code", "type_id", "cat_id",
                "subcat_id", "cat_aggreg", "scenario", "year", "quantity", "unit", "ncv",
                "cost_eur_gj", "cost_source"]


def fact_tables(parsed: DataFrame, types: DataFrame,
                cost_label: str = "MED") -> tuple[DataFrame, DataFrame]:
    """The harmonised energy fact table and its mass twin."""
    facts = energy_facts(parsed, types)
    lookup = type_lookup(parsed, types).select("type_code", "cat_id", "subcat_id", "cat_aggreg")
    fallback = (cost_fallback(parsed).filter(F.col("label") == cost_label)
                .select("nuts3", "type_code", "year",
                        F.col("cost_eur_gj").alias("fb_cost"), F.col("source").alias("fb_src")))
    enriched = (facts.join(F.broadcast(lookup), "type_code", "left")
                .join(fallback, ["nuts3", "type_code", "year"], "left"))
    roadside = F.col("cost_eur_gj").isNotNull()
    common = [
        "nuts3", F.substring("nuts3", 1, 4).alias("nuts2"), F.substring("nuts3", 1, 3).alias("nuts1"),
        "nuts0", "type_code", "type_id", "cat_id", "subcat_id", "cat_aggreg", "scenario", "year"]
    tail = [
        "ncv",
        F.when(roadside, F.col("cost_eur_gj")).otherwise(F.col("fb_cost")).alias("cost_eur_gj"),
        F.when(roadside, F.lit("roadside")).otherwise(F.coalesce(F.col("fb_src"), F.lit("none")))
         .alias("cost_source")]
    energy = enriched.select(*common, F.col("quantity_pj").alias("quantity"),
                             F.lit("PJ").alias("unit"), *tail)
    mass = enriched.select(*common, F.col("quantity_kt").alias("quantity"),
                           F.lit("kt").alias("unit"), *tail)
    return energy, mass


def biomass_fact_build(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    parsed, _ = parse_cells(t.biomass_cells)
    return fact_tables(parsed, t.biomass_types)[0]


# ------------------------------------------------------------------ fact queries

def facts_with_aggregate(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    parsed, _ = parse_cells(t.biomass_cells)
    facts = energy_facts(parsed, t.biomass_types)
    return facts.join(F.broadcast(t.biomass_types.select("type_id", "cat_aggreg")),
                      "type_id", "left")


def query_facts(facts: DataFrame, type_id: int | None = None, region: str | None = None,
                category: str | None = None, scenario: str | None = None,
                year: int | None = None) -> DataFrame:
    """AND of the given equality filters; an unknown value gives an empty result.

    A region of 2 characters is a country (nuts0); 3 to 5 characters compare
    with that many leading characters of nuts3.
    """
    cond = F.lit(True)
    if type_id is not None:
        cond = cond & (F.col("type_id") == type_id)
    if region is not None:
        if len(region) == 2:
            cond = cond & (F.col("nuts0") == region)
        else:
            cond = cond & (F.substring("nuts3", 1, len(region)) == region)
    if category is not None:
        cond = cond & (F.col("cat_aggreg") == category)
    if scenario is not None:
        cond = cond & (F.col("scenario") == scenario)
    if year is not None:
        cond = cond & (F.col("year") == year)
    return facts.filter(cond)


def biomass_fact_query(spark: SparkSession, base: str, type_id: int | None = None,
                       region: str | None = "DE", category: str | None = None,
                       scenario: str | None = "medium", year: int | None = None) -> DataFrame:
    facts = facts_with_aggregate(spark, base)
    return query_facts(facts, type_id, region, category, scenario, year).select(
        "nuts3", "nuts0", "type_code", "type_id", "scenario", "year", "quantity_kt", "ncv",
        "quantity_pj", "cost_eur_gj", "cat_aggreg")


# ------------------------------------------------------------------ roll-ups

def country_supply(facts: DataFrame, year: int = 2030) -> DataFrame:
    """Production (MWh) and delivered cost (EUR/MWh) per country and scenario."""
    chosen = facts.filter(F.col("year") == year)
    q = F.coalesce(F.col("quantity_pj"), F.lit(0.0))
    qc = q * F.coalesce(F.col("cost_eur_gj"), F.lit(0.0))
    sums = chosen.groupBy("nuts0", "scenario").agg(F.sum(q).alias("q"), F.sum(qc).alias("qc"))
    grid = (chosen.select("nuts0").distinct()
            .join(F.broadcast(chosen.select("scenario").distinct()), how="cross"))
    full = grid.join(sums, ["nuts0", "scenario"], "left")
    qsum = F.coalesce(F.col("q"), F.lit(0.0))
    cost = F.when(qsum > 0, COST_MARKUP * F.col("qc") / qsum / MWH_PER_GJ + COST_ADDER_EUR_MWH) \
        .otherwise(F.lit(COST_ADDER_EUR_MWH))
    return full.select(el_to_gr(F.col("nuts0")).alias("region"),
                       F.concat(F.col("scenario"), F.lit("_bio")).alias("alternative"),
                       round_to(qsum * MWH_PER_PJ, 1).alias("production_mwh"),
                       round_to(cost, 1).alias("cost_eur_mwh"))


def biomass_supply_by_country(spark: SparkSession, base: str, year: int = 2030) -> DataFrame:
    t = Tables(spark, base)
    parsed, _ = parse_cells(t.biomass_cells)
    return country_supply(energy_facts(parsed, t.biomass_types), year)


def rollup(facts: DataFrame, level: int = 3, scenario: str = "high",
           aggregate: str = "agriculture", year: int = 2030) -> DataFrame:
    """Total quantity and quantity-weighted cost per region of a NUTS level."""
    chosen = facts.filter((F.col("scenario") == scenario) & (F.col("cat_aggreg") == aggregate)
                          & (F.col("year") == year))
    if level == 0:
        region = F.coalesce(F.substring("nuts3", 1, 2), F.col("nuts0"))
    else:
        chosen = chosen.filter(F.col("nuts3").isNotNull())
        region = F.substring("nuts3", 1, level + 2)
    costed = F.when(F.col("cost_eur_gj").isNotNull(), F.col("quantity_pj") * F.col("cost_eur_gj"))
    agg = chosen.groupBy(region.alias("region")).agg(
        F.sum("quantity_pj").alias("quantity_pj"), F.sum(costed).alias("_qc"))
    return agg.select("region", "quantity_pj",
                      F.try_divide(F.coalesce(F.col("_qc"), F.lit(0.0)),
                                   F.when(F.col("quantity_pj") != 0, F.col("quantity_pj")))
                      .alias("cost_eur_gj"))


def supply_rollup(spark: SparkSession, base: str, level: int = 3, scenario: str = "high",
                  aggregate: str = "agriculture", year: int = 2030) -> DataFrame:
    return rollup(facts_with_aggregate(spark, base), level, scenario, aggregate, year)


def supply_map_rows(spark: SparkSession, base: str, scenario: str = "high",
                    aggregate: str = "agriculture", year: int = 2030) -> DataFrame:
    """Rows behind supply maps: the NUTS2 roll-up joined to region shapes.

    Only the codes of the regions are numbered in one task; the shapes join the
    numbered rows afterwards.
    """
    rolled = rollup(facts_with_aggregate(spark, base), 2, scenario, aggregate, year)
    areas = Tables(spark, base).areas.select("area_id", "area_name", "shape")
    full = rolled.filter(F.col("quantity_pj").isNotNull() & F.col("cost_eur_gj").isNotNull()).withColumnRenamed("region", "area_id")
    numbered = full.join(areas.select("area_id"), "area_id").withColumn("row_no", F.row_number().over(Window.orderBy("area_id")))
    return numbered.join(areas, "area_id").select(
        "area_id", F.trim("area_name").alias("area_name"), "quantity_pj", "cost_eur_gj", "shape", "row_no")


# ------------------------------------------------------------ result SQL
# DuckDB statements over the raw tables (registered as views under their
# names) that state what the jobs above return; tests compare both.

_PARSED_CELLS_SQL = r"""
parsed AS (
  SELECT DISTINCT workbook, sheet,
    CASE WHEN regexp_full_match(sheet, 'dm_([^_]+)_([0-9]+)_(.+)') THEN 'supply'
         WHEN regexp_full_match(sheet, 'rs_cost_([0-9]+)_(.+)') THEN 'roadside_cost'
         WHEN regexp_full_match(sheet, 'NUTS[02]_([0-9]+)_(.+)') THEN 'regional_cost' END AS kind,
    CASE WHEN regexp_full_match(sheet, 'dm_([^_]+)_([0-9]+)_(.+)') THEN regexp_extract(sheet, 'dm_([^_]+)_([0-9]+)_(.+)', 1)
         WHEN regexp_full_match(sheet, 'NUTS[02]_([0-9]+)_(.+)') THEN regexp_extract(sheet, 'NUTS[02]_([0-9]+)_(.+)', 2) END AS label,
    CAST(CASE WHEN regexp_full_match(sheet, 'dm_([^_]+)_([0-9]+)_(.+)') THEN regexp_extract(sheet, 'dm_([^_]+)_([0-9]+)_(.+)', 2)
         WHEN regexp_full_match(sheet, 'rs_cost_([0-9]+)_(.+)') THEN regexp_extract(sheet, 'rs_cost_([0-9]+)_(.+)', 1)
         WHEN regexp_full_match(sheet, 'NUTS[02]_([0-9]+)_(.+)') THEN regexp_extract(sheet, 'NUTS[02]_([0-9]+)_(.+)', 1) END AS INTEGER) AS year,
    CASE WHEN regexp_full_match(sheet, 'dm_([^_]+)_([0-9]+)_(.+)') THEN regexp_extract(sheet, 'dm_([^_]+)_([0-9]+)_(.+)', 3)
         WHEN regexp_full_match(sheet, 'rs_cost_([0-9]+)_(.+)') THEN regexp_extract(sheet, 'rs_cost_([0-9]+)_(.+)', 2)
         WHEN regexp_full_match(sheet, 'NUTS[02]_([0-9]+)_(.+)') THEN 'EUR/GJ' END AS unit,
    region_code, type_code,
    CAST(trim(cell) AS DOUBLE) AS value
  FROM biomass_cells
  WHERE regexp_full_match(trim(cell), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
)"""

BIOMASS_CELL_PARSE_SQL = "WITH " + _PARSED_CELLS_SQL + "\nSELECT * FROM parsed"

_TYPE_LOOKUP_SQL = r"""
codes AS (
  SELECT DISTINCT type_code,
    CASE WHEN type_code < 100 THEN type_code * 100 WHEN type_code < 1000 THEN type_code * 10
         ELSE type_code END AS target
  FROM biomass_cells
),
lookup AS (
  SELECT c.type_code,
    arg_min(t.type_id, abs(t.type_id - c.target) * 100000 + t.type_id) AS type_id
  FROM codes c, biomass_types t GROUP BY c.type_code
)"""

NEAREST_TYPE_LOOKUP_SQL = "WITH " + _TYPE_LOOKUP_SQL + r"""
SELECT l.type_code, l.type_id, t.cat_id, t.subcat_id, t.cat_aggreg, l.type_id = l.type_code AS exact
FROM lookup l JOIN biomass_types t USING (type_id)"""

_LOCATE = r"""
    CASE WHEN region_code = '-' THEN NULL
         WHEN region_code LIKE 'GR%' THEN 'EL' || substring(region_code, 3) ELSE region_code END AS nuts3,
    CASE WHEN region_code = '-' THEN nullif(regexp_extract(workbook, '^supply_([A-Za-z]{2})\.xlsx$', 1), '')
         WHEN region_code LIKE 'GR%' THEN 'EL' ELSE substring(region_code, 1, 2) END AS nuts0"""

_FACTS_SQL = _PARSED_CELLS_SQL + "," + _TYPE_LOOKUP_SQL + r""",
supply AS (
  SELECT """ + _LOCATE + r""", type_code,
    CASE label WHEN 'TECH' THEN 'high' WHEN 'BASE' THEN 'medium' WHEN 'UD01' THEN 'low' END AS scenario,
    year, value
  FROM parsed WHERE kind = 'supply' AND unit = 'kt'
),
mass AS (
  SELECT nuts3, nuts0, type_code, scenario, year, sum(value) AS quantity_kt
  FROM supply WHERE scenario IS NOT NULL GROUP BY ALL
),
roadside AS (
  SELECT nuts3, nuts0, type_code, avg(value) AS cost_eur_t FROM (
    SELECT DISTINCT """ + _LOCATE + r""", type_code, value
    FROM parsed WHERE sheet = 'rs_cost_2020_euro') GROUP BY ALL
),
facts AS (
  SELECT m.nuts3, m.nuts0, m.type_code, l.type_id, m.scenario, m.year, m.quantity_kt,
    CASE m.scenario WHEN 'high' THEN t.ncv_max WHEN 'medium' THEN t.ncv_typical ELSE t.ncv_min END AS ncv,
    m.quantity_kt * ncv / 1000 AS quantity_pj,
    r.cost_eur_t / ncv AS cost_eur_gj,
    t.cat_aggreg
  FROM mass m LEFT JOIN lookup l USING (type_code)
  LEFT JOIN biomass_types t ON t.type_id = l.type_id
  LEFT JOIN roadside r ON r.nuts3 IS NOT DISTINCT FROM m.nuts3 AND r.nuts0 IS NOT DISTINCT FROM m.nuts0
    AND r.type_code = m.type_code
)"""

MASS_TO_ENERGY_SQL = "WITH " + _FACTS_SQL + r"""
SELECT nuts3, nuts0, type_code, type_id, scenario, year, quantity_kt, ncv, quantity_pj, cost_eur_gj
FROM facts"""

_FALLBACK_SQL = r"""
fkeys AS (
  SELECT DISTINCT CASE WHEN region_code LIKE 'GR%' THEN 'EL' || substring(region_code, 3) ELSE region_code END AS nuts3,
    type_code, year
  FROM parsed WHERE kind = 'supply' AND length(region_code) = 5
),
labels AS (SELECT DISTINCT label FROM parsed WHERE kind = 'regional_cost'),
n2 AS (SELECT region_code, type_code, year, label, max(value) AS v, count(*) AS n
       FROM parsed WHERE kind = 'regional_cost' AND sheet LIKE 'NUTS2\_%' ESCAPE '\' GROUP BY ALL),
n0 AS (SELECT region_code, type_code, year, label, max(value) AS v, count(*) AS n
       FROM parsed WHERE kind = 'regional_cost' AND sheet LIKE 'NUTS0\_%' ESCAPE '\' GROUP BY ALL),
fallback AS (
  SELECT k.nuts3, k.type_code, k.year, lb.label,
    coalesce(nullif(n2.v, 0), nullif(n0.v, 0)) AS cost_eur_gj,
    CASE WHEN nullif(n2.v, 0) IS NOT NULL THEN 'nuts2' WHEN nullif(n0.v, 0) IS NOT NULL THEN 'nuts0'
         ELSE 'none' END AS source,
    coalesce(n2.n, 0) + coalesce(n0.n, 0) AS n_cells
  FROM fkeys k CROSS JOIN labels lb
  LEFT JOIN n2 ON n2.region_code = substring(k.nuts3, 1, 4) AND n2.type_code = k.type_code
    AND n2.year = k.year AND n2.label = lb.label
  LEFT JOIN n0 ON n0.region_code = substring(k.nuts3, 1, 2) AND n0.type_code = k.type_code
    AND n0.year = k.year AND n0.label = lb.label
)"""

BIOMASS_COST_FALLBACK_SQL = "WITH " + _PARSED_CELLS_SQL + "," + _FALLBACK_SQL + r"""
SELECT nuts3, type_code, year, label, cost_eur_gj, source FROM fallback"""

UNRESOLVED_COSTS_SQL = "WITH " + _PARSED_CELLS_SQL + "," + _FALLBACK_SQL + r"""
SELECT nuts3, type_code, year, label, CASE WHEN n_cells > 0 THEN 'zero' ELSE 'absent' END AS reason
FROM fallback WHERE source = 'none'"""

BIOMASS_FACT_BUILD_SQL = "WITH " + _FACTS_SQL + "," + _FALLBACK_SQL + r"""
SELECT f.nuts3, substring(f.nuts3, 1, 4) AS nuts2, substring(f.nuts3, 1, 3) AS nuts1, f.nuts0,
  f.type_code, f.type_id, t.cat_id, t.subcat_id, t.cat_aggreg, f.scenario, f.year,
  f.quantity_pj AS quantity, 'PJ' AS unit, f.ncv,
  CASE WHEN f.cost_eur_gj IS NOT NULL THEN f.cost_eur_gj ELSE fb.cost_eur_gj END AS cost_eur_gj,
  CASE WHEN f.cost_eur_gj IS NOT NULL THEN 'roadside' ELSE coalesce(fb.source, 'none') END AS cost_source
FROM facts f LEFT JOIN biomass_types t ON t.type_id = f.type_id
LEFT JOIN fallback fb ON fb.nuts3 = f.nuts3 AND fb.type_code = f.type_code AND fb.year = f.year
  AND fb.label = 'MED'"""

BIOMASS_FACT_QUERY_SQL = "WITH " + _FACTS_SQL + r"""
SELECT nuts3, nuts0, type_code, type_id, scenario, year, quantity_kt, ncv, quantity_pj, cost_eur_gj,
  cat_aggreg
FROM facts WHERE nuts0 = 'DE' AND scenario = 'medium'"""

BIOMASS_SUPPLY_BY_COUNTRY_SQL = "WITH " + _FACTS_SQL + r""",
chosen AS (SELECT * FROM facts WHERE year = 2030),
grid AS (SELECT DISTINCT c.nuts0, s.scenario FROM chosen c, (SELECT DISTINCT scenario FROM chosen) s),
sums AS (SELECT nuts0, scenario, sum(coalesce(quantity_pj, 0)) AS q,
                sum(coalesce(quantity_pj, 0) * coalesce(cost_eur_gj, 0)) AS qc
         FROM chosen GROUP BY ALL)
SELECT CASE WHEN g.nuts0 = 'EL' THEN 'GR' ELSE g.nuts0 END AS region, g.scenario || '_bio' AS alternative,
  round(coalesce(s.q, 0) * 277777.77, 1) AS production_mwh,
  round(CASE WHEN coalesce(s.q, 0) > 0 THEN 1.32 * s.qc / s.q / 0.277778 + 7 ELSE 7 END, 1) AS cost_eur_mwh
FROM grid g LEFT JOIN sums s USING (nuts0, scenario)"""

SUPPLY_ROLLUP_SQL = "WITH " + _FACTS_SQL + r"""
SELECT substring(nuts3, 1, 5) AS region, sum(quantity_pj) AS quantity_pj,
  coalesce(sum(CASE WHEN cost_eur_gj IS NOT NULL THEN quantity_pj * cost_eur_gj END), 0)
    / nullif(sum(quantity_pj), 0) AS cost_eur_gj
FROM facts WHERE scenario = 'high' AND cat_aggreg = 'agriculture' AND year = 2030 AND nuts3 IS NOT NULL
GROUP BY 1"""

SUPPLY_MAP_ROWS_SQL = "WITH " + _FACTS_SQL + r""",
rolled AS (
  SELECT substring(nuts3, 1, 4) AS region, sum(quantity_pj) AS quantity_pj,
    coalesce(sum(CASE WHEN cost_eur_gj IS NOT NULL THEN quantity_pj * cost_eur_gj END), 0)
      / nullif(sum(quantity_pj), 0) AS cost_eur_gj
  FROM facts WHERE scenario = 'high' AND cat_aggreg = 'agriculture' AND year = 2030 AND nuts3 IS NOT NULL
  GROUP BY 1)
SELECT a.area_id, trim(a.area_name) AS area_name, r.quantity_pj, r.cost_eur_gj, a.shape,
  CAST(row_number() OVER (ORDER BY a.area_id) AS INTEGER) AS row_no
FROM rolled r JOIN areas a ON a.area_id = r.region
WHERE r.quantity_pj IS NOT NULL AND r.cost_eur_gj IS NOT NULL"""

REGION_CODE_REPAIR_SQL = r"""
SELECT DISTINCT workbook, region_code,
  CASE WHEN region_code = '-' THEN NULL
       WHEN region_code IN ('ME', 'RS', 'UA', 'AL', 'BA') THEN region_code || '11'
       WHEN region_code IN ('MK', 'XK') THEN region_code || '00'
       WHEN region_code LIKE 'GR%' THEN 'EL' || substring(region_code, 3)
       ELSE region_code END AS nuts_code,
  CASE WHEN region_code = '-' THEN nullif(regexp_extract(workbook, '^supply_([A-Za-z]{2})\.xlsx$', 1), '')
       ELSE substring(nuts_code, 1, 2) END AS country,
  CASE WHEN region_code = '-' THEN 'NUTS0'
       WHEN length(nuts_code) = 2 THEN 'NUTS0' WHEN length(nuts_code) = 3 THEN 'NUTS1'
       WHEN length(nuts_code) = 4 THEN 'NUTS2' WHEN length(nuts_code) = 5 THEN 'NUTS3' END AS level
FROM biomass_cells"""

NUTS_PARENTS_SQL = r"""
SELECT DISTINCT nuts3, substring(nuts3, 1, 4) AS nuts2, substring(nuts3, 1, 3) AS nuts1,
  substring(nuts3, 1, 2) AS nuts0
FROM (SELECT CASE WHEN region_code LIKE 'GR%' THEN 'EL' || substring(region_code, 3) ELSE region_code END AS nuts3
      FROM biomass_cells WHERE length(region_code) = 5)"""
