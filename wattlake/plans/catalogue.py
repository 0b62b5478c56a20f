"""Technology catalogue and assumptions.

``tech_params`` holds per-year catalogue rows (cat_year 2020..2050) and
year-less assumption rows, with the value as raw cell text. The jobs here type
the values, keep the last restatement of each entry, resolve a parameter per
planning period with a whole-map fallback to the assumption, derive fixed cost
from a percentage share, collapse constant period maps, and report gaps and
missing values before model assembly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import parse_decimal, round_to
from wattlake.sources.tables import Tables

PERIODS = (2030, 2040, 2050)
CATALOGUE_KEY = ["source", "cat_year", "technology", "parameter"]


def typed_catalogue(raw: DataFrame) -> DataFrame:
    """One row per (source, cat_year, technology, parameter), the last restatement winning.

    "Last" is the row order of the table: file path, then row index in the file.
    Catalogue zeros are missing values; assumption zeros stay 0.
    """
    text = F.regexp_replace(F.trim(F.col("value_text")), ",", "")
    number = parse_decimal(text)
    value = F.when((F.col("source") == "catalogue") & (number == 0), F.lit(None)) \
        .otherwise(number)
    order = F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    rows = raw.select(*CATALOGUE_KEY, value.alias("value"), "unit", "currency_year",
                      order.alias("_ord"))
    latest = rows.groupBy(*CATALOGUE_KEY).agg(
        F.max_by(F.struct("value", "unit", "currency_year"), "_ord").alias("_row"))
    return latest.select(*CATALOGUE_KEY, "_row.value", "_row.unit", "_row.currency_year")


def catalogue_load(spark: SparkSession, base: str) -> DataFrame:
    return typed_catalogue(Tables(spark, base).tech_params)


def _catalogue_rows(spark: SparkSession, base: str) -> DataFrame:
    return catalogue_load(spark, base).filter(F.col("source") == "catalogue")


def catalogue_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Technologies present in some catalogue year and absent from another.

    Rows without a catalogue year name no year and are left out.
    """
    cat = Tables(spark, base).tech_params.filter(
        (F.col("source") == "catalogue") & F.col("cat_year").isNotNull())
    present = cat.groupBy("technology").agg(
        F.array_sort(F.collect_set("cat_year")).alias("present_years"))
    years = cat.agg(F.array_sort(F.collect_set("cat_year")).alias("_years"))
    return (present.join(F.broadcast(years), how="cross")
            .select("technology", F.explode(F.array_except("_years", "present_years"))
                    .alias("missing_year"), "present_years"))


def null_parameter_values(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue (technology, parameter) pairs with a missing value in some year.

    Rows without a catalogue year name no year and are left out.
    """
    cat = _catalogue_rows(spark, base).filter(F.col("cat_year").isNotNull())
    out = cat.groupBy("technology", "parameter").agg(
        F.array_sort(F.collect_list(F.when(F.col("value").isNull(), F.col("cat_year"))))
        .alias("null_years"),
        F.count_distinct("cat_year").cast("int").alias("n_years"))
    return out.filter(F.size("null_years") > 0)


def technology_classes(spark: SparkSession, base: str) -> DataFrame:
    """Capture, offshore and investable flags from substrings of the name."""
    tech = F.col("technology")
    return (Tables(spark, base).tech_params.select("technology").distinct()
            .select("technology", tech.contains("+CC").alias("capture"),
                    tech.contains("wind-off").alias("offshore"),
                    (~tech.contains("existing") & ~tech.contains("reference"))
                    .alias("investable")))


def resolve_parameters(catalogue: DataFrame, modifiers: dict[str, float],
                       prefer_assumption: bool = False,
                       periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Per (technology, parameter, period): catalogue value x modifier, else the assumption.

    If any period lacks a catalogue value, every period takes the assumption
    value (not multiplied); without one all periods are null ('none').
    All parameters in ``modifiers`` are resolved in one aggregation.
    """
    rows = catalogue.filter(F.col("parameter").isin(*modifiers))
    modifier = F.lit(None).cast("double")
    for name, m in modifiers.items():
        modifier = F.when(F.col("parameter") == name, F.lit(float(m))).otherwise(modifier)
    is_cat = F.col("source") == "catalogue"
    aggs = [F.max(F.when(is_cat & (F.col("cat_year") == p), F.col("value") * modifier))
            .alias(f"c{p}") for p in periods]
    per_tech = rows.groupBy("technology", "parameter").agg(
        *aggs, F.max(F.when(F.col("source") == "assumption", F.col("value"))).alias("assumed"))
    all_cat = F.lit(True)
    for p in periods:
        all_cat = all_cat & F.col(f"c{p}").isNotNull()
    has_assumed = F.col("assumed").isNotNull()
    if prefer_assumption:
        source = F.when(has_assumed, "assumption").when(all_cat, "catalogue").otherwise("none")
    else:
        source = F.when(all_cat, "catalogue").when(has_assumed, "assumption").otherwise("none")
    points = F.array(*[F.struct(F.lit(p).alias("period"), F.col(f"c{p}").alias("cat"))
                       for p in periods])
    out = per_tech.select("technology", "parameter", "assumed", source.alias("source"),
                          F.explode(points).alias("_p"))
    value = (F.when(F.col("source") == "catalogue", F.col("_p.cat"))
             .when(F.col("source") == "assumption", F.col("assumed")))
    return out.select("technology", "parameter", F.col("_p.period").alias("period"),
                      value.alias("value"), "source")


def resolve_parameter(catalogue: DataFrame, parameter: str = "investment_cost",
                      modifier: float = 1000.0, prefer_assumption: bool = False,
                      periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """One parameter of :func:`resolve_parameters`: (technology, period, value, source)."""
    return resolve_parameters(catalogue, {parameter: modifier}, prefer_assumption, periods) \
        .drop("parameter")


def parameter_resolution(spark: SparkSession, base: str, parameter: str = "investment_cost",
                         modifier: float = 1000.0, prefer_assumption: bool = False) -> DataFrame:
    return resolve_parameter(catalogue_load(spark, base), parameter, modifier, prefer_assumption)


def fixed_cost_from_share(spark: SparkSession, base: str) -> DataFrame:
    """Fixed operating cost = investment x percentage share / 100, per period."""
    cat = catalogue_load(spark, base)
    inv = resolve_parameter(cat, "investment_cost", 1000.0).select(
        "technology", "period", F.col("value").alias("investment"))
    pct = resolve_parameter(cat, "fixed_cost_pct", 1.0).select(
        "technology", "period", F.col("value").alias("pct"))
    both = inv.join(pct, ["technology", "period"], "full")
    return both.select("technology", "period", "investment", "pct",
                       (F.col("investment") * F.col("pct") / 100).alias("fixed_cost"))


def collapse_constant(spark: SparkSession, base: str,
                      periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Period maps whose values are all equal become one scalar (dropped unless > 0)."""
    cat = _catalogue_rows(spark, base).filter(F.col("cat_year").isin(*periods))
    per_pair = cat.groupBy("technology", "parameter").agg(
        F.count("value").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.collect_list(F.when(F.col("value").isNotNull(),
                              F.struct(F.col("cat_year").alias("period"), "value"))).alias("pts"))
    constant = (F.col("n") == len(periods)) & (F.col("lo") == F.col("hi"))
    scalar = F.when(F.col("lo") > 0, F.array(F.struct(F.lit(None).cast("int").alias("period"),
                                                      F.col("lo").alias("value")))) \
        .otherwise(F.array())
    return (per_pair.select("technology", "parameter",
                            F.explode(F.when(constant, scalar).otherwise(F.col("pts")))
                            .alias("_p"))
            .select("technology", "parameter", "_p.period", "_p.value"))


def period_mean_rates(spark: SparkSession, base: str, parameter: str = "efficiency",
                      invert: bool = False) -> DataFrame:
    """One mean rate per technology from its per-year catalogue rates."""
    cat = _catalogue_rows(spark, base).filter(F.col("parameter") == parameter)
    x = F.try_divide(F.lit(1.0), F.col("value")) if invert else F.col("value")
    out = cat.groupBy("technology").agg(F.avg(x).alias("rate"),
                                        F.count(x).cast("int").alias("n_years"))
    return out.filter(F.col("n_years") > 0).select("technology", round_to(F.col("rate"), 3)
                                                   .alias("rate"), "n_years")


# Fuel CO2 content (t/MWh) of carbon-capture technologies by name prefix.
CO2_CONTENT_BY_PREFIX = [("OCGT", 0.2), ("CCGT", 0.2), ("SMR", 0.2), ("coal", 0.37),
                         ("bio", 0.35), ("waste", 0.13), ("HC", 0.25)]


def captured_co2(spark: SparkSession, base: str, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """CO2 captured per unit of fuel = fuel CO2 content x capture rate."""
    cat = _catalogue_rows(spark, base)
    tech = F.col("technology")
    content = None
    for prefix, value in CO2_CONTENT_BY_PREFIX:
        content = (F.when(tech.startswith(prefix), F.lit(value)) if content is None
                   else content.when(tech.startswith(prefix), F.lit(value)))
    techs = (cat.filter(tech.contains("+CC")).select("technology").distinct()
             .withColumn("co2_content", content).filter(F.col("co2_content").isNotNull())
             .withColumn("period", F.explode(F.array(*[F.lit(p) for p in periods]))))
    rate = cat.filter(F.col("parameter") == "capture_rate").select(
        "technology", F.col("cat_year").alias("period"), F.col("value").alias("capture_rate"))
    out = techs.join(rate, ["technology", "period"], "left")
    return out.select("technology", "period", "co2_content", "capture_rate",
                      round_to(F.col("co2_content") * F.col("capture_rate"), 3).alias("captured"))


def candidate_expansion(spark: SparkSession, base: str, year: int = 2030,
                        level: str = "PECD1", countries: list[str] | None = None) -> DataFrame:
    """Every allowed new technology in every modelled region.

    The technology list comes from the fixed-size catalogue and is broadcast;
    regions stream past it.
    """
    t = Tables(spark, base)
    techs = (t.tech_params.filter((F.col("source") == "catalogue") & (F.col("cat_year") == year)
                                  & (F.col("technology") != "battery-storage"))
             .select("technology").distinct())
    regions = t.areas.filter(F.col("level") == level)
    if countries is not None:
        regions = regions.filter(F.col("country").isin(*countries))
    return (regions.select("area_id")
            .join(F.broadcast(techs), how="cross")
            .select("technology", "area_id"))


# ------------------------------------------------------------ result SQL

_TYPED_CATALOGUE_SQL = r"""
raw AS (SELECT *, row_number() OVER () AS ord FROM tech_params),
typed AS (
  SELECT source, cat_year, technology, parameter, unit, currency_year, ord,
    CASE WHEN regexp_full_match(trim(replace(trim(value_text), ',', '')),
                                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(replace(trim(value_text), ',', '')) AS DOUBLE) END AS num
  FROM raw
),
catalogue AS (
  SELECT source, cat_year, technology, parameter,
    arg_max_null(CASE WHEN source = 'catalogue' AND num = 0 THEN NULL ELSE num END, ord) AS value,
    arg_max_null(unit, ord) AS unit, arg_max_null(currency_year, ord) AS currency_year
  FROM typed GROUP BY ALL
)"""

CATALOGUE_LOAD_SQL = "WITH " + _TYPED_CATALOGUE_SQL + "\nSELECT * FROM catalogue"

CATALOGUE_GAPS_SQL = r"""
WITH cat AS (SELECT DISTINCT technology, cat_year FROM tech_params
             WHERE source = 'catalogue' AND cat_year IS NOT NULL),
years AS (SELECT DISTINCT cat_year AS y FROM cat),
present AS (SELECT technology, list_sort(list(cat_year)) AS present_years FROM cat GROUP BY 1)
SELECT p.technology, y.y AS missing_year, p.present_years
FROM present p, years y
WHERE NOT EXISTS (SELECT 1 FROM cat c WHERE c.technology = p.technology AND c.cat_year = y.y)"""

NULL_PARAMETER_VALUES_SQL = "WITH " + _TYPED_CATALOGUE_SQL + r"""
SELECT technology, parameter,
  list_sort(list(cat_year) FILTER (WHERE value IS NULL)) AS null_years,
  CAST(count(DISTINCT cat_year) AS INTEGER) AS n_years
FROM catalogue WHERE source = 'catalogue' AND cat_year IS NOT NULL GROUP BY ALL
HAVING count(*) FILTER (WHERE value IS NULL) > 0"""

TECHNOLOGY_CLASSES_SQL = r"""
SELECT DISTINCT technology, contains(technology, '+CC') AS capture,
  contains(technology, 'wind-off') AS offshore,
  NOT contains(technology, 'existing') AND NOT contains(technology, 'reference') AS investable
FROM tech_params"""


def _resolution_sql(parameter: str, modifier: float) -> str:
    return r"""
  per_tech_{p} AS (
    SELECT technology,
      max(CASE WHEN source = 'catalogue' AND cat_year = 2030 THEN value * {m} END) AS c2030,
      max(CASE WHEN source = 'catalogue' AND cat_year = 2040 THEN value * {m} END) AS c2040,
      max(CASE WHEN source = 'catalogue' AND cat_year = 2050 THEN value * {m} END) AS c2050,
      max(CASE WHEN source = 'assumption' THEN value END) AS assumed
    FROM catalogue WHERE parameter = '{p}' GROUP BY 1
  ),
  res_{p} AS (
    SELECT technology, period,
      CASE WHEN c2030 IS NOT NULL AND c2040 IS NOT NULL AND c2050 IS NOT NULL
           THEN CASE period WHEN 2030 THEN c2030 WHEN 2040 THEN c2040 ELSE c2050 END
           ELSE assumed END AS value,
      CASE WHEN c2030 IS NOT NULL AND c2040 IS NOT NULL AND c2050 IS NOT NULL THEN 'catalogue'
           WHEN assumed IS NOT NULL THEN 'assumption' ELSE 'none' END AS source
    FROM per_tech_{p}, (VALUES (2030), (2040), (2050)) v(period)
  )""".format(p=parameter, m=modifier)


PARAMETER_RESOLUTION_SQL = ("WITH " + _TYPED_CATALOGUE_SQL + ","
                            + _resolution_sql("investment_cost", 1000.0)
                            + "\nSELECT * FROM res_investment_cost")

FIXED_COST_FROM_SHARE_SQL = ("WITH " + _TYPED_CATALOGUE_SQL + ","
                             + _resolution_sql("investment_cost", 1000.0) + ","
                             + _resolution_sql("fixed_cost_pct", 1.0) + r"""
SELECT coalesce(i.technology, p.technology) AS technology, coalesce(i.period, p.period) AS period,
  i.value AS investment, p.value AS pct, i.value * p.value / 100 AS fixed_cost
FROM res_investment_cost i FULL JOIN res_fixed_cost_pct p
  ON i.technology = p.technology AND i.period = p.period""")

COLLAPSE_CONSTANT_SQL = "WITH " + _TYPED_CATALOGUE_SQL + r""",
rows AS (SELECT * FROM catalogue WHERE source = 'catalogue' AND cat_year IN (2030, 2040, 2050)),
pairs AS (SELECT technology, parameter, count(value) AS n, min(value) AS lo, max(value) AS hi
          FROM rows GROUP BY ALL)
SELECT technology, parameter, CAST(NULL AS INTEGER) AS period, lo AS value
FROM pairs WHERE n = 3 AND lo = hi AND lo > 0
UNION ALL
SELECT r.technology, r.parameter, r.cat_year AS period, r.value
FROM rows r JOIN pairs p USING (technology, parameter)
WHERE NOT (p.n = 3 AND p.lo = p.hi) AND r.value IS NOT NULL"""

PERIOD_MEAN_RATES_SQL = "WITH " + _TYPED_CATALOGUE_SQL + r"""
SELECT technology, round(avg(value), 3) AS rate, CAST(count(value) AS INTEGER) AS n_years
FROM catalogue WHERE source = 'catalogue' AND parameter = 'efficiency'
GROUP BY 1 HAVING count(value) > 0"""

CAPTURED_CO2_SQL = "WITH " + _TYPED_CATALOGUE_SQL + r""",
techs AS (
  SELECT technology,
    CASE WHEN starts_with(technology, 'OCGT') OR starts_with(technology, 'CCGT')
              OR starts_with(technology, 'SMR') THEN 0.2
         WHEN starts_with(technology, 'coal') THEN 0.37 WHEN starts_with(technology, 'bio') THEN 0.35
         WHEN starts_with(technology, 'waste') THEN 0.13 WHEN starts_with(technology, 'HC') THEN 0.25
    END AS co2_content
  FROM (SELECT DISTINCT technology FROM catalogue WHERE source = 'catalogue' AND contains(technology, '+CC'))
)
SELECT t.technology, v.period, t.co2_content, c.value AS capture_rate,
  round(t.co2_content * c.value, 3) AS captured
FROM techs t CROSS JOIN (VALUES (2030), (2040), (2050)) v(period)
LEFT JOIN catalogue c ON c.source = 'catalogue' AND c.technology = t.technology
  AND c.parameter = 'capture_rate' AND c.cat_year = v.period
WHERE t.co2_content IS NOT NULL"""

CANDIDATE_EXPANSION_SQL = r"""
SELECT t.technology, a.area_id
FROM (SELECT DISTINCT technology FROM tech_params
      WHERE source = 'catalogue' AND cat_year = 2030 AND technology <> 'battery-storage') t,
     (SELECT area_id FROM areas WHERE level = 'PECD1') a"""
