"""Inflation factors and commodity prices in 2025 money."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.numbers import round_to
from wattlake.sources.tables import Tables

TARGET_YEAR = 2025
PRICE_PERIODS = (2030, 2040, 2050)


def price_factors(currency_years: DataFrame, price_index: DataFrame,
                  target_year: int = TARGET_YEAR) -> DataFrame:
    """factor(c) = product of (1 + hicp_y / 100) for c < y <= target; 1 from target on.

    Each currency year expands to the (bounded) list of years it needs, joins
    the yearly rates on the year and multiplies them; a missing year gives null.
    """
    need = currency_years.select(
        "currency_year",
        F.explode_outer(F.when(F.col("currency_year") < target_year,
                               F.sequence(F.col("currency_year") + 1, F.lit(target_year))))
        .alias("period_year"))
    rates = price_index.groupBy("period_year").agg(F.first("hicp").alias("hicp"))
    joined = need.join(F.broadcast(rates), "period_year", "left")
    agg = joined.groupBy("currency_year").agg(
        F.product(F.lit(1.0) + F.col("hicp") / 100).alias("p"),
        F.count("period_year").alias("n_needed"), F.count("hicp").alias("n_found"))
    return agg.select("currency_year",
                      F.when(F.col("n_needed") == 0, F.lit(1.0))
                       .when(F.col("n_needed") == F.col("n_found"), F.col("p")).alias("factor"))


def inflation_factors(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    years = (t.tech_params.select("currency_year")
             .union(t.fuel_prices.select("currency_year"))
             .filter(F.col("currency_year").isNotNull()).distinct())
    return price_factors(years, t.price_index)


def _prices_long(fuel: DataFrame) -> DataFrame:
    points = F.array(*[F.struct(F.lit(p).alias("period"), F.col(f"price_{p}").alias("price"))
                       for p in PRICE_PERIODS])
    return fuel.select("commodity", "co2_content", "currency_year",
                       F.inline(points))


def commodity_price_import(spark: SparkSession, base: str) -> DataFrame:
    """Price per commodity and planning period in 2025 money, 1 decimal."""
    t = Tables(spark, base)
    factors = inflation_factors(spark, base)
    prices = _prices_long(t.fuel_prices).filter(F.col("price").isNotNull())
    joined = prices.join(F.broadcast(factors), "currency_year", "left")
    return joined.select("commodity", F.concat(F.lit("y"), F.col("period").cast("string"))
                         .alias("period"),
                         round_to(F.col("price") * F.col("factor"), 1).alias("price"),
                         "co2_content")


def fill_periods(spark: SparkSession, base: str, method: str = "mid") -> DataFrame:
    """Fill a missing 2040 price from 2030 and 2050 ('mid') or from 2030 ('constant')."""
    fuel = Tables(spark, base).fuel_prices
    if method == "mid":
        filled_2040 = (F.col("price_2030") + F.col("price_2050")) / 2
    elif method == "constant":
        filled_2040 = F.col("price_2030")
    else:
        raise ValueError(f"unknown fill method {method!r}")
    fill = F.col("price_2040").isNull() & filled_2040.isNotNull()
    points = F.array(
        F.struct(F.lit(2030).alias("period"), F.col("price_2030").alias("price"),
                 F.lit(False).alias("filled")),
        F.struct(F.lit(2040).alias("period"), F.coalesce(F.col("price_2040"), filled_2040)
                 .alias("price"), fill.alias("filled")),
        F.struct(F.lit(2050).alias("period"), F.col("price_2050").alias("price"),
                 F.lit(False).alias("filled")))
    return fuel.select("commodity", F.inline(points))


# ------------------------------------------------------------ result SQL

_FACTORS_SQL = r"""
cy AS (SELECT DISTINCT currency_year FROM (SELECT currency_year FROM tech_params
       UNION ALL SELECT currency_year FROM fuel_prices) WHERE currency_year IS NOT NULL),
need AS (SELECT currency_year, unnest(range(currency_year + 1, 2026)) AS y FROM cy
         WHERE currency_year < 2025),
factors AS (
  SELECT c.currency_year,
    CASE WHEN c.currency_year >= 2025 THEN 1.0
         WHEN count(p.hicp) = count(n.y) THEN product(1 + p.hicp / 100) END AS factor
  FROM cy c LEFT JOIN need n USING (currency_year)
  LEFT JOIN price_index p ON p.period_year = n.y
  GROUP BY c.currency_year
)"""

INFLATION_FACTORS_SQL = "WITH " + _FACTORS_SQL + "\nSELECT * FROM factors"

COMMODITY_PRICE_IMPORT_SQL = "WITH " + _FACTORS_SQL + r""",
long AS (
  SELECT commodity, co2_content, currency_year, 'y2030' AS period, price_2030 AS price FROM fuel_prices
  UNION ALL SELECT commodity, co2_content, currency_year, 'y2040', price_2040 FROM fuel_prices
  UNION ALL SELECT commodity, co2_content, currency_year, 'y2050', price_2050 FROM fuel_prices
)
SELECT l.commodity, l.period, round(l.price * f.factor, 1) AS price, l.co2_content
FROM long l LEFT JOIN factors f USING (currency_year)
WHERE l.price IS NOT NULL AND NOT isnan(l.price)"""

FILL_PERIODS_SQL = r"""
SELECT commodity, 2030 AS period, price_2030 AS price, false AS filled FROM fuel_prices
UNION ALL
SELECT commodity, 2040, coalesce(price_2040, (price_2030 + price_2050) / 2),
  price_2040 IS NULL AND (price_2030 + price_2050) IS NOT NULL FROM fuel_prices
UNION ALL
SELECT commodity, 2050, price_2050, false FROM fuel_prices"""
