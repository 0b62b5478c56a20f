"""Declared schemas of the raw input tables and their readers.

Tables are read with an explicit schema (no inference), so a changed file
layout fails loudly and Parquet column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
SHAPE_TYPE = T.ArrayType(T.ArrayType(_POINT))


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

SCHEMAS: dict[str, T.StructType] = {
    "areas": _schema(("area_id", S), ("level", S), ("country", S), ("parent_id", S),
                     ("area_name", S), ("shape_order", I), ("onshore_id", S),
                     ("shape", SHAPE_TYPE)),
    "area_links": _schema(("from_level", S), ("to_level", S), ("source", S), ("target", S),
                          ("area_km2", D), ("population", D), ("potential", D), ("capacity", D)),
    "plants": _schema(("plant_id", L), ("name", S), ("fueltype", S), ("technology", S),
                      ("set_type", S), ("country", S), ("capacity_mw", D), ("efficiency", D),
                      ("date_in", D), ("date_out", D), ("lat", D), ("lon", D)),
    "tech_params": _schema(("source", S), ("cat_year", I), ("technology", S), ("parameter", S),
                           ("value_text", S), ("unit", S), ("currency_year", I)),
    "price_index": _schema(("obs_date", S), ("period_year", I), ("hicp", D)),
    "fuel_prices": _schema(("commodity", S), ("price_2030", D), ("price_2040", D),
                           ("price_2050", D), ("co2_content", D), ("note", S),
                           ("currency_year", I)),
    "biomass_types": _schema(("type_id", I), ("cat_id", I), ("subcat_id", I), ("category", S),
                             ("subcategory", S), ("type_name", S), ("short_name", S),
                             ("cat_aggreg", S), ("ncv_typical", D), ("ncv_min", D),
                             ("ncv_max", D)),
    "biomass_cells": _schema(("workbook", S), ("sheet", S), ("region_code", S),
                             ("type_code", I), ("cell", S)),
    "grid_lines": _schema(("line_id", L), ("carrier", S), ("line_type", S), ("from_node", S),
                          ("to_node", S), ("capacity_mw", D), ("potential_mw", D),
                          ("capex_meur_mw_km", D), ("length_km", D), ("lifetime", I),
                          ("added_2030", D), ("added_2040", D)),
    "profile_points": _schema(("file_name", S), ("area", S), ("country", S), ("ts_text", S),
                              ("value", D), ("received_at", T.TimestampType())),
    "energy_sites": _schema(("site_id", L), ("kind", S), ("region", S), ("technology", S), ("carrier", S),
                            ("unit", S), ("supply_gwh_day", D), ("volume_gwh", D), ("inject_gwh_day", D),
                            ("withdraw_gwh_day", D), ("cost_eur_mwh", D), ("initial_mwh", D), ("storage_mwh", D),
                            ("minimum_mwh", D), ("discharge_mw", D), ("charge_mw", D), ("ramp_1h_mw", D),
                            ("ramp_3h_mw", D), ("efficiency", D), ("inflow_factor", D), ("potential_gw", D),
                            ("existing_2030_gw", D), ("existing_2040_gw", D), ("existing_2050_gw", D),
                            ("stock_2025_mw", D), ("stock_2030_mw", D), ("stock_2040_mw", D), ("stock_2050_mw", D),
                            ("out_2018", D), ("out_2030", D), ("out_2050", D)),
    "country_series": _schema(("series", S), ("weather_year", I), ("hour_no", I), ("country", S), ("value", D)),
    "sector_figures": _schema(("topic", S), ("region", S), ("item", S), ("measure", S), ("scenario", S),
                              ("year", I), ("week_no", I), ("value", D)),
    "industry_routes": _schema(("industry", S), ("measure", S), ("from_node", S), ("to_node", S),
                               ("v2030", D), ("v2040", D), ("v2050", D)),
    "ev_profiles": _schema(("region", S), ("vehicle", S), ("year", I), ("hour_no", I),
                           ("reference_charge_kwh", D), ("charge_power_kw", D)),
    "transport_costs": _schema(("link_id", L), ("kind", S), ("mode", S), ("commodity", S), ("from_region", S),
                               ("to_region", S), ("distance_km", D), ("tariff", D)),
}

# Small look-up tables whose size does not grow with the data; they may be
# broadcast without a size check.
FIXED_TABLES = frozenset({"tech_params", "price_index", "fuel_prices", "biomass_types",
                          "grid_lines"})


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table from ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).plants`` reads ``plants``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
