"""Batch jobs that write results: typed tables, quarantines, exports and snapshots.

Run one with ``python -m wattlake.jobs <job> <tables_dir> <out_dir>``. Each
job writes Parquet (CSV where an export is asked for) under ``out_dir`` and
replaces only what it wrote before.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators.model import VALUE_COLUMNS, value_rows
from wattlake.plans import assembly, biomass, plants, prices, profiles, sectors
from wattlake.sources.tables import Tables
from wattlake.session import build_session


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _csv(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def biomass_cells_job(spark: SparkSession, tables: str, out: str) -> dict[str, str]:
    """Typed workbook cells, and the cells without a number in quarantine."""
    good, bad = biomass.parse_cells(Tables(spark, tables).biomass_cells)
    return {"cells": _write(good, os.path.join(out, "biomass_cells_typed")),
            "quarantine": _write(bad, os.path.join(out, "biomass_cells_quarantine"))}


def biomass_facts_job(spark: SparkSession, tables: str, out: str) -> dict[str, str]:
    """Energy and mass fact tables, the unresolved-cost log and a CSV export of the facts."""
    t = Tables(spark, tables)
    parsed, _ = biomass.parse_cells(t.biomass_cells)
    energy, mass = biomass.fact_tables(parsed, t.biomass_types)
    energy_path = _write(energy, os.path.join(out, "biomass_energy"), ["scenario"])
    facts = spark.read.parquet(energy_path)
    return {
        "energy": energy_path,
        "mass": _write(mass, os.path.join(out, "biomass_mass"), ["scenario"]),
        "unresolved": _write(biomass.unresolved(biomass.cost_fallback(parsed)),
                             os.path.join(out, "biomass_unresolved_costs")),
        "csv": _csv(facts, os.path.join(out, "biomass_energy_csv")),
    }


def supply_rollup_job(spark: SparkSession, tables: str, out: str, **params) -> dict[str, str]:
    """Supply roll-up exported as CSV with a header."""
    rolled = biomass.supply_rollup(spark, tables, **params)
    return {"csv": _csv(rolled, os.path.join(out, "supply_rollup_csv"))}


def biomass_values_job(spark: SparkSession, tables: str, out: str, year: int = 2030) -> dict[str, str]:
    """Country production and cost as model values, one alternative per scenario."""
    rows = biomass.biomass_supply_by_country(spark, tables, year)
    values = (value_rows(rows, "node", [F.lit("bio"), F.col("region")], "production",
                         num=F.col("production_mwh"), alternative=F.col("alternative"))
              .unionByName(value_rows(rows, "node", [F.lit("bio"), F.col("region")], "cost",
                                      num=F.col("cost_eur_mwh"), alternative=F.col("alternative"))))
    path = os.path.join(out, "snapshots")
    assembly.write_snapshot(values, path, "v_1", "biomass")
    return {"snapshot": path}


def commodity_values_job(spark: SparkSession, tables: str, out: str) -> dict[str, str]:
    """Commodity prices (period maps) and CO2 content as model values."""
    path = os.path.join(out, "snapshots")
    assembly.write_snapshot(sectors.commodities(spark, tables).select(*VALUE_COLUMNS), path,
                            "v_1", "commodities")
    return {"snapshot": path}


def transmission_values_job(spark: SparkSession, tables: str, out: str) -> dict[str, str]:
    """High-voltage links and their values written to the model snapshot."""
    path = os.path.join(out, "snapshots")
    assembly.write_snapshot(sectors.transmission(spark, tables).select(*VALUE_COLUMNS), path,
                            "v_1", "transmission")
    return {"snapshot": path}


def plant_register_job(spark: SparkSession, tables: str, out: str) -> dict[str, str]:
    """The clean plant table (declared schema, markers cleaned, one row per plant)."""
    return {"plants": _write(plants.plant_register_load(spark, tables),
                             os.path.join(out, "plants_clean"))}


def series_ingest_job(spark: SparkSession, tables: str, out: str) -> dict[str, str]:
    """Typed series partitioned by kind and weather year, and the quarantined stamps."""
    series, bad = profiles.ingest(Tables(spark, tables).profile_points)
    return {"series": _write(series, os.path.join(out, "series"), ["kind", "weather_year"]),
            "quarantine": _write(bad, os.path.join(out, "series_quarantine"))}


def residual_demand_job(spark: SparkSession, tables: str, out: str,
                        years=profiles.DEFAULT_YEARS) -> dict[str, str]:
    """Invalid-stamp and missing-hour reports for load files, then negative demand values."""
    invalid = profiles.invalid_timestamps(spark, tables).filter(F.col("file_name").startswith("load_"))
    missing = profiles.missing_hours(spark, tables).filter(F.col("file_name").startswith("load_"))
    demand = profiles.residual_demand_import(spark, tables, years)
    values = value_rows(demand, "node", [F.lit("elec"), F.col("country")], "flow_profile",
                        num=F.col("demand"), t=F.col("t"),
                        alternative=F.concat(F.lit("wy"), F.col("weather_year").cast("string")))
    path = os.path.join(out, "snapshots")
    assembly.write_snapshot(values, path, "v_1", "residual_demand")
    return {"invalid": _write(invalid, os.path.join(out, "demand_invalid_stamps")),
            "missing": _write(missing, os.path.join(out, "demand_missing_hours")),
            "snapshot": path}


def price_factors_job(spark: SparkSession, tables: str, out: str) -> dict[str, str]:
    return {"factors": _write(prices.inflation_factors(spark, tables), os.path.join(out, "price_factors"))}


JOBS = {
    "biomass_cells": biomass_cells_job,
    "biomass_facts": biomass_facts_job,
    "supply_rollup": supply_rollup_job,
    "biomass_values": biomass_values_job,
    "commodity_values": commodity_values_job,
    "transmission_values": transmission_values_job,
    "plant_register": plant_register_job,
    "series_ingest": series_ingest_job,
    "residual_demand": residual_demand_job,
    "price_factors": price_factors_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one wattlake batch job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    for name, path in JOBS[args.job](spark, args.tables_dir, args.out_dir).items():
        print(f"{name}: {path}")
    spark.stop()


if __name__ == "__main__":
    main()
