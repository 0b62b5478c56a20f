"""wattlake: Spark jobs that prepare energy-system planning data.

The package turns raw tables of biomass supply workbooks, technology catalogues,
power plants, grid lines, region shapes and hourly weather-year series into clean,
model-ready DataFrames. Every job is a lazy DataFrame plan; nothing is collected
to the driver.

Layout:
    sources    declared schemas and table readers
    functions  column-level helpers (number parsing, rounding, stamps, region codes)
    operators  reusable DataFrame -> DataFrame building blocks
    plans      the jobs, one function per result, each taking (spark, base_dir)
    streaming  Structured Streaming jobs over series deliveries
"""

__all__ = ["session"]
