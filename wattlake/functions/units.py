"""Unit conversion factors used when importing sector data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiply a value in the first unit by the factor to get the second unit.
CONVERSIONS = {
    ("GW", "MW"): 1e3,
    ("MEUR", "EUR"): 1e6,
    ("GWh/day", "MW"): 1e3 / 24,
    ("TWh", "MWh"): 1e6,
    ("kt/year", "t/h"): 1000 / 8760,
    ("EUR/year", "EUR/h"): 1 / 8760,
    ("EUR/h", "EUR/year"): 8760.0,
    ("PJ", "MWh"): 277777.78,
    ("GJ", "MWh"): 1 / 3.6,
}

# Energy content of road fuels in kWh per litre (liquids) or per kg (gases).
FUEL_KWH_PER_UNIT = {"gasoline": 9.5, "diesel": 10.0, "H2": 33.3, "CNG": 13.1, "LNG": 13.9,
                     "LPG": 7.08}
# Fuel of each vehicle drive.
FUEL_OF_DRIVE = {"gasoline": "gasoline", "diesel": "diesel", "lpg": "LPG", "hydrogen": "H2", "cng": "CNG", "lng": "LNG"}


def convert(col: Column, from_unit: str, to_unit: str) -> Column:
    """``col`` in ``from_unit`` expressed in ``to_unit``."""
    if from_unit == to_unit:
        return col
    if (from_unit, to_unit) in CONVERSIONS:
        return col * F.lit(CONVERSIONS[(from_unit, to_unit)])
    if (to_unit, from_unit) in CONVERSIONS:
        return col / F.lit(CONVERSIONS[(to_unit, from_unit)])
    raise ValueError(f"no conversion from {from_unit} to {to_unit}")


def fuel_to_kwh(amount: Column, fuel: Column) -> Column:
    """Fuel quantity (litres or kg) to kWh; unknown fuels give null."""
    expr = None
    for name, factor in FUEL_KWH_PER_UNIT.items():
        expr = (F.when(fuel == name, amount * factor) if expr is None
                else expr.when(fuel == name, amount * factor))
    return expr
