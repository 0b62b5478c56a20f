"""Region-code helpers.

Codes: 2 letters = country (NUTS0 / PECD1), 3 = NUTS1, 4 = NUTS2, 5 = NUTS3,
``<CC>OFF<n>`` = offshore. The first two characters are always the country.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-letter codes that stand for a country's only NUTS2 region in the supply
# workbooks, and the suffix that turns them into that NUTS2 code.
SINGLE_REGION_SUFFIX = {"ME": "11", "RS": "11", "UA": "11", "AL": "11", "BA": "11",
                        "MK": "00", "XK": "00"}

# Code used in a workbook for a territory given only as a country.
COUNTRY_ONLY = "-"


def greek_to_el(code: Column) -> Column:
    """Greece appears as both 'EL' and 'GR'; normalise a leading 'GR' to 'EL'."""
    return F.when(code.startswith("GR"), F.concat(F.lit("EL"), code.substr(F.lit(3), F.length(code)))) \
        .otherwise(code)


def el_to_gr(code: Column) -> Column:
    """Planning-model spelling of Greece: 'EL' written 'GR'."""
    return F.when(code == "EL", F.lit("GR")).otherwise(code)


def workbook_country(workbook: Column) -> Column:
    """CC of a workbook named 'supply_<CC>.xlsx', else null."""
    cc = F.regexp_extract(workbook, r"^supply_([A-Za-z]{2})\.xlsx$", 1)
    return F.when(cc != "", cc)


def repair_code(code: Column) -> Column:
    """Standard NUTS code of a workbook region code; null for '-'."""
    fixed = greek_to_el(code)
    for cc, suffix in SINGLE_REGION_SUFFIX.items():
        fixed = F.when(code == cc, F.lit(cc + suffix)).otherwise(fixed)
    return F.when(code == COUNTRY_ONLY, F.lit(None).cast("string")).otherwise(fixed)


def nuts_level(code: Column) -> Column:
    n = F.length(code)
    return (F.when(n == 2, "NUTS0").when(n == 3, "NUTS1").when(n == 4, "NUTS2")
            .when(n == 5, "NUTS3"))
