"""Biomass jobs against their result SQL, on regular and odd-row tables."""

import pytest

from wattlake.plans import biomass as b
from tests.oracle import assert_same

CASES = [
    (b.biomass_cell_parse, b.BIOMASS_CELL_PARSE_SQL),
    (b.region_code_repair, b.REGION_CODE_REPAIR_SQL),
    (b.nuts_parents, b.NUTS_PARENTS_SQL),
    (b.nearest_type_lookup, b.NEAREST_TYPE_LOOKUP_SQL),
    (b.mass_to_energy, b.MASS_TO_ENERGY_SQL),
    (b.biomass_cost_fallback, b.BIOMASS_COST_FALLBACK_SQL),
    (b.unresolved_costs, b.UNRESOLVED_COSTS_SQL),
    (b.biomass_fact_build, b.BIOMASS_FACT_BUILD_SQL),
    (b.biomass_fact_query, b.BIOMASS_FACT_QUERY_SQL),
    (b.biomass_supply_by_country, b.BIOMASS_SUPPLY_BY_COUNTRY_SQL),
    (b.supply_rollup, b.SUPPLY_ROLLUP_SQL),
    (b.supply_map_rows, b.SUPPLY_MAP_ROWS_SQL),
]


@pytest.mark.parametrize("fn,sql", [c for c in CASES if c[1]], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql(spark, sf001, odd, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)
    assert_same(fn(spark, odd), odd, sql)
