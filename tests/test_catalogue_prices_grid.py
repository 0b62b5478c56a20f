"""Catalogue, price and grid jobs against their result SQL."""

import pytest

from wattlake.plans import catalogue as c
from wattlake.plans import grid as g
from wattlake.plans import prices as p
from tests.oracle import assert_same

CASES = [
    (c.catalogue_load, c.CATALOGUE_LOAD_SQL),
    (c.catalogue_gaps, c.CATALOGUE_GAPS_SQL),
    (c.null_parameter_values, c.NULL_PARAMETER_VALUES_SQL),
    (c.technology_classes, c.TECHNOLOGY_CLASSES_SQL),
    (c.parameter_resolution, c.PARAMETER_RESOLUTION_SQL),
    (c.fixed_cost_from_share, c.FIXED_COST_FROM_SHARE_SQL),
    (c.collapse_constant, c.COLLAPSE_CONSTANT_SQL),
    (c.period_mean_rates, c.PERIOD_MEAN_RATES_SQL),
    (c.captured_co2, c.CAPTURED_CO2_SQL),
    (c.candidate_expansion, c.CANDIDATE_EXPANSION_SQL),
    (p.inflation_factors, p.INFLATION_FACTORS_SQL),
    (p.commodity_price_import, p.COMMODITY_PRICE_IMPORT_SQL),
    (p.fill_periods, p.FILL_PERIODS_SQL),
    (g.network_nodes, g.NETWORK_NODES_SQL),
    (g.network_build, g.NETWORK_BUILD_SQL),
    (g.network_islands, g.NETWORK_ISLANDS_SQL),
    (g.transmission_import, g.TRANSMISSION_IMPORT_SQL),
    (g.cumulative_h2_potential, g.CUMULATIVE_H2_POTENTIAL_SQL),
    (g.area_scope, g.AREA_SCOPE_SQL),
    (g.area_shape_vertices, g.AREA_SHAPE_VERTICES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, sf001, odd, fn, sql):
    assert_same(fn(spark, sf001), sf001, sql)
    assert_same(fn(spark, odd), odd, sql)
