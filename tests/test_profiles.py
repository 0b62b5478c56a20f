"""Hourly series jobs against their result SQL, plus calendar and quantile laws."""

import pytest
from pyspark.sql import functions as F

from wattlake.plans import profiles as pr
from wattlake.sources.tables import SCHEMAS
from tests.oracle import assert_same

CASES = [
    (pr.profile_file_ingest, pr.PROFILE_FILE_INGEST_SQL),
    (pr.invalid_timestamps, pr.INVALID_TIMESTAMPS_SQL),
    (pr.missing_hours, pr.MISSING_HOURS_SQL),
    (pr.hour_calendar, pr.HOUR_CALENDAR_SQL),
    (pr.weather_year_alignment, pr.WEATHER_YEAR_ALIGNMENT_SQL),
    (pr.annual_capacity_factors, pr.ANNUAL_CAPACITY_FACTORS_SQL),
    (pr.annual_load_peaks, pr.ANNUAL_LOAD_PEAKS_SQL),
    (pr.mean_profile, pr.MEAN_PROFILE_SQL),
    (pr.stack_years, pr.STACK_YEARS_SQL),
    (pr.peak_normalized_profiles, pr.PEAK_NORMALIZED_PROFILES_SQL),
    (pr.total_normalized_profiles, pr.TOTAL_NORMALIZED_PROFILES_SQL),
    (pr.replay_profile, pr.REPLAY_PROFILE_SQL),
    (pr.weekly_to_hourly, pr.WEEKLY_TO_HOURLY_SQL),
    (pr.renewable_availability, pr.RENEWABLE_AVAILABILITY_SQL),
    (pr.profile_regrid, pr.PROFILE_REGRID_SQL),
    (pr.load_disaggregation, pr.LOAD_DISAGGREGATION_SQL),
    (pr.residual_demand_import, pr.RESIDUAL_DEMAND_IMPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_sql(spark, sf0001, odd, fn, sql):
    assert_same(fn(spark, sf0001), sf0001, sql)
    assert_same(fn(spark, odd), odd, sql)


def test_calendar_laws(spark, sf0001):
    cal = pr.hour_calendar(spark, sf0001)
    per_year = {r["year"]: (r["n"], r["n_h"], r["feb29"]) for r in cal.groupBy("year").agg(
        F.count("*").alias("n"), F.count_distinct("t").alias("n_h"),
        F.sum(((F.month("t") == 2) & (F.dayofmonth("t") == 29)).cast("int")).alias("feb29")).collect()}
    assert per_year and all(v == (8760, 8760, 0) for v in per_year.values())


def test_quantile_rank_error(spark, sf0001):
    got = pr.profile_quantiles(spark, sf0001).collect()
    series = pr.profile_file_ingest(spark, sf0001).filter("value is not null")
    import collections
    import math
    values = collections.defaultdict(list)
    for r in series.select("kind", "country", "weather_year", "value").collect():
        values[(r[0], r[1], r[2])].append(r[3])
    assert len(got) == 3 * len(values)
    for r in got:
        vs = sorted(values[(r["kind"], r["country"], r["weather_year"])])
        n = len(vs)
        assert r["n"] == n
        target = math.ceil(r["q"] * n)
        ranks = [i + 1 for i, v in enumerate(vs) if v == r["value"]]
        assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_filters_on_the_time_do_not_parse_stamps_again(spark):
    points = spark.createDataFrame(
        [("pv_2008.csv", "DE000", "DE", "2008-12-30 10:00:00", 0.5, None), ("pv_2008.csv", "DE000", "DE", "2008-12-31 10:00:00", 0.7, None)],
        SCHEMAS["profile_points"])
    series, _ = pr.ingest(points)
    parsers = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("gettimestamp(")
    rows = pr.aligned(series)
    assert [(str(r.t), r.value) for r in rows.collect()] == [("2008-12-31 10:00:00", 0.5)]
    assert parsers(rows) == 2  # one for each form of a stamp
