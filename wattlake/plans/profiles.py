"""Hourly weather-year series: ingestion, checks, alignment, normalisation, regridding.

``profile_points`` holds one row per delivered cell of a keyed series file:
``pv_<year>.csv`` and ``wind-on_<year>.csv`` per NUTS3 area, ``load_<year>.csv``
per country (MW) and ``<CC>_inflow_<year>.csv`` per country. Cells may be
delivered again later with a corrected value.

Scale notes: the table is the largest input. Ingestion is one shuffle on the
cell key (file, area, t); every later job works on the ingested rows with narrow
column arithmetic for calendar positions, and aggregates with partial
(map-side) combining. Per-country groups are skewed (one country holds a tenth
of the rows), so no job groups by country alone without the hour in the key,
except the quantiles, which use a mergeable sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.functions.numbers import round_to
from wattlake.functions.stamps import utc_time, wall_clock
from wattlake.operators.calendar import (MODEL_HOURS, align_leap_years, calendar_position,
                                         calendar_time, hour_calendar as make_calendar, is_leap,
                                         year_start)
from wattlake.sources.tables import Tables

DEFAULT_YEARS = (1995, 2008, 2009)
RENEWABLE_KINDS = ("pv", "wind-on")
WEEK_HOURS = 168
REPLAY_CYCLE = 8736  # 52 weeks of a Monday-first profile


def file_kind(file_name):
    return F.when(file_name.rlike(r"^[A-Za-z]{2}_inflow_[0-9]{4}\.csv$"), F.lit("inflow")) \
        .otherwise(F.split(file_name, "_")[0])


def file_year(file_name):
    return F.regexp_extract(file_name, r"([0-9]{4})", 1).cast("int")


def latest_delivery(df: DataFrame, key: list[str], carry: list[str]) -> DataFrame:
    """Keep, per key, the row with the greatest received_at; ties to the greatest value.

    Null values rank lowest among tied rows. One shuffle on the key.
    """
    best = F.max(F.struct(F.col("received_at"), F.col("value").isNotNull().alias("_has"),
                          F.col("value"), *[F.col(c) for c in carry])).alias("_best")
    return df.groupBy(*key).agg(best).select(
        *key, "_best.received_at", "_best.value", *[f"_best.{c}" for c in carry])


def ingest(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed series rows (latest delivery per cell) and the quarantined rows.

    Stamps come from a generator: later filters on the time would otherwise be
    pushed below the parsing and parse every stamp again for each mention of it.
    The time leads the key: sorted rows mostly differ in it, and it compares fastest.
    """
    typed = points.select("*", F.explode(F.array(utc_time(F.col("ts_text")))).alias("t"))
    bad = typed.filter(F.col("t").isNull()).drop("t")
    good = latest_delivery(typed.filter(F.col("t").isNotNull()),
                           ["t", "area", "file_name"], ["country"])
    series = good.select(file_kind(F.col("file_name")).alias("kind"),
                         file_year(F.col("file_name")).alias("weather_year"),
                         "area", "country", "t", "value", "received_at")
    return series, bad


def ingested(spark: SparkSession, base: str) -> DataFrame:
    return ingest(Tables(spark, base).profile_points)[0]


def profile_file_ingest(spark: SparkSession, base: str) -> DataFrame:
    return ingested(spark, base)


def invalid_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Series rows whose stamp is not a valid date and time, each row kept."""
    points = Tables(spark, base).profile_points
    return points.filter(wall_clock(F.col("ts_text")).isNull()).select(
        "file_name", "area", "ts_text", "value", "received_at")


def missing_hours(spark: SparkSession, base: str, listed: int = 5) -> DataFrame:
    """Per file and area: expected hours of the weather year, present, missing, first five.

    One window per series over its covered hours, ordered by time: the gap
    before each hour (and after the last) holds the missing hours, so no
    calendar is generated and the table is shuffled once. Each gap offers at
    most ``listed`` candidates; the earliest of those are the earliest missing
    hours. A window partition is one series-year, at most 8,784 distinct hours.
    """
    points = Tables(spark, base).profile_points
    rows = points.select("file_name", "area", file_year(F.col("file_name")).alias("weather_year"),
                         wall_clock(F.col("ts_text")).alias("t"))
    series = rows.select("file_name", "area", "weather_year").distinct()
    wy = F.col("weather_year")
    expected = F.when(is_leap(wy), F.lit(8784)).otherwise(F.lit(8760))
    in_year = (F.year("t") == wy) & (F.minute("t") == 0) & (F.second("t") == 0)
    hour = F.expr("INTERVAL 1 HOUR")
    w = Window.partitionBy("file_name", "area", "weather_year").orderBy("t")
    covered = rows.filter(F.col("t").isNotNull() & in_year).withColumn("prev", F.lag("t").over(w))

    def first_of_gap(start, stop):
        last = F.least(stop, F.timestamp_add("HOUR", F.lit(listed - 1), start))
        return F.when(start <= stop, F.sequence(start, last, hour))

    gap_start = F.coalesce(F.timestamp_add("HOUR", F.lit(1), F.col("prev")), year_start(wy))
    gap = first_of_gap(gap_start, F.timestamp_add("HOUR", F.lit(-1), F.col("t")))
    is_new = F.col("prev").isNull() | (F.col("prev") != F.col("t"))
    per_series = covered.groupBy("file_name", "area", "weather_year").agg(
        F.sum(is_new.cast("int")).alias("present"), F.max("t").alias("last"),
        F.flatten(F.collect_list(F.coalesce(gap, F.array().cast("array<timestamp_ntz>")))).alias("gaps"))
    year_end = F.timestamp_add("HOUR", F.lit(-1), year_start(wy + 1))
    tail = F.coalesce(first_of_gap(F.coalesce(F.timestamp_add("HOUR", F.lit(1), F.col("last")),
                                              year_start(wy)), year_end),
                      F.array().cast("array<timestamp_ntz>"))
    out = series.join(per_series, ["file_name", "area", "weather_year"], "left")
    n_present = F.coalesce(F.col("present"), F.lit(0)).cast("int")
    candidates = F.concat(F.coalesce(F.col("gaps"), F.array().cast("array<timestamp_ntz>")), tail)
    return out.select("file_name", "area", "weather_year", expected.alias("expected"),
                      n_present.alias("present"), (expected - n_present).alias("missing"),
                      F.slice(F.array_sort(candidates), 1, listed).alias("first_missing"))


def hour_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Model calendar of every weather year named in the series files."""
    years = Tables(spark, base).profile_points.select(
        file_year(F.col("file_name")).alias("year")).filter(F.col("year").isNotNull())
    return make_calendar(years)


def aligned(series: DataFrame, kinds=RENEWABLE_KINDS, years=DEFAULT_YEARS) -> DataFrame:
    chosen = series.filter(F.col("kind").isin(*kinds) & F.col("weather_year").isin(*years))
    return align_leap_years(chosen).select("kind", "area", "weather_year", "t", "value")


def weather_year_alignment(spark: SparkSession, base: str, years=DEFAULT_YEARS) -> DataFrame:
    return aligned(ingested(spark, base), RENEWABLE_KINDS, years)


def annual_capacity_factors(spark: SparkSession, base: str) -> DataFrame:
    rows = aligned(ingested(spark, base))
    return rows.groupBy("kind", "area", "weather_year").agg(
        F.avg("value").alias("capacity_factor"), F.count("value").alias("n_hours"),
        F.count_if(F.col("value").isNull()).alias("n_null"))


def annual_load_peaks(spark: SparkSession, base: str) -> DataFrame:
    """Peak load per country and weather year, its earliest hour, and the mean."""
    load = ingested(spark, base).filter((F.col("kind") == "load") & F.col("value").isNotNull())
    return load.groupBy("area", "weather_year").agg(
        F.max("value").alias("peak"),
        F.min_by("t", F.struct((-F.col("value")).alias("v"), F.col("t").alias("tt"))).alias("peak_t"),
        F.avg("value").alias("mean"))


def mean_profile(spark: SparkSession, base: str, kind: str = "pv") -> DataFrame:
    """One typical year per area: hour-by-hour mean over weather years."""
    rows = aligned(ingested(spark, base), (kind,)).withColumn(
        "h", calendar_position(F.col("t"), F.col("weather_year")))
    out = rows.filter(F.col("h").isNotNull()).groupBy("area", "h").agg(
        F.avg("value").alias("value"), F.count("value").cast("int").alias("n_years"))
    return out.filter(F.col("n_years") > 0).select("area", "h", round_to(F.col("value"), 3)
                                                   .alias("value"), "n_years")


def stack_years(spark: SparkSession, base: str, kind: str = "wind-on") -> DataFrame:
    """First 8,760 rows of each weather year, relabelled by position on the calendar.

    Window partitions are one series-year each, so at most 8,784 rows.
    """
    rows = ingested(spark, base).filter(F.col("kind") == kind)
    w = Window.partitionBy("area", "weather_year").orderBy("t")
    ranked = rows.withColumn("h", (F.row_number().over(w) - 1).cast("int")) \
        .filter(F.col("h") < MODEL_HOURS)
    return ranked.select("area", "weather_year", "h",
                         calendar_time(F.col("weather_year"), F.col("h")).alias("t_label"),
                         "value")


def peak_normalized_profiles(spark: SparkSession, base: str, years=None) -> DataFrame:
    """River inflow divided by its all-years peak; the peak becomes the capacity."""
    inflow = ingested(spark, base).filter(F.col("kind") == "inflow")
    peaks = inflow.groupBy("area").agg(F.max("value").alias("capacity")) \
        .filter(F.col("capacity").isNotNull() & (F.col("capacity") != 0))
    rows = inflow.filter(F.col("value").isNotNull())
    if years is not None:
        rows = rows.filter(F.col("weather_year").isin(*years))
    return rows.join(peaks, "area").select(
        "area", "weather_year", "t", round_to(F.col("value") / F.col("capacity"), 3).alias("value_pu"),
        "capacity")


def total_normalized_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Load shape of the latest weather year summing to 1,000, with its annual scale."""
    load = ingested(spark, base).filter(F.col("kind") == "load")
    last = load.groupBy("area").agg(F.max("weather_year").alias("weather_year"))
    rows = load.join(last, ["area", "weather_year"]).filter(F.col("value").isNotNull())
    annual = rows.groupBy("area").agg(F.sum("value").alias("annual")) \
        .filter(F.col("annual") != 0)
    return rows.join(annual, "area").select(
        "area", "t", (F.col("value") * 1000 / F.col("annual")).alias("shape"),
        (F.col("annual") / 1000).alias("annual_scale"))


def replay_profile(spark: SparkSession, base: str, years=(2030, 2040, 2050),
                   source_year: int = 2009) -> DataFrame:
    """Lay a Monday-first weekly-cycle profile on planning years so weekdays line up."""
    load = ingested(spark, base).filter((F.col("kind") == "load")
                                        & (F.col("weather_year") == source_year))
    pos = calendar_position(F.col("t"), F.col("weather_year"))
    profile = load.select("area", pos.alias("s"), "value") \
        .filter(F.col("s").isNotNull() & (F.col("s") < REPLAY_CYCLE))
    areas = load.select("area").distinct()
    grid = areas.select("area", F.explode(F.array(*[F.lit(y) for y in years])).alias("year")) \
        .select("area", "year", F.explode(F.sequence(F.lit(0), F.lit(MODEL_HOURS - 1))).alias("h"))
    w = F.weekday(F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    s = F.when(F.col("h") < REPLAY_CYCLE, F.pmod(F.col("h") + 24 * w, F.lit(REPLAY_CYCLE))) \
        .otherwise(F.pmod(F.col("h") - WEEK_HOURS + 24 * w, F.lit(REPLAY_CYCLE)))
    return grid.withColumn("s", s.cast("int")).join(profile, ["area", "s"], "left") \
        .select("area", "year", "h", "s", "value")


def weekly_to_hourly(spark: SparkSession, base: str, last_divisor: float = 24.0) -> DataFrame:
    """Weekly load totals, averaged over weather years, spread evenly over each week's hours."""
    load = ingested(spark, base).filter(F.col("kind") == "load")
    pos = calendar_position(F.col("t"), F.col("weather_year"))
    weekly = (load.withColumn("k", F.floor(pos / WEEK_HOURS).cast("int"))
              .filter(F.col("k").isNotNull())
              .groupBy("area", "weather_year", "k").agg(F.sum("value").alias("total"))
              .groupBy("area", "k").agg(F.avg("total").alias("mean_total")))
    grid = load.select("area").distinct().select(
        "area", F.explode(F.sequence(F.lit(0), F.lit(MODEL_HOURS - 1))).alias("h")) \
        .withColumn("k", F.floor(F.col("h") / WEEK_HOURS).cast("int"))
    divisor = F.when(F.col("k") < 52, F.lit(float(WEEK_HOURS))).otherwise(F.lit(float(last_divisor)))
    return grid.join(weekly, ["area", "k"], "left").select(
        "area", "h", round_to(F.col("mean_total") / divisor, 3).alias("value"))


def renewable_availability(spark: SparkSession, base: str) -> DataFrame:
    """Hourly availability of wind and solar for areas with an installable potential."""
    links = Tables(spark, base).area_links
    eligible = links.filter(F.col("potential") > 0).select(F.col("source").alias("area")).distinct()
    rows = aligned(ingested(spark, base)).filter(F.col("value").isNotNull())
    return rows.join(eligible, "area", "left_semi").select(
        "kind", "area", "weather_year", "t", round_to(F.col("value"), 3).alias("availability"))


def crosswalk_weights(links: DataFrame, from_level: str, to_level: str, weight: str,
                      group_by: str) -> DataFrame:
    """(source, target, w): w = weight / total weight of the group, else 1 / n.

    ``group_by`` is the side whose weights must sum to 1 ('target' for
    averaging sources into a target, 'source' for splitting a source onto
    targets). Repeated crosswalk rows count once.
    """
    rows = links.filter((F.col("from_level") == from_level) & (F.col("to_level") == to_level)) \
        .select("source", "target", F.col(weight).alias("wt")).distinct()
    g = Window.partitionBy(group_by)
    total = F.sum(F.coalesce(F.col("wt"), F.lit(0.0))).over(g)
    n = F.count(F.lit(1)).over(g)
    w = F.when(total > 0, F.coalesce(F.col("wt"), F.lit(0.0)) / total).otherwise(1.0 / n)
    return rows.select("source", "target", w.alias("w"))


def profile_regrid(spark: SparkSession, base: str, weight: str = "area_km2") -> DataFrame:
    """NUTS3 wind and solar profiles to country level as weighted means per hour."""
    links = Tables(spark, base).area_links
    weights = crosswalk_weights(links, "NUTS3", "PECD1", weight, "target")
    rows = aligned(ingested(spark, base)).filter(F.col("value").isNotNull())
    joined = rows.join(weights, rows["area"] == weights["source"])
    return joined.groupBy("kind", "target", "weather_year", "t").agg(
        F.sum(F.col("w") * F.col("value")).alias("value"))


def load_disaggregation(spark: SparkSession, base: str) -> DataFrame:
    """Hourly country load split onto NUTS2 regions in proportion to population."""
    links = Tables(spark, base).area_links
    weights = crosswalk_weights(links, "PECD1", "NUTS2", "population", "source")
    load = ingested(spark, base).filter(F.col("kind") == "load")
    joined = load.join(weights, load["area"] == weights["source"])
    return joined.select("source", "target", "weather_year", "t",
                         (F.col("w") * F.col("value")).alias("value"))


def residual_demand(series: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    load = series.filter((F.col("kind") == "load") & F.col("weather_year").isin(*years))
    rows = align_leap_years(load).filter(F.col("value").isNotNull())
    return rows.select(F.col("area").alias("country"), "weather_year", "t",
                       (round_to(-F.col("value"), 1) + F.lit(0.0)).alias("demand"))


def residual_demand_import(spark: SparkSession, base: str, years=DEFAULT_YEARS) -> DataFrame:
    """Hourly residual load per country as negative demand, leap years aligned."""
    return residual_demand(ingested(spark, base), years)


def profile_quantiles(spark: SparkSession, base: str, qs=(0.5, 0.9, 0.99),
                      accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per kind, country and weather year (mergeable sketch)."""
    rows = ingested(spark, base).filter(F.col("value").isNotNull())
    agg = rows.groupBy("kind", "country", "weather_year").agg(
        F.percentile_approx("value", list(qs), accuracy).alias("_v"), F.count("value").alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))
    return agg.select("kind", "country", "weather_year", "n", F.inline(pairs)) \
        .select("kind", "country", "weather_year", "q", "value", "n")


# ------------------------------------------------------------ result SQL

_PLAIN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_ZONED = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{2}:[0-9]{2}"

_WALL_SQL = (r"CASE WHEN regexp_full_match(ts_text, '" + _PLAIN + r"') "
             r"THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S') "
             r"WHEN regexp_full_match(ts_text, '" + _ZONED + r"') "
             r"THEN try_strptime(substring(ts_text, 1, 19), '%Y-%m-%dT%H:%M:%S') END")

_OFFSET_SQL = (r"CASE WHEN regexp_full_match(ts_text, '" + _ZONED + r"') THEN "
               r"(CASE WHEN substring(ts_text, 20, 1) = '-' THEN -1 ELSE 1 END) * "
               r"(CAST(substring(ts_text, 21, 2) AS INTEGER) * 60 + CAST(substring(ts_text, 24, 2) AS INTEGER)) "
               r"ELSE 0 END")

_INGEST_SQL = r"""
typed AS (
  SELECT *, """ + _WALL_SQL + r""" - to_minutes(CAST(""" + _OFFSET_SQL + r""" AS BIGINT)) AS t
  FROM profile_points
),
latest AS (
  SELECT file_name, area, t,
    arg_max_null(value, (epoch_us(received_at), value IS NOT NULL, coalesce(value, 0))) AS value,
    arg_max_null(country, (epoch_us(received_at), value IS NOT NULL, coalesce(value, 0))) AS country,
    max(received_at) AS received_at
  FROM typed WHERE t IS NOT NULL GROUP BY ALL
),
series AS (
  SELECT CASE WHEN regexp_full_match(file_name, '[A-Za-z]{2}_inflow_[0-9]{4}\.csv') THEN 'inflow'
              ELSE split_part(file_name, '_', 1) END AS kind,
    CAST(regexp_extract(file_name, '([0-9]{4})', 1) AS INTEGER) AS weather_year,
    area, country, t, value, received_at
  FROM latest
)"""

PROFILE_FILE_INGEST_SQL = "WITH " + _INGEST_SQL + "\nSELECT * FROM series"

INVALID_TIMESTAMPS_SQL = r"""
SELECT file_name, area, ts_text, value, received_at FROM profile_points
WHERE (""" + _WALL_SQL + r""") IS NULL"""

_LEAP = "({y} % 4 = 0 AND ({y} % 100 <> 0 OR {y} % 400 = 0))"

_ALIGNED_SQL = r"""
aligned AS (
  SELECT kind, area, weather_year,
    CASE WHEN """ + _LEAP.format(y="weather_year") + r""" AND t >= make_timestamp(weather_year, 3, 1, 0, 0, 0) - INTERVAL 1 DAY
         THEN t + INTERVAL 1 DAY ELSE t END AS t, value
  FROM series
  WHERE kind IN ('pv', 'wind-on') AND weather_year IN (1995, 2008, 2009)
    AND NOT (""" + _LEAP.format(y="weather_year") + r""" AND month(t) = 12 AND day(t) = 31)
)"""

WEATHER_YEAR_ALIGNMENT_SQL = "WITH " + _INGEST_SQL + "," + _ALIGNED_SQL + "\nSELECT * FROM aligned"

ANNUAL_CAPACITY_FACTORS_SQL = "WITH " + _INGEST_SQL + "," + _ALIGNED_SQL + r"""
SELECT kind, area, weather_year, avg(value) AS capacity_factor, count(value) AS n_hours,
  count(*) FILTER (WHERE value IS NULL) AS n_null
FROM aligned GROUP BY ALL"""

ANNUAL_LOAD_PEAKS_SQL = "WITH " + _INGEST_SQL + r"""
SELECT area, weather_year, max(value) AS peak, arg_min(t, (-value, t)) AS peak_t, avg(value) AS mean
FROM series WHERE kind = 'load' AND value IS NOT NULL GROUP BY ALL"""

_POS_SQL = ("CASE WHEN year(t) = weather_year AND NOT (month(t) = 2 AND day(t) = 29) AND minute(t) = 0 "
            "AND second(t) = 0 THEN CAST(date_diff('hour', make_timestamp(weather_year, 1, 1, 0, 0, 0), t) "
            "- CASE WHEN " + _LEAP.format(y="weather_year") + " AND t >= make_timestamp(weather_year, 3, 1, 0, 0, 0) "
            "THEN 24 ELSE 0 END AS INTEGER) END")

MEAN_PROFILE_SQL = "WITH " + _INGEST_SQL + "," + _ALIGNED_SQL + r""",
pos AS (SELECT area, """ + _POS_SQL + r""" AS h, value FROM aligned WHERE kind = 'pv')
SELECT area, h, round(avg(value), 3) AS value, CAST(count(value) AS INTEGER) AS n_years
FROM pos WHERE h IS NOT NULL GROUP BY ALL HAVING count(value) > 0"""

_CAL_T = ("make_timestamp({y}, 1, 1, 0, 0, 0) + to_hours(CAST(CASE WHEN " + _LEAP.format(y="{y}")
          + " AND {h} >= 1416 THEN {h} + 24 ELSE {h} END AS BIGINT))")

STACK_YEARS_SQL = "WITH " + _INGEST_SQL + r""",
ranked AS (SELECT area, weather_year, CAST(row_number() OVER (PARTITION BY area, weather_year ORDER BY t) - 1 AS INTEGER) AS h, value
           FROM series WHERE kind = 'wind-on')
SELECT area, weather_year, h, """ + _CAL_T.format(y="weather_year", h="h") + r""" AS t_label, value
FROM ranked WHERE h < 8760"""

HOUR_CALENDAR_SQL = r"""
WITH years AS (SELECT DISTINCT CAST(regexp_extract(file_name, '([0-9]{4})', 1) AS INTEGER) AS year FROM profile_points),
hours AS (SELECT year, CAST(unnest(range(0, 8760)) AS INTEGER) AS h FROM years WHERE year IS NOT NULL)
SELECT year, h, """ + _CAL_T.format(y="year", h="h") + r""" AS t FROM hours"""

MISSING_HOURS_SQL = r"""
WITH rows AS (
  SELECT file_name, area, CAST(regexp_extract(file_name, '([0-9]{4})', 1) AS INTEGER) AS weather_year,
    """ + _WALL_SQL + r""" AS t FROM profile_points),
series AS (SELECT DISTINCT file_name, area, weather_year FROM rows),
covered AS (SELECT DISTINCT file_name, area, weather_year, t FROM rows
            WHERE t IS NOT NULL AND year(t) = weather_year AND minute(t) = 0 AND second(t) = 0),
expected AS (
  SELECT file_name, area, weather_year,
    make_timestamp(weather_year, 1, 1, 0, 0, 0) + to_hours(unnest(range(0, CASE WHEN """ + _LEAP.format(y="weather_year") + r""" THEN 8784 ELSE 8760 END))) AS t
  FROM series),
absent AS (SELECT * FROM expected e WHERE NOT EXISTS (
  SELECT 1 FROM covered c WHERE c.file_name = e.file_name AND c.area = e.area AND c.t = e.t)),
firsts AS (SELECT file_name, area, (list_sort(list(t)))[1:5] AS first_missing FROM absent GROUP BY ALL),
present AS (SELECT file_name, area, count(*) AS present FROM covered GROUP BY ALL)
SELECT s.file_name, s.area, s.weather_year,
  CASE WHEN """ + _LEAP.format(y="s.weather_year") + r""" THEN 8784 ELSE 8760 END AS expected,
  CAST(coalesce(p.present, 0) AS INTEGER) AS present,
  CAST(expected - coalesce(p.present, 0) AS INTEGER) AS missing,
  coalesce(f.first_missing, []) AS first_missing
FROM series s LEFT JOIN present p USING (file_name, area) LEFT JOIN firsts f USING (file_name, area)"""

PEAK_NORMALIZED_PROFILES_SQL = "WITH " + _INGEST_SQL + r""",
inflow AS (SELECT * FROM series WHERE kind = 'inflow'),
peaks AS (SELECT area, max(value) AS capacity FROM inflow GROUP BY 1 HAVING max(value) IS NOT NULL AND max(value) <> 0)
SELECT i.area, i.weather_year, i.t, round(i.value / p.capacity, 3) AS value_pu, p.capacity
FROM inflow i JOIN peaks p USING (area) WHERE i.value IS NOT NULL"""

TOTAL_NORMALIZED_PROFILES_SQL = "WITH " + _INGEST_SQL + r""",
load AS (SELECT * FROM series WHERE kind = 'load'),
last AS (SELECT area, max(weather_year) AS weather_year FROM load GROUP BY 1),
rows AS (SELECT l.* FROM load l JOIN last USING (area, weather_year) WHERE l.value IS NOT NULL),
annual AS (SELECT area, sum(value) AS annual FROM rows GROUP BY 1 HAVING sum(value) <> 0)
SELECT r.area, r.t, r.value * 1000 / a.annual AS shape, a.annual / 1000 AS annual_scale
FROM rows r JOIN annual a USING (area)"""

REPLAY_PROFILE_SQL = "WITH " + _INGEST_SQL + r""",
load AS (SELECT * FROM series WHERE kind = 'load' AND weather_year = 2009),
profile AS (SELECT area, """ + _POS_SQL + r""" AS s, value FROM load),
grid AS (SELECT area, year, CAST(unnest(range(0, 8760)) AS INTEGER) AS h
         FROM (SELECT DISTINCT area FROM load), (VALUES (2030), (2040), (2050)) v(year)),
g2 AS (SELECT area, year, h, CAST(CASE WHEN h < 8736 THEN (h + 24 * (isodow(make_date(year, 1, 1)) - 1)) % 8736
              ELSE (h - 168 + 24 * (isodow(make_date(year, 1, 1)) - 1) + 8736) % 8736 END AS INTEGER) AS s FROM grid)
SELECT g.area, g.year, g.h, g.s, p.value
FROM g2 g LEFT JOIN profile p ON p.area = g.area AND p.s = g.s AND p.s < 8736"""

WEEKLY_TO_HOURLY_SQL = "WITH " + _INGEST_SQL + r""",
load AS (SELECT area, weather_year, """ + _POS_SQL + r""" AS h, value FROM series WHERE kind = 'load'),
weekly AS (SELECT area, k, avg(total) AS mean_total FROM (
  SELECT area, weather_year, h // 168 AS k, sum(value) AS total FROM load WHERE h IS NOT NULL GROUP BY ALL)
  GROUP BY ALL),
grid AS (SELECT area, CAST(unnest(range(0, 8760)) AS INTEGER) AS h FROM (SELECT DISTINCT area FROM load))
SELECT g.area, g.h, round(w.mean_total / CASE WHEN g.h // 168 < 52 THEN 168.0 ELSE 24.0 END, 3) AS value
FROM grid g LEFT JOIN weekly w ON w.area = g.area AND w.k = g.h // 168"""

RENEWABLE_AVAILABILITY_SQL = "WITH " + _INGEST_SQL + "," + _ALIGNED_SQL + r"""
SELECT kind, area, weather_year, t, round(value, 3) AS availability FROM aligned
WHERE value IS NOT NULL AND area IN (SELECT source FROM area_links WHERE potential > 0)"""

_WEIGHTS_SQL = r"""
{name} AS (
  SELECT source, target,
    CASE WHEN sum(coalesce(wt, 0)) OVER (PARTITION BY {grp}) > 0
         THEN coalesce(wt, 0) / sum(coalesce(wt, 0)) OVER (PARTITION BY {grp})
         ELSE 1.0 / count(*) OVER (PARTITION BY {grp}) END AS w
  FROM (SELECT DISTINCT source, target, {col} AS wt FROM area_links
        WHERE from_level = '{fl}' AND to_level = '{tl}')
)"""

PROFILE_REGRID_SQL = ("WITH " + _INGEST_SQL + "," + _ALIGNED_SQL + ","
                      + _WEIGHTS_SQL.format(name="weights", grp="target", col="area_km2",
                                            fl="NUTS3", tl="PECD1") + r"""
SELECT a.kind, w.target, a.weather_year, a.t, sum(w.w * a.value) AS value
FROM aligned a JOIN weights w ON w.source = a.area WHERE a.value IS NOT NULL GROUP BY ALL""")

LOAD_DISAGGREGATION_SQL = ("WITH " + _INGEST_SQL + ","
                           + _WEIGHTS_SQL.format(name="weights", grp="source", col="population",
                                                 fl="PECD1", tl="NUTS2") + r"""
SELECT w.source, w.target, s.weather_year, s.t, w.w * s.value AS value
FROM series s JOIN weights w ON w.source = s.area WHERE s.kind = 'load'""")

RESIDUAL_DEMAND_IMPORT_SQL = "WITH " + _INGEST_SQL + r""",
load AS (SELECT * FROM series WHERE kind = 'load' AND weather_year IN (1995, 2008, 2009)
         AND NOT (""" + _LEAP.format(y="weather_year") + r""" AND month(t) = 12 AND day(t) = 31))
SELECT area AS country, weather_year,
  CASE WHEN """ + _LEAP.format(y="weather_year") + r""" AND t >= make_timestamp(weather_year, 3, 1, 0, 0, 0) - INTERVAL 1 DAY
       THEN t + INTERVAL 1 DAY ELSE t END AS t,
  round(-value, 1) + 0.0 AS demand
FROM load WHERE value IS NOT NULL"""
