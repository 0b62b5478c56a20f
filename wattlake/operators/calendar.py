"""The planning model's 8,760-hour calendar and leap-year alignment.

Positions are computed with timestamp arithmetic on each row, so aligning,
stacking and averaging need no join against a calendar table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL_HOURS = 8760
WEEKS_HOURS = 52 * 168
FEB29_START_HOUR = 59 * 24  # hour index of 29 February 00:00 counted from 1 January


def is_leap(year: Column) -> Column:
    return (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))


def year_start(year: Column) -> Column:
    return F.make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def hours_since_new_year(t: Column, year: Column) -> Column:
    return F.timestamp_diff("HOUR", year_start(year), t)


def is_feb29(t: Column) -> Column:
    return (F.month(t) == 2) & (F.dayofmonth(t) == 29)


def calendar_position(t: Column, year: Column) -> Column:
    """Position h (0..8759) of t on the model calendar of ``year``; null off the calendar.

    The calendar skips every hour of 29 February, so in a leap year hours from
    1 March on sit 24 positions earlier than their offset from new year.
    """
    raw = hours_since_new_year(t, year)
    pos = F.when(is_leap(year) & (raw >= FEB29_START_HOUR + 24), raw - 24).otherwise(raw)
    on_hour = (F.minute(t) == 0) & (F.second(t) == 0)
    valid = (F.year(t) == year) & ~is_feb29(t) & on_hour & (pos >= 0) & (pos < MODEL_HOURS)
    return F.when(valid, pos.cast("int"))


def calendar_time(year: Column, h: Column) -> Column:
    """The t at position h of the model calendar of ``year``."""
    shift = F.when(is_leap(year) & (h >= FEB29_START_HOUR), h + 24).otherwise(h)
    return F.timestamp_add("HOUR", shift, year_start(year))


def hour_calendar(years: DataFrame, year_col: str = "year") -> DataFrame:
    """(year, h, t) for h = 0..8759 of every year in ``years``."""
    y = F.col(year_col)
    out = years.select(y.alias("year")).distinct() \
        .select("year", F.explode(F.sequence(F.lit(0), F.lit(MODEL_HOURS - 1))).alias("h"))
    return out.select("year", "h", calendar_time(F.col("year"), F.col("h")).alias("t"))


def align_leap_years(series: DataFrame, t: str = "t", year: str = "weather_year") -> DataFrame:
    """Map a leap weather year onto 365 days.

    Rows dated 31 December are dropped, then rows dated 29 February or later
    move one day later. Other years pass unchanged. Narrow: no shuffle.
    """
    tc, yc = F.col(t), F.col(year)
    leap = is_leap(yc)
    dec31 = (F.month(tc) == 12) & (F.dayofmonth(tc) == 31)
    march1 = F.make_timestamp_ntz(yc, F.lit(3), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    from_feb29 = tc >= F.timestamp_add("DAY", F.lit(-1), march1)
    kept = series.filter(~(leap & dec31))
    return kept.withColumn(t, F.when(leap & from_feb29, F.timestamp_add("DAY", F.lit(1), tc))
                           .otherwise(tc))


def monday_calendar(spark: SparkSession, years: tuple[int, ...]) -> DataFrame:
    """(year, h, t, s): position s, in a profile that starts on a Monday, of each hour of the years.

    Weekdays line up. The profile's 52 weeks are followed by a repeat of its
    last one, for the days of the year that are left.
    """
    rows = hour_calendar(spark.createDataFrame([(y,) for y in years], "year int"))
    weekday = F.weekday(F.make_date("year", F.lit(1), F.lit(1)))
    h = F.when(F.col("h") < WEEKS_HOURS, F.col("h")).otherwise(F.col("h") - 168)
    return rows.withColumn("s", F.pmod(h + 24 * weekday, F.lit(WEEKS_HOURS)).cast("int"))
