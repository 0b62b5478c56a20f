"""Timestamp text of hourly series files.

Two forms are valid: ``YYYY-MM-DD HH:MM:SS`` (UTC wall clock) and
``YYYY-MM-DDTHH:MM:SS+hh:mm`` / ``-hh:mm`` (local time with an offset).
Anything else, or text that names no real date and time, is invalid.

Parsing uses Spark's strict datetime formatter, which must consume the whole
text and rejects 30 February, month 13, hour 24 and second 60; a cheap
length and separator check picks the form first. Offsets must name a real
zone offset (within +-18:00). The expression is kept small on purpose: it
appears in both the filter and the projection of the ingestion stage, and a
larger one pushes the generated stage code past the JIT's method-size limit. The library runs its
sessions in UTC (see :mod:`wattlake.session`), so instants and wall-clock
times share one TIMESTAMP_NTZ representation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_FORMAT = "yyyy-MM-dd HH:mm:ss"
ZONED_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"
LOCAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _plain(ts_text: Column) -> Column:
    shaped = (F.length(ts_text) == 19) & (F.substring(ts_text, 11, 1) == " ")
    return F.when(shaped, F.try_to_timestamp(ts_text, F.lit(PLAIN_FORMAT)))


def _zoned_instant(ts_text: Column) -> Column:
    shaped = ((F.length(ts_text) == 25) & (F.substring(ts_text, 11, 1) == "T")
              & F.substring(ts_text, 20, 1).isin("+", "-"))
    return F.when(shaped, F.try_to_timestamp(ts_text, F.lit(ZONED_FORMAT)))


def utc_time(ts_text: Column) -> Column:
    """UTC instant of a valid stamp as TIMESTAMP_NTZ; null when invalid."""
    return F.coalesce(_plain(ts_text), _zoned_instant(ts_text)).cast("timestamp_ntz")


def wall_clock(ts_text: Column) -> Column:
    """Wall-clock time of a valid stamp with any offset ignored; null when invalid."""
    local = F.when(_zoned_instant(ts_text).isNotNull(),
                   F.try_to_timestamp(F.substring(ts_text, 1, 19), F.lit(LOCAL_FORMAT)))
    return F.coalesce(_plain(ts_text), local).cast("timestamp_ntz")


def is_valid_stamp(ts_text: Column) -> Column:
    return utc_time(ts_text).isNotNull()
