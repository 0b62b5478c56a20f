"""Operators on hourly series given as long rows (key columns, t, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.numbers import round_to


def scale_series(series: DataFrame, factors: DataFrame, key: str, factor: str = "factor",
                 value: str = "value") -> DataFrame:
    """Multiply each series by its key's factor; keys without a factor are dropped.

    ``factors`` has one row per key (a small table, broadcast by the planner
    when its size allows).
    """
    return series.join(factors.select(key, factor), key).withColumn(
        value, F.col(value) * F.col(factor)).drop(factor)


def demand_shares(scenarios: DataFrame, keys: list[str], part: str, other: str) -> DataFrame:
    """Mean share of ``part`` in ``part + other`` over the rows of each key.

    Rows whose total is 0 add a share of 0 but still count.
    """
    share = F.coalesce(F.try_divide(F.col(part), F.col(part) + F.col(other)), F.lit(0.0))
    other_share = F.coalesce(F.try_divide(F.col(other), F.col(part) + F.col(other)), F.lit(0.0))
    return scenarios.groupBy(*keys).agg(F.avg(share).alias(f"{part}_share"),
                                        F.avg(other_share).alias(f"{other}_share"))


def blend_profiles(series: DataFrame, shares: DataFrame, keys: list[str], digits: int = 4, by: list[str] = ()) -> DataFrame:
    """Share-weighted sum of several profiles per key and hour.

    ``series(keys..., profile, t, value)`` and ``shares(keys..., profile, share)``;
    the result has one row per (keys..., t), and per columns ``by`` of the series.
    """
    joined = series.join(shares, keys + ["profile"])
    return joined.groupBy(*keys, *by, "t").agg(
        round_to(F.sum(F.col("share") * F.col("value")), digits).alias("value"))
