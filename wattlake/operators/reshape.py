"""Reshaping and table-level operators shared by the sector imports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.functions.numbers import nan_to_null, parse_decimal, round_to

MISSING_MARKERS = ("", "unknown", "not found", "n/a", "nan", "missing", "none")


def unpivot_matrix(df: DataFrame, ids: list[str], name: str = "column",
                   value: str = "value") -> DataFrame:
    """Wide matrix (a column per region, type or year) to long rows; missing cells kept."""
    cols = [c for c in df.columns if c not in ids]
    return df.unpivot(ids, cols, name, value)


def clean_missing(df: DataFrame, text_cols: list[str] = (), number_cols: list[str] = (),
                  markers: tuple[str, ...] = MISSING_MARKERS, fill: float | None = None) -> DataFrame:
    """Missing markers to null in text columns; bad numbers and NaN to null (or ``fill``).

    Text is trimmed and compared without case. Number columns given as text
    are parsed strictly; numeric columns only lose NaN.
    """
    out = df
    for c in text_cols:
        s = F.trim(F.col(c))
        out = out.withColumn(c, F.when(F.lower(s).isin(*markers) | s.isNull(), F.lit(None)).otherwise(s))
    for c in number_cols:
        col = F.col(c)
        num = parse_decimal(col) if dict(df.dtypes)[c] == "string" else nan_to_null(col.cast("double"))
        out = out.withColumn(c, F.coalesce(num, F.lit(fill)) if fill is not None else num)
    return out


def years_to_periods(df: DataFrame, ids: list[str], stems: list[str],
                     years: tuple[int, ...] = (2030, 2040, 2050)) -> DataFrame:
    """Columns ``<stem>_<year>`` to rows (ids..., parameter, period 'y<year>', value)."""
    points = F.array(*[F.struct(F.lit(stem).alias("parameter"), F.lit(f"y{y}").alias("period"),
                                F.col(f"{stem}_{y}").cast("double").alias("value"))
                       for stem in stems for y in years if f"{stem}_{y}" in df.columns])
    return df.select(*ids, F.inline(points))


def pick_one(df: DataFrame, keys: list[str], order: Column | str, last: bool = False) -> DataFrame:
    """First (or last) row per key by an explicit ordinal; one shuffle on the key."""
    order = F.col(order) if isinstance(order, str) else order
    rest = [c for c in df.columns if c not in keys]
    pick = F.max_by if last else F.min_by
    row = pick(F.struct(*[F.col(c) for c in rest]), order).alias("_row")
    return df.groupBy(*keys).agg(row).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def endpoint_set(edges: DataFrame, src: str = "from_node", dst: str = "to_node",
                 keep: list[str] = ()) -> DataFrame:
    """Distinct union of both ends of every edge (with any ``keep`` columns)."""
    return edges.select(*keep, F.explode(F.array(src, dst)).alias("node")).distinct()


def union_sources(frames: dict[str, DataFrame], source_col: str = "source") -> DataFrame:
    """Union by column name, keeping duplicates, tagging each row with its source."""
    tagged = [df.withColumn(source_col, F.lit(name)) for name, df in frames.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def normalize_assumptions(sheet: DataFrame, key: str, cost_parameters: tuple[str, ...] = (),
                          factor: Column | None = None) -> DataFrame:
    """Assumption sheet (a column per parameter) to (key, parameter, value).

    The parameter name is the first word of the header (``capex [EUR/kW]`` ->
    ``capex``); values parse strictly; cost parameters are multiplied by
    ``factor`` (e.g. an inflation factor column).
    """
    long = unpivot_matrix(sheet.select(key, *[F.col(c).cast("string").alias(c)
                                              for c in sheet.columns if c != key]),
                          [key], "header", "text")
    name = F.regexp_extract(F.trim(F.col("header")), r"^(\S+)", 1)
    value = parse_decimal(F.col("text"))
    if factor is not None and cost_parameters:
        value = F.when(name.isin(*cost_parameters), value * factor).otherwise(value)
    return long.select(key, name.alias("parameter"), value.alias("value"))


def fill_ratios(df: DataFrame, capacity: str, levels: list[str], digits: int = 3) -> DataFrame:
    """Storage levels as fractions of the maximum capacity (null when it is 0 or missing)."""
    return df.withColumns({f"{c}_ratio": round_to(F.try_divide(F.col(c), F.col(capacity)), digits)
                           for c in levels})


def mean_over_periods(df: DataFrame, keys: list[str], value: str = "value", invert: bool = False,
                      digits: int = 3) -> DataFrame:
    """One rate per key from per-period rates; with ``invert`` the mean of 1 / rate."""
    x = F.try_divide(F.lit(1.0), F.col(value)) if invert else F.col(value)
    return df.groupBy(*keys).agg(round_to(F.avg(x), digits).alias("rate"),
                                 F.count(x).cast("int").alias("n_periods"))


def keep_active(df: DataFrame, keys: list[str], value: str = "value", rule: str = "positive_total",
                index: str = "period") -> DataFrame:
    """Rows of groups that are active.

    rule ``positive_total``: the group's total is above 0; ``any_nonzero``:
    some row is non-zero; ``all_nonzero``: every ``index`` value has a
    non-zero row. Decided per group with one aggregation and a semi join.
    """
    v = F.coalesce(F.col(value), F.lit(0.0))
    if rule == "positive_total":
        cond = F.sum(v) > 0
    elif rule == "any_nonzero":
        cond = F.bool_or(v != 0)
    elif rule == "all_nonzero":
        cond = F.bool_and(v != 0)
    else:
        raise ValueError(f"unknown rule {rule!r}")
    active = df.groupBy(*keys).agg(cond.alias("_ok")).filter("_ok").drop("_ok")
    return df.join(active, keys, "left_semi")


def screen_routes(routes: DataFrame, demand: DataFrame, balance: DataFrame) -> DataFrame:
    """Keep production routes whose product is needed.

    ``routes(route, input, product)``: a route is kept when its product (other
    than CO2) has non-zero demand, or is a balance commodity that another
    route uses as an input (one hop).
    """
    needed = demand.filter(F.coalesce(F.col("demand"), F.lit(0.0)) != 0).select(
        F.col("commodity").alias("product")).distinct()
    fed = (routes.select(F.col("input").alias("product")).distinct()
           .join(balance.select(F.col("commodity").alias("product")), "product", "left_semi"))
    wanted = needed.union(fed).distinct()
    return routes.filter(F.col("product") != "CO2").join(wanted, "product", "left_semi")


def map_user_values(entities: DataFrame, rules: DataFrame, switches: DataFrame) -> DataFrame:
    """Copy user settings onto target entities, as Base values.

    ``rules(setting, cls, parameter)`` says which setting becomes which
    parameter of which class; ``switches(name, setting, txt)`` holds the
    user's settings per element name. An entity takes the setting of its
    first element.
    """
    first = entities.withColumn("name", F.element_at("byname", 1))
    joined = first.join(F.broadcast(rules), "cls").join(F.broadcast(switches), ["name", "setting"])
    return joined.select("cls", "byname", "parameter", F.lit("Base").alias("alternative"),
                         F.lit("str").alias("kind"), F.lit(None).cast("string").alias("period"),
                         F.lit(None).cast("timestamp_ntz").alias("t"), F.lit(None).cast("int").alias("pos"),
                         F.lit(None).cast("double").alias("num"), F.col("txt"))
