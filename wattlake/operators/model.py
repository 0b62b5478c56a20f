"""Entity-parameter model tables and the operators that build and check them.

A model is two long tables:

``entities(cls STRING, byname ARRAY<STRING>)``
    an entity class and the tuple of element names; a multi-element entity is
    a relationship (e.g. ``node__to_unit`` with (commodity, unit)).
``values(cls, byname, parameter, alternative, kind, period, t, pos, num, txt)``
    one row per value point. ``kind`` is ``float`` or ``str`` for scalars,
    ``period_map`` (keyed by ``period``), ``time_map`` (keyed by ``t``) or
    ``array`` (keyed by ``pos``). Key: (cls, byname, parameter, alternative,
    period, t, pos), compared null-safely.

Scalars, period maps and hourly series share the layout, so mapping,
regridding and rescaling are single joins and aggregations over all of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.session import stored

ENTITY_SCHEMA = T.StructType([T.StructField("cls", T.StringType()),
                              T.StructField("byname", T.ArrayType(T.StringType()))])
VALUE_SCHEMA = T.StructType([
    T.StructField("cls", T.StringType()), T.StructField("byname", T.ArrayType(T.StringType())),
    T.StructField("parameter", T.StringType()), T.StructField("alternative", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("period", T.StringType()),
    T.StructField("t", T.TimestampNTZType()), T.StructField("pos", T.IntegerType()),
    T.StructField("num", T.DoubleType()), T.StructField("txt", T.StringType())])
VALUE_COLUMNS = [f.name for f in VALUE_SCHEMA.fields]
VALUE_KEY = ["cls", "byname", "parameter", "alternative", "period", "t", "pos"]
BASE = "Base"


@dataclass
class Model:
    entities: DataFrame
    values: DataFrame


def empty_model(spark: SparkSession) -> Model:
    return Model(spark.createDataFrame([], ENTITY_SCHEMA), spark.createDataFrame([], VALUE_SCHEMA))


def entity_rows(df: DataFrame, cls: str, elements: list[Column | str]) -> DataFrame:
    """Distinct entities of one class from element columns (rows with a null element skipped)."""
    cols = [F.col(e) if isinstance(e, str) else e for e in elements]
    out = df.select(F.lit(cls).alias("cls"), F.array(*cols).alias("byname"))
    return out.filter(~F.exists("byname", lambda x: x.isNull())).distinct()


def value_rows(df: DataFrame, cls: str, elements: list[Column | str], parameter: str,
               num: Column | None = None, txt: Column | None = None,
               period: Column | None = None, t: Column | None = None, pos: Column | None = None,
               alternative: Column | str = BASE, region: Column | None = None) -> DataFrame:
    """Parameter rows from columns; the kind follows from the index given.

    With ``region`` the rows also carry a ``region`` column (regional values).
    """
    if period is not None:
        kind = "period_map"
    elif t is not None:
        kind = "time_map"
    elif pos is not None:
        kind = "array"
    else:
        kind = "float" if txt is None else "str"
    cols = [F.col(e) if isinstance(e, str) else e for e in elements]
    alt = F.lit(alternative) if isinstance(alternative, str) else alternative
    out = df.select(
        F.lit(cls).alias("cls"), F.array(*cols).alias("byname"), F.lit(parameter).alias("parameter"),
        alt.alias("alternative"), F.lit(kind).alias("kind"),
        (period if period is not None else F.lit(None)).cast("string").alias("period"),
        (t if t is not None else F.lit(None)).cast("timestamp_ntz").alias("t"),
        (pos if pos is not None else F.lit(None)).cast("int").alias("pos"),
        (num if num is not None else F.lit(None)).cast("double").alias("num"),
        (txt if txt is not None else F.lit(None)).cast("string").alias("txt"),
        *([region.cast("string").alias("region")] if region is not None else []))
    keep = F.col("num").isNotNull() if txt is None else F.col("txt").isNotNull()
    return out.filter(keep & ~F.exists("byname", lambda x: x.isNull()))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def model_of(entities: list[DataFrame], values: list[DataFrame]) -> Model:
    return Model(union_all(entities).distinct(), union_all(values))


def flat(values: DataFrame) -> DataFrame:
    """Values with the byname joined by '__' for reports and exports."""
    return values.withColumn("name", F.array_join("byname", "__")).select(
        "cls", "name", *[c for c in VALUE_COLUMNS if c not in ("cls", "byname")])


# ------------------------------------------------------------ encode / decode

DOC_KEY = ["cls", "byname", "parameter", "alternative"]


def encode_values(values: DataFrame) -> DataFrame:
    """One typed document per value: (type, index_type, index_name, data JSON).

    Map and array entries are ordered by their index. A document holds one
    value's points, so its size is bounded by the value's length (at most one
    entry per hour of the modelled weather years).
    """
    entry = F.struct(
        F.coalesce(F.col("period"), F.date_format("t", "yyyy-MM-dd'T'HH:mm:ss"),
                   F.lpad(F.col("pos").cast("string"), 9, "0")).alias("k"),
        F.col("num"), F.col("txt"))
    grouped = values.groupBy(*DOC_KEY, "kind").agg(F.array_sort(F.collect_list(entry)).alias("e"))
    kind = F.col("kind")
    scalar_num = F.to_json(F.array(F.col("e")[0]["num"])).substr(F.lit(2), F.length(
        F.to_json(F.array(F.col("e")[0]["num"]))) - 2)
    scalar_txt = F.to_json(F.array(F.col("e")[0]["txt"])).substr(F.lit(2), F.length(
        F.to_json(F.array(F.col("e")[0]["txt"]))) - 2)
    as_map = F.to_json(F.map_from_entries(F.transform("e", lambda x: F.struct(x["k"], x["num"]))))
    as_array = F.to_json(F.transform("e", lambda x: F.coalesce(x["num"].cast("string"), x["txt"])))
    data = (F.when(kind == "float", scalar_num).when(kind == "str", scalar_txt)
            .when(kind.isin("period_map", "time_map"), as_map).otherwise(as_array))
    doc_type = (F.when(kind.isin("float", "str"), kind).when(kind == "array", "array")
                .otherwise("map"))
    index_type = (F.when(kind == "period_map", "str").when(kind == "time_map", "date_time")
                  .when(kind == "array", F.when(F.col("e")[0]["num"].isNotNull(), "float")
                        .otherwise("str")))
    index_name = F.when(kind == "period_map", "period").when(kind == "time_map", "t")
    return grouped.select(*DOC_KEY, doc_type.alias("type"), index_type.alias("index_type"),
                          index_name.alias("index_name"), data.alias("data"))


def decode_values(docs: DataFrame) -> DataFrame:
    """Inverse of :func:`encode_values`: documents back to long value rows."""
    t = F.col("type")
    scalar = docs.filter(t.isin("float", "str")).select(
        *DOC_KEY, t.alias("kind"), F.lit(None).cast("string").alias("period"),
        F.lit(None).cast("timestamp_ntz").alias("t"), F.lit(None).cast("int").alias("pos"),
        F.when(t == "float", F.col("data").cast("double")).alias("num"),
        F.when(t == "str", F.from_json(F.concat(F.lit("["), F.col("data"), F.lit("]")),
                                       "array<string>")[0]).alias("txt"))
    maps = docs.filter(t == "map").select(
        *DOC_KEY, "index_name", F.explode(F.from_json("data", "map<string,double>")).alias("k", "num"))
    maps = maps.select(
        *DOC_KEY, F.when(F.col("index_name") == "period", "period_map").otherwise("time_map").alias("kind"),
        F.when(F.col("index_name") == "period", F.col("k")).alias("period"),
        F.when(F.col("index_name") == "t", F.to_timestamp_ntz("k")).alias("t"),
        F.lit(None).cast("int").alias("pos"), "num", F.lit(None).cast("string").alias("txt"))
    arrays = docs.filter(t == "array").select(
        *DOC_KEY, "index_type", F.posexplode(F.from_json("data", "array<string>")).alias("pos", "s"))
    arrays = arrays.select(
        *DOC_KEY, F.lit("array").alias("kind"), F.lit(None).cast("string").alias("period"),
        F.lit(None).cast("timestamp_ntz").alias("t"), F.col("pos").cast("int"),
        F.when(F.col("index_type") == "float", F.col("s").cast("double")).alias("num"),
        F.when(F.col("index_type") == "str", F.col("s")).alias("txt"))
    return scalar.unionByName(maps).unionByName(arrays).select(*VALUE_COLUMNS)


# ------------------------------------------------------------ merge and checks

def tag_repeats(models: list[Model]) -> DataFrame:
    """All values of the models with ``copy``: 1 for the first value of a key, counted on for repeats.

    Models come first in the order given; values of one model that share a key
    are ordered by their content. Only values that may share a key are brought
    together and sorted.
    """
    values = union_all([m.values.withColumn("_model", F.lit(i)) for i, m in enumerate(models)])
    single, several = split_repeats(values)
    order = Window.partitionBy(*VALUE_KEY).orderBy("_model", "kind", "num", "txt")
    return single.withColumn("copy", F.lit(1)).unionByName(several.withColumn("copy", F.row_number().over(order))).drop("_model")


def split_repeats(values: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Values whose key is surely their own, and the others: all that share a key, and the few whose key only hashes alike."""
    hashed = values.withColumn("_hash", F.xxhash64(*VALUE_KEY))
    alike = stored(hashed.groupBy("_hash").count().filter("count > 1").select("_hash"))
    return tuple(hashed.join(alike, "_hash", how).drop("_hash") for how in ("left_anti", "left_semi"))


def merge_models(models: list[Model]) -> tuple[Model, DataFrame]:
    """Union models: repeated entities are skipped, repeated values rejected.

    Returns the merged model, with the first value of every key, and the
    rejected values.
    """
    entities = union_all([m.entities for m in models]).distinct()
    tagged = tag_repeats(models)
    return (Model(entities, tagged.filter("copy = 1").select(*VALUE_COLUMNS)),
            tagged.filter("copy > 1"))


def integrity_violations(model: Model, definitions: DataFrame | None = None,
                         alternatives: DataFrame | None = None) -> DataFrame:
    """Rows (check, cls, name, parameter, alternative, detail) for every violation.

    Checks: duplicate value keys; parameters not defined for their class;
    values of unknown entities; unknown alternatives; a value whose points mix
    kinds or index names.
    """
    v = model.values
    name = F.array_join("byname", "__")

    def report(df: DataFrame, check: str, detail: Column) -> DataFrame:
        return df.select(F.lit(check).alias("check"), "cls", name.alias("name"), "parameter",
                         "alternative", detail.cast("string").alias("detail"))

    dup = split_repeats(v)[1].groupBy(*VALUE_KEY).agg(F.count("*").alias("n")).filter(F.col("n") > 1)
    out = [report(dup, "duplicate_key", F.concat(F.lit("copies="), F.col("n")))]
    # The other checks look at whole values, not at their points.
    whole = stored(v.select(*DOC_KEY, "kind").distinct())
    unknown = whole.join(model.entities, ["cls", "byname"], "left_anti").select(*DOC_KEY).distinct()
    out.append(report(unknown, "unknown_entity", F.lit(None)))
    if definitions is not None:
        undefined = whole.join(definitions.select("cls", "parameter"), ["cls", "parameter"], "left_anti") \
            .select("cls", "byname", "parameter", "alternative").distinct()
        out.append(report(undefined, "undefined_parameter", F.lit(None)))
    if alternatives is not None:
        bad_alt = whole.join(alternatives.select("alternative"), "alternative", "left_anti") \
            .select("cls", "byname", "parameter", "alternative").distinct()
        out.append(report(bad_alt, "unknown_alternative", F.lit(None)))
    mixed = whole.groupBy("cls", "byname", "parameter", "alternative").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds")).filter(F.size("kinds") > 1)
    out.append(report(mixed, "inconsistent_index", F.array_join("kinds", ",")))
    return union_all(out)


# ------------------------------------------------------------ mapping rules

def apply_name_pattern(byname: Column, pattern: Column, sep: Column) -> Column:
    """New byname from 1-based slots of the source byname: [[2],[1,2]] on (a, b) gives (b, a<sep>b)."""
    def joined(slot):
        parts = F.transform(slot, lambda i: F.element_at(byname, i))
        return F.aggregate(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), F.element_at(parts, 1),
                           lambda acc, x: F.concat(acc, sep, x))
    return F.transform(pattern, joined)


def map_entities(entities: DataFrame, rules: DataFrame, values: DataFrame | None = None) -> DataFrame:
    """Source entities to target entities by rule.

    ``rules(src_cls, dst_cls, pattern ARRAY<ARRAY<INT>>, sep, when_param, when_value)``;
    with ``when_param`` set, only entities whose Base value of that parameter
    equals ``when_value`` are mapped. The rule table is small and broadcast.
    """
    joined = entities.join(F.broadcast(rules), entities["cls"] == rules["src_cls"])
    if values is not None:
        cond = values.filter(F.col("alternative") == BASE).select(
            F.col("cls").alias("_c"), F.col("byname").alias("_b"), F.col("parameter").alias("_p"),
            F.coalesce(F.col("txt"), F.col("num").cast("string")).alias("_v"))
        joined = joined.join(cond, (F.col("_c") == F.col("cls")) & (F.col("_b") == F.col("byname"))
                             & (F.col("_p") == F.col("when_param")), "left")
        joined = joined.filter(F.col("when_param").isNull() | (F.col("_v") == F.col("when_value")))
    return joined.select(F.col("dst_cls").alias("cls"),
                         apply_name_pattern(F.col("byname"), F.col("pattern"), F.col("sep"))
                         .alias("byname")).distinct()


def regionalize(entities: DataFrame, regions: DataFrame, switches: DataFrame) -> DataFrame:
    """Entity x modelled region, enabled elements suffixed with ``_<region>``.

    ``switches(name, enabled, is_commodity)``: an element without a switch is
    enabled. A disabled commodity stays one global node; any other disabled
    element removes the entity. ``regions(region)`` is the bounded model scope
    and is broadcast.
    """
    elems = entities.select("cls", "byname", F.posexplode("byname").alias("pos", "name"))
    sw = elems.join(F.broadcast(switches), "name", "left")
    enabled = F.coalesce(F.col("enabled"), F.lit(True))
    keep_global = ~enabled & F.coalesce(F.col("is_commodity"), F.lit(False))
    drop = ~enabled & ~F.coalesce(F.col("is_commodity"), F.lit(False))
    per_entity = sw.groupBy("cls", "byname").agg(
        F.array_sort(F.collect_list(F.struct("pos", "name", keep_global.alias("g")))).alias("el"),
        F.max(drop).alias("dropped"))
    crossed = per_entity.filter(~F.col("dropped")).join(F.broadcast(regions), how="cross")
    renamed = F.transform("el", lambda e: F.when(e["g"], e["name"])
                          .otherwise(F.concat(e["name"], F.lit("_"), F.col("region"))))
    return crossed.select("cls", F.col("byname").alias("source_byname"), "region",
                          renamed.alias("byname"))


# ------------------------------------------------------------ regrid and rescale

def regrid_values(values: DataFrame, crosswalk: DataFrame, rules: DataFrame,
                  default_weight: str = "area_km2", default_mode: str = "mean") -> DataFrame:
    """Move regional values to the target resolution; target = sum(w x source).

    ``values`` are value rows plus a ``region`` column (the source region).
    ``crosswalk(source, target, weight_name, w_raw)`` is long over the weight
    columns. ``rules(cls, parameter, weight, mode)`` choose per parameter:

    * ``sum`` (extensive: capacity, potential): each source is split over its
      targets by weight share, so totals are conserved;
    * ``mean`` (intensive: availability, efficiency): each target takes the
      weighted mean of those of its sources that have a value;
    * ``copy``: each target takes the source value unchanged.

    Missing weights count 0; when all of a group's weights are 0 the group
    uses 1/n. Alternatives and index points are kept; all parameters move in
    one join and one aggregation. The crosswalk is small and its windows run
    over it alone.
    """
    ruled = values.join(F.broadcast(rules), ["cls", "parameter"], "left").withColumns({
        "_wname": F.coalesce(F.col("weight"), F.lit(default_weight)),
        "_mode": F.coalesce(F.col("mode"), F.lit(default_mode))})
    w_raw = F.coalesce(F.col("w_raw"), F.lit(0.0))
    by_source = Window.partitionBy("source", "weight_name")
    by_target = Window.partitionBy("target", "weight_name")

    def share(win):
        total = F.sum(w_raw).over(win)
        return F.when(total > 0, w_raw / total).otherwise(1.0 / F.count(F.lit(1)).over(win))
    cw = crosswalk.withColumns({"w_sum": share(by_source), "w_mean": share(by_target)})
    joined = ruled.join(cw, (ruled["region"] == cw["source"])
                        & (ruled["_wname"] == cw["weight_name"]))
    mode = F.col("_mode")
    w = F.when(mode == "copy", F.lit(1.0)).when(mode == "sum", F.col("w_sum")).otherwise(F.col("w_mean"))
    keys = ["cls", "byname", "parameter", "alternative", "kind", "period", "t", "pos"]
    weighed = F.sum(w * F.col("num"))
    present = F.sum(F.when(F.col("num").isNotNull(), w))
    # A flag, unlike the mode's text, lets Spark group by hashing instead of sorting.
    num = F.when(F.bool_and(mode != "mean"), weighed).when(present > 0, weighed / present).otherwise(F.avg("num"))
    return joined.groupBy(*keys, F.col("target").alias("region")).agg(num.alias("num")).withColumn("txt", F.lit(None).cast("string"))


# Parameters scaled when the model runs in GW; costs when also in Meuro.
CAPACITY_PARAMETERS = ("capacity", "existing", "flow_annual", "potential", "limit_mw",
                       "storage_capacity", "ramp_limit_up", "ramp_limit_down", "demand",
                       "flow_scaling")
COST_PARAMETERS = ("investment_cost", "fixed_cost", "variable_cost", "price",
                   "storage_investment_cost", "connection_cost", "tariff")


def rescale(values: DataFrame, energy_unit: str = "MW", money_unit: str = "euro") -> DataFrame:
    """Rescale capacity, flow and cost parameters to GW and Meuro when asked.

    Only MW/euro and GW/Meuro are accepted. With a profile (``flow_profile``)
    on an entity, ``flow_annual`` is scaled if present, else the profile.
    """
    if (energy_unit, money_unit) == ("MW", "euro"):
        return values
    if (energy_unit, money_unit) != ("GW", "Meuro"):
        raise ValueError("units must be MW/euro or GW/Meuro")
    has_annual = values.filter(F.col("parameter") == "flow_annual") \
        .select("cls", "byname").distinct().withColumn("_annual", F.lit(True))
    v = values.join(has_annual, ["cls", "byname"], "left")
    p = F.col("parameter")
    scale = (F.when(p.isin(*CAPACITY_PARAMETERS) | p.isin(*COST_PARAMETERS), F.lit(1e-3))
             .when((p == "flow_profile") & F.col("_annual").isNull(), F.lit(1e-3))
             .otherwise(F.lit(1.0)))
    return v.withColumn("num", F.col("num") * scale).select(*VALUE_COLUMNS)


# ------------------------------------------------------------ selection and edits

def select_values(values: DataFrame, cls: str | None = None, byname: list[str] | None = None,
                  parameter: str | None = None, alternative: str | None = None,
                  keys: DataFrame | None = None) -> DataFrame:
    """Values matching any given class, byname, parameter and alternative.

    ``keys`` (any subset of cls, byname, parameter, alternative columns) keeps
    the values that match one of its rows, as a semi join.
    """
    cond = F.lit(True)
    for col, val in (("cls", cls), ("parameter", parameter), ("alternative", alternative)):
        if val is not None:
            cond = cond & (F.col(col) == val)
    if byname is not None:
        cond = cond & (F.col("byname") == F.array(*[F.lit(b) for b in byname]))
    out = values.filter(cond)
    if keys is not None:
        out = out.join(keys, [c for c in keys.columns if c in DOC_KEY], "left_semi")
    return out


def upsert_values(values: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace whole values (all points of a key) by ``updates``; insert new ones."""
    replaced = updates.select(*DOC_KEY).distinct()
    kept = values.join(replaced, DOC_KEY, "left_anti")
    return kept.unionByName(updates.select(*VALUE_COLUMNS))


def remove_entities(model: Model, names: DataFrame) -> Model:
    """Delete entities named in ``names(name)`` and everything that refers to them.

    An entity is removed when any element of its byname is a removed name,
    which cascades to relationships and to the values of all of them.
    """
    elems = model.entities.select("cls", "byname", F.explode("byname").alias("name"))
    doomed = elems.join(names.select("name").distinct(), "name", "left_semi") \
        .select("cls", "byname").distinct()
    return Model(model.entities.join(doomed, ["cls", "byname"], "left_anti"),
                 model.values.join(doomed, ["cls", "byname"], "left_anti"))


def map_default_values(entities: DataFrame, rules: DataFrame,
                       values: DataFrame | None = None) -> DataFrame:
    """Constant Base values for target entities.

    ``rules(cls, parameter, num, txt, when_param, when_value)``: every entity
    of ``cls`` gets the constant; with ``when_param`` only entities that have
    that parameter (and, with ``when_value``, that Base value).
    """
    joined = entities.join(F.broadcast(rules), "cls")
    if values is not None:
        have = values.filter(F.col("alternative") == BASE).select(
            F.col("cls").alias("_c"), F.col("byname").alias("_b"), F.col("parameter").alias("_p"),
            F.coalesce(F.col("txt"), F.col("num").cast("string")).alias("_v"))
        joined = joined.join(have, (F.col("_c") == F.col("cls")) & (F.col("_b") == F.col("byname"))
                             & (F.col("_p") == F.col("when_param")), "left")
        joined = joined.filter(F.col("when_param").isNull()
                               | (F.col("_p").isNotNull()
                                  & (F.col("when_value").isNull() | (F.col("_v") == F.col("when_value")))))
    return joined.select(
        "cls", "byname", "parameter", F.lit(BASE).alias("alternative"),
        F.when(F.col("txt").isNotNull(), "str").otherwise("float").alias("kind"),
        F.lit(None).cast("string").alias("period"), F.lit(None).cast("timestamp_ntz").alias("t"),
        F.lit(None).cast("int").alias("pos"), "num", "txt").distinct()


def map_fixed_values(values: DataFrame, rules: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """Rename and scale non-regional values, optionally copying them to each region.

    ``rules(src_cls, src_param, dst_cls, dst_param, multiplier)``. Numbers are
    multiplied, strings pass through, alternatives and index points are kept.
    With ``regions(region)`` (the bounded model scope, broadcast) each value
    is copied to every region, with ``_<region>`` appended to its elements.
    """
    joined = values.join(F.broadcast(rules), (values["cls"] == rules["src_cls"])
                         & (values["parameter"] == rules["src_param"]))
    out = joined.select(
        F.col("dst_cls").alias("cls"), "byname", F.col("dst_param").alias("parameter"),
        "alternative", "kind", "period", "t", "pos",
        (F.col("num") * F.coalesce(F.col("multiplier"), F.lit(1.0))).alias("num"), "txt")
    if regions is None:
        return out
    return out.join(F.broadcast(regions), how="cross").withColumn(
        "byname", F.transform("byname", lambda e: F.concat(e, F.lit("_"), F.col("region")))) \
        .select(*VALUE_COLUMNS)


def companion_values(values: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Values implied by others.

    A ``storage_state_fix`` gets ``storage_state_fix_method = fix_start``;
    industrial ``flow_profile`` demand gets ``flow_scaling_method =
    use_profile_directly``; a link without a potential gets
    ``investment_method = not_allowed``.
    """
    def scalar_txt(df, parameter, text):
        return df.select("cls", "byname", F.lit(parameter).alias("parameter"), "alternative",
                         F.lit("str").alias("kind"), F.lit(None).cast("string").alias("period"),
                         F.lit(None).cast("timestamp_ntz").alias("t"), F.lit(None).cast("int").alias("pos"),
                         F.lit(None).cast("double").alias("num"), F.lit(text).alias("txt")).distinct()
    fix = scalar_txt(values.filter(F.col("parameter") == "storage_state_fix"),
                     "storage_state_fix_method", "fix_start")
    direct = scalar_txt(values.filter((F.col("parameter") == "flow_profile")
                                      & (F.col("cls") == "node")),
                        "flow_scaling_method", "use_profile_directly")
    out = fix.unionByName(direct)
    if links is not None:
        with_potential = values.filter((F.col("cls") == "link") & (F.col("parameter") == "potential")
                                       & (F.col("num") > 0)).select("byname").distinct()
        bare = links.select("byname").distinct().join(with_potential, "byname", "left_anti") \
            .select(F.lit("link").alias("cls"), "byname", F.lit(BASE).alias("alternative"))
        out = out.unionByName(scalar_txt(bare, "investment_method", "not_allowed"))
    return out


def add_model_frame(spark: SparkSession, periods: list[tuple[str, str, float]],
                    co2_budget: dict[str, float] | None = None,
                    co2_store_annual: float | None = None, energy_unit: str = "MW") -> Model:
    """Periods, the solve pattern, the per-period CO2 budget and an optional CO2 store.

    ``periods``: (name, start time ISO text, years represented). The CO2
    budget is scaled by 1e-3 in GW models; the CO2 store's capacity is the
    annual sequestration / 1000.
    """
    scale = 1e-3 if energy_unit == "GW" else 1.0
    rows = []
    for name, start, years in periods:
        rows.append(("period", [name], "start_time", BASE, "str", None, None, None, None, start))
        rows.append(("period", [name], "years_represented", BASE, "float", None, None, None,
                     float(years), None))
    for i, (name, _, _) in enumerate(periods):
        rows.append(("solve_pattern", ["solve"], "periods", BASE, "array", None, None, i, None, name))
    for name, budget in (co2_budget or {}).items():
        rows.append(("set", ["co2_budget"], "co2_max_cumulative", BASE, "period_map", name, None, None,
                     budget * scale, None))
    if co2_store_annual is not None:
        rows.append(("node", ["CO2_store"], "storage_capacity", BASE, "float", None, None, None,
                     co2_store_annual / 1000, None))
    values = spark.createDataFrame(rows, VALUE_SCHEMA)
    return Model(values.select("cls", "byname").distinct(), values)
