"""Rule tables that name, scale and complete model values, so that a setting changes a model without new code.

A rule holds for a parameter of a class, for one name (``exact``), for names
that contain a text (``contains``) or for all (``default``). The first kind wins
over the second and that over the third; of several texts the longest wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.operators.model import BASE

RULE_SCHEMA = ("cls string, parameter string, match string, pattern string, new_parameter string, multiplier double, "
               "num double, txt string, unless string")


def best_rules(names: DataFrame, rules: DataFrame) -> DataFrame:
    """The rule that holds for each name and parameter: names' columns (cls, byname) and the rule's.

    The rule table is a setting of bounded size and is broadcast; names meet it
    once. A rule is compared with the first element of a name.
    """
    name, match = F.col("byname")[0], F.col("match")
    rank = (F.when((match == "exact") & (name == F.col("pattern")), 3).when((match == "contains") & F.contains(name, F.col("pattern")), 2)
            .when(match == "default", 1))
    chosen = F.max(F.struct(rank.alias("rank"), F.length(F.coalesce("pattern", F.lit(""))).alias("length"), F.col("pattern"),
                            *["new_parameter", "multiplier", "num", "txt", "unless"])).alias("rule")
    return (names.select("cls", "byname").distinct().join(F.broadcast(rules), "cls").filter(rank.isNotNull())
            .groupBy("cls", "byname", "parameter").agg(chosen)
            .select("cls", "byname", "parameter", "rule.new_parameter", "rule.multiplier", "rule.num", "rule.txt", "rule.unless"))


def apply_rules(values: DataFrame, rules: DataFrame) -> DataFrame:
    """Regional values (with ``region``) after the rules (see RULE_SCHEMA).

    ``new_parameter`` renames a value and ``multiplier`` scales it. ``num`` or
    ``txt`` is the value of entities that have none of that parameter, in the
    base alternative, unless they have the parameter ``unless``.
    """
    key = ["cls", "byname", "parameter"]
    best = best_rules(values, rules)
    changed = (values.join(best.select(*key, "new_parameter", "multiplier"), key, "left")
               .withColumn("parameter", F.coalesce("new_parameter", "parameter"))
               .withColumn("num", F.col("num") * F.coalesce("multiplier", F.lit(1.0))).select(*values.columns))

    place = F.coalesce("region", F.lit("")).alias("place")
    # What each entity has, by its names before the rules.
    has = values.groupBy("cls", "byname", place).agg(F.first("region").alias("region"), F.collect_set("parameter").alias("has"))
    lacks = ~F.array_contains("has", F.col("parameter")) & ~F.coalesce(F.array_contains("has", F.col("unless")), F.lit(False))
    added = has.join(best.filter("num IS NOT NULL OR txt IS NOT NULL"), ["cls", "byname"]).filter(lacks).withColumns({
        "parameter": F.coalesce("new_parameter", "parameter"), "alternative": F.lit(BASE), "kind": F.when(F.col("txt").isNull(), "float").otherwise("str"),
        "period": F.lit(None).cast("string"), "t": F.lit(None).cast("timestamp_ntz"), "pos": F.lit(None).cast("int")})
    return changed.unionByName(added.select(*values.columns))
