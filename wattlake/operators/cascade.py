"""Removing parts of a model together with everything that cannot work without them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators.model import Model
from wattlake.session import work_dir

# The ends of each relation: position, class, and the side of that element the relation serves.
ENDS = {
    "node__to_unit": ((0, "node", "any"), (1, "unit", "in")),
    "unit__to_node": ((0, "unit", "out"), (1, "node", "any")),
    "node__to_storage": ((0, "node", "any"), (1, "storage", "in")),
    "storage__to_node": ((0, "storage", "out"), (1, "node", "any")),
    "unit__to_storage": ((0, "unit", "out"), (1, "storage", "in")),
    "storage__to_unit": ((0, "storage", "out"), (1, "unit", "in")),
    "link": ((0, "node", "any"), (2, "node", "any")),
}


def ends_of(relations: DataFrame) -> DataFrame:
    """One row per end of each relation: cls, byname, end_cls, end, side."""
    ends = None
    for cls, parts in ENDS.items():
        found = F.array(*[F.struct(F.lit(c).alias("end_cls"), F.col("byname")[i].alias("end"), F.lit(side).alias("side"))
                          for i, c, side in parts])
        ends = F.when(F.col("cls") == cls, found) if ends is None else ends.when(F.col("cls") == cls, found)
    return relations.select("cls", "byname", F.inline(ends))


def lost_with(spark: SparkSession, entities: DataFrame, names: DataFrame) -> DataFrame:
    """Everything that goes when ``names(cls, name)`` are removed: cls, byname, step.

    A flow or link goes with either of its ends. A node goes with its last flow
    or link, a unit or storage with the last one into it or the last one out of
    it. Elements that never had any on a side don't need it. ``step`` counts how
    far the removal had to spread, from 0 for the names themselves. Each step looks
    only at the neighbours of what went in the step before, and is checkpointed.
    """
    work_dir(spark)
    entities = entities.select("cls", "byname").distinct()
    ends = ends_of(entities.filter(F.col("cls").isin(*ENDS))).checkpoint()
    relation, side = ["cls", "byname"], ["end_cls", "end", "side"]
    # How many relations each side still has.
    left = ends.groupBy(*side).agg(F.countDistinct(*relation).alias("n")).checkpoint()
    gone = (names.select(F.col("cls").alias("end_cls"), F.col("name").alias("end")).distinct()
            .join(entities.filter(F.size("byname") == 1).select(F.col("cls").alias("end_cls"), F.col("byname")[0].alias("end")),
                  ["end_cls", "end"], "left_semi").withColumn("step", F.lit(0)).checkpoint())
    fresh, cut = gone, None
    step = 0
    while not fresh.isEmpty():
        step += 1
        flows = ends.join(fresh, ["end_cls", "end"], "left_semi").select(*relation).distinct()
        if cut is not None:
            flows = flows.join(cut, relation, "left_anti")
        flows = flows.withColumn("step", F.lit(step)).checkpoint()
        cut = flows if cut is None else cut.union(flows).checkpoint()
        fewer = ends.join(flows, relation, "left_semi").groupBy(*side).agg(F.countDistinct(*relation).alias("less"))
        left = left.join(fewer, side, "left").select(*side, (F.col("n") - F.coalesce("less", F.lit(0))).alias("n")).checkpoint()
        fresh = (left.filter("n = 0").join(fewer, side, "left_semi").select("end_cls", "end").distinct()
                 .join(gone, ["end_cls", "end"], "left_anti").withColumn("step", F.lit(step)).checkpoint())
        gone = gone.union(fresh).checkpoint()
    elements = gone.select(F.col("end_cls").alias("cls"), F.array("end").alias("byname"), "step")
    return elements if cut is None else elements.union(cut)


def remove_with_dependents(spark: SparkSession, model: Model, names: DataFrame) -> Model:
    """The model without ``names(cls, name)`` and all that :func:`lost_with` finds."""
    lost = lost_with(spark, model.entities, names).select("cls", "byname")
    return Model(model.entities.join(lost, ["cls", "byname"], "left_anti"), model.values.join(lost, ["cls", "byname"], "left_anti"))
