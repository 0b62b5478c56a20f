"""Look-up operators: nearest catalogue code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nearest_code(keys: DataFrame, target: Column, catalogue: DataFrame, id_col: str,
                 carry: list[str]) -> DataFrame:
    """Attach the catalogue entry whose ``id_col`` is numerically nearest to ``target``.

    Ties go to the smaller id. The catalogue is a small fixed table; it is
    packed into one array and scanned per key with a higher-order function, so
    no key x catalogue pair rows are produced.
    """
    entries = catalogue.select(
        F.sort_array(F.collect_list(F.struct(F.col(id_col).alias("id"),
                                             *[F.col(c) for c in carry]))).alias("_cat"))
    best = F.aggregate(
        F.col("_cat"), F.lit(None).cast(entries.schema["_cat"].dataType.elementType),
        lambda acc, e: F.when(
            acc.isNull() | (F.abs(e["id"] - F.col("_target"))
                            < F.abs(acc["id"] - F.col("_target"))), e).otherwise(acc))
    out = (keys.withColumn("_target", target)
           .join(F.broadcast(entries), how="cross")
           .withColumn("_best", best))
    return out.select(*keys.columns, F.col("_best.id").alias(id_col),
                      *[F.col(f"_best.{c}").alias(c) for c in carry])
