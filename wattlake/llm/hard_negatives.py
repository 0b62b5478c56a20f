"""Hard negatives for contrastive training, mined exactly with R-trees.

A hard negative of an anchor and one of its positives is a vector of another
label whose inner product with the anchor comes close to the positive's without
reaching it. Vectors are cut into slabs along their first coordinate, and each
slab is packed into an R-tree by sorting and tiling along its widest coordinates
in turn. A box gives every coordinate an interval, and so bounds the inner
product of an anchor with all vectors inside. Boxes wait in a queue, highest
bound first; those outside the wanted scores, or below the last of the matches
found, are never opened.

Anchors meet the slabs in blocks, so a task holds one slab and one block.
"""

from __future__ import annotations

import heapq
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.session import work_dir

SLAB, BLOCK = 20_000, 5_000  # about so many vectors and anchors meet in a task
LEAF, FAN = 256, 8  # vectors of a leaf, boxes of a box


def matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Packed vectors as rows; shorter ones end in zeros."""
    raw = b"".join(v.ljust(4 * size, b"\0") for v in vectors)
    return np.frombuffer(raw, dtype="<i4").reshape(len(vectors), size).astype(np.float64)


def tile(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Order of rows in which each leaf, and each box of FAN smaller ones, lies together in space."""
    if len(rows) <= LEAF:
        return rows
    piece = LEAF
    while piece * 2 < len(rows):
        piece *= 2
    own = points[rows]
    rows = rows[np.argsort(own[:, np.argmax(own.max(axis=0) - own.min(axis=0))], kind="stable")]
    return np.concatenate([tile(points, rows[:piece]), tile(points, rows[piece:])])


class Tree:
    """R-tree over the vectors of a slab; box i of a level holds boxes FAN * i on of the level below."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray):
        order = tile(points, np.arange(len(points)))
        self.ids, self.labels, self.points = ids[order], labels[order], points[order]
        cuts = np.arange(0, len(order), LEAF)
        self.levels = [(np.minimum.reduceat(self.points, cuts), np.maximum.reduceat(self.points, cuts),
                        np.minimum.reduceat(self.ids, cuts))]
        while len(self.levels[-1][0]) > 1:
            low, high, first = self.levels[-1]
            cuts = np.arange(0, len(low), FAN)
            self.levels.append((np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts),
                                np.minimum.reduceat(first, cuts)))

    def best(self, anchor: int, label: int, vector: np.ndarray, same: bool, windows: list[tuple[float, float]],
             count: int) -> list[list[tuple[float, int]]]:
        """Per window of scores, the first ``count`` matches as (-score, id): high scores first, then small ids.

        Matches have the anchor's label (``same``) or another one; the anchor isn't among them.
        """
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        found = [[] for _ in windows]

        def open_for(most: float, least: float, first: int) -> list[int]:
            """Windows that a box with these bounds and this smallest id may still serve."""
            return [i for i, (low, high) in enumerate(windows) if least <= high and most >= low and (
                len(found[i]) < count or (-min(most, high), first) < found[i][-1])]

        queue = [(-np.inf, 0, len(self.levels) - 1, 0, -np.inf)]
        while queue:
            most, first, level, box, least = heapq.heappop(queue)
            wanted = open_for(-most, least, first)
            if not wanted:
                continue
            if level:
                low, high, firsts = (x[box * FAN:(box + 1) * FAN] for x in self.levels[level - 1])
                for i, bounds in enumerate(zip((-(high @ up + low @ down)).tolist(), firsts.tolist(),
                                               (low @ up + high @ down).tolist())):
                    if open_for(-bounds[0], bounds[2], bounds[1]):
                        heapq.heappush(queue, (*bounds[:2], level - 1, box * FAN + i, bounds[2]))
                continue
            rows = slice(box * LEAF, (box + 1) * LEAF)
            scores, ids = self.points[rows] @ vector, self.ids[rows]
            fits = ((self.labels[rows] == label) == same) & (ids != anchor)
            for i in wanted:
                low, high = windows[i]
                if len(found[i]) == count:
                    low = max(low, -found[i][-1][0])
                hits = np.flatnonzero(fits & (scores >= low) & (scores <= high))
                if len(hits) > count:
                    hits = hits[np.lexsort((ids[hits], -scores[hits]))[:count]]
                found[i] = sorted(found[i] + list(zip((-scores[hits]).tolist(), ids[hits].tolist())))[:count]
        return found


def search(size: int, same: bool, count: int):
    """Matches of a block of anchors in one slab."""
    def matches(anchors: pd.DataFrame, slab: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(anchors) and len(slab):
            tree = Tree(slab["vec_id"].to_numpy(), slab["label"].to_numpy(), matrix(slab["vector"], size))
            for anchor, label, vector, targets in zip(anchors["vec_id"], anchors["label"], matrix(anchors["vector"], size),
                                                      anchors["targets"]):
                windows = [(t["low"], t["high"]) for t in targets]
                for target, found in zip(targets, tree.best(anchor, label, vector, same, windows, count)):
                    rows += [(anchor, target["positive_id"], target["positive_score"], i, int(-s)) for s, i in found]
        return pd.DataFrame(rows, columns=["anchor_id", "positive_id", "positive_score", "match_id", "score"])
    return matches


def packed(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id, label, first coordinate and packed whole-number coordinates of all usable rows, one per vec_id."""
    pack = F.pandas_udf(lambda vectors: vectors.map(lambda v: np.clip(
        np.floor(scale * np.asarray(v, dtype=np.float64)), -2**31, 2**31 - 1).astype("<i4").tobytes()), "binary")
    usable = "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    return (vectors.selectExpr("vec_id", "label", "vector").filter("vec_id IS NOT NULL AND label IS NOT NULL")
            .filter("vector IS NOT NULL").filter(usable).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
            .select("vec_id", "row.label", F.expr("coalesce(get(row.vector, 0), 0)").alias("along"),
                    pack("row.vector").alias("vector")))


def mine(spark: SparkSession, vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
         percent: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor and each of its first positives.

    ``vectors`` has vec_id, label and vector (an array of numbers); other
    columns are ignored. ``is_anchor`` picks anchors by vec_id. Coordinates are
    multiplied by ``scale`` and rounded down, so scores are whole numbers that
    don't depend on the order of summing. High scores come first, of equal ones
    the smaller vec_id. An anchor's positives are the first ``positives`` other
    vectors of its label; a pair's negatives are the first ``negatives`` of
    another label that score ``percent`` of the positive's score.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Rows without vec_id, label or vector take no part, nor
    do vectors with a null or non-finite coordinate. Of rows that share a
    vec_id the least (label, vector) counts. A shorter vector is read as ending
    in zeros. An empty table gives no rows.
    """
    folder = f"{work_dir(spark)}/hard-negatives-{uuid.uuid4().hex}"
    packed(vectors, scale).write.parquet(f"{folder}/packed")
    rows = spark.read.parquet(f"{folder}/packed")
    sizes = rows.agg(F.count("*"), F.count(F.when(is_anchor, 1)), F.max(F.length("vector"))).first()
    slabs, blocks, size = -(-sizes[0] // SLAB) or 1, -(-sizes[1] // BLOCK) or 1, (sizes[2] or 0) // 4 or 1

    (rows.repartitionByRange(slabs, "along", "vec_id").select("vec_id", "label", "vector", F.spark_partition_id().alias("slab"))
     .write.parquet(f"{folder}/slabs"))
    slabs = (spark.read.parquet(f"{folder}/slabs").agg(F.max("slab")).first()[0] or 0) + 1
    dealt = spark.read.parquet(f"{folder}/slabs").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    anchors = spark.read.parquet(f"{folder}/slabs").filter(is_anchor).drop("slab").withColumn("block", F.expr(f"int(pmod(xxhash64(vec_id), {blocks}))"))

    def first_matches(anchors: DataFrame, same: bool, count: int) -> DataFrame:
        everywhere = anchors.withColumn("slab", F.explode(F.sequence(F.lit(0), F.lit(slabs - 1))))
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "match_id")
        return (everywhere.groupBy("slab", "block").cogroup(dealt.groupBy("slab", "block"))
                .applyInPandas(search(size, same, count), "anchor_id long, positive_id long, positive_score long,"
                                                          " match_id long, score long")
                .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count))

    target = "struct(positive_id, positive_score, double({}) AS low, double({}) AS high)"
    anywhere = F.expr("array(named_struct('positive_id', 0L, 'positive_score', 0L, 'low', double('-infinity'),"
                      " 'high', double('infinity')))")
    low, high = percent
    first_matches(anchors.withColumn("targets", anywhere), True, positives).write.parquet(f"{folder}/positives")
    targets = (spark.read.parquet(f"{folder}/positives")
               .selectExpr("anchor_id AS vec_id", "match_id AS positive_id", "score AS positive_score")
               .groupBy("vec_id").agg(F.collect_list(F.expr(target.format(
                   f"ceil({low} * positive_score / 100)", f"floor({high} * positive_score / 100)"))).alias("targets")))
    return first_matches(anchors.join(targets, "vec_id"), False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("match_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
