"""Near-duplicate documents with a MinHash forest, and full comparison of what stays crowded.

A document is the set of its distinct runs of five words. Equal sets are merged
first. The others get a MinHash signature, which is sorted in many orders (its
values permuted differently in each). Documents that share the first few values
of an order form a region there. In a small region all members are candidates
for each other, and confirmed on their full sets; a pair that shares several
regions is taken from the first. In a crowded one only neighbours with the
longest common prefix are candidates.

Crowded regions that the links found leave in several groups are then settled.
First all members meet the one with the most links: of copies edited separately,
each may be similar to the original only. Regions still in several groups are
split by longer prefixes, in more orders. Members of regions that are crowded
even there are compared on full sets, in blocks of bounded size.

A pair at a similarity of exactly 0.85 escapes with a probability of one in ten
thousand, mostly through the signature filter; from 0.88 on it is below one in a
million.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.text import MULTIPLIERS, lower, mix, windows, word_hashes
from wattlake.operators.graph import connected_components
from wattlake.session import brief_shuffles, work_dir

WORDS = 5
VALUES = 192
REGIONS, DEEP = (5, 32), (14, 85)  # prefix length and number of orders
CROWDED = 32
BLOCK_DOCS, BLOCK_SHINGLES = 500, 250_000  # about what a block of a crowd holds
FACTORS = np.random.default_rng(7).integers(1 << 31, size=(VALUES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: str | None, width: int = WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of words; one for the whole of a shorter text."""
    return np.unique(windows(word_hashes(lower(text)), width))


def signature(items: np.ndarray) -> np.ndarray:
    """Smallest hash of the set under each of VALUES hash functions, cut to 16 bits."""
    least = np.full(VALUES, 0xFFFFFFFF, dtype=np.uint32)
    low = (items >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, (low[at:at + 2048] * FACTORS).min(axis=1), out=least)
    return mix(least.astype(np.uint64)).astype(np.uint16)


def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            items = shingles(text)
            rows.append((len(items), hashlib.blake2b(items.tobytes(), digest_size=16).digest(),
                         signature(items).tobytes()))
        yield pd.DataFrame(rows, columns=["n_shingles", "set_id", "signature"]).assign(doc_id=batch["doc_id"])


def plant(depth: int, orders: int, marked: bool):
    """Rows that hold, per document and order, its region.

    ``marked`` adds what a region's members are compared by: the values that
    follow the region's prefix, for sorting, a byte of each signature value, the
    group they are joined in, and half of each region's name in earlier orders.
    """
    rng = np.random.default_rng(depth)
    picks = np.array([rng.permutation(VALUES)[:depth + 4] for _ in range(orders)])
    salt = mix(np.arange(1, orders + 1, dtype=np.uint64))
    factors = np.array([pow(int(MULTIPLIERS[0]), i + 1, 1 << 64) for i in range(depth)], dtype=np.uint64)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                values = np.frombuffer(b"".join(part["signature"]), dtype=np.uint16).reshape(-1, VALUES)
                taken = values[:, picks].astype(np.uint64)
                region = mix((taken[:, :, :depth] * factors).sum(axis=2, dtype=np.uint64) + salt)
                out = {"region": region.ravel().view(np.int64), "node": np.repeat(part["node"].to_numpy(), orders),
                       "n": np.repeat(part["n_shingles"].to_numpy(), orders)}
                if marked:
                    after = taken[:, :, depth:] @ np.array([1 << 48, 1 << 32, 1 << 16, 1], dtype=np.uint64)
                    out["following"] = after.ravel().view(np.int64)
                    out["marks"] = np.repeat(np.array([v.tobytes() for v in values.astype(np.uint8)], dtype=object), orders)
                    out["joined"] = np.repeat(part["joined"].to_numpy(), orders)
                    halves = [v.tobytes() for v in region.astype(np.uint32)]
                    out["earlier"] = [v[:4 * order] for v in halves for order in range(orders)]
                yield pd.DataFrame(out)
    return rows


def company(percent: int, paired: bool = False):
    """Nodes that share a region with one of fitting set size, from rows sorted by region and size.

    With ``paired``, each with the next smaller one (src, dst).
    """
    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = pd.DataFrame({"region": [], "node": [], "n": []}, dtype="int64")
        for batch in batches:
            both = pd.concat([last, batch[["region", "node", "n"]]])
            region, node, n = (both[c].to_numpy() for c in ("region", "node", "n"))
            near = (region[1:] == region[:-1]) & (100 * n[:-1] >= percent * n[1:])
            if paired:
                yield pd.DataFrame({"src": node[1:][near], "dst": node[:-1][near]})
            else:
                yield pd.DataFrame({"node": np.unique(np.concatenate([node[1:][near], node[:-1][near]]))})
            last = both.iloc[-1:]
    return nodes


def least_marks(percent: int) -> float:
    """Signature values that sets of ``percent`` similarity share, less four standard deviations."""
    p = percent / 100
    return VALUES * p - 4 * (VALUES * p * (1 - p)) ** 0.5


def meet(percent: int, orders: int):
    """Candidate pairs from rows sorted by region and following values.

    Pairs are left out if they are joined already, or if their set sizes, or
    their signatures by more than four standard deviations, rule the similarity
    out. A pair that shares several regions is returned from the first order
    only, or left to the settling of crowded regions if it is crowded there.
    Holds at most CROWDED members of a region. Members of a crowded region are
    also returned paired with themselves, with the region; other pairs have
    region 0.
    """
    least = least_marks(percent)

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks, earlier = np.zeros((CROWDED, VALUES), dtype=np.uint8), np.zeros((CROWDED, orders), dtype=np.uint32)
        nodes, sizes, groups = np.zeros((3, CROWDED), dtype=np.int64)
        region, held, crowded = None, 0, False
        found, new, beside = [], [], []  # new and beside: pairs to return if the region stays small, or gets crowded

        def table() -> pd.DataFrame:
            rows = np.array(found, dtype=np.int64).reshape(-1, 3)
            found.clear()
            return pd.DataFrame(np.unique(rows, axis=0), columns=["a", "b", "region"])

        for batch in batches:
            for key, node, n, own, group, before in zip(*(batch[c] for c in ("region", "node", "n", "marks", "joined", "earlier"))):
                own, before = np.frombuffer(own, dtype=np.uint8), np.frombuffer(before, dtype=np.uint32)
                if key != region:
                    found += new
                    region, held, crowded, new, beside = key, 0, False, [], []
                elif held == CROWDED:  # from here on only the last member is kept
                    found += beside + [(one, one, region) for one in nodes.tolist()]
                    marks[0], nodes[0], sizes[0], groups[0] = marks[-1], nodes[-1], sizes[-1], groups[-1]
                    held, crowded, new = 1, True, []
                fits = np.flatnonzero((100 * np.minimum(sizes[:held], n) >= percent * np.maximum(sizes[:held], n))
                                      & (groups[:held] != group) & ((marks[:held] == own).sum(axis=1) >= least))
                if len(fits):
                    met = [(min(one, node), max(one, node), 0) for one in nodes[fits].tolist()]
                    if fits[-1] == held - 1:
                        (found if crowded else beside).append(met[-1])
                    if not crowded:
                        again = (earlier[fits, :len(before)] == before).any(axis=1)
                        new += [pair for pair, known in zip(met, again) if not known]
                if crowded:
                    found.append((node, node, region))
                    held = 0
                marks[held], nodes[held], sizes[held], groups[held] = own, node, n, group
                earlier[held, :len(before)] = before
                held += 1
            yield table()
        found += new
        yield table()
    return pairs


def forest(nodes: DataFrame, shape: tuple[int, int], percent: int) -> DataFrame:
    """Candidate pairs (a, b) of one forest; a = b marks members of a crowded ``region``.

    Nodes of one group (``joined``) are no candidates for each other.
    """
    return (nodes.mapInPandas(plant(*shape, True), "region long, node long, n long, following long, marks binary,"
                                                   " joined long, earlier binary")
            .repartition("region").sortWithinPartitions("region", "following", "node")
            .mapInPandas(meet(percent, shape[1]), "a long, b long, region long").distinct())


def members_of(met: DataFrame) -> DataFrame:
    """Members (region, node) of the crowded regions of a forest."""
    return met.filter("a = b").select("region", F.col("a").alias("node"))


def linked(percent: int):
    """Whether the full shingle sets of two texts have at least ``percent`` similarity."""
    @F.pandas_udf("boolean")
    def check(a: pd.Series, b: pd.Series) -> pd.Series:
        found, known = [], lru_cache(1000)(shingles)  # a document is often in many pairs
        for left, right in zip(a, b):
            x, y = known(left), known(right)
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(found, dtype=bool)
    return check


def shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"node": batch["doc_id"], "items": [shingles(t).tobytes() for t in batch["text"]]})


def spanning_links(percent: int):
    """Links that join the same documents of a block as all links among them, at most one per document."""
    def links(block: pd.DataFrame) -> pd.DataFrame:
        node, sets = block["node"].to_numpy(), [np.frombuffer(x, dtype=np.uint64) for x in block["items"]]
        sizes = np.array([len(x) for x in sets])
        _, item, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, common = np.repeat(np.arange(len(sets)), sizes), count > 1
        owner, item = owner[common[item]], (np.cumsum(common) - 1)[item[common[item]]]
        order = np.argsort(item, kind="stable")
        owner, item = owner[order], item[order]
        both = np.zeros((len(sets), len(sets)), dtype=np.int64)
        for at in range(0, int(common.sum()), 4096):
            part = slice(*np.searchsorted(item, [at, at + 4096]))
            has = np.zeros((len(sets), 4096), dtype=np.float32)
            has[owner[part], item[part] - at] = 1
            both += (has @ has.T).astype(np.int64)
        near = 100 * both >= percent * (sizes[:, None] + sizes - both)

        found, left = [], np.ones(len(sets), dtype=bool)
        for start in range(len(sets)):
            reached = [start] if left[start] else []
            left[start] = False
            while reached:
                one = reached.pop()
                more = np.flatnonzero(near[one] & left)
                left[more] = False
                found += [(node[one], node[other]) for other in more]
                reached += more.tolist()
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")
    return links


def alike(percent: int):
    """Whether two signatures agree as often as sets of ``percent`` similarity do, but for four standard deviations."""
    @F.pandas_udf("boolean")
    def check(a: pd.Series, b: pd.Series) -> pd.Series:
        values = [np.frombuffer(b"".join(x), dtype=np.uint16).reshape(-1, VALUES) for x in (a, b)]
        return pd.Series((values[0] == values[1]).sum(axis=1) >= least_marks(percent))
    return check


class Search:
    """One search for near-duplicates among ``docs``, with its written tables."""

    def __init__(self, spark: SparkSession, docs: DataFrame, percent: int):
        self.spark, self.docs, self.percent = spark, docs.select("doc_id", "text"), percent
        self.folder = f"{work_dir(spark)}/near-dups-{uuid.uuid4().hex}"

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        with brief_shuffles(self.spark):
            df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def confirmed(self, pairs: DataFrame, name: str) -> DataFrame:
        """Links (src, dst) among candidate pairs (a, b), by their full sets."""
        # Sorted merges at any size: the set of wanted documents grows with the collection.
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        texts = self.saved(self.docs.join(wanted.hint("merge"), "doc_id").dropDuplicates(["doc_id"]), f"{name}-texts")
        text = lambda side: texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text"))
        return self.saved(pairs.join(text("a"), "a").join(text("b"), "b")
                          .filter(linked(self.percent)("a_text", "b_text"))
                          .select(F.col("a").alias("src"), F.col("b").alias("dst")), name)

    def settle(self, crowded: DataFrame, regions: DataFrame, links: DataFrame) -> DataFrame:
        """Links (src, dst) that ``links`` lacks to join all similar documents among the ``crowded`` nodes.

        ``regions`` (region, node) lists the members of the crowded regions.
        """
        degrees = links.select(F.explode(F.array("src", "dst")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
        first = F.max(F.struct(F.coalesce("degree", F.lit(0)).alias("degree"), "node")).alias("first")
        centres = regions.join(degrees, "node", "left").groupBy("region").agg(first).select("region", F.col("first.node").alias("centre"))
        signature = lambda side: crowded.select(F.col("node").alias(side), F.col("signature").alias(f"{side}_signature"))
        known = links.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        met = (regions.join(centres, "region").filter("node != centre")
               .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
               .join(known, ["a", "b"], "left_anti").join(signature("a"), "a").join(signature("b"), "b")
               .filter(alike(self.percent)("a_signature", "b_signature")).select("a", "b"))
        links = self.saved(links.union(self.confirmed(self.saved(met, "centred"), "spokes")), "centred-links")

        # Links found from here on don't change the groups below: these only spare comparisons within them.
        joined = self.saved(connected_components(self.spark, links).withColumnRenamed("component", "joined"), "joined")
        left = self.saved(crowded.drop("joined").join(self.apart(regions, joined), "node", "left_semi").join(joined, "node", "left")
                          .withColumn("joined", F.coalesce("joined", "node")).repartition("node"), "left")
        met = self.saved(forest(left, DEEP, self.percent), "met-deep")
        links = links.union(self.confirmed(met.filter("a < b").select("a", "b"), "deep"))

        regions = members_of(met)
        left = self.saved(left.join(self.apart(regions, joined), "node", "left_semi"), "left-deep")
        return links if left.isEmpty() else links.union(self.saved(self.compare(left, regions, joined), "blocks"))

    def apart(self, regions: DataFrame, joined: DataFrame) -> DataFrame:
        """Nodes of the crowded regions whose members are in several groups (node, joined)."""
        grouped = regions.join(joined, "node", "left").withColumn("joined", F.coalesce("joined", "node"))
        several = (grouped.groupBy("region").agg(F.count("*").alias("members"), F.min("joined").alias("low"),
                                                 F.max("joined").alias("high"))
                   .filter(f"members > {CROWDED} AND low != high"))
        return grouped.join(several, "region", "left_semi").select("node").distinct()

    def compare(self, crowded: DataFrame, regions: DataFrame, joined: DataFrame) -> DataFrame:
        """Links that join all similar documents among the ``crowded`` nodes, by their full sets in blocks.

        Nodes that share a crowded region (region, node) with one of fitting
        size form a crowd. Those of one group (node, joined) are taken as joined already.
        """
        company_kept = (regions.join(crowded.select("node", F.col("n_shingles").alias("n")), "node")
                        .repartition("region").sortWithinPartitions("region", "n")
                        .mapInPandas(company(self.percent, paired=True), "src long, dst long"))
        crowds = connected_components(self.spark, company_kept).withColumnRenamed("component", "crowd")
        members = self.saved(crowds.join(crowded.select("node", "n_shingles"), "node").join(joined, "node", "left")
                             .withColumn("joined", F.coalesce("joined", "node")), "members")

        # Blocks are numbered from those outside the crowd's largest group; pairs within that group are joined already.
        blocks = lambda docs, size: f"int(ceil(greatest(({docs}) / {BLOCK_DOCS}, ({size}) / {BLOCK_SHINGLES})))"
        crowds = (members.groupBy("crowd", "joined").agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("size"))
                  .groupBy("crowd").agg(F.max(F.struct("docs", "joined", "size")).alias("most"),
                                        F.sum("docs").alias("docs"), F.sum("size").alias("size"))
                  .filter("docs > most.docs")
                  .selectExpr("crowd", "most.joined AS largest", f"{blocks('most.docs', 'most.size')} AS inner",
                              f"{blocks('docs - most.docs', 'size - most.size')} AS outer"))
        dealt = (members.join(crowds, "crowd")
                 .withColumn("own", F.expr("if(joined = largest, outer + pmod(xxhash64(node), inner), pmod(xxhash64(node), outer))"))
                 .selectExpr("node", "crowd", "own", "explode(filter(sequence(0, outer + inner - 1),"
                             " other -> other != own AND (own < outer OR other < outer))) AS other")
                 .selectExpr("node", "crowd", "least(own, other) AS low", "greatest(own, other) AS high"))
        dealt = self.saved(dealt, "dealt")
        sets = (self.docs.join(dealt.select(F.col("node").alias("doc_id")).distinct(), "doc_id")
                .dropDuplicates(["doc_id"]).mapInPandas(shingle_sets, "node long, items binary"))
        return (dealt.join(sets, "node").groupBy("crowd", "low", "high")
                .applyInPandas(spanning_links(self.percent), "src long, dst long"))


def group_near_dups(spark: SparkSession, docs: DataFrame, percent: int = 85) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` in 100.

    ``docs`` needs doc_id and text; other columns are ignored. One row per
    input row: doc_id, n_shingles, component_id (smallest doc_id reachable over
    links) and kept (the document is that one). Null, empty and blank texts
    have no shingles and are linked with nothing. Repeated rows get the same
    answer; rows without doc_id are in no group and stay. An empty table gives
    no rows.
    """
    search = Search(spark, docs, percent)
    sketches = search.saved(docs.select("doc_id", "text").mapInPandas(
        sketch, "doc_id long, n_shingles long, set_id binary, signature binary"), "sketches")
    # One node per distinct set, named by its smallest document.
    nodes = search.saved(sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
        F.first("signature").alias("signature")), "nodes")

    # Most documents share no region with another; only the rest carry their signatures on.
    social = (nodes.mapInPandas(plant(*REGIONS, False), "region long, node long, n long")
              .repartition("region").sortWithinPartitions("region", "n")
              .mapInPandas(company(percent), "node long").distinct())
    planted = search.saved(nodes.join(social, "node", "left_semi").withColumn("joined", F.col("node")), "social")
    met = search.saved(forest(planted, REGIONS, percent), "met")
    links = search.confirmed(met.filter("a < b").select("a", "b"), "links")
    crowded = planted.join(members_of(met), "node", "left_semi")
    if not crowded.isEmpty():
        links = search.settle(search.saved(crowded, "crowded"), members_of(met), links)

    components = connected_components(spark, links)
    groups = (nodes.select("set_id", "node").join(components, "node", "left")
              .select("set_id", F.coalesce("component", "node").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", F.when(F.expr("n_shingles > 0 AND doc_id IS NOT NULL"),
                                                           F.col("set_id")).alias("set_id"))
            .join(groups, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id <=> component_id")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near-duplicates of another document, with all their columns.

    A document is known by a hash of its doc_id and text, so different texts
    may share a doc_id or have none. Repeated rows stay or go together.
    """
    key = F.xxhash64("doc_id", "text")
    dropped = group_near_dups(spark, docs.select(key.alias("doc_id"), "text")).filter("NOT kept")
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(dropped.select(F.col("doc_id").alias("key")).hint("merge"), "key", "left_anti").select("row.*")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return group_near_dups(spark, spark.read.parquet(f"{base}/documents.parquet"))
