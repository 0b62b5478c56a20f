"""Quality scores from a factorisation machine over words, structure and metadata.

A text becomes a sparse vector: its distinct words, hashed to buckets, and soft
bins of structure statistics and numeric metadata. Every feature has a weight and
a short vector of factors, and the product of two features' factors says what
their meeting in one text adds to the score. The sum over all pairs is half of
(the squared sum minus the sum of squares), so scoring takes time linear in the
number of features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.katz import held_out
from wattlake.llm.text import encode, lower, word_hashes

BUCKET_BITS, BINS, FACTORS = 17, 16, 6
WORD_BUCKETS = 1 << BUCKET_BITS
# Byte classes whose shares describe a text: capitals, digits, symbols of markup and junk, stops, white space, line ends.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>{}[]\\^~_=+@", b".,;:!?", b" \t\v\f\r", b"\n"]
CLASS_OF = np.zeros(256, dtype=np.int64)
for number, members in enumerate(CLASSES, 1):
    CLASS_OF[list(members)] = number


def statistics(raw: bytes, words: int, distinct: int) -> np.ndarray:
    """Structure of a text as numbers from 0 to 1."""
    shares = np.bincount(CLASS_OF[np.frombuffer(raw, dtype=np.uint8)], minlength=len(CLASSES) + 1)[1:] / max(len(raw), 1)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return np.array([*np.minimum(shares * [1, 4, 4, 4, 2, 8], 1), np.log2(words + 1) / 20,
                     min(len(raw) / max(words, 1) / 20, 1), distinct / max(words, 1),
                     len(set(lines)) / max(len(lines), 1), 1 / (1 + words / max(len(lines), 1) / 10)])


STATISTICS = len(statistics(b"", 0, 0))


def features(text: str | None, metadata: tuple = ()) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a whole text; missing metadata has a feature of its own."""
    hashes = word_hashes(lower(text))
    buckets, counts = np.unique((hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), return_counts=True)
    weights = np.sqrt(counts)
    weights /= max(np.sqrt((weights ** 2).sum()), 1)
    known = [np.log2(1 + abs(m)) / 40 if m is not None and np.isfinite(m) else np.nan for m in metadata]
    levels = np.append(statistics(encode(text), len(hashes), len(buckets)), known)
    missing = np.isnan(levels)
    at = np.where(missing, BINS + 1, np.minimum(np.nan_to_num(levels), 1) * (BINS - 1))
    low = at.astype(np.int64)
    first = WORD_BUCKETS + np.arange(len(levels)) * (BINS + 2)
    part = at - low
    return (np.concatenate([buckets, first + low, (first + low + 1)[part > 0]]),
            np.concatenate([weights, 1 - part, part[part > 0]]).astype(np.float32))


@dataclass(frozen=True)
class Machine:
    """Bias, weight per feature and factors per feature."""
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, at: np.ndarray, values: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score of each text before squashing, and its sums of factors."""
        parts = self.factors[at] * values[:, None]
        sums = np.add.reduceat(parts, begins)
        pairs = (sums ** 2 - np.add.reduceat(parts ** 2, begins)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[at] * values, begins) + pairs, sums

    def score(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability of good quality per text."""
        sizes = np.array([len(at) for at, _ in rows])
        logits, _ = self.logits(*(np.concatenate(x) for x in zip(*rows)), np.cumsum(sizes) - sizes)
        return 1 / (1 + np.exp(-np.clip(logits.astype(np.float64), -50, 50)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, metadata: int = 0, epochs: int = 12,
        rate: float = 0.1, decay: float = 1e-4, seed: int = 7) -> Machine:
    """Learn from labelled feature rows by stochastic gradient steps scaled per feature."""
    rng = np.random.default_rng(seed)
    size = WORD_BUCKETS + (STATISTICS + metadata) * (BINS + 2)
    share = (good.sum() + 1) / (len(good) + 2)
    weights, factors = np.zeros(size, dtype=np.float32), np.zeros((size, FACTORS), dtype=np.float32)
    machine = Machine(float(np.log(share / (1 - share))), weights, factors)
    if not len(rows):
        return machine
    seen = np.unique(np.concatenate([at for at, _ in rows]))
    factors[seen] = rng.normal(0, 0.05, (len(seen), FACTORS))
    steps = np.full((size, FACTORS + 1), 1e-3, dtype=np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for batch in np.array_split(order, -(-len(order) // 64)):
            at, values = (np.concatenate(x) for x in zip(*(rows[i] for i in batch)))
            sizes = np.array([len(rows[i][0]) for i in batch])
            logits, sums = machine.logits(at, values, np.cumsum(sizes) - sizes)
            error = (1 / (1 + np.exp(-logits)) - good[batch]) / len(batch)
            error, sums = np.repeat(error, sizes), np.repeat(sums, sizes, axis=0)
            push = np.empty((len(at), FACTORS + 1), dtype=np.float32)
            push[:, 0] = error * values
            push[:, 1:] = push[:, :1] * (sums - factors[at] * values[:, None])
            by_feature = np.argsort(at, kind="stable")
            touched, begins = np.unique(at[by_feature], return_index=True)
            push = np.add.reduceat(push[by_feature], begins)
            push[:, 0] += decay * weights[touched]
            push[:, 1:] += decay * factors[touched]
            steps[touched] += push ** 2
            push *= rate / np.sqrt(steps[touched])
            weights[touched] -= push[:, 0]
            factors[touched] -= push[:, 1:]
    return machine


def train(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (), sample: int = 10_000,
          most_features: int = 20_000_000) -> Machine:
    """Fit a machine on about ``sample`` labelled documents, chosen by a hash of their doc_id.

    ``labels`` has doc_id and quality (0 or 1; null is no label). Of texts that
    long, documents are taken until ``most_features`` features are reached.
    """
    labels = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.max("quality").alias("quality"))
    share = min(1.0, sample / max(labels.count(), 1))
    chosen = labels.filter(F.expr(f"pmod(xxhash64(doc_id), 1000000) < {share * 1_000_000}"))

    def sparse(text: pd.Series, *numbers: pd.Series) -> pd.DataFrame:
        found = [features(t, row) for t, *row in zip(text, *numbers)]
        return pd.DataFrame({"at": [a.astype(np.int32).tobytes() for a, _ in found],
                             "part": [v.tobytes() for _, v in found]})

    # The sample's size is bounded above, so it can be sent to all tasks.
    rows = (docs.select("doc_id", "text", *metadata).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", F.pandas_udf(sparse, "at binary, part binary")(
                "text", *(F.col(m).cast("double") for m in metadata)).alias("found")))
    taken, good, size = [], [], 0
    for row in rows.select("doc_id", "quality", "found.*").toLocalIterator():
        at = np.frombuffer(row["at"], dtype=np.int32)
        taken.append((row["doc_id"], at.astype(np.int64), np.frombuffer(row["part"], dtype=np.float32)))
        good.append(row["quality"] > 0)
        size += len(at)
        if size > most_features:
            break
    order = sorted(range(len(taken)), key=lambda i: taken[i][0])  # so that the order of files does not matter
    return fit([taken[i][1:] for i in order], np.array([good[i] for i in order], dtype=np.float32), len(metadata))


def score(docs: DataFrame, machine: Machine, metadata: tuple[str, ...] = ()) -> DataFrame:
    """Add ``quality_score``, from 0 to 1, to every row of ``docs``.

    ``docs`` needs text and the numeric columns named by ``metadata``, the same
    as in training. Null, empty and blank texts are scored by their structure
    alone; repeated rows get the same score; an empty table gives no rows. An
    existing column quality_score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)  # its size is fixed by the number of buckets

    def scores(text: pd.Series, *numbers: pd.Series) -> pd.Series:
        found = []
        for i in range(0, len(text), 200):
            rows = zip(text.iloc[i:i + 200], *(n.iloc[i:i + 200] for n in numbers))
            found.append(shared.value.score([features(t, tuple(row)) for t, *row in rows]))
        return pd.Series(np.concatenate([*found, np.zeros(0)]))

    return docs.withColumn("quality_score", F.pandas_udf(scores, "double")(
        F.col("text"), *(F.col(m).cast("double") for m in metadata)))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, by a machine that has not seen the held-out quarter's labels."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "n_chars")
    apart = held_out(F.col("doc_id"), folds=4)
    machine = train(docs, spark.read.parquet(f"{base}/labels.parquet").filter(~apart), ("n_chars",))
    return score(docs, machine, ("n_chars",)).select(
        "doc_id", apart.alias("held_out"), F.col("quality_score").alias("score"),
        F.expr("if(quality_score >= 0.7, 1, 0)").alias("predicted"))
