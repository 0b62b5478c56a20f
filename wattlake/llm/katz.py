"""Katz backoff language model over words, counted, stored and evaluated with Spark.

A word's probability after the word before it is its Good-Turing discounted
share of that history's words. A pair never counted backs off to the word's own
discounted share, times the weight that makes the history's probabilities sum
to one; a word never counted takes the mass set aside for new words.

Words are 64-bit hashes, and a history is the hash of the word before.
Counts and the model are tables split into slices by word. Texts are scored one
slice at a time, which bounds the disk a run needs, not what it covers.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.text import lower, mix, word_hashes
from wattlake.session import brief_shuffles, work_dir

START, END = (int(x) for x in mix(np.array([1, 2], dtype=np.uint64)))
LARGE = 5  # counts above this are trusted as they are
SLICES = 3


def pairs(texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, history and text number of every token; each text ends with an end token."""
    words = [np.append(word_hashes(lower(t)), np.uint64(END)) for t in texts]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    word = np.concatenate([*words, np.zeros(0, dtype=np.uint64)])
    before = np.roll(word, 1)
    before[np.cumsum(sizes) - sizes] = START
    return word.view(np.int64), before.view(np.int64), np.repeat(np.arange(len(words)), sizes)


def count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        word, history, _ = pairs(batch["text"])
        _, at, count = np.unique(mix(word.view(np.uint64) + mix(history.view(np.uint64))),
                                 return_index=True, return_counts=True)
        yield pd.DataFrame({"word": word[at], "history": history[at], "n": count})


def list_pairs(part: int):
    """One row per token whose word falls into slice ``part``."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            word, history, text = pairs(batch["text"])
            mine = np.abs(np.fmod(word, SLICES)) == part
            yield pd.DataFrame({"word": word[mine], "history": history[mine],
                                "doc_id": batch["doc_id"].array.take(text[mine])})
    return rows


def discounts(found: dict[int, float]) -> dict[int, float]:
    """Katz's factor for counts 1 to LARGE, from the number of events counted so often.

    Where too few events make the Good-Turing estimate useless, half a count is
    taken off instead.
    """
    n = [found.get(r, 0) for r in range(LARGE + 2)]
    cut = (LARGE + 1) * n[LARGE + 1] / n[1] if n[1] else 1.0
    factors = {}
    for r in range(1, LARGE + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - cut) / (1 - cut) if n[r] and cut < 1 else 0.0
        factors[r] = factor if 0 < factor < 1 else (r - 0.5) / r
    return factors


def discounted(count: str, factors: dict[int, float]) -> str:
    cases = " ".join(f"WHEN {r} THEN {d!r}D" for r, d in factors.items())
    return f"({count} * CASE {count} {cases} ELSE 1D END)"


@dataclass(frozen=True)
class Model:
    """Tables under ``folder`` (pairs by slice, histories) and the totals that unseen events need."""
    folder: str
    tokens: int
    words: int
    factors: dict[int, float]
    word_total: float
    new_word: float

    def word_probability(self, count: str) -> str:
        """SQL for the backed-off probability of a word counted ``count`` times (null or 0: new)."""
        return (f"if(coalesce({count}, 0) = 0, {self.new_word!r}D,"
                f" {discounted(count, self.factors)} / {self.word_total!r}D)")


def train(spark: SparkSession, docs: DataFrame) -> Model:
    """Count and discount all word pairs of ``docs`` (column text; null counts as empty)."""
    folder = f"{work_dir(spark)}/katz-{uuid.uuid4().hex}"
    with brief_shuffles(spark):
        counts = (docs.select("text").mapInPandas(count_pairs, "word long, history long, n long")
                  .repartition("word").groupBy("word", "history").agg(F.sum("n").alias("n")))
        counts.selectExpr("*", "sum(n) OVER (PARTITION BY word) AS word_n",
                          "history = max(history) OVER (PARTITION BY word) AS names_word").write.parquet(f"{folder}/counts")
        counts = spark.read.parquet(f"{folder}/counts")

        # A word's rows have n / word_n summing to one, which counts words without grouping by them.
        totals = counts.selectExpr("sum(n) AS tokens", "round(sum(n / word_n)) AS words").first()
        times = lambda count, weight: {r[0]: r[1] for r in counts.groupBy(
            F.least(F.col(count), F.lit(LARGE + 2))).agg(F.expr(weight)).collect()}
        of_words, of_pairs = discounts(times("word_n", "sum(n / word_n)")), discounts(times("n", "count(*)"))
        tokens = totals["tokens"] or 0
        kept = counts.selectExpr(f"sum({discounted('word_n', of_words)} * n / word_n)").first()[0] or 0.0
        word_total = float(tokens if kept < tokens - 1e-6 * tokens else tokens + 1)
        model = Model(folder, tokens, int(totals["words"] or 0), of_words, word_total,
                      1 - kept / word_total if tokens else 1.0)

        # A history without a discounted pair would leave nothing to back off to; it gets one event more.
        held = discounted("n", of_pairs)
        histories = (counts.groupBy("history").agg(
            F.sum("n").alias("n"), F.expr(f"sum({held})").alias("kept"),
            F.expr(f"sum({model.word_probability('word_n')})").alias("seen"))
            .selectExpr("history", "if(kept < n, double(n), n + 1D) AS total", "kept", "seen")
            .selectExpr("history", "log10(total) AS log_total", "log10((1 - kept / total) / (1 - seen)) AS log_weight"))
        histories.write.parquet(f"{folder}/histories")
        # The smaller side of each join is hashed: sorting every counted pair and token would cost more.
        (counts.join(spark.read.parquet(f"{folder}/histories").hint("shuffle_hash"), "history")
         .selectExpr("word", "history", f"log10({held}) - log_total AS score", "word_n", "names_word",
                     f"abs(word % {SLICES}) AS slice")
         .write.partitionBy("slice").parquet(f"{folder}/pairs"))
    own = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/counts")  # written above, and no longer needed
    own.getFileSystem(spark._jsc.hadoopConfiguration()).delete(own, True)
    return model


def score(spark: SparkSession, docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probability of every text under the model, beside an add-one word model.

    ``docs`` needs doc_id and text; other columns are ignored. One row per
    doc_id: n_tokens, n_known (tokens whose word was counted), base_score and
    score. A null, empty or blank text is its end token alone. Rows that repeat
    a doc_id, or lack one, are scored as one document with all their tokens. An
    empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    histories = spark.read.parquet(f"{model.folder}/histories")
    table = spark.read.schema("word long, history long, score double, word_n long, names_word boolean, slice int"
                              ).parquet(f"{model.folder}/pairs")
    base = f"log10((coalesce(word_n, 0) + 1) / {float(model.tokens + model.words + 1)!r}D)"
    sums = [F.expr(x) for x in ("sum(tokens) AS n_tokens", "sum(known) AS n_known",
                                "sum(base_score) AS base_score", "sum(score) AS score")]
    folder = f"{model.folder}/scores-{uuid.uuid4().hex}"
    with brief_shuffles(spark):
        for part in range(SLICES):
            tokens = docs.mapInPandas(list_pairs(part), "word long, history long, doc_id long")
            pairs_here = table.filter(f"slice = {part}").drop("slice", "names_word").hint("shuffle_hash")
            # Tokens of counted pairs are summed per document; the others stay apart, to back off.
            (tokens.join(pairs_here, ["word", "history"], "left")
             .groupBy("doc_id", F.expr("if(score IS NULL, word, NULL)").alias("word"),
                      F.expr("if(score IS NULL, history, NULL)").alias("history"))
             .agg(F.count("*").alias("tokens"), F.sum("score").alias("score"),
                  F.expr(f"sum(if(score IS NULL, NULL, {base}))").alias("base_score"))
             .write.parquet(f"{folder}/first/slice={part}"))
        first = spark.read.schema("doc_id long, word long, history long, tokens long, score double, base_score double"
                                  ).parquet(f"{folder}/first")
        backed_off = (first.filter("word IS NOT NULL").select("doc_id", "word", "history", "tokens")
                      .join(table.filter("names_word").select("word", "word_n"), "word", "left")
                      .join(histories.select("history", "log_weight"), "history", "left")
                      .selectExpr("doc_id", "tokens", "if(word_n IS NULL, 0L, tokens) AS known",
                                  f"tokens * {base} AS base_score",
                                  f"tokens * (coalesce(log_weight, 0D) + log10({model.word_probability('word_n')})) AS score"))
        (first.filter("word IS NULL").selectExpr("doc_id", "tokens", "tokens AS known", "base_score", "score")
         .unionByName(backed_off).groupBy("doc_id").agg(*sums).write.parquet(f"{folder}/all"))
    return spark.read.parquet(f"{folder}/all")


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    """A stable choice of documents that the model doesn't learn from; a missing id counts as empty."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def text_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Score all documents by a model learned from those not held out."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    model = train(spark, docs.filter(~held_out(F.col("doc_id"))))
    return score(spark, docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
