"""Document quality from rules that vote or abstain, weighed by weak supervision.

Each rule looks at one measure of a text and votes to keep it, to reject it, or
abstains. No single rule decides. Expectation-maximisation over the vote
patterns of the whole collection estimates how often each rule is right on good
and on bad documents, without labels; a document stays if its posterior
probability of being good is at least one half.

The measures and the verdict are row-wise. The only thing gathered is the
number of documents per vote pattern: at most 3 to the power of the number of
rules, however large the collection.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.llm.text import encode, windows
from wattlake.session import work_dir

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
PLAIN_ENDS = frozenset(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789.,;:)\"'") | \
    frozenset(range(0x80, 0x100))
# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = frozenset(w.encode() for w in (
    "the of and to in is that it for was on are with as be this by at from or an a "
    "der die das und den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "le la les de des et un une du que est dans pour qui sur pas au par avec "
    "el los las del y en por con para una su al lo como más").split())

MEASURES = T.StructType([T.StructField(name, T.LongType()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_upper", "n_lower", "n_digits", "n_other", "n_marks", "n_distinct", "n_function_words", "n_plain_words")])


def measure_text(text: str | None, width: int = 5) -> tuple:
    """The measures of one text, in the order of MEASURES; a null text counts as empty.

    n_dup_lines counts lines with a word that equal an earlier line;
    n_repeat_words the words lying in a window of ``width`` words that occurs
    at least twice; n_upper, n_lower, n_digits and n_other characters of A-Z,
    a-z, 0-9 and outside ASCII; n_marks exclamation and question marks; n_plain_words words
    that end in a letter, a digit or one of . , ; : ) " '
    """
    raw = encode(text)
    words = raw.split()
    n = len(words)
    count = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    spaces = int(count[list(SPACES)].sum())
    code_points = len(raw) - int(count[0x80:0xC0].sum())
    lines = [line for line in raw.split(b"\n") if line.strip()] if b"\n" in raw else []
    repeated = 0
    if n > width:
        seen = windows(np.fromiter(map(hash, words), dtype=np.int64, count=n).view(np.uint64), width)
        order = np.argsort(seen, kind="stable")
        same = seen[order[1:]] == seen[order[:-1]]
        if same.any():
            twice = np.zeros(len(seen), dtype=bool)
            twice[order[1:][same]] = twice[order[:-1][same]] = True
            covered = np.zeros(n, dtype=bool)
            for i in range(width):
                covered[i:i + len(seen)] |= twice
            repeated = int(covered.sum())
    distinct = set(words)
    return (n, code_points - spaces, int(count[list(SYMBOLS)].sum()), len(lines) - len(set(lines)),
            repeated, int(count[65:91].sum()), int(count[97:123].sum()),
            int(count[48:58].sum()), int(count[0xC0:].sum()), int(count[33] + count[63]), len(distinct), len(FUNCTION_WORDS & distinct),
            sum(w[-1] in PLAIN_ENDS for w in words))


@F.pandas_udf(MEASURES)
def measures(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(t) for t in text], columns=MEASURES.names, dtype="int64")


@dataclass(frozen=True)
class Rule:
    """Votes to keep or to reject where its condition holds, else abstains.

    A rule that looks for one fault says nothing about texts without it.
    """
    name: str
    reject: str
    keep: str = "false"


RULES = (
    Rule("symbols", "n_symbols > 0.2 * n_words"),
    Rule("letters", "n_upper + n_lower + n_digits + n_other < 0.85 * word_chars",
         "n_upper + n_lower + n_digits + n_other >= 0.95 * word_chars"),
    Rule("word_ends", "n_plain_words < 0.8 * n_words"),
    Rule("letter_case", "n_upper > 0.6 * (n_upper + n_lower)"),
    Rule("shouting", "n_marks > 0.3 * n_words"),
    Rule("repetition", "n_repeat_words > 0.2 * n_words"),
    Rule("variety", "n_distinct < 0.2 * least(n_words, 500)"),
    Rule("lines", "n_dup_lines > 3"),
    Rule("word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule("function_words", "n_function_words = 0 AND n_words >= 30", "n_function_words >= 3"),
)


def vote_pattern(rules=RULES) -> Column:
    """One character per rule: k keep, r reject, - abstain."""
    return F.concat(*[F.when(F.expr(r.keep), "k").when(F.expr(r.reject), "r").otherwise("-")
                      for r in rules])


@dataclass(frozen=True)
class Model:
    """Estimated share of good documents, and how often each rule's votes are right."""
    good: float
    accuracy: tuple[float, ...]

    def posterior(self, pattern: Column) -> Column:
        """Probability that a document with these votes is good."""
        odds = F.lit(math.log(self.good / (1 - self.good)))
        for i, right in enumerate(self.accuracy):
            vote, weight = F.substring(pattern, i + 1, 1), math.log(right / (1 - right))
            odds += F.when(vote == "k", weight).when(vote == "r", -weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def estimate(patterns: dict[str, int], rules: int, steps: int = 200) -> Model:
    """Expectation-maximisation over the number of documents per vote pattern.

    A rule is taken to be right at least half the time, which ties the two
    classes to the meaning of the votes. Pseudo-counts keep rules that never
    vote, and empty collections, at their starting accuracy of 0.8.
    """
    names = sorted(patterns)
    n = np.array([patterns[p] for p in names], dtype=float)
    votes = np.array([list(p) for p in names]).reshape(len(names), rules)
    keep, reject = votes == "k", votes == "r"
    good, accuracy = 0.8, np.full(rules, 0.8)
    for _ in range(steps):
        odds = math.log(good / (1 - good)) + (keep * 1.0 - reject) @ np.log(accuracy / (1 - accuracy))
        kept = n / (1 + np.exp(-odds))
        before, good = good, float(np.clip((kept.sum() + 8) / (n.sum() + 10), 0.001, 0.999))
        accuracy = np.clip((kept @ keep + (n - kept) @ reject + 8) / (n @ (keep | reject) + 10), 0.5, 0.999)
        if abs(good - before) < 1e-9:
            break
    return Model(good, tuple(map(float, accuracy)))


def fit(measured: DataFrame, rules=RULES) -> Model:
    counts = measured.groupBy(vote_pattern(rules).alias("pattern")).count().collect()
    return estimate({r["pattern"]: r["count"] for r in counts}, len(rules))


def judge(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, Model]:
    """Measures, votes and posterior quality of every document, with the fitted model.

    ``docs`` needs doc_id and text; other columns are ignored. Gives one row
    per input row, repeated rows and null ids included: doc_id, the measures,
    votes and quality. A null or empty text has zero measures. An empty table
    gives no rows.
    """
    folder = f"{work_dir(spark)}/quality-{uuid.uuid4().hex}"
    docs.select("doc_id", measures("text").alias("m")).select("doc_id", "m.*").write.parquet(folder)
    measured = spark.read.parquet(folder)
    model = fit(measured)
    pattern = vote_pattern()
    return measured.select("*", pattern.alias("votes"), model.posterior(pattern).alias("quality")), model


# Texts too short to judge, or largely made of repeated passages, fail outright.
FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` judged good, with all their columns.

    The texts are measured a second time rather than joined to the verdicts:
    reading them again costs less than shuffling them.
    """
    _, model = judge(spark, docs)
    measured = (docs.select(F.struct("*").alias("document"), measures("text").alias("m"))
                .select("document", "m.*"))
    return (measured.filter(~F.expr(FAILED) & (model.posterior(vote_pattern()) >= 0.5))
            .select("document.*"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures, rule votes, posterior quality and verdict of every document."""
    judged, _ = judge(spark, spark.read.parquet(f"{base}/documents.parquet"))
    failed = F.expr(FAILED)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"),
        "votes", "quality")
