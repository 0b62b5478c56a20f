"""Text measures against a plain count, and the fitted model against labels."""

import os
import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from wattlake.llm import quality_votes as q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


@given(st.text(alphabet="ab \n\t é|#😀", max_size=120))
def test_measures_equal_a_plain_count(text):
    assert q.measure_text(text)[:5] == plain_measures(text)


def test_verdicts_agree_with_labels(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(base, "labels.parquet"))
    judged = q.document_quality(spark, base).filter("n_words >= 10").select("doc_id", "kept")
    rows = judged.join(labels, "doc_id").groupBy("quality", "kept").count().collect()
    n = {(r[0], r[1]): r[2] for r in rows}
    kept_good = n.get((1, True), 0) / (n.get((1, True), 0) + n.get((1, False), 0))
    dropped_bad = n.get((0, False), 0) / (n.get((0, True), 0) + n.get((0, False), 0))
    assert kept_good > 0.99 and dropped_bad > 0.9, (kept_good, dropped_bad)


def test_odd_rows(spark):
    good = "the cat and the dog of this house are in a garden with many old trees tonight"
    schema = "doc_id long, text string, n_words string, m string, document int"
    rows = [(1, good, "x", None, 1), (1, good, "x", None, 1), (None, good, "x", "y", 2),
            (2, None, "x", "y", 2), (3, "", "x", "y", 2), (4, "$$$ ||| " * 30000, "x", "y", 2)]
    docs = spark.createDataFrame(rows, schema)
    assert sorted(map(tuple, q.keep_good(spark, docs).collect()), key=str) == sorted(rows[:3], key=str)
    assert q.judge(spark, docs)[0].count() == len(rows)
    empty = spark.createDataFrame([], schema)
    assert q.keep_good(spark, empty).count() == 0
