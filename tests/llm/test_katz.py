"""The language model against a plain dictionary version, its sums, and held-out texts."""

import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from wattlake.llm import katz
from wattlake.llm.text import word_hashes


def tokens(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


def history(word):
    """Hash of a previous word; None stands for the start of a text."""
    return int(word_hashes(word.encode())[0]) if word else katz.START


def histories(own):
    return map(history, [None, *own[:-1]])


def plain_model(texts):
    """Probability of a word after another one, over plain dictionaries."""
    pair, word = Counter(), Counter()
    for text in texts:
        own = tokens(text)
        word.update(own)
        pair.update(zip(histories(own), own))
    of_words = katz.discounts(Counter(min(c, 7) for c in word.values()))
    of_pairs = katz.discounts(Counter(min(c, 7) for c in pair.values()))
    less = lambda c, d: c * d.get(c, 1)
    total = word.total()
    kept = sum(less(c, of_words) for c in word.values())
    total = total if kept < total else total + 1
    alone = lambda w: less(word[w], of_words) / total if w in word else 1 - kept / total
    after = defaultdict(dict)
    for (h, w), c in pair.items():
        after[h][w] = c

    def probability(w, h):
        seen = after.get(h)
        if not seen:
            return alone(w)
        n, held = sum(seen.values()), sum(less(c, of_pairs) for c in seen.values())
        n = n if held < n else n + 1
        if w in seen:
            return less(seen[w], of_pairs) / n
        return (1 - held / n) / (1 - sum(map(alone, seen))) * alone(w)
    return probability, word, after


def check(spark, docs, learn):
    rows = docs.collect()
    probability, word, after = plain_model([r.text for r in rows if learn(r.doc_id)])
    model = katz.train(spark, docs.filter(docs.doc_id.isin([r.doc_id for r in rows if learn(r.doc_id)])))
    assert (model.tokens, model.words) == (word.total(), len(word))
    got = {r.doc_id: r for r in katz.score(spark, docs, model).collect()}
    assert len(got) == len(rows)
    for row in rows:
        own, r = tokens(row.text), got[row.doc_id]
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in word for w in own))
        base = sum(math.log10((word[w] + 1) / (word.total() + len(word) + 1)) for w in own)
        assert r.base_score == pytest.approx(base, rel=1e-9)
        full = sum(math.log10(probability(w, h)) for h, w in zip(histories(own), own))
        assert r.score == pytest.approx(full, rel=1e-6)
    return probability, word, after


def test_scores_equal_plain_model_and_sum_to_one(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    probability, word, after = check(spark, docs, lambda i: zlib.crc32(str(i).encode()) % 7 != 2)
    for before in [*list(after)[:20], "never seen"]:
        assert sum(probability(w, before) for w in [*word, "a new word"]) == pytest.approx(1)


def test_odd_rows(spark):
    schema = "doc_id long, text string, word string, score string"
    rows = [(1, "a b a b a b", "x", "y"), (2, None, "x", "y"), (3, "", "x", "y"), (4, "A B é É", None, "y"),
            (5, "many words here " * 40000, "x", "y")]
    docs = spark.createDataFrame(rows, schema)
    check(spark, docs, lambda i: i != 4)
    empty = spark.createDataFrame([], schema)
    nothing = katz.train(spark, empty)
    assert katz.score(spark, empty, nothing).count() == 0
    assert katz.score(spark, docs, nothing).filter("isnan(score) OR score IS NULL").count() == 0
    twice = spark.createDataFrame([rows[0], rows[0], (None, "a", "x", "y")], schema)
    assert {(r.doc_id, r.n_tokens) for r in katz.score(spark, twice, nothing).collect()} == {(1, 14), (None, 2)}


def test_held_out_texts_are_likelier_than_under_words_alone(spark, sf001):
    out = katz.text_probabilities(spark, sf001).filter("held_out").groupBy().sum("score", "base_score").first()
    assert out[0] > out[1]
