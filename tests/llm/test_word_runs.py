"""Word runs against a search over all starts and periods, on made-up word sequences."""

import random

import numpy as np

from wattlake.llm import word_runs


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def collapsed(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def samples():
    rng = random.Random(5)
    yield from ([], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 257, ["a", "b"] * 4, ["a", "b"] * 3 + ["a"])
    for _ in range(400):
        words = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.randint(1, 60))]
        for _ in range(rng.randint(0, 3)):  # loops, also within loops
            a = rng.randrange(len(words))
            b = rng.randint(a + 1, min(len(words), a + 12))
            words[a:b] = words[a:b] * rng.randint(2, 7) + words[a:rng.randint(a, b)]
        yield words
    phrase = [str(rng.randrange(500)) for _ in range(700)]
    yield phrase * 5 + phrase[:99]


def test_runs_match_a_search_over_all_periods():
    texts = list(samples())
    found, left = word_runs.describe([" ".join(t).encode() for t in texts])
    for words, runs, text in zip(texts, found, left):
        runs = [(r["start"], r["length"], r["period"]) for r in runs]
        assert runs == brute_runs(words), words
        assert text == collapsed(words, runs)


def test_texts_do_not_touch():
    found, _ = word_runs.describe([b"a a a", b"", b"a a a a", b"b a a a a a a"])
    assert [len(r) for r in found] == [0, 0, 0, 1]


def test_each_rule_is_a_pair_that_repeats_or_a_tree_node():
    words = np.array([3, 1, 4, 1, 5, 9, 2, 6, 5, 3] * 8, dtype=np.uint64)
    made = [len(np.unique(rule)) for rule, *_ in word_runs.rules(words, np.array([80]))]
    assert sum(made) < 25  # the loop is written once, then doubled


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (2, " \n\t", "x"), (None, "no\x0bno no\nno  no no yes", None),
            (3, "é ü " * 30_000, "x"), (4, "a a " * 6, "x"), (4, "a a " * 6, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in word_runs.word_runs(docs).collect()]
    assert sorted(found, key=str) == sorted([
        (1, [], ""), (2, [], ""), (2, [], ""), (None, [(0, 6, 1)], "no yes"), (3, [(0, 60_000, 2)], "é ü"),
        (4, [(0, 6, 1)], "a a"), (4, [(0, 6, 1)], "a a")], key=str)
    assert word_runs.word_runs(docs.limit(0)).count() == 0
