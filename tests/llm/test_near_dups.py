"""Near-duplicate groups against all pairs of full shingle sets."""

import itertools
import random
import re

import numpy as np
import pandas as pd
from hypothesis import given
from hypothesis import strategies as st

from wattlake.llm import near_dups
from wattlake.llm.text import lower, word_hashes


def shingle_set(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent=85):
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        x, y = sets[a], sets[b]
        if x and y and min(len(x), len(y)) * 100 >= percent * max(len(x), len(y)) \
                and 100 * len(x & y) >= percent * len(x | y) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i], group[i] == i) for i in sets)


def family(seed, members, words=120, changes=6):
    """Made-up texts that differ in a few words, so that their similarities lie around the limit."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(5000)}" for _ in range(words)]
    for _ in range(members):
        text = list(base)
        for _ in range(rng.randrange(changes)):
            text[rng.randrange(words)] = f"x{rng.randrange(10**6)}"
        yield " ".join(text)


@given(st.lists(st.text(alphabet="abAB \n\t\xa0é", max_size=30), max_size=4))
def test_word_hashes_tell_words_apart(texts):
    words = [w for t in texts for w in lower(t).split()]
    hashes = [h for t in texts for h in word_hashes(lower(t)).tolist()]
    assert len(words) == len(hashes) and len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_groups_equal_brute_force_on_real_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = sorted(map(tuple, near_dups.group_near_dups(spark, docs).collect()))
    assert got == brute_force([(r.doc_id, r.text) for r in docs.collect()])


def test_crowded_regions_lose_no_link(spark):
    texts = [t for seed, size in enumerate((400, 60, 30, 5, 2)) for t in family(seed, size)]
    rows = list(enumerate(texts))
    random.Random(0).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, near_dups.group_near_dups(spark, docs).collect()))
    assert got == brute_force(rows)


def star(copies):
    """Made-up copies, edited separately: similar enough to the original only, never to each other."""
    rng = random.Random(3)
    original = [f"w{i}" for i in range(304)]
    rows = [(copies, " ".join(original))]
    for i in range(copies):
        text = list(original)
        for at in rng.sample(range(5, 300, 6), 4):
            text[at] = f"x{i}-{at}"
        rows.append((i, " ".join(text)))
    return rows


def test_crowd_is_joined_through_its_original(spark):
    docs = spark.createDataFrame(star(3000), "doc_id long, text string").repartition(8)
    assert near_dups.group_near_dups(spark, docs).filter("component_id != 0").count() == 0


def test_blocks_find_what_no_forest_does(spark):
    docs = spark.createDataFrame(star(600), "doc_id long, text string")
    crowded = docs.mapInPandas(near_dups.sketch, "doc_id long, n_shingles long, set_id binary, signature binary") \
        .selectExpr("doc_id AS node", "n_shingles", "signature")
    search = near_dups.Search(spark, docs, 85)
    regions = crowded.selectExpr("1L AS region", "node")
    links = search.compare(crowded, regions, spark.createDataFrame([], "node long, joined long"))
    assert {(min(r), max(r)) for r in links.collect()} == {(i, 600) for i in range(600)}


def test_texts_that_share_an_id_are_told_apart(spark):
    near, other = [*family(1, 1, changes=1), *family(2, 1, changes=1)]
    rows = [(1, near), (1, other), (2, near + " end"), (None, near + " last"), (None, other[3:])]
    for order in (rows, rows[::-1]):
        kept = near_dups.keep_one_of_each(spark, spark.createDataFrame(order, "doc_id long, text string")).collect()
        assert sorted(near.split()[50] in r.text.split() for r in kept) == [False, True]


def test_odd_rows(spark):
    schema = "doc_id long, text string, node int, set_id string"
    rows = [(1, None, 1, "x"), (2, "", 1, "x"), (3, " \n", 1, "x"), (4, "two words", 1, "x"), (5, "Two  WORDS", 1, None),
            (6, "two", 1, "x"), (7, "long text of words " * 30000, 1, "x"), (8, "long text of words " * 30001, 1, "x"),
            (9, "nine", 1, "x"), (9, "nine", 1, "x"), (None, "two words", 1, "x")]
    docs = spark.createDataFrame(rows, schema)
    got = {(r.doc_id, r.component_id, r.kept) for r in near_dups.group_near_dups(spark, docs).collect()}
    assert got == {(1, 1, True), (2, 2, True), (3, 3, True), (4, 4, True), (5, 4, False), (6, 6, True),
                   (7, 7, True), (8, 7, False), (9, 9, True), (None, None, True)}
    assert near_dups.keep_one_of_each(spark, docs).count() == len(rows) - 3  # the row without doc_id is a copy too
    assert near_dups.group_near_dups(spark, spark.createDataFrame([], schema)).count() == 0


def test_pairs_that_share_many_regions_are_met_once():
    """Every region is a batch of its own, as if each were in another task."""
    texts = pd.DataFrame({"doc_id": range(20), "text": list(family(4, 20, changes=3))})
    nodes = next(near_dups.sketch([texts])).rename(columns={"doc_id": "node"})

    def met(joined):
        rows = next(near_dups.plant(*near_dups.REGIONS, True)([nodes.assign(joined=joined)]))
        regions = [r for _, r in rows.sort_values(["region", "following", "node"]).groupby("region")]
        return pd.concat(near_dups.meet(85, near_dups.REGIONS[1])(regions))
    apart = met(range(20))
    assert len(apart) > 100 and not apart.duplicated().any()
    assert met(0).empty


def test_signatures_estimate_similarity():
    a = np.unique(np.random.default_rng(0).integers(1 << 63, size=3000, dtype=np.uint64))
    same = near_dups.signature(a[:2000]) == near_dups.signature(a[500:2500])
    assert abs(same.mean() - 1500 / 2500) < 0.15
