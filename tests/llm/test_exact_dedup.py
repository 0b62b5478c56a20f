"""Exact deduplication against SQL, under digest collisions and across restarts."""

import os

from pyspark.sql import functions as F

from tests.oracle import assert_same
from wattlake.llm import exact_dedup
from wattlake.llm.exact_dedup import find_copies
from wattlake.session import work_dir

SCHEMA = "doc_id long, text string, digest string, keep_id int"
ROWS = [(1, "Same text", "x", 0), (2, "same TEXT", None, 0), (3, None, "x", 0), (4, "", "x", 0),
        (5, "É", "x", 0), (6, "é", "x", 0), (7, "alone " * 5000, "x", 0), (8, "same text ", "x", 0)]
WANT = {1: (2, 2), 2: (2, 2), 3: (4, 2), 4: (4, 2), 5: (5, 1), 6: (6, 1), 7: (7, 1), 8: (8, 1)}


def answers(df):
    return {r.doc_id: (r.keep_id, r.group_size) for r in df.collect()}


def test_matches_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same(exact_dedup.exact_copies(spark, base), base, exact_dedup.EXACT_COPIES_SQL)


def test_odd_rows_and_clashing_columns(spark):
    assert answers(find_copies(spark, spark.createDataFrame(ROWS, SCHEMA))) == WANT


def test_colliding_digests_are_told_apart_by_content(spark):
    """A digest of two values makes most texts collide; the answer stays exact."""
    weak = lambda text: F.unhex(F.hex(F.length(text) % 2))
    assert answers(find_copies(spark, spark.createDataFrame(ROWS, SCHEMA), weak)) == WANT


def test_empty_table_and_repeated_ids(spark):
    assert find_copies(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    twice = spark.createDataFrame([ROWS[0], ROWS[0], (None, "b", "x", 0)], SCHEMA)
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in find_copies(spark, twice).collect()) == [
        (0, 1, True), (1, 2, True), (1, 2, True)]


def test_one_row_stays_per_text_whatever_the_ids(spark):
    rows = [(1, "Same", "a"), (1, "same", "b"), (1, "other", "c"), (2, "other", "d"), (2, "last", "e"),
            (None, "none", "f"), (None, "NONE", "g"), (None, "last", "h"), (3, None, "i"), (3, "", "j")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number string")
    left = exact_dedup.drop_copies(spark, docs)
    assert left.columns == docs.columns
    got = sorted((r.doc_id or 0, (r.text or "").lower()) for r in left.collect())
    assert got == [(0, "none"), (1, "same"), (2, "last"), (2, "other"), (3, "")]


def test_state_outlives_a_run(spark):
    folder = f"{work_dir(spark)}/late-arrivals"
    arrive = lambda rows: spark.createDataFrame(rows, exact_dedup.ARRIVAL).write.mode("append").parquet(
        os.path.join(folder, "arrivals"))
    for rows in ([(1, b"a", "f1"), (2, b"b", "f1")], [(9, b"a", "f2")]):
        arrive(rows)
        exact_dedup.register_arrivals(spark, f"{folder}/arrivals", f"{folder}/state")
    got = {bytes(r.digest): (r.keep_id, r.keep_locator, r.group_size)
           for r in exact_dedup.retained(spark, f"{folder}/state").collect()}
    assert got == {b"a": (9, "f2", 2), b"b": (2, "f1", 1)}
