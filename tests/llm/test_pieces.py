"""Piece ids against the sentencepiece library, best paths against all paths, and round trips."""

import os

import pytest
from hypothesis import given
from hypothesis import strategies as st

from wattlake.llm import pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    with open(FILE, "rb") as f:
        return pieces.Vocabulary(f.read())


@given(texts=st.lists(st.text(alphabet="aehinorst ▁\n\té😀한.,", max_size=40) | st.text(max_size=20), max_size=5))
def test_ids_equal_the_library_and_decode(vocabulary, texts):
    ids = [i.tolist() for i in vocabulary.encode(texts)]
    assert ids == vocabulary.model.encode(texts)
    assert [vocabulary.decode(i) for i in ids] == [t.replace("▁", " ") for t in texts]


def all_paths(word):
    yield from ([word[:i], *rest] for i in range(1, len(word)) for rest in all_paths(word[i:]))
    yield [word]


def test_independent_pieces_take_the_best_score():
    with open(FILE, "rb") as f:
        free = pieces.Vocabulary(f.read(), merging=False)
    words = sorted(["▁the", "▁then", "▁there", "▁other", "▁hello", "▁help", "▁straße"])
    score = lambda path: sum(free.scores.get(p, free.lowest if len(p) == 1 else float("-inf")) for p in path)
    for word, path in free.paths(words):
        assert "".join(path) == word and score(path) == max(map(score, all_paths(word)))


def test_rows(spark, sf0001, vocabulary):
    schema = "doc_id long, text string, ids string"
    rows = [(1, None, "x"), (2, "", "x"), (3, "same", "x"), (3, "same", "x"), (None, "a  b ", None), (4, "long " * 200000, "x"),
            (5, "x" * 100000, "x")]
    got = pieces.encode(spark, spark.createDataFrame(rows, schema), FILE).collect()
    assert sorted((r.doc_id or 0, r.decoded) for r in got) == sorted((r[0] or 0, r[1] or "") for r in rows)
    assert pieces.encode(spark, spark.createDataFrame([], schema), FILE).count() == 0
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    for row in pieces.document_pieces(spark, sf0001).collect():
        assert row.decoded == texts[row.doc_id] and row.ids == vocabulary.model.encode(texts[row.doc_id])
