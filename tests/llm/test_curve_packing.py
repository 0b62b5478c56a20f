"""Curve, tokens and packing: neighbours stay close, every id is packed exactly once."""

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from wattlake.llm import curve_packing
from wattlake.llm.tokens import Encoder

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PLAIN = Tokenizer.from_file(FILE)


@pytest.fixture(scope="module")
def encoder():
    with open(FILE, encoding="utf-8") as f:
        return Encoder(f.read())


@given(text=st.text(alphabet="ab'sé \n\t 1.,😀", max_size=60) | st.text(max_size=40))
def test_ids_equal_those_of_the_tokenizer_file(encoder, text):
    assert encoder.encode(text).tolist() == PLAIN.encode(text, add_special_tokens=False).ids


def test_special_token_strings(encoder):
    text = "one <|endoftext|> two<|endoftext|>"
    assert encoder.encode(text).tolist() == PLAIN.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("dimensions,bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = curve_packing.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def check_pieces(docs, pieces, length):
    """Every id in exactly one piece, sequences gapless, nothing to pad but at powers of two."""
    want = defaultdict(list)
    for doc_id, text in docs:
        want[doc_id].append([*PLAIN.encode(text or "", add_special_tokens=False).ids, 0])
    own, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    assert own.keys() == want.keys()
    for doc_id, parts in own.items():
        if len(want[doc_id]) == 1:
            parts.sort(key=lambda p: p.start)
            ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in parts])
            assert ids.tolist() == want[doc_id][0] and {p.doc_tokens for p in parts} == {len(ids)}
            assert [p.start for p in parts] == [0, *np.cumsum([p.length for p in parts])[:-1]]
        else:
            assert sum(p.length for p in parts) == sum(map(len, want[doc_id]))
    for parts in sequences.values():
        end = 0
        for offset, size in sorted(parts):
            assert offset == end
            end += size
        assert end <= length and end & (end - 1) == 0


def test_all_documents_are_packed_once(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    check_pieces([(r.doc_id, r.text) for r in docs.collect()],
                 curve_packing.pack(spark, docs, FILE).collect(), 1024)
    digest = curve_packing.packed_sequences(spark, sf0001).filter("start = 0 AND length = doc_tokens").first()
    text = docs.filter(docs.doc_id == digest.doc_id).first().text
    ids = [*PLAIN.encode(text, add_special_tokens=False).ids, 0]
    assert digest.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_odd_rows(spark):
    rows = [(1, None, "x", 1), (2, "", "x", 1), (3, "same text", None, 1), (3, "same text", None, 1),
            (4, "long words here " * 20000, "x", 1)]
    schema = "doc_id long, text string, ids string, curve_key int"
    docs = spark.createDataFrame(rows, schema)
    check_pieces([r[:2] for r in rows], curve_packing.pack(spark, docs, FILE, 64).collect(), 64)
    assert curve_packing.pack(spark, spark.createDataFrame([], schema), FILE).count() == 0


def test_copies_are_neighbours(spark):
    texts = ["red green blue yellow " * 40, "uno dos tres cuatro " * 40, "eins zwei drei vier " * 40]
    docs = spark.createDataFrame([(i, texts[i % 3]) for i in range(60)], "doc_id long, text string").coalesce(1)
    rows = curve_packing.pack(spark, docs, FILE).filter("start = 0").select("doc_id", "curve_key").collect()
    assert len({(r.doc_id % 3, r.curve_key) for r in rows}) == 3
