"""SentencePiece encoding and decoding with forward scores shared between words.

A text splits into marked words: each word with the space marks before it. A
batch's distinct marked words are sorted, so that words with a common prefix
follow each other as in a depth-first walk of their trie. The Viterbi pass over
a word then starts from the forward scores of the prefix it shares with the
word before, and only works out the rest.

A vocabulary built by merging allows a piece after another one only if merging
their joined text would end in these two pieces. That leaves one path, the one
that merging the whole word gives. For a vocabulary of independent pieces every
step is allowed and the best score wins.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
WORDS = re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")


class Vocabulary:
    """Pieces, scores and byte ids of a model file, and the words encoded so far."""

    def __init__(self, model: bytes, merging: bool = True, remember: int = 400_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.merging, self.remember = merging, remember
        ids = range(self.model.vocab_size())
        text = [self.model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (self.model.is_byte(i) or self.model.is_control(i)
                                        or self.model.is_unknown(i) or self.model.is_unused(i))]
        self.ids = {text[i]: i for i in plain}
        self.scores = {text[i]: self.model.get_score(i) for i in plain}
        self.lowest = min(self.scores.values(), default=0.0) - 10
        self.bytes = {int(text[i][1:-1], 16): i for i in ids if self.model.is_byte(i)}
        self.raw = [bytes([int(t[1:-1], 16)]) if self.model.is_byte(i) else t.encode() for i, t in enumerate(text)]
        # Scores of pieces, and None for texts that only end one: no longer piece ends with anything else.
        self.endings = {p[i:]: None for p in self.ids for i in range(1, len(p))} | self.scores
        self.allowed: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a short text: the best-scoring neighbours merge first, the leftmost of equals."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def follows(self, before: str, piece: str) -> bool:
        """Whether ``piece`` may come after ``before`` (empty at the start of a word)."""
        found = self.allowed.get((before, piece))
        if found is None:
            if len(self.allowed) >= 2_000_000:
                self.allowed.clear()
            found = self.merge(before + piece) == ([before, piece] if before else [piece])
            self.allowed[before, piece] = found
        return found

    def paths(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Best pieces of each word; the words come sorted."""
        last, outside, endings, allowed = "", object(), self.endings, self.allowed
        forward = [(0.0, "")]  # by position: score and last piece of the best path that ends there
        for word in words:
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            del forward[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                best = None
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    score = endings.get(piece, outside)
                    if score is outside:
                        if end - start > 1:
                            break
                        score = self.lowest
                    if score is None:
                        continue
                    total, before = forward[start]
                    if not self.merging:
                        best = max(best or (-math.inf, ""), (total + score, piece))
                    elif allowed.get((before, piece)) or ((before, piece) not in allowed and self.follows(before, piece)):
                        best = total + score, piece
                        break  # no other step leads here
                forward.append(best)
            path, end = [], len(word)
            while end:
                path.append(forward[end][1])
                end -= len(path[-1])
            last = word
            yield word, path[::-1]

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Ids of each text; characters outside the vocabulary become byte ids."""
        split = [WORDS.findall(self.model.normalize(t or "")) for t in texts]
        new = set().union(*split) - self.words.keys()
        for word, path in self.paths(sorted(new)):
            ids = [self.ids.get(piece) for piece in path]
            if None in ids:
                ids = [i for piece, known in zip(path, ids) for i in (
                    [self.bytes.get(b, self.model.unk_id()) for b in piece.encode()] if known is None else [known])]
            self.words[word] = array("i", ids).tobytes()
        found = [np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype=np.int32) for words in split]
        if len(self.words) > self.remember:  # the frequent words are among the first, which stay
            for word in new:
                del self.words[word]
        return found

    def decode(self, ids: Iterable[int]) -> str:
        """Text of a sequence of ids, without the mark put before every text."""
        text = b"".join([self.raw[i] for i in ids]).decode("utf-8", "replace")
        return text.replace(MARK, " ").removeprefix(" ")


@lru_cache(maxsize=1)
def loaded(model: bytes) -> Vocabulary:
    """One vocabulary per worker process, with the words of its earlier tasks."""
    return Vocabulary(model)


def encode(spark: SparkSession, docs: DataFrame, model_file: str) -> DataFrame:
    """Ids and decoded text of every document: doc_id, ids, decoded.

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty
    text has no ids. Every row is answered, repeated ones too.
    """
    with open(model_file, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = loaded(model.value)
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at:at + 2000]
                ids = vocabulary.encode(part["text"])
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids, "decoded": [vocabulary.decode(i.tolist()) for i in ids]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of all documents, with the text decoded from them."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return encode(spark, docs, os.path.join(tokenizer_dir, "piece_bpe_32k.model")).select(
        "doc_id", F.size("ids").cast("long").alias("n_ids"), "ids", "decoded")
