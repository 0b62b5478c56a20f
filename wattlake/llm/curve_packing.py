"""Packing of documents into training sequences along a space-filling curve.

Documents are turned into hashed token-count vectors and projected to a few
dimensions. A Hilbert curve through that space puts similar documents next to
each other in one linear order, so each sequence holds related text. Spark
range-partitions the documents by their place on the curve, and every partition
fills sequences on its own.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.tokens import Encoder
from wattlake.session import work_dir

BUCKETS, DIMENSIONS, BITS = 1024, 4, 6


def directions(buckets: int = BUCKETS, dimensions: int = DIMENSIONS) -> np.ndarray:
    return np.random.default_rng(1).standard_normal((buckets, dimensions))


def project(ids: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """Place of a document: log counts of hashed tokens, at unit length, on random directions."""
    hashed = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(22)
    vector = np.log1p(np.bincount(hashed, minlength=len(onto)))
    return vector @ onto / max(np.linalg.norm(vector), 1e-9)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of grid coordinates below 2**bits.

    Coordinates are undone level by level (reflections and swaps), Gray-coded,
    and their bits interleaved.
    """
    x = [column.astype(np.int64) for column in cells.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            on = (x[i] >> level) & 1 == 1
            swap = np.where(on, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(on, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip = np.where((x[-1] >> level) & 1 == 1, flip ^ ((1 << level) - 1), flip)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for column in x:
            key = (key << 1) | (((column ^ flip) >> level) & 1)
    return key


def cut(documents: Iterable[tuple], length: int) -> Iterator[tuple]:
    """Lay documents (doc_id, ids) end to end and cut full sequences of ``length``.

    What is left at the end is cut into sequences whose lengths are powers of
    two, which need no padding. Yields doc_id, start, ids, doc_tokens,
    sequence number and offset.
    """
    held, filled, sequence = [], 0, 0
    for doc_id, ids in documents:
        start = 0
        while start < len(ids):
            piece = ids[start:start + length - filled]
            held.append((doc_id, start, piece, len(ids)))
            start, filled = start + len(piece), filled + len(piece)
            if filled == length:
                offset = 0
                for doc, at, part, total in held:
                    yield doc, at, part, total, sequence, offset
                    offset += len(part)
                held, filled, sequence = [], 0, sequence + 1
    sizes = [1 << b for b in range(filled.bit_length() - 1, -1, -1) if filled >> b & 1]
    offset = 0
    for doc, at, part, total in held:
        while len(part):
            piece = part[:sizes[0] - offset]
            yield doc, at, piece, total, sequence, offset
            at, part, offset = at + len(piece), part[len(piece):], offset + len(piece)
            if offset == sizes[0]:
                sizes, offset, sequence = sizes[1:], 0, sequence + 1


PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long, curve_key long")


def pack(spark: SparkSession, docs: DataFrame, tokenizer_file: str, length: int = 1024,
         end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    ``docs`` needs doc_id and text; other columns are ignored. A document is
    its text's ids (null text: none) and ``end_id``. Each id lies in exactly
    one piece. One row per piece: doc_id, start (ids of the document before
    it), length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id,
    offset in the sequence and the document's curve_key.

    Equal documents share a key and are ordered, and if need be spread over
    partitions, by doc_id. Repeated rows are packed as often as they occur. An
    empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, onto = Encoder(vocabulary.value), directions()
        for batch in batches:
            ids = [np.append(encoder.encode(text), encoder.dtype.type(end_id)) for text in batch["text"]]
            places = np.array([project(x, onto) for x in ids])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [x.tobytes() for x in ids], "id_bytes": encoder.dtype.itemsize}
                               | {f"x{i}": places[:, i] for i in range(DIMENSIONS)})

    axes = [f"x{i}" for i in range(DIMENSIONS)]
    folder = f"{work_dir(spark)}/packing-{uuid.uuid4().hex}"
    (docs.select("doc_id", "text")
     .mapInPandas(tokenise, "doc_id long, ids binary, id_bytes int, " + ", ".join(f"{a} double" for a in axes))
     .write.parquet(folder))
    tokenised = spark.read.parquet(folder)

    # Projections are close to normal: borders at its quantiles fill the cells evenly.
    moments = tokenised.agg(*[F.avg(a) for a in axes], *[F.stddev_pop(a) for a in axes]).first()
    borders = [[NormalDist(moments[i] or 0, moments[i + DIMENSIONS] or 1).inv_cdf(j / (1 << BITS))
                for j in range(1, 1 << BITS)] for i in range(DIMENSIONS)]

    @F.pandas_udf("long")
    def curve_key(*place: pd.Series) -> pd.Series:
        return pd.Series(hilbert_keys(np.stack(
            [np.searchsorted(b, p.to_numpy(), side="right") for b, p in zip(borders, place)], axis=1), BITS))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 40

        def documents():
            for batch in batches:
                for doc_id, ids, size, key in zip(batch["doc_id"], batch["ids"], batch["id_bytes"], batch["curve_key"]):
                    yield (doc_id, key), np.frombuffer(ids, dtype=f"<u{size}")

        rows = []
        for (doc_id, key), start, ids, total, sequence, offset in cut(documents(), length):
            rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, first + sequence, offset, key))
            if len(rows) == 5000:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        yield pd.DataFrame(rows, columns=columns)

    columns = [part.split()[0] for part in PIECES.split(", ")]
    return (tokenised.select("doc_id", "ids", "id_bytes", curve_key(*axes).alias("curve_key"))
            .repartitionByRange("curve_key", "doc_id").sortWithinPartitions("curve_key", "doc_id")
            .mapInPandas(fill, PIECES))


def packed_sequences(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum per piece."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack(spark, spark.read.parquet(f"{base}/documents.parquet"),
                  os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "curve_key")
