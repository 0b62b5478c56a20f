"""Exact deduplication of documents with a stream that keeps its keys on disk.

Every document arrives in a stream as one narrow row: digest of its normalised
text, identifier and locator of its content. The stream's state, held by
RocksDB and checkpointed to the shared work folder, has one entry per digest:
the largest identifier seen, that document's locator and the number of
arrivals. It has no expiry, so a document that arrives years later still meets
its copy. Equal digests are only a hint: the full texts behind them are
compared before any document is dropped.

Everything runs on Spark's own expressions and operators.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.session import brief_shuffles, work_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ARRIVAL = "doc_id long, digest binary, locator string"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normal_text(text: Column) -> Column:
    """The text that decides equality: A-Z in lower case, null as the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def register_arrivals(spark: SparkSession, arrivals_dir: str, state_dir: str,
                      files_per_batch: int = 1000) -> None:
    """Fold every arrival file not yet seen into the stream's state, then stop.

    Calling it again with the same folders continues from the checkpoint. The
    number of state partitions is fixed by the first call.
    """
    session = spark.newSession()  # its own settings; the caller's session keeps its state store
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Else every state partition takes megabytes of disk in advance, however little it holds.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    arrivals = (session.readStream.schema(ARRIVAL)
                .option("maxFilesPerTrigger", files_per_batch).parquet(arrivals_dir))
    state = arrivals.groupBy("digest").agg(F.max(F.struct("doc_id", "locator")).alias("keeper"),
                                           F.count("*").alias("arrivals"))
    (state.writeStream.outputMode("update").format("noop")
     .option("checkpointLocation", state_dir).trigger(availableNow=True).start().awaitTermination())


def retained(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stream's state: digest, keep_id, keep_locator, group_size."""
    state = spark.read.format("statestore").load(state_dir)
    return state.select("key.digest", F.col("value.max.doc_id").alias("keep_id"),
                        F.col("value.max.locator").alias("keep_locator"),
                        F.col("value.count").alias("group_size"))


def find_copies(spark: SparkSession, docs: DataFrame, digest=sha256) -> DataFrame:
    """Say for every document whether it stays and which document stands for it.

    ``docs`` needs doc_id and text; further columns are ignored, whatever their
    names. Of equal texts the one with the largest doc_id stays. Returns one
    row per input row: doc_id, keep_id, group_size, kept, digest and
    keep_locator (file of the document that stays, empty for rows that come
    from no file).

    A null text equals the empty text. Rows that repeat a doc_id count as
    copies and get the same answer. A row without doc_id never stands for
    others unless its whole group has none. An empty table gives no rows.

    ``digest`` maps a text column to a binary digest; two texts that share one
    are told apart by their full content.
    """
    folder = f"{work_dir(spark)}/exact-dedup-{uuid.uuid4().hex}"
    (docs.select("doc_id", digest(normal_text(F.col("text"))).alias("digest"),
                 F.input_file_name().alias("locator"))
     .write.parquet(f"{folder}/arrivals"))
    register_arrivals(spark, f"{folder}/arrivals", f"{folder}/state")

    arrivals = spark.read.schema(ARRIVAL).parquet(f"{folder}/arrivals").select("doc_id", "digest")
    with brief_shuffles(spark):
        arrivals.join(retained(spark, f"{folder}/state"), "digest").write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    # Full texts of the hits only, joined by the unique id so that a large
    # group of copies stays spread; min and max collapse it before the shuffle.
    # A sorted merge at any size: the number of hits grows with the collection.
    hits = found.filter("group_size > 1").select("doc_id", "digest")
    texts = docs.select("doc_id", normal_text(F.col("text")).alias("content")).join(hits.hint("merge"), "doc_id")
    mixed = (texts.groupBy("digest").agg(F.min("content").alias("first"), F.max("content").alias("last"))
             .filter("first != last").select("digest"))
    with brief_shuffles(spark):
        mixed.write.parquet(f"{folder}/mixed")
    mixed = spark.read.parquet(f"{folder}/mixed")
    columns = ["doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"),
               "digest", "keep_locator"]
    if mixed.isEmpty():
        return found.select(*columns)

    # Different texts share a digest: group these by the text itself.
    rows = docs.select("doc_id", normal_text(F.col("text")).alias("content"),
                       F.input_file_name().alias("locator"))
    rows = rows.withColumn("digest", digest(F.col("content"))).join(mixed, "digest", "left_semi")
    groups = rows.groupBy("digest", "content").agg(F.max(F.struct("doc_id", "locator")).alias("keeper"),
                                                   F.count("*").alias("group_size"))
    apart = rows.drop("locator").join(groups, ["digest", "content"]).select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size", "digest",
        F.col("keeper.locator").alias("keep_locator"))
    return (found.join(mixed, "digest", "left_anti").select(*columns)
            .unionByName(apart.select(*columns)))


def drop_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per normalised text, with all its columns.

    It is one with the largest doc_id. Of several such rows any one stays.
    """
    # Identifier and text decide together: rows may share either, and identifiers may be missing.
    key = lambda digest: F.concat_ws(" ", F.hex(digest), F.col("doc_id").cast("string"))
    kept = find_copies(spark, docs).filter("kept").select(key(F.col("digest")).alias("kept_key"))
    rows = docs.select(F.struct("*").alias("row"), key(sha256(normal_text(F.col("text")))).alias("kept_key"))
    # The join has sorted the rows by their key already, so numbering them moves no text again.
    number = F.row_number().over(Window.partitionBy("kept_key").orderBy("kept_key"))
    return (rows.join(kept.hint("merge"), "kept_key", "left_semi").withColumn("number", number)
            .filter("number = 1").select("row.*"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Exact copies among all documents, with the SHA-256 of each normalised text."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    return find_copies(spark, docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


EXACT_COPIES_SQL = r"""
WITH d AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz') AS t FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
  doc_id = max(doc_id) OVER w AS kept, sha256(t) AS text_sha256
FROM d WINDOW w AS (PARTITION BY t)"""
