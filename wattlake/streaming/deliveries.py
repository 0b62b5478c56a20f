"""Structured Streaming over series deliveries: latest value per cell and hourly totals.

Deliveries land as Parquet files in a folder. A streaming query reads them
with the declared schema and, per micro-batch (``foreachBatch``):

1. reduces the batch to its latest delivery per cell (file, area, stamp text);
2. reads the stored latest values of just those cells from earlier batches;
3. writes the new latest values of the touched cells into ``updates/batch_id=N``;
4. writes total deltas per (file, country, stamp) into ``deltas/batch_id=N``:
   the new value's contribution minus the replaced value's.

Both writes overwrite only their own ``batch_id`` partition and read state
only from earlier batches, so a batch replayed after a failure rewrites the
same rows: nothing is lost or counted twice. Offsets live in the query's
checkpoint folder, so a restarted query resumes after the last committed batch.

Every ``compact_every`` batches the history is folded into
``compacted_updates/upto=N`` and ``compacted_deltas/upto=N``; readers start
from the newest compaction and add only later batch partitions, so the work
per batch does not grow with the number of batches already processed.

The upserted table is the latest value per cell over the compaction and the
later update partitions; the totals are the sums of the deltas per group.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.session import work_dir
from wattlake.sources.tables import SCHEMAS, table_path

CELL_KEY = ["file_name", "area", "ts_text"]
GROUP_KEY = ["file_name", "country", "ts_text"]
FILES_PER_BATCH = 1000  # of a table that is there as a whole


def _latest(df: DataFrame) -> DataFrame:
    best = F.max(F.struct(F.col("received_at"), F.col("value").isNotNull().alias("_has"),
                          F.col("value"), F.col("country"))).alias("_b")
    return df.groupBy(*CELL_KEY).agg(best).select(
        *CELL_KEY, "_b.value", "_b.received_at", "_b.country")


def _rank(prefix: str):
    return F.struct(F.col(f"{prefix}received_at"), F.col(f"{prefix}value").isNotNull(),
                    F.col(f"{prefix}value"), F.col(f"{prefix}country"))


def _compactions(spark: SparkSession, state_dir: str, kind: str) -> list[int]:
    """Batch ids of completed compactions (folders ``upto=N`` holding a _SUCCESS marker)."""
    path = os.path.join(state_dir, f"compacted_{kind}")
    if not _has_parquet(spark, path):
        return []
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    done = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(
                spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append(int(name[len("upto="):]))
    return sorted(done)


def _state(spark: SparkSession, state_dir: str, kind: str, below_batch: int) -> DataFrame | None:
    """Rows of ``kind`` ('updates' or 'deltas') from batches before ``below_batch``.

    Reads the newest compaction taken before that batch plus the batch
    partitions after it, so a reader never scans the whole history.
    """
    done = [c for c in _compactions(spark, state_dir, kind) if c < below_batch]
    path = os.path.join(state_dir, kind)
    parts = []
    lower = -1
    if done:
        lower = done[-1]
        parts.append(spark.read.parquet(os.path.join(state_dir, f"compacted_{kind}", f"upto={lower}")))
    if _has_parquet(spark, path):
        recent = spark.read.parquet(path).filter(
            (F.col("batch_id") > lower) & (F.col("batch_id") < below_batch)).drop("batch_id")
        parts.append(recent)
    if not parts:
        return None
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def _stored(spark: SparkSession, state_dir: str, below_batch: int) -> DataFrame | None:
    return _state(spark, state_dir, "updates", below_batch)


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*GROUP_KEY).agg(F.sum("d_total").alias("d_total"),
                                          F.sum("d_count").alias("d_count"),
                                          F.sum("d_rows").alias("d_rows"))


def compact(spark: SparkSession, state_dir: str, upto_batch: int) -> None:
    """Fold every batch up to ``upto_batch`` into one latest-value and one delta table.

    Written to ``compacted_*/upto=N`` (overwritten if replayed); later readers
    start from it. Superseded partitions stay in place and are never read.
    """
    updates = _state(spark, state_dir, "updates", upto_batch + 1)
    deltas = _state(spark, state_dir, "deltas", upto_batch + 1)
    if updates is not None:
        _latest(updates).write.mode("overwrite").parquet(
            os.path.join(state_dir, "compacted_updates", f"upto={upto_batch}"))
    if deltas is not None:
        _sum_deltas(deltas).write.mode("overwrite").parquet(
            os.path.join(state_dir, "compacted_deltas", f"upto={upto_batch}"))


def _has_parquet(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path)


def apply_batch(spark: SparkSession, state_dir: str, batch: DataFrame, batch_id: int,
                compact_every: int = 10) -> None:
    """Fold one micro-batch into the stored state (idempotent per batch_id)."""
    new = _latest(batch).persist()
    stored = _stored(spark, state_dir, batch_id)
    if stored is None:
        merged = new.select(*CELL_KEY, "value", "received_at", "country",
                            *[F.lit(None).cast(t).alias(f"old_{c}") for c, t in
                              [("value", "double"), ("received_at", "timestamp"),
                               ("country", "string")]])
    else:
        old = _latest(stored.join(new.select(*CELL_KEY), CELL_KEY, "left_semi")).select(
            *CELL_KEY, *[F.col(c).alias(f"old_{c}") for c in ("value", "received_at", "country")])
        merged = new.join(old, CELL_KEY, "left")
    newer = F.col("old_received_at").isNull() | (_rank("") > _rank("old_"))
    changed = merged.filter(newer)
    changed.select(*CELL_KEY, "value", "received_at", "country") \
        .write.mode("overwrite").parquet(os.path.join(state_dir, "updates", f"batch_id={batch_id}"))
    plus = changed.select(*GROUP_KEY, F.col("value").alias("d_total"),
                          F.when(F.col("value").isNotNull(), 1).otherwise(0).alias("d_count"),
                          F.lit(1).alias("d_rows"))
    minus = changed.filter(F.col("old_received_at").isNotNull()).select(
        "file_name", F.col("old_country").alias("country"), "ts_text",
        (-F.col("old_value")).alias("d_total"),
        F.when(F.col("old_value").isNotNull(), -1).otherwise(0).alias("d_count"),
        F.lit(-1).alias("d_rows"))
    _sum_deltas(plus.unionByName(minus)).write.mode("overwrite").parquet(
        os.path.join(state_dir, "deltas", f"batch_id={batch_id}"))
    new.unpersist()
    if compact_every > 0 and (batch_id + 1) % compact_every == 0:
        compact(spark, state_dir, batch_id)


def run_delivery_stream(spark: SparkSession, source_dir: str, state_dir: str,
                        glob: str = "*.parquet", files_per_batch: int = 1,
                        compact_every: int = 10) -> None:
    """Process every delivery file available now, then stop (resumable)."""
    stream = (spark.readStream.schema(SCHEMAS["profile_points"])
              .option("pathGlobFilter", glob)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: apply_batch(spark, state_dir, df, batch_id,
                                                            compact_every))
             .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def upserted(spark: SparkSession, state_dir: str) -> DataFrame:
    """Latest value per (file_name, area, ts_text) over all processed batches."""
    return _latest(_state(spark, state_dir, "updates", 2**62)).select(
        *CELL_KEY, "value", "received_at")


def totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Hourly totals per (file_name, country, ts_text) with late corrections applied."""
    deltas = _state(spark, state_dir, "deltas", 2**62)
    agg = deltas.groupBy(*GROUP_KEY).agg(F.sum("d_total").alias("total"),
                                         F.sum("d_count").alias("n_areas"),
                                         F.sum("d_rows").alias("n_rows"))
    return agg.filter(F.col("n_rows") > 0).select(
        *GROUP_KEY, F.when(F.col("n_areas") > 0, F.col("total")).alias("total"),
        F.col("n_areas").cast("long").alias("n_areas"))


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Path, size and modification time of every file that ``path`` (a glob) leads to."""
    glob = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = glob.getFileSystem(spark._jsc.hadoopConfiguration())
    found = []
    for status in fs.globStatus(glob) or []:
        for each in fs.listStatus(status.getPath()):
            found.append(f"{each.getPath()}|{each.getLen()}|{each.getModificationTime()}")
    return sorted(found)


def _state_dir(spark: SparkSession, source_dir: str, glob: str) -> str:
    """State folder of a table as it is now: a replaced table starts with fresh state."""
    version = "\n".join([source_dir, glob, *_versions(spark, os.path.join(source_dir, glob))])
    return os.path.join(work_dir(spark), "deliveries", hashlib.sha1(version.encode()).hexdigest()[:16])


def _delivered_table(spark: SparkSession, base: str) -> str:
    """Run the stream over ``profile_points``, one file or a folder of them, and return its state folder.

    Files that wait together are one batch, as each further batch reads the stored state.
    """
    table = spark._jvm.org.apache.hadoop.fs.Path(table_path(base, "profile_points"))
    in_folder = table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table).isDirectory()
    source, glob = (table_path(base, "profile_points"), "*.parquet") if in_folder else (base, "profile_points.parquet")
    state = _state_dir(spark, source, glob)
    run_delivery_stream(spark, source, state, glob=glob, files_per_batch=FILES_PER_BATCH)
    return state


def profile_stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Upserted latest series values, maintained by the delivery stream."""
    return upserted(spark, _delivered_table(spark, base))


def hourly_country_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    """Hourly totals per file and country, reflecting late corrections."""
    return totals(spark, _delivered_table(spark, base))


# ------------------------------------------------------------ result SQL

PROFILE_STREAM_UPSERT_SQL = r"""
SELECT file_name, area, ts_text,
  arg_max_null(value, (epoch_us(received_at), value IS NOT NULL, coalesce(value, 0))) AS value,
  max(received_at) AS received_at
FROM profile_points GROUP BY ALL"""

HOURLY_COUNTRY_TOTALS_STREAM_SQL = r"""
WITH latest AS (
  SELECT file_name, area, ts_text,
    arg_max_null(value, (epoch_us(received_at), value IS NOT NULL, coalesce(value, 0), country)) AS value,
    arg_max_null(country, (epoch_us(received_at), value IS NOT NULL, coalesce(value, 0), country)) AS country
  FROM profile_points GROUP BY ALL)
SELECT file_name, country, ts_text, sum(value) AS total, count(value) AS n_areas
FROM latest GROUP BY ALL"""
