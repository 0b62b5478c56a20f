"""File sources: delimited tables and folders of keyed series files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """A delimited table with a header, read with a declared schema.

    A byte-order mark before the first header name is ignored.
    """
    return (spark.read.schema(schema).option("header", True).option("sep", sep)
            .option("encoding", "UTF-8").option("enforceSchema", True).csv(path))


def read_keyed_files(spark: SparkSession, folder: str, schema: T.StructType, name_pattern: str,
                     keys: list[str], glob: str = "*.csv", sep: str = ",") -> DataFrame:
    """All files of a folder whose names carry keys, as one table.

    ``name_pattern`` is a regular expression with one group per key, matched
    against the file name; files that do not match are skipped. One scan reads
    every file in parallel; the keys come from each row's file metadata. A
    missing or empty folder gives an empty table.
    """
    out_schema = T.StructType(list(schema.fields) + [T.StructField(k, T.StringType()) for k in keys])
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path) or len(fs.listStatus(jvm_path)) == 0:
        return spark.createDataFrame([], out_schema)
    df = (spark.read.schema(schema).option("header", True).option("sep", sep)
          .option("pathGlobFilter", glob).csv(folder))
    name = F.col("_metadata.file_name")
    anchored = name_pattern if name_pattern.startswith("^") else "^" + name_pattern
    anchored = anchored if anchored.endswith("$") else anchored + "$"
    if re.compile(anchored).groups != len(keys):
        raise ValueError("name_pattern needs one group per key")
    out = df.filter(name.rlike(anchored)).select(
        *df.columns, *[F.regexp_extract(name, anchored, i + 1).alias(k) for i, k in enumerate(keys)])
    return out
