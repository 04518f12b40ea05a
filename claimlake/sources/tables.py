"""Readers for the input tables.

Every job reads its inputs by name from a folder that holds one Parquet dataset per
table.  Reads are lazy, so projections and filters reach the Parquet scan.  Reading a table
applies the settings in ``session.BASE_CONF``, so jobs also run in a session with defaults.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import configure

# Broker envelope layout shared by every topic table (the Kafka source layout).
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of table ``name`` in ``folder``."""
    configure(spark)
    return spark.read.parquet(table_path(folder, name))


def read_envelopes(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A topic table with the envelope schema enforced (no inference)."""
    configure(spark)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(folder, name))


def distinct_envelopes(df: DataFrame) -> DataFrame:
    """One row per broker position; redelivered copies of a position are identical."""
    return df.dropDuplicates(["topic", "partition", "offset"])
