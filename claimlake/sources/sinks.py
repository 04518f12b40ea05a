"""Table and topic sinks: aligned appends, keyed merges and broker-layout files.

Tables are Parquet folders.  A merged table is partitioned by a hash of its keys, and a merge
replaces only the partitions that hold changed keys (Spark's dynamic partition overwrite).
Lost executors are safe.  Folders are swapped one by one at the end, so a table that is read
during merges, or whose merges may lose their driver, needs a table format with transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import tables
from ..session import checkpoint_dir

# Name of a merged table's partition column; the number of buckets follows.
BUCKET_PREFIX = "_bucket_of_"


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` with the columns of all its files, or None when there is none yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    return spark.read.option("mergeSchema", "true").parquet(path)


def _partition_columns(stored: DataFrame, path: str) -> list[str]:
    """Partition columns of a stored table, from the folders above one of its files."""
    file = stored.select(F.input_file_name()).first()
    folders = file[0].rpartition(path.rstrip("/").rpartition("/")[2] + "/")[2].split("/")[:-1] if file else []
    return [f.partition("=")[0] for f in folders]


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows, cast to the types of the stored columns; new columns are added.

    The partitioning of a stored table wins over ``partition_by``.  An empty batch writes nothing.
    Read the table with ``read_stored`` to see the columns of every batch.
    """
    if df.isEmpty():
        return
    stored = read_stored(df.sparkSession, path)
    if stored is not None:
        partition_by = _partition_columns(stored, path)
        df = tables.align_to(df, stored.schema)
        df = df.withColumns({c: F.lit(None).cast(stored.schema[c].dataType) for c in partition_by if c not in df.columns})
    df.write.mode("append").partitionBy(*(partition_by or [])).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch into its own folder; a replayed batch overwrites the same folder."""
    df.write.mode("overwrite").partitionBy(*(partition_by or [])).parquet(f"{path}/batch={batch_id}")


def read_merged(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a merged table, or None when it does not exist yet."""
    stored = read_stored(spark, path)
    return None if stored is None else stored.drop(*[c for c in stored.columns if c.startswith(BUCKET_PREFIX)])


def merge_into(spark: SparkSession, path: str, changes: DataFrame, keys: list[str], order: list[str],
               preserve: tuple[str, ...] = ("created_at",), nulls: str = "overwrite", version: str | None = None,
               buckets: int = 64) -> DataFrame:
    """Merge ``changes`` into the table at ``path`` (see ``tables.merge``), created on first use.

    Only the buckets of changed keys are read and rewritten.  A new table gets ``buckets`` buckets and keeps
    that number.  Returns (inserted, updated) counts.  Applying the same changes again gives an equal table;
    rows without a key are the exception, since they never match.
    """
    checkpoint_dir(spark)
    stored = read_stored(spark, path)
    bucket = f"{BUCKET_PREFIX}{buckets}"
    if stored is not None:
        bucket = next(c for c in stored.columns if c.startswith(BUCKET_PREFIX))
        buckets = int(bucket.removeprefix(BUCKET_PREFIX))
        changes = tables.align_to(changes, stored.drop(bucket).schema)
    number = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    target = None
    if stored is not None:
        changed = [r[0] for r in changes.select(number).distinct().collect()]  # at most ``buckets`` numbers
        target = stored.filter(F.col(bucket).isin(changed)).drop(bucket)
    merged, _ = tables.merge(target, changes, keys, order, preserve, nulls, version)
    merged = merged.checkpoint()  # the files it reads are about to be replaced
    (merged.drop("_action").withColumn(bucket, number).hint("rebalance", bucket)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(bucket).parquet(path))
    return merged.agg(F.count_if(F.col("_action") == "insert").alias("inserted"),
                      F.count_if(F.col("_action") == "update").alias("updated"))


def write_topic_files(messages: DataFrame, path: str) -> None:
    """Broker messages (topic, key, value, headers) appended to a file sink of the same columns."""
    messages.select("topic", "key", "value", "headers").write.mode("append").partitionBy("topic").parquet(path)
