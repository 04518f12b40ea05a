"""Helpers shared by the corpus operators: input columns, shared-folder checkpoints, positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlake.session import checkpoint_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (``doc_id``) and the whole text (``text``, null read as empty) of each row."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so later reads survive lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def likely(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``wanted``, and about one in sixteen of the others.

    A join after it then moves few rows in vain.  Every task gets two bytes for each row of ``wanted``, which is
    read twice and should be saved.
    """
    maps = 1 + wanted.count() // 2048  # of 32,768 bits each
    bit = F.pmod(F.xxhash64(key), F.lit(maps * 32768)) + 1
    number, place = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    bits = wanted.groupBy(number.alias("_map")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_map", number).join(F.broadcast(bits), "_map")
    return found.filter(F.getbit(byte, (place % 8).cast("int")) == 1).select(rows.columns)


def tasks(spark: SparkSession) -> int:
    """How many tasks a shuffle of this session is dealt to; buckets of work grow with it."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def positions(df: DataFrame, group: str, order: str, out: str) -> DataFrame:
    """Add the gapless 0-based position ``out`` of each row within its ``group``.

    A group may hold most rows, so each is numbered in parts (a hash of ``order``) and a part
    starts after the rows of the earlier parts.  ``df`` is read twice and should be saved.
    """
    parts = df.withColumn("_part", F.pmod(F.xxhash64(F.col(order)), F.lit(8 * tasks(df.sparkSession))).cast("int"))
    sizes = parts.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col(group).alias("_group"), F.col("_part").alias("_of"),
                          F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(group, "_part").orderBy(order)) - 1
    numbered = parts.withColumn("_inside", inside)
    joined = numbered.join(starts, (numbered[group] == starts["_group"]) & (numbered["_part"] == starts["_of"]))
    return joined.select(*[numbered[c] for c in df.columns], (F.col("_start") + F.col("_inside")).alias(out))
