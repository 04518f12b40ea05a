"""Keyed table maintenance: collapse, merge (upsert), aligned append, lenient filters, top rows.

Merges are pure functions of (target, changes) so a job can write the result to a new
table version; re-applying the same change set yields the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from ..functions.text import parse_iso
from ..session import checkpoint_dir
from .dedup import ttl_dedup


def ttl_labels(rows: DataFrame, key: str, ts: str, ties: list[str], ttl_seconds: int) -> DataFrame:
    return ttl_dedup(rows.select(key, ts, *ties), key, ts, ties, ttl_seconds)


def collapse_by_key(df: DataFrame, keys: list[str], columns: list[str], order: list[str]) -> DataFrame:
    """One row per key with each column's last non-null value in ``order``; null keys form one group.

    ``max_by`` with a null-when-missing ordering is a partial aggregate, so a hot key is
    reduced map-side.
    """
    seq = F.struct(*[F.col(c) for c in order])
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), seq)).alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs, F.count("*").cast("bigint").alias("rows"))


def merge(target: DataFrame | None, changes: DataFrame, keys: list[str], order: list[str],
          preserve: tuple[str, ...] = ("created_at",), nulls: str = "overwrite",
          version: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert ``changes`` into ``target`` on ``keys``.

    The change set is first collapsed per key (last non-null per column in ``order``).
    Matched rows take every non-key, non-preserved column from the change (a null in
    the change overwrites when ``nulls='overwrite'``, keeps the stored value when
    ``'keep'``); unmatched changes are inserted; null keys never match.  With ``version``, a
    matched row changes only if that column's new value differs from the stored one, or none
    is stored.  Returns the merged table and a one-row frame of (inserted, updated) counts.
    """
    value_cols = [c for c in changes.columns if c not in keys and c not in order]
    collapsed = collapse_by_key(changes, keys, value_cols, order).drop("rows")
    key_null = F.lit(False)
    for k in keys:
        key_null = key_null | F.col(k).isNull()
    if target is None:
        merged = collapsed.withColumn("_action", F.lit("insert"))
    else:
        cols = [c for c in target.columns if c not in keys]
        t = target.filter(~key_null).select(*keys, *[F.col(c).alias("_t_" + c) for c in cols], F.lit(True).alias("_tin"))
        ch = collapsed.filter(~key_null).select(*keys, *[F.col(c).alias("_c_" + c) for c in value_cols],
                                                F.lit(True).alias("_cin"))
        joined = t.join(ch, keys, "full_outer")
        applies = F.col("_cin").isNotNull()
        if version:
            stored_version = F.col("_t_" + version) if version in cols else F.lit(None)
            applies = applies & (F.col("_tin").isNull() | stored_version.isNull()
                                 | F.coalesce(F.col("_c_" + version) != stored_version, F.lit(False)))
        out = [F.col(k) for k in keys]
        for c in sorted(set(cols) | set(value_cols), key=lambda x: (cols + value_cols).index(x)):
            stored = F.col("_t_" + c) if c in cols else F.lit(None)
            if c in value_cols and c not in preserve:
                new = F.col("_c_" + c)
                if nulls == "keep":
                    new = F.coalesce(new, stored)
                value = F.when(applies, new).otherwise(stored)
            elif c in value_cols:
                value = F.when(F.col("_tin").isNotNull(), stored).otherwise(F.col("_c_" + c))
            else:
                value = stored
            out.append(value.alias(c))
        action = (F.when(~applies, "keep")
                  .when(F.col("_tin").isNull(), "insert").otherwise("update"))
        merged = joined.select(*out, action.alias("_action"))
        null_rows = collapsed.filter(key_null).withColumn("_action", F.lit("insert"))
        stored_null = target.filter(key_null).withColumn("_action", F.lit("keep"))
        merged = merged.unionByName(null_rows, allowMissingColumns=True).unionByName(
            stored_null, allowMissingColumns=True)
    counts = merged.agg(F.count_if(F.col("_action") == "insert").alias("inserted"),
                        F.count_if(F.col("_action") == "update").alias("updated"))
    return merged, counts


def align_to(batch: DataFrame, target_schema: T.StructType) -> DataFrame:
    """Shared columns cast to the target's types (failures give null) in target order, then
    the batch's extra columns.  Target columns missing from the batch are not added."""
    out = []
    for field in target_schema.fields:
        if field.name in batch.columns:
            c = F.col(field.name)
            if isinstance(field.dataType, T.TimestampType) and isinstance(batch.schema[field.name].dataType, T.StringType):
                c = parse_iso(c)
            else:
                c = c.try_cast(field.dataType)
            out.append(c.alias(field.name))
    extras = [F.col(c) for c in batch.columns if c not in target_schema.fieldNames()]
    return batch.select(*out, *extras)


def lenient_filter(df: DataFrame, conditions: list[tuple[str, str, object]]) -> DataFrame:
    """AND of (column, op, literal).  With a numeric literal the column is read as a number and a
    null or non-numeric value counts as 0; with text the comparison is exact and null never matches.

    Where the plain comparison gives the same rows (text literals, and numeric columns whose
    stand-in 0 fails the test anyway) it is used as is, so Parquet can push it down.
    """
    ops = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<": lambda a, b: a < b,
           ">": lambda a, b: a > b, "<=": lambda a, b: a <= b, ">=": lambda a, b: a >= b}
    out = df
    for column, op, value in conditions:
        numeric_literal = isinstance(value, (int, float)) and not isinstance(value, bool)
        numeric_column = isinstance(df.schema[column].dataType, T.NumericType)
        if numeric_literal and not (numeric_column and not ops[op](0, value)):
            c = F.coalesce(F.col(column).try_cast("double"), F.lit(0.0))
            out = out.filter(ops[op](c, F.lit(value)))
        else:
            out = out.filter(ops[op](F.col(column), F.lit(value)))
    return out


def top_rows(df: DataFrame, predicate: Column | None, columns: list[str], order_by: str, descending: bool,
             limit: int, ties: list[str]) -> DataFrame:
    """Filter, project, order (nulls first both ways, ties broken by ``ties``), limit (0 = all), rank."""
    out = df if predicate is None else df.filter(predicate)
    primary = F.col(order_by).desc_nulls_first() if descending else F.col(order_by).asc_nulls_first()
    order = [primary, *[F.col(t).asc_nulls_first() for t in ties]]
    out = out.select(*columns)
    if limit:
        out = out.orderBy(*order).limit(limit)
        w = Window.orderBy(*order)
        return out.withColumn("rank", F.row_number().over(w).cast("int")).select("rank", *columns)
    ranked = global_positions(out, order)
    return ranked.select(F.col("position").cast("int").alias("rank"), *columns)


def conditional_latest(rows: DataFrame, key: str, version_col: str, order: list[str], id_col: str) -> DataFrame:
    """Final state of applying ``rows`` in ``order`` to an empty table keyed by ``key``, where a
    row is written only when no row is stored or its ``version_col`` differs from the stored one
    (or the stored one is null).

    After every step the stored version equals the version of the latest row seen, so the
    final row is the first row of the last run of equal versions (the last row when that
    version is null).  Three partial aggregates find it, with no per-key ordering pass.
    """
    seq = F.struct(*[F.col(c) for c in order])
    rows = rows.withColumn("_seq", seq)
    last = rows.groupBy(key).agg(F.max_by(F.col(version_col), F.col("_seq")).alias("_final_v"),
                                 F.max("_seq").alias("_last_seq"),
                                 F.min_by(F.col(id_col), F.col("_seq")).alias("first_" + id_col))
    tagged = rows.join(last, key)
    differs = ~F.col(version_col).eqNullSafe(F.col("_final_v"))
    bound = tagged.groupBy(key).agg(F.max(F.when(differs, F.col("_seq"))).alias("_bound"))
    tagged = tagged.join(bound, key)
    candidates = tagged.filter(
        F.when(F.col("_final_v").isNull(), F.col("_seq") == F.col("_last_seq"))
        .otherwise(F.col("_bound").isNull() | (F.col("_seq") > F.col("_bound"))))
    value_cols = [c for c in rows.columns if c not in (key, "_seq")]
    pick = F.min_by(F.struct(*[F.col(c) for c in value_cols]), F.col("_seq"))
    final = candidates.groupBy(key).agg(pick.alias("_w"), F.first("first_" + id_col).alias("first_" + id_col))
    return final.select(key, "_w.*", "first_" + id_col, F.col("_w." + id_col).alias("last_" + id_col))


def running_sum(df: DataFrame, key: str, time_col: str, order: list, value, unit: str = "day",
                out: str = "running") -> DataFrame:
    """Running sum of ``value`` within ``key`` up to and including each row, in ``order`` (which
    must start with ``time_col`` ascending, nulls last).

    Rows are summed inside (key, time bucket) windows and each bucket is offset by the sums
    of the key's earlier buckets, taken from a small per-(key, bucket) table.  A key with a
    very large share of the rows is thus split across its buckets instead of being sorted
    in one task.
    """
    value = F.lit(value) if not isinstance(value, Column) else value
    b = df.withColumn("_bucket", F.date_trunc(unit, F.col(time_col))).withColumn("_v", value)
    totals = b.groupBy(key, "_bucket").agg(F.sum("_v").alias("_t"))
    wk = Window.partitionBy(key).orderBy(F.col("_bucket").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_t").over(wk), F.lit(0))).drop("_t")
    wb = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = b.withColumn("_local", F.sum("_v").over(wb))
    joined = summed.join(offsets.hint("merge"), [summed[key].eqNullSafe(offsets[key]),
                                   summed["_bucket"].eqNullSafe(offsets["_bucket"])], "left")
    return joined.select(*[summed[c] for c in df.columns], (F.col("_offset") + F.col("_local")).alias(out))


def ordered_positions(df: DataFrame, key: str, time_col: str, order: list, unit: str = "day") -> DataFrame:
    """1-based position of each row within its key, in ``order`` (see ``running_sum``)."""
    return running_sum(df, key, time_col, order, 1, unit, "position")


def global_positions(df: DataFrame, order: list) -> DataFrame:
    """1-based position of every row in a total ``order`` without a single-partition window.

    The rows are range-partitioned by the sort, numbered within each sorted partition, and
    offset by the row counts of the earlier partitions (one small row per partition).
    """
    checkpoint_dir(df.sparkSession)
    # Written once, since a second sort could draw other partition bounds.
    sorted_df = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy("_pid").orderBy(*order)
    local = sorted_df.withColumn("_rn", F.row_number().over(w))
    counts = sorted_df.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.withColumn("_offset", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    return local.join(offsets, "_pid").select(*df.columns, (F.col("_offset") + F.col("_rn")).alias("position"))
