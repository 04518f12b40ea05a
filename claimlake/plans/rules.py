"""Named jobs that run trigger rules and configured row steps over task and status events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import parse_iso
from ..operators import rules as R
from ..operators import snapshots as S
from ..operators import tables
from ..sources.tables import read_table

EVENT_COLUMNS = ["event_id", "event_type", "timestamp", "task_id", "assignment_id", "project_id", "task_name",
                 "task_status"]


def _events(spark, folder) -> DataFrame:
    return read_table(spark, folder, "task_events")


def _task_rules(spark, folder) -> list:
    return R.load_rules(read_table(spark, folder, "trigger_rules"), "task")


def rule_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Condition verdict of every task rule with conditions, per task event."""
    rules = R.load_rules(read_table(spark, folder, "trigger_rules"), "task", enabled_only=False)
    return R.evaluate(_events(spark, folder), rules).select("event_id", "assignment_id", "timestamp", "rule_id", "passed")


def _ran(spark, folder) -> DataFrame:
    ev = _events(spark, folder).withColumn("_row", F.monotonically_increasing_id())
    return R.run_order(ev, _task_rules(spark, folder))


def apply_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules that ran per task event, in order, up to a terminating rule."""
    return _ran(spark, folder).select("event_id", "assignment_id", "timestamp", "rule_id", "run_order", "terminated")


def action_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Outbox rows for the actions of rules that ran."""
    return R.outbox(_ran(spark, folder), EVENT_COLUMNS).drop("idempotency_key")


def task_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Trigger actions per task event by task id and phase."""
    return R.task_trigger_actions(_events(spark, folder), _task_rules(spark, folder))


def status_triggers(spark: SparkSession, folder: str) -> DataFrame:
    """Status trigger actions of accepted estimate events."""
    from .estimate import kept_events

    rules = R.load_rules(read_table(spark, folder, "trigger_rules"), "status")
    return R.status_trigger_actions(kept_events(spark, folder), rules)


def configured_row_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Skip, map and validate steps over task events."""
    return R.row_steps(_events(spark, folder))


def lookup_join(spark: SparkSession, folder: str) -> DataFrame:
    """Project snapshot valid at each task event's time (24 h time-to-live)."""
    api = read_table(spark, folder, "api_responses").filter(F.col("endpoint") == "project")
    return R.lookup_join(_events(spark, folder), api, 86_400)


TASK_TARGET = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("assignment_id", T.LongType()),
    T.StructField("project_id", T.LongType()),
    T.StructField("task_status", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])


def append_with_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Task events aligned to the task table's schema; new columns appended last."""
    batch = _events(spark, folder).select("event_id", "assignment_id", "project_id", "task_status", "timestamp",
                                          "task_name")
    return tables.align_to(batch, TASK_TARGET)


def write_mapped(spark: SparkSession, folder: str) -> DataFrame:
    """Task events renamed by a column mapping with processing time and date partitions."""
    ev = _events(spark, folder)
    mapping = {"id": "event_id", "status": "task_status", "assignment": "assignment_id", "project": "project_id",
               "note": "comment"}
    cols = [(F.col(src) if src in ev.columns else F.lit(None).cast("string")).alias(out) for out, src in mapping.items()]
    ts = parse_iso(F.col("timestamp"))
    return ev.select(*cols, ts.alias("event_timestamp"), F.current_timestamp().alias("processed_timestamp"),
                     F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"))
