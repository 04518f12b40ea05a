"""Named jobs that join both feeds by claim number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import claims
from ..operators import transfers as tr
from ..sources.tables import read_table
from .common import estimate_event_rows
from .entities import project_table, task_table


def claim_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Events, project, tasks and stored attachments of every claim."""
    checked = tr.check_contract(read_table(spark, folder, "transfer_results"))
    return claims.overview(
        estimate_event_rows(spark, folder), claims.resolved_projects(read_table(spark, folder, "claim_lookups")),
        project_table(spark, folder), task_table(spark, folder), tr.accepted(checked, "estimate", "completed"))


def task_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The request of every create-task action, with its project resolved from the claim number if need be."""
    return claims.task_requests(read_table(spark, folder, "task_actions"), read_table(spark, folder, "claim_lookups"))
