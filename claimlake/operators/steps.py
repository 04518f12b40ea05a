"""Configured row pipelines: skip, map and validate steps run as Column transformations.

A pipeline is a list of step specs.  Each row carries ``status`` ('ok', 'skipped' or
'failed') and ``error``; a row stops at its first skip or failure, so later steps see it
unchanged.  Custom steps are plain ``DataFrame -> DataFrame`` functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = F.col("status") == "ok"


def _get(path: str) -> Column:
    return F.col(path)


def skip_if(equals: dict) -> Callable[[DataFrame], DataFrame]:
    """Skip rows whose fields equal the given values (all must match)."""
    def step(df: DataFrame) -> DataFrame:
        hit = F.lit(True)
        for field, value in equals.items():
            hit = hit & F.coalesce(_get(field) == F.lit(value), F.lit(False))
        return df.withColumn("status", F.when(OK & hit, "skipped").otherwise(F.col("status")))
    return step


def map_fields(mappings: dict, defaults: dict | None = None) -> Callable[[DataFrame], DataFrame]:
    """Output field <- dotted input path; a default fills a null mapping, and a default with no
    mapping sets the field outright.  Rows already stopped keep null mapped fields."""
    defaults = defaults or {}

    def step(df: DataFrame) -> DataFrame:
        cols = {}
        for out, path in mappings.items():
            value = _get(path)
            if out in defaults:
                value = F.coalesce(value, F.lit(defaults[out]))
            cols[out] = F.when(OK, value)
        for out, value in defaults.items():
            if out not in mappings:
                cols[out] = F.when(OK, F.lit(value))
        return df.withColumns(cols)
    return step


def validate(required: list[str], rules: dict | None = None) -> Callable[[DataFrame], DataFrame]:
    """Required fields (null or empty text fails), then per-field rules: ``allowed`` values,
    ``min`` and ``max``; nulls pass the field rules.  The first failure is the error."""
    rules = rules or {}

    def step(df: DataFrame) -> DataFrame:
        error = None

        def add(cond: Column, message: str):
            nonlocal error
            error = F.when(cond, message) if error is None else error.when(cond, message)

        for field in required:
            add(_get(field).isNull() | (_get(field).cast("string") == ""), f"missing {field}")
        for field, rule in rules.items():
            c = _get(field)
            if "allowed" in rule:
                add(c.isNotNull() & ~c.isin(rule["allowed"]), rule.get("message", f"invalid {field}"))
            if "min" in rule:
                add(c.isNotNull() & (c < rule["min"]), rule.get("min_message", f"{field} below minimum"))
            if "max" in rule:
                add(c.isNotNull() & (c > rule["max"]), rule.get("max_message", f"{field} above maximum"))
        if error is None:
            return df
        err = F.when(OK, error)
        return df.withColumns({"error": F.coalesce(F.col("error"), err),
                               "status": F.when(OK & err.isNotNull(), "failed").otherwise(F.col("status"))})
    return step


def run(df: DataFrame, steps: list[Callable[[DataFrame], DataFrame]]) -> DataFrame:
    """Apply the steps in order to rows that start as 'ok'."""
    out = df.withColumns({"status": F.lit("ok"), "error": F.lit(None).cast("string")})
    for step in steps:
        out = out.transform(step)
    return out
