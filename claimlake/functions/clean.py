"""Coercion of loosely typed JSON values (VARIANT) into clean columns.

Bad or blank values give null.  A JSON number converts to an integer by dropping
its fraction (3.7 gives 3) while text must spell a whole number ('3.7' gives null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import json as J
from .text import blank_null, col_, strip


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def _int_part(x: Column) -> Column:
    d = F.try_variant_get(x, "$", "decimal(38,9)")
    return F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))


def v_int(x) -> Column:
    """Whole number from a JSON number (fraction dropped), integer text, or boolean."""
    x = col_(x)
    s = strip(F.try_variant_get(x, "$", "string"))
    return (F.when(_kind(x) == "STRING", F.when(s.rlike(r"^[+-]?\d+$"), s.try_cast("bigint")))
            .when(_kind(x) == "BOOLEAN", F.when(F.try_variant_get(x, "$", "boolean"), 1).otherwise(0).cast("bigint"))
            .when(J.is_number(x), _int_part(x).try_cast("bigint")))


def v_str(x) -> Column:
    """Text, trimmed; blank or JSON null gives null; numbers as their JSON text."""
    return blank_null(F.try_variant_get(col_(x), "$", "string"))


def v_id(x) -> Column:
    """An id as text: numbers lose their fraction, text is trimmed, blank is null."""
    x = col_(x)
    return F.when(J.is_number(x), _int_part(x).cast("string")).otherwise(v_str(x))


def v_bool(x) -> Column:
    """JSON booleans as they are; text is true only for true, 1 or yes (any case); numbers by non-zero."""
    x = col_(x)
    k = _kind(x)
    s = F.lower(F.try_variant_get(x, "$", "string"))
    return (F.when(k == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
            .when(k == "STRING", s.isin("true", "1", "yes"))
            .when(J.is_number(x), F.try_variant_get(x, "$", "double") != 0))


def v_date_text(x) -> Column:
    """Business date kept as text: trimmed, blank null, each 'Z' written as '+00:00'."""
    x = col_(x)
    return F.when(_kind(x) == "STRING", F.regexp_replace(v_str(x), "Z", "+00:00"))


def v_double(x) -> Column:
    x = col_(x)
    s = strip(F.try_variant_get(x, "$", "string"))
    return (F.when(J.is_number(x), F.try_variant_get(x, "$", "double"))
            .when(_kind(x) == "STRING", s.try_cast("double")))
