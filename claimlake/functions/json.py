"""JSON access through Spark's VARIANT type.

Documents are parsed once with ``try_parse_json``; fields are then read by path
with their JSON type available, which lets jobs tell numbers from text and a
missing key from a JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_


def parse(c) -> Column:
    """Text to VARIANT, null when it is not exactly one JSON value.

    Spark's parser stops after the first value.  So the text is parsed as the first item of a list that
    ends with the text's length, and that length must still come second.
    """
    s = col_(c)
    listed = F.try_parse_json(F.concat(F.lit("["), s, F.lit(","), F.length(s), F.lit("]")))
    return F.when(F.try_variant_get(listed, "$[1]", "bigint") == F.length(s), F.try_variant_get(listed, "$[0]", "variant"))


def parse_object(c) -> Column:
    """Text to VARIANT, null unless it is a JSON object."""
    s = F.trim(col_(c), F.lit(" \t\r\n"))
    return F.when(s.startswith("{") & s.endswith("}"), parse(s))


def get(v, path: str, typ: str = "variant") -> Column:
    """Field at ``path`` cast to ``typ``; null when absent or not castable."""
    return F.try_variant_get(col_(v), path, typ)


def kind(v, path: str = "$") -> Column:
    """JSON type of a field: OBJECT..., ARRAY..., STRING, BIGINT, DECIMAL..., DOUBLE, BOOLEAN, VOID."""
    return F.schema_of_variant(get(v, path))


def is_object(v, path: str = "$") -> Column:
    return get(v, path, "map<string,variant>").isNotNull()


def is_array(v, path: str = "$") -> Column:
    return get(v, path, "array<variant>").isNotNull()


def text(v, path: str) -> Column:
    """Field as text: strings as they are, numbers and booleans as their JSON text."""
    return get(v, path, "string")


def string_only(v, path: str) -> Column:
    """Field when it is a JSON string, else null."""
    x = get(v, path)
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def is_number(x) -> Column:
    k = F.schema_of_variant(col_(x))
    return k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def id_text(v, path: str) -> Column:
    """An id as text: a JSON number loses any fraction, text stays as it is."""
    x = get(v, path)
    num = F.try_variant_get(x, "$", "decimal(38,6)")
    as_num = F.when(num == F.floor(num), F.floor(num).cast("decimal(38,0)").cast("string")).otherwise(
        F.try_variant_get(x, "$", "string"))
    return F.when(is_number(x), as_num).otherwise(F.try_variant_get(x, "$", "string"))


def present(v, path: str) -> Column:
    """True when the key exists (even with a JSON null)."""
    return get(v, path).isNotNull()


def truthy(x) -> Column:
    """JSON truthiness of a VARIANT value: not null, not empty text, not 0, not false, not empty list/object."""
    x = col_(x)
    k = F.schema_of_variant(x)
    s = F.try_variant_get(x, "$", "string")
    return (
        x.isNotNull()
        & (k != "VOID")
        & ~((k == "STRING") & (s == ""))
        & ~(is_number(x) & (F.try_variant_get(x, "$", "double") == 0))
        & ~((k == "BOOLEAN") & (s == "false"))
        & ~(k.startswith("ARRAY") & (F.size(F.try_variant_get(x, "$", "array<variant>")) == 0))
        & ~(k.startswith("OBJECT") & (F.size(F.map_keys(F.try_variant_get(x, "$", "map<string,variant>"))) == 0))
    )
