"""Text, byte and time helpers built from Spark Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space as a JSON-era decoder strips it: Unicode white space
# plus the ASCII file/group/record/unit separators.
_EDGE_WS = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# ISO-8601 date-time: date, optional time with optional fraction, optional zone.
ISO_8601 = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.,]\d{1,9})?)?)?(Z|z|[+-]\d{2}:?\d{2})?$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove surrounding white space (all Unicode white space, not only blanks)."""
    return F.regexp_replace(col_(c), _EDGE_WS, "")


def blank_null(c) -> Column:
    """Trimmed text, with blank text turned into null."""
    return F.nullif(strip(c), F.lit(""))


def utf8(c) -> Column:
    """Binary to text; null when the bytes are not valid UTF-8."""
    s = col_(c).cast("string")
    return F.when(F.is_valid_utf8(s), s)


def utf8_replace(c) -> Column:
    """Binary to text with invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(col_(c).cast("string"))


def parse_iso(c) -> Column:
    """ISO-8601 text to a UTC timestamp; null when the text is not ISO-8601."""
    s = strip(col_(c))
    norm = F.regexp_replace(s, ",", ".")
    return F.when(s.rlike(ISO_8601), norm.try_cast("timestamp"))


def iso_text(c) -> Column:
    """Timestamp as ISO-8601 text with microseconds and a +00:00 offset."""
    return F.concat(F.date_format(col_(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def iso_z_to_offset(c) -> Column:
    """Business date text kept as text: trimmed, blank null, every 'Z' as '+00:00'."""
    return F.regexp_replace(blank_null(c), "Z", "+00:00")


def cut_message(c, limit: int = 500) -> Column:
    """Text over ``limit`` characters cut to ``limit - 3`` plus '...'."""
    c = col_(c)
    return F.when(F.length(c) > limit, F.concat(F.substring(c, 1, limit - 3), F.lit("..."))).otherwise(c)


def map_last_wins(entries: Column) -> Column:
    """A map of (key, value) entries in which a repeated key keeps its last value."""
    def last(x: Column, i: Column) -> Column:
        return ~F.exists(F.slice(entries, i + F.lit(2), F.size(entries)), lambda later: later["key"] == x["key"])

    return F.map_from_entries(F.filter(entries, last))


def sorted_labels_key(labels) -> Column:
    """A label map as 'k=v' pairs sorted by key and joined by ','."""
    entries = F.array_sort(F.map_entries(col_(labels)))
    return F.array_join(F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["value"])), ",")


def computed_once(df, columns: dict):
    """Add ``columns`` so that each is evaluated once per row.

    The columns are produced by a one-element generator.  Filters that read them
    cannot be pushed below it, so an expensive expression such as a JSON parse is
    not copied into every later predicate (which also keeps generated code small).
    """
    from pyspark.sql import functions as F

    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
