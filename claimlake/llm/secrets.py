"""Secrets in texts: known formats, and strings that look random.

Known formats are found by pattern.  Other secrets show as long runs of one character class whose
characters are spread too evenly for words: a window slides over each run, and the Shannon
entropy of the characters in it is kept up to date by counts.  Runs that an allow-list pattern
matches (words, numbers, UUIDs, sample values) are no secrets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.frames import texts

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Kinds of spans in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy_hex", "entropy_base64")
BASE = KINDS[:3]

#: Character class: a run of it, the characters in a window, and the least entropy in bits.
CLASSES = {
    "entropy_hex": (re.compile(r"(?<![0-9A-Za-z])[0-9A-Fa-f]{24,}(?![0-9A-Za-z])"), 24, 3.0),
    "entropy_base64": (re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}"), 20, 3.7),
}
#: Runs that match one of these as a whole are not secrets.
ALLOWED = (
    r"[A-Za-z_/+-]+",  # words, names and paths without a digit
    r"[0-9_/+-]+",  # numbers and dates
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # UUIDs
    r".*(EXAMPLE|example|0123456789|abcdefghij).*",  # samples in documentation
    r"([A-Za-z]+|[0-9]{1,4})([-_/]([A-Za-z]+|[0-9]{1,4}))+",  # slugs and paths
)


def hot_windows(run: str, width: int, least: float) -> tuple[int, int] | None:
    """First start and last end of the windows of ``width`` characters with ``least`` bits or more.

    With c the counts in a window, its entropy is log2(width) - sum(c log2 c) / width.  A step
    changes two counts.
    """
    if len(run) < width:
        return None
    part = [0.0] + [c * math.log2(c) for c in range(1, width + 1)]
    most = (math.log2(width) - least) * width + 1e-9
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, 0
    for at, char in enumerate(run):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += part[c + 1] - part[c]
        if at >= width:
            old = run[at - width]
            c = counts[old]
            counts[old] = c - 1
            total += part[c - 1] - part[c]
        if at >= width - 1 and total <= most:
            first = at - width + 1 if first is None else first
            last = at + 1
    return None if first is None else (first, last)


def _outside(start: int, end: int, spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of start..end that no span covers."""
    for a, b in sorted(spans):
        if start < a:
            yield start, min(a, end)
        start = max(start, b)
    if start < end:
        yield start, end


def find_secrets(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """Start, place in ``KINDS`` and end of each secret, sorted."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = sorted((start, end) for start, _, end in found)
    for kind, (pattern, width, least) in CLASSES.items():
        for m in pattern.finditer(text):
            if allowed.fullmatch(m[0]) or not (window := hot_windows(m[0], width, least)):
                continue
            windows = [(m.start() + window[0], m.start() + window[1])]
            if any(a < windows[0][1] and windows[0][0] < b for a, b in known):  # judge what is left of the run
                parts = _outside(*m.span(), [(a, b) for a, b in known if a < m.end() and m.start() < b])
                windows = [(at + window[0], at + window[1]) for at, end in parts if not allowed.fullmatch(text[at:end])
                           and (window := hot_windows(text[at:end], width, least))]
            found += [(start, KINDS.index(kind), end) for start, end in windows]
            known += windows
    return sorted(found)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end), for each row.

    Positions are code points, ends are exclusive, and spans are in order of start, then kind.
    Matches of known formats are always listed.  Runs that look random are added; where one
    overlaps another span, each part outside it that is long and random enough by itself is.  Null and empty texts have no secrets; equal rows each get a row.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        allowed = re.compile("|".join(f"(?:{x})" for x in allow) or r"(?!)", re.DOTALL)
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t, allowed)] for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "secrets": spans})

    return texts(docs, id_col, text_col).mapInPandas(
        find, "doc_id long, secrets array<struct<kind string, start long, end long>>")


def redact(docs: DataFrame, mark: str = "[SECRET]", text_col: str = "text", allow: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``docs`` with every secret of its texts replaced by ``mark``; nothing else changes.

    Overlapping secrets become one mark.  Null texts stay null.
    """

    @F.pandas_udf("string")
    def cleaned(column: pd.Series) -> pd.Series:
        allowed = re.compile("|".join(f"(?:{x})" for x in allow) or r"(?!)", re.DOTALL)
        return column.map(lambda t: t if t is None else _masked(t, find_secrets(t, allowed), mark))

    return docs.withColumn(text_col, cleaned(F.col(text_col)))


def _masked(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]
