"""Repair of the turn structure of conversations.

A sound conversation has one system turn or none, then pairs of a user and an assistant turn.
Repair edits the turns into such a conversation as cheaply as it can: it keeps a turn (free), changes its
role to user or assistant, deletes it, or inserts an empty one.  Blank and repeated turns must go, and a
truncated turn costs extra unless it goes.

The roles of a sound conversation of each length are one string, so turns are aligned with the string of each
feasible length by edit distance.  The cheapest alignment so far bounds how far the next ones
may stray from the diagonal, and which lengths are feasible at all.  Of equally cheap alignments the
one whose edits read least in ASCII counts.

Long conversations are aligned in stretches.  Each is aligned from every role that may come before it to
every role that may end it, and the cheapest chain of stretches is the repair.  Turns are given out as soon as
all chains agree on them, so a conversation of any length takes bounded memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
PRICE = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED = 3  # for each truncated turn that stays
STRETCH = 16  # turns aligned at once
BLANKS = r"\x20\x09-\x0D"
_FOLLOWS = {"": "u", "s": "u", "a": "u", "u": "a"}  # the role after each role, but for a leading system turn
_NAMES = {"u": "user", "a": "assistant"}
_FAR = 1 << 60


def _targets(before: str, turns: int) -> Iterator[str]:
    """Role strings that can follow ``before``, those of about ``turns`` roles first, up to any length."""
    def alternating(length: int) -> str:
        return ((_FOLLOWS[before] + _FOLLOWS[_FOLLOWS[before]]) * (length // 2 + 1))[:length]

    for off in range(2 * turns + 4):
        for length in {turns - off, turns + off}:
            if length >= 0:
                yield alternating(length)
                if before == "" and length:
                    yield "s" + alternating(length - 1)


def _distance(turns: str, target: str, most: int) -> tuple[int, str] | None:
    """The cheapest edits of ``turns`` into ``target`` if they cost at most ``most``, least in ASCII among equals.

    ``turns`` has a letter for each turn: its role, upper case when truncated, or x when it must go.
    """
    extra = len(target) - len(turns)
    deletes = (most - PRICE[INSERT] * extra) // (PRICE[DELETE] + PRICE[INSERT])
    inserts = deletes + extra
    if deletes < 0 or inserts < 0:
        return None  # the difference in length alone costs more
    n, m = len(turns), len(target)
    delete, insert, rerole = PRICE[DELETE], PRICE[INSERT], PRICE[REROLE]
    cost = [[_FAR] * (m + 2) for _ in range(n + 2)]  # from turn i and role j to the ends
    cost[n][m] = 0
    roles = target + " "
    for i in range(n, -1, -1):
        own, below, turn = cost[i], cost[i + 1], turns[i:i + 1]
        role, more = turn.lower(), TRUNCATED * turn.isupper()
        for j in range(min(m, i + inserts), max(0, i - deletes) - 1, -1):
            if i == n and j == m:
                continue
            wanted = roles[j]
            least = below[j] + delete
            if wanted != "s" and own[j + 1] + insert < least:
                least = own[j + 1] + insert
            if role != "x" and (role == wanted or wanted != "s"):
                least = min(least, below[j + 1] + more + (0 if role == wanted else rerole))
            own[j] = least
    if cost[0][0] > most:
        return None
    edits, i, j = [], 0, 0
    while (i, j) != (n, m):  # the first of the cheapest edits in ASCII order
        left = cost[i][j]
        if i < n and left == cost[i + 1][j] + delete:
            edit = DELETE
        elif roles[j] not in "s " and left == cost[i][j + 1] + insert:
            edit = INSERT
        else:
            edit = KEEP if turns[i].lower() == roles[j] else REROLE
        edits.append(edit)
        i, j = i + (edit != INSERT), j + (edit != DELETE)
    return cost[0][0], "".join(edits)


def _rough(turns: str, before: str, end: str) -> int:
    """What a simple repair costs that goes from turn to turn."""
    if end in ("", "s"):
        return PRICE[DELETE] * len(turns)
    cost = 0
    for turn in turns:
        if turn == "x":
            cost += PRICE[DELETE]
            continue
        role, cost = turn.lower(), cost + TRUNCATED * turn.isupper()
        if role == "s" and before == "":
            before = "s"
        elif role in "ua":
            cost += PRICE[INSERT] * (role != _FOLLOWS[before])
            before = role
        else:
            before, cost = _FOLLOWS[before], cost + PRICE[REROLE]
    while before != end:
        before, cost = _FOLLOWS[before], cost + PRICE[INSERT]
    return cost


@lru_cache(maxsize=100_000)
def align(turns: str, before: str = "", final: bool = True) -> dict[str, tuple[int, str]]:
    """(cost, edits) of the best repair of ``turns`` for each role that it can end with.

    ``before`` is the last role before them, or '' for none.  ``final`` turns end the conversation, so only
    an assistant turn, or no turn at all, may be last.
    """
    best: dict[str, tuple[int, str]] = {}
    for target in _targets(before, len(turns)):
        end = target[-1:] or before
        if final and end not in ("", "a"):
            continue
        most = best[end][0] if end in best else _rough(turns, before, end)
        if found := _distance(turns, target, most):
            best[end] = min(found, best.get(end, found))
    return best


def _letter(role: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return "x"
    letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return letter.upper() if fault == "truncated" else letter


def _edited(stretch: list[tuple], before: str, edits: str) -> Iterator[tuple]:
    """(edit, row, role, text) for each edit; ``row`` is null for inserted turns, ``role`` and ``text`` for deleted ones."""
    rows = iter(stretch)
    for edit in edits:
        row = None if edit == INSERT else next(rows)
        if edit == DELETE:
            yield edit, row, None, None
            continue
        role = row[2] if edit == KEEP else _NAMES[_FOLLOWS[before]]
        before = role[0]
        yield edit, row, role, row[3] if row else ""


def edits(rows: Iterator[tuple]) -> Iterator[tuple[int, tuple]]:
    """The edits of one conversation, each with the cost of its whole stretch at the first one and 0 after it.

    ``rows`` are (conversation, turn, role, text, fault) in order.
    """
    chains: dict[str, tuple[int, list[tuple[str, str, int]]]] = {"": (0, [])}
    waiting: list[list[tuple]] = []
    stretch = list(islice(rows, STRETCH))
    while stretch:
        after = list(islice(rows, STRETCH))
        waiting.append(stretch)
        letters, grown = "".join([_letter(r[2], r[4]) for r in stretch]), {}
        for before, (cost, parts) in chains.items():
            for end, (more, found) in align(letters, before, not after).items():
                chain = (cost + more, [*parts, (before, found, more)])
                if end not in grown or _order(chain) < _order(grown[end]):
                    grown[end] = chain
        chains = grown if after else {"": min(grown.values(), key=_order)}
        while waiting and len({parts[0] for _, parts in chains.values()}) == 1:
            (before, found, more), own = next(iter(chains.values()))[1][0], waiting.pop(0)
            for k, edit in enumerate(_edited(own, before, found)):
                yield more if k == 0 else 0, edit
            chains = {end: (cost, parts[1:]) for end, (cost, parts) in chains.items()}
        stretch = after


def _order(chain: tuple[int, list]) -> tuple[int, str]:
    return chain[0], "".join(part[1] for part in chain[1])


def _report(conversation, rows: Iterator[tuple]) -> dict:
    """Counts, edits and digest of one conversation."""
    out = {"conv_id": conversation, "gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0}
    first = last = role = None
    distinct = 0

    def counted() -> Iterator[tuple]:
        nonlocal first, last, role, distinct
        for row in rows:
            if row[1] is not None:
                first = row[1] if first is None else first
                distinct += row[1] != last
                last = row[1]
            if row[4]:
                out[row[4]] += 1
            out["illegal"] += role is not None and role + row[2][:1] not in ("su", "ua", "au")
            role = row[2][:1]
            yield row

    audit, digest, separator = [], hashlib.sha256(), b""
    for cost, (edit, _, name, text) in edits(counted()):
        out["cost"] += cost
        audit.append(edit)
        if edit != DELETE:
            digest.update(separator + f"{name}:{text}".encode())
            separator = b"\n"
    out["gaps"] = last - first + 1 - distinct if distinct else 0
    return out | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with their ``fault``, each conversation in order in one partition."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = (F.when(~F.col("text").rlike(f"[^{BLANKS}]"), "blank").when(earlier, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{BLANKS}]*\z"), "truncated"))
    return rows.withColumn("fault", fault).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    rows = (row for batch in batches for row in zip(*[batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")]))
    return groupby(rows, itemgetter(0))


def repair(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), in order of ``place``.

    Columns: ``conv_id``, ``place`` (from 0, deleted turns included), ``edit`` (K, R, D or I), ``turn`` and ``fault``
    (blank, duplicate, truncated or null) of the turn, and the repaired ``role`` and ``text`` (null when deleted).

    Turns without a number come first, and turns with equal numbers are ordered by role, then text.  A
    null role or text counts as one blank.  Turns without a conversation form one.  Other columns are ignored.
    """
    schema = "conv_id long, place long, edit string, turn long, fault string, role string, text string"
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = ((conversation, place, edit, row and row[1], row and row[4], role, text)
               for conversation, rows in _conversations(batches)
               for place, (_, (edit, row, role, text)) in enumerate(edits(rows)))
        while part := list(islice(out, 5000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)

    return _ordered(turns).mapInArrow(run, schema)


def report(turns: DataFrame) -> DataFrame:
    """What is wrong in each conversation, and what its repair costs and gives.

    Columns: ``conv_id``; ``gaps`` (missing turn numbers); ``blank``, ``duplicate``, ``truncated`` (turns by their first
    fault); ``illegal`` (neighbours whose roles must not meet); ``cost``; ``audit``, the edits in order; and
    ``repaired_sha256``, of the repaired turns as role:text, joined by line ends.  Odd rows count as in ``repair``.

    A conversation's digest needs all its texts in order, so each is read by one task, as a stream.
    """
    schema = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = (_report(conversation, rows) for conversation, rows in _conversations(batches))
        while part := list(islice(out, 5000)):
            yield pa.RecordBatch.from_pylist(part)

    return _ordered(turns).mapInArrow(run, schema)
