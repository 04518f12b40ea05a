import hashlib
import heapq
import random
import re

from claimlake.llm import turn_repair

AFTER = {"": "su", "s": "u", "a": "u", "u": "a"}


def cheapest(turns):
    """The least (cost, edits) by a search over all edits; ``turns`` are (role, fault)."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, edits
        nexts = [(cost + 3, edits + "I", i, x) for x in AFTER[last] if x != "s"]
        if i < len(turns):
            role, fault = turns[i]
            nexts.append((cost + 4, edits + "D", i + 1, last))
            if fault not in ("blank", "duplicate"):
                for x in AFTER[last]:
                    if x == role[0]:
                        nexts.append((cost + 3 * (fault == "truncated"), edits + "K", i + 1, x))
                    elif x != "s":
                        nexts.append((cost + 3 + 3 * (fault == "truncated"), edits + "R", i + 1, x))
        for found in nexts:
            heapq.heappush(heap, found)


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(4)
    for n in [*range(9)] * 150 + [15, 16, 17, 40, 70] * 8:
        rows = [(1, i, rng.choice(["user", "assistant", "system", "tool"]) if rng.random() < 0.3 else ["user", "assistant"][i % 2], "Made up.",
                 rng.choice([None] * 6 + ["blank", "duplicate", "truncated"])) for i in range(n)]
        found = list(turn_repair.edits(iter(rows)))
        assert (sum(cost for cost, _ in found), "".join(e[0] for _, e in found)) == cheapest([(r[2], r[4]) for r in rows])
        assert re.fullmatch("(s?(ua)+)?", "".join(e[2][0] for _, e in found if e[2]))


def turns(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, fault string")


# Made-up conversations with faults.
ROWS = [
    (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi! "),
    (2, 0, "system", "Be kind."), (2, 1, "user", "One"), (2, 3, "assistant", " \t"), (2, 4, "assistant", "Two?\n"), (2, 4, "assistant", "Two?\n"),
    (3, None, None, None), (3, None, "user", "Late."),
    (4, 7, "tool", "Called. "),
    (None, 0, "user", "Lost."), (None, 0, "user", "Lost."),
]


def test_report_of_odd_rows(spark):
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r.conv_id: tuple(r[1:]) for r in turn_repair.report(turns(spark, ROWS)).collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, edits, repaired turns
    assert found[1] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Hello.\nassistant:Hi! "))
    assert found[2] == (1, 1, 1, 1, 2, 11, "KKDKD", digest("system:Be kind.\nuser:One\nassistant:Two?\n"))
    assert found[3] == (0, 1, 0, 0, 1, 7, "DKI", digest("user:Late.\nassistant:"))
    assert found[4] == (0, 0, 0, 1, 0, 4, "D", digest(""))
    assert found[None] == (0, 0, 1, 0, 1, 7, "KDI", digest("user:Lost.\nassistant:"))


def test_repaired_turns(spark):
    rows = turn_repair.repair(turns(spark, ROWS)).orderBy("conv_id", "place").collect()
    assert [(r.edit, r.turn, r.fault, r.role, r.text) for r in rows if r.conv_id == 2] == [
        ("K", 0, None, "system", "Be kind."), ("K", 1, "truncated", "user", "One"), ("D", 3, "blank", None, None),
        ("K", 4, None, "assistant", "Two?\n"), ("D", 4, "duplicate", None, None)]
    assert [(r.edit, r.role, r.text) for r in rows if r.conv_id == 3] == [("D", None, None), ("K", "user", "Late."), ("I", "assistant", "")]


def test_empty_table(spark):
    assert turn_repair.report(turns(spark, [])).collect() == [] and turn_repair.repair(turns(spark, [])).collect() == []
