import hashlib
import re
from collections import defaultdict

from claimlake.llm.exact_dedup import copies


def _brute(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    out = set()
    for body, members in groups.items():
        keep = min(members)[1]
        for _, i in members:
            out.add((i, keep, len(members), i == keep, hashlib.sha256(body.encode()).hexdigest()))
    return out


def test_groups_equal_brute_force(spark):
    texts = ["a b", "ab", "a  b", "a\nb ", "é b", "éb", None, "", "  ", " ", "x" * 50_000, "x " * 50_000, "A b", "\x1fab"]
    rows = [(i - 3, t) for i, t in enumerate(texts + texts[::-1])]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in rows], "doc_id long, text string, hash string, kept int")
    found = copies(docs.repartition(4))
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in found.collect()} == _brute(rows)


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (5, "a"), (5, "a"), (None, "b")], "doc_id long, text string")
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in copies(docs).collect()), key=str) == [
        (5, 5, 3, True), (5, 5, 3, True), (None, 5, 3, False), (None, None, 1, True)]


def test_empty_table(spark):
    assert copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
