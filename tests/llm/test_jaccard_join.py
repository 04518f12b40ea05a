import random
import uuid

import numpy as np

from claimlake.llm import jaccard_join
from claimlake.llm.frames import likely, saved


def _shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _brute(rows):
    sets = {i: _shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def _made_up_texts():
    """Random texts with edited copies, shared passages, repeats and odd rows, made up for the test."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passage = [word() for _ in range(60)]
    texts = []
    for k in range(40):
        base = [word() for _ in range(rng.choice([3, 5, 8, 40, 150, 700]))]
        if k % 3 == 0:
            base = passage + base
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 4])):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(copy) // 30)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "\n", "\t "]).join(copy))
    return texts + [None, "", " \n", "One", "one", "a b c d", "A B C D", "a b c d e", "x y z", texts[0], texts[0].upper(), "w " * 3000]


def test_components_equal_brute_force(spark):
    rows = list(enumerate(_made_up_texts()))
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, n_shingles long, key string").repartition(5)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_copies(docs).collect()}
    assert found == _brute(rows)


def test_blocks_of_one_large_group_find_all_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_DOCS", 7)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(90)]
    rows = []
    for i in range(60):  # a chain of edits made up for the test: each text is near the one before it
        base[rng.randrange(90)] = f"e{i}"
        rows.append((i, " ".join(base)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_copies(docs).collect()}
    assert found == _brute(rows)


def test_empty_table_gives_no_rows(spark):
    assert jaccard_join.near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_words_are_equal_for_any_block_size():
    text = " ".join(_made_up_texts()[0:5]).encode()
    assert (jaccard_join.word_hashes(text, 16) == jaccard_join.word_hashes(text)).all()


def test_a_large_family_is_sent_once(spark, monkeypatch, tmp_path):
    """600 made-up texts that differ in their last word make one block, so each is read for comparison once."""
    verify, folder = jaccard_join._verify, str(tmp_path)

    def counted(table):
        with open(f"{folder}/{uuid.uuid4()}", "w") as f:
            f.write(str(table.num_rows))
        return verify(table)

    monkeypatch.setattr(jaccard_join, "_verify", counted)
    shared = " ".join(f"word{k}" for k in range(60))
    found = jaccard_join.near_copies(spark.createDataFrame([(i, f"{shared} end{i}") for i in range(600)], "doc_id long, text string"))
    assert [r[0] for r in found.select("component_id").distinct().collect()] == [0]
    assert sum(int(f.read_text()) for f in tmp_path.iterdir()) == 600


def test_a_very_large_family_is_sent_eight_times_at_most(spark, monkeypatch, tmp_path):
    """140 made-up texts in 20 blocks: each is read for comparison once for each of eight shares."""
    verify, folder = jaccard_join._verify, str(tmp_path)

    def counted(table):
        with open(f"{folder}/{uuid.uuid4()}", "w") as f:
            f.write(str(table.num_rows))
        return verify(table)

    monkeypatch.setattr(jaccard_join, "_verify", counted)
    monkeypatch.setattr(jaccard_join, "_BLOCK_DOCS", 7)
    shared = " ".join(f"word{k}" for k in range(60))
    found = jaccard_join.near_copies(spark.createDataFrame([(i, f"{shared} end{i}") for i in range(140)], "doc_id long, text string"))
    assert [r[0] for r in found.select("component_id").distinct().collect()] == [0]
    assert sum(int(f.read_text()) for f in tmp_path.iterdir()) == 140 * 8


def test_blocks_within_shares_find_all_links(monkeypatch):
    monkeypatch.setattr(jaccard_join, "_BLOCK_DOCS", 4)
    rng = random.Random(5)
    base, sets = list(range(60)), []
    for i in range(50):  # a made-up chain of edits, shuffled
        base[rng.randrange(60)] = 100 + i
        sets.append(np.array(sorted(base), np.uint64))
    sets += [np.arange(1000 * k, 1000 * k + 60, dtype=np.uint64) for k in range(1, 5)]
    rng.shuffle(sets)
    together = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    links = [(i, j) for i in range(len(sets)) for j in range(i) if together(sets[i], sets[j])]
    for second in (0, 23):
        crossing = np.array([x for x in links if second == 0 or x[1] < second <= x[0]]).T
        assert (jaccard_join._compared(sets, second) == jaccard_join._reached(len(sets), *crossing)).all()


def test_likely_keeps_all_wanted_rows_and_few_others(spark):
    rows = spark.range(20_000).selectExpr("id * 7 - 50 as doc_id", "'x' as text")
    wanted = saved(rows.filter("doc_id % 10 = 0").select("doc_id"))
    found = likely(rows, wanted, "doc_id")
    assert found.columns == rows.columns
    assert found.join(wanted, "doc_id", "left_semi").count() == wanted.count()
    assert found.count() < wanted.count() + 18_000 / 10
    assert likely(rows, saved(wanted.limit(0)), "doc_id").count() == 0
