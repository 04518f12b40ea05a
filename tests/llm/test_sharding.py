import zlib
from collections import defaultdict

import numpy as np

from claimlake.llm import sharding


def test_places_add_up_and_spread_is_small():
    rng = np.random.default_rng(1)
    for count in (1, 2, 7, 500):
        parts = rng.integers(0, 1000, (count, 5))
        sizes, places = sharding.difference(parts)
        again = np.zeros(5, np.int64)
        for part, place in zip(parts, places):
            assert sorted(place) == list(range(5))
            again[place] += part
        assert (again == sizes).all()
    assert sizes.max() - sizes.min() <= 3


def test_known_two_way_case():
    sizes, _ = sharding.difference([[0, x] for x in (8, 7, 6, 5, 4)])
    assert sizes.tolist() == [14, 16]  # the method's known result; the best split is 15 and 15


def test_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_BUCKET", 40)
    monkeypatch.setattr(sharding, "_FEW", 3)
    texts = [None, "", "é"] + ["t%d " % (i % 300) * (i % 300 % 50 + 1) for i in range(700)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = sharding.shard(docs, 4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    by, groups = defaultdict(list), defaultdict(set)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        by[r.shard].append(r)
        groups[text].add(r.shard)
    assert all(len(x) == 1 for x in groups.values())
    assert sorted(by) == [0, 1, 2, 3]
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in by.values())
    sizes = [sum(r.size for r in x) for x in by.values()]
    assert max(sizes) - min(sizes) < 50


def test_empty_table(spark):
    assert sharding.shard(spark.createDataFrame([], "doc_id long, text string")).collect() == []
