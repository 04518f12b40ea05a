import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from claimlake.llm import packing


def _sequences(rows, window):
    """Ids by sequence and offset, with every gap and overlap checked."""
    by = defaultdict(list)
    for r in rows:
        by[r.sequence_id].append(r)
    for own in by.values():
        at = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= window
    return by


def test_pieces_hold_all_ids_once_and_sequences_have_no_gaps(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "<|endoftext|> a<|endoftext|>", "word " * 9000, "naïve  Straße\n\n 日本", "a b  c"]
    texts += [" ".join(rng.choice(["an", "the", "ouer", "1234", "é!"]) for _ in range(rng.randint(1, 400))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs.repartition(3), window=128, keep_ids=True).collect()
    library = Tokenizer.from_file(packing.tokenizer_file())
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == len(found[r.doc_id]) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        found[r.doc_id] += r.ids
    for i, text in enumerate(texts):
        assert found[i] == library.encode(text or "", add_special_tokens=False).ids + [0]
    assert all(r.doc_tokens == len(found[r.doc_id]) for r in rows)
    by = _sequences(rows, 128)
    assert sum(map(len, found.values())) > 0.97 * 128 * len(by)


def test_plan_places_every_rest_of_odd_histograms():
    rng = np.random.default_rng(4)
    for histogram in (np.zeros(64), rng.integers(0, 500, 64), np.eye(64)[33] * 999, np.eye(64)[1] * 7, rng.integers(0, 2, 64)):
        histogram = histogram.astype(np.int64)
        histogram[0] = 0
        runs, used, seen = packing.plan(histogram, 64), defaultdict(int), defaultdict(set)
        for length, first, count, sequence, _ in runs.to_numpy():
            seen[length] |= set(range(first, first + count))
            for k in range(count):
                used[sequence + k] += length
        assert {k: len(v) for k, v in seen.items()} == {k: int(v) for k, v in enumerate(histogram) if v}
        assert max(used.values(), default=0) <= 64


def test_counts_fit_a_histogram_made_of_combinations():
    matrix = packing.combinations(64, np.arange(1, 64))
    histogram = np.zeros(64)
    for row in matrix[::5]:
        for length in row[row > 0]:
            histogram[length] += 100
    counts = packing.solve(matrix, histogram)
    filled = np.bincount(matrix[matrix > 0], np.repeat(counts, (matrix > 0).sum(1)), 64)
    assert (counts >= 0).all() and abs(filled - histogram).max() < 5


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []
