import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from claimlake.llm import alignment, packing, word_pieces
from claimlake.llm.byte_level import byte_signs


def test_product_equals_dense_matrices():
    rng = np.random.default_rng(3)
    for _ in range(20):
        a, b = rng.random((7, 9)) < 0.3, rng.random((9, 5)) < 0.3
        rows = lambda m: alignment.Rows(np.cumsum(m.sum(1)), np.nonzero(m)[1])
        dense = np.zeros((7, 5), int)
        for row, column, value in alignment.product(rows(a), rows(b)):
            dense[row, column] = value
        assert (dense == a.astype(int) @ b.astype(int)).all()
        assert (rows(a).transposed(9).columns == rows(a.T).columns).all()


def pairwise(texts):
    """Every token of one tokenizer against every token of the other."""
    a_tokens, b_tokens = Tokenizer.from_file(packing.tokenizer_file()), sentencepiece.SentencePieceProcessor(model_file=word_pieces.model_file())
    a_tokens.encode_special_tokens = True
    signs = {c: i for i, c in enumerate(byte_signs())}
    found = []
    for text in texts:
        a, b = a_tokens.encode(f" {text}", add_special_tokens=False).ids, b_tokens.encode(text or "")
        spelled_a = [bytes(signs[c] for c in a_tokens.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(p[3:5], 16)]) if b_tokens.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [b_tokens.id_to_piece(i)]]
        if not text or b"".join(spelled_b) != f" {text}".encode():
            found.append(None)
            continue
        ends_a, ends_b = (np.cumsum([len(x) for x in s]).tolist() for s in (spelled_a, spelled_b))
        links = [(x, y) for x, p, i in zip(a, spelled_a, ends_a) for y, q, j in zip(b, spelled_b, ends_b) if max(i - len(p), j - len(q)) < min(i, j)]
        start, groups, shared = 0, [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            own = [[str(x) for x, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a, ends_a), (b, ends_b))]
            groups.append("|".join(",".join(x) for x in own))
            shared += len(own[0]) * len(own[1])
            start = end
        found.append((len(a), len(b), len(groups), links, ";".join(groups), shared))
    counts = Counter(p for f in found if f for p in set(f[3]))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(n, best.get(x, 0))
    return [(0, 0, 0, 0, 0, 0, "", 0) if f is None else (
        f[0], f[1], f[2], len(f[3]), sum(counts[p] == best[p[0]] for p in f[3]), sum(counts[p] for p in f[3]),
        hashlib.sha256(f[4].encode()).hexdigest(), f[5]) for f in found]


@pytest.mark.parametrize("kept", [500_000, 200, 0])
def test_links_equal_a_comparison_of_all_tokens(spark, kept):
    rng = random.Random(2)
    texts = [None, "", " ", "▁", "a ▁b", "a", "a", "<|endoftext|> <s>", "日本語テスト x ", "The cat sat on the mat, don't."]
    texts += ["".join(rng.choice(" ab.é的\n\t😀thein<>s/▁"[:21 if rng.random() < 0.1 else 20]) for _ in range(rng.randint(1, 80))) for _ in range(150)]
    texts += [" ".join(rng.choice(["international", "tokenization", "dog ", "ran\n", "mat,"]) for _ in range(30)) for _ in range(40)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    found = {r[0]: tuple(r[1:]) for r in alignment.align(docs, kept=kept).collect()}
    assert [found[i] for i in range(len(texts))] == pairwise(texts)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    rows = alignment.align(docs).collect()
    assert len(rows) == 3 and {r.count_sum for r in rows} == {6}
    assert alignment.align(docs.limit(0)).collect() == []
