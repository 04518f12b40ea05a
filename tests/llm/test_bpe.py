import random

import numpy as np
import pytest
import tiktoken

from claimlake.llm import bpe

ODD = ["", " ", "  ", "\n\n a", "a  b   c ", "don't we'll", "x" * 5000, "ab" * 3000, " " * 3000 + "z", "\x1c a\x1f\x1f b", "a   b　　c",
       "naïve Straße 日本語テキスト", "<|endoftext|>", "1234567 8.9", "🙂🙂 é", "\t\tif (x):\r\n\treturn 0;", "\x85 x", "a\n \n b"]


@pytest.fixture(scope="module")
def library(spark):
    tokens = bpe.read_ranks(spark, bpe.rank_file())
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    rng = random.Random(5)
    signs = "aabcdeett  \n'.,0127éßñ日🙂\t-_"
    texts = ODD + ["".join(rng.choice(signs) for _ in range(rng.randint(1, 300))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(-1, None, 7)], "doc_id long, text string, ids int")
    encoded = bpe.encode(docs)
    found = {r.doc_id: r.ids for r in encoded.collect()}
    assert found.pop(-1) == []
    for i, text in enumerate(texts):
        assert found[i] == library.encode_ordinary(text), repr(text[:80])
    back = {r.doc_id: bytes(r.decoded) for r in bpe.decode(encoded).collect()}
    assert back == {-1: b""} | {i: t.encode() for i, t in enumerate(texts)}


def test_sample_documents_equal_the_library(spark, data_dir, library):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    found = {r.doc_id: r.ids for r in bpe.encode(docs).collect()}
    for r in docs.select("doc_id", "text").collect():
        assert found[r.doc_id] == library.encode_ordinary(r.text or "")


def test_pair_table_finds_every_pair():
    tokens = [bytes([b]) for b in range(256)] + [b"ab", b"abc", b"bc", b"abab"]
    words = bpe.Vocabulary(tokens)
    ranks = words.pairs.find(np.array([97, 256, 97, 98, 256, 99]), np.array([98, 99, 258, 99, 256, 99]))
    assert ranks.tolist() == [256, 257, 257, 258, 259, np.iinfo(np.int32).max]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode(docs).collect() == [] and bpe.round_trip(docs).collect() == []
