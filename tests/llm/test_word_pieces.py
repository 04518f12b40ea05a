import random

import numpy as np
import pytest
import sentencepiece

from claimlake.llm import word_pieces

ODD = ["", " ", "   ", "a", " a", "a ", "\n", "▁", "▁▁a ▁ b", "a  b   c" + " " * 40 + "d", "<s> </s><unk><0x41>", "x" * 3000, "ab" * 300 + " ",
       "的是不了" * 60, "日本語 テスト 😀👍🏽 é", "a\xa0 b　 c \x1c d\x00e", "\t\r\n x", " " * 2000 + "z"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=word_pieces.model_file())


def test_ids_and_decoded_texts_equal_the_library(spark, library):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice(" ▁ab.é的\n\t😀thein<>s/") for _ in range(rng.randint(1, 150))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(-1, None, 7), (None, "no id", 7), (0, "", 7)],
                                 "doc_id long, text string, ids int")
    encoded = word_pieces.encode(docs)
    rows = [(r.doc_id, r.ids) for r in encoded.collect()]
    assert len(rows) == len(texts) + 3
    found = dict(rows)
    assert found[-1] == [1, 2] and found[None] == library.encode("no id", add_bos=True, add_eos=True)
    decoded = {r.doc_id: r.decoded for r in word_pieces.decode(encoded).collect()}
    for i, text in enumerate(texts):
        assert found[i] == library.encode(text, add_bos=True, add_eos=True), repr(text[:60])
        assert decoded[i] == library.decode(found[i])


def test_ids_that_no_text_gives_decode_as_in_the_library(library):
    rng = random.Random(6)
    with open(word_pieces.model_file(), "rb") as file:
        model = word_pieces.PieceModel(file.read())
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(260)]) for _ in range(6)]
        assert model.decode(np.array(ids)) == library.decode(ids), ids


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert word_pieces.encode(docs).collect() == [] and word_pieces.round_trip(docs).collect() == []
