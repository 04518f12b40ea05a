import random

import pytest

import corpus_pipeline

# All texts here are made up for the tests.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _words(seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(100)]


def _stages(spark, tmp_path, texts, stages):
    """What is left of (doc_id, text) rows after the stages, each written and read again."""
    docs = spark.createDataFrame([(i, t, "en", "x", len(t or "")) for i, t in texts], SCHEMA)
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for k, stage in enumerate(stages):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
    assert docs.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


ALL = [stage for _, stage in corpus_pipeline.STAGES[:-1]]


@pytest.mark.parametrize("stages", [ALL, [corpus_pipeline.distinct_texts], [corpus_pipeline.one_of_near_copies]])
def test_missing_and_repeated_ids(spark, tmp_path, stages):
    a, b, c, d, e, f = (" ".join(_words(k)) for k in range(6))
    rows = [(None, a), (None, b), (1, c), (1, c), (1, c), (2, d), (2, e), (None, f), (9, f), (8, f), (None, None)]
    assert _stages(spark, tmp_path, rows, stages) == sorted(
        [(None, a), (None, b), (1, c), (2, d), (2, e), (8, f), (None, None)], key=str)


def test_near_copies_without_ids(spark, tmp_path):
    words = _words(1)
    near = " ".join(words[:-1] + ["end"])
    rows = [(None, " ".join(words)), (7, near), (5, near + " here"), (None, ""), (3, " "), (4, "  ")]
    assert _stages(spark, tmp_path, rows, ALL) == [(4, "  "), (5, near + " here")]


def test_empty_table(spark, tmp_path):
    assert _stages(spark, tmp_path, [], ALL) == []
