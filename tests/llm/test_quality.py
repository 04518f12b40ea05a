import random

from claimlake.llm import quality

# All texts here are made up for the test.
WORDS = "the house was damaged by water and the owner called for help before noon on monday".split()


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    good = lambda: " ".join(rng.choice(WORDS) for _ in range(40))
    bad = lambda: "".join(rng.choice("#$%&@!|~<>{} 0123456789") for _ in range(200))
    rows = [(i, good() if i % 2 else bad(), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality.fit(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    unseen = docs.filter(quality.held_out())
    scores = {r.doc_id: r.score for r in quality.score(unseen, network).collect()}
    assert len(scores) > 40
    assert sum((score >= quality.THRESHOLD) == i % 2 for i, score in scores.items()) >= 0.95 * len(scores)
    assert {r.doc_id for r in quality.keep_good(unseen, network).collect()} == {i for i, s in scores.items() if s >= quality.THRESHOLD}
