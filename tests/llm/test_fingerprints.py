import hashlib
import random

from claimlake.llm.fingerprints import compare_with_edits, likeness, with_fingerprint


def test_edited_texts_and_order(spark):
    rng = random.Random(4)
    texts = {i * 7 - 20: " ".join(rng.choice("abcdefghijklmnop") + str(rng.randrange(99)) for _ in range(rng.randint(0, 300))) for i in range(40)}
    texts |= {1000: None, 1001: "", 1002: "é🙂x", 1003: "a " * 4000, 1004: "odd"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, own int")
    rows = {r.doc_id: r for r in compare_with_edits(docs.repartition(3)).collect()}
    ids = sorted(texts)
    assert sorted(rows) == ids
    for i, after in zip(ids, ids[1:] + ids[:1]):
        own, other = texts[i] or "", texts[after] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + other[:half]
        assert rows[i].n_chars == len(own)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    long = [rows[i] for i in ids if rows[i].n_chars > 400 and i < 1000]
    assert sum(r.near_edited for r in long) > 5 * sum(r.near_next for r in long)


def test_likeness_falls_with_edits_and_with_moved_passages(spark):
    words = [f"w{i}" for i in range(400)]
    few, many = list(words), list(words)
    few[::100] = ["x"] * 4
    many[::10] = ["x"] * 40
    texts = [words, few, many, words[200:] + words[:200], [f"v{i}" for i in range(400)], words]
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "id int, text string")
    prints = with_fingerprint(df, "text", "own")
    first = prints.filter("id = 0").select(prints.own.alias("first"))
    near = [r.near for r in prints.join(first).orderBy("id").select(likeness("own", "first").alias("near")).collect()]
    assert near[0] == near[5] == 1
    assert 1 > near[1] > near[2] > near[4] == 0
    assert near[3] < 0.8


def test_half_edited_texts_stay_alike(spark):
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(200))) for i in range(400)]
    rows = compare_with_edits(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert len(rows) == 400 and all(r.near_edited > 0 for r in rows)
    assert all(len(r.fingerprint) % 8 == 0 and len(r.fingerprint) > 8 * 64 for r in rows)


def test_repeats_are_numbered(spark):
    df = spark.createDataFrame([(0, "a b c " * 5), (1, "a b c " * 50)], "id int, text string")
    few, many = (set(r.own) for r in with_fingerprint(df, "text", "own").orderBy("id").collect())
    assert few != many and len(many) > len(few)


def test_empty_table(spark):
    assert compare_with_edits(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_results_are_not_sent_to_the_next_document(spark, capsys):
    compare_with_edits(spark.createDataFrame([(1, "a b"), (2, "c d")], "doc_id long, text string")).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(doc_id" in plan and "hashpartitioning(next_id" not in plan
