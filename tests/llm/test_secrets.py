import math
import random
from collections import Counter

from claimlake.llm.secrets import hot_windows, redact, scan

# All credentials here are made up for the tests.
ACCESS = "AKIA" + "ABCDEFGH12345678"
RANDOM = "q7Zt1LxP0vRb9KcW3mYf8HsD"


def _entropy(text):
    return -sum(c / len(text) * math.log2(c / len(text)) for c in Counter(text).values())


def test_windows_equal_entropy_from_scratch():
    rng = random.Random(1)
    for _ in range(200):
        run = "".join(rng.choice("aabcdef0123") for _ in range(rng.randint(1, 40)))
        hot = [i for i in range(len(run) - 7) if _entropy(run[i:i + 8]) >= 2.4 - 1e-9]
        assert hot_windows(run, 8, 2.4) == ((hot[0], hot[-1] + 8) if hot else None)


def test_spans(spark):
    hexes = "0123456789abcdef01234567"
    rows = {
        1: (f'é token = "{hexes}" x', [("assign", 2, 35), ("hex", 11, 35)]),
        2: (f"PassWD:abcdef {ACCESS}", [("assign", 0, 13), ("access", 14, 34)]),
        3: ("token=abc secret: abcde", []),
        4: (f"see {RANDOM}.", [("entropy_base64", 4, 28)]),
        5: ("123e4567-e89b-12d3-a456-426614174000 ThisIsALongNameWithoutDigits", []),
        6: (None, []), 7: ("", []), 8: ("a" * 100_000, [("hex", 0, 100_000)]),
        9: ("toKen=abcdefgh", []),  # the Kelvin sign is no letter k
    }
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in rows.items()], "doc_id long, text string, secrets string")
    found = {r.doc_id: [tuple(s) for s in r.secrets] for r in scan(docs).collect()}
    assert found == {i: spans for i, (_, spans) in rows.items()}


def test_secrets_beside_known_formats(spark):
    rows = {
        1: (f"{ACCESS}/{RANDOM}", [("access", 0, 20), ("entropy_base64", 20, 45)]),
        2: (f"{RANDOM}/{ACCESS}/{RANDOM}", [("entropy_base64", 0, 25), ("access", 25, 45), ("entropy_base64", 45, 70)]),
        3: (f"{ACCESS}/q7Zt1LxP", [("access", 0, 20)]),
        4: (f"{ACCESS}/ThisIsALongNameWithoutDigits", [("access", 0, 20)]),
    }
    docs = spark.createDataFrame([(i, t) for i, (t, _) in rows.items()], "doc_id long, text string")
    assert {r.doc_id: [tuple(s) for s in r.secrets] for r in scan(docs).collect()} == {i: spans for i, (_, spans) in rows.items()}
    assert {r.text for r in redact(docs.filter("doc_id < 3")).collect()} == {"[SECRET]" * 2, "[SECRET]" * 3}


def test_redaction_keeps_everything_else(spark):
    docs = spark.createDataFrame([(1, f"a token={RANDOM} b {RANDOM}", 3), (2, None, 4), (3, "clean", 5)], "doc_id long, text string, mark int")
    assert [tuple(r) for r in redact(docs).orderBy("doc_id").collect()] == [
        (1, "a [SECRET] b [SECRET]", 3), (2, None, 4), (3, "clean", 5)]


def test_empty_table(spark):
    assert scan(spark.createDataFrame([], "doc_id long, text string")).collect() == []
