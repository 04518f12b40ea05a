import random
import re
import time

from claimlake.llm.pii import BASE, find_personal_data

# All personal data here is made up for the tests.


def _luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)

    return total % 10 == 0


def _brute(text):
    found = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append(("email", m.start(), m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


def test_known_formats_equal_brute_force(spark):
    rng = random.Random(9)
    parts = ["ab", "c@d", "@x.y", ".e-f", "é", "🙂", " ", "\n", "-", "+1", "(20)", "1.2.3.4", "300", ".", "7", "0255.1.1.1",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "+44 20 7946 0000", "a@b.c%d@e.f", "%"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 25))) for _ in range(500)]
    texts += ["", "a" * 3000, "1" * 3000, "a." * 1000 + "@" + "b." * 1000 + "c", "1.2.3.4" * 300]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(-1, None, 1)], "doc_id long, text string, found int")
    found = {r.doc_id: [tuple(s) for s in r.found if s.kind in BASE] for r in find_personal_data(docs).collect()}
    assert found.pop(-1) == []
    for i, text in enumerate(texts):
        assert found[i] == _brute(text), repr(text[:200])


def test_contexts_of_known_identifiers_find_new_ones(spark):
    known = [f"word{i % 3} please call me +1 (212) 555-{1000 + i} soon" for i in range(12)]
    mail = [f"so write to me.{i}@mail.example.com today" for i in range(12)]
    new = ["so write to someone.42(at)mail.example.com today", "they counted to 42 sheep", "version 2 of it"]
    docs = spark.createDataFrame(list(enumerate(known + mail + mail[:1] + new)), "doc_id long, text string")
    found = {r.doc_id: [tuple(s) for s in r.found] for r in find_personal_data(docs).collect()}
    assert all(len(found[i]) == 1 for i in range(25))
    assert found[25] == [("identifier", 12, 42)]
    assert found[26] == found[27] == []


def test_found_identifiers_lead_to_further_patterns(spark):
    mail = [f"so write to me.{i}@mail.example.com today" for i in range(12)]
    first = [f"so write to PX-{i}-77 today" for i in range(6)]
    again = [f"our policy number PX-{i}-77 ends" for i in range(6)]
    last = ["our policy number 77/x9 ends", "it was PX-8-78 then", "chapter and verse 12 ends"]  # by context, by shape, not at all
    ordinary = [f"{w} {w} 42 ends" for w in "abcdefgh"] + ["so write to 43 people"] + [f"{w} {w} 43 ends" for w in "abcdefgh"]
    docs = spark.createDataFrame(list(enumerate(mail + first + again + last + ordinary)), "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.found] for r in find_personal_data(docs).collect()}
    assert all(found[i] == ["email"] for i in range(12))
    assert all(found[i] == ["identifier"] for i in range(12, 26))
    assert all(found[i] == [] for i in range(26, 44) if i != 35)


def test_planted_identifiers_are_found_along_a_chain_of_contexts(spark):
    def code(step, i):
        return f"{'KQXZ'[step]}{'-' * (step + 1)}{1000 * step + i}"  # each step has a shape of its own

    rows = [f"please write to me.{i}@mail.example.com today" for i in range(20)]
    rows += [f"please write to {code(0, i)} today" for i in range(8)]
    planted = len(rows) - 8
    long_word = "x" * 100
    for step in range(1, 4):  # each context shares its first codes with the one before
        rows += [f"see {long_word} office{step} {code(step - 1, i)} ends" for i in range(8)]
        rows += [f"see {long_word} office{step} {code(step, i)} ends" for i in range(8)]
    clean = [f"{a}{b} {b}{a} {n} sheep" for n in (12, 30, 1999) for a in "abcde" for b in "fghij"]
    docs = spark.createDataFrame(list(enumerate(rows + clean)), "doc_id long, text string")
    found = {r.doc_id: len(r.found) for r in find_personal_data(docs).collect()}
    caught = sum(found[i] == 1 for i in range(planted, len(rows)))
    assert caught >= 0.9 * (len(rows) - planted)
    assert not any(found[i] for i in range(len(rows), len(found)))


def test_time_grows_in_line_with_a_text(spark):
    def seconds(words):
        text = " ".join(f"call +1 (212) 555-{i % 9000 + 1000} or a{i}" for i in range(words // 6))
        docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
        start = time.perf_counter()
        assert len([s for s in find_personal_data(docs).first().found if s.kind == "phone"]) == words // 6
        return time.perf_counter() - start

    seconds(600)  # first code generation
    assert seconds(80_000) < 4 * seconds(20_000) + 5


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
