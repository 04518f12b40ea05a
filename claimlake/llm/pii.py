"""Personal data in texts: known formats, and identifiers that the words before them give away.

Known formats (mail addresses, IP addresses, card and phone numbers) are found by pattern.
Starting from them, a bootstrap learns lexical patterns: the two words before a known
identifier, the shape of the identifier, and both together.  Patterns and the strings that they
extract form a graph.  A pattern is as reliable as its strings, and a string as its best pattern; the
scores are passed along the graph until they settle, so that strings found by one pattern lead to others.
Patterns that stay reliable then find identifiers that have no known format, such as policy numbers
or written-out mail addresses.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from claimlake.functions.text import computed_once
from claimlake.llm.frames import saved, texts

# Every pattern starts at the start of a run of its first class, or where the last match ended,
# which gives the same matches without trying each later character of the run.
_EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_WORD = r"(?<![^\x20\x09-\x0D])(?=[^0-9\x20\x09-\x0D]*+[0-9])[^\x20\x09-\x0D]++"  # a word with a digit: it may be an identifier

_BLOCK = 256  # matches whose places are counted together

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "identifier")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _is_card(text: Column) -> Column:
    return F.length(_digits(text)).between(13, 19) & F.call_function("luhn_check", _digits(text))


#: Pattern, a test that is cheap and never fails on a match, and the check of a match, by kind.
_RULES = {
    "email": (_EMAIL, lambda t: t.contains("@"), None),
    "ip": (_IP, lambda t: t.rlike(r"[0-9]\.[0-9]"), lambda m: m.rlike(rf"^{_BYTE}(\.{_BYTE}){{3}}$")),
    "card": (_CARD, lambda t: t.rlike(r"(?:[0-9][\x20-]?+){13}"), _is_card),
    "phone": (_PHONE, lambda t: t.rlike(r"\+[0-9]"), lambda m: F.length(_digits(m)).between(9, 15)),
}


def _matches(text: Column, pattern: str, may_match: Column) -> Column:
    """All matches from the left, and the texts around them, as one struct."""
    none = F.array().cast("array<string>")
    return F.struct(
        F.when(may_match, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none).alias("found"),
        F.when(may_match, F.transform(F.split(text, pattern, -1), F.length)).otherwise(F.array().cast("array<int>")).alias("gaps"))


def _with_spans(matches: str, check=None) -> Column:
    """(start, end, value) of each match, from the lengths of the texts between matches.

    Places are counted in blocks of matches, and the blocks are then moved to their places: appending to
    one long array would copy it for every match.
    """
    found, gaps = F.col(f"{matches}.found"), F.col(f"{matches}.gaps")
    last = F.size(found) - 1
    span_type = "struct<start:long,end:long,value:string>"

    def state(at: Column, spans: Column) -> Column:
        return F.struct(at.alias("at"), spans.alias("spans"))

    def add(block: Column, i: Column) -> Column:
        start = block["at"] + F.get(gaps, i)
        end = start + F.length(F.get(found, i))
        span = F.struct(start.alias("start"), end.alias("end"), F.get(found, i).alias("value"))
        return state(end, F.concat(block["spans"], F.array(span)))

    def place(text: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct(
            (s["start"] + text["at"]).alias("start"), (s["end"] + text["at"]).alias("end"), s["value"].alias("value")))
        return state(text["at"] + block["at"], F.concat(text["spans"], F.array(moved)))

    zero = F.lit(0).cast("long")
    blocks = F.transform(F.sequence(F.lit(0), last, F.lit(_BLOCK)), lambda first: F.aggregate(
        F.sequence(first, F.least(first + _BLOCK - 1, last)), state(zero, F.array().cast(f"array<{span_type}>")), add))
    placed = F.aggregate(blocks, state(zero, F.array().cast(f"array<array<{span_type}>>")), place, lambda t: F.flatten(t["spans"]))
    spans = F.when(last >= 0, placed).otherwise(F.array().cast(f"array<{span_type}>"))
    return F.filter(spans, lambda s: check(s["value"])) if check else spans


def known_formats(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with ``spans``: (kind, start, end, value) of known formats, by kind."""
    rows = computed_once(docs, {f"_{k}": _matches(F.col("text"), p, may(F.col("text"))) for k, (p, may, _) in _RULES.items()})
    spans = [F.transform(_with_spans(f"_{k}", check), _named(k)) for k, (_, _, check) in _RULES.items()]
    return rows.withColumn("spans", F.concat(*spans)).drop(*[f"_{k}" for k in _RULES])


def _named(kind: str):
    return lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"))


def _shape(value: Column) -> Column:
    """Digits as 9 and letters as a, with runs shortened."""
    short = F.regexp_replace(F.regexp_replace(value, r"[0-9]+", "9"), r"\p{L}+", "a")
    return F.regexp_replace(short, r"^[^9a+]+|[^9a]+$", "")


def _candidates(docs: DataFrame) -> DataFrame:
    """Words with a digit, the two words before them, and whether a known format overlaps them."""
    has_digit = F.col("text").rlike("[0-9]")
    rows = computed_once(docs.withColumn("copy", F.monotonically_increasing_id()), {
        "_word": _matches(F.col("text"), _WORD, has_digit),
        "_all": F.when(has_digit, F.split("text", r"[\x20\x09-\x0D]+", -1)).otherwise(F.array().cast("array<string>"))})
    places = F.filter(F.transform("_all", lambda w, i: F.when(w.rlike("[0-9]"), i)), lambda i: i.isNotNull())
    two_before = F.transform(places, lambda i: F.when(
        F.get("_all", i - 2) != "", F.lower(F.concat_ws(" ", F.get("_all", i - 2), F.get("_all", i - 1)))).otherwise(""))
    words = F.arrays_zip(_with_spans("_word"), two_before).cast(
        "array<struct<at:struct<start:long,end:long,value:string>,context:string>>")
    # Known spans are rows without a context, so that one pass in order of place meets words and spans.
    spans = F.transform("spans", lambda s: F.struct(F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit("").alias(
        "value")).alias("at"), F.lit(None).cast("string").alias("context")))
    both = rows.select("row", "copy", F.explode(F.concat(words, spans)).alias("w")).select("row", "copy", "w.at.*", "w.context")
    is_span = F.col("context").isNull()
    of_text = Window.partitionBy("row", "copy")
    reach = F.max(F.when(is_span, F.col("end"))).over(of_text.orderBy("start"))
    following = F.min(F.when(is_span, F.col("start"))).over(of_text.orderBy(F.desc("start")))
    known = F.coalesce(reach > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))
    return both.withColumn("known", known).filter(~is_span).withColumn("shape", _shape(F.col("value"))).drop("copy")


def _by_pattern(words: DataFrame) -> DataFrame:
    """Each word once for every ``pattern`` that it matches: its context, its shape, and both; '' stands for any."""
    pattern = lambda context, shape: F.struct(context.alias("context"), shape.alias("shape"))
    context, shape, any_ = F.col("context"), F.col("shape"), F.lit("")
    found = F.when(context == "", F.array(pattern(any_, shape))).otherwise(
        F.array(pattern(context, shape), pattern(context, any_), pattern(any_, shape)))
    return words.withColumn("pattern", F.explode(found)).drop("context", "shape")


def reliable_patterns(candidates: DataFrame, least: float = 0.5, support: int = 5, settled: float = 0.01) -> DataFrame:
    """Each ``pattern`` (context, shape or both) whose strings are mostly personal data.

    A known string scores 1, others start at 0.  In each round a pattern scores the mean of its distinct
    strings, and an unknown string takes the score of its best pattern, lowered by a tenth.  A
    pattern needs ``support`` distinct strings that score ``least`` or more, so that one repeated passage
    makes none.  At first only known strings do; later the strings found with them lead to further patterns.
    Scores never fall, and the rounds end when none rises by ``settled`` or more.  Each step away from known
    strings lowers the trust, so a chain of contexts ends where trust falls below ``least``.

    Parts of known formats say nothing about other strings of their shape, so shapes alone are judged by
    unknown strings.  A string such as 42 that follows all kinds of words is no identifier because it once
    follows a reliable context: it scores 0 unless a quarter of its contexts have support.
    """
    context, shape = F.col("pattern.context"), F.col("pattern.shape")
    links = saved(_by_pattern(candidates).filter(~F.col("known") | (context != "")).groupBy("pattern", "value").agg(
        F.max(F.col("known").cast("double")).alias("seed")))
    strings, rise = links.withColumn("score", F.col("seed")), 1.0
    in_context = (context != "") & (shape == "")
    while True:
        patterns = strings.groupBy("pattern").agg(
            F.avg("score").alias("trust"), F.count_if(F.col("score") >= least).alias("reliable")).filter(F.col("reliable") >= support)
        if rise < settled:
            return patterns.filter(F.col("trust") >= least).select("pattern")
        best = links.join(patterns, "pattern", "left").groupBy("value").agg(
            F.max("trust").alias("trust"), F.count_if(in_context).alias("contexts"),
            F.count_if(in_context & F.col("trust").isNotNull()).alias("supported"))
        best = best.filter("trust is not null and 4 * supported >= contexts").select("value", "trust")
        score = F.greatest("seed", F.coalesce(F.col("trust") * 0.9, F.lit(0.0)))
        strings = saved(strings.join(best, "value", "left").select(
            "pattern", "value", "seed", score.alias("score"), (score - F.col("score")).alias("rise")))
        rise = strings.agg(F.max("rise")).first()[0] or 0.0


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``found``, an array of (kind, start, end), for each row.

    Positions are code points, ends are exclusive, and spans are in order of kind, then start.
    Known formats are always listed; learned patterns only add spans that overlap none of them.
    Null and empty texts have none.  Rows that repeat or lack an id each get a row.
    """
    rows = known_formats(texts(docs, id_col, text_col).withColumn("row", F.xxhash64("doc_id", "text")))
    words = saved(_candidates(rows))
    added = _by_pattern(words.filter("not known")).join(reliable_patterns(words), "pattern").groupBy("row", "start", "end").count()
    added = added.groupBy("row").agg(F.array_sort(F.collect_set(F.struct(
        F.lit("identifier").alias("kind"), "start", "end"))).alias("more"))
    known = F.transform("spans", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    found = rows.select("doc_id", "row", known.alias("known")).join(added, "row", "left")
    return found.select("doc_id", F.when(F.col("more").isNull(), F.col("known")).otherwise(F.concat("known", "more")).alias("found"))
