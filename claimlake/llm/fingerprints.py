"""Document fingerprints by Order MinHash, as DataFrame functions.

A text's k-mers are its runs of three words, and repeats of a k-mer are numbered.  A hash deals the
numbered k-mers to bins, each of which acts as one hash function.  Every bin selects its two
smallest k-mers, puts them in the order in which the text has them, and hashes the pair.  Edits and
moved passages both change pairs, so the share of equal pairs follows the edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlake.functions.text import computed_once
from claimlake.llm.frames import saved, tasks, texts

WORDS = 3
BINS = 128  # with fewer, some half-edited texts share no pair with the original
_PLACE = 28  # low bits of a packed value: the k-mer's place in the text
_HASH = (1 << 63) - (1 << _PLACE)  # the bits of its hash; the top seven are the bin
_BIN = 56


def _hash(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_HASH))


def _place(value: Column) -> Column:
    return value.bitwiseAND(F.lit((1 << _PLACE) - 1))


def _bin(value: Column) -> Column:
    return F.shiftright(value, _BIN)


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, the sorted pair hashes of ``text``: at most one for each bin, none without words."""
    df = computed_once(df, {"_words": F.regexp_extract_all(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))})
    words = F.col("_words")
    kmers = F.transform(words, lambda w, i: _hash(F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WORDS)])).bitwiseOR(i.cast("long")))
    df = computed_once(df, {"_kmers": F.sort_array(kmers)}).drop("_words")

    # Equal k-mers are now side by side, in text order.  Each run of them is numbered from 0.
    kmers = F.col("_kmers")
    starts = F.transform(kmers, lambda x, i: F.when(F.coalesce(_hash(F.get(kmers, i - 1)) != _hash(x), F.lit(True)), i))
    df = computed_once(df, {"_starts": F.filter(starts, lambda i: i.isNotNull())})
    run = lambda start, k: F.sequence(F.lit(0), F.coalesce(F.get("_starts", k + 1), F.size(kmers)) - start - 1)
    df = computed_once(df, {"_numbers": F.when(F.size("_starts") < F.size(kmers), F.flatten(F.transform("_starts", run)))})
    number = lambda i: F.coalesce(F.get("_numbers", i), F.lit(0))
    numbered = F.transform(kmers, lambda x, i: _hash(F.xxhash64(_hash(x), number(i))).bitwiseOR(_place(x)))
    df = computed_once(df, {"_numbered": F.sort_array(numbered)}).drop("_kmers", "_starts", "_numbers")

    numbered = F.col("_numbered")
    starts_bin = lambda x, i: F.coalesce(_bin(F.get(numbered, i - 1)) != _bin(x), F.lit(True))

    def pair(x: Column, i: Column) -> Column:
        other = F.get(numbered, i + 1)
        other = F.when(_bin(other) == _bin(x), other)
        first, second = F.when(_place(other) < _place(x), other).otherwise(x), F.when(_place(other) < _place(x), x).otherwise(other)
        return F.when(starts_bin(x, i), F.shiftright(F.xxhash64(_hash(first), _hash(second)), 32).cast("int"))

    pairs = F.filter(F.transform(numbered, pair), lambda p: p.isNotNull())
    return computed_once(df, {out: F.array_sort(F.array_distinct(pairs))}).drop("_numbered")


def _written(pairs: str) -> Column:
    """The pair hashes as text, eight hex digits each."""
    return F.array_join(F.transform(pairs, lambda p: F.lpad(F.hex(p.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: str, b: str) -> Column:
    """The share of equal pairs, from 0 to 1; two texts without words are alike."""
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / most)


def following(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and ``next_id``, the next larger key; after the largest comes the smallest.

    The keys are dealt out by range, and each range's last key takes the first key of the next range.
    """
    # A plain null filter: any other would be pushed into one of two equal scans, which then could not share a shuffle.
    keys = rows.select(key).filter(F.col(key).isNotNull()).distinct().repartitionByRange(tasks(rows.sparkSession), key)
    keys = saved(keys.withColumn("_range", F.spark_partition_id()))
    ranges = keys.groupBy("_range").agg(F.min(key).alias("_first"))  # one row for each partition
    around = Window.orderBy("_range")
    after = ranges.select("_range", F.coalesce(F.lead("_first").over(around), F.first("_first").over(
        around.rowsBetween(Window.unboundedPreceding, 0))).alias("_after"))
    inside = F.lead(key).over(Window.partitionBy("_range").orderBy(key))
    return keys.withColumn("_inside", inside).join(after, "_range").select(key, F.coalesce("_inside", "_after").alias("next_id"))


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited version of it, and how alike they are.

    The edited text has its last half replaced by the start of the next document (by id; after
    the last comes the first).  Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next``.  Null texts count as empty.  Ids must be
    distinct; rows without one have no next document and are left out.
    """
    rows = texts(docs, id_col, text_col).filter("doc_id is not null")
    prints = saved(with_fingerprint(rows.withColumn("n_chars", F.length("text")), "text", "own").select("doc_id", "n_chars", "own"))
    links = saved(prints.select("doc_id", "n_chars").join(following(prints), "doc_id"))
    half = F.floor(F.col("n_chars") / 2).cast("int")

    # Each text sends its start to the document before it; both joins share one shuffle of the texts.
    wanted = links.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("to"), half.alias("wanted"))
    starts = rows.join(wanted, "doc_id").select(F.col("to").alias("doc_id"), F.expr("substring(text, 1, wanted)").alias("start"), "wanted")
    edited = rows.join(starts, "doc_id").select("doc_id", F.concat(
        F.expr("substring(text, 1, length(text) - wanted)"), "start").alias("edited"))
    edited = with_fingerprint(edited, "edited", "changed").select("doc_id", F.sha2("edited", 256).alias("edited_sha256"), "changed")

    # The next document's fingerprint is sent here too, which is less than sending all results to it.
    own = prints.select("doc_id", "own")
    before = links.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("to")).distinct()
    after = own.join(before, "doc_id").select(F.col("to").alias("doc_id"), F.col("own").alias("next"))
    return edited.join(links, "doc_id").join(own, "doc_id").join(after, "doc_id").select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", _written("own").alias("fingerprint"),
        _written("changed").alias("edited_fingerprint"), likeness("own", "changed").alias("near_edited"),
        likeness("own", "next").alias("near_next"))
