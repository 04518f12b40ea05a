"""Alignment of the tokens that two tokenizers make of the same texts.

The first tokenizer is a byte-level one and reads a blank and the text; the second is a piece model,
which adds that blank itself.  Each token covers a run of bytes, so the tokens of either form a sparse
token-by-byte matrix, kept as row ends and columns.  The product of the first matrix with the
transpose of the second, row by row, holds the number of bytes that two tokens share: these are the
overlap links.  Where tokens of both end at one byte, a group ends.  The product of the
token-by-group matrices links all tokens that share a group.

Neither tokenizer has tokens across the start of a word with its blank, so a word has the same
tokens and links wherever it occurs, and each distinct word is aligned once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.byte_level import ByteLevelTokenizer
from claimlake.llm.chunks import WordTable, distinct, flat, gather, portions
from claimlake.llm.frames import saved, texts
from claimlake.llm.packing import tokenizer_file
from claimlake.llm.word_pieces import PieceModel, read_model

KEPT = 500_000  # id pairs whose counts every task holds; the counts of rarer ones are joined
_BLOCK = 4_000_000  # entries of a product made at once
_PORTION = 3_000_000  # bytes of text aligned at once


@dataclass
class Rows:
    """A sparse matrix of ones: the columns of all rows, end to end, and where each row ends."""

    ends: np.ndarray
    columns: np.ndarray

    def transposed(self, width: int) -> Rows:
        rows = np.repeat(np.arange(len(self.ends)), np.diff(self.ends, prepend=0))
        order = np.argsort(self.columns, kind="stable")
        return Rows(np.cumsum(np.bincount(self.columns, minlength=width)), rows[order])


def product(left: Rows, right: Rows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The entries (row, column, value) of ``left`` times ``right``, in order of rows, then columns.

    Each row of the product adds up the rows of ``right`` that the columns of the same row of ``left``
    name.  Rows are made in blocks, so memory is bounded by the block or by one row.
    """
    starts, lengths = np.concatenate(([0], right.ends[:-1])), np.diff(right.ends, prepend=0)
    work = np.concatenate(([0], np.cumsum(lengths[left.columns])))[left.ends]  # entries up to the end of each row
    at = 0
    while at < len(left.ends):
        done = work[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(work, done + _BLOCK, "right")))
        first = left.ends[at - 1] if at else 0
        named = left.columns[first:left.ends[end - 1]]
        rows = np.repeat(np.arange(at, end), np.diff(left.ends[at:end], prepend=first))
        count = lengths[named]
        columns, _ = gather(right.columns, starts[named], count)
        width = len(right.columns) + 1
        entries, values = distinct(np.repeat(rows, count) * width + columns)
        yield entries // width, entries % width, values
        at = end


def covering(lengths: np.ndarray) -> Rows:
    """The token-by-byte matrix of tokens that cover ``lengths`` bytes, one after the other."""
    ends = np.cumsum(lengths)
    return Rows(ends, np.arange(ends[-1] if len(ends) else 0))


def grouped(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The group of each token of both, and how many groups there are; groups end where tokens of both do."""
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)  # tokens are never empty
    return np.searchsorted(common, ends_a), np.searchsorted(common, ends_b), len(common)


def overlaps(lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (token of a, token of b, shared bytes) of tokens over the same bytes."""
    blocks = list(product(covering(lengths_a), covering(lengths_b).transposed(int(lengths_b.sum()))))
    return tuple(np.concatenate(x) for x in zip(*blocks)) if blocks else (np.empty(0, np.int64),) * 3


def shared_groups(group_a: np.ndarray, group_b: np.ndarray, groups: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Links (token of a, token of b, 1) of all tokens that share a group, in blocks."""
    one_each = lambda group: Rows(np.arange(1, len(group) + 1), group)
    return product(one_each(group_a), one_each(group_b).transposed(groups))


class _Tokenizers:
    """Ids and byte lengths of the tokens of words."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece

        self.a, self.b = ByteLevelTokenizer(byte_level), sentencepiece.SentencePieceProcessor(model_proto=pieces)
        model = PieceModel(pieces)
        if not model.splits:
            raise ValueError("pieces must not cross the start of a word")
        self.blank = model.segment([" "])[0].tolist()
        self.spelled = (self.a.letters, self.a.ends), (model.spelled, model.spelled_ends)

    def __call__(self, words: list[str]):
        """For each tokenizer the ids and byte lengths of all tokens, and how many each word has.

        A word whose tokens do not spell it has none.
        """
        data = [w.encode() for w in words]
        own = np.frombuffer(b"".join(data), np.uint8)
        b = self.b.encode([w[1:] for w in words], num_threads=1)  # the model puts the first blank back, but for an empty text
        b = [x or self.blank for x in b]
        size = np.fromiter(map(len, data), np.int64, len(data))
        found, wrong = [], np.zeros(len(words), bool)
        for (ids, counts), (letters, ends) in zip((self.a(words), flat(b, np.int64)), self.spelled):
            ids = ids.astype(np.int64)
            lengths = ends[ids + 1] - ends[ids]
            word = np.repeat(np.arange(len(words)), counts)
            wrong |= np.bincount(word, lengths, len(words)).astype(np.int64) != size
            found.append((ids, lengths, counts, word))
            fits = ~wrong[word]
            spelled, _ = gather(letters, ends[ids[fits]], lengths[fits])
            of_byte = np.repeat(np.arange(len(words)), size)
            right = ~wrong[of_byte]
            wrong[np.unique(of_byte[right][spelled != own[right]])] = True
        return [(ids[~wrong[word]], lengths[~wrong[word]], np.where(wrong, 0, counts)) for ids, lengths, counts, word in found], wrong


NUMBERS = ("wrong", "n_a", "n_b", "n_groups", "n_links", "n_shared", "n_best", "count_sum")


class _Aligner:
    """Alignments of distinct words; with ``counts`` (sorted id pairs, their documents, whether best) also their scores."""

    def __init__(self, byte_level: str, pieces: bytes, counts: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None):
        self.tokenize, self.counts = _Tokenizers(byte_level, pieces), counts
        size = max(len(ends) for _, ends in self.tokenize.spelled)
        self.written = [np.array([b"%d%s" % (i, sign) for i in range(size)], object) for sign in (b",", b"|", b";")]
        self.table = WordTable(self._align, (np.int64, np.int64, object), before=b" ", room=100_000_000)

    def _align(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        ((a, size_a, count_a), (b, size_b, count_b)), wrong = self.tokenize(words)
        word = np.repeat(np.arange(len(words)), count_a)
        left, right, _ = overlaps(size_a, size_b)
        pairs = a[left] << 32 | b[right]
        group_a, group_b, groups = grouped(np.cumsum(size_a), np.cumsum(size_b))
        shared = np.zeros(len(words), np.int64)
        for row, _, _ in shared_groups(group_a, group_b, groups):
            shared += np.bincount(word[row], minlength=len(words))
        per_word = lambda of, weights=None: np.bincount(of, weights, len(words)).astype(np.int64)
        last = np.ones(len(a), bool)
        last[:-1] = group_a[1:] != group_a[:-1]
        numbers = [wrong.astype(np.int64), count_a, count_b, per_word(word[last]), per_word(word[left]), shared]
        if self.counts is None:
            return [_equal_runs(numbers), (pairs, per_word(word[left])), _equal_runs([np.full(len(words), b"", object)])]
        keys, documents, best = self.counts
        place = np.minimum(np.searchsorted(keys, pairs), max(0, len(keys) - 1))
        known = keys[place] == pairs if len(keys) else np.zeros(len(pairs), bool)
        of = word[left]
        numbers += [per_word(of[known & best[place]] if len(keys) else of[known]), per_word(of[known], documents[place[known]] if len(keys) else None)]
        return [_equal_runs(numbers), (pairs[~known], per_word(of[~known])), _equal_runs([self._write(a, b, group_a, group_b, count_a, count_b)])]

    def _write(self, a, b, group_a, group_b, count_a, count_b) -> np.ndarray:
        """The groups of each word: a1,a2|b1;a3|b2,b3;"""
        comma, bar, end = self.written
        last = lambda group: np.append(group[1:] != group[:-1], True) if len(group) else np.empty(0, bool)
        items = np.concatenate((np.where(last(group_a), bar[a], comma[a]), np.where(last(group_b), end[b], comma[b])))
        items = items[np.argsort(np.concatenate((group_a * 2, group_b * 2 + 1)), kind="stable")].tolist()
        ends = np.cumsum(count_a + count_b).tolist()
        out = np.empty(len(ends), object)
        out[:] = [b"".join(items[s:e]) for s, e in zip([0, *ends], ends)]
        return out

    def documents(self, texts_: pa.Array) -> tuple[np.ndarray, list[np.ndarray], list[bytes]]:
        """For each text its numbers, its id pairs (all, or those without a count), and its groups."""
        spaced = pc.if_else(pc.equal(texts_, ""), "", pc.binary_join_element_wise(" ", texts_, ""))
        places, text_ends = self.table.places(spaced)
        numbers, pairs, groups = self.table.columns
        width = len(NUMBERS) if self.counts else len(NUMBERS) - 2
        sums = np.concatenate((np.zeros((1, width), np.int64), np.cumsum(numbers.take(places)[0].reshape(-1, width), 0)))[text_ends]
        sums = np.diff(sums, axis=0, prepend=np.zeros((1, width), np.int64))
        found, ends = pairs.take(places)
        found = np.split(found, np.concatenate(([0], ends))[text_ends][:-1])
        written = groups.take(places)[0].tolist() if self.counts else []
        written = [b"".join(written[s:e])[:-1] for s, e in zip([0, *text_ends], text_ends)]
        for i in np.flatnonzero(sums[:, 0]):  # one word that tokens do not spell leaves its text without tokens
            sums[i], found[i], written[i] = 0, found[i][:0], b""
        return sums, found, written


def _equal_runs(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One run for each place, with its value of every column."""
    return np.stack(columns, 1).ravel(), np.full(len(columns[0]), len(columns))


def _aligner(shared) -> _Aligner:
    """One aligner for each Python worker and broadcast."""
    if getattr(_aligner, "of", None) is not shared.value:
        _aligner.kept = None  # frees the last one first
        _aligner.of, _aligner.kept = shared.value, _Aligner(*shared.value)
    return _aligner.kept


def _definitions(docs: DataFrame, byte_level: str | None, pieces: str | None) -> tuple[str, bytes]:
    with open(tokenizer_file(byte_level), encoding="utf-8") as file:
        return file.read(), read_model(docs.sparkSession, pieces)


def pair_counts(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How many texts link each pair of ids: ``a``, ``b``, ``documents``, and whether it is the ``best`` of its ``a``."""
    shared = docs.sparkSession.sparkContext.broadcast((*_definitions(docs, byte_level, pieces), None))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, _PORTION):
            _, pairs, _ = _aligner(shared).documents(batch["text"])
            found, count = distinct(np.concatenate([distinct(x)[0] for x in pairs]))
            yield pa.RecordBatch.from_pydict({"a": found >> 32, "b": found & 0xFFFFFFFF, "documents": count})

    counts = saved(texts(docs).select("text").mapInArrow(run, "a long, b long, documents long").groupBy("a", "b").agg(
        F.sum("documents").alias("documents")))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))  # an id has at most one pair with each id of the other vocabulary
    return counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def _frequent(counts: DataFrame, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Up to ``kept`` of the most frequent pairs: sorted pairs, their documents, whether best."""
    size = F.floor(F.log2("documents") * 8)
    classes = sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True)  # a few hundred at most
    room = np.cumsum([r["count"] for r in classes]) <= kept
    least = min([r["size"] for r, fits in zip(classes, room) if fits], default=None)
    chosen = counts.filter(size >= least if least is not None else F.lit(False)).select(
        (F.shiftleft("a", 32) + F.col("b")).alias("pair"), "documents", "best").toArrow()
    pair, documents, best = (chosen[c].to_numpy() for c in chosen.column_names)
    order = np.argsort(pair)
    return pair[order], documents[order], best[order].astype(bool)


def align(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None, kept: int = KEPT,
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two tokenizers meet in each whole text, and how usual their links are.

    Columns: ``doc_id``; ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links`` (overlapping token pairs),
    ``n_shared`` (token pairs in one group); ``count_sum`` and ``n_best`` over the links, by the number of texts that link
    the same ids; ``groups_sha256``, of ``a1,a2|b1;a3|b2,b3`` with the ids of each group.

    Null and empty texts, and texts that the tokens do not spell, have no tokens: zeros and an empty
    digest.  Rows that repeat or lack an id each get a row and count as texts.  Other columns are ignored.
    """
    rows = texts(docs, id_col, text_col)
    definitions = _definitions(docs, byte_level, pieces)
    counts = saved(pair_counts(rows, byte_level, pieces))
    shared = docs.sparkSession.sparkContext.broadcast((*definitions, _frequent(counts, kept)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, _PORTION):
            numbers, rare, groups = _aligner(shared).documents(batch["text"])
            rare = [distinct(x) for x in rare]
            columns = {name: numbers[:, i] for i, name in enumerate(NUMBERS)}
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"]} | columns | {
                "groups_sha256": pa.array([hashlib.sha256(g).hexdigest() if g else "" for g in groups], pa.string()),
                "rare": pa.array([p for p, _ in rare], pa.list_(pa.int64())), "times": pa.array([n for _, n in rare], pa.list_(pa.int64()))})

    found = rows.mapInArrow(run, "doc_id long, " + ", ".join(f"{n} long" for n in NUMBERS)
                            + ", groups_sha256 string, rare array<long>, times array<long>")
    found = saved(found.withColumn("_row", F.monotonically_increasing_id()))

    # What rarer pairs add.
    rare = found.select("_row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select(
        "_row", F.shiftright("x.rare", 32).alias("a"), F.col("x.rare").bitwiseAND(F.lit(0xFFFFFFFF)).alias("b"), "x.times")
    rare = rare.join(counts, ["a", "b"]).groupBy("_row").agg(
        F.sum(F.col("times") * F.col("documents")).alias("more"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"))
    added = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return found.join(rare, "_row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", added("n_best", "more_best"), added("count_sum", "more"), "groups_sha256", "n_shared")
