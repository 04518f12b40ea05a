"""Byte-level BPE: encoding and decoding of texts by a table of token ranks.

Many words are encoded at once.  Words of similar length are the rows of a padded matrix of
token ids.  In each round every row merges its leftmost pair of least rank, ranks being looked
up in a hash table of pairs, and the rows close the gap.  Rows without a pair to merge are done.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from claimlake.llm.chunks import WordTable, flat, gather, portions
from claimlake.llm.frames import texts

#: How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.iinfo(np.int32).max
_LONG = 64  # bytes from which a row merges all its pairs of least rank at once
_CELLS = 1 << 20  # of a matrix


def read_ranks(spark: SparkSession, path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), by rank."""
    rows = spark.read.text(path).collect() if "://" in path else [(x,) for x in open(path)]
    pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in (row[0].split() for row in rows if row[0].strip()))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError("ranks must count up from 0")
    return [token for _, token in pairs]


class PairTable:
    """A hash table from pairs of tokens to the token that each makes; open addressing, at most a quarter full."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        keys = (left.astype(np.int64) << 32) | right
        bits = max(4, int(len(keys) * 4).bit_length())
        self.shift, self.mask = 64 - bits, (1 << bits) - 1
        self.keys, self.merged = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NONE, np.int32)
        slot, rest = self._slot(keys), np.arange(len(keys))
        while len(rest):
            free = rest[self.keys[slot[rest]] == -1]
            self.keys[slot[free]] = keys[free]  # the last of those that want a slot gets it
            rest = rest[self.keys[slot[rest]] != keys[rest]]
            slot[rest] = (slot[rest] + 1) & self.mask
        self.merged[slot] = merged

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(self.shift)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair makes, or ``NONE``."""
        key = (left.astype(np.int64) << 32) | right
        slot = self._slot(key)
        found = self.keys[slot]
        merged = np.where(found == key, self.merged[slot], NONE)
        rest = np.nonzero((found != key) & (found != -1))
        while len(rest[0]):
            slot[rest] = (slot[rest] + 1) & self.mask
            found = self.keys[slot[rest]]
            hit = found == key[rest]
            merged[tuple(x[hit] for x in rest)] = self.merged[slot[rest][hit]]
            rest = tuple(x[~hit & (found != -1)] for x in rest)
        return merged


class Vocabulary:
    """Ranks of single bytes and of pairs of tokens."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        rank = {token: i for i, token in enumerate(tokens)}
        self.bytes = np.array([rank[bytes([b])] for b in range(256)], np.int32)
        left, right, merged = [], [], []
        for i, token in enumerate(tokens):
            for cut in range(1, len(token)):
                if (a := rank.get(token[:cut])) is not None and (b := rank.get(token[cut:])) is not None:
                    left.append(a), right.append(b), merged.append(i)
        a, b, m = (np.array(x, np.int64) for x in (left, right, merged))
        # Merging all pairs of one rank at once is safe unless the new token is part of a pair of lower rank.
        self.early = np.zeros(len(tokens), bool)
        self.early[a[m < a]] = True
        self.early[b[m < b]] = True
        self.pairs = PairTable(a, b, m)

    def encode_words(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word."""
        out: list[np.ndarray] = [np.empty(0, np.int32)] * len(words)
        lengths = np.array([len(w) for w in words])
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] > 0]
        at = 0
        while at < len(order):
            width = int(lengths[order[at]])
            width = width if width <= 16 else 1 << (width - 1).bit_length()  # lengths that share a bucket
            end = min(int(np.searchsorted(lengths[order], width, "right")), at + max(1, _CELLS // width))
            rows = order[at:end]
            for row, ids in zip(rows, self._merge([words[r] for r in rows])):
                out[row] = ids
            at = end
        return out

    def _merge(self, words: list[bytes]) -> list[np.ndarray]:
        lengths = np.array([len(w) for w in words])
        width = int(lengths.max())
        inside = np.arange(width) < lengths[:, None]
        ids = np.full((len(words), width), -1, np.int32)
        ids[inside] = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        done: list[np.ndarray] = [np.empty(0, np.int32)] * len(words)
        rows = np.arange(len(words))
        while len(rows):
            ranks = self.pairs.find(ids[:, :-1], ids[:, 1:]) if ids.shape[1] > 1 else np.full((len(rows), 1), NONE)
            ranks[ids[:, 1:ranks.shape[1] + 1] < 0] = NONE
            place = ranks.argmin(1)
            least = ranks[np.arange(len(rows)), place]
            ready = least == NONE
            for row, line in zip(rows[ready], ids[ready]):
                done[row] = line[line >= 0]
            rows, ids, ranks, place, least = (x[~ready] for x in (rows, ids, ranks, place, least))
            if len(rows) == 0:
                break
            merged = np.zeros(ids.shape, bool)
            merged[np.arange(len(rows)), place] = True
            if ids.shape[1] >= _LONG:
                self._all_of_least(merged, ranks, least)
            ids[merged] = np.broadcast_to(least[:, None], ids.shape)[merged]
            gone = np.zeros(ids.shape, bool)
            gone[:, 1:] = merged[:, :-1]
            ids[gone] = -1
            ids = compact(ids)
        return done

    def _all_of_least(self, merged: np.ndarray, ranks: np.ndarray, least: np.ndarray) -> None:
        """Mark every pair of a row's least rank, from the left and without overlaps, where safe."""
        same = (ranks == least[:, None]) & ~self.early[least][:, None]
        place = np.arange(same.shape[1])
        start = same.copy()
        start[:, 1:] &= ~same[:, :-1]
        first = np.maximum.accumulate(np.where(start, place, 0), axis=1)
        merged[:, :-1] |= same & ((place - first) % 2 == 0)


def compact(ids: np.ndarray) -> np.ndarray:
    """Move the ids of each row to its left end and drop columns that no row needs."""
    full = ids >= 0
    counts = full.sum(1)
    out = np.full((len(ids), int(counts.max())), -1, np.int32)
    out[np.arange(out.shape[1]) < counts[:, None]] = ids[full]
    return out


class Encoder:
    """Token ids of whole texts, without special tokens, and back."""

    def __init__(self, vocabulary: Vocabulary, split: str = SPLIT):
        self.vocabulary, self.split = vocabulary, regex.compile(split)
        self.table = WordTable(self._words)
        self.ends = np.cumsum([0, *(len(t) for t in vocabulary.tokens)])
        self.bytes = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)

    def encode(self, texts: pa.Array | list[str]) -> list[np.ndarray]:
        return self.table.values(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()))

    def _words(self, parts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        words = [self.split.findall(p) for p in parts]
        distinct = list({w for ws in words for w in ws})
        ids = dict(zip(distinct, self.vocabulary.encode_words([w.encode() for w in distinct])))
        return [flat([np.concatenate([ids[w] for w in ws]) if len(ws) != 1 else ids[ws[0]] for ws in words], np.uint32)]

    def decode(self, ids: np.ndarray) -> bytes:
        return gather(self.bytes, self.ends[ids], self.ends[ids + 1] - self.ends[ids])[0].tobytes()


def rank_file(path: str | None = None) -> str:
    """``path``, or the English rank file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _encoder(shared) -> Encoder:
    """One encoder for each Python worker and vocabulary."""
    if getattr(_encoder, "of", None) != shared.value[0]:
        _encoder.of, _encoder.kept = shared.value[0], Encoder(Vocabulary(shared.value[1]))
    return _encoder.kept


def _share(spark: SparkSession, path: str | None):
    tokens = read_ranks(spark, rank_file(path))
    return spark.sparkContext.broadcast((hashlib.sha256(b"\n".join(tokens)).hexdigest(), tokens))


def encode(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the token ids ``ids`` (array<int>) of each row's whole text.

    Null and empty texts have no ids.  Strings of special tokens are ordinary text.
    """
    shared = _share(docs.sparkSession, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            ids = _encoder(shared).encode(batch["text"])
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "ids": pa.array([x.view(np.int32) for x in ids], pa.list_(pa.int32()))})

    return texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and the bytes (``decoded``) of each row's token ids; null ids give none."""
    shared = _share(encoded.sparkSession, path)

    def run(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "decoded": [
                _encoder(shared).decode(np.asarray([] if x is None else x, np.int64)) for x in batch["ids"]]})

    return encoded.select("doc_id", "ids").mapInPandas(run, "doc_id long, decoded binary")


def round_trip(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digests of each row's ids and of the bytes decoded from them, without moving either.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by blanks),
    ``decoded_sha256``.
    """
    shared = _share(docs.sparkSession, path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        decimal = [str(i) for i in range(len(encoder.vocabulary.tokens))]
        for batch in portions(batches):
            ids = encoder.encode(batch["text"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(" ".join([decimal[i] for i in x.tolist()]).encode()).hexdigest() for x in ids], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(encoder.decode(x.astype(np.int64))).hexdigest() for x in ids], pa.string())})

    return texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
