"""Encoding and decoding of texts by a piece model of the BPE kind with byte fallback.

In such a model a blank is written as a marker (U+2581) at the front of the next word, and a text
gets one marker more at its front.  Where no piece has a marker after another character, no merge
can cross from one marked word into the next.  So each distinct marked word is segmented once, kept in
a table, and its ids are joined back into the texts by position.

A word is segmented like this: its characters are the first pieces.  The pair of neighbours that make
the piece of the best score is merged, the leftmost among equals, until no pair makes a piece.
Characters without a piece are spelled in bytes.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from claimlake.llm.bpe import NONE, PairTable, compact
from claimlake.llm.chunks import WordTable, ends_of_texts, flat, gather, portions
from claimlake.llm.frames import texts

MARKER = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6  # kinds of pieces
_ROW = 48  # symbols up to which words are merged as rows of a matrix
_CELLS = 1 << 20  # of a matrix
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """The pieces of a serialized model and their merges."""

    def __init__(self, definition: bytes):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto.FromString(definition)
        rules, kinds = model.normalizer_spec, {p.type for p in model.pieces}
        if (model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback or rules.precompiled_charsmap
                or not rules.add_dummy_prefix or rules.remove_extra_whitespaces or not rules.escape_whitespaces
                or kinds - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}):
            raise ValueError("only BPE models with byte fallback, unchanged text and a marker before it are supported")
        self.begin, self.end = model.trainer_spec.bos_id, model.trainer_spec.eos_id
        pieces = [p.piece for p in model.pieces]
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        #: Whether pieces stay inside marked words.
        self.splits = not any(MARKER in p.lstrip(MARKER) for p in normal)
        # Characters have the id of their piece, or, without one, their code point after all ids.
        self.size = len(pieces)
        self.of_char = np.arange(0x110000, dtype=np.int32) + self.size
        for p, i in normal.items():
            if len(p) == 1:
                self.of_char[ord(p)] = i
        symbol = lambda p: normal.get(p, int(self.of_char[ord(p)]) if len(p) == 1 else None)
        pairs = [(a, b, i) for p, i in normal.items() for cut in range(1, len(p))
                 if (a := symbol(p[:cut])) is not None and (b := symbol(p[cut:])) is not None]
        self.pairs = PairTable(*(np.array(x, np.int64) for x in zip(*pairs)))
        self.by_pair = {(a, b): i for a, b, i in pairs}
        # Pieces of equal score have equal ranks, so that the leftmost is merged first.
        _, self.rank = np.unique([-p.score for p in model.pieces], return_inverse=True)
        self.rank = self.rank.astype(np.int32)
        self.bytes = np.zeros(256, np.uint32)
        spelled = []
        for i, p in enumerate(model.pieces):
            if p.type == _BYTE:
                self.bytes[int(p.piece[3:5], 16)] = i
            spelled.append(bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else b"" if p.type == _CONTROL else
                           model.trainer_spec.unk_surface.encode() if p.type == _UNKNOWN else p.piece.replace(MARKER, " ").encode())
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_ends = np.cumsum([0, *map(len, spelled)])
        self.marked = np.array([p.startswith(MARKER) for p in pieces])
        self.control = np.array([p.type == _CONTROL for p in model.pieces])

    def segment(self, words: list[str]) -> list[np.ndarray]:
        """Piece ids of each word, whose blanks are markers."""
        chars = self.of_char[np.frombuffer("".join(words).replace(" ", MARKER).encode("utf-32-le"), np.uint32)]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        out: list[np.ndarray] = [np.empty(0, np.int32)] * len(words)
        for i in np.flatnonzero(lengths > _ROW):
            out[i] = self._merge_long(chars[starts[i]:starts[i] + lengths[i]].tolist())
        for width in range(1, _ROW + 1):
            rows = np.flatnonzero(lengths == width)
            for part in np.split(rows, range(_CELLS // width, len(rows), _CELLS // width)):
                for row, ids in zip(part.tolist(), self._merge(chars[starts[part][:, None] + np.arange(width)]) if len(part) else ()):
                    out[row] = ids
        unknown = np.flatnonzero(chars >= self.size)
        for i in np.unique(np.searchsorted(starts + lengths, unknown, "right")).tolist():
            out[i] = self._spell(out[i])
        return out

    def _merge(self, ids: np.ndarray) -> list[np.ndarray]:
        """Rows of equally many symbols, merged side by side, one pair of each row at a time."""
        done: list[np.ndarray] = [np.empty(0, np.int32)] * len(ids)
        rows = np.arange(len(ids))
        while len(rows):
            if ids.shape[1] == 1:
                merged = np.full((len(rows), 1), NONE, np.int32)
            else:
                merged = self.pairs.find(ids[:, :-1], ids[:, 1:])
            ranks = np.where(merged == NONE, NONE, self.rank[np.where(merged == NONE, 0, merged)])
            place = ranks.argmin(1)
            each = np.arange(len(rows))
            ready = ranks[each, place] == NONE
            for row, line in zip(rows[ready], ids[ready]):
                done[row] = line[line >= 0]
            ids[each, place] = np.where(ready, -1, merged[each, place])
            going = ~ready
            ids[each[going], place[going] + 1] = -1
            rows, ids = rows[going], ids[going]
            ids = compact(ids) if len(rows) else ids
        return done

    def _merge_long(self, ids: list[int]) -> np.ndarray:
        """The same for one long word, with its pairs in a heap."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(ids) and (new := self.by_pair.get((ids[i], ids[j]))) is not None:
                heapq.heappush(heap, (int(self.rank[new]), i, ids[i], ids[j], new))

        for i in range(len(ids) - 1):
            offer(i, i + 1)
        while heap:
            _, i, left, right, new = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two has been merged since
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            offer(before[i], i)
            offer(i, after[i])
        return np.array([x for x in ids if x >= 0], np.int32)

    def _spell(self, ids: np.ndarray) -> np.ndarray:
        """Bytes in place of the characters that have no piece."""
        return np.concatenate([self.bytes[list(chr(x - self.size).encode())] if x >= self.size else [x] for x in ids.tolist()])

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """What ``ids`` stand for, without the marker that encoding puts before a text."""
        ids = ids[~self.control[ids]]
        starts, lengths = self.spelled_ends[ids], self.spelled_ends[ids + 1] - self.spelled_ends[ids]
        found = gather(self.spelled, starts, lengths)[0].tobytes()
        return found[1:] if len(ids) and self.marked[ids[0]] else found

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; each byte that is no part of a character becomes U+FFFD."""
        return self.decode_bytes(ids).decode("utf-8", "each_byte")


class PieceEncoder:
    """Piece ids of whole texts, without begin and end."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.table = WordTable(lambda words: [flat(model.segment(words), np.uint32)], before=b" " if model.splits else b"")

    def encode(self, texts: pa.Array | list[str]) -> list[np.ndarray]:
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        marked = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        places, text_ends = self.table.places(marked)
        ids, ends = self.table.columns[0].take(places)
        return np.split(ids, ends_of_texts(ends, text_ends)[:-1]) if len(texts) else []


def model_file(path: str | None = None) -> str:
    """``path``, or the piece model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    path = model_file(path)
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def encoder(definition: bytes) -> PieceEncoder:
    """One encoder for each Python worker and model."""
    if getattr(encoder, "of", None) != definition:
        encoder.of, encoder.kept = definition, PieceEncoder(PieceModel(definition))
    return encoder.kept


def encode(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the piece ids ``ids`` (array<int>) of each row's whole text, with begin and end ids.

    Null and empty texts have only those two.  Strings of control pieces are ordinary text.  Rows that repeat or
    lack an id each get a row; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(docs.sparkSession, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in portions(batches):
            ids = [_framed(own.model, x).astype(np.int32) for x in own.encode(batch["text"])]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.list_(pa.int32()))})

    return texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and the text (``decoded``) of each row's piece ids; null ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(read_model(encoded.sparkSession, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(shared.value).model
        for batch in batches:
            found = [model.decode(np.array(x or [], np.int64)) for x in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "decoded": pa.array(found, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, decoded string")


def round_trip(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Digests of each row's ids and of the text decoded from them, without moving either.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of little-endian 32-bit ids), ``decoded_sha256``.  Ids are those
    of ``encode``, and rows are treated as there.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_model(docs.sparkSession, path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in portions(batches):
            ids = [_framed(own.model, x) for x in own.encode(batch["text"])]
            decoded = [own.model.decode(x.astype(np.int64)).encode() for x in ids]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"], "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in decoded], pa.string())})

    return texts(docs, id_col, text_col).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _framed(model: PieceModel, ids: np.ndarray) -> np.ndarray:
    return np.concatenate(([model.begin], ids, [model.end])).astype("<u4")
