"""Packing of tokenized documents into training windows of fixed length.

A document is cut into full windows and a rest.  The rests are packed by their histogram: all
combinations of two or three lengths (on a coarse grid) that fill a window are columns of a matrix, and
non-negative least squares finds how often to use each so that the histogram is used up.  The
counts are rounded down, and what they leave is packed greedily, longest first.  Only the
histogram, never a document, is gathered for this.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.byte_level import ByteLevelTokenizer
from claimlake.llm.chunks import WordTable, portions
from claimlake.llm.frames import positions, saved, texts

WINDOW = 1024
END = 0  # the id after each document
_GRID = 32  # three-part combinations take lengths on this grid


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the English tokenizer in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoder(definition: str) -> WordTable:
    """One table of words for each Python worker and tokenizer."""
    if getattr(encoder, "of", None) != definition:
        tokenizer = ByteLevelTokenizer(definition, special=True)
        encoder.of, encoder.kept = definition, WordTable(lambda words: [tokenizer(words)])
    return encoder.kept


def pieces(docs: DataFrame, path: str | None = None, window: int = WINDOW, keep_ids: bool = False,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's token ids and a closing id 0, cut every ``window`` ids.

    Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32`` (of little-endian 32-bit ids),
    ``doc_tokens`` and, with ``keep_ids``, ``ids``.  A null or empty text has only the closing id.
    """
    definition = open(tokenizer_file(path), encoding="utf-8").read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<long>" * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            rows = []
            for doc, ids in zip(batch["doc_id"].to_pylist(), encoder(shared.value).values(batch["text"])):
                ids = np.append(ids, END).astype("<u4")
                for start in range(0, len(ids), window):
                    own = ids[start:start + window]
                    rows.append((doc, start, len(own), zlib.crc32(own), len(ids), *([own.astype(np.int64)] if keep_ids else [])))
            types = [pa.int64()] * 5 + [pa.list_(pa.int64())] * keep_ids
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [x.split()[0] for x in schema.split(", ")])

    return texts(docs, id_col, text_col).mapInArrow(run, schema)


def combinations(window: int, lengths: np.ndarray) -> np.ndarray:
    """Rows of up to three ``lengths`` that fill ``window``; unused places are 0."""
    have = np.zeros(window + 1, bool)
    have[lengths] = True
    two = [(window - b, b, 0) for b in range(1, window // 2 + 1) if have[b] and have[window - b]]
    grid = max(1, window // _GRID)
    coarse = [x for x in range(grid, window, grid) if have[x]]
    three = [(window - b - c, b, c) for b in coarse for c in coarse if window - b - c >= b >= c and have[window - b - c]]
    return np.array(two + three, np.int64).reshape(-1, 3)


def solve(matrix: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative counts x of the rows of ``matrix`` whose lengths fit ``histogram`` best.

    Projected gradient descent with momentum; ``matrix`` holds up to three lengths in a row.
    """
    x = speed = np.zeros(len(matrix))
    used = matrix > 0
    # No eigenvalue of A'A exceeds the largest sum of absolute values in a row of it.
    uses = np.bincount(matrix[used], minlength=len(histogram)).astype(float)
    rate = 1 / max(1.0, 3 * (uses[matrix] * used).sum(1).max(initial=0))
    for k in range(steps):
        filled = np.bincount(matrix[used], np.repeat(speed, used.sum(1)), len(histogram))
        gradient = ((filled - histogram)[matrix] * used).sum(1)
        new = np.maximum(0, speed - rate * gradient)
        speed = new + k / (k + 3) * (new - x)
        x = new
    return x


def plan(histogram: np.ndarray, window: int = WINDOW) -> pd.DataFrame:
    """Where the rests go: runs of equal rests, each rest to the next sequence.

    ``histogram`` has the number of rests by length, below ``window``.  In the columns, the rests
    ``first`` to ``first + count - 1`` of a ``length`` lie at ``offset`` of the sequences from
    ``sequence`` on.  The number of runs is bounded by the window, not by the documents.
    """
    left = histogram.astype(np.int64).copy()
    taken = np.zeros_like(left)
    runs, sequence = [], 0

    def place(lengths: list[int], count: int) -> None:
        nonlocal sequence
        offset = 0
        for length in lengths:
            runs.append((length, int(taken[length]), count, sequence, offset))
            taken[length] += count
            left[length] -= count
            offset += length
        sequence += count

    matrix = combinations(window, np.flatnonzero(left))
    if len(matrix):
        for row, count in zip(matrix.tolist(), np.floor(solve(matrix, left.astype(float)) + 1e-6).astype(np.int64)):
            lengths = [x for x in row if x]
            count = min([int(count), *(int(left[x]) // lengths.count(x) for x in lengths)])
            if count > 0:
                place(lengths, count)
    while left.any():  # the longest rest, then the longest that still fits, and so on
        lengths, room, free = [], window, left.copy()
        while len(fit := np.flatnonzero(free[:room + 1])):
            lengths.append(int(fit[-1]))
            free[lengths[-1]] -= 1
            room -= lengths[-1]
        place(lengths, min(int(left[x]) // lengths.count(x) for x in lengths))
    return pd.DataFrame(runs, columns=["length", "first", "count", "sequence", "offset"]).astype("int64")


def pack(cut: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces ``cut``.

    Each sequence holds at most ``window`` ids without a gap.  Any other columns are kept.  ``cut`` is
    read more than once and should be saved.
    """
    counts = np.zeros(window, np.int64)
    for row in cut.filter(F.col("length") < window).groupBy("length").count().collect():  # at most one row a length
        counts[row["length"]] = row["count"]
    runs = plan(counts, window)
    rests = int((runs["sequence"] + runs["count"]).max()) if len(runs) else 0

    # A document has at most one rest, and all full pieces share one length.
    ranked = positions(cut.withColumn("_piece", F.struct("doc_id", "start", "ids_crc32")), "length", "_piece", "_rank").drop("_piece")
    by_length = {int(k): g.sort_values("first").to_numpy() for k, g in runs.groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        own, ranks = length.to_numpy(), rank.to_numpy()
        for k in np.unique(own):
            rows = own == k
            if k == window:
                out[rows, 0] = rests + ranks[rows]
            else:
                run = by_length[int(k)][np.searchsorted(by_length[int(k)][:, 1], ranks[rows], "right") - 1]
                out[rows, 0] = run[:, 3] + ranks[rows] - run[:, 1]
                out[rows, 1] = run[:, 4]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return ranked.withColumn("_at", placed("length", "_rank")).select(*cut.columns, "_at.sequence_id", "_at.offset")


def pack_documents(docs: DataFrame, path: str | None = None, window: int = WINDOW, keep_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack ``docs`` (``doc_id``, ``text``): the columns of ``pieces`` and ``pack``.

    Every row is packed, rows that repeat or lack an id too.
    """
    return pack(saved(pieces(docs, path, window, keep_ids)), window)
