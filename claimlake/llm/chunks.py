"""Columns of text as runs of repeated words, so that each distinct word is tokenized once.

A word is a run of white space with the text after it.  Words are cut out of the bytes of a whole
column at once, Arrow numbers the distinct ones, and a table keeps what was made of each.  The
results are joined back by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ASCII_SPACE = b" \t\n\r\x0b\x0c"
PORTION = 8_000_000  # bytes of text handled at once
# Other white space, and the sign that stands for a blank in word pieces, as the last bytes of UTF-8.
# They can continue a run of white space, so no word starts after one.
_OTHER_SPACE = np.unique([int.from_bytes(chr(c).encode().rjust(3, b"\0"), "big") for c in (
    *range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0x2581)])


def portions(batches: Iterator[pa.RecordBatch], size: int = PORTION, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``size`` bytes of ``column``, so that memory use does not follow batch sizes."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def cut(texts: pa.Array, before: bytes = ASCII_SPACE) -> tuple[pa.Array, np.ndarray]:
    """The words of all ``texts``, and where each text's words end.

    A word starts at each of the bytes ``before`` that follows no white space.  Together the words of a
    text are the text.
    """
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    first, last = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
    if first == last:
        return pa.array([], pa.string()), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8, last)
    space, start = np.zeros(256, bool), np.zeros(256, bool)
    space[list(ASCII_SPACE)] = start[list(before)] = True
    part = data[first:]
    places = np.flatnonzero(start[part[1:]] & ~space[part[:-1]]) + 1
    places = places[~_after_other_space(part, places)]
    mark = np.zeros(len(part) + 1, bool)
    mark[places] = True
    mark[offsets - first] = True  # texts start words too
    bounds = np.flatnonzero(mark)
    words = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer((bounds + first).astype(np.int32)), texts.buffers()[2])
    return words, np.searchsorted(bounds, offsets[1:] - first)


def _after_other_space(part: np.ndarray, places: np.ndarray) -> np.ndarray:
    last = part[places - 1]
    after = np.zeros(len(places), bool)
    odd = np.flatnonzero((last >= 0x80) | ((last >= 0x1C) & (last < 0x20)))
    at = places[odd]
    one, two, three = (np.where(at >= k, part[at - k], 0).astype(np.int64) for k in (1, 2, 3))
    code = np.where(one < 0x80, one, np.where(two >= 0xC0, two << 8 | one, three << 16 | two << 8 | one))
    after[odd] = np.isin(code, _OTHER_SPACE)
    return after


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` from ``starts``, end to end, and where each of them ends."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)], ends


class Runs:
    """A growing list of runs of values, end to end in one array."""

    def __init__(self, dtype):
        self.values, self.ends, self.count = np.empty(1 << 12, dtype), np.zeros(1 << 12, np.int64), 0

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        start, count = int(self.ends[self.count]), self.count + len(lengths)
        while count >= len(self.ends):
            self.ends = np.concatenate((self.ends, np.zeros_like(self.ends)))
        while start + len(values) > len(self.values):
            self.values = np.concatenate((self.values, np.empty_like(self.values)))
        self.values[start:start + len(values)] = values
        self.ends[self.count + 1:count + 1] = start + np.cumsum(lengths)
        self.count = count

    def take(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs at ``places``, end to end, and where each of them ends."""
        return gather(self.values, self.ends[places], self.ends[places + 1] - self.ends[places])


def ends_of_texts(word_ends: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Where the values of each text end, from where those of each word end."""
    return np.concatenate(([0], word_ends))[text_ends]


class WordTable:
    """What ``make`` makes of each distinct word: runs of values, in one or more columns.

    ``make`` takes a list of words and returns (values, lengths) for each column.  Words stay in the table until
    it takes more than ``room`` bytes.
    """

    def __init__(self, make: Callable[[list[str]], list[tuple[np.ndarray, np.ndarray]]], dtypes: tuple = (np.uint32,),
                 before: bytes = ASCII_SPACE, room: int = 150_000_000):
        self.make, self.dtypes, self.before, self.room = make, dtypes, before, room
        self._clear()

    def _clear(self) -> None:
        self.place: dict[str, int] = {}
        self.columns = [Runs(t) for t in self.dtypes]
        self.size = 0

    def places(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The place of every word in the table, and where each text's words end."""
        if self.size > self.room:
            self._clear()
        words, text_ends = cut(texts, self.before)
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.place]
        for at in range(0, len(new), 50_000):
            part = new[at:at + 50_000]
            for column, (values, lengths) in zip(self.columns, self.make(part)):
                column.add(values, lengths)
                self.size += (sum(map(len, values)) + 40 * len(values) if values.dtype == object else values.nbytes) + 8 * len(lengths)
            self.size += sum(map(len, part)) + 150 * len(part)  # of Python's own
            self.place.update(zip(part, range(len(self.place), len(self.place) + len(part))))
        found = np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))
        return found[coded.indices.to_numpy()] if len(words) else np.empty(0, np.int64), text_ends

    def values(self, texts: pa.Array, column: int = 0) -> list[np.ndarray]:
        """The values of each text."""
        places, text_ends = self.places(texts)
        values, ends = self.columns[column].take(places)
        return np.split(values, ends_of_texts(ends, text_ends)[:-1]) if len(texts) else []


def flat(runs: list, dtype) -> tuple[np.ndarray, np.ndarray]:
    """The values of all ``runs`` (lists or arrays) end to end, and the length of each."""
    lengths = np.fromiter(map(len, runs), np.int64, len(runs))
    if runs and isinstance(runs[0], np.ndarray):
        return np.concatenate(runs).astype(dtype), lengths
    return np.fromiter(chain.from_iterable(runs), dtype, int(lengths.sum())), lengths


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``values``, sorted, and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)
    return values[first], np.diff(np.append(first, len(values)))
