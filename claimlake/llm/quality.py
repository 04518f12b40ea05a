"""A text quality classifier: a small convolutional network over bytes, in numpy.

Each byte has a learned vector.  Filters of eight bytes, four bytes apart and so overlapping by
half, cover the whole text.  The strongest response of each filter anywhere in the text feeds
one logistic output.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlake.llm.frames import texts

WIDTH, STEP = 8, 4  # bytes that a filter sees, and between its places
VECTOR, FILTERS = 4, 24
_PLACES = 1 << 16  # places computed at once
THRESHOLD = 0.3  # texts that score at least this are good


@dataclass
class Network:
    vectors: np.ndarray  # (256, VECTOR)
    filters: np.ndarray  # (WIDTH * VECTOR, FILTERS)
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        return cls(draw(1, 256, VECTOR), draw((WIDTH * VECTOR) ** -0.5, WIDTH * VECTOR, FILTERS),
                   np.zeros(FILTERS, np.float32), draw(0.1, FILTERS), np.zeros(1, np.float32))

    def parts(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.bias, self.weights, self.offset]

    def strongest(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The largest response of each filter, and the byte at which it looks there."""
        data = _padded(text)
        best, place = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        for at in range(0, len(data) - WIDTH + 1, _PLACES * STEP):
            part = data[at:at + (_PLACES - 1) * STEP + WIDTH]
            seen = np.lib.stride_tricks.sliding_window_view(self.vectors[part].reshape(-1), WIDTH * VECTOR)[::STEP * VECTOR]
            response = seen @ self.filters
            top = response.argmax(0)
            value = response[top, np.arange(FILTERS)]
            place = np.where(value > best, at + top * STEP, place)
            best = np.maximum(best, value)
        return best, place

    def score(self, text: bytes) -> float:
        """From 0 to 1; higher: more likely good."""
        best, _ = self.strongest(text)
        return float(_logistic(np.tanh(best + self.bias) @ self.weights + self.offset[0]))


def _padded(text: bytes) -> np.ndarray:
    """The text's bytes, with zeros up to the end of the last filter place."""
    size = WIDTH + -(-max(0, len(text) - WIDTH) // STEP) * STEP
    return np.frombuffer(text.ljust(size, b"\0"), np.uint8)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(samples: list[tuple[bytes, int]], rounds: int = 30, batch: int = 32, rate: float = 0.01, seed: int = 1) -> Network:
    """Fit a network to (text, label) pairs by Adam; both labels weigh the same in total.

    Only the places of the largest responses have a gradient.  Without both labels, the
    network scores every text by the one label there is.
    """
    net, rng = Network.fresh(seed), np.random.default_rng(seed)
    labels = np.array([label for _, label in samples], np.float32)
    if len(set(labels.tolist())) < 2:
        net.weights[:] = 0
        net.offset[:] = 3 if labels.sum() or not len(labels) else -3
        return net
    share = labels.mean()
    moment, spread, step = [np.zeros_like(p) for p in net.parts()], [np.zeros_like(p) for p in net.parts()], 0
    padded = [_padded(text) for text, _ in samples]
    for turn in range(rounds):
        order = rng.permutation(len(samples))
        for at in range(0, len(order), batch):
            grads = [np.zeros_like(p) for p in net.parts()]
            for i in order[at:at + batch]:
                best, place = net.strongest(samples[i][0])
                hidden = np.tanh(best + net.bias)
                error = _logistic(hidden @ net.weights + net.offset[0]) - labels[i]
                error *= 0.5 / (share if labels[i] else 1 - share)
                back = error * net.weights * (1 - hidden ** 2)
                seen = padded[i][place[:, None] + np.arange(WIDTH)]  # FILTERS x WIDTH
                grads[1] += (net.vectors[seen].reshape(FILTERS, -1) * back[:, None]).T
                np.add.at(grads[0], seen, (net.filters.T * back[:, None]).reshape(FILTERS, WIDTH, VECTOR))
                grads[2] += back
                grads[3] += error * hidden
                grads[4] += error
            step += 1
            speed = rate * (1 - turn / rounds) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
            for p, g, m, v in zip(net.parts(), grads, moment, spread):
                g /= batch
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= speed * m / (np.sqrt(v) + 1e-8)
    return net


def held_out(doc_id: str = "doc_id"):
    """A fifth of the ids, which no training sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, most: int = 1200, longest: int = 20_000) -> Network:
    """Train on the rows of ``labels`` (doc_id, quality) whose ids are not held out.

    At most ``most`` texts of up to ``longest`` characters each are taken, in the order of a hash
    of their ids, half of them of each label where there are enough.
    """
    known = labels.filter("doc_id is not null and quality is not null").filter(~held_out())
    found = None
    for label in (0, 1):
        # a few more than needed, as some texts are too long
        ids = known.filter(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).select("doc_id", "quality")
        rows = texts(docs).join(F.broadcast(ids), "doc_id").filter(F.length("text") <= longest)
        rows = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2)
        found = rows if found is None else found.unionByName(rows)
    rows = sorted(found.select("doc_id", "text", "quality").collect())
    return train([(r.text.encode(), int(r.quality)) for r in rows])


def score(docs: DataFrame, network: Network, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` of each row, from its text alone; null counts as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [network.score(t.encode()) for t in batch["text"]]})

    return texts(docs, id_col, text_col).mapInPandas(run, "doc_id long, score double")


def keep_good(docs: DataFrame, network: Network, threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, unchanged."""

    @F.pandas_udf("double")
    def scored(column: pd.Series) -> pd.Series:
        return column.map(lambda t: network.score((t or "").encode())).astype("float64")

    return docs.filter(scored(F.col(text_col)) >= threshold)
