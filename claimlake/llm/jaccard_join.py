"""Near-duplicate texts: an exact Jaccard join on word shingles.

A text is the set of its distinct five-word shingles.  Two texts link when their sets have a
Jaccard similarity of 0.8 or more, and the join returns the connected component of each text.

Candidates are found by prefix filters under several global token orders:

1. By hash value, each set posts its smallest tokens, ``prefix()`` of them.  Linked sets then
   post at least ``common()`` tokens that the other posts too.  Sets with fewer shared tokens
   link with nothing and drop out; most texts do.
2. The others rank their tokens by rarity and keep the rarest.  They leave out ``common() - 1``
   of the most frequent shared ones, so linked sets still have a kept token in common.
   Two rankings are used, which break ties in opposite ways.

Sets that share kept tokens under a ranking are in one group of that ranking.  Linked sets are in
one group under each, so only sets whose groups agree under both are verified.  Texts that merely
quote the same passage have no rare tokens in common and do not meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from claimlake.llm.components import components
from claimlake.llm.frames import likely, saved, tasks, texts

WIDTH = 5  # words in a shingle
PERCENT = 80  # least similarity of a link
FEW, ALL = 10, PERCENT  # percent of a set's tokens posted beyond the plain prefix: to drop out, to rank
_BLOCK_DOCS, _BLOCK_TOKENS = 1024, 1_000_000  # the sets that are compared at once with as many others
# A large group is dealt to shares of some blocks, and each text is sent once for each share.  There are at most _SHARES of
# them, or as many as hold _BLOCKS blocks each.
_SHARES, _BLOCKS = 8, 4
_CLASS = np.uint64(0x1FF)  # the low bits of a set's key hold its size class
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_MULTIPLIER = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BYTE = _mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_BYTE[_SPACE] = 0


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _MULTIPLIER, np.uint64))


def word_hashes(text: bytes, block: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of each word, A-Z lower-cased, reading ``block`` bytes at a time."""
    found, at = [], 0
    while at < len(text):
        end = min(len(text), at + block)
        while end < len(text) and not _SPACE[text[end]]:  # end at white space
            end += 1
        part = np.frombuffer(text, np.uint8, end - at, at)
        at = end
        inside = ~_SPACE[part]
        starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        if len(starts) == 0:
            continue
        part = part[starts[0]:]
        starts = starts - starts[0]
        lengths = np.diff(np.append(starts, len(part)))
        place = np.arange(len(part)) - np.repeat(starts, lengths)
        found.append(_mix(np.add.reduceat(_BYTE[part] * _powers(int(lengths.max()))[place], starts)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: bytes, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; of all its words when there are fewer."""
    words = word_hashes(text)
    if len(words) == 0:
        return words
    n = min(width, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total = _mix(total + words[k:len(words) - n + 1 + k])
    return np.unique(total)


def _size_class(n: np.ndarray | int) -> np.ndarray:
    return np.floor(8 * np.log2(n)).astype(np.uint64)


def _posted_common(size_class: np.ndarray, slack: int) -> np.ndarray:
    """The l of a size class: two linked sets post at least the smaller l of both in common."""
    return np.maximum(1, np.floor(slack / 100 * 2.0 ** (size_class / 8))).astype(np.int64)


def common(size_class: np.ndarray, slack: int) -> np.ndarray:
    """Posted tokens that a set shares at least with any set that it links with.

    The partner may be smaller by a fifth, which is under three size classes.
    """
    return _posted_common(np.maximum(size_class.astype(np.int64) - 3, 0), slack)


def prefix(n: int, slack: int) -> int:
    """How many of its ``n`` tokens a set posts."""
    needed = -(-PERCENT * n // 100)
    return min(n, n - needed + int(_posted_common(_size_class(n), slack)))


def set_key(tokens: np.ndarray, seed: int = 0) -> np.uint64:
    """Equal for equal sets; the low bits hold the size class."""
    if len(tokens) == 0:
        return np.uint64(0)
    key = _mix(np.array([np.bitwise_xor.reduce(_mix(tokens + np.uint64(seed))) + np.uint64(len(tokens))]))[0]
    return (key & ~_CLASS) | _size_class(len(tokens))


def _bytes(column: pa.Array) -> Iterator[bytes]:
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, others, sizes = [], [], []
        for text in _bytes(batch["text"]):
            tokens = shingle_set(text)
            keys.append(set_key(tokens))
            others.append(set_key(tokens, 1))
            sizes.append(len(tokens))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch["doc_id"], "key": pa.array(np.array(keys, np.uint64).view(np.int64)),
            "other": pa.array(np.array(others, np.uint64).view(np.int64)), "n": pa.array(sizes, pa.int64())})


def _packed(bucket: np.ndarray, columns: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row for each bucket, with its values of every column as bytes."""
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(bucket)), bool), bucket[1:] != bucket[:-1])))
    if len(starts):
        parts = {name: [x.tobytes() for x in np.split(values[order], starts[1:])] for name, values in columns.items()}
        yield pa.RecordBatch.from_pydict(
            {"bucket": pa.array(bucket[starts].astype(np.int64))}
            | {name: pa.array(x, pa.binary()) for name, x in parts.items()})


def _unpacked(table: pa.Table, name: str) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in table[name]), np.uint64)


def _distinct(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of ``a`` and ``b``, sorted."""
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[new], b[new]


def _post(buckets: int, slack: int):
    """Each distinct set posts its smallest tokens, dealt to ``buckets`` by token."""

    def run(batches):
        for batch in batches:
            seen, tokens, owners = set(), [], []
            for text in _bytes(batch["text"]):
                own = shingle_set(text)
                key = set_key(own)
                if len(own) and key not in seen:
                    seen.add(key)
                    tokens.append(own[:prefix(len(own), slack)])
                    owners.append(np.full(len(tokens[-1]), key))
            if tokens:
                token = np.concatenate(tokens)
                yield from _packed(token % np.uint64(buckets), {"tokens": token, "owners": np.concatenate(owners)})

    return run


def _shared(buckets: int):
    """Postings of tokens that several sets post: owner, token's rank by rarity, and its first owner."""

    def run(table: pa.Table) -> pa.Table:
        token, owner = _distinct(_unpacked(table, "tokens"), _unpacked(table, "owners"))
        first = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
        count = np.diff(np.append(first, len(token)))
        times, low = np.repeat(count, count), np.repeat(owner[first], count)
        many = times > 1
        rank = (times[many].astype(np.uint64) << np.uint64(32)) | (token[many] >> np.uint64(32))
        owner = owner[many]
        rows = list(_packed((owner >> np.uint64(9)) % np.uint64(buckets), {"owners": owner, "ranks": rank, "lows": low[many]}))
        return pa.Table.from_batches(rows, _SHARED)

    return run


_SHARED = pa.schema([("bucket", pa.int64()), ("owners", pa.binary()), ("ranks", pa.binary()), ("lows", pa.binary())])


def _plausible(table: pa.Table) -> pa.Table:
    """The sets that share as many posted tokens as a link needs."""
    owner, count = np.unique(_unpacked(table, "owners"), return_counts=True)
    return pa.table({"key": owner[count >= common(owner & _CLASS, FEW)].view(np.int64)})


def _links(table: pa.Table) -> pa.Table:
    """For each set and ranking, edges to the first owners of its rarest shared tokens."""
    owner, rank, low = (_unpacked(table, x) for x in ("owners", "ranks", "lows"))
    found = []
    for turn in (0, 1):
        ranked = rank ^ np.uint64(0xFFFFFFFF * turn)  # the other way among equally rare tokens
        order = np.lexsort((ranked, owner))
        own = owner[order]
        first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        count = np.diff(np.append(first, len(own)))
        keep = count - common(own[first] & _CLASS, ALL) + 1
        kept = np.arange(len(own)) - np.repeat(first, count) < np.repeat(keep, count)
        a, b = _distinct(own[kept], low[order][kept])
        found.append(pa.table({"turn": np.full(len(a), turn, np.int32), "a": a.view(np.int64), "b": b.view(np.int64)}))
    return pa.concat_tables(found)


def linked_pairs(sets: list[np.ndarray], others: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``sets`` and ``others`` of all that link, by the size of every intersection; without ``others``, i < j in ``sets``."""
    both_sides = sets + (others or [])
    start = len(sets) if others else 0  # where the second side starts
    sizes = np.array([len(x) for x in both_sides], np.int64)
    owner = np.repeat(np.arange(len(both_sides)), sizes)
    _, token, times = np.unique(np.concatenate(both_sides), return_inverse=True, return_counts=True)
    many = times[token] > 1
    token = (np.cumsum(times > 1) - 1)[token[many]]
    owner = owner[many]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    both = np.zeros((len(sets), len(both_sides) - start), np.float64)
    step = max(1, 8_000_000 // len(both_sides))
    for at in range(0, int(token[-1]) + 1 if len(token) else 0, step):
        low, high = np.searchsorted(token, [at, at + step])
        has = np.zeros((len(both_sides), min(step, int(token[high - 1]) - at + 1)), np.float32)
        has[owner[low:high], token[low:high] - at] = 1
        both += has[:len(sets)] @ has[start:].T
    union = sizes[:len(sets), None] + sizes[None, start:] - both
    linked = (100 * both >= PERCENT * union) & (union > 0)
    return np.nonzero(linked if others else np.triu(linked, 1))


_EDGES = "a long, b long"


def _reached(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions, the least one that it reaches by links."""
    root = np.arange(n)
    while len(left):
        before = root.copy()
        np.minimum.at(root, left, root[right])
        np.minimum.at(root, right, root[left])
        root = root[root]
        if (before == root).all():
            break
    return root


def _blocks(sets: list[np.ndarray], start: int, end: int) -> list[tuple[int, int]]:
    """The positions from ``start`` to ``end``, cut where a block is full."""
    sizes = np.array([len(x) for x in sets[start:end]], np.int64)
    full = np.arange(end - start) // _BLOCK_DOCS + (np.cumsum(sizes) - sizes) // _BLOCK_TOKENS
    cuts = [start, *(start + 1 + np.flatnonzero(np.diff(full))).tolist(), end]
    return list(zip(cuts, cuts[1:]))


def _compared(sets: list[np.ndarray], second: int) -> np.ndarray:
    """The least position that each set reaches by links: of all sets, or between those before and from ``second``."""
    found = [np.empty((2, 0), np.int64)]
    first, other = _blocks(sets, 0, second or len(sets)), _blocks(sets, second, len(sets))
    for a, b in first:
        for c, d in other:
            if second or a <= c:
                left, right = linked_pairs(sets[a:b], None if a == c else sets[c:d])
                root = _reached(d - c + b - a, left, right + (0 if a == c else b - a))  # a few links stand for all
                moved = np.flatnonzero(root != np.arange(len(root)))
                at = np.concatenate((np.arange(a, b), np.arange(c, d)))
                found.append(np.stack((at[moved], at[root[moved]])))
    return _reached(len(sets), *np.concatenate(found, 1))


def _verify(table: pa.Table) -> pa.Table:
    """Links inside each pair of shares, as edges from every set to the first of its component."""
    ids, share = table["doc_id"].to_numpy(), table["share"].to_numpy()
    texts_ = table["text"].cast(pa.binary())
    pair = np.stack([table[c].to_numpy() for c in ("low", "high", "i", "j")], 1)
    order = np.lexsort((ids, share, *pair.T))
    starts = np.flatnonzero(np.concatenate(([True], (pair[order][1:] != pair[order][:-1]).any(1))))
    a, b = [], []
    for rows in np.split(order, starts[1:]):
        second = int(np.argmax(share[rows] != share[rows[0]]))  # 0 for a single share
        alone = second == 0 and pair[rows[0], 2] != pair[rows[0], 3]  # the other share is empty
        if len(rows) > 1 and not alone:
            root = _compared([shingle_set(texts_[int(r)].as_py() or b"") for r in rows], second)
            moved = np.flatnonzero(root != np.arange(len(rows)))
            a.append(ids[rows[moved]])
            b.append(ids[rows[root[moved]]])
    a, b = (np.concatenate([np.empty(0, np.int64), *x]) for x in (a, b))
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _postings(rows: DataFrame, buckets: int, slack: int) -> GroupedData:
    """Postings of shared tokens, grouped so that those of a set are together."""
    posted = rows.select("text").mapInArrow(_post(buckets, slack), "bucket long, tokens binary, owners binary")
    shared = posted.groupBy("bucket").applyInArrow(_shared(buckets), "bucket long, owners binary, ranks binary, lows binary")
    return shared.groupBy("bucket")


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable by links) of each row.

    Words are runs without ASCII white space, A-Z lower-cased.  A text of fewer than five words
    has one shingle, all its words.  A null or blank text has none and links with nothing, so
    its component is itself.  Rows without an id take part in no link and get a null component
    unless they equal a row with an id.  Rows that repeat an id count as one document, and each
    gets a row.  Other columns are ignored.
    """
    rows = texts(docs, id_col, text_col)
    spark = rows.sparkSession
    sets = saved(rows.mapInArrow(_sets, "doc_id long, key long, other long, n long"))
    equal = ["key", "other", "n"]
    firsts = sets.filter("n > 0").groupBy(*equal).agg(F.min("doc_id").alias("first"))

    buckets = tasks(spark)
    plausible = _postings(rows, buckets, FEW).applyInArrow(_plausible, "key long")
    firsts_left = firsts.filter("first is not null").join(plausible, "key", "left_semi")
    firsts_left = saved(firsts_left.select(F.col("first").alias("doc_id"), "key", "n"))
    rest = saved(likely(rows, firsts_left, "doc_id").join(firsts_left, "doc_id"))  # most texts drop out where they are read
    groups = components(_postings(rest, buckets, ALL).applyInArrow(_links, "turn int, a long, b long"), ["turn"])
    groups = groups.groupBy(F.col("node").alias("key")).agg(
        F.min(F.when(F.col("turn") == 0, F.col("component"))).alias("low"),
        F.min(F.when(F.col("turn") == 1, F.col("component"))).alias("high")).dropna()

    members = rest.select("doc_id", "key", "n").distinct().join(groups, "key")  # texts follow when all sets have their place
    sizes = members.groupBy("low", "high").agg(F.count("*").alias("docs"), F.sum("n").alias("tokens")).filter("docs > 1")
    blocks = F.greatest(F.ceil(F.col("docs") / _BLOCK_DOCS), F.ceil(F.col("tokens") / _BLOCK_TOKENS))
    shares = F.greatest(F.least(blocks, F.lit(_SHARES)), F.ceil(blocks / _BLOCKS))
    placed = members.join(sizes.withColumn("shares", shares), ["low", "high"])
    share = F.pmod(F.xxhash64("doc_id"), F.col("shares"))
    placed = placed.select("doc_id", "key", "low", "high", share.alias("share"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("with"))
    placed = placed.select("doc_id", "key", "low", "high", "share", F.least("share", "with").alias("i"), F.greatest("share", "with").alias("j"))
    bucket = F.pmod(F.xxhash64("low", "high", "i", "j"), F.lit(8 * buckets))
    placed = rest.select("doc_id", "key", "text").join(placed.withColumn("bucket", bucket), ["doc_id", "key"])
    links = placed.groupBy("bucket").applyInArrow(_verify, _EDGES)

    found = components(links).select(F.col("node").alias("first"), "component")
    classes = firsts.join(found, "first", "left").select(*equal, F.coalesce("component", "first").alias("component"))
    return sets.join(classes, equal, "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id"))

