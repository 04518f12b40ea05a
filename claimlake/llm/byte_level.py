"""Token ids of words by a byte-level BPE tokenizer, read from the file of its definition."""

from __future__ import annotations

import json
import os

import numpy as np

from claimlake.llm.bpe import SPLIT
from claimlake.llm.chunks import flat, gather


def byte_signs() -> list[str]:
    """The visible sign that byte-level vocabularies write for each byte: itself, or the next one from U+0100."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(other)) for b in range(256)]


class ByteLevelTokenizer:
    """Ids of words as the ``tokenizers`` library gives them, without added begin or end tokens.

    With ``special``, the strings of special tokens in a text are those tokens; else they are ordinary text.

    Where the merges come in the order of ids, ``tiktoken`` gives the same ids from the ranks alone.  It reads
    many words as one text, since white space before a word parts it from the last, and the lengths of
    the tokens tell the words apart again.
    """

    def __init__(self, definition: str, special: bool = False):
        spec = json.loads(definition)
        signs = {c: i for i, c in enumerate(byte_signs())}
        model, added = spec["model"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        spelled = {i: t.encode() if t in added else bytes(signs[c] for c in t) for t, i in (model["vocab"] | added).items() if t in added or set(t) <= set(signs)}
        tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.letters, self.ends = np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])

        split = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        parts = [m.split(" ") if isinstance(m, str) else m for m in model.get("merges", [])]
        made = [model["vocab"].get(a + b, -1) for a, b in parts]
        ranked = (model["type"] == "BPE" and made == list(range(256, 256 + len(made))) and spec["normalizer"] is None
                  and split.items() <= (spec["pre_tokenizer"] or {}).items())
        self.fast = self.slow = None
        if ranked:
            import tiktoken

            ranks = {t: i for i, t in enumerate(tokens) if i < 256 + len(made)}
            self.fast = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added if special else {})
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            self.slow = Tokenizer.from_str(definition)
            self.slow.encode_special_tokens = not special

    def _ids(self, text: str) -> np.ndarray:
        return self.fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words`` end to end, and how many each has."""
        if self.slow:
            return flat([x.ids for x in self.slow.encode_batch_fast(words, add_special_tokens=False)], np.uint32)
        apart = np.array([not w[:1].isspace() or w[-1:].isspace() for w in words], bool)
        joined = [w for w, alone in zip(words, apart) if not alone]
        ids = self._ids("".join(joined))
        spelled = np.cumsum(self.ends[ids.astype(np.int64) + 1] - self.ends[ids])
        ends = np.searchsorted(spelled, np.cumsum([len(w.encode()) for w in joined]), "left") + 1 if joined else np.empty(0, np.int64)
        others, counts = flat([self._ids(w) for w, alone in zip(words, apart) if alone], np.uint32)
        lengths = np.empty(len(words), np.int64)
        lengths[~apart], lengths[apart] = np.diff(ends, prepend=0), counts
        starts = np.empty(len(words), np.int64)
        starts[~apart], starts[apart] = ends - lengths[~apart], len(ids) + np.cumsum(counts) - counts
        return gather(np.concatenate((ids, others)), starts, lengths)[0], lengths
