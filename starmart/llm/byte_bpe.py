"""Byte-level BPE tokens of whole texts, however long.

The vocabulary and merges come from a ``tokenizers`` JSON file. A huge text is
encoded in overlapping chunks, so memory depends on a chunk and not on the
text. Two neighbours are spliced where both have a token end in their overlap
and the text has a space or line break after a visible character. Such an end
is stable: no word of the split pattern and no special token holds white space
after another character, so the tokens on either side never depend on the
other side. An overlap without one is widened.
"""

from __future__ import annotations

import json
import re

import numpy as np

# Words as byte-level tokenizers split them before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
STABLE = re.compile(r"\S(?=[ \t-\r])")
CHUNK, OVERLAP = 1 << 16, 1 << 8
#: Longer pieces without a stable end go to the slower library, which splits without recursion.
_MOST_AT_ONCE = 1 << 17


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and all
    others as the characters from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encoder for the ``definition`` (text of the JSON file). With ``special``,
    the strings of special tokens in a text become these tokens, as is the
    library's default; otherwise they are ordinary text."""

    def __init__(self, definition: str, special: bool = True):
        import tiktoken

        parts = json.loads(definition)
        split, model = parts["pre_tokenizer"] or {}, parts["model"]
        added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
        marks = [t for t in parts["added_tokens"] if t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])]
        if not plain or parts["normalizer"] or model["type"] != "BPE" or merged != sorted(merged) or marks:
            raise ValueError("not a plain byte-level BPE vocabulary with ids in merge order")
        byte = byte_of_character()
        ranks = {bytes(map(byte.__getitem__, word)): i for word, i in model["vocab"].items() if word not in added}
        self.bytes_of = [b""] * (1 + max([*ranks.values(), *added.values()]))
        for word, i in [*ranks.items(), *((w.encode(), i) for w, i in added.items())]:
            self.bytes_of[i] = word
        self.lengths = np.array([len(b) for b in self.bytes_of])
        self._fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self._definition, self._special, self._slow = definition, special, None

    def _piece(self, text: str) -> np.ndarray:
        if len(text) <= _MOST_AT_ONCE:
            ids = self._fast.encode(text, allowed_special="all") if self._special else self._fast.encode_ordinary(text)
        else:
            if self._slow is None:
                from tokenizers import Tokenizer

                self._slow = Tokenizer.from_str(self._definition)
                self._slow.no_truncation()
                self._slow.no_padding()
                self._slow.encode_special_tokens = not self._special
            ids = self._slow.encode(text, add_special_tokens=False).ids
        return np.array(ids, np.int32)

    def _common_end(self, text: str, left: np.ndarray, at: int, right: np.ndarray, begin: int, end: int) -> tuple[int, int] | None:
        """How many tokens ``left`` (from character ``at``) and ``right`` (from
        ``begin``) have before their last common stable end in the overlap."""
        ends = [np.cumsum(self.lengths[ids]) for ids in (left, right)]
        for found in reversed(list(STABLE.finditer(text, begin, end))):
            places = [len(text[start:found.end()].encode()) for start in (at, begin)]
            i, j = (int(np.searchsorted(e, p)) for e, p in zip(ends, places))
            if i < len(left) and j < len(right) and (ends[0][i], ends[1][j]) == tuple(places):
                return i + 1, j + 1
        return None

    def encode(self, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
        """Token ids of the whole text, equal to encoding it in one piece."""
        at, end, done, out = 0, chunk, 0, []
        left = self._piece(text[:end])
        while end < len(text):
            begin = max(end - overlap, at)
            while True:
                right = self._piece(text[begin:end + chunk])
                if cut := self._common_end(text, left, at, right, begin, end):
                    break
                end += end - begin
                left = self._piece(text[at:end])
                if end >= len(text):
                    return np.concatenate([*out, left[done:]])
            out.append(left[done:cut[0]])
            left, done, at, end = right, cut[1], begin, end + chunk
        return np.concatenate([*out, left[done:]])
