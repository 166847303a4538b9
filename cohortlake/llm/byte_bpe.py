"""Byte-level BPE token ids of many texts at once.

Texts repeat their words, so a block of texts is split into pre-tokens with
array operations, each distinct pre-token is encoded once, and its ids are
copied to wherever it occurs. The ids equal those the tokenizer gives for each
text on its own. It adds no special tokens, but where a text holds the string of an
added token, such as an end-of-text mark, that token's id stands for it.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd
import regex
import tiktoken

from cohortlake.llm.text_arrays import run_hashes

# How a byte-level tokenizer splits text; the arrays below follow the same rules.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
_SUFFIXES = {"s": 1, "t": 1, "m": 1, "d": 1, "re": 2, "ve": 2, "ll": 2}


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _classes() -> np.ndarray:
    out = np.full(0x110000, _OTHER, np.uint8)
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\s+")):
        for m in regex.finditer(pattern, every):
            first, last = ord(every[m.start()]), ord(every[m.end() - 1])
            out[first:last + 1] = kind
    out[0xD800:0xE000] = _OTHER
    return out


class ByteBPE:
    """A byte-level BPE vocabulary, read from the JSON text of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        letters = _byte_letters()
        tokenizer = json.loads(tokenizer_json)
        vocab = tokenizer["model"]["vocab"]
        self.added = {t["content"]: t["id"] for t in tokenizer.get("added_tokens", [])}
        self.marks = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))))
        ranks = {bytes(letters[c] for c in piece): i for piece, i in vocab.items()}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})
        self.newline = self.encoding.encode_ordinary("\n")[0]
        self.classes = _classes()
        self.values = np.random.default_rng(5).integers(1, 1 << 63, 0x110000, dtype=np.uint64)

    def split(self, text: str, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(code points, start of each pre-token, whether it is white space) of a text.

        ``bounds`` are where the texts it is made of begin and end.
        """
        code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        n = len(code)
        kind = self.classes[code]
        first = np.zeros(n + 3, bool)
        first[bounds] = True
        first[n:] = True
        start = first[:n].copy()
        start[1:] |= kind[1:] != kind[:-1]
        space = kind == _SPACE
        # The last white space before a word stands alone, or joins the word if it is a blank.
        last = space & ~first[1:n + 1]
        last[:-1] &= ~space[1:]
        start |= last
        blank = np.flatnonzero(last & (code == 32))
        start[blank + 1] = False
        for p in np.flatnonzero((code == 39) & start).tolist():
            if first[p + 1] or kind[p + 1] != _LETTER:
                continue
            for suffix, k in _SUFFIXES.items():
                if text.startswith(suffix, p + 1) and not first[p + 2:p + 1 + k].any():
                    start[p + 1] = False
                    if p + 1 + k < n:
                        start[p + 1 + k] |= kind[p + 1 + k] == _LETTER
                    break
        starts = np.flatnonzero(start)
        return code, starts, space[np.append(starts[1:], n) - 1]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row as uint32, number of ids before each text)."""
        if not any(mark in t for mark in self.added for t in texts):
            return self._encode_ordinary(texts)
        pieces, marks, first = [], [], [0]  # what lies between marks, and the id behind each
        for t in texts:
            own = self.marks.split(t)
            pieces += own
            marks += [self.added[m] for m in self.marks.findall(t)] + [-1]
            first.append(len(pieces))
        ids, before = self._encode_ordinary(pieces)
        marks = np.array(marks)
        has = marks >= 0
        out = np.insert(ids, before[1:][has], marks[has].astype(np.uint32))
        return out, (before + np.concatenate([[0], np.cumsum(has)]))[first]

    def _encode_ordinary(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, for texts without added tokens."""
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        text = "".join(texts)
        if not text:
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        code, starts, spaces = self.split(text, bounds)
        ends = np.append(starts[1:], len(code))
        which, distinct = pd.factorize(run_hashes(self.values[code], starts, ends))
        sample = np.zeros(len(distinct), np.int64)
        sample[which[::-1]] = np.arange(len(which))[::-1]
        ids, sizes = self._encode_distinct(
            [text[a:b] for a, b in zip(starts[sample].tolist(), ends[sample].tolist())],
            spaces[sample])
        offsets = np.cumsum(sizes) - sizes
        counts = sizes[which]
        before = np.concatenate([[0], np.cumsum(counts)])
        out = ids[np.arange(before[-1]) + np.repeat(offsets[which] - before[:-1], counts)]
        return out, before[np.searchsorted(starts, bounds)]

    def _encode_distinct(self, words: list[str], spaces: np.ndarray
                         ) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pre-tokens in a row, ids of each): all but white space go in one call.

        There each has a line of its own, which changes no id, as only white space
        holds line breaks.
        """
        odd = {i: self.encoding.encode_ordinary(words[i]) for i in np.flatnonzero(spaces).tolist()}
        for i in odd:
            words[i] = ""
        flat = np.array(self.encoding.encode_ordinary("\n".join(filter(None, words)) + "\n"),
                        np.uint32)
        breaks = flat == self.newline
        sizes = np.zeros(len(words), np.int64)
        sizes[~spaces] = np.diff(np.flatnonzero(breaks), prepend=-1)[:np.sum(~spaces)] - 1
        for i, ids in odd.items():
            sizes[i] = len(ids)
        out = np.zeros(sizes.sum(), np.uint32)
        out[np.repeat(~spaces, sizes)] = flat[~breaks]
        offsets = np.cumsum(sizes) - sizes
        for i, ids in odd.items():
            out[offsets[i]:offsets[i] + len(ids)] = ids
        return out, sizes
