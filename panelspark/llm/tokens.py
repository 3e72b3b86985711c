"""Token ids of whole texts under a byte-level BPE vocabulary, fast in bulk.

Most words of a corpus were seen before. A text with single blanks between its
words is therefore put together from the remembered ids of its words, which no
token crosses; only unseen words and oddly spaced texts reach the tokenizer.
"""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken

# How the vocabulary splits texts before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ODD = ["\n\n", "  ", " \n", "\n ", *map(chr, (9, 11, 12, 13, 28, 29, 30, 31))]
_ODD_WIDE = [*map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))]


def vocabulary(path: str | None = None) -> dict:
    """The tokenizer file (JSON) as ``path``, or ``byte_bpe_50k.json`` in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return json.load(file)


def _encoding(vocab: dict) -> tiktoken.Encoding:
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes written as their own character
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
    special = {t["content"]: t["id"] for t in vocab["added_tokens"]}
    ranks = {bytes(letters[c] for c in w): i for w, i in vocab["model"]["vocab"].items() if w not in special}
    return tiktoken.Encoding("bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Encodes texts to arrays of 16-bit ids; remembers up to ``memory`` words."""

    def __init__(self, vocab: dict, memory: int = 600_000):
        self.encoding = _encoding(vocab)
        if self.encoding.max_token_value >= 1 << 16:
            raise ValueError("ids of this vocabulary do not fit into 16 bits")
        self.odd = [*self.encoding.special_tokens_set, *_ODD]
        self.line = self.encoding.encode_ordinary("\n")[0]
        self.memory = memory
        self.words: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        # One call for all: each word on a line of its own, cut at the line ends.
        ids = self.encoding.encode_to_numpy("".join(w if w[:1] == "\n" else f"\n {w}" for w in words))
        starts = np.flatnonzero(ids == self.line) * 2
        data = ids.astype("<u2").tobytes()
        for w, start, end in zip(words, starts.tolist(), [*starts[1:].tolist(), len(data)]):
            self.words[w] = data[start if w[:1] == "\n" else start + 2 : end]

    def _is_odd(self, text: str) -> bool:
        """Whether blanks other than single ones between words occur."""
        return (
            not text
            or text[0] in " \n"
            or text[-1] in " \n"
            or any(x in text for x in self.odd)
            or not text.isascii()
            and any(x in text for x in _ODD_WIDE)
        )

    def encode(self, texts: list[str], spaced: bool = False) -> list[bytes]:
        """Little-endian 16-bit ids of each text.

        With ``spaced``, a blank is put before each text, and strings of special
        tokens are ordinary text.
        """
        out: list = []
        for text in texts:
            if self._is_odd(text):
                encode = self.encoding.encode_ordinary
                ids = encode(" " + text) if spaced else self.encoding.encode(text, allowed_special="all")
                out.append(np.array(ids, dtype="<u2").tobytes())
            elif spaced:
                out.append(text.replace("\n", " \n").split(" "))
            else:
                out.append(("\n" + text).replace("\n", " \n").split(" ")[1:])
        unseen = {w for x in out if isinstance(x, list) for w in x}.difference(self.words)
        if unseen:
            if len(self.words) > self.memory:
                self.words.clear()
                unseen = {w for x in out if isinstance(x, list) for w in x}
            self._learn(list(unseen))
        ids = self.words.__getitem__
        line = 0 if spaced else 2  # bytes of the line end put before the first word
        return [b"".join(map(ids, x))[line:] if isinstance(x, list) else x for x in out]
