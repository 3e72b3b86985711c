"""Vectorised 64-bit hashes of words and word shingles for Arrow batches.

A batch's texts are joined into one byte buffer; prefix sums of a polynomial
give the hash of every word at once, so Python never touches single words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_LETTERS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, *range(9, 14)]] = True
_CHUNK = 1 << 19  # each byte takes about 50 more while its words are hashed


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64; the tables are kept between calls."""
    have = _tables.get(base)
    if have is None or len(have) < n:
        have = np.ones(max(n, _CHUNK * 2), dtype=np.uint64)
        have[1:] = np.uint64(base)
        have = _tables[base] = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words of ``data`` (runs without ASCII blanks)."""
    raw = np.frombuffer(data, dtype=np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    edge = np.diff(np.concatenate([[True], _BLANK[raw], [True]]).astype(np.int8))
    start, end = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_LETTERS[raw] * _powers(_BASE, len(raw)), out=total[1:])
    return mix((total[end] - total[start]) * _powers(_INVERSE, len(raw))[start]), start


def chunks(texts: Iterable[str | None], lower: bool, most: int = _CHUNK) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of encoded texts of about ``most`` bytes, each with the index of its first."""
    first, size, run = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        run.append(data.lower() if lower else data)  # bytes: only A-Z change
        size += len(data)
        if size >= most:
            yield first, run
            first, size, run = i + 1, 0, []
    if run:
        yield first, run


def shingle_hashes(texts: Iterable[str | None], width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per run of texts: index of the first, hashes of all shingles, and how many each text has.

    Words are compared with A-Z lower-cased. A text of fewer words than
    ``width`` has one shingle, its whole sequence; one without words has none.
    """
    for first, run in chunks(texts, lower=True):
        words, start = word_hashes(b"\n".join(run))
        bounds = np.cumsum([0, *[len(x) + 1 for x in run]])
        at = np.searchsorted(start, bounds)
        n_words = np.diff(at)
        full = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
        for k in range(width):
            full = mix(full * np.uint64(3) + words[k : k + len(full)])
        counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
        out = np.empty(counts.sum(), dtype=np.uint64)
        whole = np.repeat(n_words >= width, counts)
        ends = np.cumsum(counts)
        place = np.arange(len(out)) - np.repeat(ends - counts, counts) + np.repeat(at[:-1], counts)
        out[whole] = full[place[whole]]
        for i in np.flatnonzero((n_words > 0) & (n_words < width)):
            h = np.uint64(n_words[i]) * np.ones(1, np.uint64)
            for w in words[at[i] : at[i + 1]]:
                h = mix(h * np.uint64(5) + w)
            out[ends[i] - 1] = h[0]
        yield first, out, counts


def _text_sets(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, shingle hash) pairs, as two arrays in order."""
    found = [(h, n) for _, h, n in shingle_hashes(texts, width)]
    hashes = np.concatenate([h for h, _ in found])
    owner = np.repeat(np.arange(len(texts)), np.concatenate([n for _, n in found]))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], hashes[new]


def similar_enough(a: list[str], b: list[str], width: int, percent: int) -> np.ndarray:
    """Whether the shingle sets of a[i] and b[i] overlap by ``percent`` percent
    of their union; compared for about 1 MB of texts at a time."""
    keep = np.zeros(len(a), dtype=bool)
    step = np.cumsum([len(x or "") + len(y or "") for x, y in zip(a, b)]) // (2 * _CHUNK) if len(a) else []
    for part in np.split(np.arange(len(a)), np.flatnonzero(np.diff(step)) + 1) if len(a) else []:
        x = _text_sets([a[i] for i in part], width)
        y = _text_sets([b[i] for i in part], width)
        owner, hashes = np.concatenate([x[0], y[0]]), np.concatenate([x[1], y[1]])
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        same = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
        both = np.bincount(owner[1:][same], minlength=len(part))
        either = np.bincount(owner, minlength=len(part)) - both
        keep[part] = (both > 0) & (100 * both >= percent * either)
    return keep
