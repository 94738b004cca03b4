"""Sets of word shingles as 64-bit hashes, and their SuperMinHash signatures."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

#: Odd multipliers, one for each word of a shingle, made from a fixed seed.
_FACTORS = np.random.default_rng(2024).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_EMPTY = np.uint64(2**64 - 1)
#: Shingles whose signatures are made together.
TOGETHER = 1 << 17
#: Distinct words whose hashes a task remembers.
KNOWN = 500_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every bit of 64 over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_sets(texts: Iterable[bytes | None], size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the runs of ``size`` words of each text, A-Z lower-cased.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    hashes = _Hashes()
    for text in texts:
        if len(hashes) > KNOWN:
            hashes.clear()
        own = text.lower().split() if text else []
        word = np.fromiter(map(hashes.__getitem__, own), np.uint64, len(own))
        width = min(size, len(word))
        if not width:
            yield word
            continue
        runs = np.full(len(word) - width + 1, width, np.uint64)
        for k in range(width):
            runs += word[k : len(word) - width + 1 + k] * _FACTORS[k]
        yield np.unique(_mixed(runs))


def signatures(sets: list[np.ndarray], length: int) -> np.ndarray:
    """SuperMinHash signatures, a row for each set; empty sets have rows without meaning.

    Every element visits the places of a signature in a random order of its own,
    with values that rise by one whole step at each visit. All elements take a
    step together; sets whose places are all filled are done, as no later value
    can be lower.
    """
    out = np.full((len(sets), length), _EMPTY)
    element = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = None
    for step in range(length):
        if not len(element):
            break
        draw = _mixed(element + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = step + (((draw >> np.uint64(32)) * np.uint64(length - step)) >> np.uint64(32)).astype(np.int64)
        if step:
            row = np.arange(len(element))
            if order is None:
                order = np.tile(np.arange(length, dtype=np.uint8 if length < 256 else np.int32), (len(element), 1))
                order[row, first], order[:, 0] = 0, first
            order[row, place], order[:, step] = order[:, step].copy(), order[row, place]
            at = order[:, step].astype(np.int64)
        else:
            at = first = place
        value = (np.uint64(step) << np.uint64(56)) | (_mixed(draw) >> np.uint64(8))
        np.minimum.at(out.reshape(-1), owner * length + at, value)
        open_ = (out == _EMPTY).any(1)[owner]
        element, owner = element[open_], owner[open_]
        first = first[open_]
        order = None if order is None else order[open_]
    return out


def band_hashes(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """A hash for each band of each set's signature."""
    signed = signatures(sets, bands * rows).reshape(len(sets), bands, rows)
    return _mixed((signed * _FACTORS[:rows]).sum(2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)).view(np.int64)
