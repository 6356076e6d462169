"""Word and shingle hashes of whole texts, computed on Arrow buffers with numpy.

Words are runs of bytes other than blank, tab and line breaks, with A-Z lower-cased. A
shingle is five consecutive words; a text with fewer words has one shingle, its whole word
sequence. Every function works on a batch of texts at once and needs memory in proportion
to the batch, whatever the length of a single word or text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
PIECE = 1 << 18  # bytes hashed at a time

_rng = np.random.default_rng(7)
_LETTER = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]  # A-Z hash like a-z
_BLANK = np.zeros(256, bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_PLACE = _rng.integers(0, 2**64, SHINGLE_WORDS + 1, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers() -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS:
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(PIECE + 1, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span ``data[start:end]``; spans are in order and don't overlap."""
    up, down = _powers()
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = int(starts[at])
        to = int(np.searchsorted(ends, first + PIECE, side="right"))
        if to <= at:  # one span longer than a piece
            text = data[first:int(ends[at])].tobytes().lower()
            out[at] = int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little")
            at += 1
            continue
        piece = data[first:int(ends[to - 1])]
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_LETTER[piece] * up[:len(piece)], out=sums[1:])
        s, e = starts[at:to] - first, ends[at:to] - first
        out[at:to] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        at = to
    return out


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text starts (one more at the end).

    A null counts as an empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and the index of each text's first word (one more at the end)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_BLANK[data]
    edge = inside[1:] != inside[:-1]
    starts = np.flatnonzero(edge & inside[1:])
    ends = np.flatnonzero(edge & inside[:-1])
    # A word that runs across the border of two texts is two words.
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    if len(cuts):
        starts, ends = np.sort(np.append(starts, cuts)), np.sort(np.append(ends, cuts))
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data, offsets = buffers(texts)
    hashes, first = words(data, offsets)
    n = len(hashes) - SHINGLE_WORDS + 1
    if n > 0:
        whole = np.zeros(n, np.uint64)
        for i in range(SHINGLE_WORDS):
            whole += hashes[i:i + n] * _PLACE[i]
        whole = mix(whole)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(whole[a:b - SHINGLE_WORDS + 1]))
        elif b > a:
            out.append(mix(np.array([(hashes[a:b] * _PLACE[:b - a]).sum() + np.uint64(b - a)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
