"""Edit distances of many pairs of texts at once."""

from __future__ import annotations

import numpy as np

WORD = 64  # rows of the distance table that one integer holds
TABLE = 1 << 19  # integers in the table of character places that is built at a time
MOST_PAIRS = 2048  # pairs that go through their tables together

_ONE = np.uint64(1)


def _characters(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)


def _columns(texts: list[str], sizes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The code of each text's character at each place (rows: places, columns: texts), and 0 after its end."""
    out = np.zeros((len(texts), int(sizes.max())), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = codes[_characters(texts)]
    return out.T.copy()


def edit_distances(a: list[str], b: list[str], most: np.ndarray) -> np.ndarray:
    """Levenshtein distance of each text of ``a`` to the one of ``b`` at the same place.

    If a distance is above ``most`` (one number for each pair), the result may be any higher number above it.

    Many pairs go through their distance tables together, a column at a time; a column is kept as
    the bits of a few integers that tell where it rises and falls (Myers' method, in Hyyrö's blocks).
    Only blocks that are near enough to the diagonal for ``most`` edits are worked out.
    """
    a_sizes, b_sizes = (np.array([len(text) for text in texts], np.int64) for texts in (a, b))
    out = np.maximum(a_sizes, b_sizes)  # right if one of them is empty
    words = -(-a_sizes // WORD)
    order = np.lexsort([-b_sizes, words])
    differ = np.abs(a_sizes - b_sizes)
    far = differ > most
    out[far] = np.maximum(out, differ)[far]
    order = order[(a_sizes[order] > 0) & (b_sizes[order] > 0) & ~far[order]]
    at = 0
    while at < len(order):
        some = order[at:at + MOST_PAIRS]
        width = int(words[some[0]])
        some = some[words[some] == width]
        known = np.unique(_characters([a[i] for i in some]))
        some = some[:max(1, TABLE // ((len(known) + 1) * width))]
        codes = np.zeros(0x110000, np.int32)  # 0 is for characters that no first text has
        codes[known] = np.arange(1, len(known) + 1)
        rows, columns = (_columns([texts[i] for i in some], sizes[some], codes) for texts, sizes in ((a, a_sizes), (b, b_sizes)))
        out[some] = _distances(rows, a_sizes[some], columns, b_sizes[some], len(known) + 1, int(most[some].max()))
        at += len(some)
    return out


def _distances(rows: np.ndarray, a_sizes: np.ndarray, columns: np.ndarray, b_sizes: np.ndarray, n_codes: int, most: int) -> np.ndarray:
    """Distances of pairs with equally many blocks of rows, the longest second text first."""
    n = len(a_sizes)
    words = -(-len(rows) // WORD)
    table = np.arange(n) * n_codes
    places = np.zeros((words, n * n_codes), np.uint64)  # where each character stands in the first text of each pair
    for place, codes in enumerate(rows):
        places[place // WORD, table + codes] |= np.uint64(1 << place % WORD)
    places.reshape(words, n, n_codes)[:, :, 0] = 0

    up, down = np.full((words, n), ~np.uint64(0)), np.zeros((words, n), np.uint64)
    ends = [np.uint64(WORD - 1)] * (words - 1) + [((a_sizes - 1) % WORD).astype(np.uint64)]  # last row of each block
    heights = [WORD] * (words - 1) + [a_sizes - WORD * (words - 1)]
    bottom = 0  # blocks from here on weren't reached yet
    distance = np.zeros(n, np.int64)  # at the last row of the last block that was
    going_on = np.searchsorted(-b_sizes, -np.arange(len(columns)), side="left")
    for place, (codes, k) in enumerate(zip(columns, going_on.tolist())):
        at = table[:k] + codes[:k]
        top = max(0, place - most) // WORD
        while bottom < min(words, (place + most) // WORD + 1):
            distance += heights[bottom]
            bottom += 1
        rises, falls = _ONE, np.uint64(0)  # from the last column to this one, in the row above the block
        for word in range(min(top, bottom - 1), bottom):
            same, high, low = places[word].take(at), up[word, :k], down[word, :k]
            level = same | low
            same |= falls
            across = (((same & high) + high) ^ high) | same
            right, left = low | ~(across | high), high & across
            end = ends[word] if word < words - 1 else ends[word][:k]
            rises_below, falls_below = right >> end & _ONE, left >> end & _ONE
            right <<= _ONE
            right |= rises
            left <<= _ONE
            left |= falls
            down[word, :k] = right & level
            level |= right
            up[word, :k] = left | ~level
            rises, falls = rises_below, falls_below
        distance[:k] += rises.view(np.int64) - falls.view(np.int64)
    while bottom < words:  # only for pairs that are too far apart
        distance += heights[bottom]
        bottom += 1
    return distance
