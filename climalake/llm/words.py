"""Word hashes and shingle hashes of texts, for code that runs inside tasks.

A word is a run of characters other than the space and the five control
characters from tab to carriage return.  Hashes are 64-bit and the same in
every process; whole texts are hashed with array operations.
"""

import numpy as np

# Odd 64-bit multipliers of the hash mix (the golden ratio and two splitmix constants).
GOLDEN, MIX_A, MIX_B = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Each 64-bit value scrambled; another seed gives an unrelated scrambling."""
    x = values.astype(np.uint64) + np.uint64(seed * int(GOLDEN) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * MIX_A
    x = (x ^ (x >> np.uint64(27))) * MIX_B
    return x ^ (x >> np.uint64(31))


IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
# Keeps the first 0 to 8 bytes of a little-endian 64-bit number.
FIRST_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def word_edges(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where the words of UTF-8 text begin and where they end."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IN_WORD[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def count_words(text: str | None) -> int:
    return len(word_edges(text.encode("utf-8", "replace"))[0]) if text else 0


def word_hashes(text: str | None, fold_case: bool = True) -> np.ndarray:
    """One hash per word, in text order; A-Z count as a-z unless ``fold_case`` is off.

    A null, empty or blank text has no words.  Words are read eight bytes at a
    time, all words of the text together.
    """
    data = (text or "").encode("utf-8", "replace")
    data = data.lower() if fold_case else data
    at, ends = word_edges(data)
    eights = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    out = mix(ends - at)
    todo = np.arange(len(at))
    while len(todo):
        left = ends[todo] - at[todo]
        out[todo] = mix(out[todo] * GOLDEN + (eights[at[todo]] & FIRST_BYTES[np.minimum(left, 8)]))
        at[todo] += 8
        todo = todo[left > 8]
    return out


def word_endings(text: str | None) -> np.ndarray:
    """The last two bytes of every word as one number; A-Z count as a-z."""
    data = (text or "").encode("utf-8", "replace").lower()
    starts, ends = word_edges(data)
    letters = np.frombuffer(data, np.uint8).astype(np.int64)
    return letters[ends - 1] + 256 * np.where(ends - starts > 1, letters[ends - 2], 0) if len(ends) else ends


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` words; a shorter text is one run, an empty one none."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    out = mix(hashes[:count], width)
    for k in range(1, width):
        out = mix(out * GOLDEN + hashes[k : count + k])
    return out
