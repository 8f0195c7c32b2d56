"""Simple-8b: several small numbers in each 64-bit word.

The first four bits of a word select how many numbers it holds and how wide they
are; the other sixty hold them, the first in the lowest bits. A number of more
than sixty bits is an escape: its word holds a place in a list of raw numbers
that follows the words.
"""

from __future__ import annotations

import numpy as np

#: Numbers in a word and bits of each, by selector; selector 0 is unused.
SELECTORS = {1: (60, 1), 2: (30, 2), 3: (20, 3), 4: (15, 4), 5: (12, 5), 6: (10, 6), 7: (8, 7), 8: (7, 8), 9: (6, 10), 10: (5, 12), 11: (4, 15), 12: (3, 20), 13: (2, 30), 14: (1, 60)}
ESCAPE = 15


def encode(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and raw numbers for some unsigned numbers."""
    n = len(numbers)
    padded = np.concatenate((numbers.astype(np.uint64), np.zeros(60, dtype=np.uint64)))
    numbers = padded[:n]
    step, selector = np.ones(n, dtype=np.uint8), np.full(n, ESCAPE, dtype=np.uint8)
    for code, (count, bits) in reversed(SELECTORS.items()):
        # Whether the next ``count`` numbers are narrow enough, by doubling; after the last one, places stay empty.
        fits, span = padded < 1 << bits, 1
        while span < count:
            more = min(span, count - span)
            fits, span = fits[:-more] & fits[more:], span + more
        np.copyto(step, count, where=fits[:n])
        np.copyto(selector, code, where=fits[:n])
    steps, starts, at = step.tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, dtype=np.int64)
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for code in np.unique(chosen).tolist():
        of = chosen == code
        if code == ESCAPE:
            raw = numbers[starts[of]]
            words[of] |= np.arange(len(raw), dtype=np.uint64)
        else:
            count, bits = SELECTORS[code]
            for k in range(count):
                words[of] |= padded[starts[of] + k] << np.uint64(k * bits)
    return words, raw if ESCAPE in chosen else np.zeros(0, dtype=np.uint64)


def decode(words: np.ndarray, raw: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers that ``encode`` packed."""
    codes = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([0] + [SELECTORS[c][0] for c in range(1, 15)] + [1])[codes]
    ends = np.cumsum(counts)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint64)
    payload = words & np.uint64((1 << 60) - 1)
    for code in np.unique(codes).tolist():
        of = codes == code
        first = (ends - counts)[of]
        if code == ESCAPE:
            out[first] = raw[payload[of].astype(np.int64)]
            continue
        count, bits = SELECTORS[code]
        for k in range(count):
            out[first + k] = payload[of] >> np.uint64(k * bits) & np.uint64((1 << bits) - 1)
    return out[:n]
