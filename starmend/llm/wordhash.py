"""Word hashes of many texts at once, computed with numpy on their UTF-8 bytes."""

from __future__ import annotations

import numpy as np

CHUNK = 1 << 20
_random = np.random.default_rng(20_240_607)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP = 0x9E3779B97F4A7C15
STEP_INVERSE = pow(STEP, -1, 1 << 64)

# Bytes that part words become spaces. WHITE_SPACE leaves words as they are; LETTERS keeps letters and digits,
# with A-Z in lower case, and all bytes of characters beyond ASCII.
WHITE_SPACE = bytes(32 if 9 <= b <= 13 else b for b in range(256))
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))

_powers: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    if len(_powers.get(base, ())) < size:
        steps = np.full(max(size, CHUNK + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:size]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def word_hashes(texts: list[str], to_words: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word, text after text, and each text's place: text i has words starts[i]:starts[i+1].

    A word's hash depends on its bytes alone. ``to_words`` maps each byte to
    itself, another byte or a space.
    """
    encoded = [t.encode("utf-8", "replace") for t in texts]
    joined = b"\n".join(encoded).translate(to_words)
    found, places, begin = [], [], 0
    while begin < len(joined):
        end = begin + CHUNK
        if end < len(joined):  # cut between words; a longer word stays whole
            cut = joined.rfind(b" ", begin, end)
            end = cut if cut >= begin else joined.find(b" ", end)
            end = len(joined) if end < 0 else end + 1
        part = np.frombuffer(joined, np.uint8, min(end, len(joined)) - begin, begin)
        ink = np.zeros(len(part) + 2, np.int8)
        ink[1:-1] = part != 32
        edges = np.flatnonzero(np.diff(ink))
        first, last = edges[::2], edges[1::2]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[part] * powers(STEP, len(part)), out=total[1:])
        found.append(mix((total[last] - total[first]) * powers(STEP_INVERSE, len(part) + 1)[first]))
        places.append(first + begin)
        begin = end
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    offsets = np.cumsum([0, *(len(t) + 1 for t in encoded)])
    return np.concatenate(found), np.searchsorted(np.concatenate(places), offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words, by its first word; runs may cross from one text to the next."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(STEP, len(words)), out=total[1:])
    return mix((total[length:] - total[:-length]) * powers(STEP_INVERSE, len(words) + 1)[: len(words) - length + 1])
