"""Word spans and word hashes of UTF-8 text, computed on whole byte arrays.

Words are maximal runs of bytes that are not separators.  Separators are ASCII,
and UTF-8 never uses ASCII bytes inside a longer character, so byte positions
give the same words as character positions.  Work per text is a handful of numpy
passes, whatever the number of words.
"""

from __future__ import annotations

import numpy as np

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK = 1 << 16

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# Every ASCII byte that is neither a digit nor a letter.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[:128] = True
NOT_ALPHANUMERIC[0x30:0x3A] = False
NOT_ALPHANUMERIC[0x41:0x5B] = False
NOT_ALPHANUMERIC[0x61:0x7B] = False


def _powers(base: int) -> np.ndarray:
    steps = np.full(_BLOCK, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS, _INVERSES = _powers(_BASE), _powers(_BASE_INVERSE)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def encode(text: str | None) -> bytes:
    """UTF-8 bytes of a text; null counts as empty, lone surrogates are kept."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def word_spans(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the words of a byte array."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, equal for equal spans anywhere.

    Sums byte values times powers of a base up to each edge, takes differences
    and divides by the power at the span's start.  The powers restart for each
    block of the array, so that their table stays small; a span that crosses
    blocks adds its parts.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    blocks = -(-len(data) // _BLOCK)
    totals = np.zeros(len(data) + 1, np.uint64)
    scale = 1
    scales, inverse_scales, inverse = [], [], 1
    step, inverse_step = pow(_BASE, _BLOCK, 1 << 64), pow(_BASE_INVERSE, _BLOCK, 1 << 64)
    for block in range(blocks + 1):
        scales.append(scale)
        inverse_scales.append(inverse)
        scale, inverse = scale * step & _MASK, inverse * inverse_step & _MASK
    for block in range(blocks):
        part = data[block * _BLOCK : (block + 1) * _BLOCK]
        totals[block * _BLOCK + 1 : block * _BLOCK + 1 + len(part)] = _BYTE_VALUES[part] * _POWERS[: len(part)] * np.uint64(scales[block])
    np.add.accumulate(totals, out=totals)
    shift = _INVERSES[starts % _BLOCK] * np.array(inverse_scales, np.uint64)[starts // _BLOCK]
    return mix((totals[ends] - totals[starts]) * shift + (ends - starts).astype(np.uint64))


def word_hashes(data: bytes, separators: np.ndarray) -> np.ndarray:
    """Hashes of the words of a text, in order."""
    array = np.frombuffer(data, np.uint8)
    return span_hashes(array, *word_spans(array, separators))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of each run of `width` consecutive words; a shorter text is one window."""
    if not len(words):
        return words
    width = min(width, len(words))
    windows = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        windows = mix(windows + words[offset : offset + len(windows)])
    return windows
