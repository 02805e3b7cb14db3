"""Words of Arrow text columns as NumPy arrays, hashed many at a time.

A word is a run of bytes other than space and the controls 9 to 13. Texts are
cut into pieces of a few megabytes at word ends, so memory follows the piece
size and one very long text costs no more at a time than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
_COEFFICIENTS = 1 << 16
ODD_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (an invertible mixer)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_PLACE = mix(np.arange(1, _COEFFICIENTS + 1, dtype=np.uint64)) | np.uint64(1)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the start of each text in them.

    A null text is empty. There is one more start than texts."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8), bounds


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_bounds(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``; no word runs over one of ``cuts``."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~is_space(data)
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    joined = cuts[inside[cuts] & inside[cuts + 1]]
    starts[joined] = True
    ends[joined] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes and length."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(first[-1] + lengths[-1]) - np.repeat(first, lengths)
    letters = data[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    sums = np.add.reduceat(letters * _PLACE[place % _COEFFICIENTS], first)
    return mix(sums + lengths.astype(np.uint64) * ODD_BASE)


def pieces(data: np.ndarray, bounds: np.ndarray, limit: int = PIECE_BYTES) -> Iterator[tuple[int, int, int, int]]:
    """Runs of texts (first, last + 1, byte start, byte end) of about ``limit`` bytes.

    A longer text comes alone, in several runs that end at white space."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1
        if last > first:
            last = min(last, n)
            yield first, last, int(bounds[first]), int(bounds[last])
            first = last
            continue
        at, end = int(bounds[first]), int(bounds[first + 1])
        while at < end:
            cut = min(at + limit, end)
            while cut < end:
                spaces = np.flatnonzero(is_space(data[cut: min(cut + limit, end)]))
                if len(spaces):
                    cut += int(spaces[0])
                    break
                cut = min(cut + limit, end)
            yield first, first + 1, at, cut
            at = cut
        first += 1


def hashed_texts(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of texts as (first text, words before each text, word hashes).

    ``counts`` has one entry more than the group has texts; the words of text
    ``first + i`` are ``hashes[counts[i]:counts[i + 1]]``. A text is never
    split between groups. ``lower`` folds A-Z before hashing.
    """
    data, bounds = text_bytes(texts)
    held: list[np.ndarray] = []
    for first, last, at, end in pieces(data, bounds):
        part = data[at:end]
        if lower:
            part = np.where((part >= 65) & (part <= 90), part + np.uint8(32), part)
        inner = bounds[first: last + 1] - at
        starts, ends = word_bounds(part, inner)
        hashes = hash_words(part, starts, ends)
        if last == first + 1 and (end < bounds[last] or held):
            held.append(hashes)
            if end < bounds[last]:
                continue
            hashes, held = np.concatenate(held), []
            yield first, np.array([0, len(hashes)]), hashes
            continue
        yield first, np.searchsorted(starts, inner), hashes


def roll(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rabin-Karp hash of each run of ``length`` values, by doubling.

    The hash of a run is the polynomial sum in :data:`ODD_BASE` modulo 2**64;
    two runs of lengths a and b join as ``left * base**b + right``."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, total_length = None, 0
    part, part_length, power, rest = hashes, 1, int(ODD_BASE), length
    while rest:
        if rest & 1:
            if total is None:
                total, total_length = part, part_length
            else:
                tail = part[total_length:]
                total = total[: len(tail)] * np.uint64(power) + tail
                total_length += part_length
        rest >>= 1
        if rest:
            part = part[:-part_length] * np.uint64(power) + part[part_length:]
            part_length *= 2
            power = power * power % (1 << 64)
    return total[:n]


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values, by doubling."""
    n, span = len(values) - width + 1, 1
    if n <= 0:
        return values[:0]
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span: width - span + n])
