"""Vectorised words and hashes over the UTF-8 bytes of whole Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that a step works on at once, so that memory does not follow the length of a text.
CHUNK = 1 << 20
PRIME = 0x9E3779B97F4A7C15 | 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BLANK = np.zeros(256, dtype=bool)
BLANK[[32, 9, 10, 11, 12, 13]] = True


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


UP, DOWN = powers(PRIME, 2 * CHUNK), powers(pow(PRIME, -1, 2**64), 2 * CHUNK)


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The bytes of each text; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    for a, b in zip(ends[:-1], ends[1:]):
        yield data[a:b]


def groups(column: pa.Array) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Neighbouring texts of up to ``CHUNK`` bytes in all, a longer text alone: indexes, bytes."""
    at, held, size = [], [], 0
    for i, text in enumerate(texts(column)):
        if held and size + len(text) > CHUNK:
            yield at, held
            at, held, size = [], [], 0
        at.append(i)
        held.append(text)
        size += len(text) + 1
    if held:
        yield at, held


def mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sums(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Polynomial sums, starts and ends of the words of up to two chunks of bytes."""
    text = LOWER[text]
    inside = np.concatenate(([False], ~BLANK[text], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, end = edges[::2], edges[1::2]
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * UP[: len(text)])))
    return (total[end] - total[first]) * DOWN[first], first, end


def word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the first byte of every word of a text.

    Words lie between ASCII blanks and are equal if they differ only in the case of A to Z. A
    long text is read chunk by chunk; a word that a chunk leaves open goes on in the next one.
    """
    sums, starts, pending = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for at in range(0, len(text), 2 * CHUNK):
        found, first, end = _sums(text[at : at + 2 * CHUNK])
        last = int(end[-1]) if len(end) else 0
        grown = last - int(first[-1]) if last == 2 * CHUNK else 0
        if pending and len(first) and first[0] == 0:
            sums[-1][-1:] += found[:1] * np.array([pow(PRIME, pending, 2**64)], np.uint64)
            if len(first) == 1 and grown:
                grown += pending
            found, first = found[1:], first[1:]
        pending = grown
        if len(found):
            sums.append(found)
            starts.append(first + at)
    return mixed(np.concatenate(sums)), np.concatenate(starts)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for every ``n`` words in a row; of fewer words, one for the whole sequence."""
    if not len(words):
        return words
    n, out = min(n, len(words)), []
    for at in range(0, len(words) - n + 1, CHUNK):
        piece = words[at : at + CHUNK + n - 1]
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(piece * UP[: len(piece)])))
        out.append(mixed((total[n:] - total[:-n]) * DOWN[: len(piece) - n + 1] + np.uint64(n)))
    return np.concatenate(out)


def hashed_words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For neighbouring texts together: the hashes of their words, and where each text's begin.

    The second array has one entry more than there are texts.
    """
    blank = np.array([32], np.uint8)
    for _, held in groups(column):
        ends = np.cumsum([0] + [len(t) + 1 for t in held])
        hashes, first = word_hashes(np.concatenate([x for t in held for x in (t, blank)]))
        yield hashes, np.searchsorted(first, ends)


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for words, cuts in hashed_words(column):
        whole = shingles(words, n) if len(words) >= n else words[:0]
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield np.unique(whole[a : b - n + 1] if b - a >= n else shingles(words[a:b], n))
