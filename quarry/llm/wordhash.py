"""64-bit hashes of words and word runs, computed with numpy over the bytes of an Arrow column.

Words are maximal runs of characters other than space, tab, newline, vertical tab, form feed and
carriage return. Those are single bytes in UTF-8, so the text is never decoded. Equal words have
equal hashes on every machine, in every session.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_CODES = np.random.Generator(np.random.PCG64(20_011)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1), base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        if n <= PIECE_BYTES + 1:
            _POWERS[base] = known
    return known[:n]


def run_sums(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``codes[start:end]`` for each pair, equal for equal contents."""
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _powers(_BASE, len(codes)), out=total[1:])
    return (total[ends] - total[starts]) * _powers(_BASE_INVERSE, len(codes) + 1)[starts]


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset at which each text begins; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes (one longer text stays whole)."""
    _, offsets = byte_view(batch.column(column))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def _pieces(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about PIECE_BYTES that end after a separator, so that no word is cut."""
    at = 0
    while at < len(data):
        end = at + PIECE_BYTES
        while end < len(data) and not (gaps := np.flatnonzero(_SPACE[data[end - 1:end + PIECE_BYTES]])).size:
            end += PIECE_BYTES
        end = len(data) if end >= len(data) else end + int(gaps[0])
        yield at, end
        at = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; a text's end also ends its last word."""
    filled = ~_SPACE[data]
    begins, ends = filled.copy(), filled.copy()
    begins[1:] &= ~filled[:-1]
    ends[:-1] &= ~filled[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] |= filled[edges]
    ends[edges - 1] |= filled[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a string column, and where each text's words begin (one entry more than texts).

    ``lower`` maps A-Z to a-z first. Null and empty texts have no words.
    """
    data, offsets = byte_view(texts)
    hashes, firsts = [], []
    for at, end in _pieces(data):
        inner = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end, side="right")] - at
        piece = data[at:end]
        starts, ends = word_spans(piece, inner)
        hashes.append(mix(run_sums(_BYTE_CODES[_LOWER[piece] if lower else piece], starts, ends)))
        firsts.append(starts + at)
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), offsets)


def window_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` consecutive words of one text, and the position of its first word."""
    lengths = np.diff(bounds)
    last = np.repeat(bounds[1:], lengths) - size
    starts = np.flatnonzero(np.arange(len(words)) <= last)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts
    if size <= 8:
        out = words[starts].copy()
        for k in range(1, size):
            out = mix(out) + words[starts + k]
        return mix(out), starts
    return mix(run_sums(words, starts, starts + size)), starts
