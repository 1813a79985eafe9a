"""Word hashing over whole batches of texts, shared by the text operators.

Words are runs of bytes other than ASCII white space. Hashing runs in
numpy over pieces of bounded size, so one very long text needs no more
memory than many short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 20  # bytes of text hashed at once
SLICE = 4 << 20  # bytes of text that one step of a task holds in numpy form

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_powers = np.cumprod(np.full(1 << 12, _STEP, np.uint64))

# Bytes of a lower-cased UTF-8 text that belong to words; all other bytes separate them.
_LETTERS = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else 32 for b in range(256))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unmix(x: np.ndarray) -> np.ndarray:
    """The values that ``mix`` has spread."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x = x * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def normalised(text: str | None) -> bytes:
    """Lower-case letters and digits of ``text``; anything else in ASCII becomes a blank."""
    return only_words((text or "").lower().encode("utf-8", "replace"))


def only_words(lower: bytes) -> bytes:
    """A lower-case text with a blank for every ASCII byte but letters and digits."""
    return lower.translate(_LETTERS)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word; return the hashes and the word offsets of the texts.

    Text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``.
    """
    return placed_words(texts)[:2]


def placed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and offsets as in ``word_hashes``, and the words' first bytes in the texts joined by one byte."""
    global _powers
    joined = b"\n".join(texts) + b"\n"
    raw = np.frombuffer(joined, np.uint8)
    hashes, first_bytes, at, size = [], [], 0, PIECE
    while at < len(raw):
        blank = _SPACE[raw[at:at + size]]
        spaces = np.flatnonzero(blank)
        if not len(spaces):  # a word longer than the piece
            size *= 2
            continue
        begins = np.concatenate([[0], spaces[:-1] + 1])
        lengths = spaces - begins
        begins, lengths = begins[lengths > 0], lengths[lengths > 0]
        if len(begins):
            if lengths.max() > len(_powers):
                _powers = np.cumprod(np.full(int(lengths.max()), _STEP, np.uint64))
            letters = np.flatnonzero(~blank[:spaces[-1]])
            values = raw[at:][letters].astype(np.uint64) + np.uint64(1)
            values *= _powers[letters - np.repeat(begins, lengths)]
            firsts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            hashes.append(mix(np.add.reduceat(values, firsts)))
            first_bytes.append(begins + at)
        at, size = at + int(spaces[-1]) + 1, PIECE
    bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)])
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64), np.empty(0, np.int64)
    places = np.concatenate(first_bytes)
    return np.concatenate(hashes), np.searchsorted(places, bounds), places


def window_hashes(hashes: np.ndarray, size: int, factor: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Hash of the ``size`` consecutive values that start at each position."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, by = hashes[:n].copy(), np.uint64(factor)
    for k in range(1, size):
        total *= by
        total += hashes[k:n + k]
    return mix(total)


def inside(offsets: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` windows of ``size`` words lie in one text."""
    ok = np.ones(n, bool)
    for end in np.unique(offsets[1:-1]):
        ok[max(0, end - size + 1):end] = False
    return ok


def slices(batch: pa.RecordBatch | pa.Table, column: str = "text", most: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each."""
    sizes = np.fromiter((len(x) if x else 0 for x in batch.column(column).to_pylist()), np.int64, batch.num_rows)
    part = np.cumsum(sizes) // most
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
        if b > a:
            yield batch.slice(a, b - a)
