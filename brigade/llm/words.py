"""Word and shingle hashes of whole text columns, computed with numpy.

A word is a run of bytes other than ASCII white space (tab to carriage
return, and the space), with A-Z lower-cased.  Hashes are 64 bits wide and a
pure function of the word's bytes, so every task computes the same ones.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

# Odd multipliers with well mixed bits (fractions of square roots).
BASE = 0x9E3779B97F4A7C15
STEP = 0xC2B2AE3D27D4EB4F
PIECE_BYTES = 1 << 20

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0..n-1 modulo 2^64, and their inverses."""
    if len(_powers["up"]) < n:
        size = max(n, PIECE_BYTES + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[name] = np.multiply.accumulate(factors)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a string column; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batch: pa.RecordBatch, text: int, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``size`` bytes of text each."""
    _, offsets = buffers(batch.column(text))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the column, and each row's first word (rows + 1 positions)."""
    data, offsets = buffers(column)
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    hashes, begins = [], []
    at = 0
    while at < len(data):
        stop = min(len(data), at + PIECE_BYTES)
        if stop < len(data):  # end the piece at white space or a row's end; a longer word extends it
            gaps = np.flatnonzero(SPACE[data[at:stop]] | edges[at + 1 : stop + 1])
            while not len(gaps) and stop < len(data):
                stop = min(len(data), stop + PIECE_BYTES)
                gaps = np.flatnonzero(SPACE[data[at:stop]] | edges[at + 1 : stop + 1])
            stop = at + int(gaps[-1]) + 1 if len(gaps) else stop
        piece = data[at:stop]
        solid = ~SPACE[piece]
        first = solid.copy()
        first[1:] &= ~solid[:-1] | edges[at + 1 : stop]
        last = solid.copy()
        last[:-1] &= ~solid[1:] | edges[at + 1 : stop]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = powers(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((LOWER[piece].astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        begins.append(starts + at)
        at = stop
    hashed = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    begun = np.concatenate(begins) if begins else np.zeros(0, np.int64)
    return hashed, np.searchsorted(begun, offsets, "left")


def shingle_sets(column: pa.Array, words: int = 5) -> list[np.ndarray]:
    """Each row's distinct shingle hashes in ascending order.

    A row with fewer than ``words`` words has its whole sequence as the one
    shingle; a row without words has none.
    """
    hashed, rows = word_hashes(column)
    total = max(0, len(hashed) - words + 1)
    rolled = np.zeros(total, np.uint64)
    for k in range(words):
        rolled += hashed[k : k + total] * np.uint64(pow(STEP, k + 1, 1 << 64))
    rolled = mix(rolled)
    out = []
    for start, stop in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if stop - start >= words:
            own = np.sort(rolled[start : stop - words + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif stop > start:
            own = np.zeros(1, np.uint64)
            for k in range(stop - start):
                own += hashed[start + k : start + k + 1] * np.uint64(pow(STEP, k + 1, 1 << 64))
            out.append(mix(own))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` at ``starts``, one after another."""
    before = np.cumsum(sizes) - sizes
    return values[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


def distinct_words(column: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words between single spaces, each place's word, and each row's first place (rows + 1)."""
    words = pc.split_pattern(column.cast(pa.large_string()), " ")
    coded = words.flatten().dictionary_encode()
    sizes = pc.list_value_length(words).to_numpy(zero_copy_only=False)
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.concatenate(([0], np.cumsum(sizes)))
