"""Word and shingle hashes of whole batches of texts, computed on their UTF-8 bytes.

A batch of texts is one byte array with document borders.  Words are found
with a 256-entry byte table, and every word's 64-bit hash comes from one
running polynomial over the array, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multipliers of the byte polynomial and of the word polynomial.
BYTE_STEP = np.uint64(0xD6E8FEB86659FD93)
WORD_STEP = np.uint64(0x9FB21C651E98DF25)
_BYTE_STEP_INVERSE = np.uint64(pow(int(BYTE_STEP), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

#: Texts are handled in chunks of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 1 << 21


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table telling for each byte whether it lies in one of the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Everything but ASCII white space.
NOT_SPACE = ~byte_set((0x09, 0x0D), (0x20, 0x20))
#: ASCII letters and every byte of a character beyond ASCII.
LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def _folded(table: np.ndarray) -> np.ndarray:
    folded = table.copy()
    folded[0x41:0x5B] = table[0x61:0x7B]
    return folded


BYTE_VALUES_FOLDED = _folded(_BYTE_VALUES)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value's information over all its bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power_table(step: np.uint64, length: int) -> np.ndarray:
    table = _powers.get(int(step))
    if table is None or len(table) < length:
        size = max(length, CHUNK_BYTES + 1)
        table = np.full(size, step, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if length <= CHUNK_BYTES + 1:
            _powers[int(step)] = table
    return table[:length]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's start in them; a null counts as empty."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each part holds about ``size`` bytes of text, and one text at least."""
    if not batch.num_rows:
        return
    _, offsets = text_buffers(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of ``inside`` bytes, and each text's first word."""
    member = inside[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    before = np.concatenate(([False], member[:-1])) & ~border[:-1] if len(data) else member
    after = np.concatenate((member[1:], [False])) & ~border[1:] if len(data) else member
    starts = np.flatnonzero(member & ~before)
    ends = np.flatnonzero(member & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte span; A-Z count as a-z when ``fold_case`` is set."""
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    values = BYTE_VALUES_FOLDED if fold_case else _BYTE_VALUES
    np.cumsum(values[data] * _power_table(BYTE_STEP, len(data)), out=running[1:])
    return mix((running[ends] - running[starts]) * _power_table(_BYTE_STEP_INVERSE, len(data) + 1)[starts])


def gram_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each position on, as far as the array goes."""
    count = max(0, len(words) - width + 1)
    total = np.zeros(count, dtype=np.uint64)
    factor = np.uint64(1)
    with np.errstate(over="ignore"):
        for shift in range(width):
            total += words[shift:shift + count] * factor
            factor = factor * WORD_STEP
    return mix(total)


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct ``width``-word shingles of each text.

    Words are runs without ASCII white space, with A-Z as a-z.  A text of
    fewer words has one shingle of all its words; one without words has none.
    """
    data, offsets = text_buffers(column)
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    words = span_hashes(data, starts, ends)
    grams = gram_hashes(words, width)
    sets = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= width:
            sets.append(np.unique(grams[begin:end - width + 1]))
        elif end > begin:
            sets.append(mix(gram_hashes(words[begin:end], end - begin) + np.uint64(end - begin)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
