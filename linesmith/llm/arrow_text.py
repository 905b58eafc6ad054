"""Vectorised text helpers for functions that run on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"


def lower_ascii_and_blank(blank: bytes) -> bytes:
    """A 256-byte table for ``fold``: A-Z to lower case, every byte of ``blank`` to a space."""
    table = bytearray(range(256))
    table[65:91] = bytes(range(97, 123))
    for b in blank:
        table[b] = 32
    return bytes(table)


def texts_of(column: pa.Array | pa.ChunkedArray) -> pa.StringArray:
    """The column as one string array that starts at offset 0; null becomes the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    filled = pc.fill_null(column.cast(pa.string()), "")
    return filled if filled.offset == 0 else pa.concat_arrays([filled, pa.array([], pa.string())])


def fold(texts: pa.StringArray, table: bytes) -> pa.StringArray:
    """Map every byte through ``table``; lengths, and so the offsets, stay the same."""
    _, offsets, data = texts.buffers()
    if data is None:
        return texts
    return pa.StringArray.from_buffers(len(texts), offsets, pa.py_buffer(data.to_pybytes().translate(table)))


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Words between spaces, all texts in one array, and where each text's words start (n + 1 values)."""
    lists = pc.split_pattern(texts, " ")
    flat = lists.flatten()
    full = np.asarray(pc.binary_length(flat)) > 0
    before = np.concatenate([[0], np.cumsum(full)])
    return flat.filter(pa.array(full)), before[np.asarray(lists.offsets)]


def word_hashes(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash per word that is the same in every process; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    own = pd.util.hash_array(np.asarray(coded.dictionary.to_pylist(), dtype=object), categorize=False)
    return own[np.asarray(coded.indices)] if len(own) else np.zeros(0, np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible mix)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def bounded_batches(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece, or its lists of 4-byte numbers, stay near ``max_bytes``.

    One longer text is a piece of its own.
    """
    for batch in batches:
        values = batch.column(column)
        size = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
        size = np.asarray(pc.fill_null(size, 0)).astype(np.int64)
        part, start = np.cumsum(size) // max_bytes, 0
        for end in [*(np.flatnonzero(np.diff(part)) + 1), len(size)]:
            if end > start:
                yield batch.slice(start, end - start)
            start = end
