"""Words and word shingles of whole text columns as 64-bit hashes.

The functions work on the bytes of an Arrow column with numpy, a few megabytes at a time, so
no Python string is made per word.  Upper-case A-Z count as lower-case.  Equal words have
equal hashes in every process; different words share one with a chance of about 2**-58.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

CHUNK_BYTES = 1 << 21
GOLDEN = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_INVERSE = pow(GOLDEN, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _separators(*ranges: tuple[int, int]) -> np.ndarray:
    """True for each byte that belongs to a word, after lower-casing."""
    inside = np.ones(256, dtype=bool)
    for first, last in ranges:
        inside[first : last + 1] = False
    return inside[_LOWER]


#: Words are what stands between blanks: space and U+0009 to U+000D.
BLANK_SEPARATED = _separators((0x20, 0x20), (0x09, 0x0D))
#: Words are runs of digits, letters a-z and characters beyond ASCII.
LETTERS_AND_DIGITS = _separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))


def schema_with_id(docs: DataFrame, id_col: str, others: str) -> StructType:
    """Schema of a table with the type of ``id_col`` as ``id`` and the columns named in ``others``."""
    return StructType([StructField("id", docs.schema[id_col].dataType), *StructType.fromDDL(others).fields])


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the output."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(GOLDEN))[_LOWER]
_powers = (np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of the hash's base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES)
        tables = []
        for base in (GOLDEN, _INVERSE):
            table = np.full(size, base & _MASK, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tuple(tables)
    return _powers


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return _LOWER[data]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the bounds of its rows in them; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = column.cast(pa.large_string())
    bounds = np.frombuffer(wide.buffers()[1], dtype=np.int64)[wide.offset : wide.offset + len(wide) + 1]
    if not len(wide) or bounds[-1] == bounds[0]:
        return np.empty(0, dtype=np.uint8), np.zeros(len(wide) + 1, dtype=np.int64)
    data = np.frombuffer(wide.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def row_chunks(bounds: np.ndarray, size: int = CHUNK_BYTES):
    """Consecutive row ranges that hold about ``size`` bytes each (one row may hold more)."""
    first, rows = 0, len(bounds) - 1
    while first < rows:
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def word_spans(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; no word crosses a row."""
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    begins[inner] = inside[inner]
    ends[inner - 1] = inside[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes."""
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * power[: len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * inverse[starts])


def word_chunks(column: pa.Array, word_bytes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column's words in consecutive groups of whole rows: the group's first row, the hashes
    of its words in order, and the number of words of each of its rows."""
    data, bounds = text_bytes(column)
    for first, last in row_chunks(bounds):
        part = data[bounds[first] : bounds[last]]
        own = bounds[first : last + 1] - bounds[first]
        starts, ends = word_spans(part, own, word_bytes)
        yield first, span_hashes(part, starts, ends), np.diff(np.searchsorted(starts, own))


def bounds_of(counts: np.ndarray) -> np.ndarray:
    """Row bounds from row lengths."""
    return np.concatenate([np.zeros(1, dtype=np.int64), np.cumsum(counts, dtype=np.int64)])


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; the last ``size - 1`` positions have none."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(GOLDEN) + words[k : k + n]
    return mixed(total + np.uint64(size))


def whole_shingles(counts: np.ndarray, size: int) -> np.ndarray:
    """For each position of :func:`shingle_hashes`, whether its words lie in one row."""
    n = max(0, int(counts.sum()) - size + 1)
    ends = np.repeat(np.cumsum(counts), counts)[:n]
    return np.arange(n) + size <= ends
