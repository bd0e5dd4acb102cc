"""Byte-level token ids of whole texts, with each distinct word encoded once in the whole corpus.

Texts are split into words by the vocabulary's pattern.  A block of documents keeps its words'
positions as numbers of the block's own list of distinct words, and only these lists travel.
They are dealt by the words' hashes into buckets, so all copies of a word meet in one task, which
encodes it once.  Its ids are joined back to the lists, and the documents are put together by
position.  A word as common as "the" travels once per block of documents, not per occurrence.
"""

from __future__ import annotations

import base64
import pickle
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from cinemill.llm.packing import SPLIT_PATTERN
from cinemill.llm.words import bounds_of, row_chunks
from cinemill.session import SavedTables

#: Characters of text whose words share a list.
BLOCK_CHARACTERS = 1 << 23
#: Words, counted once per block, that share a bucket; a task holds the ids of one bucket's words.
BUCKET_WORDS = 1 << 18
#: Token ids that are decoded at once.
DECODED_IDS = 1 << 19


def read_ranks(path: str) -> dict[bytes, int]:
    """The token bytes and ids of a vocabulary file with one base64 token and its id per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(i) for token, i in map(bytes.split, f)}


class _Numbers(dict):
    """Numbers distinct keys in the order in which they are asked for."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 to 2**32 - 1 as compressed bytes: first the low byte of each, and so on."""
    return zstandard.compress(np.asarray(numbers, dtype="<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def unpacked(cell: bytes) -> np.ndarray:
    """The numbers that :func:`packed` was given."""
    return np.frombuffer(zstandard.decompress(cell), dtype=np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0]


def one_list(values: pa.Array) -> pa.ListArray:
    """An Arrow column of one row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def numbered_words(docs: DataFrame, id_col: str, text_col: str, pattern: str) -> DataFrame:
    """One row per block of documents: their ``ids``, the number of words of each in ``counts``,
    the ``n_words`` distinct ``words`` of the block, most frequent first, and in ``places`` the
    number of the word at each position; the last two are packed."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(pattern).findall
        ids, numbers, places, size = [], _Numbers(), [], 0

        def block() -> pa.RecordBatch:
            flat = np.concatenate(places)
            order = np.argsort(-np.bincount(flat, minlength=len(numbers)), kind="stable")
            rank = np.empty(len(order), dtype=np.uint32)
            rank[order] = np.arange(len(order))
            words = list(numbers)
            return pa.RecordBatch.from_pydict({
                "ids": one_list(pa.concat_arrays(ids)), "counts": one_list(pa.array([len(p) for p in places], pa.int32())),
                "n_words": [len(numbers)], "words": [zstandard.compress(pickle.dumps([words[i] for i in order]))],
                "places": [packed(rank[flat])],
            })

        for batch in batches:
            first = 0
            for row, text in enumerate(batch.column(1), 1):
                text = text.as_py() or ""
                places.append(np.fromiter(map(numbers.__getitem__, find(text)), dtype=np.int32))
                size += len(text)
                if size >= BLOCK_CHARACTERS or row == len(batch):
                    ids.append(batch.column(0).slice(first, row - first))
                    first = row
                if size >= BLOCK_CHARACTERS:
                    yield block()
                    ids, numbers, places, size = [], _Numbers(), [], 0
        if places:
            yield block()

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        split, f"ids array<{kind}>, counts array<int>, n_words long, words binary, places binary"
    )


def encode_texts(
    docs: DataFrame, ranks: dict[bytes, int], tables: SavedTables, id_col: str = "doc_id", text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """``id_col`` and the token ids of its text in ``ids``, as little-endian 32-bit integers; one
    row per row of ``docs``.

    ``ranks`` is a byte-level vocabulary, as :func:`read_ranks` returns; it is sent to the
    executors (a few MB).  The strings of special tokens count as plain text.  A null or empty
    text has no ids.  Rows with equal or null ids are encoded each for itself; other columns are
    ignored.  The result reads a table in ``tables``, so save it before those are removed.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, cell in zip(*(c.to_pylist() for c in batch.columns)):
                words = pickle.loads(zstandard.decompress(cell))
                bucket = np.fromiter((zlib.crc32(w.encode()) % buckets for w in words), dtype=np.int64)
                order = np.argsort(bucket, kind="stable")
                names, starts = np.unique(bucket[order], return_index=True)
                for name, numbers in zip(names, np.split(order, starts[1:])):
                    yield pa.RecordBatch.from_pydict({
                        "home": [block], "bucket": [name], "steps": [packed(np.diff(numbers, prepend=0))],
                        "words": [zstandard.compress(pickle.dumps([words[i] for i in numbers]))],
                    })

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        # The method for one word copes with words of any length; the public one splits again.
        ids_of = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=vocabulary.value, special_tokens={})._encode_single_piece
        at, known = None, {}
        for batch in batches:
            for home, bucket, steps, cell in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != at:
                    at, known = bucket, {}
                ids = []
                for word in pickle.loads(zstandard.decompress(cell)):
                    if word not in known:
                        known[word] = ids_of(word)
                    ids.append(known[word])
                yield pa.RecordBatch.from_pydict({
                    "home": [home], "steps": [steps], "lengths": [packed(np.fromiter(map(len, ids), dtype="<u4"))],
                    "ids": [packed(np.fromiter(chain.from_iterable(ids), dtype="<u4"))],
                })

    def assemble(blocks: pa.Table, words: pa.Table) -> pa.Table:
        block, words = blocks.to_pylist()[0], words.to_pylist()
        ids = pa.array([], pa.large_binary())
        if words:
            numbers = np.concatenate([np.cumsum(unpacked(w["steps"])) for w in words])
            ends = np.cumsum([0, *np.concatenate([unpacked(w["lengths"]) for w in words])])
            flat = pa.py_buffer(np.concatenate([unpacked(w["ids"]) for w in words]).tobytes())
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(numbers), [None, pa.py_buffer((4 * ends).tobytes()), flat])
            ids = ids.take(pa.array(np.argsort(numbers))).take(pa.array(unpacked(block["places"])))
        return pa.table({"id": blocks["ids"][0].values, "ids": regrouped(ids, np.cumsum([0, *block["counts"]]))})

    blocks = tables.save(numbered_words(docs, id_col, text_col, pattern).withColumn("block", F.monotonically_increasing_id()), key="block")
    buckets = -(-(blocks.agg(F.sum("n_words")).first()[0] or 1) // BUCKET_WORDS)
    found = (
        blocks.select("block", "words").mapInArrow(deal, "home long, bucket long, steps binary, words binary")
        .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(encode, "home long, steps binary, lengths binary, ids binary")
    )
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        blocks.select("block", "ids", "counts", "places").groupBy("block").cogroup(found.groupBy("home"))
        .applyInArrow(assemble, f"id {kind}, ids binary").withColumnRenamed("id", id_col)
    )


def regrouped(parts: pa.LargeBinaryArray, ends: np.ndarray) -> pa.Array:
    """Joins consecutive byte strings: row i of the result is those from ends[i] to ends[i + 1]."""
    if not len(parts):
        return pa.array([b""] * (len(ends) - 1), pa.binary())
    bounds = np.frombuffer(parts.buffers()[1], dtype=np.int64)[ends]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(bounds.tobytes()), parts.buffers()[2]]
    ).cast(pa.binary())


def token_table(ranks: dict[bytes, int]) -> list[bytes | None]:
    """The bytes of each token id."""
    table = [None] * (max(ranks.values(), default=-1) + 1)
    for token, i in ranks.items():
        table[i] = token
    return table


def decode_ids(encoded: DataFrame, tables: dict[str, list[bytes | None]], ids_col: str = "ids") -> DataFrame:
    """``encoded`` without ``ids_col`` but, for each entry of ``tables``, with a column of that name
    in which every token id is replaced by its bytes in the entry's table.

    With :func:`token_table` that is the text which the ids encode.  The tables have the size of
    the vocabulary and are sent to the executors.  The ids are little-endian 32-bit integers, as
    :func:`encode_texts` returns them.  Null counts as no ids; an id that a table lacks ends the
    job with an error.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(list(tables.values()))
    others = [c for c in encoded.columns if c != ids_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookups = [pa.array(table, pa.large_binary()) for table in shared.value]
        for whole in batches:
            size = pc.fill_null(pc.binary_length(whole.column(len(others))), 0).to_numpy(zero_copy_only=False)
            for first, last in row_chunks(bounds_of(size), 4 * DECODED_IDS):
                batch = whole.slice(first, last - first)
                cells = [x or b"" for x in batch.column(len(others)).to_pylist()]
                ids, ends = np.frombuffer(b"".join(cells), dtype="<i4"), bounds_of(size[first:last]) // 4
                found = [lookup.take(pa.array(ids)) for lookup in lookups]
                if any(tokens.null_count for tokens in found):
                    raise ValueError("a token id is not in the vocabulary")
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(regrouped(tokens, ends) for tokens in found)], names=[*others, *tables])

    schema = StructType([*(encoded.schema[c] for c in others), *(StructField(name, BinaryType()) for name in tables)])
    return encoded.select(*others, ids_col).mapInArrow(decode, schema)
