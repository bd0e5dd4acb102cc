"""Packing token ids into training sequences without padding and without mixing documents.

Each document's ids are cut into pieces whose lengths are powers of two: as many of the largest
length as fit, then one piece for each binary digit of what is left.  Every piece is a sequence
of its own, and sequences of one length form a bucket from which batches are drawn, so no
attention span crosses documents and no position is padding.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_ID = 1
MAX_LENGTH = 2048
LONG_TEXT = 200_000

#: How byte-level vocabularies split text before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoding(tokenizer_json: bytes):
    """A byte-pair encoder with the vocabulary and special tokens of a tokenizer file."""
    import tiktoken

    spec = json.loads(tokenizer_json)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = byte_characters()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode_text(encoding, text: str, special: bool = False) -> np.ndarray:
    """The text's token ids; with ``special``, strings of special tokens have their own ids.

    Long texts are split into words here, since the encoder's own search fails on about a million
    blanks in a row.
    """
    if len(text) < LONG_TEXT:
        return encoding.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
    names = encoding.special_tokens_set if special else set()
    ids: list[int] = []
    for part in re.split("(" + "|".join(map(re.escape, sorted(names))) + ")", text) if names else [text]:
        if part in names:
            ids.append(encoding.encode_single_token(part))
        else:
            for word in regex.finditer(SPLIT_PATTERN, part):
                ids += encoding._encode_single_piece(word[0])
    return np.array(ids, dtype=np.uint32)


def piece_lengths(n: int, max_length: int = MAX_LENGTH) -> list[int]:
    """Powers of two, none above ``max_length``, that add up to ``n``, longest first."""
    rest = n % max_length
    return [max_length] * (n // max_length) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack_documents(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
    max_length: int = MAX_LENGTH, with_ids: bool = True,
) -> DataFrame:
    """One row per piece: the document's id, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset`` and, unless
    ``with_ids`` is false, ``ids``.

    ``tokenizer_file`` is a byte-level tokenizer in JSON form that the driver can read; it is
    sent to the executors (a vocabulary of a few MB).  ``max_length`` must be a power of two.
    A null or empty text gives one piece that holds the end id alone.  Rows with equal or null
    ids are packed each for itself; other columns are ignored.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    with open(tokenizer_file, "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary.value)
        for batch in batches:
            rows: list[tuple] = []
            pieces: list[np.ndarray] = []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encode_text(encoding, text.as_py() or "", special=True), END_ID).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), max_length):
                    piece = ids[start : start + length]
                    rows.append((row, start, length, zlib.crc32(piece.tobytes()), len(ids)))
                    pieces.append(piece)
                    start += length
            table = np.array(rows, dtype=np.int64).reshape(-1, 5)
            columns = [batch.column(0).take(pa.array(table[:, 0])), *(pa.array(table[:, k]) for k in range(1, 5))]
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(table[:, 2])]).astype(np.int32)
                flat = np.concatenate(pieces).astype(np.int32) if pieces else np.empty(0, dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    packed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(pack, schema)
    return packed.select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
        *["ids"] * with_ids,
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences as one Parquet folder per length, to a new folder ``path``."""
    sequences.write.partitionBy("length").parquet(path)
