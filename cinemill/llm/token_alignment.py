"""How the tokens of two vocabularies line up over whole texts, and how settled each match is.

Both vocabularies cut the same bytes into tokens.  All tokens of a batch are sorted by first byte,
and the running maximum of their ends shows where a group of overlapping tokens is over: there
both vocabularies have a border.  Overlapping tokens are paired inside their group, and pairs whose
bytes end together are links.

How often a pair of ids is linked is counted over the whole corpus.  A block of documents numbers
its distinct pairs, and only those travel, so the commonest pair takes one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from cinemill.llm.byte_encoding import one_list, packed, regrouped, unpacked
from cinemill.llm.packing import byte_characters, encode_text, load_encoding
from cinemill.llm.words import schema_with_id
from cinemill.session import SavedTables

#: Characters of text that are aligned at once, and links whose pairs are numbered together.
CHUNK_CHARACTERS = 1 << 19
BLOCK_LINKS = 1 << 21


class Tokens(NamedTuple):
    """The tokens of several texts: their ids, and how many each text has."""

    ids: np.ndarray
    counts: np.ndarray

    def of(self, texts: np.ndarray) -> Tokens:
        """Only the tokens of the texts for which ``texts`` is true."""
        return Tokens(self.ids[np.repeat(texts, self.counts)], self.counts * texts)


def _tokens(rows: list) -> Tokens:
    return Tokens(np.concatenate([np.empty(0, np.int64), *rows]).astype(np.int64), np.array([len(r) for r in rows], dtype=np.int64))


def piece_bytes(pieces) -> list[bytes]:
    """The bytes of each piece of a sentence-piece model: U+2581 is a space, <0xHH> the byte HH."""
    return [
        bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())
    ]


def same_bytes(tokens: Tokens, table: pa.Array, texts: list[bytes]) -> np.ndarray:
    """For each text, whether its tokens' bytes joined are the text."""
    joined = regrouped(table.take(pa.array(tokens.ids)), np.cumsum([0, *tokens.counts]))
    return np.array([cell == text for cell, text in zip(joined.to_pylist(), texts)], dtype=bool)


def overlap_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the overlap group of each token of two cuts of the same bytes."""
    ends = np.concatenate([a_ends, b_ends])
    starts = np.concatenate([[0], a_ends[:-1], [0], b_ends[:-1]]) if len(ends) else ends
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    group = np.empty(len(ends), dtype=np.int64)
    group[order] = np.cumsum(np.concatenate([[False], starts[order][1:] >= reach[:-1]])) if len(ends) else 0
    return group[: len(a_ends)], group[len(a_ends) :]


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens of two cuts of the same bytes that share a byte."""
    first = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]])[: len(a_ends)], side="right")
    n = np.searchsorted(b_ends, a_ends, side="left") + 1 - first
    a = np.repeat(np.arange(len(a_ends)), n)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + first[a]


def align_tokens(
    docs: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document: ``id_col``, the numbers of tokens ``n_a`` and ``n_b``, of groups
    ``n_groups``, the ``groups`` as text, and the ``links``.

    ``byte_vocabulary`` (A, a byte-level tokenizer in JSON form) encodes a space and the text,
    ``piece_model`` (B, a sentence-piece model, which adds the space itself) the text.  Both files are
    read by the driver and sent to the executors (a few MB).  Strings of special tokens are plain
    text.  In ``groups``, written like ``5,6|7;8|9,10``, each group has its ids of A, then of B.
    ``links`` are little-endian 64-bit integers, the id of A times 2**32 plus that of B.

    Null and empty texts have no tokens, nor have texts that one of the vocabularies cannot give
    back byte for byte.  Rows with equal or null ids count each for itself; other columns are ignored.
    """
    with open(byte_vocabulary, "rb") as a, open(piece_model, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        encoding, pieces = load_encoding(files.value[0]), sentencepiece.SentencePieceProcessor(model_proto=files.value[1])
        a_table = pa.array([encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)], pa.large_binary())
        b_table = pa.array(piece_bytes(pieces), pa.large_binary())
        a_size, b_size = (np.diff(np.frombuffer(t.buffers()[1], dtype=np.int64)) for t in (a_table, b_table))
        # Each id as text, with each mark that may follow it.
        numerals = pa.array([b"%d%s" % (i, mark) for i in range(max(len(a_table), len(b_table))) for mark in MARKS], pa.large_binary())

        def rows(ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
            wanted = [b" " + t.encode() for t in texts]
            a = _tokens([encode_text(encoding, " " + t) if t else [] for t in texts])
            b = _tokens(pieces.encode(texts, num_threads=1))
            whole = np.array([bool(t) for t in texts]) & same_bytes(a, a_table, wanted) & same_bytes(b, b_table, wanted)
            a, b = a.of(whole), b.of(whole)
            a_ends, b_ends = np.cumsum(a_size[a.ids]), np.cumsum(b_size[b.ids])
            a_group, b_group = overlap_groups(a_ends, b_ends)
            a_row = np.repeat(np.arange(len(texts)), a.counts)

            # In writing, the ids of a group's A tokens stand before those of its B tokens.
            n = int(a_group[-1]) + 1 if len(a_group) else 0
            a_in, b_in = np.bincount(a_group, minlength=n), np.bincount(b_group, minlength=n)
            a_last, b_last = np.cumsum(a_in) - 1, np.cumsum(b_in) - 1
            a_mark, b_mark = np.zeros(len(a.ids), dtype=np.int64), np.zeros(len(b.ids), dtype=np.int64)
            a_mark[a_last], b_mark[b_last] = 1, 2
            b_mark[np.cumsum(b.counts)[b.counts > 0] - 1] = 3
            order = np.empty(len(a.ids) + len(b.ids), dtype=np.int64)
            order[np.arange(len(a.ids)) + (np.cumsum(b_in) - b_in)[a_group]] = len(MARKS) * a.ids + a_mark
            order[np.arange(len(b.ids)) + np.cumsum(a_in)[b_group]] = len(MARKS) * b.ids + b_mark
            written = regrouped(numerals.take(pa.array(order)), np.cumsum([0, *(a.counts + b.counts)]))

            one, other = overlaps(a_ends, b_ends)
            together = a_ends[one] == b_ends[other]
            one, other = one[together], other[together]
            links = np.bincount(a_row[one], minlength=len(texts))
            pairs = pa.py_buffer((a.ids[one] << 32 | b.ids[other]).astype("<i8").tobytes())
            ends = (8 * np.cumsum([0, *links])).astype(np.int32)
            return pa.RecordBatch.from_arrays([
                ids, pa.array(a.counts), pa.array(b.counts), pa.array(np.bincount(a_row[a_last], minlength=len(texts))),
                written.cast(pa.string()), pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.tobytes()), pairs]),
            ], names=["id", "n_a", "n_b", "n_groups", "groups", "links"])

        for batch in batches:
            first, size, texts = 0, 0, []
            for row, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= CHUNK_CHARACTERS or row == len(batch):
                    yield rows(batch.column(0).slice(first, row - first), texts)
                    first, size, texts = row, 0, []

    schema = schema_with_id(docs, id_col, "n_a long, n_b long, n_groups long, groups string, links binary")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(align, schema).withColumnRenamed("id", id_col)


#: After an id: another of its group and vocabulary, the group's other vocabulary, another group, nothing.
MARKS = (b",", b"|", b";", b"")


def numbered_links(batches: Iterator[pa.RecordBatch], block_links: int) -> Iterator[pa.RecordBatch]:
    """One row per block of rows: the ``rows`` without their last column, which holds the links, how
    many of these each has in ``counts``, the distinct ``pairs`` of the block with the ``times`` that
    each occurs, and in ``places`` the number of the pair of every link, packed.

    A block is closed by the row with which it has ``block_links`` links, however many rows a batch has.
    """
    rows, links, size = [], [], 0

    def block() -> pa.RecordBatch:
        pairs, places, n = np.unique(np.frombuffer(b"".join(links), dtype="<i8"), return_inverse=True, return_counts=True)
        return pa.RecordBatch.from_pydict({
            "rows": one_list(pa.concat_arrays(rows)), "counts": one_list(pa.array([len(x) // 8 for x in links], pa.int64())),
            "pairs": one_list(pa.array(pairs)), "times": one_list(pa.array(n)), "places": [packed(places)],
        })

    for batch in batches:
        others, first = pa.StructArray.from_arrays(batch.columns[:-1], names=batch.schema.names[:-1]), 0
        for row, cell in enumerate(batch.columns[-1], 1):
            links.append(cell.as_py() or b"")
            size += len(links[-1]) // 8
            if size >= block_links or row == len(batch):
                rows.append(others.slice(first, row - first))
                first = row
            if size >= block_links:
                yield block()
                rows, links, size = [], [], 0
    if links:
        yield block()


def count_links(aligned: DataFrame, tables: SavedTables, links_col: str = "links") -> DataFrame:
    """``aligned`` with, in place of ``links_col``, the number of its links ``n_links``, of those
    whose pair is linked most often among all pairs with its B id (ties included) ``n_best``, and the
    sum over its links of how often their pair is linked in the whole table, ``count_sum``.

    ``links_col`` holds links as :func:`align_tokens` returns them; null counts as none.  The result
    reads a table in ``tables``, so save it before those are removed.
    """
    others = [c for c in aligned.columns if c != links_col]
    kept = StructType([aligned.schema[c] for c in others])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return numbered_links(batches, BLOCK_LINKS)

    def assemble(blocks: pa.Table, pairs: pa.Table) -> pa.Table:
        rows = blocks["rows"][0].values
        counts, places = blocks["counts"][0].values.to_numpy(), unpacked(blocks["places"][0].as_py())
        order = np.argsort(pairs["number"].to_numpy())
        row = np.repeat(np.arange(len(counts)), counts)
        sums = []
        for name in ("best", "total"):
            values = np.concatenate([[0], np.cumsum(pairs[name].to_numpy()[order][places])]) if len(row) else np.zeros(1, dtype=np.int64)
            ends = np.cumsum([0, *counts])
            sums.append(pa.array(np.diff(values[ends])))
        return pa.table([*rows.flatten(), pa.array(counts), *sums], names=[*others, "n_links", "n_best", "count_sum"])

    schema = StructType([StructField("rows", ArrayType(kept)), *(StructField(c, ArrayType(LongType())) for c in ("counts", "pairs", "times")), StructField("places", BinaryType())])
    blocks = tables.save(aligned.select(*others, links_col).mapInArrow(number, schema).withColumn("block", F.monotonically_increasing_id()))
    pairs = blocks.select(
        F.col("block").alias("home"), F.posexplode(F.arrays_zip("pairs", "times")).alias("number", "pair")
    ).select("home", "number", F.col("pair.pairs").alias("pair"), F.col("pair.times").alias("times"))
    totals = tables.save(pairs.groupBy("pair").agg(F.sum("times").alias("total")).withColumn("b", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))))
    most = totals.groupBy(F.col("b").alias("own")).agg(F.max("total").alias("most"))
    judged = totals.join(most, F.col("b") == F.col("own")).select("pair", "total", (F.col("total") == F.col("most")).cast("long").alias("best"))
    found = pairs.join(judged, "pair").select("home", "number", "total", "best")
    result = StructType([*kept, *(StructField(c, LongType()) for c in ("n_links", "n_best", "count_sum"))])
    return blocks.select("block", "rows", "counts", "places").groupBy("block").cogroup(found.groupBy("home")).applyInArrow(assemble, result)
