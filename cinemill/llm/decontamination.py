"""Finding benchmark passages in training documents by winnowing.

Of the 5-word grams in each window of ten words only the one with the smallest hash is kept as
the window's fingerprint.  Equal windows have equal fingerprints wherever they stand, so every
shared span of ten words is found.  A Bloom filter of the benchmark's fingerprints is tested
where the documents are read; the windows behind its hits are joined with the benchmark's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemill.llm import words
from cinemill.llm.bloom import build_filter, may_contain
from cinemill.session import SavedTables

WINDOW = 10
GRAM = 5


def fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """The fingerprint of each window of ``size`` words: the smallest hash of its grams."""
    grams = words.shingle_hashes(hashes, min(GRAM, size))
    n = max(0, len(hashes) - size + 1)
    least = grams[:n].copy()
    for k in range(1, size - min(GRAM, size) + 1):
        np.minimum(least, grams[k : k + n], out=least)
    return least


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def item_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``size``, ``fingerprint`` and ``window`` hash of every window of every item, with the ids
    of the ``items`` that hold it.  An item of fewer than ten words is one window; items without
    words or id have none."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, counts in words.word_chunks(batch.column(1), words.LETTERS_AND_DIGITS):
                bounds = words.bounds_of(counts)
                for row, n in enumerate(counts):
                    if n:
                        own, size = hashes[bounds[row] : bounds[row + 1]], min(WINDOW, int(n))
                        marks = fingerprints(own, size)
                        yield pa.RecordBatch.from_arrays([
                            pa.array([batch.column(0)[first + row].as_py()] * len(marks), pa.string()),
                            pa.array(np.full(len(marks), size, dtype=np.int32)),
                            _signed(marks), _signed(words.shingle_hashes(own, size)),
                        ], names=["item", "size", "fingerprint", "window"])

    return (
        benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text"))
        .where("item is not null")
        .mapInArrow(cut, "item string, size int, fingerprint long, window long")
        .groupBy("size", "fingerprint", "window").agg(F.collect_set("item").alias("items"))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """One row per document: its id, ``n_words``, ``spans`` (``first`` word and ``size`` of each
    window it shares with the benchmark, sorted) and ``items`` (ids of the items, sorted as
    strings).

    Words are runs of letters and digits without regard to A-Z's case.  Null and empty texts have
    no words.  Rows with equal or null ids are judged each for itself; other columns are
    ignored.
    """
    tables = SavedTables(docs.sparkSession)
    windows = tables.save(item_windows(benchmark, item_id_col, item_text_col))
    sizes = sorted(row["size"] for row in windows.select("size").distinct().collect())
    blocks = docs.sparkSession.sparkContext.broadcast(build_filter(windows, "fingerprint"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_words", "hits"]
        struct = pa.struct([("first", pa.int32()), ("size", pa.int32()), ("fingerprint", pa.int64()), ("window", pa.int64())])
        for batch in batches:
            for first, hashes, counts in words.word_chunks(batch.column(1), words.LETTERS_AND_DIGITS):
                bounds, found = words.bounds_of(counts), []
                for size in sizes:
                    marks = fingerprints(hashes, size)
                    at = np.flatnonzero(may_contain(blocks.value, marks) & words.whole_shingles(counts, size))
                    full = np.zeros(len(at), dtype=np.uint64)
                    for k in range(size):
                        full = full * np.uint64(words.GOLDEN) + hashes[at + k]
                    found.append((at, np.full(len(at), size), marks[at], words.mixed(full + np.uint64(size))))
                at, size, marks, full = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, dtype=np.int64),) * 4
                order = np.argsort(at, kind="stable")
                at = at[order]
                row = np.searchsorted(bounds, at, side="right") - 1
                hits = pa.StructArray.from_arrays([
                    pa.array((at - bounds[row]).astype(np.int32)), pa.array(size[order].astype(np.int32)),
                    _signed(marks[order]), _signed(full[order]),
                ], fields=list(struct))
                offsets = pa.array(np.searchsorted(at, bounds).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(counts), pa.ListArray.from_arrays(offsets, hits)],
                    names=names,
                )

    hits = "array<struct<first:int,size:int,fingerprint:long,window:long>>"
    scanned = tables.save(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            scan, words.schema_with_id(docs, id_col, f"n_words long, hits {hits}")
        ).withColumn("row", F.monotonically_increasing_id())
    )
    found = (
        scanned.select("row", F.inline("hits"))
        .join(windows, ["size", "fingerprint", "window"])
        .groupBy("row").agg(
            F.array_sort(F.collect_set(F.struct("first", "size"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    return tables.finish(scanned.drop("hits").join(found, "row", "left").select(
        F.col("id").alias(id_col), "n_words",
        F.coalesce("spans", F.array().cast("array<struct<first:int,size:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    ))


def covered_words(spans: str = "spans") -> F.Column:
    """The number of different words in a sorted array of spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def add(seen: F.Column, span: F.Column) -> F.Column:
        end = span["first"] + span["size"]
        new = F.greatest(F.lit(0), end - F.greatest(seen["end"], span["first"]))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["end"], end).alias("end"))

    return F.aggregate(spans, start, add, lambda seen: seen["n"])
