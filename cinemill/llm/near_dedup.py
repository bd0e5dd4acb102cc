"""Finding near-duplicate documents with bottom-k sketches.

One hash function orders all word shingles, and a document's sketch is the smallest 256 of its own.
Documents that share a sketch value stand in that value's inverted list.  For two documents of a
list the smallest 256 values of both together estimate their similarity; pairs that may be alike
are compared on their full sets of shingles.

Three things keep common passages and large groups of copies in bounds.  Equal sets are one node
from the start.  A sketch is listed under its rarest values only, as many as two similar sketches
cannot avoid to share, so that a passage many documents quote makes no list of them.  And the
members of a list are first compared with two of them; what is linked then is one component, and
only pairs between different components are left to look at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemill.llm import words
from cinemill.llm.bloom import build_filter, may_contain
from cinemill.llm.components import connected_components
from cinemill.session import SavedTables

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
SKETCH = 256
#: Two sketches of sets that are 75 % alike share fewer values with a chance of about 1e-9.
LEAST_SHARED = 150
CELL_MEMBERS = 4096
LOG2_SLOTS = 16


def shingle_sets(column: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The sorted hashes of each row's different shingles, in groups of rows with the first row's
    number.  A row of fewer than five words is one shingle, a row without words has none."""
    for first, hashes, counts in words.word_chunks(column, words.BLANK_SEPARATED):
        shingles, begins = words.shingle_hashes(hashes, SHINGLE_WORDS), words.bounds_of(counts)[:-1]
        yield first, [
            np.unique(shingles[at : at + n - SHINGLE_WORDS + 1]) if n >= SHINGLE_WORDS
            else words.shingle_hashes(hashes[at : at + n], int(n)) if n else np.empty(0, dtype=np.uint64)
            for at, n in zip(begins, counts)
        ]


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)))


def sketch_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``id``, ``text_hash``, ``n_shingles``, a 128-bit hash of the set in ``key_1`` and
    ``key_2``, and the ``sketch``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column(2)):
                keys = np.array([(s.sum(), words.mixed(s ^ np.uint64(words.GOLDEN)).sum()) for s in sets], dtype=np.uint64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(sets)), batch.column(1).slice(first, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    *(pa.array(keys[:, k].copy().view(np.int64)) for k in (0, 1)), _lists([s[:SKETCH] for s in sets]),
                ], names=["id", "text_hash", "n_shingles", "key_1", "key_2", "sketch"])

    others = "text_hash long, n_shingles long, key_1 long, key_2 long, sketch array<long>"
    return docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text")
    ).mapInArrow(sketch, words.schema_with_id(docs, id_col, others))


def _frequency(table: np.ndarray, halves: np.ndarray) -> np.ndarray:
    """How often sketch values occur, from the upper halves of their bits."""
    return table[halves & ((1 << LOG2_SLOTS) - 1)]


def _list_members(nodes: DataFrame, tables: SavedTables) -> tuple[DataFrame, Broadcast]:
    """``value`` and ``node`` for every inverted list that has several members, and the table of
    frequencies that orders the values.

    Sketch values are counted in a table of fixed size.  Where counts coincide, the order of rare
    and frequent values gets less sharp, but it stays the same for all sketches.
    """
    slot = F.shiftright("value", 32).bitwiseAND(F.lit((1 << LOG2_SLOTS) - 1))
    counted = nodes.select(F.explode("sketch").alias("value")).groupBy(slot.alias("slot")).count().toArrow()
    frequency = np.zeros(1 << LOG2_SLOTS, dtype=np.int64)
    frequency[counted["slot"].to_numpy()] = counted["count"].to_numpy()
    sent = nodes.sparkSession.sparkContext.broadcast(frequency)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value, size = batch.column(1).flatten().to_numpy(), np.diff(batch.column(1).offsets.to_numpy())
            shared = np.minimum(-(-size * SIMILARITY_PERCENT // 100), LEAST_SHARED)
            row = np.repeat(np.arange(len(size)), size)
            frequencies = _frequency(sent.value, value >> 32)
            order = np.lexsort((value, frequencies, row))
            rank = np.arange(len(value)) - np.repeat(np.cumsum(size) - size, size)
            kept = rank < (size - shared + 1)[row]
            yield pa.RecordBatch.from_arrays(
                [pa.array(frequencies[order][kept]), pa.array(value[order][kept]), batch.column(0).take(pa.array(row[kept]))],
                names=["frequency", "value", "node"],
            )

    listed = tables.save(nodes.select("node", "sketch").mapInArrow(rarest, "frequency long, value long, node long"))
    # Values that list the same nodes say the same, so the rarest of them is enough.
    lists = (
        listed.groupBy("frequency", "value").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
        .where("n > 1").groupBy("n", "members").agg(F.min(F.struct("frequency", "value"))["value"].alias("value"))
    )
    return tables.save(listed.select("value", "node").join(lists.select("value"), "value")), sent


def _may_be_alike(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int) -> bool:
    """Whether sets with these sketches and sizes can be similar enough.

    Sketches of small sets hold all of them and settle the question.  For others it is how many of
    the 256 smallest values of both together are in both.
    """
    if 100 * min(n_a, n_b) < SIMILARITY_PERCENT * max(n_a, n_b):
        return False
    both = np.sort(np.concatenate([a, b]))
    twice = both[1:] == both[:-1]
    if max(n_a, n_b) <= SKETCH:
        shared = int(twice.sum())
        return 100 * shared >= SIMILARITY_PERCENT * (n_a + n_b - shared)
    place = np.cumsum(np.concatenate([[True], ~twice]))
    return int((twice & (place[1:] <= SKETCH)).sum()) >= LEAST_SHARED


def _estimated(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sketches do not rule out that they are similar."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = []
            for k in (4, 5):
                column = batch.column(k)
                sketches.append(np.split(column.flatten().to_numpy().view(np.uint32), (column.offsets.to_numpy() - column.offsets[0].as_py())[1:-1]))
            sizes = (batch.column(k).to_numpy() for k in (2, 3))
            alike = [_may_be_alike(*row) for row in zip(*sketches, *sizes)]
            yield batch.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    sides = [nodes.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab"]
    return (
        pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "n_a", "n_b", "sketch_a", "sketch_b")
        .mapInArrow(estimate, "a long, b long")
    )


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The ``pairs`` whose full sets are similar enough."""
    wanted = nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node").select(
        "node", F.col("first.id").alias("id"), F.col("first.text_hash").alias("text_hash")
    )
    blocks = docs.sparkSession.sparkContext.broadcast(build_filter(wanted, "text_hash"))

    @F.pandas_udf("boolean")
    def possibly_wanted(hashes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in hashes:
            yield pd.Series(may_contain(blocks.value, part.to_numpy(dtype=np.int64)))

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("_hash"))
    texts = (
        texts.where(possibly_wanted("_hash"))
        .join(wanted, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_hash") == F.col("text_hash")))
        .groupBy("node").agg(F.first("text").alias("text"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                a, b = ([s for _, sets in shingle_sets(part.column(k)) for s in sets] for k in (2, 3))
                alike = []
                for x, y in zip(a, b):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    alike.append(100 * shared >= SIMILARITY_PERCENT * (len(x) + len(y) - shared))
                yield part.select([0, 1]).filter(pa.array(alike, pa.bool_()))

    return (
        pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
        .mapInArrow(compare, "a long, b long")
    )


def _star_pairs(members: DataFrame) -> DataFrame:
    """Every member of a list with two members that are drawn as the list's centres.

    With two of them, few members of a large group are left unlinked because they differ too much
    from a centre.
    """
    centres = members.groupBy("value").agg(
        F.array(*(F.min(F.struct(F.xxhash64("node", F.lit(draw)), "node"))["node"] for draw in (0, 1))).alias("centres")
    )
    return (
        members.join(centres, "value").select("node", F.explode("centres").alias("centre")).where("node != centre")
        .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()
    )


def _remaining_pairs(members: DataFrame, nodes: DataFrame, frequencies: Broadcast, every: bool = False) -> DataFrame:
    """Pairs (``a``, ``b``) of a list between different components whose sketches may be alike.

    One link is enough to join two components, so of each pair of components (``low_root``,
    ``high_root``) only the pair of nodes that has most in common is returned, and ``n``, the number of
    pairs that it stands for; with ``every`` all of them are.

    Long lists are cut into blocks, and each pair of blocks is one cell of bounded size.  A pair
    comes from one list only, that of the rarest value in both sketches: a sketch that is listed
    under some value is listed under all its rarer ones too.
    """
    lists = members.groupBy("value").agg(F.ceil(F.count("*") / CELL_MEMBERS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = (
        members.join(lists, "value").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("value", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "root")
        .join(nodes.select("node", "n_shingles", "sketch"), "node")
        .select("value", "low", "high", "node", "root", "n_shingles", "sketch")
    )

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("n_shingles")
        node, root, n = (cell[c].to_numpy() for c in ("node", "root", "n_shingles"))
        flat = cell["sketch"].combine_chunks().flatten().to_numpy().view(np.uint32)
        held = np.arange(SKETCH) < np.minimum(n, SKETCH)[:, None]
        value, number = np.full(held.shape, np.uint32(2**32 - 1)), np.full(held.shape, -1)
        value[held], number[held] = flat, np.unique(flat, return_inverse=True)[1]
        marked = np.zeros(len(flat) + 1, dtype=bool)
        own = np.array([cell["value"][0].as_py() >> 32])
        signed = flat.view(np.int32).astype(np.int64)
        often, own_often = _frequency(frequencies.value, signed), _frequency(frequencies.value, own)
        rarer = np.zeros(len(flat) + 1, dtype=bool)
        rarer[number[held]] = (often < own_often) | ((often == own_often) & (signed < own))
        # Only sets of similar size can be alike, and these stand next to each other.
        ends = np.searchsorted(n, n * 100 // SIMILARITY_PERCENT, side="right")
        found = [np.empty((3, 0), dtype=np.int64)]
        for i, end in enumerate(ends):
            others = i + 1 + np.flatnonzero(root[i + 1 : end] != root[i])
            marked[number[i][held[i]]] = True
            both = marked[number[others]]
            shared, elsewhere = both.sum(axis=1), (both & rarer[number[others]]).any(axis=1)
            marked[number[i][held[i]]] = False
            whole = n[others] <= SKETCH
            alike = np.where(whole, 100 * shared >= SIMILARITY_PERCENT * (n[i] + n[others] - shared), shared >= LEAST_SHARED)
            alike &= ~elsewhere
            others, shared, whole = others[alike], shared[alike], whole[alike]
            # Both sketches are complete up to the smaller of their last values.
            last = np.minimum(value[others, SKETCH - 1], value[i, SKETCH - 1])
            either = (value[others] <= last[:, None]).sum(axis=1) + np.searchsorted(value[i], last, side="right") - shared
            close = whole | (shared * SKETCH >= LEAST_SHARED * either)
            found.append(np.stack([np.full(close.sum(), i), others[close], shared[close]]))
        i, j, shared = np.concatenate(found, axis=1)
        roots, n = np.sort(np.stack([root[i], root[j]]), axis=0), np.ones(len(i), dtype=np.int64)
        if not every:
            order = np.argsort(-shared, kind="stable")
            roots, first, n = np.unique(roots[:, order], axis=1, return_index=True, return_counts=True)
            i, j, shared = (x[order][first] for x in (i, j, shared))
        return pa.table({
            "a": np.minimum(node[i], node[j]), "b": np.maximum(node[i], node[j]),
            "low_root": roots[0], "high_root": roots[1], "shared": shared, "n": n,
        })

    found = cells.groupBy("value", "low", "high").applyInArrow(
        compare, "a long, b long, low_root long, high_root long, shared long, n long"
    )
    if every:
        return found.select("a", "b").distinct()
    return found.groupBy("low_root", "high_root").agg(
        F.max(F.struct("shared", "a", "b")).alias("best"), F.sum("n").alias("n")
    ).select("best.a", "best.b", "low_root", "high_root", "n")


def _still_apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of lists that hold several components, with the component's ``root``."""
    current = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed = current.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return current.join(mixed.select("value"), "value")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, ``text_hash``, ``n_shingles``, ``component_id`` (the smallest
    id in its group) and ``kept`` (whether it is the one that stands for the group).

    Two documents are linked if their sets of five-word shingles are 75 % alike or more
    (intersection to union), and groups are what chains of links join.  Words stand between blanks,
    without regard to A-Z's case.  A text of fewer than five words is one shingle; null texts and
    those without words are linked with nothing.  Null ids come last in a group, whose
    ``component_id`` is null only if it has no other.  Rows that repeat id and text share one
    result.  Other columns are ignored.
    """
    tables = SavedTables(docs.sparkSession)
    sketched = tables.save(sketch_documents(docs, id_col, text_col))
    rows = tables.save(sketched.drop("sketch"))
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")
    nodes = tables.save(
        sketched.where("n_shingles > 0").groupBy("key_1", "key_2")
        .agg(F.min(place).alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    tables.remove(sketched)
    members, frequencies = _list_members(nodes, tables)
    names = tables.save(nodes.select("key_1", "key_2", "node", "first"))
    # Half of each value's bits are enough to compare two sketches, and only listed nodes are compared.
    shortened = F.transform("sketch", lambda value: F.shiftright(value, 32).cast("int"))
    listed = tables.save(
        nodes.select("node", "first", "n_shingles", shortened.alias("sketch")).join(members.select("node").distinct(), "node")
    )
    tables.remove(nodes)
    tested = tables.save(_estimated(_star_pairs(members), listed))
    roots = connected_components(_verified(tested, listed, docs, id_col, text_col), tables)
    current = tables.save(_still_apart(members, roots))
    offered = tables.save(_remaining_pairs(current, listed, frequencies))
    pairs = tables.save(offered.select("a", "b").join(tested, ["a", "b"], "left_anti"))
    if not pairs.isEmpty():
        linked = tables.save(_verified(pairs, listed, docs, id_col, text_col))
        roots = connected_components(roots.toDF("a", "b").unionByName(linked), tables)
    else:
        linked = pairs
    # Where that pair turns out to be too different, the others that it stood for are looked at.
    failed = offered.where("n > 1").join(linked, ["a", "b"], "left_anti")
    failed = tables.save(failed.select(F.explode(F.array("low_root", "high_root")).alias("root")).distinct())
    if not failed.isEmpty():
        again = _still_apart(current.join(failed, "root", "left_semi").select("value", "node"), roots)
        seen = tested.unionByName(pairs)
        pairs = tables.save(_remaining_pairs(again, listed, frequencies, every=True).join(seen, ["a", "b"], "left_anti"))
        if not pairs.isEmpty():
            linked = tables.save(_verified(pairs, listed, docs, id_col, text_col))
            roots = connected_components(roots.toDF("a", "b").unionByName(linked), tables)
    grouped = names.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = grouped.groupBy("root").agg(F.min("first").alias("chosen"))
    found = grouped.join(named, "root").select("key_1", "key_2", "chosen")
    result = rows.join(found, ["key_1", "key_2"], "left").select(
        "id", "text_hash", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("chosen.id")).otherwise(F.col("id")).alias("component_id"),
        ((F.col("n_shingles") == 0) | (place == F.col("chosen"))).alias("kept"),
    )
    return tables.finish(result)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that another one of their group stands for, all columns kept.

    The document with the smallest id of each group stays; see :func:`near_duplicate_groups`.  Of
    rows that repeat both id and text one stays, whatever their other columns hold.
    """
    groups = near_duplicate_groups(docs, id_col, text_col).where("kept")
    chosen = groups.groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.count("*").alias("_rows"))
    packed = docs.select(F.struct("*").alias("_row"))
    text_hash = F.xxhash64(F.col("_row")[text_col])
    kept = packed.join(chosen, F.col("_row")[id_col].eqNullSafe(F.col("_id")) & (text_hash == F.col("_hash")))
    repeated = kept.where("_rows > 1").groupBy("_id", "_hash").agg(F.first("_row").alias("_row"))
    return kept.where("_rows = 1").select("_row.*").unionByName(repeated.select("_row.*"))
