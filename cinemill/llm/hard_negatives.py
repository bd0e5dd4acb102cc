"""Hard negatives: for each anchor and positive, the best rows of another label that score well
below the positive.

Anchors are clustered by direction, and each cluster shares one list of candidates.  The largest
score that a candidate can have with any member follows from its length, its angle to the cluster's
centre and the widest angle of a member; the list is sorted by this bound once.  Every member walks
the shared list, keeps its best rows so far, and stops for certain where the bound falls below the
last of them.

Members first score a bounded sample.  The k-th best score there is a floor for the result, so only
candidates whose bound reaches the lowest floor of a cluster get on its list.  Long lists and large
clusters are cut into slices and blocks of bounded size that are walked side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cinemill.llm.vector_search import inner_products, whole_vectors
from cinemill.session import SavedTables

#: Vectors that the driver and every task hold, to fit clusters and to find floors.
SAMPLE_VECTORS = 4096
#: Candidates in a slice of a list, requests in a block of a cluster, and candidates read in one step.
SLICE_VECTORS = 1 << 14
BLOCK_REQUESTS = 1 << 14
STEP = 512
NO_LIMIT = 1 << 62
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _matrix(column) -> np.ndarray:
    cells = column.to_pylist()
    return np.frombuffer(b"".join(cells), dtype=np.int64).reshape(len(cells), -1)


def directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row at length 1 (zero rows stay zero), and the rows' lengths."""
    vectors = vectors.astype(np.float64)
    length = np.sqrt((vectors**2).sum(axis=1))
    return vectors / np.maximum(length, 1e-300)[:, None], length


def angles(units: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The angle between each row of ``units`` and each centre."""
    return np.arccos(np.clip(units @ centres.T, -1, 1))


def cluster_centres(sample: np.ndarray, wanted: int) -> np.ndarray:
    """Directions of ``wanted`` clusters of the sample, or fewer if it has fewer rows."""
    units = directions(sample)[0]
    centres = units[np.random.default_rng(0).choice(len(units), min(wanted, len(units)), replace=False)]
    for _ in range(5):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, directions(sums)[0], centres)
    return centres


class _Best:
    """The ``k`` best rows so far of each request, ties to the smaller id."""

    def __init__(self, requests: int, k: int, floor: np.ndarray) -> None:
        self.k, self.floor, self.requests = k, floor.copy(), requests
        self.row, self.id, self.score = (np.empty(0, dtype=np.int64) for _ in range(3))

    def add(self, row: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        row, ids, score = np.concatenate([self.row, row]), np.concatenate([self.id, ids]), np.concatenate([self.score, score])
        order = np.lexsort((ids, -score, row))
        row, ids, score = row[order], ids[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        last = rank == self.k - 1
        self.floor[row[last]] = np.maximum(self.floor[row[last]], score[last])
        self.row, self.id, self.score = (x[rank < self.k] for x in (row, ids, score))


def best_in_range(
    requests: DataFrame, vectors: DataFrame, sample: pa.Table, centres: np.ndarray, n: int, k: int, same_label: bool, tables: SavedTables,
) -> DataFrame:
    """For each request the ``k`` rows of ``vectors`` with the highest scores from ``low`` to ``high``
    whose label is the request's own or, without ``same_label``, another.

    Requests have ``anchor``, ``positive``, ``positive_score``, ``label``, ``vector``, ``low`` and
    ``high``; the first three name the request.  Returns these with ``rank``, ``id`` and ``score``.
    """
    names = ["anchor", "positive", "positive_score"]

    def fits(score, asked: pa.Table, rows, ids, labels) -> np.ndarray:
        """Whether each candidate may answer each of the given requests, but for its score's floor."""
        own, anchor, high = (asked[c].to_numpy()[rows][:, None] for c in ("label", "anchor", "high"))
        return (score <= high) & ((labels == own) == same_label) & (ids != anchor)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Puts each request into its cluster and finds its floor."""
        known, ids, labels = _matrix(sample["vector"]), sample["id"].to_numpy(), sample["label"].to_numpy()
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                own = _matrix(part["vector"])
                units, length = directions(own)
                apart = angles(units, centres)
                score = inner_products(own, known)
                score = np.where(fits(score, part, np.arange(len(part)), ids, labels), score, -NO_LIMIT)
                floor = np.maximum(np.partition(score, -k, axis=1)[:, -k] if score.shape[1] >= k else -NO_LIMIT, part["low"].to_numpy())
                cluster = apart.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([
                    *part.columns, pa.array(cluster.astype(np.int32)), pa.array(apart[np.arange(len(part)), cluster]), pa.array(floor),
                    pa.array(np.where(length > 0, floor / np.maximum(length, 1e-300), -np.inf)),
                ], names=[*part.schema.names, "cluster", "angle", "floor", "reach"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in requests.schema)
    members = tables.save(requests.mapInArrow(place, schema + ", cluster int, angle double, floor long, reach double"))
    clusters = members.groupBy("cluster").agg(
        F.max("angle").alias("angle"), F.min("reach").alias("reach"), F.count("*").alias("n")
    ).toArrow()
    number, widest, reach = (clusters[c].to_numpy() for c in ("cluster", "angle", "reach"))
    blocks, slices = [0] * len(centres), -(-n // SLICE_VECTORS)
    for i, members_in in zip(number.tolist(), clusters["n"].to_pylist()):
        blocks[i] = -(-members_in // BLOCK_REQUESTS)

    def list_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Puts each candidate on the list of every cluster where its bound reaches a floor."""
        for batch in batches:
            units, length = directions(_matrix(batch["vector"]))
            # A little room makes up for rounding.
            bound = length[:, None] * np.cos(np.maximum(angles(units, centres[number]) - widest - 1e-6, 0)) + 1e-6
            row, column = np.nonzero(bound >= reach - 1e-9 * np.abs(reach))
            yield pa.RecordBatch.from_arrays(
                [*(c.take(pa.array(row)) for c in batch.columns), pa.array(number[column].astype(np.int32)), pa.array(bound[row, column])],
                names=[*batch.schema.names, "list", "bound"],
            )

    def walk(asked: pa.Table, listed: pa.Table) -> pa.Table:
        best = _Best(len(asked), k, asked["floor"].to_numpy())
        if len(asked) and len(listed):
            listed = listed.sort_by([("bound", "descending")])
            bound, ids, labels, theirs = (*(listed[c].to_numpy() for c in ("bound", "id", "label")), _matrix(listed["vector"]))
            # Requests of one anchor share its scores.
            first, anchor = np.unique(asked["anchor"].to_numpy(), return_index=True, return_inverse=True)[1:]
            own = _matrix(asked["vector"].take(pa.array(first)))
            length = directions(own)[1]
            for at in range(0, len(listed), STEP):
                rows = np.flatnonzero(length[anchor] * bound[at] * (1 + 1e-9) + 1e-6 >= best.floor)
                if not len(rows):
                    break
                some, place_of = np.unique(anchor[rows], return_inverse=True)
                step = slice(at, at + STEP)
                score = inner_products(own[some], theirs[step])[place_of]
                row, column = np.nonzero((score >= best.floor[rows][:, None]) & fits(score, asked, rows, ids[step], labels[step]))
                best.add(rows[row], ids[step][column], score[row, column])
        found = asked.select(names).take(pa.array(best.row))
        return found.append_column("id", pa.array(best.id)).append_column("score", pa.array(best.score))

    def among(key: Column | str, parts: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(parts))

    def numbers(last: Column) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long") - 1))

    blocks_in = F.array(*map(F.lit, blocks))
    lists = (
        vectors.mapInArrow(list_up, "id long, label long, vector binary, list int, bound double")
        .select("*", among("id", slices).alias("slice"), numbers(F.get(blocks_in, F.col("list"))).alias("part"))
    )
    asked = members.select(
        "*", F.pmod(F.xxhash64("anchor"), F.get(blocks_in, F.col("cluster"))).alias("block"), numbers(F.lit(slices)).alias("stretch")
    )
    found = asked.groupBy("cluster", "block", "stretch").cogroup(lists.groupBy("list", "part", "slice")).applyInArrow(
        walk, "anchor long, positive long, positive_score long, id long, score long"
    )
    order = W.partitionBy(*names).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, lowest: int = 30, highest: int = 90,
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", scale: float = 256.0,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``: for each anchor and each of its positives the best ``negatives`` rows of
    another label that score from ``lowest`` to ``highest`` per cent of the positive.

    ``anchor`` is a condition over the columns of ``vectors``.  An anchor's positives are the
    best ``positives`` other rows of its label.  The score is the inner product with the anchor, each
    component x counting as floor(scale * x); ties go to the smaller id.  Ids and labels are integers.

    Rows with a null id, label or vector, with an empty vector or one of another length than most, or
    with a null or non-finite component take no part.  Of rows that repeat an id each is a candidate,
    but one of them is the anchor.  Anchors without positives, and positives without a negative in
    range, have no rows.  Other columns are ignored.
    """
    tables = SavedTables(vectors.sparkSession)
    labelled = vectors.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("whole"),
        F.coalesce(anchor, F.lit(False)).alias("asks"),
    )
    stored = tables.save(whole_vectors(labelled, "id", "whole", scale, keep=("label", "asks")))
    n, n_anchors = stored.agg(F.count("*"), F.count_if("asks")).first()
    if not n_anchors:
        return vectors.sparkSession.createDataFrame([], RESULT)
    candidates = stored.select("id", "label", "vector")
    place = F.shiftrightunsigned(F.xxhash64("id"), 11) / float(1 << 53)
    sample = candidates.where(place < 2 * SAMPLE_VECTORS / n).orderBy(F.xxhash64("id")).limit(SAMPLE_VECTORS).toArrow()
    # Clusters grow in number and in size with the anchors.
    centres = cluster_centres(_matrix(sample["vector"]), 1 + int(n_anchors**0.5) // 8)
    anchors = stored.where("asks").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own")).select(
        F.col("id").alias("anchor"), "own.label", "own.vector"
    )
    unlimited = [F.lit(x).cast("long").alias(name) for name, x in (("positive", 0), ("positive_score", 0), ("low", -NO_LIMIT), ("high", NO_LIMIT))]
    best = best_in_range(anchors.select("*", *unlimited), candidates, sample, centres, n, positives, True, tables)
    pairs = best.select(F.col("anchor").alias("name"), F.col("id").alias("positive"), F.col("score").alias("positive_score")).distinct()
    share = F.col("positive_score")
    asked = tables.save(pairs.join(anchors, F.col("name") == F.col("anchor")).select(
        "anchor", "positive", "positive_score", "label", "vector",
        # Whole numbers n with lowest * p <= 100 * n <= highest * p.
        F.expr(f"-(({-lowest} * positive_score - pmod({-lowest} * positive_score, 100)) div 100)").alias("low"),
        ((highest * share - F.pmod(highest * share, F.lit(100))) / 100).cast("long").alias("high"),
    ).where("low <= high"))
    return tables.finish(best_in_range(asked, candidates, sample, centres, n, negatives, False, tables).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    ))
