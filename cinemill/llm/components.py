"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemill.session import SavedTables


def connected_components(links: DataFrame, tables: SavedTables) -> DataFrame:
    """``node`` and ``root`` for every node of the links (long columns ``a`` and ``b``); nodes have
    the same root exactly if a chain of links joins them.

    In each round every node moves to the node that comes first, in an order drawn anew, among its
    neighbours and theirs, and the links follow.  A star of any size is one node after a single round,
    and long chains shrink by a constant factor, so the number of rounds grows with the logarithm of
    the longest chain.  Loops and repeated links do no harm.
    The result and all steps are saved among ``tables``.
    """
    moves: list[DataFrame] = []
    links = tables.save(links.where("a != b").select("a", "b").distinct())
    while not links.isEmpty():
        def place(column: str):
            return F.struct(F.xxhash64(F.col(column), F.lit(len(moves))).alias("order"), F.col(column).alias("node"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy("b").agg(F.min(F.least(place("a"), place("b"))).alias("first"))
        move = tables.save(
            both.join(first, "b").groupBy(F.col("a").alias("node")).agg(F.min("first")["node"].alias("to"))
        )
        moves.append(move)
        links = tables.save(
            links.join(move.toDF("a", "to_a"), "a").join(move.toDF("b", "to_b"), "b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .where("a != b").distinct()
        )
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def followed(later: DataFrame, move: DataFrame) -> DataFrame:
        further = later.toDF("to", "end")
        return move.join(further, "to", "left").select("node", F.coalesce("end", "to").alias("root"))

    last = moves[-1].select("node", F.col("to").alias("root"))
    return tables.save(reduce(followed, reversed(moves[:-1]), last))
