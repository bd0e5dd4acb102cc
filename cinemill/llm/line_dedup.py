"""Removing passages of whole lines that occur earlier in the corpus.

A document is a sequence of line ids.  Prefix doubling names every block of 1, 2, 4, ... lines
from the names of its halves, and each suffix of a sequence is named up to the point where it
holds ``min_words`` words, by joining the names of the largest blocks that fit.  Suffixes with
equal names form an interval of the corpus's suffix array whose common prefix is at least that
long; every member but the first in document order is a later copy.  Together these copies
cover exactly the lines of all repeated runs of at least ``min_words`` words.

Everything but the grouping by name happens inside a document's row, so only ids are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemill.session import SavedTables

MIN_WORDS = 50


def _named_suffixes(lines: DataFrame, min_words: int, direction: str) -> DataFrame:
    """Adds ``direction``: for each line of ``block0``, its suffix's name and length in lines up
    to ``min_words`` words, or null if the sequence ends before.

    ``block<k>`` holds the name and the words of the 2**k lines from each line on, or null if
    they are ``min_words`` words or more, or beyond the end.
    """
    levels = max(0, (min_words - 1).bit_length())
    for k in range(1, levels):
        half, step = f"block{k - 1}", 1 << (k - 1)

        def joined(x: Column, i: Column) -> Column:
            other = F.get(half, i + F.lit(step))
            return F.when(x["words"] + other["words"] < min_words, F.struct(
                F.xxhash64(x["name"], other["name"]).alias("name"), (x["words"] + other["words"]).alias("words")
            ))

        lines = lines.withColumn(f"block{k}", F.transform(half, joined))
    nothing = F.struct(F.lit(0).cast("long").alias("name"), F.lit(0).alias("words"), F.lit(0).alias("n"))
    lines = lines.withColumn(direction, F.transform("block0", lambda _: nothing))
    for k in range(levels - 1, -1, -1):
        block, step = f"block{k}", 1 << k

        def longer(x: Column, i: Column) -> Column:
            more = F.get(block, i + x["n"])
            return F.when(x["words"] + more["words"] < min_words, F.struct(
                F.xxhash64(x["name"], more["name"]).alias("name"), (x["words"] + more["words"]).alias("words"),
                (x["n"] + F.lit(step)).alias("n"),
            )).otherwise(x)

        lines = lines.withColumn(direction, F.transform(direction, longer))

    def closed(x: Column, i: Column) -> Column:
        last = F.get("block0", i + x["n"])
        return F.when(last.isNotNull(), F.struct(
            F.xxhash64(x["name"], last["name"]).alias("name"), (x["n"] + F.lit(1)).alias("n")
        ))

    return lines.withColumn(direction, F.transform(direction, closed)).drop(*(f"block{k}" for k in range(1, levels)))


def repeated_runs(docs: DataFrame, id_col: str, text_col: str, min_words: int = MIN_WORDS) -> DataFrame:
    """The maximal runs of lines that occur earlier: one row per document that has any, with its
    ``id``, ``text_hash`` and the sorted array ``runs`` of ``first`` line and ``end`` (from 0)."""
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(
        i.alias("line"), F.xxhash64(F.trim(x)).alias("name"),
        F.size(F.array_remove(F.split(F.replace(x, F.lit("\t"), F.lit(" ")), " "), "")).alias("words"),
    ))
    lines = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .where(F.length("text") > 0)
        .select("id", F.xxhash64("text").alias("text_hash"), F.filter(numbered, lambda x: x["words"] > 0).alias("lines"))
        .withColumn("block0", F.transform("lines", lambda x: x.dropFields("line")))
    )
    lines = _named_suffixes(lines, min_words, "down").withColumn("block0", F.reverse("block0"))
    lines = _named_suffixes(lines, min_words, "up").withColumn("size", F.size("lines"))

    def span(x: Column, i: Column, name: Column | None = None) -> Column:
        return F.struct(
            (x["name"] if name is None else name).alias("name"), F.get("lines", i)["line"].alias("first"),
            (F.get("lines", i + x["n"] - F.lit(1))["line"] + F.lit(1)).alias("end"),
        )

    # A suffix of one line is the same in both directions and is named once.  Longer ones that
    # were read upwards get names of their own, as their lines come in reverse order.
    spans = F.concat(
        F.filter(F.transform("down", lambda x, i: span(x, i)), lambda x: x["name"].isNotNull()),
        F.filter(
            F.transform("up", lambda x, i: F.when(
                x["n"] > 1, span(x, F.col("size") - i - x["n"], F.xxhash64(x["name"]))
            )),
            lambda x: x["name"].isNotNull(),
        ),
    )
    suffixes = lines.select("id", "text_hash", F.explode(spans).alias("s")).select("id", "text_hash", "s.*")
    place = F.struct("id", "text_hash", "first", "end")
    tables = SavedTables(docs.sparkSession)
    suffixes = tables.save(suffixes)
    repeated = tables.save(
        suffixes.groupBy("name").agg(F.min(place).alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    # A copy that overlaps the original, as where one line comes again and again, begins after it.
    same = F.col("id").eqNullSafe(F.col("original.id")) & (F.col("text_hash") == F.col("original.text_hash"))
    first = F.when(same, F.greatest("first", "original.end")).otherwise(F.col("first"))
    copies = (
        suffixes.join(repeated, "name").where(place != F.col("original"))
        .select("id", "text_hash", first.alias("first"), "end").where("first < end")
    )
    ordered = "PARTITION BY id, text_hash ORDER BY first, end"
    return tables.finish(
        copies.distinct()
        .withColumn("reached", F.expr(f"max(end) OVER ({ordered} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"))
        .withColumn("run", F.expr(f"count_if(reached IS NULL OR first > reached) OVER ({ordered} ROWS UNBOUNDED PRECEDING)"))
        .groupBy("id", "text_hash", "run").agg(F.min("first").alias("first"), F.max("end").alias("end"))
        .groupBy("id", "text_hash").agg(F.array_sort(F.collect_list(F.struct("first", "end"))).alias("runs"))
    )


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
) -> DataFrame:
    """The documents without the lines of runs that occur earlier, and ``removed_runs``: the
    removed runs of lines as ``first`` and ``end``, counted from 0 (empty where none).

    A run is a sequence of whole lines that together hold at least ``min_words`` words (what
    stands between spaces and tabs).  Earlier means in a document with a smaller id, or further up in
    the same one; the first occurrence always stays.  Blanks around a line do not count, and
    blank lines inside a removed run go with it.  A document whose lines are all copies ends up
    with an empty text.  Null and empty texts are returned as they are, rows that repeat both
    id and text are treated alike, null ids come first, and all other columns are kept, but a column
    ``removed_runs`` of an earlier run is replaced.
    """
    runs = repeated_runs(docs, id_col, text_col, min_words).withColumnsRenamed({"id": "_id", "text_hash": "_text_hash"})
    packed = docs.drop("removed_runs").select(F.struct("*").alias("_row"))
    text = F.col("_row")[text_col]
    lines = F.split(text, "\n")
    kept = F.transform(
        F.arrays_zip(
            F.concat(F.array(F.lit(0)), F.col("runs.end")).alias("from"),
            F.concat(F.col("runs.first"), F.array(F.size(lines))).alias("to"),
        ),
        lambda part: F.slice(lines, part["from"] + 1, part["to"] - part["from"]),
    )
    # The runs grow with the documents, so they are joined alike at every size and never broadcast.
    joined = packed.join(
        runs.hint("merge"), F.col("_row")[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_text_hash")), "left"
    )
    new_text = F.when(F.col("runs").isNull(), text).otherwise(F.array_join(F.flatten(kept), "\n"))
    return joined.select(
        F.col("_row").withField(text_col, new_text).alias("_row"),
        F.coalesce("runs", F.array().cast("array<struct<first:int,end:int>>")).alias("_runs"),
    ).select("_row.*", F.col("_runs").alias("removed_runs"))
