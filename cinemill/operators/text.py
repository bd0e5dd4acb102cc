"""Word frequencies over lines of text.

Tokens are maximal runs of non-whitespace characters; case, punctuation and Unicode form are
kept.  Tokenising is a JVM-side ``split`` + ``explode``; counting is a ``groupBy`` whose
partial aggregation collapses a very frequent word (``the``) inside each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemill.functions import WHITESPACE_CLASS
from cinemill.operators.ranking import top_k


def tokens(df: DataFrame, col: str, out: str = "word") -> DataFrame:
    """One row per token of every line of ``col``.

    Splitting on runs of whitespace leaves an empty string where a line starts or ends with
    whitespace; those are dropped after the explode, where the filter is generated code.
    """
    pieces = df.select(F.explode(F.split(F.col(col), WHITESPACE_CLASS + "+")).alias(out))
    return pieces.filter(F.col(out) != F.lit(""))


def word_count(df: DataFrame, col: str) -> DataFrame:
    """One row per distinct token: word, count."""
    return tokens(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def vocabulary_size(df: DataFrame, col: str) -> DataFrame:
    """One row: the exact number of distinct tokens (0 when there are none)."""
    return tokens(df, col).agg(F.count_distinct("word").alias("vocabulary_size"))


def vocabulary_size_approx(df: DataFrame, col: str, strata: int = 1024, rsd: float = 0.02) -> DataFrame:
    """One row: an estimate of the number of distinct tokens from fixed-size sketches.

    Tokens are split by hash into ``strata`` disjoint groups and each group gets its own
    HyperLogLog++ sketch (4096 registers at ``rsd`` 2 %); the estimates add up because the
    groups share no token.  The errors of the groups average out, so the total behaves like
    one sketch of ``strata * 4096`` registers (well under 0.1 % standard error, so the 2 %
    bound is many deviations wide), while every aggregation buffer stays small enough for
    generated code (a single sketch that precise would need 2^22 registers in one buffer).
    Small groups fall in the sketch's linear-counting range and are counted almost exactly.
    """
    words = tokens(df, col)
    # Murmur3 picks the stratum; the sketches hash with xxHash64, so the two stay independent.
    per_stratum = words.groupBy(F.pmod(F.hash("word"), F.lit(strata)).alias("_s")).agg(
        F.approx_count_distinct("word", rsd).alias("_n")
    )
    return per_stratum.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("approx_vocabulary_size"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens, ties by code point order: rank, word, count."""
    order = [F.col("count").desc(), F.col("word").asc()]
    return top_k(counts, order, k, "rank").select(F.col("rank").cast("int"), "word", "count")
