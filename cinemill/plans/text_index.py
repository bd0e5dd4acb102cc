"""A search index over the text files, and the words most typical of each file.

Run ``python -m cinemill.plans.text_index build INPUT_DIR INDEX`` to write the index of the table
``corpus_lines`` in INPUT_DIR, replacing an earlier one, and ``... find INDEX WORD`` to list where a
word occurs.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemill.functions import WHITESPACE_CLASS
from cinemill.plans.word_count import corpus
from cinemill.session import fresh_dir, job_session
from cinemill.sources import hashed
from cinemill.sources.outputs import check_replaceable
from cinemill.sources.tables import table_path

INDEX_PARTS = 64
KEYWORDS = 10


def occurrences(lines: DataFrame) -> DataFrame:
    """One row per occurrence of a token: ``word``, ``file_name``, ``line_no``."""
    words = F.explode(F.split("line", WHITESPACE_CLASS + "+")).alias("word")
    return lines.select(words, "file_name", "line_no").where(F.col("word") != "")


def index_of(lines: DataFrame) -> DataFrame:
    """Per word and file: ``count`` of its occurrences and the ``line_nos`` that hold it, ascending.

    Occurrences are first counted per line, so a word repeated on a line is one entry.
    """
    per_line = occurrences(lines).groupBy("word", "file_name", "line_no").agg(F.count("*").alias("n"))
    return per_line.groupBy("word", "file_name").agg(
        F.sum("n").alias("count"), F.sort_array(F.collect_list("line_no")).alias("line_nos")
    )


def write_index(lines: DataFrame, path: str, parts: int = INDEX_PARTS) -> None:
    """Write the index of ``lines`` to ``path`` in place of an earlier one."""
    hashed.write_parts(hashed.in_parts(index_of(lines), "word", parts), path)


def find_word(spark: SparkSession, index: str, word: str) -> DataFrame:
    """The files and lines in which ``word`` occurs; reads the part of the index that may hold it."""
    return hashed.look_up(spark, index, "word", word)


def text_search_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """The search index of all text files, as written to a table and read back."""
    path = fresh_dir(spark, "text_index")
    write_index(corpus(spark, base_dir), path)
    return spark.read.parquet(path).drop(*hashed.LAYOUT)


def keywords_of(lines: DataFrame, k: int = KEYWORDS) -> DataFrame:
    """The ``k`` words of each file with the greatest ``score``: occurrences there times the logarithm
    of all files over those with the word; ties by code points."""
    counts = occurrences(lines).groupBy("file_name", "word").agg(F.count("*").alias("count"))
    files = counts.agg(F.count_distinct("file_name").alias("files"))
    spread = counts.groupBy("word").agg(F.count("*").alias("with_word")).crossJoin(F.broadcast(files))
    score = F.round(F.col("count") * F.log(F.col("files") / F.col("with_word")), 6)
    best = Window.partitionBy("file_name").orderBy(F.desc("score"), "word")
    return (
        counts.join(spread, "word").withColumn("score", score)
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("file_name", "rank", "word", "count", "score")
    )


def file_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most typical words of each text file."""
    return keywords_of(corpus(spark, base_dir))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="write the index")
    build.add_argument("input_dir", help="folder that holds corpus_lines.parquet")
    build.add_argument("index", help="folder of the index; an earlier index there is replaced")
    find = sub.add_parser("find", help="list where a word occurs")
    find.add_argument("index")
    find.add_argument("word")
    args = parser.parse_args(argv)
    spark = job_session("text-index")
    try:
        if args.command == "build":
            write_index(corpus(spark, args.input_dir), check_replaceable(spark, args.index, [table_path(args.input_dir, "corpus_lines")]))
        else:
            for row in find_word(spark, args.index, args.word).orderBy("file_name").toLocalIterator():
                print(f"{row.file_name}\t{row['count']}\t{','.join(map(str, row.line_nos))}")
        return 0
    except Exception as exc:  # report and signal failure to the scheduler
        print(f"text index failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


# ---------------------------------------------------------------- DuckDB statements of the results

_DUCK_OCCURRENCES = f"""(SELECT * FROM (SELECT unnest(regexp_split_to_array(line, '{WHITESPACE_CLASS}+')) AS word, file_name, line_no
  FROM corpus_lines) WHERE word <> '')"""

TEXT_SEARCH_INDEX_DUCKDB = f"""
SELECT word, file_name, count(*) AS count, list_sort(list(DISTINCT line_no)) AS line_nos
FROM {_DUCK_OCCURRENCES} GROUP BY word, file_name"""

FILE_KEYWORDS_DUCKDB = f"""
WITH counts AS (SELECT file_name, word, count(*) AS count FROM {_DUCK_OCCURRENCES} GROUP BY ALL),
scored AS (SELECT *, round(count * ln((SELECT count(DISTINCT file_name) FROM counts) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts)
SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS INTEGER) AS rank, word, count, score
FROM scored QUALIFY rank <= {KEYWORDS}"""


if __name__ == "__main__":
    sys.exit(main())
