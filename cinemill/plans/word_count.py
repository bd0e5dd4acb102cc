"""The word-count job: token frequencies of text lines, the ten most frequent tokens and the
vocabulary size.

Run as ``python -m cinemill.plans.word_count INPUT OUTPUT_DIR`` where INPUT is a text file or
folder; the ten rows are written as ``word<TAB>count`` lines into OUTPUT_DIR, which must not
exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from cinemill.functions import WHITESPACE_CLASS
from cinemill.operators import text
from cinemill.sources.tables import read_table
from cinemill.sources.text import read_lines, write_lines

TOP_WORDS = 10


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``corpus_lines`` table: one row per line of the input files."""
    return read_table(spark, base_dir, "corpus_lines")


def word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every distinct token over all lines."""
    return text.word_count(corpus(spark, base_dir), "line")


def vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact number of distinct tokens."""
    return text.vocabulary_size(corpus(spark, base_dir), "line")


def vocabulary_size_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """A fixed-memory estimate of the number of distinct tokens, within 2 %."""
    return text.vocabulary_size_approx(corpus(spark, base_dir), "line")


def top_words_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent tokens: rank, word, count."""
    return text.top_words(word_counts(spark, base_dir), TOP_WORDS)


def run(spark: SparkSession, input_path: str, output_dir: str, fallback: list[str] | None = None,
        out=sys.stdout) -> None:
    """Count the tokens of ``input_path`` (or of ``fallback`` when it is missing or empty),
    print the top ten and the vocabulary size, and save the ten rows."""
    lines = read_lines(spark, input_path, fallback)
    counts = text.word_count(lines, "value")
    top = text.top_words(counts, TOP_WORDS)
    for row in top.collect():
        print(f"{row.rank:2d}. {row.word}\t{row['count']}", file=out)
    size = counts.count()
    print(f"vocabulary size: {size}", file=out)
    write_lines(top.orderBy("rank"), output_dir, ["word", "count"])


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Count whitespace-separated tokens in text.")
    parser.add_argument("input", help="text file or folder")
    parser.add_argument("output_dir", help="new folder for the top ten (must not exist)")
    parser.add_argument("--fallback", action="append", help="line to count when the input is missing or empty")
    args = parser.parse_args(argv)
    from cinemill.session import job_session

    spark = job_session("word-count")
    try:
        run(spark, args.input, args.output_dir, args.fallback)
        return 0
    except Exception as exc:  # report and signal failure to the scheduler
        print(f"word count failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())


# ---------------------------------------------------------------- DuckDB statements of the results

_DUCK_TOKENS = f"""(SELECT t AS word FROM (SELECT unnest(regexp_split_to_array(line, '{WHITESPACE_CLASS}+')) AS t
  FROM corpus_lines) WHERE t <> '')"""

WORD_COUNTS_DUCKDB = f"SELECT word, CAST(count(*) AS BIGINT) AS count FROM {_DUCK_TOKENS} GROUP BY word"
VOCABULARY_SIZE_DUCKDB = f"SELECT CAST(count(DISTINCT word) AS BIGINT) AS vocabulary_size FROM {_DUCK_TOKENS}"
TOP_WORDS_REPORT_DUCKDB = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNTS_DUCKDB}) QUALIFY rank <= 10"""
