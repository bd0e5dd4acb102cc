"""The search index and the keywords of text files."""

from __future__ import annotations

from pathlib import Path

from cinemill.plans import text_index, word_count
from tests.helpers import assert_matches_duckdb


def test_index_and_keywords_match_duckdb(spark, sf_tiny):
    assert_matches_duckdb(text_index.text_search_index(spark, sf_tiny), sf_tiny, text_index.TEXT_SEARCH_INDEX_DUCKDB)
    assert_matches_duckdb(text_index.file_keywords(spark, sf_tiny), sf_tiny, text_index.FILE_KEYWORDS_DUCKDB)


def test_a_lookup_reads_one_part_of_the_index(spark, sf_tiny, tmp_path):
    path = f"{tmp_path}/index"
    text_index.write_index(word_count.corpus(spark, sf_tiny), path)
    text_index.write_index(word_count.corpus(spark, sf_tiny), path)  # replaces the first
    found = text_index.find_word(spark, path, "the")
    rows = found.collect()
    wanted = text_index.index_of(word_count.corpus(spark, sf_tiny)).where("word = 'the'").collect()
    assert sorted(map(tuple, rows)) == sorted((r.word, r.file_name, r["count"], r.line_nos) for r in wanted) and rows
    plan = found._jdf.queryExecution().executedPlan()
    scan = plan.collectLeaves().apply(0)
    read = scan.metrics().apply("numFiles").value()
    assert read <= 2 < len(list(Path(path).glob("parts=*/part=*")))


def test_odd_lines(spark, tmp_path):
    lines = spark.createDataFrame([("a", 2, "x x y"), ("a", 1, "x"), ("b", 1, " \t"), ("b", 2, ""), ("c", 7, "X")], "file_name string, line_no int, line string")
    found = {(r.word, r.file_name): (r["count"], r.line_nos) for r in text_index.index_of(lines).collect()}
    assert found == {("x", "a"): (3, [1, 2]), ("y", "a"): (1, [2]), ("X", "c"): (1, [7])}
    assert text_index.keywords_of(lines.limit(0)).count() == 0
    text_index.write_index(lines.limit(0), f"{tmp_path}/empty")
