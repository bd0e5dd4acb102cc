"""Tokens, word counts, vocabulary size and the word-count job."""

from __future__ import annotations

import io

import pytest

from cinemill.operators import text
from cinemill.plans import word_count as wc
from cinemill.sources.text import read_lines, write_lines
from tests.helpers import assert_matches_duckdb, duckdb_rows


@pytest.mark.parametrize("sep", ["\t", " ", "　", "\u001f", " ", "\r"])
def test_separators(spark, sep):
    df = spark.createDataFrame([(sep.join(["a", "A", "a."]) + sep,)], "line string")
    assert sorted((r.word, r["count"]) for r in text.word_count(df, "line").collect()) == [("A", 1), ("a", 1), ("a.", 1)]


def test_zero_width_space_stays_inside_token(spark):
    df = spark.createDataFrame([("a​b c",), ("",), ("   ",)], "line string")
    assert sorted(r.word for r in text.word_count(df, "line").collect()) == ["a​b", "c"]


def test_word_counts_equal_python_split(spark, sf_small):
    lines = [r[0] for r in duckdb_rows(sf_small, "SELECT line FROM corpus_lines")]
    expected = {}
    for line in lines:
        for token in line.split():
            expected[token] = expected.get(token, 0) + 1
    got = {r.word: r["count"] for r in wc.word_counts(spark, sf_small).collect()}
    assert got == expected
    assert wc.vocabulary_size(spark, sf_small).first().vocabulary_size == len(expected)


@pytest.mark.parametrize("name", ["word_counts", "vocabulary_size", "top_words_report"])
def test_matches_duckdb_statement(spark, sf_small, name):
    assert_matches_duckdb(getattr(wc, name)(spark, sf_small), sf_small, getattr(wc, f"{name.upper()}_DUCKDB"))


def test_approximate_vocabulary_within_two_percent(spark, data_root):
    for sf in ("sf0.001", "sf0.01", "sf0.1"):
        folder = f"{data_root}/{sf}"
        exact = wc.vocabulary_size(spark, folder).first()[0]
        approx = wc.vocabulary_size_approx(spark, folder).first()[0]
        assert abs(approx - exact) <= 0.02 * exact


def test_read_lines_fallback(spark, tmp_path):
    # Made-up fallback lines for the test.
    fallback = ["one two", "two"]
    missing = read_lines(spark, str(tmp_path / "nothing.txt"), fallback)
    assert [r.value for r in missing.collect()] == fallback
    empty = tmp_path / "empty.txt"
    empty.write_text("")
    assert [r.value for r in read_lines(spark, str(empty), fallback).collect()] == fallback
    with pytest.raises(Exception):
        read_lines(spark, str(tmp_path / "nothing.txt")).collect()


def test_job_writes_top_words_once(spark, tmp_path):
    source = tmp_path / "in.txt"
    source.write_text("b a b\nc b a\n")
    out_dir = str(tmp_path / "top")
    report = io.StringIO()
    wc.run(spark, str(source), out_dir, out=report)
    written = sorted(r.value for r in spark.read.text(out_dir).collect())
    assert written == ["a\t2", "b\t3", "c\t1"]
    assert "vocabulary size: 3" in report.getvalue()
    with pytest.raises(Exception):
        write_lines(spark.createDataFrame([("x", 1)], "word string, count long"), out_dir, ["word", "count"])
