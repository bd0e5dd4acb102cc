"""Preparing a document collection for language-model training, from raw rows to packed sequences.

Each stage takes (spark, docs, sf_dir) and returns a table that is saved before the next stage
reads it, so a lost executor never sends the work back to an earlier stage.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemill.llm import decontamination, language_id, line_dedup, near_dedup, packing
from cinemill.llm.queries import tokenizer_file
from cinemill.session import SavedTables
from cinemill.sources.tables import read_table

#: Documents whose words speak for no language by at least this mean probability are no prose.
LEAST_LANGUAGE_SCORE = 0.3


def _with_row(docs: DataFrame) -> DataFrame:
    """The text and the whole row, so that a decision reaches its row without a join."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and, if there are labelled ones to learn from, those that are in
    none of their languages."""
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_languages(_with_row(docs), model, "row")
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occur earlier, and drop documents of which nothing is left."""
    cut = line_dedup.remove_repeated_lines(docs)
    emptied = (F.size("removed_runs") > 0) & (F.trim(F.translate("text", "\n\t", "  ")) == "")
    return cut.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.when(
        F.size("removed_runs") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)
    ).otherwise(F.col("n_chars"))).select(*docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words, or all words, of a benchmark item."""
    name = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    found = decontamination.find_contamination(
        docs.select("text", name.alias("leak")), read_table(spark, sf_dir, "benchmark"), "leak"
    ).where(F.size("items") > 0).select("leak").distinct()
    return docs.join(found, name == found["leak"], "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' token ids into training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("line de-duplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``sf_dir``."""
    docs, saved, tables = read_table(spark, sf_dir, "documents"), None, SavedTables(spark)
    for _, stage in STAGES:
        docs = tables.save(stage(spark, docs, sf_dir))
        if saved is not None:
            tables.remove(saved)
        saved = docs
    return docs
