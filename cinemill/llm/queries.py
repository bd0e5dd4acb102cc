"""The training-data operators as queries over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemill.llm import byte_encoding, decontamination, hard_negatives, language_id, license_scan, line_dedup, near_dedup, packing, token_alignment, url_filter, vector_search, warc
from cinemill.session import SavedTables, fresh_dir
from cinemill.sources.tables import read_table

#: Host, path prefix and verdict of the crawl's address rules.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file, by default the byte-level one, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document or line already has."""
    return line_dedup.remove_repeated_lines(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document, with its place in a training sequence."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file(), with_ids=False)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the web archive of all pages holds for each page, read back from the archive."""
    folder = fresh_dir(spark, "warc")
    warc.write_archive(read_table(spark, base_dir, "pages"), folder)
    captures = warc.assemble_captures(warc.read_records(spark, folder, with_payload=False))
    return captures.select(
        warc.field("metadata", "page").cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"), F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.record_type").alias("record_type"),
        warc.field("metadata", "original-page").cast("long").alias("refers_to"),
        F.col("response.target_uri").alias("url"),
    )


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    found = decontamination.find_contamination(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    )
    n_hit = decontamination.covered_words()
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "items",
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_dedup.near_duplicate_groups(read_table(spark, base_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept"
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors most like each twentieth vector."""
    vectors = read_table(spark, base_dir, "embeddings")
    return vector_search.top_scores(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.judge_urls(read_table(spark, base_dir, "pages"), rules)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return license_scan.scan_licenses(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a model of three quarters of the labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "shares"
    )


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and of the bytes that they decode to."""
    ranks = byte_encoding.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    tables = SavedTables(spark)
    encoded = byte_encoding.encode_texts(read_table(spark, base_dir, "documents"), ranks, tables)
    tokens = byte_encoding.token_table(ranks)
    written = [b"%d " % i for i in range(len(tokens))]
    counted = encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))
    decoded = byte_encoding.decode_ids(counted, {"decoded": tokens, "written": written})
    return tables.finish(decoded.select(
        "doc_id", "n_tokens", F.sha2(F.rtrim(F.col("written").cast("string")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece vocabulary line up in each document."""
    tables = SavedTables(spark)
    aligned = token_alignment.align_tokens(
        read_table(spark, base_dir, "documents"), tokenizer_file(), tokenizer_file("piece_bpe_32k.model")
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    digested = aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links")
    return tables.finish(token_alignment.count_links(digested, tables).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    ))


def mined_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hard negatives of every hundredth vector.  Every seventh vector counts with the label after
    its own, as if it had been labelled wrongly."""
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, base_dir, "embeddings").withColumn("label", shifted)
    return hard_negatives.mine_negatives(vectors, F.col("vec_id") % 100 == 0)
