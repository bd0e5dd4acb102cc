"""Judging page addresses by a list of allowed and blocked hosts and paths.

A rule names a host and a path prefix.  Every address is spelled out as the few (host, path)
keys that could be listed: its host and parent domains, with each path prefix.  A blocked Bloom
filter of the listed keys drops nearly all of them where they arise, and an exact join with the
rules removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemill.llm.bloom import build_filter, may_contain

RULE_SCHEMA = "host string, path string, verdict string"


def split_url(url: str) -> tuple[F.Column, F.Column]:
    """Host (A-Z lower-cased) and path of the address column; both empty without ``://``."""
    rest = F.when(F.col(url).contains("://"), F.regexp_replace(F.col(url), r"(?s)^.*?://", ""))
    host = F.translate(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow",
) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, the longest fitting ``rule`` (host and path
    together, else null) and the ``verdict``, ``default`` where no rule fits.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains if the address's path starts with the rule's path.  Of equally long rules the one
    with the longer host wins; of rules that repeat a host and path, ``block`` wins over
    ``allow``.  Null or empty hosts list nothing.  A null address has an empty host and path.
    Rows with equal or null ids are judged each for itself; other columns are ignored.
    """
    listed = (
        rules.where(F.length("host") > 0)
        .groupBy(F.lower("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"))
        .agg(F.max("verdict").alias("rule_verdict"))
        .withColumn("key", F.xxhash64("rule_host", "rule_path"))
    )
    blocks = pages.sparkSession.sparkContext.broadcast(build_filter(listed, "key"))
    shape = listed.agg(
        F.max(F.size(F.split("rule_host", r"\."))).alias("labels"),
        F.array_sort(F.collect_set(F.length("rule_path"))).alias("lengths"),
    ).first()
    labels, lengths = shape["labels"] or 0, shape["lengths"] or []

    @F.pandas_udf("boolean")
    def possibly_listed(keys: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in keys:
            yield pd.Series(may_contain(blocks.value, part.to_numpy(dtype=np.int64)))

    host, path = split_url("url")
    judged = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).select(
        "id", host.alias("host"), path.alias("path")
    )
    domains = F.expr(
        f"transform(sequence(1, greatest(1, least({labels}, size(split(host, '[.]'))))), n -> substring_index(host, '.', -n))"
    )
    prefixes = F.filter(F.array(*(F.lit(n) for n in lengths)).cast("array<int>"), lambda n: n <= F.length("path"))
    keys = (
        judged.select("host", "path", F.explode(domains).alias("rule_host"))
        .select("host", "path", "rule_host", F.explode(prefixes).alias("n"))
        .select("host", "path", "rule_host", F.expr("substring(path, 1, n)").alias("rule_path"))
        .withColumn("key", F.xxhash64("rule_host", "rule_path"))
        .where(possibly_listed("key"))
    )
    found = (
        keys.join(listed.drop("key"), ["rule_host", "rule_path"])
        .groupBy("host", "path")
        .agg(F.max(F.struct(
            (F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("host_size"),
            F.concat("rule_host", "rule_path").alias("rule"), "rule_verdict",
        )).alias("best"))
    )
    return judged.join(found, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
    )
