"""Streaming jobs: final results equal the batch queries, and restarts neither lose nor
double-count input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinemill.plans import  kv_service, word_count
from cinemill.streaming.replay import answer_reads
from cinemill.streaming.runner import read_stream
from tests.helpers import multiset


def _land(spark, rows, folder):
    rows.write.mode("append").parquet(folder)


def test_read_replay_restarts_part_way(spark, sf_small, tmp_path):
    tables = {"kv_writes": "logged_at", "kv_reads": "read_at"}
    base, root = str(tmp_path / "landing"), str(tmp_path / "replay")
    whole = {name: spark.read.parquet(f"{sf_small}/{name}.parquet") for name in tables}
    cuts = whole["kv_writes"].agg(F.percentile_approx("logged_at", F.array(F.lit(0.3), F.lit(0.7)))).first()[0]
    for low, high in ((None, cuts[0]), (cuts[0], cuts[1]), (cuts[1], None)):
        for name, time in tables.items():
            part = whole[name] if low is None else whole[name].where(F.col(time) >= F.lit(low))
            _land(spark, part if high is None else part.where(F.col(time) < F.lit(high)), f"{base}/{name}.parquet")
        answers = answer_reads(read_stream(spark, base, "kv_writes"), read_stream(spark, base, "kv_reads"), root)
    _land(spark, whole["kv_reads"].orderBy("read_at").limit(20), f"{base}/kv_reads.parquet")  # copies of answered reads
    answers = answer_reads(read_stream(spark, base, "kv_writes"), read_stream(spark, base, "kv_reads"), root)
    assert multiset(answers.collect()) == multiset(kv_service.kv_read_replay(spark, sf_small).collect())
    assert spark.read.schema("read_id long").parquet(f"{root}/late_reads").count() == 0
    final = spark.read.parquet(f"{root}/answers")
    assert final.select("batch_id").distinct().count() >= 2 and final.count() < answers.count()
