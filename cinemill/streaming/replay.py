"""Answering GETs that arrive as a stream from SETs that arrive as another.

A write can be logged up to 72 hours after it was set, so an answer is final only once both logs have
moved on that far.  From one micro-batch to the next the job keeps the records that can still matter:
all of the open period, and of each key the last write before it.  Final answers are saved per batch.
The kept records lie in two slots that batches use in turn, so a batch repeated after a restart still
finds what its predecessor left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinemill.plans import kv_service
from cinemill.sources.batches import read_batches, save_batch
from cinemill.streaming.runner import run_until_caught_up

WRITES = StructType().add("write_id", "long").add("key", "string").add("value", "string").add("set_at", "timestamp_ntz").add("logged_at", "timestamp_ntz")
READS = StructType().add("read_id", "long").add("key", "string").add("read_at", "timestamp_ntz")
RECORDS = StructType().add("w", WRITES).add("r", READS).add("final_until", "timestamp_ntz")
ANSWERS = StructType([*READS.fields]).add("value", "string").add("status", "string")
LATEST_HOURS = 72


def _records(df: DataFrame, name: str) -> DataFrame:
    """Writes (``w``) or reads (``r``) in the common layout of both."""
    own = F.struct(*(F.col(c) for c in RECORDS[name].dataType.names))
    return df.select(*((own if f.name == name else F.lit(None)).cast(f.dataType).alias(f.name) for f in RECORDS))


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(StructType([*RECORDS.fields]).add("batch", "long").add("slot", "integer")).parquet(f"{root}/kept")


def _answers(records: DataFrame) -> DataFrame:
    return kv_service.replay_of(records.where("w IS NOT NULL").select("w.*"), records.where("r IS NOT NULL").select("r.*"))


def _settle(batch: DataFrame, batch_id: int, root: str, latest_hours: int) -> None:
    """Save the answers that this batch makes final, and the records to keep for the next one."""
    spark, records = batch.sparkSession, batch
    if batch_id:
        kept = _kept(spark, root).where((F.col("slot") == (batch_id - 1) % 2) & (F.col("batch") == batch_id - 1))
        final = F.lit(kept.agg(F.max("final_until")).first()[0]).cast("timestamp_ntz")
        # What arrives behind the final answers is a copy of an answered read, or too late.
        behind = F.coalesce(F.col("r.read_at") <= final, F.lit(False))
        answered = read_batches(spark, f"{root}/answers", ANSWERS).where(F.col("batch_id") < batch_id)
        save_batch(batch.where(behind).select("r.*").join(answered, "read_id", "left_anti"), f"{root}/late_reads", batch_id)
        records = batch.where(~behind).unionByName(kept.select(*batch.columns))
    logged, read, final = records.agg(F.max("w.logged_at"), F.max("r.read_at"), F.max("final_until")).first()
    both = F.when(F.lit(logged is not None and read is not None), F.least(F.lit(logged), F.lit(read)).cast("timestamp_ntz"))
    until = F.greatest(F.lit(final).cast("timestamp_ntz"), both - F.expr(f"INTERVAL {latest_hours} HOURS"))
    closed = F.coalesce(F.coalesce("w.set_at", "r.read_at") <= until, F.lit(False))
    save_batch(_answers(records.where(closed)), f"{root}/answers", batch_id)
    last = records.where(closed & F.col("w").isNotNull()).groupBy("w.key").agg(F.max_by("w", F.struct("w.set_at", "w.write_id")).alias("w"))
    kept = records.where(~closed).select("w", "r").unionByName(last.select("w", F.lit(None).cast(READS).alias("r")))
    kept.select("w", "r", until.alias("final_until"), F.lit(batch_id).cast("long").alias("batch"), F.lit(batch_id % 2).alias("slot")).write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("slot").parquet(f"{root}/kept")


def answer_reads(writes: DataFrame, reads: DataFrame, root: str, latest_hours: int = LATEST_HOURS) -> DataFrame:
    """Process what has arrived on both streams and return the answer of every distinct read so far.

    Checkpoint, kept records and final answers lie in ``root``; a later call with the same folder goes
    on there, and can still change the answers of the open period.  Copies of a record count once.
    A write later than ``latest_hours`` changes only answers that are not final yet.  A new read that
    late has no answer, as the writes of its time are gone, and is listed in ``root/late_reads``.
    """
    spark = writes.sparkSession
    both = _records(writes, "w").unionByName(_records(reads, "r"))
    run_until_caught_up(both, lambda batch, batch_id: _settle(batch, batch_id, root, latest_hours), f"{root}/checkpoint", "append")
    kept = _kept(spark, root)
    newest = kept.where(F.col("batch") == kept.agg(F.max("batch")).first()[0])
    return read_batches(spark, f"{root}/answers", ANSWERS).drop("batch_id").unionByName(_answers(newest))
