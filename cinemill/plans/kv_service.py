"""The key/value service's logs as tables: the state its SET log builds, the answers its GET
log received, and the state at any moment.

The service applies writes in ``set_at`` order (ties by ``write_id``); the log reaches
storage in ``logged_at`` order, which may be up to days later, and some records are
delivered twice.  All jobs here order by ``set_at`` and treat copies of a write or read as
one record, so log order and re-delivery do not change their results.

Run as ``python -m cinemill.plans.kv_service INPUT_DIR OUTPUT_DIR`` to write the state table.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemill.functions import half_up_ratio
from cinemill.operators import keyed
from cinemill.sources import hashed
from cinemill.sources.tables import read_table

DEFAULT_AS_OF = "2026-03-15 00:00:00"
WRITE_ORDER = ["set_at", "write_id"]
STATE_PARTS = 64


def state_of(writes: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Per key, the value, set_at and write_id of its last write (at or before ``as_of``)."""
    state = keyed.last_write_per_key(writes, "key", "value", WRITE_ORDER, as_of)
    return state.select("key", "value", "set_at", "write_id")


def kv_apply_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final key/value state: for every key written, the value of its last write."""
    return state_of(read_table(spark, base_dir, "kv_writes"))


def kv_state_as_of(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The state as it stood at ``as_of``: the last write of each key at or before it."""
    moment = F.lit(as_of).cast("timestamp_ntz")
    return state_of(read_table(spark, base_dir, "kv_writes"), moment)


def kv_get_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct key read, answered from the final state: key, value, status."""
    state = state_of(read_table(spark, base_dir, "kv_writes"))
    reads = read_table(spark, base_dir, "kv_reads")
    return keyed.lookup(reads, state, "key", "value")


def replay_of(writes: DataFrame, reads: DataFrame) -> DataFrame:
    """What every distinct GET returned at its own time."""
    distinct_reads = reads.dropDuplicates(["read_id"]).select("read_id", "key", "read_at")
    answers = keyed.answer_as_of(writes.select("key", "value", *WRITE_ORDER), distinct_reads,
                                 "key", "value", WRITE_ORDER, "read_at")
    return answers.select("read_id", "key", "read_at", "value", "status")


def kv_read_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay of the read log: each GET's value and status given the writes before it."""
    return replay_of(read_table(spark, base_dir, "kv_writes"), read_table(spark, base_dir, "kv_reads"))


def hot_keys_of(writes: DataFrame, reads: DataFrame) -> DataFrame:
    """Per key seen in either log: writes and reads (a record delivered twice counts once)
    and the key's share of all traffic in percent (half up, 2 decimals), busiest first."""
    w = writes.select("key", "write_id").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("writes"))
    r = reads.select("key", "read_id").distinct().groupBy("key").agg(F.count(F.lit(1)).alias("reads"))
    both = w.join(r, "key", "full").select(
        "key", F.coalesce("writes", F.lit(0)).alias("writes"), F.coalesce("reads", F.lit(0)).alias("reads")
    )
    total = both.agg(F.sum(F.col("writes") + F.col("reads"))).scalar()
    share = half_up_ratio((F.col("writes") + F.col("reads")) * F.lit(10000), total, 2, 2)
    return both.withColumn("traffic_percent", share).orderBy(F.col("traffic_percent").desc(), "key")


def kv_hot_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic per key, to size the service for its hottest keys."""
    return hot_keys_of(read_table(spark, base_dir, "kv_writes"), read_table(spark, base_dir, "kv_reads"))


def replica_load_of(writes: DataFrame, reads: DataFrame) -> DataFrame:
    """Per clock hour and host: distinct writes and reads, reads that found nothing, and the requests of
    the busiest minute.

    Requests are counted per minute first and hours are made of minutes, so both logs are read once.
    """
    answers = replay_of(writes, reads).select("read_id", (F.col("status") == "not_found").alias("missed"))
    sets = writes.groupBy("write_id").agg(F.min(F.struct(F.col("set_at").alias("at"), "host")).alias("r")).select("r.*", F.lit("write").alias("kind"))
    gets = reads.groupBy("read_id").agg(F.min(F.struct(F.col("read_at").alias("at"), "host")).alias("r")).join(answers, "read_id").select(
        "r.*", F.when(F.col("missed"), "miss").otherwise("read").alias("kind")
    )
    minutes = sets.unionByName(gets).groupBy(F.date_trunc("minute", "at").cast("timestamp_ntz").alias("minute"), "host").agg(
        *(F.count_if(F.col("kind") == kind).alias(kind) for kind in ("write", "read", "miss")), F.count("*").alias("requests")
    )
    return minutes.groupBy(F.date_trunc("hour", "minute").cast("timestamp_ntz").alias("hour"), "host").agg(
        F.sum("write").alias("writes"), F.sum(F.col("read") + F.col("miss")).alias("reads"), F.sum("miss").alias("not_found"),
        F.max("requests").alias("peak_minute_requests"),
    )


def kv_replica_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The load of every service replica by the hour, to decide how many are needed."""
    return replica_load_of(read_table(spark, base_dir, "kv_writes"), read_table(spark, base_dir, "kv_reads"))


def apply_writes_job(spark: SparkSession, writes_path: str, state_path: str) -> DataFrame:
    """Fold a SET log (Parquet) into the state table at ``state_path`` and return the state.

    Writes are kept by key hash beside the state, and only the parts with keys of this log are
    rewritten.  A log applied twice, in any order or after a stop gives the same table.
    """
    writes = spark.read.parquet(writes_path).select("key", "value", *WRITE_ORDER)
    hashed.merge(spark, writes, f"{state_path}/writes", f"{state_path}/state", "key", state_of, STATE_PARTS)
    return spark.read.parquet(f"{state_path}/state").drop(*hashed.LAYOUT)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Apply a SET log to the key/value state table.")
    parser.add_argument("writes", help="Parquet SET log (kv_writes layout)")
    parser.add_argument("state", help="state table folder (created or updated)")
    args = parser.parse_args(argv)
    from cinemill.session import job_session

    spark = job_session("kv-apply-writes")
    try:
        state = apply_writes_job(spark, args.writes, args.state)
        print(f"keys in state: {state.count()}")
        return 0
    except Exception as exc:  # report and signal failure to the scheduler
        print(f"applying writes failed: {exc}", file=sys.stderr)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())


# ---------------------------------------------------------------- DuckDB statements of the results

KV_APPLY_WRITES_DUCKDB = """
SELECT DISTINCT ON (key) key, value, set_at, write_id
FROM kv_writes ORDER BY key, set_at DESC, write_id DESC"""

KV_STATE_AS_OF_DUCKDB = f"""
SELECT DISTINCT ON (key) key, value, set_at, write_id
FROM kv_writes WHERE set_at <= TIMESTAMP '{DEFAULT_AS_OF}' ORDER BY key, set_at DESC, write_id DESC"""

KV_GET_LOOKUP_DUCKDB = f"""
SELECT r.key, s.value, CASE WHEN s.key IS NULL THEN 'not_found' ELSE 'ok' END AS status
FROM (SELECT DISTINCT key FROM kv_reads) r LEFT JOIN ({KV_APPLY_WRITES_DUCKDB}) s ON r.key = s.key"""

KV_READ_REPLAY_DUCKDB = """
SELECT r.read_id, r.key, r.read_at, w.value,
  CASE WHEN w.key IS NULL THEN 'not_found' ELSE 'ok' END AS status
FROM (SELECT DISTINCT ON (read_id) read_id, key, read_at FROM kv_reads) r
ASOF LEFT JOIN (SELECT DISTINCT key, value, set_at, write_id FROM kv_writes
                QUALIFY row_number() OVER (PARTITION BY key, set_at ORDER BY write_id DESC) = 1) w
  ON r.key = w.key AND r.read_at >= w.set_at"""

KV_HOT_KEYS_DUCKDB = """
WITH w AS (SELECT key, count(DISTINCT write_id) AS writes FROM kv_writes GROUP BY key),
     r AS (SELECT key, count(DISTINCT read_id) AS reads FROM kv_reads GROUP BY key),
     b AS (SELECT coalesce(w.key, r.key) AS key, CAST(coalesce(writes, 0) AS BIGINT) AS writes,
                  CAST(coalesce(reads, 0) AS BIGINT) AS reads FROM w FULL JOIN r ON w.key = r.key)
SELECT key, writes, reads,
  CAST((2 * 10000 * (writes + reads) + (SELECT sum(writes + reads) FROM b))
       // (2 * (SELECT sum(writes + reads) FROM b)) AS DOUBLE) / 100 AS traffic_percent
FROM b"""

KV_REPLICA_LOAD_DUCKDB = f"""
WITH requests AS (
  SELECT DISTINCT ON (write_id) set_at AS moment, host, 0 AS is_read, 0 AS missed FROM kv_writes UNION ALL
  SELECT read_at, host, 1, CAST(status = 'not_found' AS INTEGER)
  FROM (SELECT DISTINCT ON (read_id) read_id, host FROM kv_reads) JOIN ({KV_READ_REPLAY_DUCKDB}) USING (read_id)),
minutes AS (SELECT date_trunc('minute', moment) AS minute, host, count(*) AS n, sum(is_read) AS reads, sum(missed) AS missed FROM requests GROUP BY ALL)
SELECT CAST(date_trunc('hour', minute) AS TIMESTAMP) AS hour, host, CAST(sum(n - reads) AS BIGINT) AS writes, CAST(sum(reads) AS BIGINT) AS reads,
  CAST(sum(missed) AS BIGINT) AS not_found, max(n) AS peak_minute_requests
FROM minutes GROUP BY ALL"""
