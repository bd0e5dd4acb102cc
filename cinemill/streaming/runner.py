"""Running the continuous jobs with Structured Streaming.

Each job reads a table as a stream of files and keeps its running result in Spark's state store,
with its progress in the checkpoint.  Every micro-batch's changed rows go to the partition
``batch_id=<n>`` of a Parquet table.  A batch repeated after a restart replaces its partition, so
every batch counts exactly once.  The current result is the newest row of each key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemill.sources.batches import save_batch
from cinemill.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` of ``base_dir`` as a stream of its Parquet files, at most ``max_files`` per
    micro-batch if given.  A folder table picks up files added later; a table stored as one file is
    matched through a one-file pattern, since the file source watches folders."""
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    source = path if _is_dir(spark, path) else f"{path[:-1]}[{path[-1]}]"
    stream = spark.readStream.schema(schema)
    return (stream.option("maxFilesPerTrigger", max_files) if max_files else stream).parquet(source)


def batches_to(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that saves each micro-batch to the table at ``path``."""
    return lambda batch, batch_id: save_batch(batch, path, batch_id)


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the shared folder)
    unless a state store has been chosen already: running word counts and per-key state
    grow with the number of distinct keys and should not live on the executor heap."""
    if spark.conf.get(STATE_STORE_KEY, None) is None:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)


def run_until_caught_up(
    stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint_dir: str, output_mode: str = "update"
) -> None:
    """Process everything available now, then stop; progress is kept in ``checkpoint_dir``
    so that a later run (or a restart after a failure) continues where this one ended."""
    prefer_rocksdb_state(stream.sparkSession)
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def newest_rows(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of every key from the newest batch that has one; without keys, the newest row."""
    cols = [c for c in batches.columns if c not in (*keys, "batch_id")]
    newest = batches.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("newest"))
    return newest.where(F.col("newest").isNotNull()).select(*keys, "newest.*")
