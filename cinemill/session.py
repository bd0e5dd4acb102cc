"""Session helpers: a local session for tests and command-line jobs, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(app_name: str = "cinemill", cores: str = "*", extra: dict | None = None) -> SparkSession:
    """A local session with settings suited to tests and single-machine runs.

    On a cluster the session comes from the submitter and none of these are applied.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in {**_LOCAL_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def job_session(app_name: str) -> SparkSession:
    """The session of a command-line job: the active one, or a new one on the master and with the
    settings that the job was submitted with."""
    return SparkSession.getActiveSession() or SparkSession.builder.appName(app_name).getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` as the cluster names it.  Where that is unset, a fresh
    local folder is made and recorded there if Spark runs on this machine alone.  On a cluster
    that is an error, since executors would write where no other machine can read.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        path = tempfile.mkdtemp(prefix="cinemill-")
        spark.conf.set("spark.checkpoint.dir", path)
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work folder for one run of ``name``."""
    return f"{work_dir(spark)}/{name}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared work folder and return it read back.

    Used where one computed table feeds several branches of a plan that must agree row for
    row (range partitions chosen by sampling would otherwise be chosen once per branch), and
    to cut a long lineage so that a lost executor does not recompute it.  Unlike an eager
    ``checkpoint()``, which runs the plan once to count and again to save, this runs it once.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "saved")
    df.write.parquet(path)
    return spark.read.parquet(path)


class SavedTables:
    """Tables that one run of an operator saves on its way, removed once its result is saved."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = fresh_dir(spark, "steps")
        self._paths: list[tuple[DataFrame, str]] = []
        self._names: list[str] = []

    def save(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Like :func:`checkpointed`, for a table that only this run needs.

        With ``key`` the rows are saved in buckets by that column, so that a join or grouping by it
        reads them in place and need not shuffle them.
        """
        path = f"{self._folder}/{len(self._paths)}"
        if key is None:
            df.write.parquet(path)
            saved = self._spark.read.parquet(path)
        else:
            self._names.append(f"saved_{uuid.uuid4().hex}")
            buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
            df.write.bucketBy(buckets, key).option("path", path).format("parquet").saveAsTable(self._names[-1])
            saved = self._spark.table(self._names[-1])
        self._paths.append((saved, path))
        return saved

    def remove(self, saved: DataFrame) -> None:
        """Remove a table that :meth:`save` returned and that no later step reads."""
        self._delete(next(path for table, path in self._paths if table is saved))

    def _delete(self, path: str) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def finish(self, result: DataFrame) -> DataFrame:
        """Save the result, remove this run's other tables and return the saved result."""
        result = checkpointed(result)
        for name in self._names:
            self._spark.sql(f"DROP TABLE {name}")
        self._delete(self._folder)
        return result
