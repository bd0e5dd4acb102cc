"""Plain text in and out: one row per line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, fallback: Sequence[str] | None = None) -> DataFrame:
    """Lines of the text file(s) at ``path`` as ``DataFrame[value string]``.

    When ``fallback`` is given and the input is missing or has no lines, those lines are
    used instead; any other read error is raised.
    """
    try:
        lines = spark.read.text(path)
        if fallback is None or not lines.isEmpty():
            return lines
    except AnalysisException as exc:
        if fallback is None or "PATH_NOT_FOUND" not in str(exc):
            raise
    return spark.createDataFrame([(line,) for line in fallback], "value string")


def write_lines(df: DataFrame, path: str, cols: Sequence[str], sep: str = "\t") -> None:
    """Write ``cols`` joined by ``sep`` as text lines into the new folder ``path``.

    Fails if ``path`` exists: earlier results are never overwritten.
    """
    line = F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]).alias("value")
    df.select(line).write.mode("errorifexists").text(path)
