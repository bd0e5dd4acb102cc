"""Row filters and the multi-valued-column explode.

These are narrow transformations: they never shuffle, and Catalyst pushes the comparison
filters down to the Parquet scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_rows(df: DataFrame, required: str, year: str, above: int) -> DataFrame:
    """Rows whose ``required`` column is not null (NaN counts as present) and whose ``year``
    is greater than ``above`` (which also drops null years)."""
    return df.filter(F.col(required).isNotNull() & (F.col(year) > F.lit(above)))


def drop_missing(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows in which none of ``cols`` is null or, for floating-point columns, NaN."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        present = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            present = present & ~F.isnan(F.col(c))
        cond = cond & present
    return df.filter(cond)


def known_values(df: DataFrame, col: str, sentinels: Iterable[str]) -> DataFrame:
    """Rows whose whole ``col`` value is not null and not one of ``sentinels``."""
    return df.filter(F.col(col).isNotNull() & ~F.col(col).isin(list(sentinels)))


def band_label(score: Column, bands: Mapping[str, Column]) -> Column:
    """The name of the first band whose predicate holds, else null."""
    label = None
    for name, predicate in bands.items():
        label = F.when(predicate, F.lit(name)) if label is None else label.when(predicate, F.lit(name))
    return label


def score_band(df: DataFrame, score: str, bands: Mapping[str, Column], out: str = "band") -> DataFrame:
    """Rows falling in one of ``bands`` (name -> predicate), labelled in column ``out``.

    A NaN score fails every ordinary comparison and so lands in no band.
    """
    return df.withColumn(out, band_label(F.col(score), bands)).filter(F.col(out).isNotNull())


def explode_values(
    df: DataFrame, col: str, out: str, sep: str, drop: Iterable[str], keep: Iterable[str] | None = None
) -> DataFrame:
    """One row per ``sep``-separated element of ``col``, in column ``out``.

    Elements are kept exactly as written (no trimming or de-duplication); elements equal to
    one of ``drop`` are removed.  ``keep`` selects the other columns carried along (all of
    them by default).
    """
    carried = [c for c in (keep if keep is not None else df.columns) if c != out]
    element = F.explode(F.split(F.col(col), re.escape(sep), -1)).alias(out)
    return df.select(*carried, element).filter(~F.col(out).isin(list(drop)))
