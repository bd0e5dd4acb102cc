"""Table profiles: row count, missing values, summary statistics, quantiles and a preview.

Missing values, summary statistics and approximate quantiles are each a single aggregate
over all requested columns (one scan of the table), reshaped into one row per column with
``inline``; exact quantiles share one pass over all columns as well.  No per-column jobs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinemill.functions import half_up_ratio
from cinemill.operators.quantiles import exact_quantiles


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def _missing(df: DataFrame, col: str, extra: Iterable) -> Column:
    kind = df.schema[col].dataType.typeName()
    c = F.col(col)
    cond = c.isNull()
    if kind in ("double", "float"):
        cond = cond | F.isnan(c)
    if kind == "string":
        cond = cond | (c == F.lit(""))
    for value in extra:
        cond = cond | (c == F.lit(value))
    return cond


def missing_profile(df: DataFrame, extra_missing: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Per column: missing_count (null; NaN in floating columns; the empty string in string
    columns; plus any ``extra_missing`` values of that column) and missing_percent
    (100 * count / rows, half up to 2 decimals, 0 for an empty table)."""
    extra_missing = extra_missing or {}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_missing(df, c, extra_missing.get(c, ()))).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing_count"))
            for i, c in enumerate(df.columns)
        ]
    )
    rows = df.agg(*aggs).select("_rows", F.inline(entries))
    percent = half_up_ratio(F.col("missing_count") * F.lit(10000), F.col("_rows"), 2, 2)
    return rows.select("column_name", "missing_count", F.coalesce(percent, F.lit(0.0)).alias("missing_percent"))


def numeric_summary(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Per present column of ``cols``: non_null_count, mean, stddev (sample; null below two
    values), min and max as doubles."""
    present = [c for c in cols if c in df.columns]
    aggs = []
    for i, c in enumerate(present):
        x = F.col(c)
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(x).alias("non_null_count"),
                F.avg(x).cast("double").alias("mean"),
                F.stddev_samp(x).cast("double").alias("stddev"),
                F.min(x).cast("double").alias("min"),
                F.max(x).cast("double").alias("max"),
            ).alias(f"_s{i}")
        )
    return df.agg(*aggs).select(F.inline(F.array(*[F.col(f"_s{i}") for i in range(len(present))])))


def quantiles(
    df: DataFrame, cols: Iterable[str], probs: Sequence[float], names: Sequence[str], exact: bool = False
) -> DataFrame:
    """Per present column of ``cols``: one double per probability, each a value from the
    column.  Exact gives the ceil(p * n)-th smallest value (distributed, see
    ``operators.quantiles``); otherwise ``percentile_approx`` within a rank error of 1 %,
    one scan with a bounded sketch per column."""
    present = [c for c in cols if c in df.columns]
    if exact:
        return exact_quantiles(df, present, probs, names)
    structs = []
    for c in present:
        approx = F.percentile_approx(F.col(c), list(probs), 100)
        qs = [approx[i] for i in range(len(probs))]
        structs.append(
            F.struct(F.lit(c).alias("column_name"), *[q.cast("double").alias(n) for q, n in zip(qs, names)])
        )
    return df.agg(F.array(*structs).alias("_q")).select(F.inline("_q"))


def preview(df: DataFrame, order: Sequence[Column], n: int = 5, width: int = 80) -> DataFrame:
    """The first ``n`` rows by ``order``, with string values cut to ``width`` characters
    (Unicode code points); other values and nulls unchanged."""
    first = df.orderBy(*order).limit(n)
    cut = {
        f.name: F.substring(F.col(f.name), 1, width)
        for f in df.schema.fields
        if f.dataType.typeName() == "string"
    }
    return first.withColumns(cut)
