"""Physical-plan properties: one scan per profile, no Python evaluation, pushed-down filters."""

from __future__ import annotations

import pytest
from cinemill.plans import (
    catalog_analysis,
    catalog_monitoring,
    compute_demos,
    kv_service,
    word_count,
)

QUERIES = [
    (catalog_analysis, ["year_stats", "genre_stats", "country_stats", "director_stats", "top_rated",
                        "country_top10", "contrast_pairs", "contrast_pair_count", "top_contrast_pairs"]),
    (catalog_monitoring, ["catalog_quality_by_crawl_day", "rating_drift_per_movie"]),
    (compute_demos, ["matrix_vector_product", "pi_hit_ratio"]),
    (kv_service, ["kv_apply_writes", "kv_get_lookup"]),
    (word_count, ["word_counts", "vocabulary_size_approx"]),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", [(m, n) for m, names in QUERIES for n in names])
def test_no_python_evaluation(spark, sf_tiny, module, name):
    plan = _plan(getattr(module, name)(spark, sf_tiny))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_valid_row_filter_reaches_the_scan(spark, sf_tiny):
    plan = _plan(catalog_analysis.year_stats(spark, sf_tiny))
    assert "(year#" in plan and "isnotnull(rating_score" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "DataFilters: [isnotnull(year" in scan and "ReadSchema: struct<year:int,rating_score:double,rating_count:int>" in scan
