"""Crawl monitoring queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from cinemill.plans import catalog_monitoring as cm
from tests.helpers import assert_matches_duckdb


@pytest.mark.parametrize("name", ["catalog_quality_by_crawl_day", "rating_drift_per_movie"])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, sf):
    folder = f"{data_root}/{sf}"
    assert_matches_duckdb(getattr(cm, name)(spark, folder), folder, getattr(cm, f"{name.upper()}_DUCKDB"))


def test_quality_counts_add_up(spark, sf_small):
    days = cm.catalog_quality_by_crawl_day(spark, sf_small).collect()
    total = cm.read_catalog(spark, sf_small).count()
    assert sum(r.rows for r in days) == total
    assert all(r.unrated <= r.rows and 0 <= r.unrated_percent <= 100 for r in days)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_hot_keys_match_duckdb(spark, data_root, sf):
    from cinemill.plans import kv_service

    folder = f"{data_root}/{sf}"
    assert_matches_duckdb(kv_service.kv_hot_keys(spark, folder), folder, kv_service.KV_HOT_KEYS_DUCKDB)
