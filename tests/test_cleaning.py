"""Cleaning, profiles, preview and the CSV round trip."""

from __future__ import annotations

import math

import pytest

from cinemill.operators import profiling
from tests.fixtures import movies_edge


def test_missing_profile_edge(spark):
    profile = {r.column_name: (r.missing_count, r.missing_percent)
               for r in profiling.missing_profile(movies_edge(spark), {"year": [0]}).collect()}
    for col in ["year", "genres", "countries", "directors", "summary"]:
        assert profile[col] == (2, 18.18)
    assert profile["rating_score"] == (1, 9.09) and profile["rating_count"] == (1, 9.09)
    assert profile["title"] == (0, 0.0)
