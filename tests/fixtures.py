"""Hand-sized catalogue rows covering the edge cases of the cleaning and analysis rules.

The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

CATALOG_SCHEMA = (
    "movie_id bigint, title string, year int, rating_score double, rating_count int, collect_count int, "
    "genres string, countries string, directors string, summary string, crawled_at timestamp_ntz"
)

_T = dt.datetime(2026, 1, 1, 0, 0, 0)

# id, title, year, score, votes, saves, genres, countries, directors, summary
_EDGE = [
    (1, "A", 1994, 9.0, 2000, 10, "Drama/Crime", "US", "X", "s"),
    (2, "B", 1994, 8.0, 1000, 20, "Drama", "US/UK", "X/Y", None),
    (3, "C", 1994, 3.0, 999, 30, "Drama/Drama", "UK", "\\N", ""),
    (4, "D", 1994, 0.0, None, 40, "\\N", "", "", "s"),
    (5, "E", 2001, 9.0, 2000, 50, "Crime//未知", None, None, "s"),
    (6, "F", 2001, 5.5, 10, 60, "未知", "US/ UK", "未知", "s"),
    (7, "G", 1800, 7.0, 5, 70, None, "US", "X", "s"),
    (8, "H", 0, 6.0, 5, 80, "", "US", "X", "s"),
    (9, "I", None, 6.0, 5, 90, "Drama", "US", "X", "s"),
    (10, "J", 1700, 6.0, 5, 100, "Drama", "US", "X", "s"),
    (11, "K", 2010, None, 5, 110, "Drama", "US", "X", "s"),
]


def movies_edge(spark):
    """Eleven catalogue rows, one crawl each."""
    rows = [(*r, _T) for r in _EDGE]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)
