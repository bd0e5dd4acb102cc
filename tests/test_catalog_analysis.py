"""Analysis queries: hand-sized cases, SQL forms, DuckDB statements and ordering."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinemill.plans import catalog_analysis as ca
from tests.fixtures import movies_edge
from tests.helpers import assert_matches_duckdb, multiset


def test_valid_rows_keep_rated_rows_after_1800(spark):
    valid = ca.valid_movies_of(movies_edge(spark))
    assert sorted(r.movie_id for r in valid.collect()) == [1, 2, 3, 4, 5, 6]


def test_nan_rating_is_valid_but_not_averaged(spark):
    rows = movies_edge(spark).unionByName(
        movies_edge(spark).filter("movie_id = 1").withColumn("rating_score", F.lit(float("nan")))
    )
    stats = {r.year: r for r in ca.year_stats_of(ca.valid_movies_of(rows)).collect()}
    assert stats[1994].movie_count == 5
    assert stats[1994].avg_rating == 5.0


def test_year_stats_edge(spark):
    out = ca.year_stats_of(ca.valid_movies_of(movies_edge(spark))).collect()
    assert [tuple(r) for r in out] == [(2001, 2, 7.25, 1005), (1994, 4, 5.0, 1333)]


def test_genre_country_director_stats_edge(spark):
    valid = ca.valid_movies_of(movies_edge(spark))
    genres = ca.value_stats_of(ca.genre_rows_of(valid), "genre").collect()
    assert [tuple(r) for r in genres] == [("Drama", 4, 5.75), ("Crime", 2, 9.0), ("未知", 1, 9.0)]
    countries = ca.value_stats_of(ca.country_rows_of(valid), "country").collect()
    assert [tuple(r) for r in countries] == [("US", 3, 7.5), ("UK", 2, 5.5), (" UK", 1, 5.5)]
    directors = ca.value_stats_of(ca.director_rows_of(valid), "directors").collect()
    assert multiset(directors) == multiset([("X", 1, 9.0), ("X/Y", 1, 8.0), ("\\N", 1, 3.0)])


def test_contrast_pairs_and_top_rated_edge(spark):
    valid = ca.valid_movies_of(movies_edge(spark))
    pairs = ca.contrast_pairs_of(valid).select("high_title", "low_title", "score_diff").collect()
    assert multiset(pairs) == multiset([("A", "D", 9.0), ("B", "D", 8.0), ("A", "C", 6.0), ("B", "C", 5.0)])
    top = ca.top_rated_of(valid, 20).collect()
    assert [r.movie_id for r in top] == [1, 5, 2, 6, 3, 4]
    assert [r.rank for r in top] == [1, 2, 3, 4, 5, 6]
    best = ca.top_rated_of(valid.filter(F.col("rating_count") >= 1000), 10).collect()
    assert [r.movie_id for r in best] == [1, 5, 2]


def test_half_up_rounding_is_exact(spark):
    # 0.725 is not exact in binary; the exact decimal mean rounds half up to 0.73.
    rows = [(i, "t", 2000, s, 1, 1, "g", "c", "d", "s", None) for i, s in enumerate([0.7, 0.7, 0.7, 0.8])]
    df = spark.createDataFrame(rows, movies_edge(spark).schema)
    assert ca.year_stats_of(df).first().avg_rating == 0.73


@pytest.mark.parametrize("name", sorted(ca.SQL_FORMS))
def test_sql_form_equals_dataframe_form(spark, sf_small, name):
    df_rows = multiset(getattr(ca, name)(spark, sf_small).collect())
    sql_rows = multiset(ca.sql_form(spark, sf_small, name).collect())
    assert df_rows == sql_rows


DUCKDB_CHECKED = [
    "valid_movies", "movie_genre_rows", "movie_country_rows", "year_stats", "genre_stats", "country_stats",
    "director_stats", "genre_year_trend", "genre_cooccurrence_by_year", "recent_years", "top_genres", "top_countries", "top_directors",
    "top_rated", "top_rated_min_votes", "country_rank", "country_top10", "score_band_rows", "contrast_pairs",
    "contrast_pairs_by_year", "contrast_pair_count", "top_contrast_pairs",
]


@pytest.mark.parametrize("name", DUCKDB_CHECKED)
def test_matches_duckdb_statement(spark, sf_small, name):
    assert_matches_duckdb(getattr(ca, name)(spark, sf_small), sf_small, getattr(ca, f"{name.upper()}_DUCKDB"))


@pytest.mark.parametrize("name", ["year_stats", "genre_stats", "top_rated", "country_rank", "contrast_pair_count"])
def test_odd_tables(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_matches_duckdb(getattr(ca, name)(spark, odd), odd, getattr(ca, f"{name.upper()}_DUCKDB"))


def test_result_orders(spark, sf_small):
    years = [r.year for r in ca.year_stats(spark, sf_small).collect()]
    assert years == sorted(years, reverse=True)
    counts = [r.movie_count for r in ca.genre_stats(spark, sf_small).collect()]
    assert counts == sorted(counts, reverse=True)
    assert [r.rank for r in ca.top_genres(spark, sf_small).collect()] == list(range(1, 32))


def test_pair_laws(spark, sf_small):
    total = ca.contrast_pair_count(spark, sf_small).first().pair_count
    assert ca.contrast_pairs(spark, sf_small).count() == total
    by_year = ca.contrast_pairs_by_year(spark, sf_small)
    assert by_year.agg(F.sum("pair_count")).first()[0] == total
    built = ca.contrast_pairs(spark, sf_small).groupBy("year").count()
    joined = by_year.filter("pair_count > 0").join(built, "year")
    assert joined.filter("pair_count != count").count() == 0


def test_top_contrast_pairs_equal_sorted_full_pairs(spark, sf_small):
    full = ca.contrast_pairs(spark, sf_small).orderBy(
        F.col("score_diff").desc(), "year", "high_movie_id", "low_movie_id", "high_title", "low_title",
        "high_score", "low_score").limit(30).collect()
    top = ca.top_contrast_pairs(spark, sf_small).orderBy("rank").collect()
    assert [tuple(r)[1:] for r in top] == [tuple(r) for r in full]


def test_analysis_job_writes_the_six_reports_again_and_again(spark, sf_tiny, tmp_path):
    for _ in range(2):
        assert ca.main([sf_tiny, str(tmp_path)]) == 0
    for name in ca.REPORTS:
        assert multiset(spark.read.parquet(f"{tmp_path}/{name}").collect()) == multiset(getattr(ca, name)(spark, sf_tiny).collect())
