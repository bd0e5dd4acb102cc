"""The catalogue analysis queries: per-year, per-genre, per-country and per-director statistics,
rankings and the high/low contrast pairs.

Each query exists as a function of a DataFrame (``*_of``) and as a job over a folder of
Parquet tables (``fn(spark, base_dir)``).  The per-year, genre, country, director, top-rated
and contrast-pair queries also have a Spark SQL form over the registered relations
``valid_movies``, ``movie_genre_rows`` and ``movie_country_rows``; both forms return the
same rows.  The ``*_DUCKDB`` constants state the same results in DuckDB SQL over the raw
table, as an independent check.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemill.functions import half_up_mean_int_sql, half_up_mean_sql
from cinemill.operators import filters, grouping, pairs, ranking
from cinemill.session import job_session
from cinemill.sources.outputs import check_replaceable
from cinemill.sources.tables import read_table

# The catalogue's conventions.
UNKNOWN = "未知"  # "unknown": an editor's placeholder for a missing category
NULL_MARK = "\\N"  # the two characters backslash and N, a database null marker in exports
LIST_SEP = "/"  # separator of multi-valued genres and countries
MIN_YEAR = 1800  # valid rows have a year strictly above this
HIGH_SCORE = 8.0  # high band: rating_score >= 8.0
LOW_SCORE = 3.0  # low band: rating_score <= 3.0
SHOWN_GENRES = 44  # display cut of the genre report
SHOWN_COUNTRIES = 30  # display cut of the country report
SHOWN_DIRECTORS = 20  # display cut of the director report
SHOWN_TOP_RATED = 20
SHOWN_RECENT_YEARS = 20
SHOWN_PAIRS = 30
MIN_VOTES = 1000
TOP_PER_COUNTRY = 10

CATALOG_COLUMNS = [
    "movie_id", "title", "year", "rating_score", "rating_count", "collect_count",
    "genres", "countries", "directors", "summary", "crawled_at",
]


def read_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw ``movie_catalog`` table."""
    return read_table(spark, base_dir, "movie_catalog")


# ---------------------------------------------------------------- relations


def valid_movies_of(catalog: DataFrame) -> DataFrame:
    """Rated rows (NaN counts as rated) with a year after 1800; repeated rows stay."""
    return filters.valid_rows(catalog, "rating_score", "year", MIN_YEAR)


def genre_rows_of(valid: DataFrame) -> DataFrame:
    """One row per valid row and genre element: movie_id, year, rating_score, genre."""
    known = filters.known_values(valid, "genres", ["", UNKNOWN])
    return filters.explode_values(
        known, "genres", "genre", LIST_SEP, ["", NULL_MARK], keep=["movie_id", "year", "rating_score"]
    )


def country_rows_of(valid: DataFrame) -> DataFrame:
    """One row per valid row and country element:
    movie_id, year, title, rating_score, rating_count, country."""
    known = filters.known_values(valid, "countries", ["", UNKNOWN])
    return filters.explode_values(
        known,
        "countries",
        "country",
        LIST_SEP,
        ["", NULL_MARK],
        keep=["movie_id", "year", "title", "rating_score", "rating_count"],
    )


def register_views(catalog: DataFrame) -> DataFrame:
    """Register ``valid_movies``, ``movie_genre_rows`` and ``movie_country_rows`` for SQL use
    and return the valid rows."""
    valid = valid_movies_of(catalog)
    valid.createOrReplaceTempView("valid_movies")
    genre_rows_of(valid).createOrReplaceTempView("movie_genre_rows")
    country_rows_of(valid).createOrReplaceTempView("movie_country_rows")
    return valid


def valid_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid catalogue rows, also registered as the SQL relation ``valid_movies``."""
    return register_views(read_catalog(spark, base_dir))


def movie_genre_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exploded (row, genre) occurrences, also registered as ``movie_genre_rows``."""
    register_views(read_catalog(spark, base_dir))
    return spark.table("movie_genre_rows")


def movie_country_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exploded (row, country) occurrences, also registered as ``movie_country_rows``."""
    register_views(read_catalog(spark, base_dir))
    return spark.table("movie_country_rows")


# ---------------------------------------------------------------- grouped statistics


def year_stats_of(valid: DataFrame) -> DataFrame:
    """Per year: movie_count, avg_rating (2 decimals), avg_rating_count (whole); newest first."""
    out = grouping.group_stats(
        valid,
        ["year"],
        "movie_count",
        {"avg_rating": ("rating_score", 2), "avg_rating_count": ("rating_count", 0)},
    )
    return out.orderBy(F.col("year").desc())


def value_stats_of(rows: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: movie_count and avg_rating; largest groups first."""
    out = grouping.group_stats(rows, [key], "movie_count", {"avg_rating": ("rating_score", 2)})
    return out.orderBy(F.col("movie_count").desc(), F.col(key).asc())


def director_rows_of(valid: DataFrame) -> DataFrame:
    """Valid rows with a known directors entry (the entry is never split)."""
    return filters.known_values(valid, "directors", ["", UNKNOWN])


def year_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-year counts and exact rounded means of the valid rows, newest year first."""
    return year_stats_of(register_views(read_catalog(spark, base_dir)))


def genre_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre element: occurrences and mean rating, largest first."""
    register_views(read_catalog(spark, base_dir))
    return value_stats_of(spark.table("movie_genre_rows"), "genre")


def country_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country element: occurrences and mean rating; co-productions count for each."""
    register_views(read_catalog(spark, base_dir))
    return value_stats_of(spark.table("movie_country_rows"), "country")


def director_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unsplit directors entry: rows and mean rating, most prolific first."""
    valid = register_views(read_catalog(spark, base_dir))
    return value_stats_of(director_rows_of(valid), "directors")


def genre_year_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences per (year, genre), to follow each genre's output over time."""
    rows = genre_rows_of(valid_movies_of(read_catalog(spark, base_dir)))
    return grouping.counts_by(rows, ["year", "genre"], "movie_count")


def genre_cooccurrence_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows per year and unordered pair of genres they list together.

    The pairs of a row are built from its own short list, so rows are never joined.
    """
    known = filters.known_values(valid_movies_of(read_catalog(spark, base_dir)), "genres", ["", UNKNOWN])
    listed = F.array_distinct(F.filter(F.split("genres", LIST_SEP), lambda g: ~g.isin("", NULL_MARK)))
    firsts = known.select("year", listed.alias("_listed")).select("year", "_listed", F.explode("_listed").alias("genre_a"))
    pairs = firsts.select("year", "genre_a", F.explode(F.filter("_listed", lambda g: g > F.col("genre_a"))).alias("genre_b"))
    return grouping.counts_by(pairs, ["year", "genre_a", "genre_b"], "movie_count")


def _ranked_groups(stats: DataFrame, key: str, k: int) -> DataFrame:
    order = [F.col("movie_count").desc(), F.col(key).asc()]
    out = ranking.top_k(stats, order, k, "rank")
    return out.select(F.col("rank").cast("int"), key, "movie_count", "avg_rating")


def recent_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-year statistics of the 20 greatest years only, newest first."""
    stats = year_stats_of(valid_movies_of(read_catalog(spark, base_dir)))
    return ranking.top_k(stats, [F.col("year").desc()], SHOWN_RECENT_YEARS)


def top_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 44 largest genres with their mean ratings, ranked."""
    rows = genre_rows_of(valid_movies_of(read_catalog(spark, base_dir)))
    return _ranked_groups(value_stats_of(rows, "genre"), "genre", SHOWN_GENRES)


def top_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 30 largest countries or regions with their mean ratings, ranked."""
    rows = country_rows_of(valid_movies_of(read_catalog(spark, base_dir)))
    return _ranked_groups(value_stats_of(rows, "country"), "country", SHOWN_COUNTRIES)


def top_directors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 directors entries with the most valid rows, ranked."""
    rows = director_rows_of(valid_movies_of(read_catalog(spark, base_dir)))
    return _ranked_groups(value_stats_of(rows, "directors"), "directors", SHOWN_DIRECTORS)


# ---------------------------------------------------------------- rankings


def best_rated_order(extra: list[Column] | None = None) -> list[Column]:
    """Best first: score descending with NaN below every number, then more ratings first
    (nulls last), then movie_id; ``extra`` adds further tie-breaks."""
    return [
        F.isnan("rating_score").asc(),
        F.col("rating_score").desc_nulls_last(),
        F.col("rating_count").desc_nulls_last(),
        F.col("movie_id").asc(),
    ] + (extra or [])


def _top_rated_ties() -> list[Column]:
    return [
        F.col("title").asc_nulls_first(),
        F.col("year").asc_nulls_first(),
        F.col("genres").asc_nulls_first(),
        F.col("directors").asc_nulls_first(),
    ]

_TOP_RATED_COLUMNS = ["rank", "movie_id", "title", "year", "rating_score", "rating_count", "genres", "directors"]


def top_rated_of(valid: DataFrame, k: int) -> DataFrame:
    """The ``k`` best-rated rows, ranked 1..k."""
    rows = valid.select(*_TOP_RATED_COLUMNS[1:])
    out = ranking.top_k(rows, best_rated_order(_top_rated_ties()), k, "rank")
    return out.select(*_TOP_RATED_COLUMNS)


def top_rated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best-rated valid rows by score, then number of ratings."""
    return top_rated_of(register_views(read_catalog(spark, base_dir)), SHOWN_TOP_RATED)


def top_rated_min_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 best-rated valid rows among those with at least 1000 ratings."""
    valid = valid_movies_of(read_catalog(spark, base_dir))
    return top_rated_of(valid.filter(F.col("rating_count") >= MIN_VOTES), 10)


_COUNTRY_RANK_COLUMNS = ["country", "rank", "movie_id", "title", "rating_score", "rating_count"]


def country_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every country occurrence ranked within its country, best rated first.

    A hot country is spread over many tasks (see ``ranking.rank_within``).
    """
    rows = country_rows_of(valid_movies_of(read_catalog(spark, base_dir)))
    rows = rows.select("country", "movie_id", "title", "rating_score", "rating_count")
    order = best_rated_order([F.col("title").asc_nulls_first()])
    return ranking.rank_within(rows, ["country"], order, "rank").select(*_COUNTRY_RANK_COLUMNS)


def country_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-rated occurrences of each country or region."""
    rows = country_rows_of(valid_movies_of(read_catalog(spark, base_dir)))
    rows = rows.select("country", "movie_id", "title", "rating_score", "rating_count")
    order = best_rated_order([F.col("title").asc_nulls_first()])
    out = ranking.top_k_within(rows, ["country"], order, TOP_PER_COUNTRY, "rank")
    return out.select(*_COUNTRY_RANK_COLUMNS)


# ---------------------------------------------------------------- high/low bands and pairs


def _high() -> Column:
    # Spark orders NaN above every number, so NaN must be excluded from the high band by hand.
    return ~F.isnan("rating_score") & (F.col("rating_score") >= F.lit(HIGH_SCORE))


def _low() -> Column:
    return F.col("rating_score") <= F.lit(LOW_SCORE)


def score_band_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid rows in the high (>= 8.0) or low (<= 3.0) band, labelled; NaN is in neither."""
    valid = valid_movies_of(read_catalog(spark, base_dir))
    banded = filters.score_band(valid, "rating_score", {"high": _high(), "low": _low()})
    return banded.select("movie_id", "year", "title", "rating_score", "band")


_PAIR_COLS = ["movie_id", "title", "rating_score"]
_PAIR_NAMES = ["movie_id", "title", "score"]


def contrast_pairs_of(valid: DataFrame) -> DataFrame:
    """Every same-year (high row, low row) pair with the score difference."""
    return pairs.contrast_pairs(valid, "year", _PAIR_COLS, _PAIR_NAMES, "rating_score", _high(), _low())


def contrast_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """All same-year high/low pairs; its size is the sum over years of high * low."""
    return contrast_pairs_of(register_views(read_catalog(spark, base_dir)))


def contrast_pairs_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: high and low row counts and the number of pairs they form."""
    valid = valid_movies_of(read_catalog(spark, base_dir))
    return pairs.side_counts(valid, "year", _high(), _low())


def contrast_pair_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of rows ``contrast_pairs`` returns, computed from per-year counts."""
    valid = valid_movies_of(read_catalog(spark, base_dir))
    return pairs.pair_total(pairs.side_counts(valid, "year", _high(), _low()))


def top_contrast_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 30 same-year pairs with the largest score difference, ranked."""
    valid = valid_movies_of(read_catalog(spark, base_dir))
    high_order = [F.col("high_score").desc(), F.col("high_movie_id").asc(), F.col("high_title").asc()]
    low_order = [F.col("low_score").asc(), F.col("low_movie_id").asc(), F.col("low_title").asc()]
    pair_order = [
        F.col("score_diff").desc(),
        F.col("year").asc(),
        F.col("high_movie_id").asc(),
        F.col("low_movie_id").asc(),
        F.col("high_title").asc(),
        F.col("low_title").asc(),
        F.col("high_score").asc(),
        F.col("low_score").asc(),
    ]
    out = pairs.top_contrast_pairs(
        valid, "year", _PAIR_COLS, _PAIR_NAMES, "rating_score", _high(), _low(),
        high_order, low_order, pair_order, SHOWN_PAIRS, "rank",
    )
    return out.select(
        "rank", "year", "high_movie_id", "high_title", "high_score",
        "low_movie_id", "low_title", "low_score", "score_diff",
    )


# ---------------------------------------------------------------- SQL forms (Spark SQL)

_SCORE_MEAN = half_up_mean_sql("rating_score", 2)
_COUNT_MEAN = half_up_mean_int_sql("rating_count")

YEAR_STATS_SQL = f"""
SELECT year, count(*) AS movie_count, {_SCORE_MEAN} AS avg_rating, {_COUNT_MEAN} AS avg_rating_count
FROM valid_movies
GROUP BY year
ORDER BY year DESC
"""

GENRE_STATS_SQL = f"""
SELECT genre, count(*) AS movie_count, {_SCORE_MEAN} AS avg_rating
FROM movie_genre_rows
GROUP BY genre
ORDER BY movie_count DESC, genre
"""

COUNTRY_STATS_SQL = f"""
SELECT country, count(*) AS movie_count, {_SCORE_MEAN} AS avg_rating
FROM movie_country_rows
GROUP BY country
ORDER BY movie_count DESC, country
"""

DIRECTOR_STATS_SQL = f"""
SELECT directors, count(*) AS movie_count, {_SCORE_MEAN} AS avg_rating
FROM valid_movies
WHERE directors IS NOT NULL AND directors NOT IN ('', '{UNKNOWN}')
GROUP BY directors
ORDER BY movie_count DESC, directors
"""

TOP_RATED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY isnan(rating_score), rating_score DESC NULLS LAST,
         rating_count DESC NULLS LAST, movie_id, title, year, genres, directors) AS INT) AS rank,
       movie_id, title, year, rating_score, rating_count, genres, directors
FROM (SELECT * FROM valid_movies
      ORDER BY isnan(rating_score), rating_score DESC NULLS LAST, rating_count DESC NULLS LAST,
               movie_id, title, year, genres, directors
      LIMIT 20)
"""

CONTRAST_PAIRS_SQL = """
SELECT h.year, h.movie_id AS high_movie_id, h.title AS high_title, h.rating_score AS high_score,
       l.movie_id AS low_movie_id, l.title AS low_title, l.rating_score AS low_score,
       h.rating_score - l.rating_score AS score_diff
FROM (SELECT year, movie_id, title, rating_score FROM valid_movies
      WHERE NOT isnan(rating_score) AND rating_score >= 8.0) h
JOIN (SELECT year, movie_id, title, rating_score FROM valid_movies WHERE rating_score <= 3.0) l
  ON h.year = l.year
"""

SQL_FORMS = {
    "year_stats": YEAR_STATS_SQL,
    "genre_stats": GENRE_STATS_SQL,
    "country_stats": COUNTRY_STATS_SQL,
    "director_stats": DIRECTOR_STATS_SQL,
    "top_rated": TOP_RATED_SQL,
    "contrast_pairs": CONTRAST_PAIRS_SQL,
}


def sql_form(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Run the SQL form of query ``name`` over freshly registered relations."""
    register_views(read_catalog(spark, base_dir))
    return spark.sql(SQL_FORMS[name])


# ---------------------------------------------------------------- DuckDB statements of the results
#
# Independent statements of what the queries return, in DuckDB SQL over the raw table
# registered as ``movie_catalog``.  Rounded means use integer arithmetic on micro-units, the
# same exact rule as the Spark code but written separately.  DuckDB's ``isnan`` does not
# recognise the NaNs stored in these Parquet files, so NaN is tested on the text form.


def _duck_isnan(col: str) -> str:
    return f"(CAST({col} AS VARCHAR) LIKE '%nan')"


def _duck_score_mean(col: str = "rating_score") -> str:
    value = f"(CASE WHEN {_duck_isnan(col)} THEN NULL ELSE {col} END)"
    n = f"count({value})"
    units = f"sum(TRY_CAST(round({value} * 1000000) AS HUGEINT))"
    return f"CASE WHEN {n} > 0 THEN CAST((2 * {units} + {n} * 10000) // (2 * {n} * 10000) AS DOUBLE) / 100 END"


def _duck_count_mean(col: str = "rating_count") -> str:
    n = f"count({col})"
    return f"CASE WHEN {n} > 0 THEN CAST((2 * sum(CAST({col} AS HUGEINT)) + {n}) // (2 * {n}) AS INTEGER) END"


_DUCK_VALID = "(SELECT * FROM movie_catalog WHERE rating_score IS NOT NULL AND year > 1800)"
_DUCK_GENRES = f"""(SELECT movie_id, year, rating_score, g AS genre
  FROM (SELECT *, unnest(string_split(genres, '/')) AS g FROM {_DUCK_VALID}
        WHERE genres IS NOT NULL AND genres NOT IN ('', '{UNKNOWN}'))
  WHERE g NOT IN ('', '\\N'))"""
_DUCK_COUNTRIES = f"""(SELECT movie_id, year, title, rating_score, rating_count, c AS country
  FROM (SELECT *, unnest(string_split(countries, '/')) AS c FROM {_DUCK_VALID}
        WHERE countries IS NOT NULL AND countries NOT IN ('', '{UNKNOWN}'))
  WHERE c NOT IN ('', '\\N'))"""
_DUCK_DIRECTORS = f"(SELECT * FROM {_DUCK_VALID} WHERE directors IS NOT NULL AND directors NOT IN ('', '{UNKNOWN}'))"
_DUCK_HIGH = f"(SELECT year, movie_id, title, rating_score FROM {_DUCK_VALID} WHERE NOT {_duck_isnan('rating_score')} AND rating_score >= 8.0)"
_DUCK_LOW = f"(SELECT year, movie_id, title, rating_score FROM {_DUCK_VALID} WHERE rating_score <= 3.0)"

VALID_MOVIES_DUCKDB = f"SELECT * FROM {_DUCK_VALID}"
MOVIE_GENRE_ROWS_DUCKDB = f"SELECT * FROM {_DUCK_GENRES}"
MOVIE_COUNTRY_ROWS_DUCKDB = f"SELECT * FROM {_DUCK_COUNTRIES}"

YEAR_STATS_DUCKDB = f"""
SELECT year, count(*) AS movie_count, {_duck_score_mean()} AS avg_rating, {_duck_count_mean()} AS avg_rating_count
FROM {_DUCK_VALID} GROUP BY year ORDER BY year DESC"""

RECENT_YEARS_DUCKDB = f"SELECT * FROM ({YEAR_STATS_DUCKDB}) ORDER BY year DESC LIMIT 20"

GENRE_STATS_DUCKDB = f"""
SELECT genre, count(*) AS movie_count, {_duck_score_mean()} AS avg_rating
FROM {_DUCK_GENRES} GROUP BY genre"""

COUNTRY_STATS_DUCKDB = f"""
SELECT country, count(*) AS movie_count, {_duck_score_mean()} AS avg_rating
FROM {_DUCK_COUNTRIES} GROUP BY country"""

DIRECTOR_STATS_DUCKDB = f"""
SELECT directors, count(*) AS movie_count, {_duck_score_mean()} AS avg_rating
FROM {_DUCK_DIRECTORS} GROUP BY directors"""


def _duck_ranked(stats: str, key: str, k: int) -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY movie_count DESC, {key}) AS INTEGER) AS rank,
  {key}, movie_count, avg_rating FROM ({stats}) QUALIFY rank <= {k}"""


TOP_GENRES_DUCKDB = _duck_ranked(GENRE_STATS_DUCKDB, "genre", SHOWN_GENRES)
TOP_COUNTRIES_DUCKDB = _duck_ranked(COUNTRY_STATS_DUCKDB, "country", SHOWN_COUNTRIES)
TOP_DIRECTORS_DUCKDB = _duck_ranked(DIRECTOR_STATS_DUCKDB, "directors", SHOWN_DIRECTORS)

GENRE_YEAR_TREND_DUCKDB = f"""
SELECT year, genre, count(*) AS movie_count FROM {_DUCK_GENRES} GROUP BY year, genre"""

GENRE_COOCCURRENCE_BY_YEAR_DUCKDB = f"""
WITH listed AS (
  SELECT row_number() OVER () AS n, year, string_split(genres, '/') AS gs FROM {_DUCK_VALID}
  WHERE genres IS NOT NULL AND genres NOT IN ('', '{UNKNOWN}')),
g AS (SELECT DISTINCT n, year, g FROM (SELECT n, year, unnest(gs) AS g FROM listed) WHERE g NOT IN ('', '\\N'))
SELECT a.year, a.g AS genre_a, b.g AS genre_b, count(*) AS movie_count
FROM g a JOIN g b ON a.n = b.n AND a.g < b.g GROUP BY ALL"""

_DUCK_BEST = (f"{_duck_isnan('rating_score')}, rating_score DESC NULLS LAST, rating_count DESC NULLS LAST, movie_id, "
              "title NULLS FIRST, year NULLS FIRST, genres NULLS FIRST, directors NULLS FIRST")

TOP_RATED_DUCKDB = f"""
SELECT CAST(row_number() OVER (ORDER BY {_DUCK_BEST}) AS INTEGER) AS rank,
  movie_id, title, year, rating_score, rating_count, genres, directors
FROM {_DUCK_VALID} QUALIFY rank <= 20"""

TOP_RATED_MIN_VOTES_DUCKDB = f"""
SELECT CAST(row_number() OVER (ORDER BY {_DUCK_BEST}) AS INTEGER) AS rank,
  movie_id, title, year, rating_score, rating_count, genres, directors
FROM {_DUCK_VALID} WHERE rating_count >= 1000 QUALIFY rank <= 10"""

COUNTRY_RANK_DUCKDB = f"""
SELECT country, CAST(row_number() OVER (PARTITION BY country ORDER BY {_duck_isnan('rating_score')},
    rating_score DESC NULLS LAST, rating_count DESC NULLS LAST, movie_id, title NULLS FIRST) AS INTEGER) AS rank,
  movie_id, title, rating_score, rating_count
FROM {_DUCK_COUNTRIES}"""

COUNTRY_TOP10_DUCKDB = f"SELECT * FROM ({COUNTRY_RANK_DUCKDB}) WHERE rank <= 10"

SCORE_BAND_ROWS_DUCKDB = f"""
SELECT movie_id, year, title, rating_score,
  CASE WHEN NOT {_duck_isnan('rating_score')} AND rating_score >= 8.0 THEN 'high' ELSE 'low' END AS band
FROM {_DUCK_VALID}
WHERE (NOT {_duck_isnan('rating_score')} AND rating_score >= 8.0) OR rating_score <= 3.0"""

CONTRAST_PAIRS_DUCKDB = f"""
SELECT h.year, h.movie_id AS high_movie_id, h.title AS high_title, h.rating_score AS high_score,
  l.movie_id AS low_movie_id, l.title AS low_title, l.rating_score AS low_score,
  h.rating_score - l.rating_score AS score_diff
FROM {_DUCK_HIGH} h JOIN {_DUCK_LOW} l ON h.year = l.year"""

CONTRAST_PAIRS_BY_YEAR_DUCKDB = f"""
SELECT year, CAST(count(*) FILTER (WHERE NOT {_duck_isnan('rating_score')} AND rating_score >= 8.0) AS BIGINT) AS high_count,
  CAST(count(*) FILTER (WHERE rating_score <= 3.0) AS BIGINT) AS low_count,
  high_count * low_count AS pair_count
FROM {_DUCK_VALID} GROUP BY year HAVING high_count > 0 OR low_count > 0"""

CONTRAST_PAIR_COUNT_DUCKDB = f"""
SELECT CAST(coalesce(sum(pair_count), 0) AS BIGINT) AS pair_count FROM ({CONTRAST_PAIRS_BY_YEAR_DUCKDB})"""

TOP_CONTRAST_PAIRS_DUCKDB = f"""
SELECT CAST(row_number() OVER (ORDER BY score_diff DESC, year, high_movie_id, low_movie_id,
    high_title, low_title, high_score, low_score) AS INTEGER) AS rank, *
FROM ({CONTRAST_PAIRS_DUCKDB}) QUALIFY rank <= 30"""


# ---------------------------------------------------------------- command line

#: Each report as a function of the valid rows.
REPORTS = {
    "year_stats": year_stats_of,
    "genre_stats": lambda valid: value_stats_of(genre_rows_of(valid), "genre"),
    "country_stats": lambda valid: value_stats_of(country_rows_of(valid), "country"),
    "director_stats": lambda valid: value_stats_of(director_rows_of(valid), "directors"),
    "top_rated": lambda valid: top_rated_of(valid, SHOWN_TOP_RATED),
    "contrast_pairs": contrast_pairs_of,
}


def write_reports(catalog: DataFrame, output_dir: str) -> DataFrame:
    """Write the six reports on ``catalog``, each to the folder of its name in place of an earlier one.
    Returns one row per report: ``report`` and ``row_count``."""
    spark, valid, sizes = catalog.sparkSession, valid_movies_of(catalog), []
    paths = {name: check_replaceable(spark, f"{output_dir.rstrip('/')}/{name}") for name in REPORTS}
    for name, path in paths.items():
        REPORTS[name](valid).write.mode("overwrite").parquet(path)
        sizes.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(sizes, "report string, row_count bigint")


def main(argv: list[str] | None = None) -> int:
    """Write the six catalogue reports, each as a Parquet folder of its name."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("input_dir", help="folder that holds movie_catalog.parquet")
    parser.add_argument("output_dir", help="folder for the reports; earlier ones there are replaced")
    args = parser.parse_args(argv)
    spark = job_session("catalog-analysis")
    try:
        for row in write_reports(read_catalog(spark, args.input_dir), args.output_dir).collect():
            print(f"{row.report}: {row.row_count} rows")
        return 0
    except Exception as exc:  # report and signal failure to the scheduler
        print(f"catalog analysis failed: {exc}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
