"""Monitoring the crawler: data quality per crawl day, how ratings move between crawls, and
how late CSV drops arrive.

Both are single aggregates (partial aggregation before the shuffle), so a busy crawl day or
a movie crawled very often is reduced inside every map task first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemill.functions import half_up_ratio
from cinemill.plans.catalog_analysis import MIN_YEAR, UNKNOWN, read_catalog
from cinemill.plans.catalog_ingest import parsed_records
from cinemill.sources.tables import read_table


def _share(count: str) -> F.Column:
    """100 * count / rows, half up to 2 decimals."""
    return half_up_ratio(F.col(count) * F.lit(10000), F.col("rows"), 2, 2).alias(f"{count}_percent")


def quality_by_crawl_day_of(catalog: DataFrame) -> DataFrame:
    """Per crawl day: rows, rows without a usable rating (null or NaN), with a missing or
    impossible year (null, or below 1800), with a blank category (genres, countries or
    directors null, empty or the unknown placeholder), and the share of each."""
    blank = F.lit(False)
    for col in ("genres", "countries", "directors"):
        blank = blank | F.col(col).isNull() | F.col(col).isin("", UNKNOWN)
    day = F.to_date("crawled_at").alias("crawl_day")
    counts = catalog.groupBy(day).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("rating_score").isNull() | F.isnan("rating_score")).alias("unrated"),
        F.count_if(F.col("year").isNull() | (F.col("year") < F.lit(MIN_YEAR))).alias("bad_year"),
        F.count_if(blank).alias("blank_category"),
    )
    return counts.select(
        "crawl_day", "rows", "unrated", "bad_year", "blank_category",
        _share("unrated"), _share("bad_year"), _share("blank_category"),
    ).orderBy("crawl_day")


def catalog_quality_by_crawl_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl day, how many crawled rows are unrated, have a bad year or a blank category."""
    return quality_by_crawl_day_of(read_catalog(spark, base_dir))


def drop_latency_of(drops: DataFrame) -> DataFrame:
    """Per drop: its good records, the latest crawl time among them, and the hours from that
    crawl to the drop's arrival (null when no good record has a crawl time)."""
    good = parsed_records(drops).filter("good")
    per_file = good.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("good_records"), F.max("crawled_at").alias("latest_crawl")
    )
    files = drops.select("file_id", "file_name", "dropped_at")
    out = files.join(per_file, "file_id", "left")
    seconds = F.expr("timestampdiff(MICROSECOND, latest_crawl, dropped_at)") / F.lit(3.6e9)
    return out.select(
        "file_id", "file_name", "dropped_at",
        F.coalesce("good_records", F.lit(0)).alias("good_records"),
        "latest_crawl", seconds.alias("lag_hours"),
    )


def csv_drop_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long after its latest crawl each CSV drop arrived, to watch the crawler's lag."""
    return drop_latency_of(read_table(spark, base_dir, "catalog_csv"))


def rating_drift_of(catalog: DataFrame) -> DataFrame:
    """Per movie with at least two distinct crawl times: its first and latest crawl's score
    and rating count, and the change between them.  Among rows of one crawl time, the one
    with more ratings stands for it, then the higher score (NaN highest)."""
    count_key = F.coalesce(F.col("rating_count"), F.lit(-1))
    score_key = F.coalesce(F.col("rating_score"), F.lit(-1.0))
    payload = [F.col("rating_score").alias("score"), F.col("rating_count").alias("ratings")]
    # Latest: greatest time, then the greatest keys.  First: smallest time, then the same
    # representative, so the keys are reversed for the minimum.
    latest = F.struct("crawled_at", count_key.alias("_c"), F.isnan("rating_score").alias("_nan"),
                      score_key.alias("_s"), *payload)
    first = F.struct("crawled_at", (-count_key).alias("_c"), (~F.isnan("rating_score")).alias("_nan"),
                     (-score_key).alias("_s"), *payload)
    per_movie = catalog.groupBy("movie_id").agg(
        F.count_distinct("crawled_at").alias("crawls"), F.min(first).alias("_first"), F.max(latest).alias("_latest")
    )
    return per_movie.filter(F.col("crawls") >= 2).select(
        "movie_id", "crawls",
        F.col("_first.crawled_at").alias("first_crawled_at"),
        F.col("_latest.crawled_at").alias("latest_crawled_at"),
        F.col("_first.score").alias("first_score"),
        F.col("_latest.score").alias("latest_score"),
        (F.col("_latest.score") - F.col("_first.score")).alias("score_change"),
        F.col("_first.ratings").alias("first_rating_count"),
        F.col("_latest.ratings").alias("latest_rating_count"),
        (F.col("_latest.ratings") - F.col("_first.ratings")).alias("rating_count_change"),
    )


def rating_drift_per_movie(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each re-crawled movie's score and rating count moved from first to latest crawl."""
    return rating_drift_of(read_catalog(spark, base_dir))


# ---------------------------------------------------------------- DuckDB statements of the results

_NAN = "(CAST(rating_score AS VARCHAR) LIKE '%nan')"


def _duck_share(count: str) -> str:
    return f"CAST((2 * 10000 * {count} + rows) // (2 * rows) AS DOUBLE) / 100 AS {count}_percent"


CATALOG_QUALITY_BY_CRAWL_DAY_DUCKDB = f"""
SELECT crawl_day, rows, unrated, bad_year, blank_category,
  {_duck_share('unrated')}, {_duck_share('bad_year')}, {_duck_share('blank_category')}
FROM (SELECT CAST(crawled_at AS DATE) AS crawl_day, CAST(count(*) AS BIGINT) AS rows,
        CAST(count(*) FILTER (WHERE rating_score IS NULL OR {_NAN}) AS BIGINT) AS unrated,
        CAST(count(*) FILTER (WHERE year IS NULL OR year < 1800) AS BIGINT) AS bad_year,
        CAST(count(*) FILTER (WHERE genres IS NULL OR genres IN ('', '{UNKNOWN}')
                                 OR countries IS NULL OR countries IN ('', '{UNKNOWN}')
                                 OR directors IS NULL OR directors IN ('', '{UNKNOWN}')) AS BIGINT) AS blank_category
      FROM movie_catalog GROUP BY 1)"""

_DUCK_RANKED = f"""(SELECT movie_id, crawled_at, rating_score, rating_count,
    row_number() OVER (PARTITION BY movie_id ORDER BY crawled_at, coalesce(rating_count, -1) DESC,
                       {_NAN} DESC, coalesce(rating_score, -1.0) DESC) AS first_rank,
    row_number() OVER (PARTITION BY movie_id ORDER BY crawled_at DESC, coalesce(rating_count, -1) DESC,
                       {_NAN} DESC, coalesce(rating_score, -1.0) DESC) AS latest_rank,
    count(DISTINCT crawled_at) OVER (PARTITION BY movie_id) AS crawls
  FROM movie_catalog)"""

RATING_DRIFT_PER_MOVIE_DUCKDB = f"""
SELECT f.movie_id, CAST(f.crawls AS BIGINT) AS crawls, f.crawled_at AS first_crawled_at,
  l.crawled_at AS latest_crawled_at, f.rating_score AS first_score, l.rating_score AS latest_score,
  l.rating_score - f.rating_score AS score_change, f.rating_count AS first_rating_count,
  l.rating_count AS latest_rating_count, l.rating_count - f.rating_count AS rating_count_change
FROM {_DUCK_RANKED} f JOIN {_DUCK_RANKED} l ON f.movie_id = l.movie_id
WHERE f.first_rank = 1 AND l.latest_rank = 1 AND f.crawls >= 2"""
