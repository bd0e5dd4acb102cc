"""cinemill: Spark DataFrame jobs for a film-rating site's catalogue, text and key/value logs.

Every public function takes and returns Spark DataFrames (or takes a SparkSession and a
folder of Parquet tables); nothing is collected to the driver except tiny, size-checked
parameters.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
