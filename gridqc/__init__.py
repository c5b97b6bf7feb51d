"""gridqc: statistical quality control of gridded model output on Spark.

The library slices measurements by collection, variable, level and latitude
stratum, summarises each slice as a mergeable t-digest, rolls daily summaries
into monthly baselines, and counts new values that fall outside fences derived
from that history.  Every function takes and returns Spark DataFrames; the
heavy lifting runs as Spark joins, aggregates, windows and shuffles.
"""

__all__ = ["session"]
