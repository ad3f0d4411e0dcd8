"""wayline: population-weighted mobility analytics on Spark.

Trips observed for a sample of travellers are weighted up to the population,
labelled with the statistical areas at both ends and with local start times,
broken into legs and route segments, and matched to zone polygons with a
grid-indexed point-in-polygon join.  Stay records give daily weighted
statistics of time spent near home, including exact and approximate weighted
medians.  Every step is a function from DataFrames to DataFrames built from
Spark SQL expressions, so Catalyst plans it and the work runs on executors.

Layout:
    functions  column expressions (numbers, time zones, route text, WKT)
    operators  DataFrame steps (weights, legs, spatial joins, weighted stats)
    plans      the jobs and reports, plus runners that read and write files
    sources    readers and writers for the daily file layouts
    streaming  incremental versions of the daily jobs
"""

__version__ = "0.1.0"
