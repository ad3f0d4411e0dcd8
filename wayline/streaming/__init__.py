"""Incremental versions of the daily jobs with Structured Streaming.

Sources are folders of arriving Parquet files laid out as
``<root>/file_date=<YYYYMMDD>/``; dimensions (weights, hierarchy,
boundaries) are static tables.  Progress lives in a checkpoint folder, so a
stopped and restarted query neither loses nor repeats input files.
"""
