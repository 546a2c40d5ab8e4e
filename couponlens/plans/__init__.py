"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

A data folder holds the log tables as ``online_lines.parquet``,
``offline_records.parquet`` and ``scoring_records.parquet``. Jobs that write
outputs (tables, exports, reports) put them in a new folder under the output
root of the session (see ``couponlens.sources.workspace``).
"""
