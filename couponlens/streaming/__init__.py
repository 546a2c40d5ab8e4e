"""Structured Streaming versions of the online jobs and of receipt scoring.

Log files land in a folder; each arriving file is read whole as Parquet rows
with the ``online_lines`` (or ``scoring_records``) columns. Results are kept
with idempotent writes keyed by micro-batch id, and progress is saved in a
checkpoint folder, so a restarted query neither skips nor double counts a
file.
"""
